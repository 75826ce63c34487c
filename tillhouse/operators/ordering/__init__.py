"""Order-dependent operators that stay parallel under key skew.

- ``numbering``: global row numbers and id assignment.
- ``timeline``: ranks, running totals and previous values within a key.
- ``ranking``: point-in-time pagination of lists.
- ``replay``: stateful rules in which each decision depends on the earlier decisions for its key.
- ``chains``: pointer doubling, which some of those rules use to process a hot key in parallel.
- ``settling``: decisions that depend on each other across keys.
- ``components``: connected components, used to group those interdependent decisions.
- ``slices``: range partitioning of hot keys.
"""
