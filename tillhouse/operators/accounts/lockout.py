"""The lockout rule, and computation of each block's initial state for hot keys such as an account under attack.

Up to ``MAX_HANDED_BLOCKS``, state is propagated across blocks in a single scan of one timestamp and flag per event.
Above that, a distributed search avoids scanning a whole account in one task, at the cost of dozens of Spark jobs:

A lockout, a successful login and an unlock each reset the state, regardless of its previous value. After a reset, only
subsequent attempts timestamped at or after the lock expiry count. The next reset is the first of those that clears the
failure count or reaches the failure limit. ``chains`` needs only this pointer to the next reset.

Timestamps are not monotonic, so those attempts cannot be found by sorting on time. Instead, each event searches a tree
of maximum timestamps, which takes a few joins regardless of how many attempts its lock would reject.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.operators.keyed import lookup_join, prevent_broadcast, stacked
from tillhouse.operators.ordering.chains import LINK, NEXT, find_preceding_links
from tillhouse.operators.ordering.replay import (
    BLOCK,
    EVENTS,
    OPENING,
    POSITION,
    Blocks,
    ReplayRule,
)
from tillhouse.operators.ordering.settling import (
    sort_and_deduplicate_groups,
    apply_decider,
)
from tillhouse.session import saved

MAX_FAILURES = 5
LOCK_MINUTES = 15

# Maximum number of blocks per account to scan in a single task.
MAX_HANDED_BLOCKS = 1_000

# The max-timestamp tree has a fan-out of 2**NODE_BITS.
NODE_BITS = 5

BEFORE_ALL_TIME = -(2**63)
AFTER_ALL_TIME = 2**63 - 1


class Lockout(ReplayRule):
    """Lock an account after ``max_failures`` failures, however far apart. Attempts while locked do not count.

    Events have a ``kind``, a timestamp ``at`` in microseconds, and ``password_ok``. Any kind other than ``login``
    clears the failure count and the lock.
    """

    key = "username"
    state = {
        "usable": ("boolean", False),
        "failures": ("bigint", 0),
        "lock_end": ("bigint", None),
    }

    def __init__(
        self, max_failures: int = MAX_FAILURES, lock_minutes: int = LOCK_MINUTES
    ) -> None:
        self.max_failures = max_failures
        self.lock_micros = timedelta(minutes=lock_minutes) // timedelta(microseconds=1)

    def step(self, state: Column, event: Column) -> Column:
        lockout = self.decision(
            "locked_out", state, failures=0, lock_end=event["at"] + self.lock_micros
        )
        return (
            when(
                event["kind"] != "login",
                self.decision("cleared", state, failures=0, lock_end=None),
            )
            .when(~state["usable"], self.decision("invalid", state))
            .when(event["at"] < state["lock_end"], self.decision("locked", state))
            .when(
                event["password_ok"],
                self.decision("success", state, failures=0, lock_end=None),
            )
            .when(state["failures"] >= self.max_failures - 1, lockout)
            .otherwise(self.decision("failed", state, failures=state["failures"] + 1))
        )

    def open_blocks(self, blocks: Blocks) -> DataFrame:
        last_block = blocks.rows.agg(F.max(BLOCK)).first()[0] or 0
        return (
            self._handed_on(blocks)
            if last_block < MAX_HANDED_BLOCKS
            else self._chained(blocks)
        )

    def _handed_on(self, blocks: Blocks) -> DataFrame:
        def clears_lock(event: Column) -> Column:
            return event["kind"] != "login"

        def get_effective_time(event: Column) -> Column:
            return coalesce(when(~clears_lock(event), event["at"]), lit(AFTER_ALL_TIME))

        relevant_events = F.filter(
            EVENTS, lambda event: clears_lock(event) | col(OPENING)["usable"]
        )
        inputs = {
            "first_state": col(OPENING),
            "times": transform(relevant_events, get_effective_time),
            "forgiving": transform(
                relevant_events,
                lambda event: clears_lock(event)
                | event["password_ok"].eqNullSafe(True),
            ),
        }
        sorted_blocks = sort_and_deduplicate_groups(
            blocks.rows.withColumns(inputs).select(self.key, BLOCK, *inputs),
            [self.key],
            [BLOCK],
        )
        state_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._types
        )
        decider_factory = partial(_LockoutState, self.max_failures, self.lock_micros)
        return apply_decider(
            sorted_blocks, [self.key], [BLOCK, *inputs], state_schema, decider_factory
        ).drop(*inputs)

    def _chained(self, blocks: Blocks) -> DataFrame:
        clears_lock = col("kind") != "login"
        usable = col(OPENING)["usable"]
        events = blocks.events.select(
            self.key,
            POSITION,
            usable.alias("usable"),
            when(clears_lock, AFTER_ALL_TIME).when(usable, col("at")).alias("latest"),
            (clears_lock | col("password_ok").eqNullSafe(True)).alias("forgives"),
        )
        lock_end = when(~col("forgives"), col("latest") + self.lock_micros).alias(
            "lock_end"
        )
        reset_states = events.select(
            self.key, POSITION, "usable", lit(0).alias("failures"), lock_end
        )
        links = self._with_next_renewal(
            stacked(blocks.starts, reset_states), self._time_tree(events)
        )

        link = col(LINK)
        new_failures = size(
            F.filter(
                link["counted"], lambda position: position < col(BLOCK) * blocks.size
            )
        )
        state_columns = {
            "usable": link["usable"],
            "failures": link["failures"] + new_failures,
            "lock_end": link["lock_end"],
        }
        return find_preceding_links(links, blocks).withColumns(state_columns)

    def _time_tree(self, events: DataFrame) -> DataFrame:
        """Build the max-timestamp tree, with ``children`` per ``level`` and ``node``. Level 0 children are events."""
        max_position = events.agg(F.max(POSITION)).first()[0] or 1
        levels = []
        children = sort_array(
            collect_list(struct(POSITION, "latest", "forgives"))
        ).alias("children")
        while max_position >> NODE_BITS * len(levels):
            nodes = saved(
                events.groupBy(
                    self.key, shiftright(POSITION, NODE_BITS).alias("node")
                ).agg(children)
            )
            levels.append(nodes.withColumn("level", lit(len(levels))))
            summary = {
                POSITION: col("node"),
                "latest": array_max("children.latest"),
                "forgives": lit(False),
            }
            events = nodes.withColumns(summary)
        return stacked(*levels)

    def _with_next_renewal(self, states: DataFrame, tree: DataFrame) -> DataFrame:
        """Add each state's ``NEXT`` reset position, and the positions of the attempts ``counted`` up to it.

        A search descends if a node has a child at or after ``cursor`` that reaches the lock expiry, and ascends if not.
        """
        level = col("level")
        candidates = col("late")
        counted = col("counted")
        remaining_attempts = greatest(self.max_failures - col("failures"), lit(1))

        def is_candidate(child: Column) -> Column:
            lock_end = coalesce("lock_end", lit(BEFORE_ALL_TIME))
            return (child[POSITION] >= col("cursor")) & (child["latest"] >= lock_end)

        reset_events = F.filter(
            candidates,
            lambda event, index: event["forgives"]
            | (size(counted) + index + 1 >= remaining_attempts),
        )
        should_descend = (level > 0) & (size(candidates) > 0)
        step_columns = {
            "counted": when(
                (level == 0) & candidates.isNotNull(),
                concat(counted, candidates[POSITION]),
            ).otherwise(counted),
            "level": when(should_descend, level - 1).when(
                candidates.isNotNull(), level + 1
            ),
            "cursor": when(
                should_descend, shiftleft(candidates[0][POSITION], NODE_BITS)
            ).otherwise(col("node") + 1),
        }
        initial_columns = {
            "counted": array().cast("array<bigint>"),
            "level": lit(0),
            "cursor": col(POSITION) + 1,
        }
        searches = states.withColumns(initial_columns)
        completed = []
        is_complete = col(NEXT).isNotNull() | level.isNull()
        while not completed or not searches.isEmpty():
            with_node = searches.withColumn("node", shiftright("cursor", NODE_BITS))
            first_candidates = F.slice(
                F.filter("children", is_candidate),
                1,
                least(remaining_attempts, lit(2**NODE_BITS)).cast("int"),
            )
            joined = lookup_join(
                with_node, prevent_broadcast(tree), [self.key, "level", "node"]
            ).withColumn("late", first_candidates)
            joined = joined.withColumn(
                NEXT, when(level == 0, get(reset_events, 0)[POSITION])
            )
            searches = saved(
                joined.withColumns(step_columns).select(
                    *states.columns, NEXT, *step_columns
                )
            )
            completed.append(searches.filter(is_complete))
            searches = searches.filter(~is_complete)
        return stacked(*completed).drop("level", "cursor")


class _LockoutState:
    """Track one account's failure count and lock across consecutive blocks."""

    def __init__(self, max_failures: int, lock_micros: int, _key: tuple) -> None:
        self._max_failures = max_failures
        self._lock_micros = lock_micros
        self._state = None

    def __call__(
        self, block: int, first_state: tuple, times: np.ndarray, forgiving: np.ndarray
    ) -> tuple:
        """Apply a block's events and return the state at the start of that block."""
        usable, failures, lock_end = initial_state = (
            self._state if block else first_state
        )
        for event_time, clears_failures in zip(times.tolist(), forgiving.tolist()):
            if lock_end is None or event_time >= lock_end:
                failures += 1
                if clears_failures or failures >= self._max_failures:
                    failures = 0
                    lock_end = (
                        None
                        if clears_failures or event_time == AFTER_ALL_TIME
                        else event_time + self._lock_micros
                    )
        self._state = usable, failures, lock_end
        return initial_state
