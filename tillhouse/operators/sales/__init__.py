"""Sales analysis: rankings, trends, summaries, estimates and models.

Names are grouped by exact match. Sales with a null name or date do not form a separate group, but are
included in grand totals. Monetary values are summed as decimals, so results do not depend on partitioning.
"""
