"""Point-in-time pagination of lists that change over time, without replaying any list.

Every item that ever appears in a list has a fixed ``position`` in a global order. Each request descends a tree over
those positions: running totals give the item count of each child node as of the request, and therefore which children
contain its page. The cost is the number of changes and requests times the tree depth, regardless of the page offset.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    shiftright,
    stack,
    struct,
)

from tillhouse.operators.keyed import ColumnNames, as_list, lookup_join, stacked
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import saved

# Each tree node has at most 2**MAX_LEVEL_BITS children.
MAX_LEVEL_BITS = 5


@dataclass(frozen=True)
class Pages:
    """Pagination results, keyed by request ``seq``.

    Attributes:
        totals: The ``total`` item count of each request's list. Empty lists have no row.
        shown: The items on each page, with their ``position`` and zero-based ``rank`` in the list.
    """

    totals: DataFrame
    shown: DataFrame


def pages_as_of(
    requests: DataFrame, intervals: DataFrame, key: ColumnNames, page_size: int
) -> Pages:
    """For each request, return up to ``page_size`` items of the list identified by ``key``, from offset ``skip``.

    An interval adds its ``weight`` to a list ``position`` from ``seq`` until ``end_seq``, if set. A request may have
    several rows with the same ``seq``, in which case those lists are merged. The weights of a position must sum to 1
    while it is visible to a request, and to 0 otherwise.
    """
    key, weight = as_list(key), col("weight")
    endpoints = stack(lit(2), "seq", weight, "end_seq", -weight).alias("seq", "weight")
    changes = saved(intervals.select(*key, "position", endpoints).dropna(subset="seq"))
    position_bits = max(
        1, (changes.agg(F.max("position")).first()[0] or 0).bit_length()
    )
    level_bits = ceil(position_bits / ceil(position_bits / MAX_LEVEL_BITS))

    node = col("node")
    rank = col("rank")
    size = col("size")
    skip = col("skip")
    parent_key = [*key, "parent"]
    sibling_offset = (
        F.sum(size).over(Window.partitionBy("seq", "rank").orderBy("node")) - size
    )
    zero = lit(0).cast("bigint")
    frontier = requests.select(
        *key, "seq", "skip", zero.alias("parent"), zero.alias("rank")
    )
    levels = []
    for shift in reversed(range(0, position_bits, level_bits)):
        # Keep only the changes under a frontier node, and expand each request only to children that have changes.
        node_cols = {
            "node": shiftright("position", shift),
            "parent": shiftright("position", shift + level_bits),
        }
        pruned = lookup_join(
            changes.withColumns(node_cols),
            saved(frontier.select(*parent_key).distinct()),
            parent_key,
            "left_semi",
        )
        deltas = saved(
            pruned.groupBy(*parent_key, "node", "seq")
            .agg(F.sum(weight).alias("weight"))
            .filter(weight != 0)
        )
        children = deltas.groupBy(*parent_key).agg(collect_set(node).alias("node"))
        log = stacked(
            deltas,
            saved(lookup_join(frontier, children, parent_key)).withColumn(
                "node", explode(node)
            ),
        )
        with_sizes = (
            SkewAwareWindow.of(log, [*key, "node"], ["seq", weight.isNull()])
            .with_total("size", weight)
            .rows
        )
        non_empty = (
            with_sizes.filter(weight.isNull() & (size > 0))
            .repartition("seq")
            .groupBy("seq", "skip", "rank", "node")
        )
        nodes = non_empty.agg(
            F.sum(size).alias("size"), collect_list(struct(*key)).alias("lists")
        )
        levels.append(saved(nodes.withColumn("rank", rank + sibling_offset)))
        on_page = levels[-1].filter((rank - skip < page_size) & (rank + size > skip))
        frontier = on_page.select(
            inline("lists"), "seq", "skip", node.alias("parent"), "rank"
        )
    return Pages(
        totals=levels[0].groupBy("seq").agg(F.sum(size).alias("total")),
        shown=on_page.select("seq", node.alias("position"), "rank"),
    )
