"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each node is merged into its first neighbour in a random order, which roughly halves a path and reduces a star to one
node. The contracted graph is solved recursively until it is small enough for a single task. Each step is a partial
aggregate or a join, so the edges of a high-degree node are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.keyed import lookup_join
from tillhouse.operators.ordering.slices import min_rows
from tillhouse.session import saved

# A graph with at most this many edges is solved in a single task, however low the hot-key threshold is set.
MIN_SHARED_LINKS = 64


def node(kind: str, value: Column | str) -> Column:
    """Hash a kind and value to a node id, or null for a null value. A hash collision merges the two components."""
    return when(isnotnull(value), xxhash64(lit(kind), value))


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge list. A component's id is one of its nodes.

    Edges with a null endpoint are ignored, and nodes with no edge to another node are omitted.
    """
    valid_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = saved(
        valid_edges.select(least("one", "other"), greatest("one", "other"))
        .toDF("one", "other")
        .distinct()
    )
    if edges.count() <= max(MIN_SHARED_LINKS, min_rows(edges)):
        return saved(
            edges.coalesce(1).mapInArrow(_union_find, "node bigint, component bigint")
        )

    def get_priority(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(depth)).alias("draw"), col(endpoint).alias("node")
        )

    incident_edges = edges.select(
        explode(array("one", "other")).alias("node"), "one", "other"
    )
    labels = saved(
        incident_edges.groupBy("node").agg(
            F.min(least(get_priority("one"), get_priority("other")))["node"].alias(
                "component"
            )
        )
    )
    contracted = map_to_components(
        map_to_components(edges, "one", labels), "other", labels
    )
    return saved(
        map_to_components(
            labels, "component", connected_components(contracted, depth + 1)
        )
    )


def map_to_components(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``node_col`` with their component ids. Unmatched nodes are left unchanged."""
    joined = lookup_join(df, labels.toDF(node_col, "_component"), node_col)
    return joined.withColumn(node_col, coalesce("_component", node_col)).select(
        *df.columns
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node_id: int) -> int:
        while (parent := parents.setdefault(node_id, node_id)) != node_id:
            parents[node_id], node_id = parents[parent], parent
        return node_id

    for batch in batches:
        for src, dst in zip(*batch.to_pydict().values()):
            parents[find_root(src)] = find_root(dst)
    node_ids = list(parents)
    yield pa.record_batch(
        [pa.array(ids, pa.int64()) for ids in (node_ids, map(find_root, node_ids))],
        ["node", "component"],
    )
