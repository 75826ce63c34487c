"""Connected components, either distributed over an edge table or in memory within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.keyed import lookup_join
from tillhouse.session import IterativeCheckpoint, checkpoint_to_parquet

LINKS_SCHEMA = "id bigint, leader bigint"


def connected_components(links_df: DataFrame) -> DataFrame:
    """Given edges between ``id`` and ``leader``, return each id with its component's minimum id as ``leader``.

    The minimum ids themselves are omitted. Alternates large-star and small-star steps (Kiveris et al.,
    2014), which never increases the edge count and roughly halves path lengths per iteration. Each step is a
    partial aggregation and a join, so the edges of a high-degree node are never collected in one task.
    """
    oriented_df = links_df.select(
        greatest("id", "leader").alias("id"), least("id", "leader").alias("leader")
    )
    edges_df = checkpoint_to_parquet(
        oriented_df.filter(col("id") != col("leader")).distinct()
    )
    checkpoint = IterativeCheckpoint()
    while not _is_star_forest(edges_df):
        edges_df = checkpoint.replace(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("id").agg(F.min("leader")).toDF("leader", "lowest")
    )
    return lookup_join(edges_df, min_neighbour_df, "leader").select(
        "id", coalesce("lowest", "leader").alias("leader")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(
        edges_df, edges_df.groupBy("id").agg(F.min("leader").alias("lowest")), "id"
    )
    source_id = when(col("leader") == col("lowest"), col("id")).otherwise(col("leader"))
    return joined_df.select(
        source_id.alias("id"), col("lowest").alias("leader")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a leader has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("leader", "id")).alias("is_led", "node")
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        ((F.max("is_led") == 1) & (count("*") > 1)).alias("tangled")
    )
    return not node_flags_df.agg(bool_or("tangled")).first()[0]


def union_components(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of indices in place, so that ``parent`` again maps each index to the smallest in its component."""
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent[:] = grandparent


def min_id_per_component(ids: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Return, for each index, the minimum id among the indices with the same ``parent``."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, parent, ids)
    return min_ids[parent]
