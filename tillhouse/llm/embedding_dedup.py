"""Exact near-duplicate grouping of embeddings using dual-tree traversal of cover trees.

Nearby vectors are partitioned into the same blocks, and each block's cover tree is traversed against itself. Across
blocks, Spark first joins the top-level nodes by centre and radius only. Points are shuffled only for the node pairs
that remain undecided, whose trees are then traversed. Tasks emit only counts and the edges that connect components.

The top-level join is quadratic in the number of nodes. That is the number of clusters for clustered data, and the
number of vectors for uniformly distributed data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit
from pyspark.sql.types import StructType

from tillhouse.llm.batches import offsets
from tillhouse.llm.components import (
    connected_components,
    min_id_per_component,
    union_components,
)
from tillhouse.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    chord_distance,
    find_linked_node_pairs,
)
from tillhouse.llm.outlines import join_bounding_balls, compute_bounding_balls
from tillhouse.llm.vector_blocks import in_blocks
from tillhouse.llm.vectors import as_matrix, count_and_width, filter_valid_vectors
from tillhouse.operators.keyed import lookup_join, stacked
from tillhouse.session import checkpoint_to_parquet, saved

# A bounding ball takes about a quarter of the bytes of a vector, so a batch of balls holds this many blocks' worth of rows.
SHEET_BLOCKS = 4

MATCHES_SCHEMA = "id bigint, reached bigint, leader bigint"


def embedding_groups(
    embeddings_df: DataFrame, threshold: float = 0.9, block_rows: int = 8192
) -> DataFrame:
    """Link exactly those rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns for each row ``vec_id``, ``n_links`` (the number of other ids directly linked to it), ``component_id`` (the minimum
    id in its connected component) and ``kept`` (whether that is its own id). A task holds two blocks of about ``block_rows`` rows.

    Vectors that are null, zero, or contain a null or non-finite element have no links. Rows with a null id have
    no links or component and are kept. Rows with the same id are deduplicated to the smallest valid vector
    and get the same result. Shorter vectors are zero-padded. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vectors_df = (
        filter_valid_vectors(embeddings_df)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    distinct_df = checkpoint_to_parquet(
        vectors_df.groupBy("vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    matches_df = checkpoint_to_parquet(
        _find_similarity_links(distinct_df, threshold, block_rows)
    )

    link_counts_df = matches_df.groupBy("id").agg(
        (F.sum("reached") - 1).alias("n_links")
    )
    components_df = lookup_join(
        link_counts_df, connected_components(matches_df.select("id", "leader")), "id"
    )
    by_vector_df = distinct_df.join(components_df, "id").select(
        "vector", "n_links", coalesce("leader", "id").alias("leader")
    )
    linked_df = lookup_join(
        vectors_df, by_vector_df.filter(col("n_links") > 0), "vector", "inner"
    ).drop("vector")
    component_id = coalesce("leader", "id")
    return lookup_join(
        embeddings_df.select(col("vec_id").cast("bigint").alias("id")), linked_df, "id"
    ).select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _find_similarity_links(
    distinct_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return one or more rows per ``id``, each with a partial match count (``reached``) and a ``leader`` linking it to those matches."""
    count, dim = count_and_width(distinct_df)
    blocked_df = in_blocks(
        distinct_df, count, dim, block_rows, tight=float(chord_distance(threshold)) / 2
    )
    points_df = saved(_link_within_blocks(blocked_df, dim, threshold))
    ball_matches_df = saved(
        join_bounding_balls(
            points_df.filter(col("centre").isNotNull()),
            threshold,
            SHEET_BLOCKS * block_rows,
        )
    )

    linked_df = ball_matches_df.filter(col("partner").isNull())
    node_totals_df = linked_df.groupBy("node").agg(F.sum("reached").alias("reached"))
    member_links_df = (
        points_df.select("id", "node")
        .join(node_totals_df, "node")
        .withColumnRenamed("node", "leader")
    )
    node_links_df = linked_df.select(
        col("node").alias("id"), lit(0).alias("reached"), "leader"
    )

    def traverse_block_pair(table: pa.Table) -> pa.Table:
        is_left = table["block"].to_numpy() == table["left"].to_numpy()
        matches = _find_tree_links(
            [
                _build_cover_tree(table.filter(side), dim, threshold)
                for side in (is_left, ~is_left)
            ],
            threshold,
        )
        return matches.filter(matches["reached"].to_numpy() > 0)

    undecided_df = ball_matches_df.filter(col("partner").isNotNull()).select(
        "node", "partner"
    )
    candidates_df = points_df.select(*blocked_df.columns, "node").join(
        undecided_df, "node"
    )
    paired_df = candidates_df.withColumns(
        {"left": least("block", "partner"), "right": greatest("block", "partner")}
    )
    cross_block_df = (
        paired_df.drop("node", "partner")
        .groupBy("left", "right")
        .applyInArrow(traverse_block_pair, MATCHES_SCHEMA)
    )
    return stacked(
        points_df.select(*cross_block_df.columns),
        member_links_df,
        node_links_df,
        cross_block_df,
    )


def _link_within_blocks(blocked_df: DataFrame, dim: int, threshold: float) -> DataFrame:
    """Add each point's within-block match count and leader, and its top-level ``node``.

    A node is identified by the id of its first point, whose row also holds the node's ``centre``, ``radius`` and ``rows``.
    """
    added_schema = StructType.fromDDL(
        "reached bigint, leader bigint, node bigint, centre binary, radius double, rows bigint"
    )

    def traverse_block(table: pa.Table) -> pa.Table:
        tree, table = _build_cover_tree(table, dim, threshold)
        top_nodes = tree.top_nodes(chord_distance(threshold))
        starts = tree.start[top_nodes]
        sizes = tree.size[top_nodes]
        node_indices = np.repeat(np.arange(len(top_nodes)), sizes)
        first_point_nodes = pa.array(
            node_indices, mask=starts[node_indices] != np.arange(len(node_indices))
        )
        bounding_balls = *compute_bounding_balls(tree.points, sizes), np.add.reduceat(
            table["copies"].to_numpy(), starts
        )
        columns = [
            *_find_tree_links([(tree, table)], threshold).columns[1:],
            table["id"].take(starts[node_indices]),
        ]
        columns += (
            pa.array(values).take(first_point_nodes) for values in bounding_balls
        )
        return pa.table(
            [*table.columns, *columns], [*table.column_names, *added_schema.names]
        )

    return blocked_df.groupBy("block").applyInArrow(
        traverse_block, StructType([*blocked_df.schema, *added_schema])
    )


def _build_cover_tree(
    points: pa.Table, dim: int, threshold: float
) -> tuple[CoverTree, pa.Table]:
    """Build a cover tree that is independent of input order, and return it with the rows in tree order."""
    points = points.sort_by("id")
    tree, order = CoverTree.build(
        as_matrix(points["vector"], dim),
        max(float(chord_distance(threshold)), TOLERANCE),
    )
    return tree, points.take(order)


def _find_tree_links(
    sides: list[tuple[CoverTree, pa.Table]], threshold: float
) -> pa.Table:
    """Traverse two trees, or one against itself, without enumerating the point pairs under linked nodes."""
    ids, copies = (
        np.concatenate([table[name].to_numpy() for _, table in sides])
        for name in ("id", "copies")
    )
    left, right = sides[0][0], sides[-1][0]
    right_offset = len(ids) - len(right.points)
    row_offsets = offsets(copies)
    # Difference arrays update a whole range of points by marking only its start and end.
    count_deltas = np.zeros(len(ids) + 1, np.int64)
    link_deltas = np.zeros(len(ids) + 1, np.int64)
    parent = np.arange(len(ids))
    for a, b in find_linked_node_pairs(left, right, threshold):
        left_ranges = left.start[a], left.start[a] + left.size[a]
        right_ranges = (
            right.start[b] + right_offset,
            right.start[b] + right_offset + right.size[b],
        )
        # Within a single block, the traversal already yields every point pair in both directions.
        for (start, end), (other_start, other_end) in [
            (left_ranges, right_ranges),
            (right_ranges, left_ranges),
        ][: len(sides)]:
            _add_to_ranges(
                count_deltas,
                start,
                end,
                row_offsets[other_end] - row_offsets[other_start],
            )
            _add_to_ranges(link_deltas, start, end - 1, 1)
            _add_to_ranges(link_deltas, other_start, other_end - 1, 1)
        union_components(parent, left_ranges[0], right_ranges[0])
    linked_to_next = np.flatnonzero(np.cumsum(link_deltas))
    union_components(parent, linked_to_next, linked_to_next + 1)
    return pa.table(
        {
            "id": ids,
            "reached": np.cumsum(count_deltas)[:-1],
            "leader": min_id_per_component(ids, parent),
        }
    )


def _add_to_ranges(
    deltas: np.ndarray, starts: np.ndarray, ends: np.ndarray, amounts: np.ndarray | int
) -> None:
    np.add.at(deltas, starts, amounts)
    np.subtract.at(deltas, ends, amounts)
