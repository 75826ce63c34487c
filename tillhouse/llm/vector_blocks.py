"""Partition vectors into blocks of bounded size, so that nearby vectors usually share a block.

Cells are split recursively around farthest-first pivots, chosen from a bounded sample of each cell. Pivot choice
affects how much a search over the blocks can prune, but never its results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillhouse.llm.batches import cell
from tillhouse.llm.columns import explode_range, uniform
from tillhouse.llm.cover_tree import TOLERANCE, chord_distance
from tillhouse.llm.vectors import as_matrix, normalize_rows
from tillhouse.operators.keyed import lookup_join, stacked
from tillhouse.session import saved

# Maximum number of pivots per cell, and the approximate size of the sample they are chosen from.
MAX_PIVOTS, PIVOT_SAMPLE = 512, 4096

MAX_LEVELS = 6


def in_blocks(
    vectors: DataFrame, count: int, width: int, block_rows: int, tight: float
) -> DataFrame:
    """Assign each of ``count`` rows, with a unique ``id`` and a ``vector``, to a ``block`` of about ``block_rows`` rows.

    A cell is split again while more than ``2 * block_rows`` of its vectors exceed chord distance ``tight`` from its
    pivot. The resulting cells are hash-partitioned, so a large cluster of near-duplicates also spans many blocks.
    """
    sized = vectors.withColumns({"cell": lit(0).cast("bigint"), "size": lit(count)})
    leaves = []
    for _ in range(MAX_LEVELS if count > block_rows else 0):
        assigned = saved(_split_cells(sized, vectors.schema, width, block_rows))
        needs_split = count_if(col("distance") > tight) > 2 * block_rows
        cell_stats = saved(
            assigned.groupBy("cell").agg(
                F.count("*").alias("size"), needs_split.alias("is_loose")
            )
        )
        sized = lookup_join(assigned, cell_stats, "cell", "inner")
        if cell_stats.filter("is_loose").isEmpty():
            break
        leaves.append(sized.filter(~col("is_loose")))
        sized = sized.filter("is_loose")
    return stacked(*leaves, sized).select(
        *vectors.columns, xxhash64("cell", _part(block_rows)).alias("block")
    )


def _part_count(block_rows: int) -> Column:
    return ceil(col("size") / block_rows)


def _part(block_rows: int) -> Column:
    return pmod(xxhash64("id", "cell"), _part_count(block_rows))


def _split_cells(
    sized: DataFrame, base_schema: StructType, width: int, block_rows: int
) -> DataFrame:
    """Reassign each row to the ``cell`` of the nearest pivot in its current cell, and add the ``distance`` to it."""

    def select_pivots(sample: pa.Table) -> pa.Table:
        num_pivots = min(sample["size"][0].as_py() // block_rows + 1, MAX_PIVOTS)
        selected = _select_farthest_pivots(
            normalize_rows(as_matrix(sample.sort_by("id")["vector"], width)), num_pivots
        )
        return sample.select(["cell", "size"])[:1].append_column(
            "pivots", pa.array([selected.ravel()])
        )

    def assign_nearest_pivot(rows: pa.Table, pivot_table: pa.Table) -> pa.Table:
        cosines = (
            normalize_rows(as_matrix(rows["vector"], width))
            @ cell(pivot_table, "pivots").reshape(-1, width).T
        )
        rows = rows.select([*base_schema.names, "cell"]).append_column(
            "pivot", pa.array(cosines.argmax(axis=1))
        )
        return rows.append_column(
            "distance", pa.array(chord_distance(cosines.max(axis=1)))
        )

    sample = sized.filter(uniform("cell", "id") * col("size") < PIVOT_SAMPLE)
    sample = sample.select("cell", col("size").cast("bigint"), "id", "vector")
    pivots = sample.groupBy("cell").applyInArrow(
        select_pivots, "cell bigint, size bigint, pivots array<double>"
    )
    grouped_pivots = pivots.withColumn(
        "part", explode_range(_part_count(block_rows))
    ).groupBy("cell", "part")
    grouped_rows = sized.withColumn("part", _part(block_rows)).groupBy("cell", "part")
    new_fields = StructType.fromDDL("cell bigint, pivot bigint, distance double")
    assigned = grouped_rows.cogroup(grouped_pivots).applyInArrow(
        assign_nearest_pivot, StructType([*base_schema, *new_fields])
    )
    return assigned.withColumn("cell", xxhash64("cell", "pivot")).drop("pivot")


def _select_farthest_pivots(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` pivots from the unit vectors by farthest-first traversal."""
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf)
    while len(selected) < count and chord_distance(max_similarity.min()) > TOLERANCE:
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]
