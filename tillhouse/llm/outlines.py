"""Prune or link pairs of cover tree nodes from different blocks using only their bounding balls.

A node's bounding ball encloses its points and has its centre quantized to int8. Balls are partitioned into tiles
(the ``sheet`` column), and each task compares one pair of tiles. Distant pairs of balls are pruned, and pairs that
are close and small enough are fully linked. Only the remaining pairs need their points shuffled for comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit, pmod

from tillhouse.llm.batches import offsets
from tillhouse.llm.columns import explode_range
from tillhouse.llm.components import min_id_per_component, union_components
from tillhouse.llm.cover_tree import (
    COARSE_TOLERANCE,
    TOLERANCE,
    chord_distance,
    find_candidate_ball_pairs,
)
from tillhouse.llm.vectors import normalize_rows

DECISION_COLUMNS = ("node", "reached", "leader", "partner")


def compute_bounding_balls(
    points: np.ndarray, sizes: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return a centre and radius for each contiguous group of points. Radii are measured from the quantized centres."""
    unit_vectors = normalize_rows(points)
    starts = offsets(sizes)[:-1]
    sums = np.add.reduceat(unit_vectors, starts)
    sums = np.where(sums.any(axis=1, keepdims=True), sums, unit_vectors[starts])
    centres = np.rint(sums / np.abs(sums).max(axis=1, keepdims=True) * 127).astype(
        np.int8
    )
    distances = np.linalg.norm(
        unit_vectors - np.repeat(normalize_rows(centres.astype(float)), sizes, axis=0),
        axis=1,
    )
    return [centre.tobytes() for centre in centres], np.maximum.reduceat(
        distances, starts
    )


def join_bounding_balls(
    balls: DataFrame, threshold: float, nodes_per_tile: int
) -> DataFrame:
    """Classify all cross-block pairs of bounding balls (``node``, ``block``, ``centre``, ``radius``, ``rows``).

    A row with a ``partner`` means the points of ``node`` must be compared with those that the partner block sends
    in return. In a row with a null ``partner``, ``reached`` is the number of additional rows matched by each of the
    node's points, and ``leader`` is the representative node of the resulting connected component. A node may have
    several rows of either kind. Each tile holds about ``nodes_per_tile`` balls.
    """
    num_tiles = balls.count() // nodes_per_tile + 1
    tile_id = pmod("block", lit(num_tiles)).alias("sheet")
    replicated = balls.select(
        "node",
        "block",
        "centre",
        "radius",
        "rows",
        tile_id,
        explode_range(num_tiles).alias("other"),
    )
    replicated = replicated.withColumn(
        "meeting", least("sheet", "other") * num_tiles + greatest("sheet", "other")
    )

    def classify_pairs(table: pa.Table) -> pa.Table:
        return _TilePair(table, float(chord_distance(threshold))).rulings()

    return (
        replicated.drop("other")
        .groupBy("meeting")
        .applyInArrow(
            classify_pairs, ", ".join(f"{name} bigint" for name in DECISION_COLUMNS)
        )
    )


class _TilePair:
    """The bounding balls of two tiles, or of one tile paired with itself."""

    def __init__(self, table: pa.Table, max_distance: float) -> None:
        self._reach = max_distance
        self._nodes, self._radii, self._rows, self._sheets = (
            table[name].to_numpy() for name in ("node", "radius", "rows", "sheet")
        )
        self._blocks, self._block = np.unique(
            table["block"].to_numpy(), return_inverse=True
        )
        quantized_centres = np.frombuffer(
            b"".join(table["centre"].to_pylist()), np.int8
        ).reshape(len(table), -1)
        self._centres = normalize_rows(quantized_centres.astype(np.float32))

    def rulings(self) -> pa.Table:
        """Return the :func:`join_bounding_balls` rows for this tile pair.

        Linked pairs are never materialized in full. They are recomputed once the point comparisons are known.
        """
        left, right = (
            np.flatnonzero(self._sheets == tile_id)
            for tile_id in (self._sheets.min(), self._sheets.max())
        )
        comparison_keys, has_link = [np.zeros(0, np.int64)], np.zeros(
            len(self._nodes), bool
        )
        for a, b, is_linked in self._pairs(left, right):
            has_link[a[is_linked]] = has_link[b[is_linked]] = True
            comparison_keys.append(
                np.unique(
                    [self._visit(a, b)[~is_linked], self._visit(b, a)[~is_linked]]
                )
            )
        comparison_keys = np.unique(np.concatenate(comparison_keys))

        def needs_comparison(keys: np.ndarray) -> np.ndarray:
            return np.searchsorted(comparison_keys, keys) < np.searchsorted(
                comparison_keys, keys, "right"
            )

        match_counts = np.zeros(len(self._nodes), np.int64)
        components = np.arange(len(self._nodes))
        for a, b, _ in self._pairs(left[has_link[left]], right[has_link[right]]):
            # Avoid double counting: nodes sent to each other's block are counted there, whichever pair required it.
            count_here = ~(
                needs_comparison(self._visit(a, b))
                & needs_comparison(self._visit(b, a))
            )
            a, b = a[count_here], b[count_here]
            np.add.at(match_counts, np.append(a, b), self._rows[np.append(b, a)])
            union_components(components, a, b)

        link_columns = [
            self._nodes,
            match_counts,
            min_id_per_component(self._nodes, components),
            pa.nulls(len(components), pa.int64()),
        ]
        node_indices, block_indices = np.divmod(comparison_keys, len(self._blocks))
        comparison_columns = [
            self._nodes[node_indices],
            np.zeros_like(node_indices),
            self._nodes[node_indices],
            self._blocks[block_indices],
        ]
        return pa.concat_tables(
            [
                pa.table(link_columns, DECISION_COLUMNS).filter(match_counts > 0),
                pa.table(comparison_columns, DECISION_COLUMNS),
            ]
        )

    def _pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield cross-block candidate pairs, with a mask of those whose points are all guaranteed to be linked."""
        centres = self._centres
        radii = self._radii
        max_distance = self._reach
        for row, column, cosine in find_candidate_ball_pairs(
            centres[left], radii[left], centres[right], radii[right], max_distance
        ):
            a, b = left[row], right[column]
            radius_sum = radii[a] + radii[b]
            is_unique_pair = (self._sheets[a] != self._sheets[b]) | (
                self._block[a] < self._block[b]
            )
            is_candidate = is_unique_pair & (
                chord_distance(cosine + COARSE_TOLERANCE) - radius_sum
                <= max_distance + TOLERANCE
            )
            yield a[is_candidate], b[is_candidate], (
                chord_distance(cosine - COARSE_TOLERANCE) + radius_sum
                <= max_distance - TOLERANCE
            )[is_candidate]

    def _visit(self, source: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Encode a source node and the target node's block as a single integer key."""
        return source * len(self._blocks) + self._block[target]
