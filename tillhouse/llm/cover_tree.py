"""Cover trees (Beygelzimer, Kakade and Langford, 2006) over unit vectors, with dual-tree traversal.

The metric is chord distance between unit vectors, which satisfies the triangle inequality, unlike cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import offsets, concat_ranges, slices
from tillhouse.llm.vectors import normalize_rows, rescale_rows

# Margin required to accept or prune a node pair from its distance bounds. It far exceeds any rounding error.
TOLERANCE = 1e-5

# Margin required to decide a pair from a single-precision cosine.
COARSE_TOLERANCE = 1e-3

# Number of cosine matrix rows, and of node pairs, processed per batch.
ROW_BATCH_SIZE = 256
PAIR_BATCH_SIZE = 16_384

NodePairs = tuple[np.ndarray, np.ndarray]


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored in breadth-first order, with node 0 as the root and each node's children contiguous.

    A node covers ``size`` consecutive ``points`` beginning at ``start``. The first point is the centre of both the
    node and its first child. All of the node's points lie within ``radius`` of that centre.
    """

    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, max_cover_radius: float
    ) -> tuple[CoverTree, np.ndarray]:
        """Build a tree and return it with the permutation that puts ``vectors`` in tree order.

        The cover radius is at most ``max_cover_radius`` for the root's children, and at least halves at each level below.
        """
        unit_vectors = normalize_rows(vectors)
        order = np.arange(len(vectors))
        nodes = [(0, len(vectors), max_cover_radius)]
        radii = []
        child_counts = []
        for start, size, cover_radius in nodes:
            if size == 1:
                radii.append(0.0)
                child_counts.append(0)
                continue
            members = order[start : start + size]
            radius = np.linalg.norm(
                unit_vectors[members] - unit_vectors[members[0]], axis=1
            ).max()
            while cover_radius >= max(radius, TOLERANCE):
                cover_radius /= 2
            assignments = (
                _assign_to_centres(unit_vectors[members], cover_radius)
                if cover_radius >= TOLERANCE
                else np.arange(size)
            )
            members[:] = members[np.argsort(assignments, kind="stable")]
            sizes = np.unique(assignments, return_counts=True)[1]
            nodes.extend(
                (start + offset, count, cover_radius / 2)
                for offset, count in zip(offsets(sizes).tolist(), sizes.tolist())
            )
            radii.append(radius)
            child_counts.append(len(sizes))
        starts, sizes, _ = map(np.array, zip(*nodes))
        return (
            cls(vectors[order], starts, sizes, np.array(radii), np.array(child_counts)),
            order,
        )

    def top_nodes(self, cover_radius: float = 0.0) -> np.ndarray:
        """Return the root's children, or the root itself if its radius is at most ``cover_radius``."""
        return (
            np.array([0])
            if self.radius[0] <= cover_radius
            else np.arange(1, self.children[0] + 1)
        )


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[NodePairs]:
    """Yield node pairs covering all point pairs, one point per tree, with cosine similarity of at least ``threshold``.

    Every point under one node matches every point under the other, and each point pair is covered exactly once.
    A node pair is pruned or accepted as a whole if the radii allow; otherwise the node with the larger radius is expanded.
    """
    max_distance = chord_distance(threshold)
    left_points = rescale_rows(left.points)
    right_points = rescale_rows(right.points)
    left_sq_norms = _rowwise_dot(left_points, left_points)
    right_sq_norms = _rowwise_dot(right_points, right_points)
    left_first_child = 1 + offsets(left.children)
    right_first_child = 1 + offsets(right.children)

    def visit(a: np.ndarray, b: np.ndarray) -> Iterator[NodePairs]:
        p, q = left.start[a], right.start[b]
        cosine = _rowwise_dot(left_points[p], right_points[q]) / np.sqrt(
            left_sq_norms[p] * right_sq_norms[q]
        )
        distance = chord_distance(cosine)
        radius_sum = left.radius[a] + right.radius[b]
        are_leaves = (left.size[a] == 1) & (right.size[b] == 1)
        is_linked = np.where(
            are_leaves,
            cosine >= threshold,
            distance + radius_sum <= max_distance - TOLERANCE,
        )
        yield a[is_linked], b[is_linked]

        is_undecided = (
            ~is_linked
            & ~are_leaves
            & (distance - radius_sum <= max_distance + TOLERANCE)
        )
        a, b = a[is_undecided], b[is_undecided]
        expand_left = (left.radius[a] > right.radius[b]) | (right.size[b] == 1)
        child_counts = np.where(expand_left, left.children[a], right.children[b])
        first_children = np.where(
            expand_left, left_first_child[a], right_first_child[b]
        )
        for batch in slices(child_counts, PAIR_BATCH_SIZE):
            children = concat_ranges(first_children[batch], child_counts[batch])
            is_left, repeated_a, repeated_b = (
                np.repeat(values[batch], child_counts[batch])
                for values in (expand_left, a, b)
            )
            yield from visit(
                np.where(is_left, children, repeated_a),
                np.where(is_left, repeated_b, children),
            )

    for pairs in _top_level_candidate_pairs(left, right, max_distance):
        yield from visit(*pairs)


def find_candidate_ball_pairs(
    left_centres: np.ndarray,
    left_radii: np.ndarray,
    right_centres: np.ndarray,
    right_radii: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the pairs of balls that may lie within ``max_distance``, with the approximate cosine of their centres.

    Centres must be unit vectors. There are many pairs to test, so this uses single-precision matrix products.
    """
    left_centres = left_centres.astype(np.float32)
    right_centres = right_centres.astype(np.float32)
    max_radius = right_radii.max(initial=0)
    for row_start in range(0, len(left_centres), ROW_BATCH_SIZE):
        cosines = left_centres[row_start : row_start + ROW_BATCH_SIZE] @ right_centres.T
        max_centre_distance = (
            max_distance
            + left_radii[row_start : row_start + ROW_BATCH_SIZE]
            + max_radius
        )
        min_cosine = (1 - max_centre_distance**2 / 2 - COARSE_TOLERANCE).astype(
            np.float32
        )
        candidates = np.flatnonzero(cosines >= min_cosine[:, None])
        for start in range(0, len(candidates), PAIR_BATCH_SIZE):
            row, column = np.divmod(
                candidates[start : start + PAIR_BATCH_SIZE], len(right_centres)
            )
            yield row_start + row, column, cosines[row, column].astype(np.float64)


def _top_level_candidate_pairs(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[NodePairs]:
    """Yield the pairs of top-level nodes that may contain a matching pair of points."""
    left_nodes = left.top_nodes()
    right_nodes = right.top_nodes()
    left_centres = normalize_rows(left.points[left.start[left_nodes]])
    right_centres = normalize_rows(right.points[right.start[right_nodes]])
    for row, column, _ in find_candidate_ball_pairs(
        left_centres,
        left.radius[left_nodes],
        right_centres,
        right.radius[right_nodes],
        max_distance,
    ):
        yield left_nodes[row], right_nodes[column]


def _assign_to_centres(unit_vectors: np.ndarray, cover_radius: float) -> np.ndarray:
    """Assign each point to the first centre within ``cover_radius``, making it a new centre if there is none."""
    assignments = np.full(len(unit_vectors), -1)
    while len(unassigned := np.flatnonzero(assignments < 0)):
        candidates = unassigned[:ROW_BATCH_SIZE]
        for point, is_near in zip(
            candidates,
            unit_vectors[candidates] @ unit_vectors[unassigned].T
            >= 1 - cover_radius**2 / 2,
        ):
            if assignments[point] < 0:
                neighbours = unassigned[is_near]
                assignments[neighbours[assignments[neighbours] < 0]] = assignments[
                    point
                ] = point
    return assignments


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
