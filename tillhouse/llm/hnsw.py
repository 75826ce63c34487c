"""Per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for inner product search.

Nodes arrive in random order and each layer holds a prefix of them, so a layer is a single fixed-width adjacency
array. Searches and insertions run in batches so that NumPy can vectorize them.
"""

from __future__ import annotations

import numpy as np

NO_NODE = -1
BATCH_SIZE = 512

# Number of beam nodes expanded per search step, and the beam width above the base layer.
STRIDE = 4
UPPER_BEAM_WIDTH = 16


def empty_layers(node_count: int, max_degree: int) -> list[np.ndarray]:
    """Allocate empty adjacency arrays from the base layer up, each with ``max_degree`` times fewer nodes than the last."""
    layers = [np.full((node_count, 2 * max_degree), NO_NODE, np.int32)]
    while (node_count := node_count // max_degree) > 1:
        layers.append(np.full((node_count, max_degree), NO_NODE, np.int32))
    return layers


def build_layers(
    points: np.ndarray, max_degree: int, beam_width: int
) -> list[np.ndarray]:
    """Insert all points in order, in batches that are small relative to the graph built so far."""
    layers = empty_layers(len(points), max_degree)
    n_inserted = 1
    while n_inserted < len(points):
        batch = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 4 + 1, BATCH_SIZE), len(points)),
        )
        candidates = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(layers):
            new_nodes = batch[batch < len(layer)]
            candidates = _beam_search(
                points,
                layer,
                points[batch],
                candidates,
                beam_width if len(new_nodes) else UPPER_BEAM_WIDTH,
            )
            if len(new_nodes):
                _connect(points, layer, new_nodes, candidates[: len(new_nodes)])
        n_inserted += len(batch)
    return layers


def search_layers(
    points: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Search the layers top-down and return up to ``beam_width`` best nodes per query, padded with ``NO_NODE``."""
    candidates = np.zeros((len(queries), 1), np.int32)
    for layer in reversed(layers):
        candidates = _beam_search(
            points,
            layer,
            queries,
            candidates,
            beam_width if layer is layers[0] else UPPER_BEAM_WIDTH,
        )
    return candidates


def _beam_search(
    points: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    beam: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Expand each query's best unexpanded nodes until none remain in its beam."""
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, NO_NODE] = visited[rows, beam] = True
    scores = _scores(points, beam, queries)
    frontier = scores.copy()
    while np.isfinite(frontier).any():
        selected = _top_k_indices(frontier, STRIDE)
        is_unexpanded = np.isfinite(frontier[rows, selected])
        frontier[rows, selected] = -np.inf
        neighbours = np.where(
            is_unexpanded[..., None], layer[beam[rows, selected]], NO_NODE
        ).reshape(len(queries), -1)
        neighbours.sort(axis=1)
        neighbours[
            visited[rows, neighbours]
            | (np.diff(neighbours, axis=1, prepend=NO_NODE) == 0)
        ] = NO_NODE
        neighbours.sort(axis=1)
        neighbours = neighbours[:, (neighbours != NO_NODE).any(axis=0)]
        visited[rows, neighbours] = True
        new_scores = _scores(points, neighbours, queries)
        beam = np.hstack([beam, neighbours])
        scores = np.hstack([scores, new_scores])
        frontier = np.hstack([frontier, new_scores])
        top_indices = _top_k_indices(scores, beam_width)
        beam = beam[rows, top_indices]
        scores = scores[rows, top_indices]
        frontier = frontier[rows, top_indices]
    return beam


def _connect(
    points: np.ndarray, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> None:
    """Connect new nodes to their neighbours, then reselect those neighbours' edges from their existing and incoming ones."""
    max_degree = layer.shape[1]
    selected = _select_diverse_neighbours(points, nodes, candidates, max_degree)
    layer[nodes, : selected.shape[1]] = selected
    backlink_nodes = selected[:, : max_degree // 2]
    sources = np.repeat(nodes, backlink_nodes.shape[1])
    targets = backlink_nodes.ravel()
    sources = sources[targets != NO_NODE]
    targets = targets[targets != NO_NODE]
    order = np.lexsort(
        (-np.einsum("ij,ij->i", points[sources], points[targets]), targets)
    )
    unique_targets, starts, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    rank = np.arange(len(order)) - starts[row]
    incoming = np.full(
        (len(unique_targets), min(rank.max() + 1, max_degree)), NO_NODE, np.int32
    )
    incoming[row[rank < max_degree], rank[rank < max_degree]] = sources[order][
        rank < max_degree
    ]
    by_incoming_count = np.argsort((incoming != NO_NODE).sum(axis=1), kind="stable")
    for batch in np.array_split(
        by_incoming_count, len(unique_targets) // BATCH_SIZE + 1
    ):
        merged = np.hstack([layer[unique_targets[batch]], incoming[batch]])
        selected = _select_diverse_neighbours(
            points,
            unique_targets[batch],
            merged[:, (merged != NO_NODE).any(axis=0)],
            max_degree,
        )
        layer[unique_targets[batch], : selected.shape[1]] = selected


def _select_diverse_neighbours(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select neighbours by descending score, deferring any that is closer to a selected neighbour than to the node itself."""
    rows = np.arange(len(nodes))[:, None]
    scores = _scores(points, candidates, points[nodes])
    order = np.argsort(-scores, axis=1)
    candidates = candidates[rows, order]
    scores = scores[rows, order]
    vectors = points[candidates]
    occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
    is_deferred = np.zeros(candidates.shape, bool)
    for rank in range(candidates.shape[1] - 1):
        is_deferred[:, rank + 1 :] |= (
            occludes[:, rank, rank + 1 :] & ~is_deferred[:, rank, None]
        )
    sort_key = np.where(candidates == NO_NODE, 2, is_deferred).astype(np.int8)
    return candidates[rows, np.argsort(sort_key, axis=1, kind="stable")[:, :max_degree]]


def _scores(points: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    products = (points.take(nodes, axis=0) @ queries[..., None])[..., 0]
    return np.where(nodes == NO_NODE, -np.inf, products)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, in arbitrary order."""
    k = min(k, scores.shape[1])
    return np.argpartition(scores, -k, axis=1)[:, -k:]
