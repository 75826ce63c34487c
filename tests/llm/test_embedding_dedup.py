from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    VECTORS_SCHEMA,
    create_dataframe,
    reference_connected_components,
)
from tests.support.metrics import measured
from tillhouse.llm.cover_tree import CoverTree, chord_distance, find_linked_node_pairs
from tillhouse.llm.embedding_dedup import embedding_groups
from tillhouse.llm.outlines import compute_bounding_balls
from tillhouse.llm.vectors import normalize_rows


def generate_clustered_vectors(seed: int, n_vectors: int, dim: int) -> np.ndarray:
    """Generate clustered vectors with varying noise and magnitude, with about a third of them in one cluster."""
    rng = np.random.default_rng(seed)
    cluster_ids = np.where(
        rng.random(n_vectors) < 1 / 3, 0, rng.integers(0, 25, n_vectors)
    )
    noise_scale = rng.choice([0, 0.01, 0.2, 0.35, 0.6], (n_vectors, 1))
    vectors = rng.normal(size=(25, dim))[cluster_ids] + noise_scale * rng.normal(
        size=(n_vectors, dim)
    )
    return (
        (vectors * rng.choice([1, 3, 1e-3], (n_vectors, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )


@pytest.mark.parametrize(
    "width, threshold", [(2, 0.999), (3, 0.9), (24, 0.9), (24, -0.2)]
)
def test_traversal_yields_each_linked_pair_exactly_once(width, threshold):
    vectors = generate_clustered_vectors(width, 700, width)
    left, right = (
        CoverTree.build(subset, chord_distance(threshold))[0]
        for subset in (vectors[:400], vectors[400:])
    )
    pair_counts = np.zeros((400, 300), int)
    n_node_pairs = 0
    for left_nodes, right_nodes in find_linked_node_pairs(left, right, threshold):
        n_node_pairs += len(left_nodes)
        for a, b in zip(left_nodes, right_nodes):
            pair_counts[
                left.start[a] : left.start[a] + left.size[a],
                right.start[b] : right.start[b] + right.size[b],
            ] += 1
    assert np.array_equal(
        pair_counts,
        normalize_rows(left.points) @ normalize_rows(right.points).T >= threshold,
    )
    assert n_node_pairs < pair_counts.sum()


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree, _ = CoverTree.build(generate_clustered_vectors(0, 500, 5), 0.5)
    parents = np.repeat(np.arange(len(tree.size)), tree.children)
    depth = np.zeros(len(tree.size), int)
    for node, parent in enumerate(parents, 1):
        depth[node] = depth[parent] + 1
    assert (tree.radius[1:] <= 0.5 ** depth[1:] + 1e-9).all()
    assert np.array_equal(
        np.bincount(parents, tree.size[1:], len(depth))[tree.size > 1],
        tree.size[tree.size > 1],
    )


def test_bounding_ball_contains_all_points_even_with_zero_mean():
    vectors = np.vstack(
        [generate_clustered_vectors(2, 40, 6), np.eye(1, 6), -np.eye(1, 6)]
    )
    sizes = np.array([1, 9, 30, 2])
    centres, radii = compute_bounding_balls(vectors, sizes)
    centres = normalize_rows(
        np.array([np.frombuffer(centre, np.int8) for centre in centres], float)
    )
    distances = np.linalg.norm(
        normalize_rows(vectors) - np.repeat(centres, sizes, axis=0), axis=1
    )
    assert (distances <= np.repeat(radii, sizes)).all()
    assert radii[0] < 0.01


def assert_groups_equal_brute_force(
    spark, vectors: np.ndarray, block_rows: int
) -> None:
    ids = np.random.default_rng(0).permutation(len(vectors)) - 300
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    expected = [
        (vec_id, n_matches - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_matches in zip(ids, adjacency.sum(axis=1))
    ]
    result_df = embedding_groups(
        create_dataframe(spark, VECTORS_SCHEMA, zip(ids, vectors.tolist())),
        block_rows=block_rows,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


@pytest.mark.parametrize("width, block_rows", [(3, 100), (24, 100), (24, 25)])
def test_groups_match_brute_force_across_blocks(spark, width, block_rows):
    assert_groups_equal_brute_force(
        spark, generate_clustered_vectors(7, 900, width), block_rows
    )


def test_shuffle_scales_linearly_for_tight_clusters(spark):
    shuffle_ratios = []
    for n_vectors in (1000, 4000):
        rng = np.random.default_rng(n_vectors)
        cluster_ids = np.where(
            rng.random(n_vectors) < 1 / 3,
            0,
            rng.integers(0, n_vectors // 40, n_vectors),
        )
        vectors = rng.normal(size=(n_vectors // 40, 32))[
            cluster_ids
        ] + 0.03 * rng.normal(size=(n_vectors, 32))
        with measured(spark) as metrics:
            assert_groups_equal_brute_force(
                spark, vectors.astype(np.float32).astype(np.float64), 100
            )
        shuffle_ratios.append(metrics.rows_shuffled / n_vectors)
    assert shuffle_ratios[1] < 1.25 * shuffle_ratios[0]


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    # Vectors 1 and 2 have a cosine similarity of exactly 0.9.
    rows = [
        (1, [1, 0, 0, 0]),
        (1, [1, 0, 0, 0]),
        (2, [9, 3, 3, 1]),
        (3, [3e38]),
        (4, [0, 1, 0, 0]),
    ]
    rows += [
        (5, None),
        (6, [0, 0]),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [1, float("nan")]),
        (10, [float("inf")]),
    ]
    embeddings_df = create_dataframe(
        spark, VECTORS_SCHEMA, [*rows, (None, [1])]
    ).selectExpr("*", "1 AS id", "2 AS kept", "3 AS vector")
    actual = [
        tuple(row)
        for row in embedding_groups(embeddings_df).orderBy("vec_id").collect()
    ]
    expected_matches = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    assert actual == [
        (None, 0, None, True),
        *expected_matches,
        *((vec_id, 0, vec_id, True) for vec_id in range(4, 11)),
    ]


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_dataframe(spark, VECTORS_SCHEMA, [])).count() == 0
