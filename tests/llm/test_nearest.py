from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import VECTORS_SCHEMA, create_dataframe, stored
from tillhouse.llm.jobs import nearest_embeddings
from tillhouse.llm.nearest import build_index, search_index
from tillhouse.session import checkpoint_to_parquet


def collect_neighbours_by_query(result) -> dict[int, list]:
    neighbours = defaultdict(list)
    for row in sorted(result.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def compute_recall(
    neighbours: dict[int, list], ids: np.ndarray, vectors: np.ndarray, k: int = 20
) -> float:
    """Return recall@k against an exact search, also asserting that scores and their ordering are correct."""
    vectors = vectors.astype(np.float64)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids.tolist())}
    hits = 0
    assert sorted(neighbours) == sorted(ids[ids % 20 == 0].tolist())
    for query_id, matches in neighbours.items():
        scores = np.einsum("ij,j->i", vectors, vectors[index_by_id[query_id]])
        expected_ids = [
            vec_id
            for vec_id in ids[np.lexsort((ids, -scores))[: k + 1]].tolist()
            if vec_id != query_id
        ][:k]
        assert len(matches) == k and matches == sorted(
            matches, key=lambda match: (-match[1], match[0])
        )
        assert [score for _, score in matches] == pytest.approx(
            [scores[index_by_id[vec_id]] for vec_id, _ in matches], rel=1e-12
        )
        hits += len(set(expected_ids) & {vec_id for vec_id, _ in matches})
    return hits / (k * len(neighbours))


def test_job_achieves_high_recall(spark, corpus):
    rows = stored(corpus, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    result = nearest_embeddings(spark, corpus)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(collect_neighbours_by_query(result), ids, vectors) >= 0.98


@pytest.mark.parametrize(
    "shape", ["even", "uneven lengths", "a third are copies", "a third are near copies"]
)
def test_maintains_recall_across_multiple_shards_and_blocks(spark, out, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 48))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(sigma=1.0, size=(6_000, 1))
    elif shape != "even":
        vectors[::3] = vectors[0] + (
            shape == "a third are near copies"
        ) * 0.02 * rng.normal(size=(2_000, 48))
    vectors = vectors.astype(np.float32)
    embeddings = create_dataframe(spark, VECTORS_SCHEMA, enumerate(vectors))
    build_index(embeddings, shard_rows=2_500).write.parquet(out)
    index = spark.read.parquet(out)
    assert sorted(
        vec_id for row in index.select("ids").collect() for vec_id in row.ids
    ) == list(range(6_000))
    neighbours = collect_neighbours_by_query(
        search_index(index, embeddings.filter("vec_id % 20 = 0"), block_rows=200)
    )
    assert (
        index.count() == 3
        and compute_recall(neighbours, np.arange(6_000), vectors) >= 0.9
    )


@pytest.mark.parametrize(("count", "width"), [(16_000, 128), (5_000, 384)])
def test_job_maintains_recall_for_high_dimensional_vectors(
    spark, tmp_path, count, width
):
    ids = np.arange(count)
    vectors = np.random.default_rng(2).normal(size=(count, width)).astype(np.float32)
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )
    assert (
        compute_recall(
            collect_neighbours_by_query(nearest_embeddings(spark, str(tmp_path))),
            ids,
            vectors,
        )
        >= 0.9
    )


def test_full_recall_search_is_exact_regardless_of_graph_quality(spark):
    vectors = np.random.default_rng(3).normal(size=(1_000, 64)).astype(np.float32)
    embeddings = create_dataframe(spark, VECTORS_SCHEMA, enumerate(vectors))
    result = search_index(
        build_index(embeddings, links=2, beam=1),
        embeddings.filter("vec_id % 20 = 0"),
        recall=1,
    )
    assert (
        compute_recall(collect_neighbours_by_query(result), np.arange(1_000), vectors)
        == 1
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (9, [2, 0]),
        (-3, [2, 0]),
        (5, [2]),
        (6, [-1, 0, 4]),
        (7, [3e38, 0]),
    ]
    rows += [
        (1, None),
        (2, [0, 0]),
        (3, [1, None]),
        (4, [float("nan"), 1]),
        (8, [float("inf"), 1]),
        (10, []),
    ]
    embeddings = create_dataframe(
        spark, VECTORS_SCHEMA, [*rows, (None, [5, 5])]
    ).selectExpr("*", "1 AS id", "2 AS shard", "3 AS score")
    neighbours = collect_neighbours_by_query(
        search_index(checkpoint_to_parquet(build_index(embeddings)), embeddings)
    )
    assert sorted(neighbours) == [-3, 0, 5, 6, 7, 9]
    assert neighbours[0] == [
        (7, float(np.float32(3e38))),
        (-3, 2.0),
        (5, 2.0),
        (9, 2.0),
        (6, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    embeddings = create_dataframe(spark, VECTORS_SCHEMA, rows)
    assert search_index(build_index(embeddings), embeddings).count() == 0
