from __future__ import annotations

import duckdb
import numpy as np

from tests.llm.support import VECTORS_SCHEMA, create_dataframe, stored
from tillhouse.llm import jobs, sql


def assert_matches_sql(
    result_df, query: str, table_name: str, parquet_path: str
) -> None:
    with duckdb.connect() as conn:
        conn.read_parquet(parquet_path).create_view(table_name)
        expected = conn.sql(query)
        assert result_df.columns == expected.columns
        expected_rows = sorted(expected.fetchall())
    assert sorted(map(tuple, result_df.collect())) == expected_rows and not all(
        kept for *_, kept in expected_rows
    )


def test_near_duplicate_documents(spark, corpus):
    result_df = jobs.near_duplicate_documents(spark, corpus)
    assert_matches_sql(
        result_df,
        sql.NEAR_DUPLICATE_DOCUMENTS,
        "documents",
        f"{corpus}/documents.parquet",
    )


def test_near_duplicate_embeddings(spark, corpus, tmp_path):
    # The sample has no near-duplicate vectors, so add copies of some with Gaussian noise.
    vectors = np.array([row["embedding"] for row in stored(corpus, "embeddings")])
    noisy_copies = np.repeat(vectors[:30], 4, axis=0) + np.random.default_rng(0).normal(
        0, 0.055, (120, vectors.shape[1])
    )
    embeddings_df = create_dataframe(
        spark, VECTORS_SCHEMA, enumerate(np.vstack([vectors, noisy_copies]).tolist())
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = jobs.near_duplicate_embeddings(spark, str(tmp_path))
    assert_matches_sql(
        result_df,
        sql.NEAR_DUPLICATE_EMBEDDINGS,
        "embeddings",
        f"{tmp_path}/embeddings.parquet/*.parquet",
    )
