from __future__ import annotations

import pytest

from tillhouse.llm.columns import hash_sample, uniform


@pytest.mark.parametrize("size", [1, 50, 5_000])
def test_hash_sample_selects_lowest_hash_rows_regardless_of_duplicates(spark, size):
    unique_df = spark.range(2_000)
    duplicated_df = spark.range(200_000).selectExpr("least(id, 1999) AS id")
    assert (
        hash_sample(duplicated_df, size).collect()
        == unique_df.orderBy(uniform("id")).limit(size).collect()
    )


def test_empty_input_returns_empty_sample(spark):
    assert hash_sample(spark.range(0), 10).collect() == []
