"""Tests for order-dependent operators, with hot keys split into many slices."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    last,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support.compare import column
from tillhouse.operators.accounts.deletions import effective_deletions
from tillhouse.operators.ordering.numbering import (
    list_in_arrival_order,
    with_row_numbers,
    with_new_ids,
)
from tillhouse.operators.ordering.replay import replay
from tillhouse.operators.ordering.slices import (
    MIN_ROWS_SETTING,
    SLICE_COLUMN,
    plan_slices,
)
from tillhouse.operators.ordering.timeline import SkewAwareWindow, as_of
from tillhouse.operators.shop.stock import RESERVATION_STATE_MACHINE


@pytest.fixture(scope="module")
def crowded_spark(crowded_spark):
    """Return a variant of ``crowded_spark`` with more partitions, and therefore more slices."""
    session = crowded_spark.newSession()
    for conf_key in (
        MIN_ROWS_SETTING,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    ):
        session.conf.set(conf_key, crowded_spark.conf.get(conf_key))
    return session


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where keys ``busy`` and null each hold a third of the rows, densest at high ``seq`` values."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "busy").when(
        row_id % 3 == 1, concat(lit("k"), row_id % 500)
    )
    value = when(xxhash64(row_id) % 400 == 0, row_id)
    return spark.range(num_rows).select(
        key.alias("key"), (-row_id * row_id).alias("seq"), value.alias("value")
    )


@pytest.mark.parametrize(
    "max_samples", [100_000, 1_000], ids=["whole sample", "thinned sample"]
)
def test_hot_keys_are_split_into_balanced_contiguous_slices(
    crowded_spark, monkeypatch, max_samples
):
    monkeypatch.setattr("tillhouse.operators.ordering.slices.MAX_SAMPLES", max_samples)
    df = make_skewed_df(crowded_spark, 48_000)
    sliced_df = plan_slices(df, ["key"], ["seq"]).label(df)
    slice_stats = (
        sliced_df.groupBy("key", SLICE_COLUMN)
        .agg(count("*"), F.min("seq"), F.max("seq"))
        .orderBy(SLICE_COLUMN)
        .collect()
    )

    assert max(row[2] for row in slice_stats) < 48_000 / 8
    assert len([row for row in slice_stats if row.key not in ("busy", None)]) == 500
    for key in ("busy", None):
        bounds = [bound for row in slice_stats if row.key == key for bound in row[3:]]
        assert bounds == sorted(bounds)


def test_no_slices_are_planned_without_hot_keys(spark, crowded_spark):
    assert plan_slices(make_skewed_df(spark, 3_000), ["key"], ["seq"]) is None
    assert (
        plan_slices(make_skewed_df(crowded_spark, 3_000), ["seq"], [col("value")])
        is None
    )


def test_skew_aware_window_matches_native_window_functions(crowded_spark):
    df = make_skewed_df(crowded_spark, 6_000)
    value = col("value")
    skew_window = SkewAwareWindow.of(df.union(df), "key", distinct=True)
    actual = (
        skew_window.with_rank("rank")
        .with_total("total", value)
        .with_previous("previous", value)
    )
    actual = actual.with_lowest("lowest", -value).rows

    window_spec = Window.partitionBy("key").orderBy("seq")
    expected = df.select(
        "*",
        row_number().over(window_spec),
        coalesce(F.sum(value).over(window_spec), lit(0)),
        last(value, ignorenulls=True).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.min(-value).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert actual.orderBy("seq").collect() == expected.orderBy("seq").collect()


def test_heavily_duplicated_row_is_counted_once(crowded_spark):
    seq = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("seq")
    events_df = crowded_spark.range(1_000).select(
        lit("p").alias("product_id"), seq, lit(1).alias("change")
    )
    initial_state_df = crowded_spark.createDataFrame(
        [("p", 0)], "product_id string, stock bigint"
    )

    assert plan_slices(events_df, ["product_id"], ["seq"]).has_many_copies
    assert column(
        SkewAwareWindow.of(events_df, "product_id", distinct=True)
        .with_rank("rank")
        .rows,
        "rank",
    ) == [*range(1, 502)]
    assert column(
        replay(events_df, RESERVATION_STATE_MACHINE, initial_state_df), "stock"
    ) == [*range(1, 502)]


@pytest.mark.parametrize(
    ("following", "expected"),
    [(False, [None, None, "x", "y", None]), (True, ["x", "y", "y", None, None])],
)
def test_as_of_join_matches_strictly_before_or_after_and_never_on_null_keys(
    spark, following, expected
):
    requests_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 3), ("a", 5), (None, 6)], "key string, seq bigint"
    )
    changes_df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 4, "y"), (None, 0, "z"), (None, 9, "z")],
        "key string, seq bigint, value string",
    )
    matched_df = as_of(requests_df, changes_df, "key", "change", following)
    assert column(matched_df.select("seq", "change.value"), "value") == expected


def test_row_numbers_and_running_totals_span_partitions(crowded_spark):
    df = crowded_spark.range(5_000).withColumn(
        "amount", (col("id") / 100).cast("decimal(18,2)")
    )
    ranked_df = with_row_numbers(df, [desc("id")], running_totals={"total": "amount"})

    assert (
        with_row_numbers(df, ["id"]).select(spark_partition_id()).distinct().count() > 1
    )
    for row in ranked_df.collect():
        assert (row.position, row.total * 100) == (
            5_000 - row.id,
            sum(range(row.id, 5_000)),
        )


def test_new_ids_and_previews_follow_arrival_order(spark):
    df = spark.createDataFrame([(30,), (-5,), (7,)], "seq bigint")
    assert column(with_new_ids(df, "id", after=40), "id") == [41, 42, 43]
    assert sorted(list_in_arrival_order(df, first=2).collect()) == [(-5, 1), (7, 2)]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    stock=st.integers(-3, 20),
    changes=st.lists(st.integers(-6, 5), min_size=300, max_size=600),
)
def test_sliced_replay_matches_sequential_replay(crowded_spark, stock, changes):
    events_df = crowded_spark.createDataFrame(
        [("p", *event) for event in enumerate(changes)],
        "product_id string, seq bigint, change bigint",
    )
    initial_state_df = crowded_spark.createDataFrame(
        [("p", stock)], "product_id string, stock bigint"
    )
    expected_levels = []
    for change in changes:
        stock += change if change > 0 or stock + change >= 0 else 0
        expected_levels.append(stock)
    assert (
        column(
            replay(
                events_df.union(events_df), RESERVATION_STATE_MACHINE, initial_state_df
            ),
            "stock",
        )
        == expected_levels
    )


def test_replay_keeps_each_key_together_when_aqe_broadcasts_initial_state_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    events_df = session.range(0, 80, 1, 8).selectExpr(
        "string(id % 2) AS product_id", "id AS seq", "-1 AS change"
    )
    initial_state_df = session.range(2).selectExpr(
        "string(id) AS product_id", "5L AS stock"
    )

    assert (
        column(
            replay(events_df, RESERVATION_STATE_MACHINE, initial_state_df), "outcome"
        )
        == ["accepted"] * 10 + ["insufficient"] * 70
    )


def test_huge_rejected_quantities_do_not_overflow(spark):
    events_df = spark.range(4).selectExpr(
        "'p' AS product_id", "id AS seq", f"if(id < 3, {1 - 2**63}, -1L) AS change"
    )
    initial_state_df = spark.createDataFrame(
        [("p", 5)], "product_id string, stock bigint"
    )
    assert column(
        replay(events_df, RESERVATION_STATE_MACHINE, initial_state_df), "stock"
    ) == [5, 5, 5, 4]


def test_chained_deletions_skip_requests_from_deleted_admins(crowded_spark):
    deletions_df = crowded_spark.range(40).selectExpr(
        "id AS seq",
        "string(id) AS caller",
        "-1L AS since",
        "string(id + 1) AS username",
    )
    assert column(effective_deletions(deletions_df), "seq") == list(range(0, 40, 2))
