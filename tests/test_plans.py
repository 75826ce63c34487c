"""Tests for the physical plan properties that let jobs scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, when

from tests.support.expected import JOBS
from tillhouse.operators.keyed import lookup_join


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_ranking_pushes_down_filters_prunes_columns_and_avoids_global_sort(
    spark, sample, plan
):
    plan_text = plan(JOBS["top_products_by_revenue"](spark, sample.path))
    assert re.search(r"PushedFilters: .*GreaterThan\(revenue,0.00\)", plan_text)
    assert (
        "ReadSchema: struct<sale_id:string,product:string,quantity:bigint,revenue:decimal(18,2)>"
        in plan_text
    )
    assert "TakeOrderedAndProject" in plan_text
    assert len(re.findall(r"\) Exchange", plan_text)) == 1


def test_regional_rankings_scan_once_and_apply_limit_before_shuffle(
    spark, sample, plan
):
    plan_text = plan(JOBS["regional_top_products"](spark, sample.path))
    assert len(re.findall(r"\) Scan parquet", plan_text)) == 1
    assert re.search(r"row_number\(\), 11, Partial", plan_text)


def test_as_of_lookup_deduplicates_and_matches_in_one_shuffle_and_sort(
    spark, sample, plan
):
    plan_text = plan(JOBS["contact_lookup"](spark, sample.path))
    assert (
        len(re.findall(r"\) Exchange", plan_text))
        == len(re.findall(r"\) Sort\b", plan_text))
        == 1
    )
    assert "Join" not in plan_text


def test_calendar_table_prunes_partitions_by_year(spark, sample, plan):
    single_year_df = JOBS["sales_calendar_table"](spark, sample.path).filter(
        "year = 2023"
    )
    assert re.search(r"PartitionFilters: .*year#\d+L = 2023", plan(single_year_df))


@pytest.mark.parametrize(
    "job",
    [
        "grade_sheet",
        "storefront_listing",
        "inventory_report",
        "login_identifier_resolve",
    ],
)
def test_full_table_jobs_avoid_single_partition_and_cross_joins(
    spark, sample, plan, monkeypatch, job
):
    dataframe_class, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", record_plan_and_checkpoint)
    plans.append(plan(JOBS[job](spark, sample.path)))

    assert "Scan parquet" in plans[0]
    assert not re.search("SinglePartition|Cartesian|NestedLoop", "".join(plans))


def test_lookup_join_against_aggregate_allows_aqe_skew_join(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )

    joined_df = lookup_join(df, df.groupBy("key").count(), "key")
    joined_df.collect()

    assert "SortMergeJoin(skew=true)" in plan(joined_df)
