"""Approximate aggregates using mergeable sketches, whose size does not grow with sales volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from tillhouse.functions.text import empty_if_null
from tillhouse.functions.times import month_label
from tillhouse.operators.sales.totals import period

# 2**14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

# For n values, a quantile's rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers and products by month and region, by each separately, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels.
    """
    sketches = sales.groupBy(period("month"), "region").agg(
        count("*").alias("transactions"),
        _hll_sketch("customer_id").alias("customers"),
        _hll_sketch("product").alias("products"),
    )
    cube_df = sketches.cube("month", "region").agg(
        (grouping("month") == 0).alias("by_month"),
        (grouping("region") == 0).alias("by_region"),
        F.sum("transactions").alias("transactions"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("customers", "products")
        ),
    )
    by_month = col("by_month")
    by_region = col("by_region")
    level = (
        when(by_month & by_region, "month_region")
        .when(by_month, "month")
        .when(by_region, "region")
    )
    return cube_df.filter(
        (by_month == col("month").isNotNull())
        & (by_region == col("region").isNotNull())
    ).select(
        level.otherwise("all").alias("level"),
        empty_if_null(month_label("month")).alias("year_month"),
        empty_if_null("region").alias("region"),
        "transactions",
        "customers",
        "products",
    )


def estimate_transaction_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of revenue per sale, by category and year."""
    grouped_sales = sales.dropna(subset=["category", "sale_date"]).groupBy(
        "category", year("sale_date").cast("bigint").alias("year")
    )
    percentiles = percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return grouped_sales.agg(
        count("*").alias("transactions"),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def _hll_sketch(col_name: str) -> Column:
    # Hash first, because the sketch would otherwise skip empty strings.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), HLL_LG_CONFIG_K
    )
