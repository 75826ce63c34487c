"""Jobs that fit models to the sales data. Predictive jobs publish evaluation metrics alongside their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sales.customers import (
    build_customer_profiles,
    compute_segment_centroids,
    segment_customers,
)
from tillhouse.operators.sales.forecast import (
    backtest_forecast,
    compute_forecast_errors,
)
from tillhouse.operators.sales.pricing import estimate_price_elasticity
from tillhouse.operators.sales.recommend import backtest_recommendations
from tillhouse.plans.sales.reports import sales_valid_rows
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.output import Output, replace


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backtest each category's revenue forecast, holding out the last three months, and publish the ``errors``."""
    backtest = checkpoint_to_parquet(
        backtest_forecast(sales_valid_rows(spark, data_dir))
    )
    Output(spark, out).publish(
        forecast=replace(backtest), errors=replace(compute_forecast_errors(backtest))
    )
    return backtest


def customer_segments(
    spark: SparkSession, data_dir: str, out: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM), and publish segment sizes and centroids."""
    segmented = checkpoint_to_parquet(
        segment_customers(
            build_customer_profiles(sales_valid_rows(spark, data_dir)), segments
        )
    )
    Output(spark, out).publish(
        customers=replace(segmented),
        segments=replace(compute_segment_centroids(segmented)),
    )
    return segmented


def cross_sell_recommendations(
    spark: SparkSession, data_dir: str, out: str | None = None, count: int = 5
) -> DataFrame:
    """Publish ``offers`` of products each customer has not purchased, and backtest ``hits`` for the latest months."""
    backtest = backtest_recommendations(sales_valid_rows(spark, data_dir), count)
    output = Output(spark, out)
    output.publish(offers=replace(backtest.offers), hits=replace(backtest.hits))
    return output.read("offers")


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of units per sale for each category."""
    return estimate_price_elasticity(sales_valid_rows(spark, data_dir))
