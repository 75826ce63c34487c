"""Reports on ``sale_records``. Valid sales are rows with positive revenue; they are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sales import customers, estimates, rankings, summaries, trends
from tillhouse.operators.sales.totals import (
    DimensionTotals,
    filter_valid_sales,
    with_calendar_columns,
)
from tillhouse.sources.output import Output, replace
from tillhouse.sources.tables import read_table


def sales_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sale records, excluding refunds and rows with zero or null revenue."""
    return filter_valid_sales(read_table(spark, data_dir, "sale_records"))


def sales_calendar_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish ``sales`` with calendar columns, partitioned by year, for downstream reports."""
    output = Output(spark, out)
    output.publish(
        sales=replace(
            with_calendar_columns(sales_valid_rows(spark, data_dir)),
            partition_by="year",
        )
    )
    return output.read("sales")


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top products by revenue."""
    return rankings.top_products_by_revenue(sales_valid_rows(spark, data_dir), count)


def top_products_by_quantity(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top products by units sold."""
    return rankings.top_products_by_quantity(sales_valid_rows(spark, data_dir), count)


def regional_top_products(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the top products in each region and quarter."""
    return rankings.regional_top_products(sales_valid_rows(spark, data_dir), count)


def product_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue curve across all products, in descending revenue order."""
    return rankings.compute_concentration_curve(sales_valid_rows(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categories by revenue, units sold, transaction count, average price and revenue share."""
    return rankings.category_performance(sales_valid_rows(spark, data_dir))


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue, with their share of the total."""
    return rankings.region_revenue(sales_valid_rows(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, with growth, the best and worst months and the monthly mean."""
    return trends.monthly_trends(sales_valid_rows(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, with revenue growth."""
    return trends.yearly_growth(sales_valid_rows(spark, data_dir))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by calendar quarter."""
    return trends.quarterly_revenue(sales_valid_rows(spark, data_dir))


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by day of the week."""
    return trends.weekday_revenue(sales_valid_rows(spark, data_dir))


def product_revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify products with growing or declining revenue by comparing recent months with earlier ones."""
    return trends.revenue_trend(sales_valid_rows(spark, data_dir), "product")


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales KPIs: revenue, transactions, customers, products and date range."""
    return summaries.sales_kpis(sales_valid_rows(spark, data_dir))


def sales_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue trend, product concentration, top region and top category in a single row."""
    return summaries.build_executive_summary(
        DimensionTotals(sales_valid_rows(spark, data_dir))
    )


def sales_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate text summaries of the key sales findings."""
    return summaries.build_insights(DimensionTotals(sales_valid_rows(spark, data_dir)))


def sales_dashboard_series(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the data points for the nine dashboard charts as ``series``, scanning the sales once."""
    output = Output(spark, out)
    output.publish(
        series=replace(
            summaries.build_dashboard_series(
                DimensionTotals(sales_valid_rows(spark, data_dir))
            )
        )
    )
    return output.read("series")


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first purchase month."""
    return customers.compute_retention_cohorts(sales_valid_rows(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and product counts by month, by region and overall."""
    return estimates.estimate_distinct_counts(sales_valid_rows(spark, data_dir))


def approx_transaction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction value quantiles for each category and year."""
    return estimates.estimate_transaction_quantiles(sales_valid_rows(spark, data_dir))
