"""Revenue rankings for products, categories and regions. Ties are broken by name, ascending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, grouping, row_number

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, percent
from tillhouse.functions.times import quarter_label
from tillhouse.operators.ordering.numbering import with_row_numbers, top_rows
from tillhouse.operators.sales.totals import (
    avg_price,
    measure_aggregates,
    period,
    total_revenue,
    totals_by,
)
from tillhouse.session import checkpoint_to_parquet


def top_n_by_measure(
    sales: DataFrame, group_col: str, measure: str = "revenue", count: int = 1
) -> DataFrame:
    """Return the totals and ``rank`` of the top ``count`` values of ``group_col`` by ``measure``."""
    return top_rows(
        totals_by(sales, group_col), [desc(measure), group_col], count, "rank"
    )


def top_products_by_revenue(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue."""
    return top_n_by_measure(sales, "product", "revenue", count).select(
        "rank", "product", "revenue", "quantity", "sales"
    )


def top_products_by_quantity(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by units sold."""
    return top_n_by_measure(sales, "product", "quantity", count).select(
        "rank", "product", "quantity", "revenue", "sales"
    )


def regional_top_products(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue in each region and quarter, with their revenue share."""
    market_cols = ["region", "quarter"]
    valid_sales = sales.dropna(subset=["region", "sale_date"]).withColumn(
        "quarter", period("quarter")
    )
    totals = valid_sales.groupingSets(
        [market_cols, [*market_cols, "product"]], *market_cols, "product"
    ).agg((grouping("product") == 1).alias("is_market"), *measure_aggregates(sales))
    # Sort the region-quarter subtotal first so it passes the top-N filter, which Spark applies before the shuffle.
    rank_window = Window.partitionBy(*market_cols).orderBy(
        desc("is_market"), desc("revenue"), "product"
    )
    top_n_df = (
        totals.filter(col("is_market") | col("product").isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count + 1)
        .withColumn(
            "share_pct", percent(col("revenue"), first("revenue").over(rank_window))
        )
    )
    return top_n_df.filter(~col("is_market")).select(
        "region",
        quarter_label("quarter").alias("year_quarter"),
        (col("place") - 1).cast("bigint").alias("rank"),
        "product",
        "revenue",
        "quantity",
        "sales",
        "share_pct",
    )


def compute_concentration_curve(sales: DataFrame) -> DataFrame:
    """Rank all products by descending revenue, with their individual and cumulative shares of the total."""
    product_revenue = checkpoint_to_parquet(
        sales.groupBy("product").agg(F.sum("revenue").alias("revenue"))
    )
    ranked_df = with_row_numbers(
        product_revenue.filter(col("product").isNotNull()),
        [desc("revenue"), "product"],
        "rank",
        running_totals={"cumulative_revenue": "revenue"},
    )
    grand_total = total_revenue(product_revenue)
    return ranked_df.select(
        "product",
        "rank",
        col("revenue").cast(MONEY_TOTAL_TYPE),
        col("cumulative_revenue").cast(MONEY_TOTAL_TYPE),
        percent(col("revenue"), grand_total).alias("share_pct"),
        percent(col("cumulative_revenue"), grand_total).alias("cumulative_pct"),
    )


def category_performance(sales: DataFrame) -> DataFrame:
    """Rank categories by revenue. Shares sum to 100 because the denominator excludes null categories."""
    return _with_rank_and_share(totals_by(sales, "category"), "category").select(
        "category", "rank", "revenue", "quantity", "sales", avg_price(), "share_pct"
    )


def region_revenue(sales: DataFrame) -> DataFrame:
    """Rank regions by revenue. The share denominator includes sales with a null region."""
    ranked_df = _with_rank_and_share(
        sales.groupBy("region").agg(*measure_aggregates(sales)), "region"
    )
    return ranked_df.filter(col("region").isNotNull()).select(
        "region", "rank", "revenue", "share_pct"
    )


def _with_rank_and_share(totals: DataFrame, group_col: str) -> DataFrame:
    """Add revenue rank and share.

    The window is unpartitioned, so use this only for low-cardinality keys such as category and region.
    """
    rank_window = Window.orderBy(col(group_col).isNull(), desc("revenue"), group_col)
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.withColumns(
        {
            "rank": row_number().over(rank_window).cast("bigint"),
            "share_pct": percent(col("revenue"), F.sum("revenue").over(total_window)),
        }
    )
