"""Filtering of valid sales and the additive aggregates shared by all sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    month,
    quarter,
    trunc,
    weekday,
    when,
    year,
)
from pyspark.sql.types import DecimalType

from tillhouse.functions.numbers import MONEY_TYPE, money_sum, or_zero, ratio
from tillhouse.functions.times import (
    month_label,
    month_name,
    quarter_label,
    weekday_name,
)
from tillhouse.session import checkpoint_to_parquet

# Additive measures that can be rolled up. ``sales`` counts non-null sale IDs; ``transactions`` counts rows.
MEASURES = ("revenue", "quantity", "sales", "transactions", "price_sum", "prices")
DIMENSIONS = ("product", "category", "region", "sale_date")


def filter_valid_sales(records: DataFrame) -> DataFrame:
    """Keep records with positive revenue, dropping refunds and zero or null revenue."""
    if not isinstance(records.schema["revenue"].dataType, DecimalType):
        # The cast also converts NaN to null; Spark treats NaN as greater than any number.
        records = records.withColumn("revenue", col("revenue").try_cast(MONEY_TYPE))
    return records.filter(col("revenue") > 0)


def with_calendar_columns(sales: DataFrame) -> DataFrame:
    """Add the year, month, quarter and weekday of each sale, as numbers and as English labels."""
    sale_date = col("sale_date")
    return sales.withColumns(
        {
            "year": year(sale_date).cast("bigint"),
            "month": month(sale_date).cast("bigint"),
            "year_month": month_label(sale_date),
            "month_name": month_name(month(sale_date)),
            "quarter": quarter(sale_date).cast("bigint"),
            "year_quarter": quarter_label(sale_date),
            "day_name": weekday_name(weekday(sale_date) + 1),
        }
    )


def period(unit: str) -> Column:
    """Truncate the sale date to its month or quarter, which is cheaper to group by than a label."""
    return trunc("sale_date", unit).alias(unit)


def measure_aggregates(sales: DataFrame) -> list[Column]:
    """Return the aggregate expressions for ``MEASURES`` over raw or pre-aggregated sales."""
    if "transactions" in sales.columns:
        agg_exprs = [F.sum(name) for name in MEASURES[1:]]
    else:
        agg_exprs = [
            F.sum("quantity"),
            count("sale_id"),
            count("*"),
            F.sum("unit_price"),
            count("unit_price"),
        ]
    return [
        expr.alias(name)
        for name, expr in zip(
            MEASURES, [money_sum("revenue"), *map(or_zero, agg_exprs)]
        )
    ]


def totals_by(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``MEASURES`` by ``keys``, dropping groups with a null key. Without keys, return the grand total."""
    totals = sales.groupBy(*keys).agg(*measure_aggregates(sales))
    for key in totals.columns[: len(keys)]:
        totals = totals.filter(col(key).isNotNull())
    return totals


def total_revenue(sales: DataFrame) -> Column:
    """Return total revenue as a scalar subquery."""
    return sales.agg(money_sum("revenue")).scalar()


def avg_transaction() -> Column:
    """Compute mean revenue per transaction from aggregated measures."""
    return ratio(col("revenue"), col("transactions")).alias("avg_transaction")


def avg_price() -> Column:
    """Compute the unweighted mean of non-null unit prices from aggregated measures."""
    return ratio(col("price_sum"), col("prices")).alias("avg_price")


def compute_subtotals(records: DataFrame) -> DataFrame:
    """Aggregate ``MEASURES`` per value of each ``dimension``, and revenue per customer, in a single scan.

    Records without positive revenue form one row with a null dimension, which :func:`filter_valid_sales` drops.
    """
    dimension_names = [*DIMENSIONS, "customer_id"]
    dimension = col("dimension")
    detail_cols = ["sale_id", "quantity", "unit_price"]
    string_cols = [col(name).cast("string").alias(name) for name in dimension_names]
    # customer_id has high cardinality, so null out its detail columns to reduce shuffle size.
    unpivoted = records.unpivot(
        ["revenue", *detail_cols], string_cols, "dimension", "key"
    ).withColumns(
        {name: when(dimension != "customer_id", col(name)) for name in detail_cols}
    )
    group_cols = [
        when(col("revenue") > 0, col(name)).alias(name) for name in ("dimension", "key")
    ]
    totals = unpivoted.groupBy(*group_cols).agg(*measure_aggregates(unpivoted))
    key_cols = [
        when(dimension == name, col("key"))
        .cast(records.schema[name].dataType)
        .alias(name)
        for name in dimension_names
    ]
    return totals.select("dimension", *key_cols, *MEASURES)


class DimensionTotals:
    """Totals by product, category, region and day, computed in a single scan for reuse across report sections.

    Each DataFrame covers all sales, including the null group, and can replace the raw sales
    in any operator that needs only that dimension. Set ``is_totalled`` if ``sales`` is
    pre-aggregated by :func:`compute_subtotals`.
    """

    def __init__(self, sales: DataFrame, is_totalled: bool = False) -> None:
        if is_totalled:
            totals = checkpoint_to_parquet(
                sales.filter(col("dimension").isin(*DIMENSIONS))
            )
        else:
            grouped = sales.groupingSets([[name] for name in DIMENSIONS], *DIMENSIONS)
            dimension = coalesce(
                *(when(grouping(name) == 0, name) for name in DIMENSIONS)
            )
            totals = checkpoint_to_parquet(
                grouped.agg(dimension.alias("dimension"), *measure_aggregates(sales))
            )
        self.products, self.categories, self.regions, self.days = (
            totals.filter(col("dimension") == name).select(name, *MEASURES)
            for name in DIMENSIONS
        )
