"""Sales trends. Periods without sales are omitted, and growth is relative to the previous period with sales.

Windows run over one row per calendar period, so their size is independent of sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tillhouse.functions.numbers import percent_change, ratio
from tillhouse.functions.times import month_label, quarter_label, weekday_name
from tillhouse.operators.sales.totals import (
    avg_price,
    avg_transaction,
    period,
    totals_by,
)

TREND_MONTHS = 3


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, quantity, sales count and averages by month. Supports streaming DataFrames."""
    return totals_by(sales, period("month")).select(
        month_label("month").alias("year_month"),
        "revenue",
        "quantity",
        "sales",
        avg_transaction(),
        avg_price(),
    )


def monthly_trends(sales: DataFrame) -> DataFrame:
    """Return the monthly summary with growth, best and worst month flags (earliest on ties) and mean revenue."""
    month_window = Window.orderBy("year_month")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    month = col("year_month")
    revenue = col("revenue")
    return monthly_summary(sales).withColumns(
        {
            "revenue_growth": percent_change(lag(revenue).over(month_window), revenue),
            "sales_growth": percent_change(
                lag("sales").over(month_window), col("sales")
            ),
            "is_best": month
            == min_by(month, struct(-revenue, month)).over(unbounded_window),
            "is_worst": month
            == min_by(month, struct(revenue, month)).over(unbounded_window),
            "avg_monthly_revenue": ratio(
                F.sum(revenue).over(unbounded_window), count("*").over(unbounded_window)
            ),
        }
    )


def yearly_summary(sales: DataFrame) -> DataFrame:
    """Aggregate revenue, quantity and sales count by year."""
    year = F.year("sale_date").cast("bigint").alias("year")
    return totals_by(sales, year).select("year", "revenue", "quantity", "sales")


def with_previous_year(yearly_totals: DataFrame) -> DataFrame:
    """Add the previous year with sales, its revenue, the growth relative to it and a latest-year flag."""
    year_window = Window.orderBy("year")
    return yearly_totals.withColumns(
        {
            "previous_year": lag("year").over(year_window),
            "previous_revenue": lag("revenue").over(year_window),
            "growth_pct": percent_change(
                lag("revenue").over(year_window), col("revenue")
            ),
            "is_latest": lead("year").over(year_window).isNull(),
        }
    )


def yearly_growth(sales: DataFrame) -> DataFrame:
    """Return the yearly summary with revenue growth, even between partial or non-consecutive years."""
    return with_previous_year(yearly_summary(sales)).drop(
        "previous_year", "previous_revenue"
    )


def quarterly_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by calendar quarter."""
    return totals_by(sales, period("quarter")).select(
        quarter_label("quarter").alias("year_quarter"), "revenue"
    )


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate revenue by day of the week; ``weekday`` ranges from 1 (Monday) to 7 (Sunday)."""
    weekday = (F.weekday("sale_date") + 1).alias("weekday")
    return totals_by(sales, weekday).select(
        col("weekday").cast("bigint"),
        weekday_name(col("weekday")).alias("day_name"),
        "revenue",
    )


def revenue_trend(sales: DataFrame, *keys: str) -> DataFrame:
    """Classify the revenue trend, overall or grouped by ``keys``.

    The last three months with sales are compared with the preceding three, or the first three if there
    are fewer than six. The trend is ``increasing`` if the recent mean is strictly greater, ``stable``
    if there are no months, and ``decreasing`` otherwise. ``trend_pct`` is the absolute percent change.
    """
    month_window = Window.partitionBy(*keys).orderBy("month")
    month_count = col("months")
    month_rank = col("place")
    ranked = totals_by(sales, *keys, period("month")).withColumns(
        {
            "place": row_number().over(month_window),
            "months": count("*").over(
                month_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    offset = greatest(month_count - 2 * TREND_MONTHS, lit(0))
    period_totals = ranked.groupBy(*keys).agg(
        count("*").alias("months"),
        min_by("month", struct(-col("revenue"), "month")).alias("best_month"),
        F.sum(when(month_rank > month_count - TREND_MONTHS, col("revenue"))).alias(
            "recent"
        ),
        F.sum(
            when(month_rank.between(offset + 1, offset + TREND_MONTHS), col("revenue"))
        ).alias("baseline"),
    )
    recent = col("recent")
    baseline = col("baseline")
    period_months = least(month_count, lit(TREND_MONTHS))
    return period_totals.select(
        *keys,
        "months",
        month_label("best_month").alias("best_month"),
        ratio(recent, period_months).alias("recent_avg"),
        ratio(baseline, period_months).alias("baseline_avg"),
        when(month_count == 0, "stable")
        .when(recent > baseline, "increasing")
        .otherwise("decreasing")
        .alias("trend"),
        coalesce(F.abs(percent_change(baseline, recent)), lit(0.0)).alias("trend_pct"),
    )
