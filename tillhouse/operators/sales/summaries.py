"""Sales KPIs, insights, dashboard series and the business report text."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    asc_nulls_first,
    col,
    concat,
    count,
    count_distinct,
    format_number,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from tillhouse.functions.numbers import (
    format_dollars,
    money_sum,
    or_zero,
    percent,
    format_percent,
    rounded_ratio,
)
from tillhouse.operators.keyed import stacked
from tillhouse.operators.sales import rankings, trends
from tillhouse.operators.sales.totals import (
    DimensionTotals,
    avg_transaction,
    total_revenue,
)

CONCENTRATION_PRODUCTS = 5

# Report layout: title, section headings in display order, and line width.
REPORT_TITLE = "SALES DATA ANALYSIS - BUSINESS INSIGHTS REPORT"
REPORT_SECTIONS = {
    "summary": "EXECUTIVE SUMMARY",
    "products": "TOP PRODUCTS BY REVENUE",
    "months": "MONTHLY REVENUE SUMMARY",
}
REPORT_WIDTH = 80


def sales_kpis(sales: DataFrame, is_totalled: bool = False) -> DataFrame:
    """Return one row with revenue, transactions, exact distinct customer and product counts, and the date range.

    Set ``is_totalled`` if ``sales`` is pre-aggregated by ``compute_subtotals``.
    """
    transactions = count("*")
    revenue = col("revenue")
    count_values = count_distinct
    if is_totalled:
        # Subtotals have one row per customer and per product, and the daily rows alone cover all sales.
        is_day = col("dimension") == "sale_date"
        transactions = or_zero(F.sum(when(is_day, col("transactions"))))
        revenue = when(is_day, revenue)
        count_values = count
    totals = sales.agg(
        transactions.alias("transactions"),
        money_sum(revenue).alias("revenue"),
        count_values("customer_id").alias("customers"),
        count_values("product").alias("products"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    return totals.select(
        "transactions",
        "revenue",
        avg_transaction(),
        "customers",
        "products",
        "first_date",
        "last_date",
    )


def build_executive_summary(totals: DimensionTotals) -> DataFrame:
    """Return one row with the revenue trend, product concentration, top region and top category."""
    top_products = rankings.top_n_by_measure(
        totals.products, "product", count=CONCENTRATION_PRODUCTS
    )
    metrics = trends.revenue_trend(totals.days).withColumns(
        {
            "total": total_revenue(totals.days),
            "products": top_products.agg(
                struct(F.max("revenue").alias("best"), F.sum("revenue").alias("top"))
            ).scalar(),
            "region": rankings.top_n_by_measure(totals.regions, "region")
            .select(struct("region", "revenue"))
            .scalar(),
            "top_category": rankings.top_n_by_measure(totals.categories, "category")
            .select("category")
            .scalar(),
        }
    )
    total = col("total")
    return metrics.select(
        "trend",
        "trend_pct",
        percent(col("products.best"), total).alias("top_product_pct"),
        percent(col("products.top"), total).alias("top5_pct"),
        col("region.region").alias("top_region"),
        percent(col("region.revenue"), total).alias("top_region_pct"),
        "top_category",
    )


def build_insights(totals: DimensionTotals) -> DataFrame:
    """Return insights as text rows of metric, value and details. Insights without data are omitted."""
    revenue = col("revenue")
    previous_revenue = col("previous_revenue")
    revenue_details = _concat_text("Generated ", format_dollars(revenue), " in revenue")
    top_products = rankings.top_n_by_measure(
        totals.products, "product", count=CONCENTRATION_PRODUCTS
    )
    concentration = top_products.agg(F.sum("revenue").alias("revenue")).dropna()
    revenue_share = format_percent(revenue, col("total"))
    overall_totals = trends.monthly_summary(totals.days).agg(
        F.sum("revenue").alias("revenue"), count("*").alias("months")
    )
    return stacked(
        _select_insight(
            rankings.top_n_by_measure(totals.products, "product"),
            "Top Product by Revenue",
            col("product"),
            revenue_details,
        ),
        _select_insight(
            concentration.withColumn("total", total_revenue(totals.days)),
            f"Revenue Concentration (Top {CONCENTRATION_PRODUCTS})",
            revenue_share,
            _concat_text(
                f"Top {CONCENTRATION_PRODUCTS} products account for ",
                revenue_share,
                " of total revenue",
            ),
        ),
        _select_insight(
            trends.with_previous_year(trends.yearly_summary(totals.days))
            .filter("is_latest")
            .dropna(),
            "Year-over-Year Growth",
            format_percent(revenue - previous_revenue, previous_revenue),
            _concat_text(
                "Revenue growth from ", col("previous_year"), " to ", col("year")
            ),
        ),
        _select_insight(
            overall_totals.dropna(),
            "Average Monthly Revenue",
            format_dollars(rounded_ratio(revenue, col("months"), 2)),
            lit("Average revenue per month across all periods"),
        ),
        _select_insight(
            rankings.top_n_by_measure(totals.categories, "category"),
            "Top Category by Revenue",
            col("category"),
            revenue_details,
        ),
    )


def build_dashboard_series(totals: DimensionTotals) -> DataFrame:
    """Return the data points of the nine dashboard charts as chart, position, label and value."""
    months = _with_chronological_rank(trends.monthly_summary(totals.days), "year_month")
    quarters = _with_chronological_rank(
        trends.quarterly_revenue(totals.days), "year_quarter"
    )
    weekdays = _with_chronological_rank(trends.weekday_revenue(totals.days), "weekday")
    charts = {
        "product_revenue": (
            rankings.top_products_by_revenue(totals.products),
            "product",
            "revenue",
        ),
        "product_quantity": (
            rankings.top_products_by_quantity(totals.products),
            "product",
            "quantity",
        ),
        "category_revenue": (
            rankings.category_performance(totals.categories),
            "category",
            "revenue",
        ),
        "region_revenue": (
            rankings.region_revenue(totals.regions),
            "region",
            "revenue",
        ),
        "monthly_revenue": (months, "year_month", "revenue"),
        "monthly_sales": (months, "year_month", "sales"),
        "monthly_average": (months, "year_month", "avg_transaction"),
        "quarterly_revenue": (quarters, "year_quarter", "revenue"),
        "weekday_revenue": (weekdays, "day_name", "revenue"),
    }
    series = [
        points.select(
            lit(chart), "rank", label_col, col(value_col).cast("double")
        ).toDF("chart", "position", "label", "value")
        for chart, (points, label_col, value_col) in charts.items()
    ]
    return stacked(*series)


def build_report_lines(totals: DimensionTotals) -> DataFrame:
    """Return the report body as section, position and line. The result is empty if there are no sales."""
    revenue = F.sum("revenue")
    transactions = F.sum("transactions")
    summary = array(
        _concat_text("Total Revenue: ", format_dollars(revenue)),
        _concat_text("Total Transactions: ", format_number(transactions, 0)),
        _concat_text(
            "Average Transaction Value: $", rounded_ratio(revenue, transactions, 2)
        ),
        _concat_text("Date Range: ", F.min("sale_date"), " to ", F.max("sale_date")),
    )
    summary_lines = totals.days.agg(summary.alias("lines")).select(
        posexplode(array_compact("lines"))
    )
    top_products = rankings.top_products_by_revenue(totals.products)
    months = _with_chronological_rank(trends.monthly_summary(totals.days), "year_month")
    return stacked(
        _select_section_lines(
            summary_lines.withColumn("rank", col("pos") + 1), "summary", col("col")
        ),
        _select_section_lines(
            top_products,
            "products",
            _concat_text(
                col("rank"), ". ", col("product"), ": ", format_dollars("revenue")
            ),
        ),
        _select_section_lines(
            months,
            "months",
            _concat_text(col("year_month"), ": ", format_dollars("revenue")),
        ),
    )


def render_report(lines: DataFrame, run_time: datetime) -> DataFrame:
    """Add the title and headings to the report lines and sort them in display order.

    The report is small (one line per month plus about thirty), so it uses a single partition to produce one file.
    """
    banner = "=" * REPORT_WIDTH
    headings = {
        "title": [
            banner,
            REPORT_TITLE,
            f"Generated on: {run_time:%Y-%m-%d %H:%M:%S}",
            banner,
        ],
        **{
            section: ["", heading, "-" * REPORT_WIDTH]
            for section, heading in REPORT_SECTIONS.items()
        },
        "end": ["", banner, "END OF REPORT", banner],
    }
    heading_structs = [
        struct(lit(section).alias("section"), lit("\n".join(text)).alias("line"))
        for section, text in headings.items()
    ]
    report = stacked(
        lines, lines.sparkSession.tvf.inline(array(*heading_structs))
    ).repartition(1)
    section_order = array_position(lit(list(headings)), col("section"))
    return report.sortWithinPartitions(
        section_order, asc_nulls_first("position")
    ).select("line")


def _concat_text(*parts: Column | str) -> Column:
    return concat(*(lit(part).cast("string") for part in parts))


def _select_insight(
    df: DataFrame, metric: str, value: Column, details: Column
) -> DataFrame:
    return df.select(
        lit(metric).alias("metric"), value.alias("value"), details.alias("details")
    )


def _select_section_lines(df: DataFrame, section: str, line: Column) -> DataFrame:
    position = col("rank").cast("bigint").alias("position")
    return df.select(lit(section).alias("section"), position, line.alias("line"))


def _with_chronological_rank(periods: DataFrame, order_col: str) -> DataFrame:
    return periods.withColumn(
        "rank", row_number().over(Window.orderBy(order_col)).cast("bigint")
    )
