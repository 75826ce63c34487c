"""Stockout duration and days of cover per product.

Avoids building a date spine per product. Movements are aggregated to one row per product and day with activity, and
each row represents the interval until the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.operators.inventory.stock import running_stock
from tillhouse.operators.keyed import BEFORE_LOG_SEQ, stacked


def logged_day_range(forms: DataFrame) -> range:
    """Return the days from the earliest to the latest form, inclusive, as days since the Unix epoch."""
    day = unix_date(col("ts").cast("date"))
    first_day, last_day = forms.agg(F.min(day), F.max(day)).first()
    return range(0) if first_day is None else range(first_day, last_day + 1)


def stock_cover(stock: DataFrame, movements: DataFrame, period: range) -> DataFrame:
    """Compute each stock record's final ``quantity``, ``units_sold`` and stockout metrics over a period.

    A day's closing balance is the balance after the last movement, by ``seq``, dated on or before that day.
    ``stockout_days`` counts the days that close at or below 0, and ``longest_stockout`` is their longest consecutive run.
    ``days_of_cover`` is how long the quantity lasts at the period's sales rate, or null unless ``units_sold`` is positive.
    """
    units_sold = when(col("kind") == "sale", -col("change")).alias("sold")
    balances = running_stock(stock, movements).withColumn(
        "day", unix_date(col("ts").cast("date"))
    )
    opening_columns = {
        "seq": lit(BEFORE_LOG_SEQ),
        "day": lit(period.start),
        "balance": col("stock_quantity"),
    }
    ledger = stacked(
        balances.select("product_id", "day", "seq", "balance", units_sold),
        stock.withColumns(opening_columns),
    )
    last_entry = F.max(struct("seq", "balance")).alias("last")
    daily_totals = ledger.groupBy("product_id", "day").agg(
        last_entry, F.sum("sold").alias("sold")
    )

    product_window = Window.partitionBy("product_id").orderBy("day")
    closing_balance = F.max("last").over(product_window)["balance"]
    end_day = lead("day", 1, period.stop).over(product_window)
    intervals = daily_totals.withColumns(
        {"closing": closing_balance, "end": end_day.cast("bigint")}
    )
    is_stockout = col("closing") <= 0
    stockout_start = coalesce(
        F.max(when(~is_stockout, col("end"))).over(product_window), lit(period.start)
    )
    totals = (
        intervals.withColumn("out_since", stockout_start)
        .groupBy("product_id")
        .agg(
            max_by("closing", "day").alias("quantity"),
            or_zero(F.sum("sold")).alias("units_sold"),
            or_zero(F.sum(when(is_stockout, col("end") - col("day")))).alias(
                "stockout_days"
            ),
            F.max(col("end") - col("out_since")).alias("longest_stockout"),
        )
    )
    days_of_cover = (
        greatest("quantity", lit(0)).cast("double") * len(period) / col("units_sold")
    )
    return totals.withColumn(
        "days_of_cover", when(col("units_sold") > 0, days_of_cover)
    )
