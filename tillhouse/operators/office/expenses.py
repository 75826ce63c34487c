"""Expenses: ledger records, monthly totals and currency conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit

from tillhouse.functions.numbers import money_sum, read_money
from tillhouse.functions.text import empty_if_null
from tillhouse.operators.keyed import select_distinct_requests, filter_by_kind, stacked

RUPEES_PER_DOLLAR = 83.2


def expense_records(entries: DataFrame) -> DataFrame:
    """Convert expense entries to unvalidated ledger records dated by ``ts``. Keeps duplicates; supports streaming."""
    date_text = col("ts").cast("date").cast("string").alias("date_text")
    amount_text = col("amount").alias("amount_text")
    return filter_by_kind(entries, "add_expense").select(
        "seq", date_text, amount_text, "category", "note"
    )


def distinct_expense_records(entries: DataFrame) -> DataFrame:
    """Return :func:`expense_records` deduplicated by ``seq``."""
    return expense_records(entries).dropDuplicates(["seq"])


def ledger_month() -> Column:
    """Extract a record's month as the ``YYYY-MM`` prefix of ``date_text``, which is not validated."""
    return left(empty_if_null("date_text"), lit(len("YYYY-MM")))


def monthly_totals(
    ledger: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate the entry count, total and unparseable amount count per month, adding any ``previous_totals``."""
    amounts = ledger.select(
        ledger_month().alias("month"), read_money("amount_text").alias("total")
    )
    increments = amounts.withColumns(
        {"entries": lit(1), "bad_amounts": col("total").isNull().cast("int")}
    )
    return (
        stacked(increments, previous_totals)
        .groupBy("month")
        .agg(
            F.sum("entries").alias("entries"),
            money_sum("total").alias("total"),
            F.sum("bad_amounts").alias("bad_amounts"),
        )
    )


def convert_currency(entries: DataFrame, rate: float = RUPEES_PER_DOLLAR) -> DataFrame:
    """Convert each expense amount from INR to USD and from USD to INR, without rounding; null if unparseable."""
    amounts = select_distinct_requests(
        entries, "add_expense", read_money("amount").alias("amount")
    )
    amount = col("amount").cast("double")
    return amounts.withColumns(
        {"inr_to_usd": amount / rate, "usd_to_inr": amount * rate}
    )
