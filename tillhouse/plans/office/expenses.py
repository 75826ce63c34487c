"""Expense tracker jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from tillhouse.functions.numbers import read_money
from tillhouse.operators.keyed import lookup_join, stacked
from tillhouse.operators.office.expenses import (
    RUPEES_PER_DOLLAR,
    convert_currency,
    distinct_expense_records,
    ledger_month,
    monthly_totals,
)
from tillhouse.session import checkpoint_to_parquet, saved
from tillhouse.sources.delivered import IncrementalFileLoad, load_delivered_files
from tillhouse.sources.expense_csv import (
    FIELDS,
    LEDGER_CSV,
    read_ledger_file,
    read_ledgers,
)
from tillhouse.sources.output import (
    TableChange,
    Output,
    append,
    mark_processed,
    replace,
)
from tillhouse.sources.single_file import SingleFile
from tillhouse.sources.tables import read_table


def expense_tracker_report(
    spark: SparkSession, data_dir: str, out: str | None = None, path: str | None = None
) -> DataFrame:
    """Append expenses from ledger files and console entries to the CSV ``ledger``, and return monthly totals.

    Reruns are idempotent, and files that have grown or changed since the last run are reloaded. ``entries`` tracks
    the source of each ledger record. Files with malformed quoting and records without exactly four fields are
    listed in ``quarantine`` and excluded from the ledger. Records with unparseable amounts appear in both.
    """
    output = Output(spark, out)
    incremental_load = IncrementalFileLoad(
        output,
        load_delivered_files(spark, data_dir, "expense_csv", path, missing_ok=True),
        "seen_files",
    )
    console_records = distinct_expense_records(
        output.unseen(*output.inputs(data_dir, "console_entries"))
    )
    is_malformed = col("field_count") != len(FIELDS)
    reason = when(is_malformed, "wrong_field_count").when(
        read_money("amount_text").isNull(), "unreadable_amount"
    )
    file_records, malformed_files = read_ledgers(incremental_load.files)
    records = stacked(
        file_records, console_records.withColumn("field_count", lit(len(FIELDS)))
    )
    records = checkpoint_to_parquet(records.withColumn("reason", reason))
    entries = incremental_load.merge(
        "entries",
        records.filter(~is_malformed).select("file_id", "record_no", "seq", *FIELDS),
    )
    errors = stacked(records.dropna(subset="reason"), malformed_files)
    output.publish(
        entries=entries,
        ledger=TableChange(
            entries.rows.select(*FIELDS), entries.keeps_earlier, LEDGER_CSV
        ),
        quarantine=incremental_load.merge("quarantine", errors),
        seen=mark_processed(records.dropna(subset="seq")),
        **incremental_load.loaded(),
    )
    return monthly_totals(output.read("ledger"))


def expense_file_report(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Incrementally load one CSV ledger of any size into ``expenses``, with monthly totals in ``months``.

    Reruns resume from the last bookmark unless the file has been replaced. Records with malformed quoting or
    without exactly four fields are listed in ``quarantine`` and excluded from ``expenses``. Records with
    unparseable amounts appear in both.
    """
    output = Output(spark, out)
    batch = read_ledger_file(SingleFile(spark, source), output.notes.get("bookmark"))
    fields = {name: get("fields", index) for index, name in enumerate(FIELDS)}
    has_valid_field_count = size("fields") == len(FIELDS)
    parsed = batch.records.withColumns(fields).select(
        "record_no",
        *FIELDS,
        ledger_month().alias("month"),
        read_money("amount_text").alias("amount"),
        when(col("fields").isNull(), "broken_quoting")
        .when(~has_valid_field_count, "wrong_field_count")
        .alias("fault"),
        "record",
    )
    amount_error = when(col("amount").isNull(), "unreadable_amount")
    validated = parsed.withColumn("reason", coalesce("fault", amount_error))
    records = saved(
        validated.withColumn("record", when(col("reason").isNotNull(), col("record")))
    )
    expenses = records.filter(col("fault").isNull()).drop("fault", "record", "reason")
    append_or_replace = append if batch.appended else replace
    output.publish(
        notes={"bookmark": batch.bookmark},
        expenses=append_or_replace(expenses),
        months=replace(
            monthly_totals(expenses, output.get("months") if batch.appended else None)
        ),
        quarantine=append_or_replace(
            records.dropna(subset="reason").select("record_no", "reason", "record")
        ),
    )
    totals = output.read("months").select("month", col("total").alias("month_total"))
    return lookup_join(output.read("expenses"), totals, "month").select(
        *expenses.columns, "month_total"
    )


def expense_ledger_scan(
    spark: SparkSession, data_dir: str, out: str | None = None, path: str | None = None
) -> DataFrame:
    """Parse ledger files into records, preserving raw text. Files with malformed quoting go to ``quarantine``."""
    records, malformed_files = read_ledgers(
        load_delivered_files(spark, data_dir, "expense_csv", path, missing_ok=True)
    )
    Output(spark, out).publish(quarantine=replace(malformed_files))
    return records


def expense_currency_convert(
    spark: SparkSession, data_dir: str, rate: float = RUPEES_PER_DOLLAR
) -> DataFrame:
    """Convert each expense in the console log between INR and USD at a fixed exchange rate."""
    return convert_currency(read_table(spark, data_dir, "console_entries"), rate)
