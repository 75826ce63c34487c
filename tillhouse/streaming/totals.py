"""Streaming aggregations. Rows may arrive in any order, and late data is always included."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.times import from_micros, to_micros
from tillhouse.operators.blog.engagement import hits
from tillhouse.operators.blog.pages import live_posts
from tillhouse.operators.keyed import counter_or_zero, filter_by_kind, stacked
from tillhouse.operators.office.expenses import expense_records, monthly_totals
from tillhouse.operators.ordering.slices import min_rows
from tillhouse.operators.sales.totals import filter_valid_sales
from tillhouse.operators.sales.trends import monthly_summary
from tillhouse.session import IterativeCheckpoint
from tillhouse.sources.buckets import BucketedLookupTable
from tillhouse.sources.expense_csv import FIELDS, LEDGER_CSV
from tillhouse.sources.output import TableChange, Output, append, replace, upsert
from tillhouse.sources.tables import read_table
from tillhouse.streaming.copies import build_deduplicating_writer
from tillhouse.streaming.feed import (
    BATCHES,
    Batch,
    process_table_incrementally,
    build_batch_writer,
)


def monthly_sales_writer(records: DataFrame, output: Output) -> DataStreamWriter:
    """Build a writer that upserts the sales summary of each month affected by a batch into ``months``."""
    summary = monthly_summary(filter_valid_sales(records))
    return build_batch_writer(
        summary,
        output,
        lambda batch: {"months": upsert(batch.rows, "year_month")},
        "update",
    )


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Incrementally update the monthly sales summary, revising earlier months for late-arriving sales."""
    output = Output(spark, out)
    job = partial(monthly_sales_writer, output=output)
    process_table_incrementally(
        output, data_dir, "sale_records", _select_sales_summary_fields, job, batches
    )
    return output.read("months")


def view_counts_writer(
    requests: DataFrame, posts: DataFrame, output: Output, seq_gap: int = 1
) -> DataStreamWriter:
    """Build a writer that upserts the view count of each live post requested in a batch into ``counters``.

    ``seq_gap`` is the approximate difference in ``seq`` between consecutive hits; see the ``copies`` module.
    """
    post_lookup = BucketedLookupTable(
        live_posts(posts).select("post_id", "views"), "post_id"
    )
    checkpoint = IterativeCheckpoint()

    def compute_changes(batch: Batch) -> dict[str, TableChange]:
        last_hit_at = from_micros(F.max("at")).alias("last_hit_at")
        batch_counts = checkpoint.replace(
            batch.rows.groupBy("post_id").agg(count("*").alias("new_hits"), last_hit_at)
        )
        post_count = batch_counts.count()
        is_large = post_count >= min_rows(batch_counts)
        combined = stacked(
            batch_counts,
            (
                output.versions("counters", batch_counts, is_large)
                if "counters" in output.tables
                else None
            ),
        )
        # Counters increase monotonically, so a post's maximum stored value is its latest.
        total_hits = F.sum("new_hits") + or_zero(
            F.max(counter_or_zero(combined, "hits"))
        )
        counts = combined.groupBy("post_id").agg(
            total_hits.alias("hits"), F.max("last_hit_at").alias("last_hit_at")
        )
        views = (or_zero("views") + col("hits")).alias("views")
        counters = counts.join(
            post_lookup.rows_of(batch_counts, is_large), "post_id"
        ).select("post_id", "hits", views, "last_hit_at")
        return {"counters": upsert(counters, "post_id", at_most=post_count)}

    hit_events = hits(requests).select(
        "seq", "post_id", to_micros(col("ts")).alias("at")
    )
    return build_deduplicating_writer(hit_events, output, compute_changes, seq_gap)


def stream_view_counts(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Incrementally update post view counts, dropping duplicate requests regardless of how late they arrive."""
    output = Output(spark, out)
    job = partial(
        view_counts_writer,
        posts=read_table(spark, data_dir, "blog_posts"),
        output=output,
    )
    process_table_incrementally(output, data_dir, "blog_requests", hits, job, batches)
    return output.read("counters")


def expense_ledger_writer(
    entries: DataFrame, output: Output, seq_gap: int = 1
) -> DataStreamWriter:
    """Build a writer that atomically appends each batch's expenses to the CSV ``ledger`` and updates ``months``."""

    def compute_changes(batch: Batch) -> dict[str, TableChange]:
        return {
            "ledger": append(batch.rows.select(*FIELDS), LEDGER_CSV),
            "months": replace(monthly_totals(batch.rows, output.get("months"))),
        }

    return build_deduplicating_writer(
        expense_records(entries), output, compute_changes, seq_gap
    )


def stream_expense_ledger(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Append expenses to the ledger as they are entered, and update the monthly totals."""
    output = Output(spark, out)
    process_table_incrementally(
        output,
        data_dir,
        "console_entries",
        _select_expenses,
        partial(expense_ledger_writer, output=output),
        batches,
    )
    return output.read("months")


def _select_sales_summary_fields(records: DataFrame) -> DataFrame:
    return filter_valid_sales(records).select(
        "sale_id", "sale_date", "quantity", "unit_price", "revenue"
    )


def _select_expenses(entries: DataFrame) -> DataFrame:
    return filter_by_kind(entries, "add_expense").select(
        "seq", "ts", "kind", "amount", "category", "note"
    )
