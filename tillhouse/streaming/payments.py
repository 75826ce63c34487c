"""Streaming updates to receipts and order statuses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.keyed import last_per_key
from tillhouse.operators.shop.payments import (
    BUILT_IN_METHODS,
    apply_settlements,
    create_receipts,
    settle_payments,
)
from tillhouse.sources.output import TableChange, Output
from tillhouse.streaming.feed import BATCHES, process_table_incrementally
from tillhouse.streaming.state import OrderedBatch, build_ordered_writer

EVENT_FIELDS = [
    "seq",
    "ts",
    "kind",
    "user_id",
    "method",
    "reference",
    "code_ok",
    "transaction_id",
    "delivered",
]


def settlement_writer(events: DataFrame, output: Output) -> DataStreamWriter:
    """Build a writer that upserts the latest receipt per reference into ``receipts``. Late events go to ``late``."""

    def compute_changes(batch: OrderedBatch) -> dict[str, TableChange]:
        resumed = batch.resume(
            batch.rows, "reference", create_receipts(batch.rows).limit(0), "receipts"
        )
        receipts = create_receipts(resumed.timely).unionByName(resumed.state)
        latest_receipts = apply_settlements(
            last_per_key(receipts, "reference"),
            settle_payments(resumed.timely, receipts),
        )
        last_seqs = resumed.timely.groupBy("reference").agg(
            F.max("seq").alias("last_seq")
        )
        return {
            "receipts": batch.keep(
                latest_receipts.join(last_seqs, "reference"), "reference"
            )
        }

    return build_ordered_writer(_select_payment_events(events), output, compute_changes)


def stream_payment_settlement(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Update receipt and order statuses as checkouts and confirmations arrive."""
    output = Output(spark, out)
    job = partial(settlement_writer, output=output)
    process_table_incrementally(
        output,
        data_dir,
        "shop_events",
        _select_payment_events,
        job,
        batches,
        in_order=True,
    )
    return output.read("receipts").select(
        "reference", "method", "status", "order_status", "attempts", "failures"
    )


def _select_payment_events(events: DataFrame) -> DataFrame:
    is_supported_checkout = (col("kind") == "checkout") & col("method").isin(
        *BUILT_IN_METHODS
    )
    return (
        events.filter(is_supported_checkout | (col("kind") == "confirm"))
        .dropna(subset="reference")
        .select(*EVENT_FIELDS)
    )
