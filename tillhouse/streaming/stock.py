"""Streaming shop and inventory stock updates. Stock levels are stored in ``stock``, and late events in ``late``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.inventory import forms as form_rules
from tillhouse.operators.inventory.reports import REORDER_THRESHOLD
from tillhouse.operators.inventory.stock import running_stock
from tillhouse.operators.keyed import filter_by_outcome, lookup_join, filter_by_kind
from tillhouse.operators.ordering.replay import replay
from tillhouse.operators.shop.catalog import get_opening_stock
from tillhouse.operators.shop.stock import (
    RESERVATION_STATE_MACHINE,
    STOCK_KINDS,
    select_reservation_columns,
    extract_stock_requests,
)
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.buckets import BucketedLookupTable
from tillhouse.sources.output import TableChange, Output, append
from tillhouse.sources.tables import read_table
from tillhouse.streaming.feed import BATCHES, process_table_incrementally
from tillhouse.streaming.state import OrderedBatch, build_ordered_writer


def reservation_writer(
    events: DataFrame, catalog: DataFrame, output: Output
) -> DataStreamWriter:
    """Build a writer that appends the outcome and resulting stock of each add, remove and restock to ``decisions``."""
    opening_stock_lookup = BucketedLookupTable(get_opening_stock(catalog), "product_id")

    def compute_changes(batch: OrderedBatch) -> dict[str, TableChange]:
        keyed_rows = batch.rows.dropna(subset="product_id")
        null_key_rows = batch.rows.filter(col("product_id").isNull())
        # Requests with a null product_id have no state and cannot be late, but must still be deduplicated.
        null_key_rows = (
            output.unseen(null_key_rows, seen="decisions")
            if batch.overlaps
            else null_key_rows
        )
        resumed = batch.resume(
            keyed_rows,
            "product_id",
            opening_stock_lookup.rows_of(keyed_rows, batch.is_large),
            "stock",
        )
        decisions = checkpoint_to_parquet(
            replay(
                resumed.timely.unionByName(null_key_rows),
                RESERVATION_STATE_MACHINE,
                resumed.state,
            )
        )
        stock_levels = _get_latest_stock_level(
            decisions.dropna(subset="product_id"), "stock"
        )
        return {
            "decisions": append(select_reservation_columns(decisions)),
            "stock": batch.keep(stock_levels, "product_id"),
        }

    return build_ordered_writer(extract_stock_requests(events), output, compute_changes)


def stream_stock_reservation(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Accept or reject cart additions as they arrive, based on each product's remaining stock."""
    output = Output(spark, out)
    job = partial(
        reservation_writer,
        catalog=read_table(spark, data_dir, "shop_catalog"),
        output=output,
    )
    process_table_incrementally(
        output,
        data_dir,
        "shop_events",
        _select_stock_events,
        job,
        batches,
        in_order=True,
    )
    return output.read("decisions")


def low_stock_writer(
    forms: DataFrame,
    products: DataFrame,
    output: Output,
    threshold: int = REORDER_THRESHOLD,
) -> DataStreamWriter:
    """Build a writer that appends to ``alerts`` when a form lowers stock from above ``threshold`` to at or below it."""
    opening_stock = products.dropna(subset="stock_quantity").select(
        "product_id", "sku", "stock_quantity"
    )
    product_lookup = BucketedLookupTable(opening_stock, "product_id")

    def compute_changes(batch: OrderedBatch) -> dict[str, TableChange]:
        batch_products = product_lookup.rows_of(batch.rows, batch.is_large)
        resumed = batch.resume(
            batch.rows, "product_id", batch_products.drop("sku"), "stock"
        )
        ledger = checkpoint_to_parquet(running_stock(resumed.state, resumed.timely))
        before = (col("balance") - col("change")).alias("stock_before")
        after = col("balance")
        alerts = lookup_join(
            ledger.filter((before > threshold) & (after <= threshold)),
            batch_products,
            "product_id",
        )
        stock_levels = _get_latest_stock_level(
            ledger.withColumnRenamed("balance", "stock_quantity"), "stock_quantity"
        )
        return {
            "alerts": append(
                alerts.select(
                    "seq", "product_id", "sku", "ts", before, after.alias("stock_after")
                )
            ),
            "stock": batch.keep(stock_levels, "product_id"),
        }

    return build_ordered_writer(
        filter_by_outcome(form_rules.stock_forms(forms), "ok"), output, compute_changes
    )


def stream_low_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    threshold: int = REORDER_THRESHOLD,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit an alert whenever a product's stock drops to or below the reorder threshold."""
    output = Output(spark, out)
    products = read_table(spark, data_dir, "inventory_products")
    job = partial(
        low_stock_writer, products=products, output=output, threshold=threshold
    )
    process_table_incrementally(
        output,
        data_dir,
        "inventory_forms",
        _select_stock_movement_forms,
        job,
        batches,
        in_order=True,
    )
    return output.read("alerts")


def _select_stock_events(events: DataFrame) -> DataFrame:
    return filter_by_kind(events, *STOCK_KINDS).select(
        "seq", "kind", "user_id", "product_id", "quantity"
    )


def _select_stock_movement_forms(forms: DataFrame) -> DataFrame:
    return filter_by_kind(forms, *form_rules.STOCK_KINDS).select(
        "seq", "ts", "kind", "product_id", "quantity", "unit_price"
    )


def _get_latest_stock_level(df: DataFrame, stock_col: str) -> DataFrame:
    return df.groupBy("product_id").agg(
        F.max("seq").alias("last_seq"), max_by(stock_col, "seq").alias(stock_col)
    )
