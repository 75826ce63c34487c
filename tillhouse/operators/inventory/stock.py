"""Stock records: ``product_id``, ``stock_quantity`` and ``stock_updated_at``.

A movement is a valid form submission that sets the stock level, adjusts it or records a sale.
Movements for products without a stock record are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, min_by, when

from tillhouse.functions.numbers import or_zero
from tillhouse.operators.keyed import (
    BEFORE_LOG_SEQ,
    lookup_join,
    filter_by_kind,
    stacked,
)
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import checkpoint_to_parquet


def stock_records(products: DataFrame) -> DataFrame:
    """Select the stock records from the stored product table."""
    return products.filter(col("stock_quantity").isNotNull()).select(
        "product_id", "stock_quantity", "stock_updated_at"
    )


def check_stock_records(forms: DataFrame, stock: DataFrame) -> DataFrame:
    """Flag valid forms that have no stock record: ``sold_without_stock`` for a sale, otherwise ``no_stock_record``."""
    joined = lookup_join(
        forms, stock.select("product_id", "stock_quantity"), "product_id"
    )
    no_stock_outcome = when(col("kind") == "sale", "sold_without_stock").otherwise(
        "no_stock_record"
    )
    outcome = when(
        (col("outcome") == "ok") & col("stock_quantity").isNull(), no_stock_outcome
    )
    return joined.withColumn("outcome", outcome.otherwise(col("outcome"))).select(
        *forms.columns
    )


def closing_stock(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the stock records after all movements, timestamped with each product's latest movement.

    Only a product's latest stock count (``set``) and later movements matter, so this aggregates without sorting.
    """
    latest_counts = (
        filter_by_kind(movements, "set")
        .groupBy("product_id")
        .agg(F.max("seq").alias("count_seq"))
    )
    since_count = lookup_join(movements, latest_counts, "product_id").filter(
        col("seq") >= coalesce("count_seq", "seq")
    )
    is_count = col("kind") == "set"
    amount = when(is_count, col("quantity")).otherwise(_change())
    movement_totals = (
        since_count.select(
            "seq",
            "ts",
            "product_id",
            is_count.alias("is_count"),
            amount.alias("amount"),
        )
        .distinct()
        .groupBy("product_id")
        .agg(
            bool_or("is_count").alias("counted"),
            F.sum("amount").alias("amount"),
            max_by("ts", "seq").alias("ts"),
        )
    )
    base_quantity = when(col("counted"), 0).otherwise(col("stock_quantity"))
    return stock.join(movement_totals, "product_id", "left").select(
        "product_id",
        (base_quantity + or_zero("amount")).alias("stock_quantity"),
        coalesce("ts", "stock_updated_at").alias("stock_updated_at"),
    )


def running_stock(stock: DataFrame, movements: DataFrame) -> DataFrame:
    """Return each movement with its quantity ``change`` and the resulting ``balance``.

    A stock count sets the offset between the balance and the running total of all changes, until the
    next count. The stored record is unioned into the log as the first count to avoid a join.
    """
    opening_stock = stock.select(
        "product_id",
        lit(BEFORE_LOG_SEQ).alias("seq"),
        lit("opening").alias("kind"),
        col("stock_quantity").alias("quantity"),
    )
    log = stacked(
        movements.select("seq", "product_id", "kind", "ts", "quantity"), opening_stock
    )
    offset = when(col("kind").isin("opening", "set"), col("quantity") - col("moved"))
    windowed = (
        SkewAwareWindow.of(log, "product_id", distinct=True)
        .with_total("moved", _change())
        .with_previous("previous_gap", offset)
        .with_previous("has_record", when(col("kind") == "opening", True))
    )
    return windowed.rows.filter("has_record").select(
        "seq",
        "product_id",
        "kind",
        "ts",
        coalesce(_change(), offset - col("previous_gap")).alias("change"),
        (coalesce(offset, "previous_gap") + col("moved")).alias("balance"),
    )


def rewind_ledger(
    stock: DataFrame, ledger: DataFrame, movements: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stock before each product's first new movement, and the movements plus later ledger rows to replay."""
    first_seqs = movements.groupBy("product_id").agg(F.min("seq").alias("first_seq"))
    rolled_back = checkpoint_to_parquet(
        lookup_join(ledger, first_seqs, "product_id", "inner").filter(
            col("seq") > col("first_seq")
        )
    )
    kind = col("kind")
    change = col("change")
    balance = col("balance")
    prior_levels = rolled_back.groupBy("product_id").agg(
        min_by(balance - change, "seq").alias("level")
    )
    level = coalesce("level", "stock_quantity").alias("stock_quantity")
    quantity = (
        when(kind == "set", balance).when(kind == "sale", -change).otherwise(change)
    )
    to_replay = rolled_back.select(
        "seq", "product_id", "kind", "ts", quantity.alias("quantity")
    )
    return stock.join(prior_levels, "product_id", "left").select(
        "product_id", level
    ), stacked(movements, to_replay)


def stock_after_ledger(stock: DataFrame, ledger: DataFrame) -> DataFrame:
    """Update the stock records from each product's latest row in the result of :func:`running_stock`."""
    latest = ledger.groupBy("product_id").agg(
        *(max_by(name, "seq").alias(name) for name in ("balance", "ts"))
    )
    return stock.join(latest, "product_id", "left").select(
        "product_id",
        coalesce("balance", "stock_quantity").alias("stock_quantity"),
        coalesce("ts", "stock_updated_at").alias("stock_updated_at"),
    )


def _change() -> Column:
    kind, quantity = col("kind"), col("quantity")
    return when(kind == "adjust", quantity).when(kind == "sale", -quantity)
