"""Queries over stored orders. Orders do not store prices, so they are valued at current catalog prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    left,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, line_total, money_sum, or_zero
from tillhouse.operators.keyed import select_distinct_requests, lookup_join
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.operators.shop.catalog import select_products

ORDER_STATUSES = ("created", "paid", "failed", "shipped")
SHORT_ID_LENGTH = 8


def order_lines(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explode orders into one priced row per item, with outcome ``ok`` or ``missing_product``."""
    items = orders.select(
        "order_id", posexplode("order_items").alias("index", "item")
    ).select("*", "item.*")
    products = select_products(catalog, "name", "price").withColumn(
        "outcome", lit("ok")
    )
    return lookup_join(items, products, "product_id").select(
        "order_id",
        (col("index") + 1).cast("bigint").alias("line_no"),
        "product_id",
        "quantity",
        coalesce("outcome", lit("missing_product")).alias("outcome"),
        "name",
        "price",
        line_total(col("price"), col("quantity")).alias("line_total"),
    )


def with_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's ``subtotal`` and a ``summary`` like ``Mug x2, Pen x1``; each is null if any input is null."""

    def null_if_incomplete(col_name: str, agg_expr: Column) -> Column:
        return when(count(col_name) == count("*"), agg_expr)

    labeled_lines = lines.withColumn(
        "words", concat("name", lit(" x"), col("quantity").cast("string"))
    )
    ordered_labels = sort_array(collect_list(struct("line_no", "words"))).words
    totals = labeled_lines.groupBy("order_id").agg(
        count("*").alias("lines"),
        null_if_incomplete("words", array_join(ordered_labels, ", ")).alias("summary"),
        null_if_incomplete("line_total", money_sum("line_total")).alias("subtotal"),
    )
    is_empty = col("lines").isNull()
    return orders.join(totals, "order_id", "left").select(
        *orders.columns,
        when(is_empty, "").otherwise(col("summary")).alias("summary"),
        when(is_empty, lit(0).cast(MONEY_TOTAL_TYPE))
        .otherwise(col("subtotal"))
        .alias("subtotal"),
    )


def build_order_history(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return orders of any status with their summary and subtotal, numbered by creation time per customer."""
    ranked = (
        SkewAwareWindow.of(orders, "user_id", ["created_at", "order_id"])
        .with_rank("position")
        .rows
    )
    short_id = left("order_id", lit(SHORT_ID_LENGTH)).alias("short_id")
    return with_order_totals(ranked, order_lines(orders, catalog)).select(
        "order_id", "user_id", "position", short_id, "status", "summary", "subtotal"
    )


def get_user_orders(orders: DataFrame, catalog: DataFrame, user_id: int) -> DataFrame:
    """Return one customer's order history, oldest first."""
    return build_order_history(
        orders.filter(col("user_id") == user_id), catalog
    ).orderBy("position")


def match_payments(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each payment lookup to the earliest order with its reference; ``candidates`` counts all matching orders."""
    order = struct("order_id", col("user_id").alias("order_user_id"), "status")
    orders_by_reference = orders.groupBy(
        col("payment_reference").alias("reference")
    ).agg(
        count("*").alias("candidates"),
        min_by(order, struct("created_at", "order_id")).alias("first"),
    )
    return lookup_join(
        select_distinct_requests(events, "view_payment", "reference"),
        orders_by_reference,
        "reference",
    ).select("seq", "reference", or_zero("candidates").alias("candidates"), "first.*")
