"""Stock reservation for carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillhouse.operators.keyed import filter_by_kind
from tillhouse.operators.ordering.replay import (
    BLOCK,
    EVENTS,
    OPENING,
    Blocks,
    ReplayRule,
    replay,
)
from tillhouse.operators.shop.catalog import get_opening_stock
from tillhouse.operators.shop.stock_maps import PLACE, compute_block_opening_stock

STOCK_KINDS = ("add", "remove", "restock")


class ReservationStateMachine(ReplayRule):
    """Apply each request's stock ``change`` unless it would reserve more than is available."""

    key = "product_id"
    state = {"stock": ("bigint", None)}

    def step(self, state: Column, event: Column) -> Column:
        stock, change = state["stock"], event["change"]
        return self.decision(
            request_outcome(stock, change), state, stock=stock_after(stock, change)
        )

    def open_blocks(self, blocks: Blocks) -> DataFrame:
        product_blocks = blocks.rows.select(
            self.key,
            BLOCK,
            f"{OPENING}.stock",
            col(EVENTS)["change"].cast("array<long>"),
        )
        return compute_block_opening_stock(
            product_blocks.toDF(*PLACE, "stock", "changes")
        ).toDF(self.key, BLOCK, "stock")


RESERVATION_STATE_MACHINE = ReservationStateMachine()


def request_outcome(stock: Column, change: Column) -> Column:
    """Classify a stock request as ``invalid``, ``unknown_product``, ``accepted`` or ``insufficient``."""
    validation_error = when(change == 0, "invalid").when(
        stock.isNull(), "unknown_product"
    )
    return validation_error.when(
        _has_sufficient_stock(stock, change), "accepted"
    ).otherwise("insufficient")


def stock_after(stock: Column, change: Column) -> Column:
    """Return the stock level after a request, unchanged if the request is rejected."""
    return when(_has_sufficient_stock(stock, change), stock + change).otherwise(stock)


def extract_stock_requests(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select add, remove and restock events with their signed stock ``change``. Supports streaming DataFrames.

    The change is 0 for invalid requests: those without a positive quantity, and cart requests without a user.
    """
    return filter_by_kind(events, *STOCK_KINDS).select(
        "seq", "kind", "product_id", *extra_columns, _change().alias("change")
    )


def reserve_stock(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replay stock requests in order, accepting each cart add that has sufficient stock.

    A remove releases its full quantity back to stock, regardless of the cart contents.
    """
    return select_reservation_columns(
        replay(
            extract_stock_requests(events),
            RESERVATION_STATE_MACHINE,
            get_opening_stock(catalog),
        )
    )


def select_reservation_columns(evaluated_requests: DataFrame) -> DataFrame:
    """Project evaluated requests to the reservation output schema."""
    return evaluated_requests.select(
        "seq", "kind", "product_id", "outcome", col("stock").alias("stock_after")
    )


def _has_sufficient_stock(stock: Column, change: Column) -> Column:
    return (change > 0) | (stock >= -change)


def _change() -> Column:
    kind, quantity = col("kind"), col("quantity")
    is_valid = (quantity > 0) & ((kind == "restock") | col("user_id").isNotNull())
    return when(is_valid, when(kind == "add", -quantity).otherwise(quantity)).otherwise(
        0
    )
