"""Per-product stock tracking when failed payments release the units reserved by their carts.

The released quantity depends on which adds were accepted, which in turn depends on earlier releases. If a product
repeatedly sells out, a one-unit difference changes which cart reserves it and when it is released, so replay from an
incorrect initial block state never converges. State is therefore carried between blocks by one sequential scan that
reads three integers per event and tracks only at-risk carts. Sorting and evaluating the events still run in parallel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    lit,
    struct,
    transform,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.operators.ordering.replay import (
    BLOCK,
    EVENTS,
    OPENING,
    Blocks,
    ReplayRule,
)
from tillhouse.operators.ordering.settling import (
    sort_and_deduplicate_groups,
    apply_decider,
)
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.operators.shop.stock import STOCK_KINDS, request_outcome, stock_after

# Placeholder checkout for carts whose payment never fails; their reservations need no tracking.
NO_FAILURE_SENTINEL = -(2**63)

FAILURE_KINDS = ("failure", "last_failure")

# Codes for an event's effect on a product, used by the scan that carries state between blocks.
REQUEST, REMOVAL, FAILURE, LAST_FAILURE, LISTING, WITHDRAWAL, EARLIER_LINE = range(7)


class StockCartStateMachine(ReplayRule):
    """Track a product's ``stock``, the units ``returned`` by the last event, and ``at_risk`` cart reservations.

    Each event has a ``kind``, a requested ``change`` and, if its cart's payment will fail, the cart's ``checkout``.
    Events are stock requests, cart lines from earlier batches (``kept``, ``ordered``), payment failures
    (``failure``, ``last_failure``) or catalog changes (``listed`` with initial stock, ``withdrawn``).
    """

    key = "product_id"
    state = {
        "stock": ("bigint", None),
        "returned": ("bigint", 0),
        "at_risk": ("array<struct<checkout bigint, held bigint>>", None),
    }
    unreported = ("at_risk",)
    # Each fold step copies the at-risk carts, so time and memory can grow quadratically with the fold length.
    longest_fold = 4_000

    def step(self, state: Column, event: Column) -> Column:
        stock, change = state["stock"], event["change"]
        # Fast path: Spark evaluates folds without codegen, and most events are requests that only affect stock.
        is_stock_only = (event["checkout"] == NO_FAILURE_SENTINEL) & event["kind"].isin(
            *STOCK_KINDS
        )
        fast_path = self.decision(
            request_outcome(stock, change),
            state,
            stock=stock_after(stock, change),
            returned=0,
        )
        return when(is_stock_only, fast_path).otherwise(
            self._general_step(state, event)
        )

    def _general_step(self, state: Column, event: Column) -> Column:
        kind = event["kind"]
        change = event["change"]
        checkout = event["checkout"]
        stock = state["stock"]
        at_risk = state["at_risk"]
        is_request = kind.isin(*STOCK_KINDS)
        reserved = or_zero(
            get(F.filter(at_risk, lambda cart: cart["checkout"] == checkout), 0)["held"]
        )
        outcome = when(is_request, request_outcome(stock, change)).otherwise("accepted")
        returned = when(kind.isin(*FAILURE_KINDS), reserved).otherwise(0)
        stock = (
            when(is_request, stock_after(stock, change))
            .when(kind == "listed", change)
            .when(kind != "withdrawn", stock + returned)
        )
        reservation = struct(
            checkout.alias("checkout"),
            when(kind != "last_failure", reserved - change).alias("held"),
        )
        other_carts = F.filter(at_risk, lambda cart: cart["checkout"] != checkout)
        updated_carts = F.filter(
            coalesce(concat(other_carts, array(reservation)), array(reservation)),
            lambda cart: cart["held"] > 0,
        )
        at_risk = when(
            (checkout != NO_FAILURE_SENTINEL) & _changes_cart(kind, outcome),
            updated_carts,
        ).otherwise(at_risk)
        return self.decision(
            outcome, state, stock=stock, returned=returned, at_risk=at_risk
        )

    def open_blocks(self, blocks: Blocks) -> DataFrame:
        inputs = {
            "first_stock": col(OPENING)["stock"],
            "effects": transform(EVENTS, _effect_code),
            "changes": transform(EVENTS, lambda event: or_zero(event["change"])),
            "checkouts": transform(
                EVENTS,
                lambda event: coalesce(event["checkout"], lit(NO_FAILURE_SENTINEL)),
            ),
        }
        encoded_blocks = sort_and_deduplicate_groups(
            blocks.rows.withColumns(inputs).select(self.key, BLOCK, *inputs),
            [self.key],
            [BLOCK],
        )
        state_schema = f"stock bigint, at_risk {self.state['at_risk'][0]}"
        return apply_decider(
            encoded_blocks, [self.key], [BLOCK, *inputs], state_schema, _BlockCarryState
        ).drop(*inputs)


def with_cart_quantities(cart_changes: DataFrame, line_key: list[str]) -> DataFrame:
    """Add the cart line's quantity before (``held_before``) and after (``held``) each ``change``.

    Quantities are floored at 0, computed as the running total minus its running minimum when that is negative.
    """
    change = col("change")
    window = (
        SkewAwareWindow.of(cart_changes, line_key)
        .with_total("net", -change)
        .with_lowest("low", col("net"))
    )
    held_before = col("net") + change - least("low", lit(0))
    return window.rows.withColumns(
        {"held_before": held_before, "held": greatest(held_before - change, lit(0))}
    )


def _changes_cart(kind: Column, outcome: Column) -> Column:
    return (outcome == "accepted") | (kind == "remove")


def _effect_code(event: Column) -> Column:
    kind = event["kind"]
    return (
        when(kind == "remove", REMOVAL)
        .when(kind.isin(*STOCK_KINDS), REQUEST)
        .when(kind == "failure", FAILURE)
        .when(kind == "last_failure", LAST_FAILURE)
        .when((kind == "listed") & event["change"].isNotNull(), LISTING)
        .when(kind.isin("listed", "withdrawn"), WITHDRAWAL)
        .otherwise(EARLIER_LINE)
        .cast("tinyint")
    )


class _BlockCarryState:
    """Carry one product's stock and at-risk cart reservations across consecutive blocks."""

    def __init__(self, _key: tuple) -> None:
        self._stock, self._held = None, {}

    def __call__(
        self,
        block: int,
        first_stock: int | None,
        effects: np.ndarray,
        changes: np.ndarray,
        checkouts: np.ndarray,
    ) -> tuple[int | None, list[tuple[int, int]]]:
        """Apply a block's events and return its initial state: the stock and the reservations of carts in the block."""
        stock = self._stock if block else first_stock
        reserved = self._held
        carts = checkouts.tolist()
        initial_state = stock, [
            (cart, reserved[cart]) for cart in dict.fromkeys(carts) if cart in reserved
        ]
        for effect, change, cart in zip(effects.tolist(), changes.tolist(), carts):
            if effect in (REQUEST, REMOVAL):
                if stock is not None and (change > 0 or stock >= -change):
                    stock += change
                elif effect == REQUEST:
                    continue
            elif effect in (LISTING, WITHDRAWAL):
                stock = change if effect == LISTING else None
            elif effect != EARLIER_LINE and stock is not None:
                stock += reserved.get(cart, 0)
            if (
                cart != NO_FAILURE_SENTINEL
                and (units := reserved.pop(cart, 0) - change) > 0
                and effect != LAST_FAILURE
            ):
                reserved[cart] = units
        self._stock = stock
        return initial_state
