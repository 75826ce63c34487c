"""Process token-authenticated shop requests into orders and stock updates once the account service authorizes them.

Shop events never change permissions, so authorization runs before trading. Carts are keyed by account rather than
by token or username: a cart persists after logout and is not inherited by a new account with the same username.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.operators.accounts.access import REQUEST_FIELDS, AccessRun
from tillhouse.operators.keyed import (
    BEFORE_LOG_SEQ,
    filter_by_outcome,
    filter_by_kind,
    stacked,
)
from tillhouse.operators.shop.catalog import (
    CHANGE_KINDS,
    validate_catalog_changes,
    select_products,
    build_listing_events,
)
from tillhouse.operators.shop.payments import REGISTRY_KINDS
from tillhouse.operators.shop.stock import STOCK_KINDS
from tillhouse.operators.shop.trading import TradingState, TradingBatch
from tillhouse.session import saved

SHOP_KINDS = (
    *CHANGE_KINDS,
    *REGISTRY_KINDS,
    *STOCK_KINDS,
    "checkout",
    "confirm",
    "view_payment",
)


@dataclass(frozen=True)
class ShopState:
    """State carried between batches: the catalog, price history, trading state and any payment method history."""

    catalog: DataFrame
    prices: DataFrame
    books: TradingState = TradingState()
    methods: DataFrame | None = None


@dataclass(frozen=True)
class ShopBatchResult:
    """Output of one batch: ``trading`` results, the updated ``catalog``, new state rows and the outcome ``journal``."""

    trading: TradingBatch
    catalog: DataFrame
    new_prices: DataFrame
    new_methods: DataFrame
    journal: DataFrame


def get_initial_prices(catalog: DataFrame) -> DataFrame:
    """Return each product's listed ``price`` before the start of the log."""
    return select_products(catalog, "price").select(
        "product_id", lit(BEFORE_LOG_SEQ).alias("seq"), "price"
    )


def process_admitted_requests(
    requests: DataFrame, access: AccessRun, state: ShopState
) -> ShopBatchResult:
    """Process the catalog, cart and payment requests authorized by ``access``, each under its token's account.

    The journal has one row per request, with its ``caller`` and ``outcome``. Cart and restock rows also include the
    product's ``stock_after``, and checkouts that created an order include its ``amount``.
    """
    account_fields = (
        name for name in REQUEST_FIELDS if name not in ("seq", "ts", "kind")
    )
    # Repartition by seq so that deduplication and the caller join share one shuffle.
    shop_requests = (
        filter_by_kind(requests, *SHOP_KINDS)
        .drop(*account_fields)
        .repartition("seq")
        .distinct()
    )
    events = saved(shop_requests.join(access.admitted(*SHOP_KINDS), "seq"))
    catalog_changes = saved(
        validate_catalog_changes(events, state.catalog, access.everyone)
    )
    accepted_changes = filter_by_outcome(catalog_changes, "accepted")
    new_prices = filter_by_kind(accepted_changes, "add_product").select(
        *state.prices.columns
    )
    new_methods = filter_by_kind(events, *REGISTRY_KINDS).select(
        "seq", "kind", "method", "initial_status", "confirm_rule"
    )
    trading = TradingBatch(
        state.catalog,
        events,
        state.books,
        method_log=stacked(new_methods, state.methods),
        relistings=build_listing_events(state.catalog, accepted_changes),
        prices=state.prices.union(new_prices),
    )

    unmatched_lookups = trading.find_receipts(
        filter_by_kind(events, "view_payment")
    ).filter(~col("found"))
    outcomes = stacked(
        catalog_changes,
        trading.outcomes,
        unmatched_lookups.withColumn("outcome", lit("unknown_reference")),
    )
    amounts = trading.checkouts.select("seq", col("subtotal").alias("amount"))
    results = stacked(
        outcomes.select("seq", "outcome"), trading.stock_levels, amounts
    ).repartition("seq")
    results_by_request = results.groupBy("seq").agg(
        *(F.max(name).alias(name) for name in results.columns[1:])
    )
    outcome = when(col("reason").isNotNull(), "refused").otherwise(
        coalesce("outcome", lit("accepted"))
    )
    journal = access.decisions.join(results_by_request, "seq", "left").withColumn(
        "outcome", outcome
    )
    return ShopBatchResult(
        trading,
        trading.next_catalog(accepted_changes),
        new_prices,
        new_methods,
        journal.drop("account", "reason"),
    )
