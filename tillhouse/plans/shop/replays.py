"""Jobs that replay the shop's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json

from tillhouse.operators.accounts.lockout import LOCK_MINUTES, MAX_FAILURES, Lockout
from tillhouse.operators.keyed import (
    filter_by_outcome,
    filter_by_kind,
    refused,
    stacked,
)
from tillhouse.operators.ordering.numbering import get_max_id
from tillhouse.operators.ordering.slices import skew_detection_scope
from tillhouse.operators.shop.catalog import (
    CHANGE_KINDS,
    validate_catalog_changes,
    apply_catalog_changes,
    with_stock,
)
from tillhouse.operators.shop.platform import process_shop_logs
from tillhouse.operators.shop.sessions import (
    ShopState,
    process_admitted_requests,
    get_initial_prices,
)
from tillhouse.operators.shop.stock import STOCK_KINDS, reserve_stock
from tillhouse.operators.shop.trading import (
    TradingState,
    TradingBatch,
    with_cart_totals,
    with_line_position,
    build_orders,
    build_receipts,
)
from tillhouse.plans.accounts.registry import build_access_changes, admit_requests
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.output import (
    TableChange,
    Output,
    append,
    mark_processed,
    replace,
    upsert,
)
from tillhouse.sources.tables import read_tables


def stock_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each add-to-cart request based on the stock available at that time."""
    return reserve_stock(*read_tables(spark, data_dir, "shop_events", "shop_catalog"))


def open_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts still open at the end of the log, with line positions and totals."""
    return with_cart_totals(_replay_shop_log(spark, data_dir).carts)


def checkout_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines for each checkout, numbered in cart order."""
    lines = with_line_position(_replay_shop_log(spark, data_dir).order_lines)
    return lines.select(
        "checkout_seq", "user_id", "position", "product_id", "quantity", "line_total"
    )


def payment_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's receipt with its amount, final status and JSON-encoded payment method details."""
    return build_receipts(_replay_shop_log(spark, data_dir).checkouts).withColumn(
        "details", to_json("details")
    )


def shop_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each cart request, restock, checkout and confirmation, flagging anomalies."""
    return _replay_shop_log(spark, data_dir).outcomes


def shop_closing_stock(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Reconcile each product's stock after carts, checkouts and failed payments, and publish the ``catalog``."""
    catalog, events = read_tables(spark, data_dir, "shop_catalog", "shop_events")
    closing_stock = checkpoint_to_parquet(TradingBatch(catalog, events).closing_stock)
    Output(spark, out).publish(catalog=replace(with_stock(catalog, closing_stock)))
    return closing_stock.withColumnRenamed("stock", "closing_stock")


def shop_order_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build orders by replaying the stock, cart, checkout and payment events in the request log.

    Publishes ``orders``, ``order_lines``, ``receipts``, the ``catalog`` with its closing stock and
    the ``quarantine`` of rejected requests in one commit. Open ``carts`` and all ``checkouts`` are also
    persisted, so a later run can check out a cart or confirm a payment started in this run.
    """
    output = Output(spark, out)
    initial_catalog, log = output.inputs(data_dir, "shop_catalog", "shop_events")
    catalog = output.get("catalog", initial_catalog)
    events = output.unseen(filter_by_kind(log, *STOCK_KINDS, "checkout", "confirm"))
    trading_state = TradingState(
        output.get("checkouts"), output.get("order_lines"), output.get("carts")
    )
    with skew_detection_scope(log, output.get("carts", log.limit(0))):
        batch = TradingBatch(catalog, events, trading_state)
        output.publish(
            orders=upsert(build_orders(batch.checkouts), "seq"),
            catalog=replace(batch.restocked(catalog)),
            quarantine=append(
                refused(
                    batch.outcomes.drop("anomaly"),
                    "accepted",
                    "ordered",
                    "success",
                    "failed",
                )
            ),
            seen=mark_processed(events),
            **_build_trading_changes(batch),
            **output.late(seen=events),
        )
    return output.read("orders")


def shop_catalog_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge admin changes into ``categories`` and ``products``. Category deletes cascade to their products."""
    output = Output(spark, out)
    initial_catalog, log, accounts = output.inputs(
        data_dir, "shop_catalog", "shop_events", "accounts"
    )
    catalog = _read_published_catalog(output) if output.tables else initial_catalog
    outcomes = checkpoint_to_parquet(
        validate_catalog_changes(
            output.unseen(filter_by_kind(log, *CHANGE_KINDS)), catalog, accounts
        )
    )
    entries = checkpoint_to_parquet(
        apply_catalog_changes(catalog, filter_by_outcome(outcomes, "accepted")).drop(
            "seq"
        )
    )
    output.publish(
        categories=replace(filter_by_kind(entries, "category")),
        products=replace(filter_by_kind(entries, "product")),
        quarantine=append(refused(outcomes, "accepted")),
        seen=mark_processed(outcomes),
        **output.late(seen=outcomes),
    )
    return _read_published_catalog(output).select(
        "kind", "entry_id", "name", "price", "stock", "category_id", "created_at"
    )


def catalog_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each catalog change request: ``accepted`` or the rejection reason."""
    outcomes = validate_catalog_changes(
        *read_tables(spark, data_dir, "shop_events", "shop_catalog", "accounts")
    )
    return outcomes.select(
        "seq", "kind", "user_id", "category_id", "product_id", "outcome"
    )


def shop_platform_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the shop state, replay account, catalog, cart and payment requests in order, and persist the result.

    Only ``users``, the ``catalog`` and ``orders`` are persisted as state. The next run on the same directory
    acts as a restart: it handles only unprocessed requests, and carts, receipts, sessions, reset tokens and
    custom payment methods are lost. Returns the ``journal``, with one row per request that has an outcome.
    """
    output = Output(spark, out)
    accounts, catalog, orders, auth_log, shop_log = output.inputs(
        data_dir,
        "accounts",
        "shop_catalog",
        "shop_orders",
        "auth_events",
        "shop_events",
    )
    users = output.get("users", accounts)
    catalog = output.get("catalog", catalog)
    auth_events = output.unseen(auth_log, seen="seen_auth")
    shop_events = output.unseen(shop_log, seen="seen_shop")
    # Orders can reference deleted users, so those user IDs must not be reused either.
    last_id = output.notes.get("last_id") or get_max_id("user_id", accounts, orders)
    with skew_detection_scope(auth_log, shop_log, catalog):
        auth_result, shop_result = process_shop_logs(
            users, catalog, auth_events, shop_events, last_id
        )
    journals = {"auth": auth_result.journal, "shop": shop_result.journal}
    output.publish(
        notes={
            "last_id": get_max_id("user_id", auth_result.everyone, at_least=last_id)
        },
        users=replace(auth_result.users),
        catalog=replace(shop_result.catalog),
        orders=output.extend("orders", shop_result.new_orders, orders),
        journal=append(
            stacked(
                *(
                    df.select(lit(name).alias("source"), "*")
                    for name, df in journals.items()
                )
            )
        ),
        seen_auth=mark_processed(auth_events),
        seen_shop=mark_processed(shop_events),
        **output.late(seen_auth=auth_events, seen_shop=shop_events),
    )
    return output.read("journal")


def shop_session_replay(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_failures: int = MAX_FAILURES,
    lock_minutes: int = LOCK_MINUTES,
) -> DataFrame:
    """Replay all shop requests with session token authorization, applying authorized requests to orders and stock.

    Publishes ``orders``, ``receipts`` and the ``catalog`` with its closing stock together with the account service
    tables. Sessions, carts, pending payments, prices and payment methods are also persisted, so incremental runs
    match a single full run. Returns the ``journal`` of all requests; ``quarantine`` records the reason for each
    ``refused`` request.
    """
    output = Output(spark, out)
    log, accounts, catalog, orders = output.inputs(
        data_dir, "shop_requests", "accounts", "shop_catalog", "shop_orders"
    )
    catalog = output.get("catalog", catalog)
    trading_state = TradingState(
        output.get("checkouts"), output.get("order_lines"), output.get("carts")
    )
    state = ShopState(
        catalog,
        output.get("prices", get_initial_prices(catalog)),
        trading_state,
        output.get("methods"),
    )
    with skew_detection_scope(
        log,
        output.get("users", accounts),
        state.prices,
        output.get("carts", log.limit(0)),
    ):
        access, last_id = admit_requests(
            output, log, accounts, Lockout(max_failures, lock_minutes), orders
        )
        result = process_admitted_requests(log, access, state)
        initial_orders = None if "orders" in output.tables else orders
        output.publish(
            notes={"last_id": last_id},
            catalog=replace(result.catalog),
            orders=upsert(
                stacked(initial_orders, result.trading.stored_orders), "order_id"
            ),
            prices=output.extend("prices", result.new_prices, state.prices),
            methods=append(result.new_methods),
            journal=append(result.journal),
            **_build_trading_changes(result.trading),
            **build_access_changes(output, access),
        )
    return output.read("journal")


def _build_trading_changes(batch: TradingBatch) -> dict[str, TableChange]:
    return {
        "order_lines": append(with_line_position(batch.order_lines)),
        "receipts": upsert(build_receipts(batch.checkouts), "seq"),
        "carts": replace(batch.carts),
        "checkouts": upsert(batch.checkouts, "seq"),
    }


def _replay_shop_log(spark: SparkSession, data_dir: str) -> TradingBatch:
    return TradingBatch(*read_tables(spark, data_dir, "shop_catalog", "shop_events"))


def _read_published_catalog(output: Output) -> DataFrame:
    return output.read("categories").unionByName(output.read("products"))
