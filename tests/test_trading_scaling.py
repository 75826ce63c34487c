"""Tests for the number of rows read and shuffled by each step of the order cycle. All events are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support.datasets import START, make_event_log
from tests.support.metrics import measured
from tillhouse.operators.ordering.replay import replay
from tillhouse.operators.shop.cycle import NO_FAILURE_SENTINEL, StockCartStateMachine
from tillhouse.operators.shop.trading import (
    TradingBatch,
    with_cart_totals,
    build_receipts,
)
from tillhouse.sources.tables import read_tables

SHOPPERS, PRODUCTS = 50, 80
NUM_CART_ADDS = SHOPPERS * PRODUCTS


def generate_shopper_events():
    """Yield events where each user adds every product. User 0 has an unknown payment method; user 1's payment fails."""
    yield {"kind": "restock", "product_id": "0", "quantity": 1}
    for user in range(SHOPPERS):
        for product in range(PRODUCTS):
            yield {
                "kind": "add",
                "user_id": user,
                "product_id": str(product),
                "quantity": 1,
            }
        yield {"kind": "remove", "user_id": user, "product_id": "0", "quantity": 1}
        yield {
            "kind": "checkout",
            "user_id": user,
            "method": "cod" if user else "barter",
            "reference": str(user),
        }
        yield {"kind": "confirm", "reference": str(user), "delivered": user != 1}


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def trading(session, folder):
    product = {
        "kind": "product",
        "name": "p",
        "stock": SHOPPERS,
        "created_at": START,
        "updated_at": START,
    }
    catalog = [product | {"entry_id": str(i)} for i in range(PRODUCTS)]
    data_dir = folder(
        shop_catalog=catalog, shop_events=make_event_log(*generate_shopper_events())
    )
    return TradingBatch(*read_tables(session, data_dir, "shop_catalog", "shop_events"))


def test_cart_requests_are_shuffled_once_by_user_and_once_by_product(session, trading):
    with measured(session) as metrics:
        changes = trading.stock_changes.collect()

    assert Counter((row.stock, row.failed_units) for row in changes) == {
        (SHOPPERS + 1, 0): 1,
        (1, 1): PRODUCTS - 1,
    }
    assert metrics.rows_shuffled < 2.7 * NUM_CART_ADDS


def test_unknown_payment_method_sorts_only_affected_user_events(session, trading):
    session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert trading.checkouts.count() == SHOPPERS

    with measured(session) as metrics:
        outcomes = Counter(
            (row.kind, row.outcome) for row in trading.outcomes.collect()
        )

    assert outcomes == {
        ("restock", "accepted"): 1,
        ("add", "accepted"): NUM_CART_ADDS,
        ("remove", "accepted"): SHOPPERS,
        ("checkout", "unknown_method"): 1,
        ("checkout", "ordered"): SHOPPERS - 1,
        ("confirm", "unknown_reference"): 1,
        ("confirm", "failed"): 1,
        ("confirm", "success"): SHOPPERS - 2,
    }
    assert metrics.rows_shuffled < 1.5 * NUM_CART_ADDS


def test_open_cart_totals_do_not_shuffle_order_lines(session, trading):
    assert trading.stock_changes.count() == PRODUCTS

    with measured(session) as metrics:
        lines = (
            with_cart_totals(trading.carts)
            .select("user_id", "position", "product_id", "quantity")
            .collect()
        )

    assert sorted(lines) == [(0, i, str(i), 1) for i in range(1, PRODUCTS)]
    assert metrics.rows_shuffled < NUM_CART_ADDS / 4


def test_receipts_read_checkouts_from_event_log_once(session, folder):
    views = [{"kind": "view_payment"}] * NUM_CART_ADDS
    last_events = list(generate_shopper_events())[-4:]
    product = {
        "entry_id": str(PRODUCTS - 1),
        "kind": "product",
        "name": "p",
        "created_at": START,
        "updated_at": START,
    }
    restock = {"kind": "restock", "product_id": product["entry_id"], "quantity": 1}
    data_dir = folder(
        shop_catalog=[product],
        shop_events=make_event_log(restock, *last_events, *views),
    )
    trading = TradingBatch(
        *read_tables(session, data_dir, "shop_catalog", "shop_events")
    )

    with measured(session) as metrics:
        receipts = (
            build_receipts(trading.checkouts).select("reference", "status").collect()
        )

    assert receipts == [(str(SHOPPERS - 1), "success")]
    assert metrics.rows_read < 7 * len(views)


def test_hot_keys_are_detected_with_a_single_count(session):
    """The input is skewed: every tenth request restocks the same product."""
    num_requests = 50_000
    restocks_df = session.range(num_requests).selectExpr(
        "string(if(id % 10 = 0, 0, id % 1000)) AS product_id",
        "id AS seq",
        "'restock' AS kind",
        "1L AS change",
        f"{NO_FAILURE_SENTINEL}L AS checkout",
    )
    initial_stock_df = session.range(1).selectExpr("'0' AS product_id", "0L AS stock")

    with measured(session) as metrics:
        replayed_df = replay(restocks_df, StockCartStateMachine(), initial_stock_df)
        assert replayed_df.filter("stock = seq / 10 + 1").count() == num_requests // 10

    assert metrics.rows_read < 3.7 * num_requests
