"""Tests for shop replay with session token authentication. All accounts and tokens are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.serial.shop import TokenShop, total_value
from tests.support.compare import column
from tests.support.datasets import START, Dataset, make_event_log
from tests.support.messy import LAST_SEQ
from tillhouse.plans.shop.replays import shop_session_replay
from tillhouse.sources.output import Output

BOSS = {"session_token": 1}
SHOPPER = {"session_token": 2}


def purchase_events(product, method):
    yield {"kind": "add", "product_id": product, "quantity": 1, **SHOPPER}
    yield {"kind": "checkout", "method": method, "reference": product, **SHOPPER}


def listing(product, price, stock):
    fields = {"name": product, "price": Decimal(price), "quantity": stock}
    return {
        "kind": "add_product",
        "product_id": product,
        "category_id": "c",
        **fields,
        **BOSS,
    }


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    auth_events = {"kind": "signup", "username": "ann"}, {
        "kind": "login",
        "username": "ann",
        "password_ok": True,
        **SHOPPER,
    }
    requests = make_event_log(
        {"kind": "login", "username": "boss", "password_ok": True, **BOSS},
        {"kind": "create_category", "category_id": "c", "name": "Goods", **BOSS},
        *auth_events,
        *map(
            listing,
            ["tea", "pot", "cup", "jam", "nut"],
            [15, 40, 8, 3, 1],
            [5, 3, 2, 9, 4],
        ),
        *purchase_events("tea", "upi"),
        *purchase_events("pot", "card"),
        *purchase_events("cup", "card"),
        {"kind": "confirm", "reference": "cup", "code_ok": True, **SHOPPER},
        {"kind": "confirm", "reference": "pot", "code_ok": True, **BOSS},
        {"kind": "confirm", "reference": "cup", "code_ok": False, **BOSS},
        {"kind": "add", "product_id": "jam", "quantity": 1, **SHOPPER},
        listing("jam", 99, 7),
        {"kind": "checkout", "method": "cod", "reference": "jam", **SHOPPER},
        {"kind": "add", "product_id": "nut", "quantity": 1, **SHOPPER},
        {"kind": "delete_user", "username": "ann", **BOSS},
        {"kind": "checkout", "method": "upi", "reference": "nut", **SHOPPER},
        *auth_events,
        {"kind": "checkout", "method": "upi", "reference": "nut", **SHOPPER},
    )
    accounts = [{"user_id": 1, "username": "boss", "role": "admin"}]
    old_order = {
        "order_id": "old",
        "user_id": 5,
        "order_items": [],
        "status": "paid",
        "created_at": START,
    }
    base_dir = tmp_path_factory.mktemp("shop")
    dataset = Dataset.write(
        base_dir / "data",
        accounts=accounts,
        shop_requests=requests,
        shop_orders=[old_order],
    )
    shop_session_replay(spark, dataset.path, str(base_dir / "out"))
    return Output(spark, str(base_dir / "out"))


def get_purchase_outcome(output, product):
    """Return the order status, receipt amount and final stock level for a product."""
    order = output.read("orders").filter(f"payment_reference = '{product}'").first()
    receipt = output.read("receipts").filter(f"reference = '{product}'").first()
    stock = output.read("catalog").filter(f"entry_id = '{product}'").first().stock
    return order and order.status, receipt and receipt.amount, stock


def test_instant_payment_settles_at_checkout(shop):
    assert get_purchase_outcome(shop, "tea") == ("paid", 15, 4)


def test_card_payment_settles_after_admin_confirms_code(shop):
    assert get_purchase_outcome(shop, "pot") == ("paid", 40, 2)


def test_invalid_code_fails_order_and_restores_stock(shop):
    assert get_purchase_outcome(shop, "cup") == ("failed", 8, 2)


def test_line_item_price_is_fixed_when_added_to_cart(shop):
    assert get_purchase_outcome(shop, "jam") == ("created", 3, 7)


def test_reused_username_does_not_inherit_deleted_users_token_or_cart(shop):
    assert get_purchase_outcome(shop, "nut") == (None, None, 3)
    assert column(shop.read("journal"), "outcome")[-4:] == [
        "refused",
        "accepted",
        "accepted",
        "empty_cart",
    ]
    assert column(shop.read("quarantine"), "reason") == ["not_admin", "no_session"]
    assert column(shop.read("users"), "user_id", "username") == [7, 1]
    assert column(shop.read("orders"), "user_id", "created_at") == [5, 6, 6, 6, 6]


def test_orders_receipts_and_stock_match_serial_reference_after_two_runs(
    spark, messy, tmp_path, out
):
    for dataset in (messy.until(tmp_path / "earlier", LAST_SEQ // 2, 0), messy):
        shop_session_replay(spark, dataset.path, out)
    output = Output(spark, out)
    expected = TokenShop(messy).shop

    stock_df = (
        output.read("catalog").filter("kind = 'product'").select("entry_id", "stock")
    )
    assert dict(stock_df.collect()) == {
        key: product.level for key, product in expected.products.items()
    }
    receipts = sorted(
        output.read("receipts").select("seq", "status", "amount").collect()
    )
    assert receipts == [
        (order.checkout.seq, order.status or "pending", total_value(order.lines))
        for order in expected.orders
    ]
    assert len(receipts) > 10
    existing_ids = {row.order_id for row in messy.rows("shop_orders")}
    assert sorted(
        row[1:4]
        for row in output.read("orders").collect()
        if row.order_id not in existing_ids
    ) == sorted(
        (
            order.checkout.user_id,
            [(product.entry_id, units) for product, units in order.lines],
            order.order_status,
        )
        for order in expected.orders
    )
