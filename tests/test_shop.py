"""Scenario and output table tests for the shop jobs. All accounts, tokens and hashes are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.serial.shop import Platform
from tests.support.compare import assert_same_rows, column, rows_of
from tests.support.datasets import START, make_stored_files, make_event_log
from tests.support.expected import expected_rows
from tillhouse.operators.shop.bundles import find_frequent_bundles
from tillhouse.plans.shop import replays, reports, snapshots
from tillhouse.plans.shop.payments import (
    payment_method_rules,
    payment_receipt_lookup,
    payment_settlement,
)
from tillhouse.sources.output import Output
from tillhouse.sources.snapshot_import import (
    read_exported_records,
    parse_catalog_entries,
    parse_orders,
    parse_users,
)
from tillhouse.sources.tables import read_table

ADMIN = {"user_id": 1, "username": "boss", "full_name": "The Boss", "role": "admin"}


def product(entry_id="a", price="15.00", stock=5, **overrides):
    entry = {
        "entry_id": entry_id,
        "kind": "product",
        "name": entry_id,
        "created_at": START,
        "updated_at": START,
    }
    return entry | {"price": Decimal(price), "stock": stock, **overrides}


def order(order_id, *product_ids):
    items = [{"product_id": product_id, "quantity": 2} for product_id in product_ids]
    return {
        "order_id": order_id,
        "user_id": 1,
        "order_items": items,
        "status": "paid",
        "created_at": START,
        "updated_at": START,
    }


def add(quantity=1, product_id="a", kind="add"):
    return {"kind": kind, "user_id": 1, "product_id": product_id, "quantity": quantity}


def checkout(method, reference="r"):
    return {"kind": "checkout", "user_id": 1, "method": method, "reference": reference}


def confirm(code_ok, reference="r"):
    return {"kind": "confirm", "user_id": 1, "reference": reference, "code_ok": code_ok}


SCENARIOS = {
    "upi is paid at once": ([add(), checkout("upi")], ["paid"], 4),
    "a card waits for its code": ([add(), checkout("card")], ["created"], 4),
    "the right code pays": ([add(), checkout("card"), confirm(True)], ["paid"], 4),
    "a wrong code returns the stock": (
        [add(), checkout("card"), confirm(False)],
        ["failed"],
        5,
    ),
    "every wrong code returns it again": (
        [add(), checkout("card"), confirm(False), confirm(False)],
        ["failed"],
        6,
    ),
    "a code works only once": (
        [add(), checkout("card"), confirm(True), confirm(True)],
        ["failed"],
        5,
    ),
    "a refused add changes nothing": ([add(3), add(3), add(2)], [], 0),
    "a remove returns more than the cart held": (
        [add(), add(3, kind="remove"), checkout("upi")],
        [],
        7,
    ),
    "returned stock can be sold": (
        [add(5), checkout("cod"), confirm(None), add(5), checkout("upi")],
        ["failed", "paid"],
        0,
    ),
    "an unknown method keeps the cart": (
        [add(), checkout("barter"), checkout("upi")],
        ["paid"],
        4,
    ),
}


def test_order_scenarios_with_initial_stock_of_five(spark, folder, out):
    """Each scenario has its own user, product and reference, so one run covers them all."""
    events = [
        event | {"user_id": user_id, "product_id": name, "reference": name}
        for user_id, (name, (steps, _, _)) in enumerate(SCENARIOS.items())
        for event in steps
    ]
    data_dir = folder(
        shop_catalog=[product(name) for name in SCENARIOS],
        shop_events=make_event_log(*events),
    )

    orders = sorted(replays.shop_order_replay(spark, data_dir, out).collect())

    stock = dict(
        Output(spark, out).read("catalog").select("entry_id", "stock").collect()
    )
    actual = {
        name: ([row.status for row in orders if row.reference == name], stock[name])
        for name in SCENARIOS
    }
    assert actual == {
        name: (statuses, final_stock)
        for name, (_, statuses, final_stock) in SCENARIOS.items()
    }


def test_cart_and_payment_state_persist_across_runs(spark, folder, out):
    catalog = [product("a", "699.99", 10), product("b", "12.50", 50)]
    events = make_event_log(
        add(2, "b"), add(99), add(), checkout("card"), confirm(False), confirm(True)
    )

    for log_prefix in (events[:2], events[:4], events):
        orders_df = replays.shop_order_replay(
            spark, folder(shop_catalog=catalog, shop_events=log_prefix), out
        )

    output = Output(spark, out)
    assert orders_df.collect() == [(4, 1, "card", "r", "paid", 3, Decimal("724.99"))]
    assert column(output.read("order_lines"), "product_id", "position") == ["b", "a"]
    assert output.read("receipts").select("amount", "status").collect() == [
        (Decimal("724.99"), "success")
    ]
    assert column(output.read("catalog"), "stock", "entry_id") == [10, 50]
    assert output.read("quarantine").collect() == [(2, "add", "insufficient")]


def test_category_delete_cascades_only_to_its_current_products(spark, folder, out):
    def make_catalog_event(kind, category_id, product_id=None):
        return add(1, product_id, kind) | {
            "category_id": category_id,
            "name": "new",
            "price": Decimal(-1),
        }

    catalog = [
        product("a", category_id="c"),
        product("b", category_id="lost"),
        product("c", kind="category"),
    ]
    events = make_event_log(
        make_catalog_event("add_product", "lost", "x"),
        make_catalog_event("create_category", "d"),
        make_catalog_event("add_product", "d", "y"),
        make_catalog_event("delete_category", "d"),
        make_catalog_event("create_category", "d"),
        make_catalog_event("add_product", "d", "z"),
        make_catalog_event("delete_category", "lost"),
        make_catalog_event("delete_category", "c") | {"user_id": 2},
    )

    merged_df = replays.shop_catalog_merge(
        spark, folder(accounts=[ADMIN], shop_catalog=catalog, shop_events=events), out
    )

    assert sorted(merged_df.select("entry_id", "price").collect()) == [
        ("a", 15),
        ("c", None),
        ("d", None),
        ("z", -1),
    ]
    assert column(Output(spark, out).read("quarantine"), "reason") == [
        "unknown_category",
        "denied",
    ]


def test_platform_replay_state_matches_serial_reference(spark, messy, out):
    replays.shop_platform_replay(spark, messy.path, out)

    output = Output(spark, out)
    expected = Platform(messy)
    users, catalog, orders = (
        output.read(name).collect() for name in ("users", "catalog", "orders")
    )

    def get_account_state(user):
        return user.user_id, user.username, user.failed_attempts or 0, user.locked_until

    assert sorted(map(get_account_state, users)) == sorted(
        map(get_account_state, expected.gate.users.values())
    )
    assert {entry.entry_id for entry in catalog if entry.kind == "category"} == set(
        expected.shop.categories
    )
    stock_levels = {
        entry.entry_id: entry.stock for entry in catalog if entry.kind == "product"
    }
    assert stock_levels == {
        entry_id: entry.level for entry_id, entry in expected.shop.products.items()
    }
    assert len({row.order_id for row in orders}) == len(
        messy.rows("shop_orders")
    ) + len(expected.shop.orders)
    new_orders = [
        (row.created_at, row.user_id, row.status, row.order_items)
        for row in orders
        if row.created_at > START
    ]
    assert sorted(new_orders) == sorted(
        (
            sale.checkout.ts,
            sale.checkout.user_id,
            sale.order_status,
            [(entry.entry_id, n) for entry, n in sale.lines],
        )
        for sale in expected.shop.orders
    )


def test_platform_restart_discards_carts_receipts_and_sessions(spark, folder, out):
    login = {"kind": "login", "username": "boss", "password_ok": True, "token_id": "t"}
    request = {"kind": "request", "token_id": "t"}
    auth_events = make_event_log(login, request, request)
    shop_events = make_event_log(
        add(), checkout("card"), add(2), checkout("upi", "s"), confirm(True)
    )

    for auth_log, shop_log in (
        (auth_events[:2], shop_events[:3]),
        (auth_events, shop_events),
    ):
        data_dir = folder(
            accounts=[ADMIN],
            shop_catalog=[product()],
            auth_events=auth_log,
            shop_events=shop_log,
        )
        journal_df = replays.shop_platform_replay(spark, data_dir, out)

    assert column(journal_df.filter("source = 'auth'"), "outcome") == [
        "success",
        "ok",
        "expired",
    ]
    assert column(journal_df.filter("source = 'shop'"), "outcome")[3:] == [
        "empty_cart",
        "unknown_reference",
    ]
    assert column(Output(spark, out).read("orders"), "status", "order_id") == [
        "created"
    ]
    assert column(Output(spark, out).read("catalog"), "stock", "entry_id") == [2]


@pytest.fixture
def serve(spark, folder, out):
    """Return a function that replays auth and shop requests and asserts the expected outcome of each."""

    def replay_and_assert(*cases):
        events = make_event_log(*(request for request, _ in cases))
        auth_events = [
            request
            for request in events
            if request["kind"] in ("signup", "delete_user")
        ]
        shop_events = [request for request in events if request not in auth_events]
        catalog = [product("a"), product("b")]
        data_dir = folder(
            accounts=[ADMIN],
            shop_catalog=catalog,
            auth_events=auth_events,
            shop_events=shop_events,
        )
        journal_df = replays.shop_platform_replay(spark, data_dir, out)
        assert column(journal_df, "outcome") == [
            outcome for _, outcome in cases if outcome
        ]
        return Output(spark, out)

    return replay_and_assert


def test_permissions_are_granted_on_signup_and_revoked_on_deletion(serve):
    def make_account_event(kind, username, actor_id):
        return {
            "kind": kind,
            "username": username,
            "actor_id": actor_id,
            "role": "admin",
        }

    def list_orders(user_id):
        return {"kind": "list_orders", "user_id": user_id}

    output = serve(
        (list_orders(2), "denied"),
        (make_account_event("signup", "second", 1), "registered"),
        (list_orders(2), "allowed"),
        (make_account_event("delete_user", "boss", 2), "deleted"),
        (make_account_event("delete_user", "second", 1), "denied"),
        (list_orders(1), "denied"),
        (add(kind="remove_product"), "denied"),
        (confirm(True), "denied"),
    )
    assert column(output.read("users"), "username", "user_id") == ["second"]


def test_carts_and_receipts_reflect_removed_products_and_payment_methods(serve):
    view_payment = {"kind": "view_payment", "user_id": 1, "reference": "s"}
    output = serve(
        (add(), "accepted"),
        (add(kind="remove_product"), "accepted"),
        (add(kind="remove"), "accepted"),
        (checkout("upi"), "empty_cart"),
        (checkout("barter"), "empty_cart"),
        (add(1, "b"), "accepted"),
        (checkout("barter"), "unknown_method"),
        (view_payment, "unknown_reference"),
        (checkout("card", "s"), "ordered"),
        (view_payment, "allowed"),
        ({"kind": "remove_method", "method": "card"}, None),
        (confirm(True, "s"), "not_confirmable"),
    )
    assert output.read("orders").select("status", "order_items").collect() == [
        ("created", [("b", 1)])
    ]


def test_receipt_lookup_uses_point_in_time_state_and_rules(spark, folder):
    view_payment = {"kind": "view_payment", "reference": "r"}
    relaxed_rule = {
        "kind": "register_method",
        "method": "card",
        "initial_status": "pending",
        "confirm_rule": "always",
    }
    steps = [
        checkout("card"),
        confirm(False),
        relaxed_rule,
        confirm(False),
        checkout("upi"),
    ]
    requests = [
        {name: value for name, value in step.items() if name != "user_id"}
        for step in steps
    ]
    events = make_event_log(
        view_payment,
        *(event for request in requests for event in (request, view_payment)),
    )

    lookups_df = payment_receipt_lookup(spark, folder(shop_requests=events))

    assert column(lookups_df, "status") == [
        None,
        "pending",
        "failed",
        "failed",
        "success",
        "success",
    ]
    assert column(lookups_df, "bank_ack") == [None] * 4 + ["manual", None]


def test_receipts_and_rules_are_published_in_their_final_state(spark, folder, tmp_path):
    voucher = {
        "kind": "register_method",
        "method": "voucher",
        "initial_status": "failed",
        "confirm_rule": "none",
    }
    removals = (
        {"kind": "remove_method", "method": method}
        for method in ("card", "cod", "upi", "never seen")
    )
    data_dir = folder(
        shop_events=make_event_log(
            checkout("card"), confirm(False), checkout("cod"), voucher, *removals
        )
    )

    payment_settlement(spark, data_dir, str(tmp_path))
    payment_method_rules(spark, data_dir, str(tmp_path))

    output = Output(spark, str(tmp_path))
    assert column(output.read("receipts"), "order_status") == ["failed", "created"]
    assert sorted(output.read("rules").collect()) == [
        ("bank_transfer", "pending", "always"),
        ("voucher", "failed", "none"),
    ]


def test_customer_order_history_filters_by_user_id(spark, messy):
    history_df = reports.customer_order_history(spark, messy.path, user_id=2)
    assert_same_rows(
        rows_of(history_df),
        [
            row
            for row in expected_rows("customer_order_history", messy)
            if row["user_id"] == 2
        ],
    )


@pytest.mark.parametrize("long_basket", [1, 6])
def test_bundles_are_independent_of_long_basket_threshold(spark, messy, long_basket):
    bundles_df = find_frequent_bundles(
        read_table(spark, messy.path, "shop_orders"), long_basket=long_basket
    )
    assert_same_rows(
        rows_of(bundles_df), expected_rows("frequent_product_bundles", messy)
    )


def test_identical_baskets_are_aggregated(table):
    orders = [
        order(f"{products} {n}", *products)
        for products, count in (("abc", 3), ("cde", 2))
        for n in range(count)
    ]
    bundles_df = find_frequent_bundles(
        table("shop_orders", [*orders, order("pair", "e", "d", "d")]), long_basket=1
    )
    assert dict(bundles_df.select("product_ids", "orders").collect()) == dict.fromkeys(
        "a,b a,c b,c a,b,c d,e".split(), 3
    )


def test_large_baskets_are_counted_without_enumerating_pairs(table):
    product_ids = [f"p{n}" for n in range(30_000)]
    pair_orders = [
        order(f"pair {n}", product_ids[n], product_ids[n + 1])
        for n in range(4, len(product_ids), 2)
    ]
    orders = [
        order("giant 1", *product_ids),
        order("giant 2", *product_ids),
        order("four", *product_ids[:4]),
        *pair_orders,
    ]

    bundles_df = find_frequent_bundles(table("shop_orders", orders))

    assert sorted(bundles_df.groupBy("size", "orders").count().collect()) == [
        (2, 3, len(pair_orders) + 6),
        (3, 3, 4),
        (4, 3, 1),
    ]


def test_export_round_trips_and_overwrites_only_selected_sections(spark, folder, out):
    catalog = [
        product("a", category_id="c", metadata='{"size": "L"}'),
        product("b", "0.50", category_id="c"),
    ]
    snapshots.shop_state_export(
        spark, folder(shop_catalog=catalog, shop_orders=[order("o", "b", "a")]), out
    )
    snapshots.shop_state_export(
        spark, folder(accounts=[ADMIN]), out, sections=["users"]
    )

    output = Output(spark, out)
    users_df, products_df, orders_df = (
        read_exported_records(spark, output.paths(name), name)
        for name in ("users", "products", "orders")
    )
    assert "locked_until" not in json.loads(users_df.first().record)
    assert json.loads(orders_df.first().record)["payment_reference"] is None
    assert parse_users(users_df).select("username", "role", "active").collect() == [
        ("boss", "admin", True)
    ]
    assert sorted(
        parse_catalog_entries(products_df).select("id", "metadata").collect()
    ) == [("a", {"size": "L"}), ("b", {})]
    restored_df = parse_orders(orders_df.union(products_df)).select(
        "items", "subtotal", "created_at"
    )
    assert restored_df.collect() == [([("b", 2), ("a", 2)], 31, START)]


def test_load_preserves_large_numbers_and_quarantines_invalid_records(
    spark, folder, tmp_path, out
):
    expensive_product = product(
        "a", "5000000000.25", 2**40, category_id="c", metadata='{"size": "L"}'
    )
    data_dir = folder(
        shop_catalog=[expensive_product, product("b")],
        shop_orders=[order("o", "b", "a"), order("p", "lost")],
    )
    export_dir = str(tmp_path / "exported")
    snapshots.shop_state_export(
        spark, data_dir, export_dir, sections=["products", "orders"]
    )
    # Add a deliberately truncated JSON record.
    Path(Output(spark, export_dir).paths("orders")[0], "extra.json").write_text(
        '{"id": "q", "user_id"'
    )

    snapshots.shop_state_load(spark, export_dir, out)
    with pytest.raises(FileNotFoundError):
        snapshots.shop_state_load(spark, str(tmp_path / "mistyped"), out)

    output = Output(spark, out)
    assert output.read("users").count() == output.read("categories").count() == 0
    products_df = output.read("products").select("price", "stock", "metadata")
    assert products_df.collect() == [(expensive_product["price"], 2**40, {"size": "L"})]
    assert output.read("orders").select("user_id", "items").collect() == [
        (1, [("b", 2), ("a", 2)])
    ]
    assert column(output.read("quarantine"), "reason", "reason") == [
        "invalid",
        "missing_product",
        "unreadable",
    ]


def test_import_rejects_double_encoded_json_records(spark, folder):
    timestamps = {"created_at": "2024-01-01", "updated_at": "2024-01-01"}
    user = {"id": "1", "username": "u", "full_name": "{U}"}
    item = {"product_id": "p", "quantity": 1}
    sale = {"id": "o", "user_id": "1", "items": [item], "status": "paid", **timestamps}
    entry = {
        "id": "p",
        "name": "P",
        "price": "1",
        "stock": 1,
        "category_id": "c",
        **timestamps,
    }
    orders = [
        sale,
        json.dumps(sale),
        sale | {"items": json.dumps([item])},
        sale | {"items": [json.dumps(item)]},
    ]
    snapshot = {
        "users": {"a": user, "b": json.dumps(user)},
        "products": {"p": entry, "q": " " + json.dumps(entry)},
        "categories": json.dumps({"c": entry}),
        "orders": dict(zip("abcd", orders)),
    }
    data_dir = folder(
        stored_files=make_stored_files("shop_state", json.dumps(snapshot))
    )

    def get_outcomes(job):
        return column(job(spark, data_dir), "outcome", "record_key")

    assert (
        get_outcomes(snapshots.shop_users_import)
        == get_outcomes(snapshots.shop_catalog_import)
        == ["ok", "invalid"]
    )
    assert get_outcomes(snapshots.shop_orders_import) == ["ok"] + ["invalid"] * 3


def test_import_quarantines_rejected_records_and_omits_password_hashes(
    spark, messy, out
):
    users_df = snapshots.shop_users_import(spark, messy.path, out)

    output = Output(spark, out)
    assert output.read("users").count() == users_df.filter("outcome = 'ok'").count() > 0
    assert set(column(output.read("quarantine"), "reason", "file_id")) == {
        "invalid",
        "unreadable_file",
    }
    assert {path.name for path in Path(out).iterdir()} == {
        "_releases",
        "users",
        "quarantine",
    }
    assert "made-up-hash" not in str(
        [users_df.collect(), *(output.read(name).collect() for name in output.tables)]
    )
