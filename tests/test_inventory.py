"""Tests for edge cases and output tables of the inventory jobs."""

from __future__ import annotations

from decimal import Decimal

from tests.support.compare import column
from tests.support.datasets import make_event_log
from tillhouse.plans.inventory import maintenance
from tillhouse.plans.inventory.reports import low_stock_report
from tillhouse.sources.output import Output


def products(*quantities):
    prices = {"cost_price": Decimal(1), "selling_price": Decimal(2)}
    return [
        {
            "product_id": product_id,
            "sku": f"S{product_id}",
            "name": "Mug",
            "stock_quantity": quantity,
            **prices,
        }
        for product_id, quantity in enumerate(quantities, 1)
    ]


def form(kind, product_id=None, sku=None, quantity=None):
    return {
        "kind": kind,
        "product_id": product_id,
        "sku": sku,
        "name": "Mug",
        "quantity": quantity,
        "unit_price": "2",
    }


def published(spark, out, table_name, *columns):
    return sorted(Output(spark, out).read(table_name).select(*columns).collect())


def test_low_stock_includes_negative_and_missing_stock(spark, folder):
    data_dir = folder(inventory_products=products(5, 6, -1, None))
    assert column(low_stock_report(spark, data_dir), "product_id", "position") == [
        1,
        3,
        4,
    ]
    assert column(
        low_stock_report(spark, data_dir, threshold=-1), "product_id", "position"
    ) == [3]


def test_overselling_and_orphaned_sales_are_allowed(spark, folder, out):
    forms = make_event_log(
        form("sale", 1, quantity="5"),
        form("sale", 9, quantity="1"),
        form("sale", 1),
        form("delete", 1),
    )

    history_df = maintenance.inventory_sales_history(
        spark, folder(inventory_products=products(2), inventory_forms=forms), out
    )

    assert history_df.collect() == []
    assert published(spark, out, "sales", "product_id", "total_price") == [
        (1, 10),
        (9, 2),
    ]
    assert published(spark, out, "stock", "product_id", "stock_quantity") == [(1, -3)]
    assert published(spark, out, "quarantine", "seq", "reason") == [(3, "bad_number")]


def test_released_sku_is_reusable_in_replay_but_not_within_bulk_update(
    crowded_spark, folder, out
):
    count = 40
    forms = make_event_log(
        *(form("update", i, f"S{i - 1}") for i in range(1, count + 1))
    )
    data_dir = folder(inventory_products=products(*[0] * count), inventory_forms=forms)

    replayed_df = maintenance.inventory_forms_replay(crowded_spark, data_dir)
    merged_df = maintenance.product_bulk_update(crowded_spark, data_dir, out)

    assert column(replayed_df, "sku", "product_id") == [f"S{i}" for i in range(count)]
    assert column(merged_df, "updated", "product_id") == [True] + [False] * (count - 1)
    assert published(crowded_spark, out, "quarantine", "reason") == [("sku_taken",)] * (
        count - 1
    )


def test_replay_records_rejection_reasons_and_never_reuses_ids(spark, folder, out):
    rejected = [
        form("create", sku="S1"),
        form("update", 2, "N"),
        form("set", 7, quantity="1"),
        form("create", sku=" "),
    ]
    forms = make_event_log(
        form("delete", 2),
        *rejected,
        form("sale", 2, quantity="1"),
        form("create", sku="S2", quantity="4"),
    )

    for input_forms in (forms[:-1], forms):
        data_dir = folder(
            inventory_products=products(1, 1), inventory_forms=input_forms
        )
        maintenance.inventory_forms_replay(spark, data_dir, out)

    assert published(spark, out, "products", "product_id", "sku") == [
        (1, "S1"),
        (3, "S2"),
    ]
    assert published(spark, out, "stock", "product_id", "stock_quantity") == [
        (1, 1),
        (2, 0),
        (3, 4),
    ]
    assert published(spark, out, "sales", "seq") == [(6,)]
    reasons = column(Output(spark, out).read("quarantine"), "reason")
    assert reasons == [
        "sku_taken",
        "unknown_product",
        "no_stock_record",
        "missing_text",
    ]


def test_id_allocation_ignores_rejected_forms_and_skips_ids_referenced_by_sales(
    spark, folder, out
):
    orphan_forms = [
        form("delete", 2**63 - 1),
        *(form("sale", product_id, quantity="1") for product_id in (3, 2**63 - 1)),
    ]
    forms = make_event_log(
        *orphan_forms, form("create", sku="A"), form("create", sku="B")
    )

    maintenance.inventory_forms_replay(
        spark, folder(inventory_products=products(1), inventory_forms=forms), out
    )

    assert published(spark, out, "products", "product_id", "sku") == [
        (1, "S1"),
        (2, "A"),
        (4, "B"),
    ]


def test_bulk_insert_keeps_first_valid_form_per_sku(spark, folder, out):
    forms = make_event_log(
        *(form("create", sku="N", quantity=quantity) for quantity in ("2.0", "3", "4")),
        form("create", sku="S1"),
    )

    maintenance.product_bulk_insert(
        spark, folder(inventory_products=products(None), inventory_forms=forms), out
    )

    assert published(spark, out, "stock", "product_id", "stock_quantity") == [(2, 3)]
    assert published(spark, out, "quarantine", "seq", "reason") == [
        (1, "bad_number"),
        (3, "sku_taken"),
        (4, "sku_taken"),
    ]


def test_stock_record_uses_last_form_timestamp_despite_out_of_order_timestamps(
    spark, folder, out
):
    set_form, sale_form = make_event_log(
        form("set", 1, quantity="9"), form("sale", 1, quantity="2")
    )
    set_form["ts"], sale_form["ts"] = sale_form["ts"], set_form["ts"]

    maintenance.stock_ledger(
        spark,
        folder(
            inventory_products=products(1, 3), inventory_forms=[set_form, sale_form]
        ),
        out,
    )

    assert published(spark, out, "stock", "*") == [
        (1, 7, sale_form["ts"]),
        (2, 3, None),
    ]
