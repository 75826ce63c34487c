"""Jobs that apply inventory forms and publish the updated ``products``, ``stock`` and ``sales`` together.

The first run starts from the input product table. Later runs are incremental: they apply only
unprocessed forms to the published tables. Rejected forms go to ``quarantine`` with a reason, and
``late`` lists the late-arriving forms that were applied out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.operators.inventory import reports
from tillhouse.operators.inventory.forms import (
    PRODUCT_DETAILS,
    PRODUCT_FIELDS,
    STOCK_KINDS,
    stock_forms,
)
from tillhouse.operators.inventory.products import (
    create_products,
    decide_in_order,
    decide_inserts,
    decide_updates,
    product_records,
    update_products,
)
from tillhouse.operators.inventory.stock import (
    check_stock_records,
    closing_stock,
    rewind_ledger,
    running_stock,
    stock_after_ledger,
    stock_records,
)
from tillhouse.operators.keyed import (
    delete_by_key,
    filter_by_outcome,
    filter_by_kind,
    refused,
    stacked,
)
from tillhouse.operators.ordering.numbering import get_max_id
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.output import (
    TableChange,
    Output,
    append,
    mark_processed,
    replace,
    upsert,
)


def inventory_forms_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply all inventory forms in order and return the products with their stock levels."""
    output = Output(spark, out)
    products, stock, forms = _open(
        output, data_dir, "create", "update", "delete", *STOCK_KINDS
    )
    decisions = decide_in_order(products, forms)
    accepted = filter_by_outcome(decisions, "ok")
    updated = update_products(products, filter_by_kind(accepted, "update")).drop(
        "updated"
    )

    eligible_stock = delete_by_key(
        stock, products.dropna(subset="create_seq"), "product_id"
    )
    movements = checkpoint_to_parquet(
        check_stock_records(stock_forms(forms), eligible_stock)
    )
    sales = reports.recorded_sales(
        filter_by_outcome(movements, "ok", "sold_without_stock")
    )

    # Sales can reference unknown product IDs, which must not be assigned to new products.
    last_id = get_max_id(
        "product_id", products, at_least=output.notes.get("last_id", 0)
    )
    new_products, new_stock = create_products(
        filter_by_kind(accepted, "create"), last_id, stacked(sales, output.get("sales"))
    )
    output.publish(
        notes={"last_id": get_max_id("product_id", new_products, at_least=last_id)},
        products=replace(
            delete_by_key(
                updated, filter_by_kind(accepted, "delete"), "product_id"
            ).unionByName(new_products)
        ),
        stock=replace(
            closing_stock(stock, filter_by_outcome(movements, "ok")).unionByName(
                new_stock
            )
        ),
        sales=append(sales),
        quarantine=_quarantine_rejected(
            stacked(decisions, movements), "ok", "sold_without_stock"
        ),
        seen=mark_processed(forms),
        **output.late(seen=forms),
    )
    inventory = reports.with_quantity(output.read("products"), output.read("stock"))
    source_product_id = when(col("create_seq").isNull(), col("product_id")).alias(
        "product_id"
    )
    return inventory.select("sku", source_product_id, *PRODUCT_DETAILS, "quantity")


def product_bulk_insert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Insert a batch of products with unused SKUs, create their stock records, and return all products."""
    output = Output(spark, out)
    products, stock, forms = _open(output, data_dir, "create")
    decisions = checkpoint_to_parquet(decide_inserts(products, forms))
    new_products, new_stock = create_products(
        filter_by_outcome(decisions, "ok"), get_max_id("product_id", products)
    )
    output.publish(
        products=output.extend("products", new_products, products),
        stock=output.extend("stock", new_stock, stock),
        quarantine=_quarantine_rejected(decisions, "ok"),
        seen=mark_processed(forms),
        **output.late(seen=forms),
    )
    return _read_products_with_stock(output).select(
        "sku",
        "product_id",
        "create_seq",
        *PRODUCT_DETAILS,
        "stock_quantity",
        "created_at",
    )


def product_bulk_update(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply a batch of product updates followed by deletes, keeping SKUs unique and stock unchanged."""
    output = Output(spark, out)
    products, stock, forms = _open(output, data_dir, "update", "delete")
    decisions = decide_updates(products, forms)
    updated = update_products(products, filter_by_outcome(decisions, "ok"))
    output.publish(
        products=replace(
            delete_by_key(updated, filter_by_kind(forms, "delete"), "product_id")
        ),
        stock=replace(stock),
        quarantine=_quarantine_rejected(decisions, "ok", "superseded"),
        seen=mark_processed(forms),
        **output.late(seen=forms),
    )
    return _read_products_with_stock(output).select(
        "product_id", *PRODUCT_FIELDS, "stock_quantity", "updated"
    )


def inventory_sales_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Record submitted sales, deduct them from stock, and list the sales of non-deleted products, newest first."""
    output = Output(spark, out)
    products, stock, forms = _open(output, data_dir, "sale", "delete")
    sale_forms = checkpoint_to_parquet(stock_forms(forms, "sale"))
    output.publish(
        products=replace(
            delete_by_key(products, filter_by_kind(forms, "delete"), "product_id")
        ),
        stock=replace(closing_stock(stock, filter_by_outcome(sale_forms, "ok"))),
        sales=append(reports.recorded_sales(filter_by_outcome(sale_forms, "ok"))),
        quarantine=_quarantine_rejected(sale_forms, "ok"),
        seen=mark_processed(forms),
        **output.late(seen=forms),
    )
    return reports.sales_history(output.read("sales"), output.read("products"))


def stock_ledger(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the running balance after each count, adjustment and sale into ``ledger``, and return the table.

    Late-arriving forms are inserted in sequence order, and the product's subsequent rows are recomputed.
    """
    output = Output(spark, out)
    _, stock, forms = _open(output, data_dir, *STOCK_KINDS)
    opening_stock = stock
    movements = filter_by_outcome(checkpoint_to_parquet(stock_forms(forms)), "ok")
    if "ledger" in output.tables:
        opening_stock, movements = rewind_ledger(
            stock, output.read("ledger"), movements
        )
    ledger = checkpoint_to_parquet(running_stock(opening_stock, movements))
    output.publish(
        ledger=upsert(ledger, "seq"),
        stock=replace(stock_after_ledger(stock, ledger)),
        seen=mark_processed(forms),
    )
    return output.read("ledger")


def _open(
    output: Output, data_dir: str, *kinds: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the current products and stock, and the unprocessed forms of the given kinds."""
    source_products, forms = output.inputs(
        data_dir, "inventory_products", "inventory_forms"
    )
    return (
        output.get("products", product_records(source_products)),
        output.get("stock", stock_records(source_products)),
        output.unseen(filter_by_kind(forms, *kinds)),
    )


def _quarantine_rejected(decisions: DataFrame, *accepted_outcomes: str) -> TableChange:
    return append(
        refused(decisions, *accepted_outcomes)
        .select("seq", "kind", "product_id", "reason")
        .distinct()
    )


def _read_products_with_stock(output: Output) -> DataFrame:
    return output.read("products").join(output.read("stock"), "product_id", "left")
