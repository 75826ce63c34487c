"""Reports on the input product table and subsequent inventory forms. Create and update forms are not applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.inventory import reports
from tillhouse.operators.inventory.cover import logged_day_range, stock_cover
from tillhouse.operators.inventory.forms import (
    PRODUCT_FIELDS,
    product_forms,
    stock_forms,
)
from tillhouse.operators.inventory.stock import closing_stock, stock_records
from tillhouse.operators.keyed import delete_by_key, filter_by_outcome, filter_by_kind
from tillhouse.sources.tables import read_table, read_tables


def inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-deleted products with their prices and current stock, ordered by name."""
    return reports.inventory_list(*_load_current_inventory(spark, data_dir))


def low_stock_report(
    spark: SparkSession, data_dir: str, threshold: int = reports.REORDER_THRESHOLD
) -> DataFrame:
    """List the products whose current stock is at or below the reorder threshold."""
    return reports.low_stock_list(*_load_current_inventory(spark, data_dir), threshold)


def stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock record's balance and last update time after all counts, adjustments and sales."""
    _, stock = _load_current_inventory(spark, data_dir)
    return stock


def inventory_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's gross margin on recorded sales and its rank within its category."""
    source_products, forms = read_tables(
        spark, data_dir, "inventory_products", "inventory_forms"
    )
    return reports.margins(
        reports.recorded_sales(filter_by_outcome(stock_forms(forms, "sale"), "ok")),
        source_products,
    )


def inventory_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stockout duration and days of stock cover for each non-deleted product."""
    source_products, forms = read_tables(
        spark, data_dir, "inventory_products", "inventory_forms"
    )
    stock = delete_by_key(
        stock_records(source_products), filter_by_kind(forms, "delete"), "product_id"
    )
    return stock_cover(
        stock, filter_by_outcome(stock_forms(forms), "ok"), logged_day_range(forms)
    )


def product_forms_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the submitted product forms and flag those with invalid numbers or a missing SKU or name."""
    forms = product_forms(read_table(spark, data_dir, "inventory_forms"))
    return forms.select("seq", "kind", "outcome", *PRODUCT_FIELDS, "quantity")


def _load_current_inventory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source_products, forms = read_tables(
        spark, data_dir, "inventory_products", "inventory_forms"
    )
    products = delete_by_key(
        source_products.select("product_id", *PRODUCT_FIELDS),
        filter_by_kind(forms, "delete"),
        "product_id",
    )
    return products, closing_stock(
        stock_records(source_products), filter_by_outcome(stock_forms(forms), "ok")
    )
