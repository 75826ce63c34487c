"""Inventory, sales and margin reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    line_total,
    money_sum,
    or_zero,
    percent,
)
from tillhouse.operators.inventory.forms import PRODUCT_FIELDS
from tillhouse.operators.keyed import lookup_join, filter_by_kind
from tillhouse.operators.ordering.numbering import with_row_numbers
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import checkpoint_to_parquet

REORDER_THRESHOLD = 5


def with_quantity(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Add each product's stock level as ``quantity``, defaulting to 0 if it has no stock record."""
    joined = products.join(stock, "product_id", "left")
    return joined.select(*products.columns, or_zero("stock_quantity").alias("quantity"))


def inventory_list(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Return all products with prices and stock levels, numbered in name order."""
    numbered = with_row_numbers(with_quantity(products, stock), ["name", "product_id"])
    return numbered.select("product_id", "position", *PRODUCT_FIELDS, "quantity")


def low_stock_list(
    products: DataFrame, stock: DataFrame, threshold: int = REORDER_THRESHOLD
) -> DataFrame:
    """Return products with stock at or below ``threshold``, numbered in name order."""
    low_stock = with_quantity(products, stock).filter(col("quantity") <= threshold)
    numbered = with_row_numbers(
        low_stock.select("product_id", "sku", "name", "quantity"),
        ["name", "product_id"],
    )
    return numbered.select("product_id", "position", "sku", "name", "quantity")


def recorded_sales(movements: DataFrame) -> DataFrame:
    """Return deduplicated sale movements with their line totals, including sales of unknown products."""
    sold_at = col("ts").alias("sold_at")
    sales = filter_by_kind(movements, "sale").select(
        "seq", "product_id", "quantity", "unit_price", sold_at
    )
    return sales.distinct().withColumn(
        "total_price", line_total(col("unit_price"), col("quantity"))
    )


def sales_history(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales of existing products with their current SKU and name, numbered newest first."""
    enriched_sales = lookup_join(
        sales, products.select("product_id", "sku", "name"), "product_id", "inner"
    )
    return with_row_numbers(enriched_sales, [desc("sold_at"), "seq"]).select(
        "seq",
        "position",
        "product_id",
        "sku",
        "name",
        "quantity",
        "unit_price",
        "total_price",
        "sold_at",
    )


def margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's units sold, revenue and gross margin at its cost price, ranked by margin within its category."""
    sales_totals = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), money_sum("total_price").alias("revenue")
    )
    units = or_zero("units")
    revenue = or_zero("revenue").cast(MONEY_TOTAL_TYPE)
    product_margins = products.join(sales_totals, "product_id", "left").select(
        "product_id",
        "sku",
        "category",
        units.alias("units"),
        revenue.alias("revenue"),
        (revenue - line_total(col("cost_price"), units))
        .cast(MONEY_TOTAL_TYPE)
        .alias("margin"),
    )
    margins_with_pct = checkpoint_to_parquet(
        product_margins.withColumn("margin_pct", percent(col("margin"), col("revenue")))
    )
    return (
        SkewAwareWindow.of(margins_with_pct, "category", [-col("margin"), "product_id"])
        .with_rank("category_rank")
        .rows
    )
