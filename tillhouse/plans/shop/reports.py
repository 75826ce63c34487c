"""Reports on the stored catalog and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.integrity import integrity_findings
from tillhouse.operators.shop import orders
from tillhouse.operators.shop.admin import build_admin_lists
from tillhouse.operators.shop.bundles import find_frequent_bundles
from tillhouse.operators.shop.catalog import build_storefront_listing
from tillhouse.sources.tables import read_table, read_tables


def storefront_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storefront listing of all products, with category, formatted price and availability."""
    return build_storefront_listing(read_table(spark, data_dir, "shop_catalog"))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders into line items at current prices, flagging products missing from the catalog."""
    return orders.order_lines(
        *read_tables(spark, data_dir, "shop_orders", "shop_catalog")
    )


def customer_order_history(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """List each customer's orders by creation time, with item summary and subtotal, optionally for one ``user_id``."""
    tables = read_tables(spark, data_dir, "shop_orders", "shop_catalog")
    return (
        orders.build_order_history(*tables)
        if user_id is None
        else orders.get_user_orders(*tables, user_id)
    )


def frequent_product_bundles(
    spark: SparkSession, data_dir: str, min_orders: int = 3, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of products purchased together."""
    return find_frequent_bundles(
        read_table(spark, data_dir, "shop_orders"), min_orders, max_size
    )


def shop_admin_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admin listings of all categories, orders and users, each numbered by creation time."""
    return build_admin_lists(
        *read_tables(spark, data_dir, "accounts", "shop_catalog", "shop_orders")
    )


def stored_state_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored accounts, posts, products and orders that violate a unique key, foreign key or business rule."""
    return integrity_findings(
        *read_tables(
            spark, data_dir, "accounts", "blog_posts", "shop_catalog", "shop_orders"
        )
    )
