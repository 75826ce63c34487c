"""Query the catalog of categories and products, and validate and apply admin changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, concat, lit, when

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.text import empty_if_null, null_if_empty
from tillhouse.operators.accounts.permissions import with_admin_flag
from tillhouse.operators.keyed import (
    BEFORE_LOG_SEQ,
    filter_by_outcome,
    last_per_key,
    select_distinct_requests,
    lookup_join,
    filter_by_kind,
    stacked,
)
from tillhouse.operators.ordering.numbering import with_row_numbers
from tillhouse.operators.ordering.timeline import SkewAwareWindow, as_of
from tillhouse.session import checkpoint_to_parquet

CHANGE_KINDS = ("create_category", "delete_category", "add_product", "remove_product")
PRODUCT_ONLY_COLUMNS = ("price", "stock", "category_id", "metadata")


def select_products(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select ``product_id`` and the given columns from the catalog's product rows."""
    return filter_by_kind(catalog, "product").select(
        col("entry_id").alias("product_id"), *columns
    )


def get_opening_stock(catalog: DataFrame) -> DataFrame:
    """Return each listed product's ``stock``, filling nulls with 0."""
    return select_products(catalog, "stock").fillna({"stock": 0})


def with_stock(catalog: DataFrame, stock: DataFrame) -> DataFrame:
    """Update the catalog's stock levels for the products in ``stock``."""
    stock_levels = stock.select(
        col("product_id").alias("entry_id"), col("stock").alias("level")
    )
    joined = catalog.join(stock_levels, "entry_id", "left")
    return joined.withColumn("stock", coalesce("level", "stock")).select(
        *catalog.columns
    )


def build_storefront_listing(catalog: DataFrame) -> DataFrame:
    """Format all products for the storefront, numbered oldest first."""
    categories = filter_by_kind(catalog, "category").select(
        col("entry_id").alias("category_id"), col("name").alias("category_name")
    )
    products = select_products(
        catalog, "name", "description", "price", "stock", "category_id", "created_at"
    )
    return with_row_numbers(
        lookup_join(products, categories, "category_id"), ["created_at", "product_id"]
    ).select(
        "product_id",
        "position",
        "name",
        empty_if_null("category_name").alias("category_name"),
        coalesce(null_if_empty("description"), lit("No description")).alias(
            "description"
        ),
        concat(lit("₹ "), col("price").cast("string")).alias("price_text"),
        "stock",
        (or_zero("stock") > 0).alias("in_stock"),
    )


def validate_catalog_changes(
    events: DataFrame, catalog: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Mark each catalog change as ``accepted``, ``denied``, ``invalid`` or ``unknown_category``.

    A new product requires positive stock and a category that exists as of the event. Zero or
    negative prices and duplicate names are allowed.
    """
    kind = col("kind")
    not_null = {
        name: col(name).isNotNull()
        for name in ("category_id", "product_id", "name", "price")
    }
    is_complete = (
        when(kind == "create_category", not_null["category_id"] & not_null["name"])
        .when(kind == "delete_category", not_null["category_id"])
        .when(
            kind == "add_product",
            not_null["product_id"]
            & not_null["name"]
            & not_null["price"]
            & (or_zero("quantity") > 0),
        )
        .otherwise(not_null["product_id"])
    )
    requests = select_distinct_requests(
        events, CHANGE_KINDS, "ts", "kind", "user_id", *not_null, "quantity"
    )
    outcome = (
        when(~col("is_admin"), "denied")
        .when(is_complete, "accepted")
        .otherwise("invalid")
    )
    validated = checkpoint_to_parquet(
        with_admin_flag(requests, accounts).select(
            *requests.columns, outcome.alias("outcome")
        )
    )

    existing_categories = filter_by_kind(catalog, "category").select(
        col("entry_id").alias("category_id"),
        lit(BEFORE_LOG_SEQ).alias("seq"),
        lit(True).alias("exists"),
    )
    category_changes = filter_by_kind(
        filter_by_outcome(validated, "accepted"), "create_category", "delete_category"
    )
    history = existing_categories.unionByName(
        category_changes.select(
            "category_id", "seq", (kind == "create_category").alias("exists")
        )
    )
    joined = as_of(validated, history, "category_id", "category")
    needs_category = (kind == "add_product") & (col("outcome") == "accepted")
    outcome = when(
        needs_category & ~col("category.exists").eqNullSafe(True), "unknown_category"
    )
    return joined.withColumn("outcome", outcome.otherwise(col("outcome"))).drop(
        "category"
    )


def build_entry_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Union existing entries and accepted changes into a history versioned by ``seq``; ``removed`` marks deletes."""
    is_product = col("kind").isin("product", "add_product", "remove_product")
    existing_entries = filter_by_kind(catalog, "category", "product").withColumns(
        {"seq": lit(BEFORE_LOG_SEQ), "removed": lit(False)}
    )
    new_versions = changes.select(
        "seq",
        col("kind").isin("delete_category", "remove_product").alias("removed"),
        when(is_product, col("product_id"))
        .otherwise(col("category_id"))
        .alias("entry_id"),
        when(is_product, "product").otherwise("category").alias("kind"),
        "name",
        lit("").alias("description"),
        "price",
        col("quantity").alias("stock"),
        "category_id",
        lit("{}").alias("metadata"),
        col("ts").alias("created_at"),
        col("ts").alias("updated_at"),
    )
    return stacked(existing_entries, new_versions).withColumns(
        {name: when(is_product, col(name)) for name in PRODUCT_ONLY_COLUMNS}
    )


def apply_catalog_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply accepted changes to the catalog, returning each entry with the ``seq`` at which it was added.

    A category delete cascades to the products that reference it at that point, even if the category no longer exists.
    """
    latest = last_per_key(
        build_entry_history(catalog, changes), ["kind", "entry_id"]
    ).filter(~col("removed"))
    category_deletes = (
        filter_by_kind(changes, "delete_category")
        .groupBy("category_id")
        .agg(F.max("seq").alias("purge_seq"))
    )
    is_active = col("purge_seq").isNull() | (col("purge_seq") < col("seq"))
    return (
        lookup_join(latest, category_deletes, "category_id")
        .filter(is_active)
        .select(*catalog.columns, "seq")
    )


def build_listing_events(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build ``listed`` events with initial stock, and ``withdrawn`` events for direct or cascading product deletes."""
    versions = filter_by_kind(build_entry_history(catalog, changes), "product").select(
        "seq",
        col("entry_id").alias("product_id"),
        "removed",
        or_zero("stock").alias("change"),
        "category_id",
    )
    validity_intervals = (
        SkewAwareWindow.of(versions, "product_id", [bitwise_not("seq")])
        .with_previous("next_seq", col("seq"))
        .rows
    )
    category_deletes = filter_by_kind(changes, "delete_category").select(
        "category_id", "seq"
    )
    joined = as_of(
        validity_intervals,
        category_deletes,
        "category_id",
        "purge",
        following=True,
        identity="product_id",
    )
    cascade_deleted = joined.filter(
        col("purge.seq") <= coalesce("next_seq", "purge.seq")
    )
    withdrawals = cascade_deleted.withColumns(
        {"seq": col("purge.seq"), "removed": lit(True)}
    )
    events = stacked(versions.filter(col("seq") > BEFORE_LOG_SEQ), withdrawals)
    kind = when(col("removed"), "withdrawn").otherwise("listed").alias("kind")
    return events.select("seq", kind, "product_id", "change")
