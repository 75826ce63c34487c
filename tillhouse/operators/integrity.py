"""Validate the stored blog and shop tables against uniqueness, foreign key and business rule constraints.

Parquet enforces none of these. Every check uses partial aggregation or a join to distinct keys, so the rows for a
hot key are never shuffled to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tillhouse.operators.keyed import lookup_join, filter_by_kind, stacked
from tillhouse.operators.shop.orders import ORDER_STATUSES


def integrity_findings(
    accounts: DataFrame, posts: DataFrame, catalog: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per violated ``rule`` and ``record_key``, with the offending ``value`` if there is one.

    Each order item with an unknown product gets its own row with a 1-based ``item_no``. Other violations use 0.
    """
    users = accounts.select("user_id")
    products = filter_by_kind(catalog, "product")
    accounts = _with_duplicate_flag(accounts.select("user_id", "email"), "email")
    posts = _with_foreign_key_flag(
        posts.select("post_id", "author_id").dropna(), "author_id", users
    )
    flagged_products = _with_foreign_key_flag(
        products, "category_id", filter_by_kind(catalog, "category").select("entry_id")
    )
    items = orders.select(
        "order_id", posexplode("order_items.product_id").alias("index", "product_id")
    )
    items = _with_foreign_key_flag(items, "product_id", products.select("entry_id"))
    orders = orders.select(
        "order_id",
        "user_id",
        "status",
        "payment_reference",
        size("order_items").alias("items"),
    )
    orders = _with_foreign_key_flag(
        _with_duplicate_flag(orders, "payment_reference"), "user_id", users
    )

    is_orphaned = col("is_linked").isNull()
    is_duplicate = col("is_shared")
    return stacked(
        _find_violations(
            accounts,
            "user_id",
            missing_email=(isnull("email"), None),
            shared_email=(is_duplicate, "email"),
        ),
        _find_violations(posts, "post_id", unknown_author=(is_orphaned, "author_id")),
        _find_violations(
            flagged_products, "entry_id", unknown_category=(is_orphaned, "category_id")
        ),
        _find_violations(
            items,
            "order_id",
            col("index") + 1,
            unknown_product=(is_orphaned, "product_id"),
        ),
        _find_violations(
            orders,
            "order_id",
            unknown_user=(is_orphaned, "user_id"),
            bad_status=(~col("status").isin(*ORDER_STATUSES), "status"),
            shared_reference=(is_duplicate, "payment_reference"),
            empty_order=(col("items") == 0, None),
        ),
    )


def _with_duplicate_flag(df: DataFrame, column: str) -> DataFrame:
    duplicates = (
        df.groupBy(column)
        .agg((count(column) > 1).alias("is_shared"))
        .filter("is_shared")
    )
    return lookup_join(df, duplicates, column)


def _with_foreign_key_flag(
    df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    return lookup_join(
        df,
        parent_keys.toDF(column).distinct().withColumn("is_linked", lit(True)),
        column,
    )


def _find_violations(
    df: DataFrame,
    key: str,
    item_no: Column | int = 0,
    **rules: tuple[Column, str | None],
) -> DataFrame:
    """Evaluate all rules for a table in one pass. Each rule is a (violation condition, value column) pair."""
    checks = (
        when(
            is_violated,
            struct(
                lit(rule),
                (col(value_column) if value_column else lit(None)).cast("string"),
            ),
        )
        for rule, (is_violated, value_column) in rules.items()
    )
    violations = array(
        *(check.cast("struct<rule string, value string>") for check in checks)
    )
    id_columns = col(key).cast("string").alias("record_key"), lit(item_no).cast(
        "bigint"
    ).alias("item_no")
    return (
        df.select(*id_columns, inline(violations))
        .dropna(subset="rule")
        .select("rule", "record_key", "item_no", "value")
    )
