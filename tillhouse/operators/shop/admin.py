"""Admin lists of categories, orders and users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, concat, left, lit

from tillhouse.operators.keyed import filter_by_kind, stacked
from tillhouse.operators.ordering.numbering import with_row_numbers
from tillhouse.operators.shop.orders import (
    SHORT_ID_LENGTH,
    order_lines,
    with_order_totals,
)


def build_admin_lists(
    accounts: DataFrame, catalog: DataFrame, orders: DataFrame
) -> DataFrame:
    """List every category, order and user with a label and detail, numbered by creation time within each section."""
    priced_orders = with_order_totals(orders, order_lines(orders, catalog))
    short_id = concat(lit("#"), left("order_id", lit(SHORT_ID_LENGTH)))
    return stacked(
        _build_section(
            filter_by_kind(catalog, "category"),
            "categories",
            "entry_id",
            col("name"),
            "description",
        ),
        _build_section(
            priced_orders,
            "orders",
            "order_id",
            short_id,
            "summary",
            "status",
            "subtotal",
        ),
        _build_section(accounts, "users", "username", col("full_name"), "role"),
    )


def _build_section(
    records: DataFrame,
    section: str,
    key_col: str,
    label: Column,
    detail_col: str,
    *extra_cols: str,
) -> DataFrame:
    display_cols = [
        col(key_col).alias("record_key"),
        label.alias("label"),
        col(detail_col).alias("detail"),
        *extra_cols,
    ]
    ranked = with_row_numbers(
        records.select("created_at", *display_cols),
        [asc_nulls_last("created_at"), "record_key"],
    )
    return ranked.select(
        lit(section).alias("section"),
        "position",
        "record_key",
        "label",
        "detail",
        *extra_cols,
    )
