"""Parse and validate the numeric and text fields of inventory forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.numbers import read_integer, read_money
from tillhouse.functions.text import empty_if_null, stripped, null_if_empty
from tillhouse.operators.keyed import (
    ColumnNames,
    as_list,
    select_distinct_requests,
    filter_by_kind,
)

PRODUCT_DETAILS = ["name", "category", "cost_price", "selling_price"]
PRODUCT_FIELDS = ["sku", *PRODUCT_DETAILS]
STOCK_KINDS = ("sale", "set", "adjust")


def product_forms(
    forms: DataFrame, kinds: ColumnNames = ("create", "update")
) -> DataFrame:
    """Clean product forms and classify each as ``ok``, ``bad_number`` or ``missing_text``. Empty numbers default to 0."""
    cleaned = select_distinct_requests(
        forms, kinds, "ts", "kind", "product_id", *PRODUCT_FIELDS, "quantity"
    ).withColumns(
        {
            **{
                name: empty_if_null(stripped(name))
                for name in ("sku", "name", "category")
            },
            **{
                name: read_money(_zero_if_empty(name))
                for name in ("cost_price", "selling_price")
            },
            "quantity": read_integer(_zero_if_empty("quantity")),
        }
    )
    has_invalid_number = (
        col("cost_price").isNull()
        | col("selling_price").isNull()
        | col("quantity").isNull()
    )
    is_missing_text = (col("sku") == "") | (col("name") == "")
    return cleaned.withColumn(
        "outcome",
        when(has_invalid_number, "bad_number")
        .when(is_missing_text, "missing_text")
        .otherwise("ok"),
    )


def stock_forms(forms: DataFrame, kinds: ColumnNames = STOCK_KINDS) -> DataFrame:
    """Parse stock movement forms and classify each as ``ok`` or ``bad_number``. Signs are not validated.

    Duplicates are retained so that callers can deduplicate in a shuffle they already need. Also
    supports streaming DataFrames.
    """
    is_sale = col("kind") == "sale"
    parsed = filter_by_kind(forms, *as_list(kinds)).select(
        "seq",
        "ts",
        "kind",
        "product_id",
        read_integer("quantity").alias("quantity"),
        when(is_sale, read_money("unit_price")).alias("unit_price"),
    )
    has_invalid_number = col("quantity").isNull() | (
        is_sale & col("unit_price").isNull()
    )
    return parsed.withColumn(
        "outcome", when(has_invalid_number, "bad_number").otherwise("ok")
    )


def _zero_if_empty(column: str) -> Column:
    return coalesce(null_if_empty(column), lit("0"))
