"""Export the shop's tables as snapshot records: one JSON Lines folder per section, or a single JSON document.

Records follow the snapshot schema, with money as decimal strings and timestamps in ISO 8601, but omit password hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    parse_json,
    size,
    struct,
    substr,
    to_json,
    try_parse_json,
)

from tillhouse.functions.times import format_iso_timestamp
from tillhouse.operators.keyed import filter_by_kind
from tillhouse.operators.shop.orders import order_lines, with_order_totals
from tillhouse.sources.folders import Folder
from tillhouse.sources.output import FileFormat
from tillhouse.sources.single_file import SingleFile, write_text_parts

SECTIONS = ("users", "categories", "products", "orders")


def get_section_format(section: str) -> FileFormat:
    """Return a section's JSON format. Only ``users`` omits null fields, such as an unset ``locked_until``."""
    return FileFormat("json", {"ignoreNullFields": str(section == "users").lower()})


def build_section_records(
    accounts: DataFrame, catalog: DataFrame, orders: DataFrame
) -> dict[str, DataFrame]:
    """Build the records of every section, keyed by section name."""
    sections = (
        build_user_records(accounts),
        build_category_records(catalog),
        build_product_records(catalog),
    )
    return dict(zip(SECTIONS, (*sections, build_order_records(orders, catalog))))


def write_snapshot(
    sections: Mapping[str, DataFrame], folder: Folder, file_name: str
) -> None:
    """Atomically write a single JSON document with one object of records per section."""
    temp_name = f".draft-{uuid.uuid4().hex}"
    with SingleFile(
        next(iter(sections.values())).sparkSession, folder.path(temp_name)
    ).appending() as appender:
        for index, (section, records) in enumerate(sections.items()):
            record_map = create_map(
                "username" if section == "users" else "id", struct("*")
            )
            entries = records.select(
                to_json(record_map, dict(get_section_format(section).options)).alias(
                    "entry"
                )
            )
            members = entries.select(
                concat(lit(","), substr("entry", lit(2), length("entry") - 2))
            )
            appender.write(("},\n" if index else "{") + f'"{section}":{{\n')
            appender.copy(write_text_parts(members), skip=len(","))
        appender.write("}}\n")
    folder.move(temp_name, file_name)


def build_user_records(accounts: DataFrame) -> DataFrame:
    """Build the records of the ``users`` section."""
    return accounts.select(
        col("user_id").cast("string").alias("id"),
        "username",
        "full_name",
        "active",
        "role",
        "shipping_address",
        "failed_attempts",
        format_iso_timestamp(col("locked_until")).alias("locked_until"),
    )


def build_category_records(catalog: DataFrame) -> DataFrame:
    """Build the records of the ``categories`` section."""
    return filter_by_kind(catalog, "category").select(
        col("entry_id").alias("id"), "name", "description", *_format_timestamp_columns()
    )


def build_product_records(catalog: DataFrame) -> DataFrame:
    """Build the records of the ``products`` section."""
    return filter_by_kind(catalog, "product").select(
        col("entry_id").alias("id"),
        "name",
        col("price").cast("string"),
        "stock",
        "category_id",
        "description",
        coalesce(try_parse_json("metadata"), parse_json(lit("{}"))).alias("metadata"),
        *_format_timestamp_columns(),
    )


def build_order_records(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the records of the ``orders`` section, with subtotals at current catalog prices."""
    return with_order_totals(orders, order_lines(orders, catalog)).select(
        col("order_id").alias("id"),
        col("user_id").cast("string"),
        col("order_items").alias("items"),
        "status",
        "payment_reference",
        col("subtotal").cast("string"),
        *_format_timestamp_columns(),
    )


def build_record_index(records: DataFrame, section: str) -> DataFrame:
    """Select each record's key, name, amount, item count and timestamps, with nulls for fields the section lacks."""
    column_mapping = {
        "users": {
            "record_key": "username",
            "name": "full_name",
            "locked_text": "locked_until",
        },
        "categories": {
            "record_key": "id",
            "name": "name",
            "created_text": "created_at",
        },
        "products": {
            "record_key": "id",
            "name": "name",
            "amount_text": "price",
            "created_text": "created_at",
        },
        "orders": {
            "record_key": "id",
            "amount_text": "subtotal",
            "created_text": "created_at",
        },
    }[section]

    def get_column_or_null(name: str) -> Column:
        return (
            col(column_mapping[name])
            if name in column_mapping
            else lit(None).cast("string")
        ).alias(name)

    item_count = (
        (size("items") if section == "orders" else lit(None))
        .cast("bigint")
        .alias("item_count")
    )
    return records.select(
        lit(section).alias("section"),
        get_column_or_null("record_key"),
        get_column_or_null("name"),
        get_column_or_null("amount_text"),
        item_count,
        get_column_or_null("created_text"),
        get_column_or_null("locked_text"),
    )


def _format_timestamp_columns() -> list[Column]:
    return [
        format_iso_timestamp(col(name)).alias(name)
        for name in ("created_at", "updated_at")
    ]
