"""Restore typed tables from shop snapshots.

A snapshot is one JSON object whose sections ``categories``, ``products``, ``orders`` and ``users``
map keys to records. Each snapshot belongs to a separate shop. Password hashes are excluded from every
schema here, so they are never written to any table, including the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    get_json_object,
    inline,
    inline_outer,
    least,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from tillhouse.functions.json_text import (
    as_boolean,
    as_integer,
    fields,
    is_present,
    deduplicate_members,
    nested_elements,
    parse,
    sorted_members,
    whole_object,
)
from tillhouse.functions.numbers import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    line_total,
    or_zero,
    read_integer,
    read_money,
)
from tillhouse.functions.text import empty_if_null, null_if_empty
from tillhouse.functions.times import parse_iso_timestamp
from tillhouse.operators.accounts.signups import DEFAULT_ROLE, normalize_role
from tillhouse.operators.keyed import nullify_unless_outcome, lookup_join, stacked
from tillhouse.operators.shop.orders import ORDER_STATUSES
from tillhouse.session import checkpoint_to_parquet, saved
from tillhouse.sources.delivered import separate_large_files, split_into_records
from tillhouse.sources.large_json import parse_json_records, read_json_records
from tillhouse.sources.single_file import SingleFile
from tillhouse.sources.snapshot_export import SECTIONS

RECORD_KEY = ["file_id", "section", "record_key"]
RECORD_SCHEMA = "file_id bigint, section string, record_key string, record string"
TIMESTAMP_COLUMNS = ("created_at", "updated_at")
SENSITIVE_FIELDS = ("_password_hash",)

CATALOG_ENTRY_SCHEMA = """
    id string, name string, description string, price string, stock string, category_id string,
    created_at string, updated_at string"""
ORDER = "id string, user_id string, status string, payment_reference string, created_at string, updated_at string"
ORDER_ITEM_SCHEMA = "product_id string, quantity variant"
USER_SCHEMA = """
    id string, username string, full_name string, role string, active variant, shipping_address string,
    failed_attempts variant, locked_until string"""


def read_snapshots(files: DataFrame, *sections: str) -> tuple[DataFrame, DataFrame]:
    """Return the JSON ``record`` for each ``RECORD_KEY``, and a ``reason`` for each file that is not one JSON object.

    A missing section is treated as empty. For duplicate keys, the last occurrence is kept.
    """

    def explode_sections(df: DataFrame) -> DataFrame:
        json_objects = df.select(
            "file_id", whole_object(col("content")).alias("content")
        )
        parsed = json_objects.select(
            "file_id", inline(array(fields(col("content"), "", *sections)))
        )
        section_json = parsed.unpivot("file_id", list(sections), "section", "text")
        members = section_json.withColumn(
            "members", sorted_members(col("text"), nested=True)
        )
        return members.select(
            "file_id", "section", inline(deduplicate_members(col("members")))
        ).select(
            "file_id",
            "section",
            col("key").alias("record_key"),
            col("value").alias("record"),
        )

    small_files, large_file_chunks = separate_large_files(files, "}")
    records = split_into_records(small_files, explode_sections, "record_key")
    unreadable = small_files.filter(whole_object(col("content")).isNull())
    if large_file_chunks is not None:
        large_file_records, parse_errors = parse_json_records(
            large_file_chunks, sections, SENSITIVE_FIELDS
        )
        records = stacked(records, saved(large_file_records))
        unreadable = stacked(unreadable, parse_errors)
    return records, unreadable.select("file_id", lit("unreadable_file").alias("reason"))


def read_exported_records(
    spark: SparkSession, paths: list[str], section: str
) -> DataFrame:
    """Read a section exported as JSON Lines into ``RECORD_SCHEMA``. All such sections are treated as one snapshot."""
    key_path = "$.username" if section == "users" else "$.id"
    return spark.read.text(paths).select(
        lit(0).cast("bigint").alias("file_id"),
        lit(section).alias("section"),
        get_json_object("value", key_path).alias("record_key"),
        whole_object(col("value")).alias("record"),
    )


def read_document_records(file: SingleFile) -> DataFrame:
    """Read one snapshot file of any size into ``RECORD_SCHEMA`` in parallel. Raises if it is truncated or malformed."""
    records = read_json_records(file, SECTIONS, SENSITIVE_FIELDS)
    return saved(records.select(lit(0).cast("bigint").alias("file_id"), "*"))


def parse_catalog_entries(records: DataFrame, exported: bool = False) -> DataFrame:
    """Parse categories and products, marking each ``ok`` or ``invalid``. A product's category need not exist.

    Numbers ``exported`` by this library are not user input, so the input size limits do not apply to them.
    """
    is_product = col("section") == "products"
    metadata_entries = coalesce(deduplicate_members(col("metadata")), array())
    entries = _parse_record_fields(
        records, ["categories", "products"], CATALOG_ENTRY_SCHEMA, "metadata"
    ).withColumns(
        {
            "price": _parse_price(exported),
            "stock": (
                col("stock").try_cast("bigint") if exported else read_integer("stock")
            ),
            "metadata": sorted_members(col("metadata")),
            **{name: parse_iso_timestamp(col(name)) for name in TIMESTAMP_COLUMNS},
        }
    )
    is_valid = _all_not_null("id", "name", *TIMESTAMP_COLUMNS) & (
        ~is_product | _all_not_null("price", "stock", "category_id")
    )
    output_columns = {
        "id": col("id"),
        "name": col("name"),
        "description": empty_if_null("description"),
        **{
            name: when(is_product, col(name))
            for name in ("price", "stock", "category_id")
        },
        "metadata": when(
            is_product, map_from_arrays(metadata_entries.key, metadata_entries.value)
        ),
        **{name: col(name) for name in TIMESTAMP_COLUMNS},
    }
    return _add_outcome(
        entries, when(is_valid, "ok").otherwise("invalid"), output_columns
    )


def parse_orders(records: DataFrame, exported: bool = False) -> DataFrame:
    """Parse and reprice orders from their snapshot's products, marking each ``ok``, ``invalid``, ``missing_product`` or ``bad_status``."""

    def cast_item(item: Column) -> Column:
        return struct(
            item.product_id.alias("product_id"),
            as_integer(item.quantity).alias("quantity"),
        )

    is_order = col("section") == "orders"
    items = transform(
        transform(
            nested_elements(col("items")),
            lambda item_json: parse(item_json, ORDER_ITEM_SCHEMA),
        ),
        cast_item,
    )
    typed_columns = {
        "items": items,
        **{name: parse_iso_timestamp(col(name)) for name in TIMESTAMP_COLUMNS},
    }
    parsed = checkpoint_to_parquet(
        _parse_record_fields(
            records, ["orders", "products"], f"{ORDER}, price string", "items"
        ).withColumns(
            {name: when(is_order, value) for name, value in typed_columns.items()}
        )
    )
    orders = parsed.filter(is_order).drop("price")
    prices = parsed.filter(~is_order).select(
        "file_id",
        col("record_key").alias("product_id"),
        _parse_price(exported).alias("price"),
    )
    line_items = lookup_join(
        orders.select(*RECORD_KEY, inline("items")), prices, ["file_id", "product_id"]
    )
    totals = line_items.groupBy(*RECORD_KEY).agg(
        bool_or(~_all_not_null("product_id", "quantity")).alias("has_bad_item"),
        bool_or(col("price").isNull()).alias("has_unpriced_item"),
        F.sum(line_total(col("price"), col("quantity"))).alias("subtotal"),
    )
    outcome = (
        when(
            ~_all_not_null("id", "user_id", "items", "status", *TIMESTAMP_COLUMNS)
            | col("has_bad_item"),
            "invalid",
        )
        .when(col("has_unpriced_item"), "missing_product")
        .when(col("status").isin(*ORDER_STATUSES), "ok")
        .otherwise("bad_status")
    )
    output_columns = {
        **{
            name: col(name)
            for name in ("id", "user_id", "status", "payment_reference", "items")
        },
        "subtotal": or_zero("subtotal").cast(MONEY_TOTAL_TYPE),
        **{name: col(name) for name in TIMESTAMP_COLUMNS},
    }
    return _add_outcome(
        orders.join(totals, RECORD_KEY, "left"), outcome, output_columns
    )


def parse_users(records: DataFrame) -> DataFrame:
    """Parse users and fill in defaults, marking each ``ok`` or ``invalid``. Only customers have a shipping address."""
    active = col("active")
    failed_attempts = col("failed_attempts")
    locked_until = null_if_empty("locked_until")
    users = _parse_record_fields(records, ["users"], USER_SCHEMA).withColumns(
        {
            "role": normalize_role(col("role")),
            "lock_end": parse_iso_timestamp(locked_until),
        }
    )
    has_type_mismatch = (
        (is_present(active) & as_boolean(active).isNull())
        | (is_present(failed_attempts) & as_integer(failed_attempts).isNull())
        | (locked_until.isNotNull() & col("lock_end").isNull())
    )
    output_columns = {
        **{name: col(name) for name in ("id", "username", "full_name", "role")},
        "active": coalesce(as_boolean(active), lit(True)),
        "shipping_address": when(
            col("role") == DEFAULT_ROLE, empty_if_null("shipping_address")
        ),
        "failed_attempts": or_zero(as_integer(failed_attempts)),
        "locked_until": col("lock_end"),
    }
    is_valid = _all_not_null("id", "username", "full_name") & ~has_type_mismatch
    return _add_outcome(
        users, when(is_valid, "ok").otherwise("invalid"), output_columns
    )


def _parse_record_fields(
    records: DataFrame, sections: list[str], schema: str, *nested_fields: str
) -> DataFrame:
    """Parse the given sections' records into one column per field. A generator ensures each is parsed only once."""
    section_records = records.filter(col("section").isin(*sections))
    return section_records.select(
        *RECORD_KEY, inline_outer(array(fields(col("record"), schema, *nested_fields)))
    )


def _parse_price(exported: bool) -> Column:
    return col("price").try_cast(MONEY_TYPE) if exported else read_money("price")


def _all_not_null(*column_names: str) -> Column:
    return least(*(col(name).isNotNull() for name in column_names))


def _add_outcome(
    records: DataFrame, outcome: Column, output_columns: dict[str, Column]
) -> DataFrame:
    return nullify_unless_outcome(
        records.withColumn("outcome", outcome), "ok", output_columns
    ).select(*RECORD_KEY, "outcome", *output_columns)
