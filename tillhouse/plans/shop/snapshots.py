"""Shop snapshot import and export jobs. Unreadable files and rejected records are written to ``quarantine``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    lit,
    map_entries,
    transform,
)

from tillhouse.functions.text import empty_if_null
from tillhouse.operators.keyed import filter_by_outcome, refused, stacked
from tillhouse.operators.shop.catalog import PRODUCT_ONLY_COLUMNS
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources import snapshot_export
from tillhouse.sources.delivered import load_delivered_files
from tillhouse.sources.output import TableChange, Output, replace
from tillhouse.sources.single_file import SingleFile
from tillhouse.sources.snapshot_import import (
    RECORD_KEY,
    RECORD_SCHEMA,
    read_document_records,
    read_exported_records,
    read_snapshots,
    parse_catalog_entries,
    parse_orders,
    parse_users,
)
from tillhouse.sources.tables import read_tables

RESTORED_COLUMNS = """
    section record_key outcome user_id name role active shipping_address failed_attempts locked_until description
    price stock category_id status payment_reference items subtotal created_at updated_at""".split()


def shop_catalog_import(
    spark: SparkSession, data_dir: str, out: str | None = None, path: str | None = None
) -> DataFrame:
    """Restore typed ``categories`` and ``products`` from the stored snapshots."""
    files = load_delivered_files(spark, data_dir, "shop_state", path)
    records, unreadable = read_snapshots(files, "categories", "products")
    entries = checkpoint_to_parquet(parse_catalog_entries(records))
    Output(spark, out).publish(
        **_build_catalog_table_changes(entries),
        quarantine=_quarantine_rejected(unreadable, entries),
    )
    metadata_pairs = transform(
        map_entries("metadata"),
        lambda entry: concat(entry.key, lit("="), empty_if_null(entry.value)),
    )
    return entries.withColumn("metadata", array_join(metadata_pairs, ";")).drop("id")


def shop_orders_import(
    spark: SparkSession, data_dir: str, out: str | None = None, path: str | None = None
) -> DataFrame:
    """Restore ``orders`` and their items from the stored snapshots, validating and repricing them."""
    records, unreadable = read_snapshots(
        load_delivered_files(spark, data_dir, "shop_state", path), "orders", "products"
    )
    orders = checkpoint_to_parquet(parse_orders(records))
    Output(spark, out).publish(
        orders=replace(filter_by_outcome(orders, "ok").drop("section")),
        quarantine=_quarantine_rejected(unreadable, orders),
    )
    orders_with_counts = orders.withColumn(
        "items", array_size("items").cast("bigint")
    ).withColumnRenamed("items", "item_count")
    return orders_with_counts.drop("section", "id")


def shop_users_import(
    spark: SparkSession, data_dir: str, out: str | None = None, path: str | None = None
) -> DataFrame:
    """Restore ``users`` from the stored snapshots, applying defaults and excluding password hashes."""
    records, unreadable = read_snapshots(
        load_delivered_files(spark, data_dir, "shop_state", path), "users"
    )
    users = checkpoint_to_parquet(parse_users(records))
    Output(spark, out).publish(
        users=replace(filter_by_outcome(users, "ok").drop("section")),
        quarantine=_quarantine_rejected(unreadable, users),
    )
    return users.drop("section")


def shop_state_export(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sections: Sequence[str] = snapshot_export.SECTIONS,
) -> DataFrame:
    """Export ``sections`` as JSON Lines, leaving the rest unchanged, and return an index of all records read back."""
    records = snapshot_export.build_section_records(
        *read_tables(spark, data_dir, "accounts", "shop_catalog", "shop_orders")
    )
    output = Output(spark, out)
    output.publish(
        **{
            name: replace(records[name], snapshot_export.get_section_format(name))
            for name in sections
        }
    )
    return stacked(
        *(
            snapshot_export.build_record_index(output.read(name), name)
            for name in output.tables
        )
    )


def shop_state_load(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Restore typed ``users``, ``categories``, ``products`` and ``orders`` from an export directory.

    A missing section is treated as empty, but a missing directory raises ``FileNotFoundError``. Returns one row
    per record, with values populated when the outcome is ``ok``.
    """
    export = Output(spark, source)
    if not export.folder.exists():
        raise FileNotFoundError(source)
    existing_sections = filter(export.folder.exists, export.tables)
    return _restore_tables(
        spark,
        [
            read_exported_records(spark, export.paths(name), name)
            for name in existing_sections
        ],
        out,
    )


def shop_snapshot_load(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Restore the same tables as :func:`shop_state_load` from a single JSON snapshot of any size, read in parallel.

    A missing file or section is treated as empty. A truncated or malformed file raises an error and leaves the
    previously published tables unchanged.
    """
    snapshot = SingleFile(spark, source)
    return _restore_tables(
        spark, [read_document_records(snapshot)] if snapshot.exists() else [], out
    )


def _restore_tables(
    spark: SparkSession, sections: Sequence[DataFrame], out: str | None
) -> DataFrame:
    records = stacked(spark.createDataFrame([], RECORD_SCHEMA).limit(0), *sections)
    users = (
        parse_users(records)
        .withColumn("user_id", col("id").try_cast("bigint"))
        .drop("id")
    )
    orders = parse_orders(records, exported=True).withColumn(
        "user_id", col("user_id").try_cast("bigint")
    )
    users, entries, orders = (
        checkpoint_to_parquet(df.drop("file_id"))
        for df in (users, parse_catalog_entries(records, exported=True), orders)
    )
    items = transform(
        "items", lambda item: concat_ws(":", item.product_id, item.quantity)
    )
    parsed_records = stacked(
        users.withColumnRenamed("full_name", "name"),
        entries,
        orders.withColumn("items", array_join(items, ",")),
    )
    unreadable = records.filter(col("record").isNull()).withColumn(
        "reason", lit("unreadable")
    )
    # Unreadable records are also rejected as invalid; drop those duplicates so each is quarantined once.
    rejected = refused(parsed_records, "ok").select("section", "record_key", "reason")
    validation_failures = rejected.exceptAll(
        unreadable.select("section", "record_key", lit("invalid"))
    )
    Output(spark, out).publish(
        users=replace(filter_by_outcome(users, "ok").drop("section")),
        **_build_catalog_table_changes(entries),
        orders=replace(filter_by_outcome(orders, "ok").drop("section")),
        quarantine=replace(
            validation_failures.unionByName(unreadable.select(*rejected.columns))
        ),
    )
    return parsed_records.select(*RESTORED_COLUMNS)


def _build_catalog_table_changes(entries: DataFrame) -> dict[str, TableChange]:
    valid_entries = filter_by_outcome(entries, "ok")
    section = col("section")
    return {
        "categories": replace(
            valid_entries.filter(section == "categories").drop(
                "section", *PRODUCT_ONLY_COLUMNS
            )
        ),
        "products": replace(
            valid_entries.filter(section == "products").drop("section")
        ),
    }


def _quarantine_rejected(unreadable: DataFrame, records: DataFrame) -> TableChange:
    return replace(
        stacked(refused(records, "ok").select(*RECORD_KEY, "reason"), unreadable)
    )
