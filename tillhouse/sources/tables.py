"""Schemas and readers for the input tables in a data folder.

Six of the tables are request logs. A log's ``seq`` defines the request order, and rows with the same
``seq`` are duplicates. ``ts`` is neither unique nor monotonic, so it is never used for ordering.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# The as-of time of the stored tables, which is also when the logs begin.
DEFAULT_STORED_AT = datetime(2025, 1, 1)

LOG_BASE_SCHEMA = "seq bigint, ts timestamp_ntz, kind string"

FILE_VERSION_COLUMNS = ["path", "file_size", "file_modification_time"]

SCHEMAS = {
    "sale_records": """
        sale_id string, sale_date date, product string, category string, quantity bigint,
        unit_price decimal(18,2), revenue decimal(18,2), customer_id string, region string""",
    "stored_files": "file_id bigint, kind string, saved_at timestamp_ntz, content string",
    "console_entries": f"""
        {LOG_BASE_SCHEMA}, isbn string, member_id string, title string, author string, name string, phone string,
        marks string, amount string, category string, note string""",
    "inventory_products": """
        product_id bigint, sku string, name string, category string, cost_price decimal(18,2),
        selling_price decimal(18,2), created_at timestamp_ntz, stock_quantity bigint,
        stock_updated_at timestamp_ntz""",
    "inventory_forms": f"""
        {LOG_BASE_SCHEMA}, product_id bigint, sku string, name string, category string, cost_price string,
        selling_price string, quantity string, unit_price string""",
    "blog_posts": """
        post_id bigint, title string, content string, author string, author_id bigint, status string,
        scheduled_for timestamp_ntz, is_deleted boolean, created_at timestamp_ntz, updated_at timestamp_ntz,
        published_at timestamp_ntz, views bigint, category string, tags array<string>""",
    "blog_requests": f"""
        {LOG_BASE_SCHEMA}, user_id bigint, post_id bigint, title string, content string, author string, status string,
        scheduled_for string, category string, tags string, term string, page bigint""",
    "accounts": """
        user_id bigint, username string, email string, full_name string, role string, active boolean,
        shipping_address string, failed_attempts bigint, locked_until timestamp_ntz,
        created_at timestamp_ntz""",
    "auth_events": f"""
        {LOG_BASE_SCHEMA}, username string, email string, role string, password_given boolean, confirm_ok boolean,
        password_ok boolean, token_id string, actor_id bigint""",
    "shop_catalog": """
        entry_id string, kind string, name string, description string, price decimal(18,2), stock bigint,
        category_id string, metadata string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "shop_orders": """
        order_id string, user_id bigint, order_items array<struct<product_id:string,quantity:bigint>>,
        status string, payment_reference string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "shop_events": f"""
        {LOG_BASE_SCHEMA}, user_id bigint, product_id string, quantity bigint, method string, reference string,
        code_ok boolean, transaction_id string, delivered boolean, category_id string, name string,
        price decimal(18,2), initial_status string, confirm_rule string""",
    "shop_requests": f"""
        {LOG_BASE_SCHEMA}, session_token bigint, username string, role string, password_ok boolean, reset_token bigint,
        product_id string, quantity bigint, method string, reference string, code_ok boolean,
        transaction_id string, delivered boolean, category_id string, name string, price decimal(18,2),
        initial_status string, confirm_rule string""",
}


def is_log_table(name: str) -> bool:
    """Return whether the table is a request log."""
    return LOG_BASE_SCHEMA in SCHEMAS[name]


def read_table(
    spark: SparkSession, data_dir: str, name: str, paths: list[str] | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder. If given, read only ``paths``."""
    table_path = f"{data_dir}/{name}.parquet"
    reader = spark.read.schema(SCHEMAS[name])
    if paths is None:
        return reader.parquet(table_path)
    return (
        reader.option("basePath", data_dir).parquet(*paths)
        if paths
        else reader.parquet(table_path).limit(0)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from one data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``FILE_VERSION_COLUMNS`` of a table's files as of this call, without reading their content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{data_dir}/{name}.parquet")
    )
    return files.select(
        "path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def find_changed_paths(files: DataFrame, known_files: DataFrame) -> list[str]:
    """Collect the paths of new or modified files. Spark already holds such a listing for every table it reads."""
    return [
        row.path
        for row in files.join(known_files, FILE_VERSION_COLUMNS, "left_anti")
        .select("path")
        .collect()
    ]


def repartition_if_few_files(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the table has fewer files than there are cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 0 < len(df.inputFiles()) < parallelism
        else df
    )
