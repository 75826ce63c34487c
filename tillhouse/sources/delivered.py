"""Load delivered files as one row per file: ``file_id``, ``kind``, ``saved_at`` and the full text as ``content``.

Large splittable files read from a path are never loaded into a single row. They have a ``path`` and null ``content``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    ltrim,
    octet_length,
    xxhash64,
)

from tillhouse.functions.times import TIMESTAMP_TYPE
from tillhouse.operators.keyed import delete_by_key, filter_by_kind, stacked
from tillhouse.session import saved, get_shuffle_partitions
from tillhouse.sources.folders import Folder
from tillhouse.sources.large_csv import file_id, read_file_lines
from tillhouse.sources.output import TableChange, Output, append, replace
from tillhouse.sources.tables import SCHEMAS, read_table, repartition_if_few_files

LARGE_FILE_BYTES = 2_000_000
BYTE_ORDER_MARK = "\ufeff"
FILE_KEY = ["file_id", "version"]

# Files of these kinds are read in splits when they exceed the configured size. This does not affect results.
SPLITTABLE_KINDS = ("sales_csv", "expense_csv", "shop_state")
MAX_INLINE_BYTES_SETTING = "spark.tillhouse.files.maxHeldBytes"
DEFAULT_MAX_INLINE_BYTES = 16 << 20

GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def load_delivered_files(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    path: str | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Load files of one kind from the ``stored_files`` table or, if given, from ``path`` relative to ``data_dir``.

    With ``missing_ok``, return an empty DataFrame if ``data_dir`` exists but the table or path does not.
    """
    folder = Folder(spark, data_dir)
    if (
        missing_ok
        and folder.exists()
        and not folder.exists(path or "stored_files.parquet")
    ):
        return spark.createDataFrame([], SCHEMAS["stored_files"])
    if path:
        return read_files(spark, folder.path(path), kind)
    return repartition_if_few_files(
        filter_by_kind(read_table(spark, data_dir, "stored_files"), kind), "file_id"
    )


def read_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the UTF-8 files under ``path`` as one row per file, with a stable ``file_id`` derived from the file path.

    Unlike stored files, these can change. ``version`` is computed from the file listing, before any content is read.
    """
    listing = spark.read.format("binaryFile").load(path)
    metadata_cols = [
        file_id(),
        lit(kind).alias("kind"),
        convert_timezone(
            None, lit("UTC"), col("modificationTime").cast(TIMESTAMP_TYPE)
        ).alias("saved_at"),
        xxhash64("_metadata.file_size", "_metadata.file_modification_time").alias(
            "version"
        ),
    ]
    content = ltrim(col("content").cast("string"), lit(BYTE_ORDER_MARK)).alias(
        "content"
    )
    if kind not in SPLITTABLE_KINDS:
        return listing.select(*metadata_cols, content)
    is_large = col("length") > int(
        spark.conf.get(MAX_INLINE_BYTES_SETTING, str(DEFAULT_MAX_INLINE_BYTES))
    )
    inline_files = listing.filter(~is_large).select(*metadata_cols, content)
    return stacked(
        inline_files, listing.filter(is_large).select(*metadata_cols, "path")
    )


def separate_large_files(
    files: DataFrame, separator: str = "\n"
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files with inline ``content`` and the :func:`read_file_lines` output for the rest (None if none).

    Only the paths of large files are collected, and the driver already holds those as part of the file listing.
    """
    if "path" not in files.columns:
        return files, None
    large_files = files.filter(col("path").isNotNull()).select("path").collect()
    paths = [GLOB_CHARACTERS.sub(r"\\\g<0>", row["path"]) for row in large_files]
    return files.filter(col("path").isNull()), (
        read_file_lines(files.sparkSession, paths, separator) if paths else None
    )


class IncrementalFileLoad:
    """Track the delivered ``files`` that are new or modified since they were last loaded into an output store.

    A modified file's rows replace the rows previously loaded from it, so none are lost or duplicated.
    """

    def __init__(self, output: Output, delivered: DataFrame, seen: str) -> None:
        self._output = output
        self._seen = seen
        self._changed = None
        self.files = (
            delivered
            if "version" in delivered.columns
            else delivered.withColumn("version", col("file_id"))
        )
        if seen in output.tables:
            pending_ids = saved(
                self.files.select(*FILE_KEY)
                .join(output.read(seen), FILE_KEY, "left_anti")
                .select("file_id")
            )
            changed_ids = pending_ids.join(output.read(seen), "file_id", "left_semi")
            self.files = self.files.join(pending_ids, "file_id", "left_semi")
            self._changed = None if changed_ids.isEmpty() else changed_ids

    def merge(self, table_name: str, rows: DataFrame) -> TableChange:
        """Return a change that merges ``rows`` into a table, rewriting it only if a loaded file has been modified."""
        if self._changed is None:
            return append(rows)
        return replace(
            delete_by_key(
                self._output.read(table_name), self._changed, "file_id"
            ).unionByName(rows)
        )

    def loaded(self) -> dict[str, TableChange]:
        """Return the change that marks the files as loaded."""
        return {self._seen: self.merge(self._seen, self.files.select(*FILE_KEY))}


def split_into_records(
    files: DataFrame, split_fn: Callable[[DataFrame], DataFrame], record_key: str
) -> DataFrame:
    """Split files into one row per record with ``split_fn``, repartitioning large files' records across all tasks."""
    is_large = octet_length("content") > LARGE_FILE_BYTES
    # Set the partition count explicitly: AQE would coalesce by size and ignore the downstream parsing cost.
    repartitioned = split_fn(files.filter(is_large)).repartition(
        get_shuffle_partitions(files.sparkSession), "file_id", record_key
    )
    return split_fn(files.filter(~is_large)).unionByName(repartitioned)
