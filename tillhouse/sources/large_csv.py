"""Read CSV files of any size in parallel, including those with line breaks in quoted fields.

Spark's multiline CSV reader uses one task per file. This module reads the file as lines, which is splittable.
Each line either preserves the quote state (inside or outside a quoted field), toggles it, or resets it to a fixed
value. Running totals then identify continuation lines, and only multiline records are reassembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.csv_text import (
    ends_inside_quotes,
    has_broken_quoting,
    split_fields,
)
from tillhouse.functions.numbers import or_zero
from tillhouse.operators.keyed import lookup_join
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import saved

# Spark's string size limit. A longer record means an unclosed quote has consumed the rest of the file.
MAX_RECORD_BYTES = 2**31


def file_id() -> Column:
    """Return a stable ID for a row's source file by hashing its path."""
    return xxhash64("_metadata.file_path").alias("file_id")


def read_file_lines(
    spark: SparkSession, paths: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Read UTF-8 files as one ``record`` per line, with ``file_id``, ``file_size`` and the per-file sort key ``place``."""
    position = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    lines = spark.read.text(list(paths), lineSep=separator)
    return lines.select(
        file_id(),
        "_metadata.file_size",
        position.alias("place"),
        col("value").alias("record"),
    )


def read_positioned_lines(
    spark: SparkSession, path: str, separator: str = "\n"
) -> DataFrame:
    """Read a single file, returning each line's position (``place``) and text (``record``)."""
    lines = read_file_lines(spark, [path], separator)
    if len(lines.inputFiles()) != 1:
        raise ValueError(f"{path} is not one file")
    return lines.select("place", "record")


def assemble_csv_records(
    lines: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Assemble lines into CSV records, each with the ``place`` of its first line. Empty lines are skipped.

    ``partition_cols`` identifies the source file, so an unclosed quote in one file does not affect the next.
    """
    lines = lines.select(*partition_cols, "place", "record")
    records = (
        lines
        if lines.filter(ends_inside_quotes(col("record"))).isEmpty()
        else _merge_multiline_records(lines, partition_cols)
    )
    return records.withColumn("record", _strip_carriage_return()).filter(
        col("record") != ""
    )


def assemble_numbered_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return numbered records from :func:`read_file_lines` output, and the files rejected for malformed quoting."""
    records = saved(assemble_csv_records(lines, ["file_id"]))
    is_malformed = col("record").contains('"') & has_broken_quoting(col("record"))
    malformed_files = saved(records.filter(is_malformed).select("file_id").distinct())
    valid_records = lookup_join(records, malformed_files, "file_id", "left_anti")
    return (
        SkewAwareWindow.of(valid_records, "file_id", ["place"])
        .with_rank("record_no")
        .rows,
        malformed_files,
    )


def read_csv_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return a UTF-8 CSV file's header names and the raw text of each data ``record``. Empty lines are skipped."""
    lines = read_positioned_lines(spark, path)
    header = (
        lines.filter(_strip_carriage_return() != "")
        .select("place", split_fields(_strip_carriage_return()))
        .first()
    )
    if header is None:
        raise ValueError(f"{path} has no header")
    (header_block, header_line), column_names = header
    data_lines = lines.filter(
        (col("place.block") != header_block) | (col("place.line") != header_line)
    )
    return column_names, assemble_csv_records(data_lines).select("record")


def _merge_multiline_records(
    lines: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge lines that end inside a quoted field with their continuation lines to form complete records."""
    line = col("record")
    opens_quote = col("opens")
    stays_quoted = col("stays")
    transitions = {
        "opens": ends_inside_quotes(line),
        "stays": ends_inside_quotes(concat(lit('"'), line)),
    }
    toggle = (opens_quote & ~stays_quoted).cast("int")
    is_continuation = pmod(col("turns") - toggle + or_zero("settled"), lit(2)) == 1
    annotated = (
        SkewAwareWindow.of(
            saved(lines.withColumns(transitions)), partition_cols, ["place"]
        )
        .with_total("turns", toggle)
        .with_previous(
            "settled",
            when(opens_quote == stays_quoted, opens_quote.cast("int") - col("turns")),
        )
        .with_previous("start", when(~is_continuation, col("place")))
    ).rows
    is_oversized = col("place.block") - col("start.block") > MAX_RECORD_BYTES
    checked_start = when(
        is_oversized, raise_error("a quoted field never closes")
    ).otherwise(col("start"))
    record_start = when(is_continuation, checked_start).otherwise(col("place"))
    sorted_lines = sort_array(collect_list(struct("place", "record"))).record
    merged = (
        annotated.filter(is_continuation | opens_quote)
        .groupBy(*partition_cols, record_start)
        .agg(array_join(sorted_lines, "\n"))
    )
    return (
        annotated.filter(~is_continuation & ~opens_quote)
        .select(*partition_cols, "place", "record")
        .union(merged)
    )


def _strip_carriage_return() -> Column:
    """Return ``record`` without its trailing carriage return, if any."""
    record = col("record")
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
