"""Read and write the expense ledger, a headerless CSV whose four fields are kept as raw strings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    max_by,
    posexplode,
    replace,
    when,
)

from tillhouse.functions.csv_text import (
    ends_inside_quotes,
    has_broken_quoting,
    split_fields,
    split_records,
)
from tillhouse.functions.text import empty_if_null
from tillhouse.operators.keyed import stacked
from tillhouse.operators.ordering.numbering import with_row_numbers
from tillhouse.sources.delivered import separate_large_files, split_into_records
from tillhouse.sources.folders import Folder
from tillhouse.sources.large_csv import (
    assemble_csv_records,
    assemble_numbered_records,
    read_positioned_lines,
)
from tillhouse.sources.output import LOSSLESS_CSV, FileFormat
from tillhouse.sources.single_file import SingleFile, write_text_parts

FIELDS = ["date_text", "amount_text", "category", "note"]

# With no header, quoting is needed so that a file's leading characters are not mistaken for a byte order mark.
LEDGER_CSV = FileFormat("csv", {**LOSSLESS_CSV, "quoteAll": "true"})


def read_ledgers(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse delivered ledgers, returning their records and the files rejected for malformed quoting with a ``reason``.

    Records are numbered per file. The ``FIELDS`` columns are null unless the record has exactly four fields.
    """
    inline_files, lines = separate_large_files(files)
    content = col("content")
    field_count = F.size("fields")
    record = posexplode(
        when(~has_broken_quoting(content), split_records(content))
    ).alias("index", "record")
    records = split_into_records(
        inline_files, lambda df: df.select("file_id", record), "index"
    )
    records = records.withColumn("record_no", (col("index") + 1).cast("bigint"))
    malformed_files = inline_files.filter(has_broken_quoting(content)).select("file_id")
    if lines is not None:
        records, malformed_files = map(
            stacked, (records, malformed_files), assemble_numbered_records(lines)
        )
    parsed = records.withColumn("fields", split_fields(col("record"))).select(
        "file_id",
        "record_no",
        field_count.cast("bigint").alias("field_count"),
        *(
            when(field_count == len(FIELDS), get("fields", index)).alias(name)
            for index, name in enumerate(FIELDS)
        ),
    )
    return parsed, malformed_files.withColumn("reason", lit("broken_quoting"))


def append_to_ledger(expenses: DataFrame, path: str) -> None:
    """Append records to a plain ledger folder. Unlike publishing, this is not idempotent."""
    expenses.select(*FIELDS).write.mode("append").options(**LEDGER_CSV.options).csv(
        path
    )


def append_to_ledger_file(expenses: DataFrame, path: str) -> None:
    """Append records to a single-file ledger in ``seq`` order. This is not idempotent."""
    ledger = SingleFile(expenses.sparkSession, path)
    quote = lit('"')
    quoted_fields = (
        concat(quote, replace(empty_if_null(name), quote, lit('""')), quote)
        for name in FIELDS
    )
    parts = write_text_parts(
        expenses.orderBy("seq").select(concat_ws(",", *quoted_fields))
    )
    size = ledger.size()
    with ledger.appending() as writer:
        writer.write("\n" if size and ledger.read(size - 1, size) != b"\n" else "")
        writer.copy(parts)


@dataclass(frozen=True)
class LedgerReadResult:
    """The ``records`` read from a ledger, whether the read was incremental (``appended``), and the next ``bookmark``."""

    records: DataFrame
    appended: bool
    bookmark: Mapping | None


def read_ledger_file(
    ledger: SingleFile, bookmark: Mapping | None = None
) -> LedgerReadResult:
    """Read a ledger of any size in parallel, resuming from ``bookmark`` if the file has only been appended to.

    An incremental read copies and reads only the new bytes; if they outnumber the old ones, the whole file is read.
    A missing file is treated as empty. Each ``record`` has its ``record_no`` in the file and its ``fields``, which is
    null if the quoting is malformed. If the file ends mid-record or changes during the read, no bookmark is returned,
    so the next read starts from the beginning.
    """
    spark, size = ledger.spark, ledger.size()
    offset = bookmark["end"] if bookmark else 0
    is_incremental = 0 < offset <= size <= 2 * offset and bookmark[
        "digest"
    ] == ledger.fingerprint(offset)
    unread, prior_count = (
        (ledger.tail(offset), bookmark["records"]) if is_incremental else (ledger, 0)
    )
    lines = (
        read_positioned_lines(spark, unread.path)
        if unread.size()
        else spark.createDataFrame([], "place int, record string")
    )
    record = col("record")
    record_no = col("record_no")
    records = with_row_numbers(
        assemble_csv_records(lines), ["place"], "record_no"
    ).withColumn("record_no", record_no + prior_count)
    last_record_no, has_open_quote = records.agg(
        F.max(record_no), ends_inside_quotes(max_by(record, record_no))
    ).first()
    is_complete = (
        size
        and not has_open_quote
        and ledger.read(size - 1, size) == b"\n"
        and ledger.size() == size
    )
    bookmark = (
        {
            "end": size,
            "digest": ledger.fingerprint(size),
            "records": last_record_no or prior_count,
        }
        if is_complete
        else None
    )
    fields = when(~has_broken_quoting(record), split_fields(record)).alias("fields")
    return LedgerReadResult(
        records.select(record_no, record, fields), is_incremental, bookmark
    )


def scan_ledger(
    spark: SparkSession, path: str, line_separator: str = "\n"
) -> DataFrame:
    """Read a ledger file or folder as string columns. Return an empty DataFrame if it does not exist."""
    schema = ", ".join(f"{name} string" for name in FIELDS)
    if not Folder(spark, path).exists():
        return spark.createDataFrame([], schema)
    return (
        spark.read.options(**{**LEDGER_CSV.options, "lineSep": line_separator})
        .csv(path, schema)
        .fillna("")
    )
