"""Readers and export format for the nine-column sales CSV."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    left,
    lit,
    posexplode_outer,
    raise_error,
    size,
    struct,
    when,
)

from tillhouse.functions.csv_text import has_broken_quoting, split_fields, split_records
from tillhouse.functions.numbers import read_integer, read_money
from tillhouse.functions.times import read_date
from tillhouse.operators.keyed import lookup_join, stacked
from tillhouse.operators.sales.totals import filter_valid_sales
from tillhouse.session import checkpoint_to_parquet, saved
from tillhouse.sources.delivered import separate_large_files, split_into_records
from tillhouse.sources.large_csv import assemble_numbered_records, read_csv_records
from tillhouse.sources.output import LOSSLESS_CSV, FileFormat

# The CSV header name for each column, and the strings that are read as null.
HEADER_BY_COLUMN = {
    "sale_id": "Sale_ID",
    "sale_date": "Date",
    "product": "Product",
    "category": "Category",
    "quantity": "Quantity",
    "unit_price": "Unit_Price",
    "revenue": "Revenue",
    "customer_id": "Customer_ID",
    "region": "Region",
}
NULL_MARKERS = ["", "NA", "N/A", "NaN", "null"]

COLUMN_PARSERS = {
    "sale_date": read_date,
    "quantity": read_integer,
    "unit_price": read_money,
    "revenue": read_money,
}

# File metadata attached to each record: positions of the nine columns, header field count and any file-level error.
LAYOUT_COLUMNS = ("places", "width", "file_fault")

SALES_CSV = FileFormat("csv", {**LOSSLESS_CSV, "header": "true"})


@dataclass(frozen=True)
class SalesLoadResult:
    """The valid ``sales`` from accepted files, and a ``files`` summary with one row per file.

    Each summary row counts the file's ``records`` and those ``dropped`` for missing or non-positive revenue.
    For a rejected file, it also has the ``reason`` and the ``record_no`` of the first invalid record.
    """

    sales: DataFrame
    files: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The accepted files with their record counts."""
        return self.files.filter(col("reason").isNull()).select(
            "file_id", "records", "dropped"
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected files with their rejection reasons. None of their records are loaded."""
        return self.files.filter(col("reason").isNotNull()).select(
            "file_id", "reason", "record_no"
        )


def load_sales_files(files: DataFrame) -> SalesLoadResult:
    """Parse delivered files into typed sales, resolving columns by name. Any invalid record rejects its whole file."""
    small_files, large_file_lines = separate_large_files(files)
    raw_records = split_into_records(small_files, _lines, "index")
    if large_file_lines is not None:
        raw_records = raw_records.unionByName(
            _split_large_files(
                files.dropna(subset="path").select("file_id"), large_file_lines
            )
        )
    records = checkpoint_to_parquet(_parse_sales_records(raw_records))
    record_counts = records.groupBy("file_id").agg(
        count("record_no").alias("records"),
        (count("record_no") - count_if(col("revenue") > 0)).alias("dropped"),
    )
    first_errors = (
        records.filter(col("reason").isNotNull())
        .groupBy("file_id")
        .agg(F.min(struct("record_no", "reason")).alias("first"))
    )
    return SalesLoadResult(
        sales=lookup_join(
            filter_valid_sales(records), first_errors, "file_id", "left_anti"
        ).drop("reason"),
        files=record_counts.join(
            first_errors.select("file_id", "first.*"), "file_id", "left"
        ),
    )


def scan_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one CSV file of any size in parallel, resolving columns by name and failing on any malformed record."""
    headers, records = read_csv_records(spark, path)
    if missing := [
        header for header in HEADER_BY_COLUMN.values() if header not in headers
    ]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    record = col("record")
    tokenized = records.withColumn("values", explode(array(split_fields(record))))
    is_malformed = (record.contains('"') & has_broken_quoting(record)) | (
        size("values") > len(headers)
    )
    malformed_error = raise_error(
        concat(lit("malformed record: "), left(record, lit(200)))
    )
    validated = tokenized.filter(when(is_malformed, malformed_error).otherwise(True))
    raw_fields = validated.select(
        *(
            _null_if_marker(get("values", headers.index(header))).alias(name)
            for name, header in HEADER_BY_COLUMN.items()
        )
    )

    def parse_or_raise(name: str) -> Column:
        raw_value = col(name)
        parsed_value = COLUMN_PARSERS[name](col(name))
        error_message = concat(lit(f"unreadable {HEADER_BY_COLUMN[name]}: "), raw_value)
        return when(
            raw_value.isNotNull(), coalesce(parsed_value, raise_error(error_message))
        )

    return raw_fields.withColumns(
        {name: parse_or_raise(name) for name in COLUMN_PARSERS}
    )


def with_header_names(sales: DataFrame) -> DataFrame:
    """Select the sales columns under their CSV header names, ready to be written as ``SALES_CSV``."""
    return sales.select(
        *(col(name).alias(header) for name, header in HEADER_BY_COLUMN.items())
    )


def with_table_names(exported: DataFrame) -> DataFrame:
    """Rename CSV headers to table column names. The inverse of :func:`with_header_names`."""
    return exported.select(
        *(col(header).alias(name) for name, header in HEADER_BY_COLUMN.items())
    )


def _null_if_marker(field: Column) -> Column:
    return when(~field.isin(NULL_MARKERS), field)


def _lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per record, with ``LAYOUT_COLUMNS``. A file without usable records keeps one row."""
    content = col("content")
    with_lines = files.select(
        "file_id",
        has_broken_quoting(content).alias("broken"),
        split_records(content).alias("lines"),
    )
    body = when(col("file_fault").isNull(), F.slice("lines", 2, size("lines")))
    with_layout = _add_layout_columns(with_lines, get("lines", 0)).withColumn(
        "body", body
    )
    return with_layout.select(
        "file_id", *LAYOUT_COLUMNS, posexplode_outer("body").alias("index", "line")
    )


def _split_large_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the same rows as :func:`_lines` from the IDs and lines of large files, joining on each file's layout."""
    records, broken_files = assemble_numbered_records(lines)
    records = saved(
        records.select("file_id", col("record_no") - 2, "record").toDF(
            "file_id", "index", "line"
        )
    )
    headers = records.filter(col("index") < 0)
    body = records.filter(col("index") >= 0)
    with_header = files.join(headers, "file_id", "left").join(
        broken_files.withColumn("broken", lit(True)), "file_id", "left"
    )
    layouts = saved(
        _add_layout_columns(with_header, col("line")).select("file_id", *LAYOUT_COLUMNS)
    )
    return stacked(
        lookup_join(
            body, layouts.filter(col("file_fault").isNull()), "file_id", "inner"
        ),
        layouts,
    )


def _add_layout_columns(files: DataFrame, header_record: Column) -> DataFrame:
    """Add ``LAYOUT_COLUMNS`` to ``files``, which must have a ``broken`` column that flags malformed quoting."""
    header = col("header")
    positions = array(
        *(
            array_position(header, name).cast("int") - 1
            for name in HEADER_BY_COLUMN.values()
        )
    )
    with_header = files.withColumn("header", split_fields(header_record)).withColumn(
        "places", positions
    )
    file_error = when(col("broken"), "broken_quoting").when(
        header.isNull() | array_contains("places", -1), "missing_column"
    )
    return with_header.withColumns({"width": size(header), "file_fault": file_error})


def _parse_sales_records(raw_records: DataFrame) -> DataFrame:
    """Parse raw records into typed sales, setting ``reason`` if the record or its file is invalid."""
    raw_fields = raw_records.withColumn(
        "fields", split_fields(col("line"))
    ).withColumns(
        {
            name: _null_if_marker(get("fields", col("places")[index]))
            for index, name in enumerate(HEADER_BY_COLUMN)
        }
    )
    parsed = raw_fields.withColumns(
        {f"typed_{name}": parser(col(name)) for name, parser in COLUMN_PARSERS.items()}
    )
    parse_errors = [
        when(
            col(name).isNotNull() & col(f"typed_{name}").isNull(), f"unreadable_{name}"
        )
        for name in COLUMN_PARSERS
    ]
    extra_field_error = when(size("fields") > col("width"), "surplus_field")
    return parsed.select(
        "file_id",
        (col("index") + 1).cast("bigint").alias("record_no"),
        *(
            col(f"typed_{name}" if name in COLUMN_PARSERS else name).alias(name)
            for name in HEADER_BY_COLUMN
        ),
        coalesce("file_fault", extra_field_error, *parse_errors).alias("reason"),
    )
