"""Jobs that load, export and generate sales CSV files."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sales import rankings, summaries, trends
from tillhouse.operators.sales.generate import generate_sales, build_price_catalog
from tillhouse.operators.sales.totals import (
    DimensionTotals,
    compute_subtotals,
    filter_valid_sales,
)
from tillhouse.session import checkpoint_to_parquet, saved
from tillhouse.sources.delivered import IncrementalFileLoad, load_delivered_files
from tillhouse.sources.output import TableChange, FileFormat, Output, replace
from tillhouse.sources.sales_csv import (
    SALES_CSV,
    load_sales_files,
    scan_sales_csv,
    with_header_names,
    with_table_names,
)
from tillhouse.sources.tables import read_table


def sales_analysis_report(
    spark: SparkSession, data_dir: str, out: str | None = None, path: str | None = None
) -> DataFrame:
    """Run the end-to-end sales analysis, from input CSV files to the business report.

    Publishes the text ``report``, its supporting tables and the ``quarantine`` of rejected files,
    overwriting the previous run's output. Returns the report's lines.
    """
    load_result = load_sales_files(
        load_delivered_files(spark, data_dir, "sales_csv", path)
    )
    kpis = summaries.sales_kpis(load_result.sales)
    return _publish_report(
        Output(spark, out),
        DimensionTotals(load_result.sales),
        kpis,
        quarantine=replace(load_result.rejected),
    )


def sales_csv_report(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Run the end-to-end sales analysis on a single CSV file of any size, read in parallel.

    A missing file or column, malformed quoting, or an unparseable date or number fails the entire load and
    leaves the previous report unchanged.
    """
    output = Output(spark, out)
    # Aggregate before filtering so every field of every record is parsed and a malformed refund also fails the load.
    sales = filter_valid_sales(saved(compute_subtotals(scan_sales_csv(spark, source))))
    return _publish_report(
        output,
        DimensionTotals(sales, is_totalled=True),
        summaries.sales_kpis(sales, is_totalled=True),
    )


def sales_csv_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, path: str | None = None
) -> DataFrame:
    """Incrementally load sales files into the typed ``sales`` table, accepting or rejecting each file as a whole.

    ``loaded`` holds each file's record count and the number dropped by the revenue filter. ``quarantine`` lists
    rejected files with a reason. Unchanged files are skipped, and a changed file replaces its previous rows.
    """
    output = Output(spark, out)
    incremental_load = IncrementalFileLoad(
        output, load_delivered_files(spark, data_dir, "sales_csv", path), "seen"
    )
    load_result = load_sales_files(incremental_load.files)
    tables = {
        "sales": load_result.sales,
        "loaded": load_result.accepted,
        "quarantine": load_result.rejected,
    }
    output.publish(
        **{name: incremental_load.merge(name, df) for name, df in tables.items()},
        **incremental_load.loaded(),
    )
    return output.read("sales")


def sales_file_audit(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Report each sales file's record count, number of records without revenue, and first validation error, if any."""
    return load_sales_files(
        load_delivered_files(spark, data_dir, "sales_csv", path)
    ).files


def sales_csv_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export all sale records as CSV with a header, and return the rows read back from the export."""
    output = Output(spark, out)
    output.publish(
        sales=replace(
            with_header_names(read_table(spark, data_dir, "sale_records")), SALES_CSV
        )
    )
    return with_table_names(output.read("sales"))


def sales_generate(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    count: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Generate deterministic synthetic sales of known products as CSV. ``count`` defaults to the input row count."""
    records = read_table(spark, data_dir, "sale_records")
    sales = generate_sales(
        build_price_catalog(records), records.count() if count is None else count, seed
    )
    Output(spark, out).publish(sales=replace(with_header_names(sales), SALES_CSV))
    return sales


def _publish_report(
    output: Output,
    totals: DimensionTotals,
    kpis: DataFrame,
    **extra_changes: TableChange,
) -> DataFrame:
    lines = checkpoint_to_parquet(summaries.build_report_lines(totals))
    output.publish(
        report=replace(
            summaries.render_report(lines, datetime.now(UTC)), FileFormat("text")
        ),
        products_by_revenue=replace(rankings.top_products_by_revenue(totals.products)),
        products_by_quantity=replace(
            rankings.top_products_by_quantity(totals.products)
        ),
        months=replace(trends.monthly_trends(totals.days)),
        years=replace(trends.yearly_growth(totals.days)),
        categories=replace(rankings.category_performance(totals.categories)),
        kpis=replace(kpis),
        **extra_changes,
    )
    return lines
