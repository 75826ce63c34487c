"""Tests for sales report edge cases and the sales jobs' file input and output."""

from __future__ import annotations

import csv
import random
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import column
from tests.support.datasets import make_stored_files
from tillhouse.operators.ordering.slices import MIN_ROWS_SETTING
from tillhouse.operators.sales import summaries, trends
from tillhouse.operators.sales.totals import DimensionTotals, filter_valid_sales
from tillhouse.plans.sales.files import (
    sales_analysis_report,
    sales_csv_export,
    sales_csv_ingest,
    sales_csv_report,
)
from tillhouse.sources.output import Output
from tillhouse.sources.sales_csv import scan_sales_csv

HEADER = (
    "Sale_ID,Date,Product,Category,Quantity,Unit_Price,Revenue,Customer_ID,Region\n"
)
KETTLE_CSV_ROW = 'S1,2024-01-31,"Kettle, 2""",Kitchen,2,617.25,1234.495,C1,North\n'


def make_monthly_sales(table, *revenues):
    sales = [
        {
            "sale_date": date(2023 + index // 12, index % 12 + 1, 1),
            "revenue": Decimal(revenue),
        }
        for index, revenue in enumerate(revenues)
        if revenue
    ]
    return table("sale_records", sales)


def read_output_text(output, table_name):
    return [
        file.read_bytes().decode()
        for path in output.paths(table_name)
        for file in Path(path).glob("part-*")
    ]


def test_filter_valid_sales_keeps_only_positive_revenue_for_double_input(spark):
    sales_df = spark.createDataFrame(
        [(0.01,), (0.0,), (-1.0,), (None,), (float("nan"),)], "revenue double"
    )
    assert filter_valid_sales(sales_df).collect() == [(Decimal("0.01"),)]


def test_monthly_trends_skip_empty_months_and_break_ties_by_earliest_month(table):
    monthly_df = trends.monthly_trends(
        make_monthly_sales(table, 100, None, 150, 150, 100)
    )
    assert column(monthly_df, "revenue_growth", "year_month")[:2] == [None, 50]
    assert column(monthly_df, "is_best", "year_month") == [False, True, False, False]
    assert column(monthly_df, "is_worst", "year_month") == [True, False, False, False]


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        ((), ("stable", 0)),
        ((10, 20, 30), ("decreasing", 0)),
        ((10, 20, 30, 40), ("increasing", 50)),
        ((999, 40, 40, 40, 30, 30, 30), ("decreasing", 25)),
    ],
)
def test_revenue_trend_compares_last_three_months_with_baseline(
    table, revenues, expected
):
    assert trends.revenue_trend(make_monthly_sales(table, *revenues)).select(
        "trend", "trend_pct"
    ).collect() == [expected]


def test_insights_round_half_away_from_zero_and_omit_metrics_without_data(table):
    insights_df = summaries.build_insights(
        DimensionTotals(make_monthly_sales(table, 2000, *[None] * 11, "1931.00"))
    )
    assert sorted(row[:2] for row in insights_df.collect()) == [
        ("Average Monthly Revenue", "$1,965.50"),
        ("Year-over-Year Growth", "-3.5%"),
    ]


def test_analysis_report_renders_text_from_csv_and_overwrites_previous_report(
    spark, empty, tmp_path, out
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        HEADER + KETTLE_CSV_ROW + "S2,2023-12-01,NA,,1,1,0.01,,\n", encoding="utf-8-sig"
    )
    (input_dir / "short.csv").write_text("Sale_ID,Date\n")
    sales_analysis_report(spark, empty.path, out)

    sales_analysis_report(spark, str(tmp_path), out, path="inbox")

    output = Output(spark, out)
    banner = "=" * 80
    separator = "-" * 80
    (text,) = read_output_text(output, "report")
    assert re.sub(
        r"on: \d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "on: NOW", text
    ).splitlines() == [
        *[
            banner,
            "SALES DATA ANALYSIS - BUSINESS INSIGHTS REPORT",
            "Generated on: NOW",
            banner,
        ],
        *[
            "",
            "EXECUTIVE SUMMARY",
            separator,
            "Total Revenue: $1,234.51",
            "Total Transactions: 2",
        ],
        *["Average Transaction Value: $617.26", "Date Range: 2023-12-01 to 2024-01-31"],
        *["", "TOP PRODUCTS BY REVENUE", separator, '1. Kettle, 2": $1,234.50'],
        *[
            "",
            "MONTHLY REVENUE SUMMARY",
            separator,
            "2023-12: $0.01",
            "2024-01: $1,234.50",
        ],
        *["", banner, "END OF REPORT", banner],
    ]
    assert column(output.read("quarantine"), "reason", "file_id") == ["missing_column"]
    row_counts = {
        name: output.read(name).count()
        for name in ("products_by_revenue", "months", "years", "categories", "kpis")
    }
    assert list(row_counts.values()) == [1, 2, 2, 1, 1]


def test_ingest_counts_dropped_rows_and_quarantines_whole_files(spark, folder, out):
    # The second and third files are intentionally malformed.
    refund = KETTLE_CSV_ROW.replace("1234.495", "-5")
    bad_date = KETTLE_CSV_ROW.replace("01-31", "02-30")
    files = make_stored_files(
        "sales_csv",
        HEADER + refund + KETTLE_CSV_ROW,
        HEADER + KETTLE_CSV_ROW + bad_date,
        HEADER + KETTLE_CSV_ROW + '"',
    )

    sales_df = sales_csv_ingest(spark, folder(stored_files=files), out)

    assert sales_df.select("file_id", "record_no").collect() == [(1, 2)]
    assert Output(spark, out).read("loaded").collect() == [(1, 2, 1)]
    quarantine_df = Output(spark, out).read("quarantine")
    assert sorted(quarantine_df.collect()) == [
        (2, "unreadable_sale_date", 2),
        (3, "broken_quoting", None),
    ]


def test_export_writes_standard_csv(spark, folder, out):
    sale_ids = [
        "a\rb",
        "a\r\nb",
        "\n",
        " x ",
        "#a",
        "\ufeffa",
        "a\0b",
        '"',
        '\\"',
        "NA",
        "a,",
        "x" * 100_000,
    ]
    records = [
        {"sale_id": text, "sale_date": date(2024, 1, 2), "revenue": Decimal("1E+3")}
        for text in sale_ids
    ]

    exported_df = sales_csv_export(spark, folder(sale_records=[*records, {}]), out)

    assert [row.sale_id for row in exported_df.collect()] == [*sale_ids, None]
    (text,) = read_output_text(Output(spark, out), "sales")
    assert text.startswith(HEADER)
    csv_rows = list(csv.reader(re.findall(r"[^\n]*\n", text), strict=True))
    assert csv_rows[1:] == [
        *(
            [sale_id, "2024-01-02", "", "", "", "", "1000.00", "", ""]
            for sale_id in sale_ids
        ),
        [""] * 9,
    ]


def test_csv_scan_parses_null_markers_and_raises_on_invalid_value(spark, tmp_path):
    (tmp_path / "good.csv").write_text(HEADER + KETTLE_CSV_ROW.replace("617.25", "NaN"))
    (tmp_path / "bad.csv").write_text(
        HEADER + KETTLE_CSV_ROW.replace("2024-01-31", "31/01/2024")
    )

    assert scan_sales_csv(spark, str(tmp_path / "good.csv")).collect() == [
        (
            "S1",
            date(2024, 1, 31),
            'Kettle, 2"',
            "Kitchen",
            2,
            None,
            Decimal("1234.50"),
            "C1",
            "North",
        )
    ]
    with pytest.raises(PySparkException, match="unreadable Date: 31/01/2024"):
        scan_sales_csv(spark, str(tmp_path / "bad.csv")).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_with_multiline_fields_is_read_in_multiple_partitions(
    crowded_spark, tmp_path, line_end
):
    session = crowded_spark.newSession()
    rng = random.Random(0)
    path = tmp_path / "sales.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set(MIN_ROWS_SETTING, "50")
    names = [
        "".join(
            rng.choices(['"', "\n", "\r\n", ",", "é ", "a"], k=rng.choice([1, 3, 9]))
        )
        for _ in range(400)
    ]
    names.append("long\n" * 1_500)
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        file.write(HEADER.strip() + line_end)
        for sale_id, name in enumerate(names):
            escaped_name = name.replace('"', '""')
            file.write(
                f'{sale_id:03},,"{escaped_name}",2" nails,,,1,,{line_end * rng.choice([1, 2])}'
            )

    sales_df = scan_sales_csv(session, str(path))

    assert session.read.text(str(path)).rdd.getNumPartitions() > 8
    assert column(sales_df, "product", "sale_id") == names


def test_csv_report_reflects_file_updates_and_is_preserved_on_failed_load(
    spark, tmp_path, out
):
    path = tmp_path / "sales.csv"

    def run_report(csv_text):
        path.write_text(csv_text)
        return (
            sales_csv_report(spark, str(path), out)
            .filter("section = 'summary' AND position = 1")
            .first()
            .line
        )

    assert run_report(HEADER + KETTLE_CSV_ROW) == "Total Revenue: $1,234.50"
    assert run_report(HEADER + KETTLE_CSV_ROW * 2) == "Total Revenue: $2,469.00"
    # These files are intentionally malformed.
    for malformed_csv in (
        HEADER + KETTLE_CSV_ROW + 'S2,,"open',
        HEADER + KETTLE_CSV_ROW.strip() + ",more",
        "Sale_ID,Date\n",
        "",
    ):
        with pytest.raises(
            (PySparkException, ValueError), match="malformed record|has no"
        ):
            run_report(malformed_csv)
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        sales_csv_report(spark, str(tmp_path / "missing.csv"), out)
    assert "$2,469.00" in read_output_text(Output(spark, out), "report")[0]


def test_reingesting_appended_sales_file_replaces_its_previous_rows(
    spark, tmp_path, out
):
    for num_rows in (1, 3):
        (tmp_path / "sales.csv").write_text(HEADER + KETTLE_CSV_ROW * num_rows)
        sales_df = sales_csv_ingest(spark, str(tmp_path), out, path="sales.csv")
    assert column(sales_df, "record_no", "record_no") == [1, 2, 3]
    assert column(Output(spark, out).read("loaded"), "records", "file_id") == [3]
