"""Tests for reading snapshots, ledgers and sales files in multiple splits. Accounts and hashes are synthetic."""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

import pytest

from tests.serial import files as serial
from tests.support.compare import assert_same_rows, column, rows_of
from tests.support.metrics import measured
from tests.support.parallel import run_ahead
from tillhouse.operators.ordering.slices import MIN_ROWS_SETTING
from tillhouse.plans.office.expenses import (
    expense_file_report,
    expense_ledger_scan,
    expense_tracker_report,
)
from tillhouse.plans.sales.files import (
    sales_analysis_report,
    sales_csv_ingest,
    sales_csv_report,
)
from tillhouse.plans.shop.snapshots import shop_snapshot_load
from tillhouse.sources.delivered import MAX_INLINE_BYTES_SETTING, read_files
from tillhouse.sources.expense_csv import (
    FIELDS,
    append_to_ledger_file,
    read_ledger_file,
)
from tillhouse.sources.large_json import read_json_records
from tillhouse.sources.output import Output
from tillhouse.sources.sales_csv import HEADER_BY_COLUMN, load_sales_files
from tillhouse.sources.single_file import SingleFile
from tillhouse.sources.snapshot_import import RECORD_KEY, read_snapshots

SECTIONS = ["a", "", "}"]


def make_edge_case_document(**json_options):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices('{}[]"\\,: é\n', k=rng.randint(0, 6)))

    def random_value(depth):
        members = [
            random_value(depth - 1) for _ in range(rng.randint(0, 3) if depth else 0)
        ]
        return rng.choice(
            [
                random_text(),
                1.5,
                None,
                members,
                {random_text(): member for member in members},
            ]
        )

    sections = {
        name: {random_text(): random_value(2) for _ in range(60)}
        for name in ("skipped", *SECTIONS)
    }
    return json.dumps(
        {"version": 3, "list": [{"a": {}}, {}], **sections, "last": "}"}, **json_options
    )


WELL_FORMED = {
    "one line": make_edge_case_document(separators=(",", ":")),
    "indented": "﻿"
    + make_edge_case_document(indent=2, ensure_ascii=False).replace("\n", "\r\n")
    + "\n",
    "no sections": " {}",
    "repeated names": '{"a":{"old":{}},"":{"k":{"v":1},"k":{"v":2}},"}":{"x":{}},"a":{"new":{}},"}":"{\\"y\\":{}}"}',
}
MALFORMED = {
    "cut before the last brace": '{"a":{"k":{}}\n',
    "cut at a brace": '{"a":{"k":{}}',
    "cut in a string": '{"a":{"k":{"v":"}}}',
    "one brace too many": '{"a":{}}}',
    "two documents": '{"a":{}} {}',
    "trailing text": '{"a":{}} x',
    "missing comma": '{"a":{"k":{} "l":{}}}',
    "trailing comma": '{"a":{"k":{},}}',
    "bad value in another section": '{"b":{"k":{"v":nope}},"a":{}}',
    "crossed brackets": '{"a":{"k":{"v":[}]}}',
    "no object": "[{}]",
    "empty": "",
}


@pytest.fixture(scope="module")
def splitting_spark(spark):
    """Return a session with 700-byte file splits, small line slices and size limits that prevent whole-file reads."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(MIN_ROWS_SETTING, "40")
    session.conf.set(MAX_INLINE_BYTES_SETTING, "10")
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    return session


@pytest.fixture(scope="module")
def read(request, splitting_spark, tmp_path_factory):
    documents_dir = tmp_path_factory.mktemp("documents")

    def read_document(name):
        (documents_dir / name).write_bytes((WELL_FORMED | MALFORMED)[name].encode())
        return read_json_records(
            SingleFile(splitting_spark, str(documents_dir / name)), SECTIONS
        ).collect()

    with run_ahead(request, read_document) as get_result:
        yield get_result


@pytest.mark.parametrize("name", WELL_FORMED)
def test_json_split_read_matches_whole_file_parse(read, name):
    document = json.loads(WELL_FORMED[name].lstrip("﻿"))
    expected = {
        (section, key): None if isinstance(record, str) else record
        for section in SECTIONS
        if isinstance(document.get(section), dict)
        for key, record in document[section].items()
    }
    rows = read(name=name)
    assert {
        (section, key): json.loads(record or "null") for section, key, record in rows
    } == expected
    assert len(rows) == len(expected)


@pytest.mark.parametrize("name", MALFORMED)
def test_malformed_json_document_is_rejected(read, name):
    with pytest.raises(ValueError, match="malformed|empty"):
        read(name=name)


def test_snapshot_load_drops_password_hashes_and_preserves_tables_on_truncated_input(
    spark, tmp_path, out
):
    timestamps = dict.fromkeys(
        ["created_at", "updated_at"], "2024-03-01T09:05:00+00:00"
    )
    product = {
        "id": "p",
        "name": "Tea",
        "price": "2.50",
        "stock": 1,
        "category_id": "c",
        "metadata": {"}": "{"},
    }
    items = [{"product_id": "p", "quantity": quantity} for quantity in (3, 1)]
    snapshot = {
        "orders": {
            "o": {
                "id": "o",
                "user_id": "1",
                "items": items,
                "status": "paid",
                **timestamps,
            }
        },
        "users": {
            "ann": {
                "id": "1",
                "username": "ann",
                "full_name": "Ann",
                "_password_hash": "pretend",
            },
            "bob": 7,
        },
        "products": {"p": product | timestamps},
    }
    path = tmp_path / "shop.json"
    assert shop_snapshot_load(spark, str(path), out).count() == 0

    path.write_text(json.dumps(snapshot, indent=2))
    restored_df = (
        shop_snapshot_load(spark, str(path), out)
        .filter("section = 'orders'")
        .select("items", "subtotal")
    )
    assert restored_df.collect() == [("p:3,p:1", Decimal("10.00"))]
    path.write_text(json.dumps(snapshot)[:-40])
    with pytest.raises(ValueError, match="cut off"):
        shop_snapshot_load(spark, str(path), out)

    tables = {
        name: Output(spark, out).read(name).collect()
        for name in Output(spark, out).tables
    }
    assert tables["products"][0].metadata == {"}": "{"} and tables["quarantine"] == [
        ("users", "bob", "invalid")
    ]
    assert len(tables["users"]) == 1 and "pretend" not in str(tables)


def test_records_and_strings_spanning_multiple_splits_are_read_intact(
    splitting_spark, tmp_path
):
    records = {
        "text": {"v": '}{"' * 900},
        "short": {},
        "list": {"v": [{"n": i} for i in range(300)]},
        "object": {str(i): {"}": "]"} for i in range(200)},
    }
    path = tmp_path / "long.json"
    path.write_text(json.dumps({"skipped": records, "a": records, "last": {"k": {}}}))

    rows = read_json_records(SingleFile(splitting_spark, str(path)), ["a"]).collect()

    assert {key: json.loads(record) for _, key, record in rows} == records and len(
        rows
    ) == len(records)


def test_snapshot_load_handles_null_empty_and_duplicate_records_in_few_scans(
    spark, tmp_path, out
):
    session, count = spark.newSession(), 2000
    session.conf.set(MIN_ROWS_SETTING, "500")
    timestamps = dict.fromkeys(
        ["created_at", "updated_at"], "2024-03-01T09:05:00+00:00"
    )
    product = {
        "id": "p",
        "name": "Tea",
        "price": "2.50",
        "stock": 1,
        "category_id": "c",
        **timestamps,
    }
    order = {
        "id": "o",
        "user_id": "1",
        "items": [{"product_id": "p", "quantity": 2}] * 4,
        "status": "paid",
        **timestamps,
    }
    orders = {str(i): order for i in range(count)} | {
        "null": None,
        "no items": order | {"items": []},
        "null item": order | {"items": [{"product_id": None, "quantity": 1}]},
        "priced": order
        | {"price": "1", "items": [{"product_id": "priced", "quantity": 1}]},
        "again": order | {"status": "lost"},
    }
    text = json.dumps(
        {"orders": orders, "products": {"p": product | {"items": 7}}}
    ).replace('"again"', '"0"')
    (tmp_path / "shop.json").write_text(text)

    with measured(session) as metrics:
        restored_df = shop_snapshot_load(session, str(tmp_path / "shop.json"), out)

    actual = {
        row.record_key: (row.outcome, row.subtotal) for row in restored_df.collect()
    }
    assert actual == {str(i): ("ok", 20) for i in range(count)} | {
        "0": ("bad_status", None),
        "null": ("invalid", None),
        "no items": ("ok", 0),
        "null item": ("invalid", None),
        "priced": ("missing_product", None),
        "p": ("ok", None),
    }
    assert metrics.rows_read < 4 * text.count("}") + 5 * count


def test_incremental_ledger_report_matches_full_read_after_arbitrary_appends(
    splitting_spark, tmp_path, out
):
    path = tmp_path / "ledger.csv"
    record = '2024-01-02, 1.005 ,"caf""é","two\r\nlines,\n\nor 3"\r\n\n2024-02,NA,,\n'
    assert expense_file_report(splitting_spark, str(path), out).count() == 0

    for chunk in (
        record * 40,
        "too,few\n" + record * 20,
        '2024-03,7,x,"open\n',
        'and closed"\n2024-03,1,y,z',
    ):
        with path.open("ab") as ledger:
            ledger.write(chunk.encode())
        report_df = expense_file_report(splitting_spark, str(path), out)
        if (
            expected := serial.parse_csv_records(path.read_bytes().decode())
        ) is not None:
            assert_same_rows(rows_of(report_df), serial.ledger_report(expected))
    reason_counts_df = (
        Output(splitting_spark, out).read("quarantine").groupBy("reason").count()
    )
    assert dict(reason_counts_df.collect()) == {
        "unreadable_amount": 60,
        "wrong_field_count": 1,
    }


def test_overwritten_ledger_is_reloaded_and_new_expenses_are_appended(
    spark, tmp_path, out
):
    path = tmp_path / "ledger.csv"
    path.write_text("2024-01,1,a,b\n")
    expense_file_report(spark, str(path), out)
    path.write_text('2024-01,5,a,b\n"broken"quote,1,a,b\n2024-01,2,a,no line end')
    new_expenses = [
        (9, "2025-01", "x", None, 'say "hi"\n'),
        (3, "2024-01", "4", "", "first"),
    ]
    append_to_ledger_file(
        spark.createDataFrame(new_expenses, ["seq", *FIELDS]), str(path)
    )

    for _ in range(2):
        report_df = expense_file_report(spark, str(path), out)
        assert column(report_df, "note", "record_no") == [
            "b",
            "no line end",
            "first",
            'say "hi"\n',
        ]
        assert column(report_df, "month_total", "record_no") == [11, 11, 11, 0]
    quarantine_df = Output(spark, out).read("quarantine")
    assert column(quarantine_df, "reason", "record_no") == [
        "broken_quoting",
        "unreadable_amount",
    ]


def test_ledger_read_resumes_from_bookmark_offset(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    line = "2024-01-01,1,a," + "n" * 84 + "\n"
    count = 10_000
    path.write_text(line * count + "2024-02-01,2,b,new\n")
    ledger = SingleFile(spark, str(path))
    bookmark = {
        "end": len(line) * count,
        "digest": ledger.fingerprint(len(line) * count),
        "records": count,
    }

    with measured(spark) as metrics:
        result = read_ledger_file(ledger, bookmark)

    assert result.records.drop("record").collect() == [
        (count + 1, ["2024-02-01", "2", "b", "new"])
    ]
    assert result.bookmark["end"] == ledger.size() and metrics.rows_read < 10


def test_snapshot_split_read_matches_whole_file_read(spark, splitting_spark, tmp_path):
    documents = (
        WELL_FORMED | MALFORMED | {"marked [1] {a,b} 100%": '\ufeff{"a":{"k":{"v":1}}}'}
    )
    for name, text in documents.items():
        (tmp_path / name).write_bytes(text.encode())

    (records, errors), (split_records, split_errors) = (
        map(
            rows_of,
            read_snapshots(
                read_files(session, str(tmp_path), "shop_state"), "a", "skipped"
            ),
        )
        for session in (spark, splitting_spark)
    )

    def parse_records(rows):
        return {
            tuple(map(row.get, RECORD_KEY)): json.loads(row["record"] or "null")
            for row in rows
        }

    assert (
        parse_records(split_records) == parse_records(records)
        and len(split_records) == len(records) > 100
    )
    assert_same_rows(split_errors, errors)
    assert len(errors) >= sum(map(bool, MALFORMED.values()))


def test_ledger_split_read_matches_whole_file_read_and_isolates_corrupt_files(
    spark, splitting_spark, folder, out
):
    record = '2024-01-02,1.50,"caf""é","two\r\nlines"\r\n\n2024-02,NA,,\ntoo,few\n'
    ledgers = {
        "tiny": "x,1,y,z",
        "sound [1]": "\ufeff" + record * 40,
        "never closed": record * 20 + '2024-03,7,x,"open\n',
        "text after a quote": '"a"b,1,c,d\n' + record * 20,
    }
    data_dir = folder()
    (inbox := Path(data_dir, "inbox")).mkdir()
    for name, text in ledgers.items():
        (inbox / name).write_bytes(text.encode())

    whole_file_df, split_df = (
        expense_ledger_scan(session, data_dir, path="inbox")
        for session in (spark, splitting_spark)
    )
    assert_same_rows(rows_of(split_df), rows_of(whole_file_df))

    for _ in range(2):
        monthly_df = expense_tracker_report(
            splitting_spark, data_dir, out, path="inbox"
        )
        assert monthly_df.filter("month = '2024-01'").first()["total"] == 60
    assert (
        Output(spark, out)
        .read("quarantine")
        .filter("reason = 'broken_quoting'")
        .count()
        == 2
    )


@pytest.mark.parametrize("copies", [0, 500])
def test_sales_csv_report_builds_all_tables_without_rescanning_parsed_records(
    spark, folder, tmp_path, copies
):
    records = [
        "S1,2024-01-02,Desk,Home,2,1.50,3.00,C1,North",
        "S1,2024-01-02,Desk,Home,1,9.00,-9.00,C1,North",
        "S2,0999-12-31,Lamp,Home,,,4.01,C2,",
        "S3,2030-01-01,Returned,Other,1,1.00,0,C3,South",
        "S4,2030-01-01,Unknown,Other,1,1.00,NA,C4,South",
        ",,,,,,5.00,,",
    ] * copies
    data_dir = folder()
    Path(data_dir, "sales.csv").write_text(
        "\n".join([",".join(HEADER_BY_COLUMN.values()), *records])
    )

    with measured(spark) as metrics:
        report_df = sales_csv_report(
            spark, f"{data_dir}/sales.csv", str(tmp_path / "totalled")
        )

    expected_report_df = sales_analysis_report(
        spark, data_dir, str(tmp_path / "whole"), path="sales.csv"
    )
    assert_same_rows(rows_of(report_df), rows_of(expected_report_df))
    for name in (
        "products_by_revenue",
        "products_by_quantity",
        "months",
        "years",
        "categories",
        "kpis",
    ):
        actual_df, expected_df = (
            Output(spark, str(tmp_path / root)).read(name)
            for root in ("totalled", "whole")
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(rows_of(actual_df), rows_of(expected_df))
    assert metrics.rows_read < 2 * len(records) + 100


@pytest.mark.parametrize("field", ["Date", "Quantity", "Unit_Price", "Revenue"])
def test_unparseable_field_fails_report_even_in_refund_row(spark, tmp_path, out, field):
    # The refund row is intentionally corrupted.
    refund = dict(
        zip(
            HEADER_BY_COLUMN.values(),
            "S1,2024-01-02,Desk,Home,1,9,-9,C1,North".split(","),
        )
    ) | {field: "soon"}
    (tmp_path / "sales.csv").write_text(
        f"{','.join(refund)}\n{','.join(refund.values())}\n"
    )

    with pytest.raises(Exception, match=f"unreadable {field}: soon"):
        sales_csv_report(spark, str(tmp_path / "sales.csv"), out)
    assert Output(spark, out).tables == []


def test_sales_split_read_matches_whole_file_read_and_isolates_corrupt_files(
    spark, splitting_spark, folder, out
):
    header = ",".join(HEADER_BY_COLUMN.values()) + "\r\n"
    sale = 'S1,2024-01-02,"Desk ""XL"",\r\noak",Home,2,1.50,3.00,C1,North\n'
    reversed_columns_csv = (
        ",".join(reversed(HEADER_BY_COLUMN.values()))
        + ",Note\n"
        + "South,NA,4,4,1,Home,Lamp,2024-02-03,S2\n" * 20
    )
    # All but the first three files are intentionally corrupted.
    files = {
        "sound [1]": "\ufeff\n"
        + header
        + (sale + "\nS3,2024-01-05,Refund,Home,1,2,-2\n") * 30,
        "backwards": reversed_columns_csv,
        "only a header": header + "\n" * 300,
        "tiny": "x",
        "only empty lines": "\r\n" * 300,
        "no region": header.replace("Region", "Area") + sale * 10,
        "never closed": header + sale * 10 + 'S4,2024-01-02,"open\n',
        "bad date": header + sale * 25 + "S5,soon\n" + sale + "S6,later\n",
        "surplus": header + sale * 7 + sale.replace("North", "North,more"),
    }
    data_dir = folder()
    (inbox := Path(data_dir, "inbox")).mkdir()
    for name, text in files.items():
        (inbox / name).write_bytes(text.encode())
    assert (
        read_files(splitting_spark, str(inbox), "sales_csv")
        .filter("content IS NULL")
        .count()
        == len(files) - 1
    )

    expected = load_sales_files(read_files(spark, str(inbox), "sales_csv"))
    for _ in range(2):
        sales = rows_of(sales_csv_ingest(splitting_spark, data_dir, out, path="inbox"))
        assert_same_rows(sales, rows_of(expected.sales))
    loaded, quarantine = (
        rows_of(Output(spark, out).read(name)) for name in ("loaded", "quarantine")
    )
    assert_same_rows(quarantine, rows_of(expected.rejected))
    assert sorted((row["records"], row["dropped"]) for row in loaded) == [
        (0, 0),
        (20, 0),
        (60, 30),
    ]
    assert len(sales) == 50 and sorted(row["record_no"] or 0 for row in quarantine) == [
        0,
        0,
        0,
        0,
        8,
        26,
    ]
