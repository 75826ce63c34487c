"""Edge cases and output tables of the expense, contact, weather and lending jobs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import column
from tests.support.datasets import make_stored_files, make_event_log
from tillhouse.operators.keyed import keyed_upsert
from tillhouse.plans.office.expenses import expense_ledger_scan, expense_tracker_report
from tillhouse.plans.office.lending import library_loan_replay
from tillhouse.plans.office.records import weather_response_ingest
from tillhouse.sources.expense_csv import FIELDS, append_to_ledger, scan_ledger
from tillhouse.sources.output import Output


def test_expense_tracker_keeps_unparseable_amounts_and_quarantines_invalid_records(
    spark, folder, out
):
    # The ledger files are intentionally malformed.
    files = make_stored_files(
        "expense_csv",
        "2025-01-06,2500,food,\r\n2025-01-07,5\r\n",
        '2025-01-08,1,"never closed',
    )
    entries = make_event_log(
        {"kind": "add_expense", "amount": "free"},
        {"kind": "add_expense", "amount": "-0.5"},
    )

    totals_df = expense_tracker_report(
        spark, folder(stored_files=files, console_entries=entries), out
    )

    assert totals_df.collect() == [("2025-01", 3, 2499.5, 1)]
    quarantine_df = (
        Output(spark, out)
        .read("quarantine")
        .select("reason", "file_id", "record_no", "seq")
    )
    assert sorted(quarantine_df.collect()) == [
        ("broken_quoting", 2, None, None),
        ("unreadable_amount", None, None, 1),
        ("wrong_field_count", 1, 2, None),
    ]


def test_appended_ledger_records_are_ingested_once(spark, folder, out):
    data_dir = folder()

    def run_report(*amounts):
        Path(data_dir, "ledger.csv").write_text(
            "".join(f"2025-01-06,{amount},food,\n" for amount in amounts)
        )
        return expense_tracker_report(spark, data_dir, out, path="ledger.csv").collect()

    assert run_report(10) == [("2025-01", 1, 10, 0)]
    assert run_report(10, 90) == run_report(10, 90) == [("2025-01", 2, 100, 0)]
    assert run_report(20, 90) == [("2025-01", 2, 110, 0)]


def test_json_encoded_strings_are_not_parsed_as_nested_fields(spark, folder):
    fields = {
        "sys": {"country": "XA"},
        "main": {"temp": 7, "humidity": 80},
        "weather": [{"description": "fog"}],
    }
    overrides = [{name: json.dumps(value)} for name, value in fields.items()] + [
        {"weather": ['{"description": "fog"}']}
    ]
    responses = (
        json.dumps({"cod": 200, "name": "{Town}", **fields, **override})
        for override in [{}, *overrides]
    )

    readings_df = weather_response_ingest(
        spark, folder(stored_files=make_stored_files("weather", *responses))
    )

    assert column(readings_df, "outcome", "file_id") == ["ok"] + ["incomplete"] * 4


def test_missing_ledger_is_empty_but_missing_data_dir_raises(spark, tmp_path):
    assert scan_ledger(spark, str(tmp_path / "ledger")).collect() == []
    assert expense_ledger_scan(spark, str(tmp_path)).collect() == []
    assert expense_ledger_scan(spark, str(tmp_path), path="ledger.csv").collect() == []
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        expense_ledger_scan(spark, str(tmp_path / "mistyped"))


def test_ledger_text_round_trips_across_appends(spark, out):
    records = [("\ufeff2025-01-01", " 5 ", "NA", 'a,"b"\r\nc\\'), ("", "", "#", "\n")]
    for record in records:
        append_to_ledger(spark.createDataFrame([record], FIELDS), out)
    assert sorted(scan_ledger(spark, out).collect()) == sorted(records)


def test_upsert_overwrites_all_values_and_preserves_insertion_order(spark):
    writes = [
        (1, "a", 10, "B"),
        (2, "b", 11, "C"),
        (3, "a", None, "A"),
        (4, None, 12, "F"),
    ]
    students_df = keyed_upsert(
        spark.createDataFrame(
            writes, "seq bigint, name string, age bigint, grade string"
        ),
        "name",
    )
    assert [row[:3] for row in students_df.orderBy("first_seq").collect()] == [
        ("a", None, "A"),
        ("b", 11, "C"),
    ]


def test_only_complete_weather_responses_become_readings(spark, folder, out):
    response = """{"cod": 200, "name": "Testville", "sys": {"country": "XA"}, "main": {"temp": 7, "humidity": 80},
        "weather": [{"description": "sleet/snow MIX"}, null]}"""
    files = make_stored_files(
        "weather",
        "<html>",
        response,
        response.replace("200", '"200"'),
        response.replace("80", "80.0"),
    )

    weather_response_ingest(spark, folder(stored_files=files), out)

    assert Output(spark, out).read("readings").collect() == [
        (2, "Testville", "XA", 7.0, 80, "Sleet/Snow Mix")
    ]
    assert column(Output(spark, out).read("quarantine"), "reason", "file_id") == [
        "malformed",
        "not_found",
        "incomplete",
    ]


def test_only_the_holder_can_return_a_book(spark, folder, out):
    requests = [
        ("borrow", "m1"),
        ("borrow", "m2"),
        ("return", "m2"),
        ("return", "m1"),
        ("borrow", "m2"),
    ]
    entries = make_event_log(
        *[{"kind": "add_book", "isbn": "1"}] * 2,
        *({"kind": "add_member", "member_id": member} for member in ("m1", "m2")),
        *(
            {"kind": kind, "isbn": "1", "member_id": member}
            for kind, member in requests
        ),
    )

    decisions_df = library_loan_replay(spark, folder(console_entries=entries), out)

    assert column(decisions_df, "outcome") == [
        "borrowed",
        "unavailable",
        "not_holder",
        "returned",
        "borrowed",
    ]
    assert Output(spark, out).read("loans").collect() == [("1", "m2", 9)]
    assert column(Output(spark, out).read("books"), "seq") == [1, 2]
