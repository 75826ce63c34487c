from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, transform, when

from tillhouse.functions import csv_text, json_text, numbers, text, times


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(function, inputs):
        df = spark.createDataFrame(
            pa.table({"text": pa.array(list(inputs), pa.string())})
        )
        return dict(df.select("text", function(F.col("text"))).collect())

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_outputs(function, expected):
        assert apply(function, expected) == expected

    return assert_outputs


def test_stripping_removes_only_unicode_whitespace(check):
    check(
        text.stripped,
        {"\t a b\xa0\u2003\n": "a b", "\u200ba": "\u200ba", "\u3000": "", None: None},
    )


def test_title_case_capitalizes_each_run_of_letters(check):
    check(
        text.title_case,
        {
            "sleet/snow MIX": "Sleet/Snow Mix",
            "o'erhead 2nd éclat": "O'Erhead 2Nd Éclat",
            "ΟΣ": "Ος",
            "": "",
        },
    )


def test_excerpt_counts_code_points_and_adds_ellipsis_only_when_truncated(check):
    check(
        lambda col: text.excerpt(col, 3), {"🌿🌿🌿": "🌿🌿🌿", "🌿🌿🌿🌿": "🌿🌿🌿..."}
    )


def test_integer_parsing(check):
    valid = {" +7\xa0": 7, "-0": 0, "0" * 30 + "5": 5, "-999999999": -999_999_999}
    invalid = [
        "2.0",
        "1e2",
        "1_000",
        "1000000000",
        "-9223372036854775808",
        "9" * 30,
        "٣",
        "",
        "1\n1",
        None,
    ]
    check(numbers.read_integer, valid | dict.fromkeys(invalid))


def test_money_rounds_half_away_from_zero(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "5.": "5",
        ".5": "0.5",
        "1E2": "100",
        "1e-999999999": "0",
    }
    valid |= {"0.00499999999999999999999": "0", "999999999.99999999999": "1000000000"}
    invalid = [
        "1,299.00",
        "$5",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        ".",
        "1e9",
        "1e999999999",
        " ",
        None,
    ]
    check(
        numbers.read_money,
        {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(invalid),
    )


def test_ratios_are_rounded_only_once(check):
    def compute_ratio(numerator):
        return numbers.rounded_ratio(
            numerator.cast(numbers.MONEY_TOTAL_TYPE), lit(100_000_000), 2
        )

    check(
        compute_ratio,
        {"499999.99": 0, "500000": Decimal("0.01"), "-500000": Decimal("-0.01")},
    )


def test_schedule_parsing(check):
    valid = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "2025",
        "2025-02-29",
        "0000-01-01",
        "2025-03-09T24:00",
        "2025-03-09 10",
        "2025-03-09T10:00Z",
        "2025-03-09\n",
    ]
    check(times.read_schedule, valid | dict.fromkeys(invalid))


def test_iso_timestamps_round_trip_as_utc(check):
    check(
        lambda col: times.format_iso_timestamp(
            times.from_micros(times.to_micros(times.parse_iso_timestamp(col)))
        ),
        {
            "2024-03-10T02:30:00": "2024-03-10T02:30:00+00:00",
            "2024-03-10T02:30:00.25+05:30": "2024-03-09T21:00:00.250000+00:00",
            "1969-12-31 23:00:00,1234567-00:30": "1969-12-31T23:30:00.123456+00:00",
            "9999-12-31T23:59:59.999999Z": "9999-12-31T23:59:59.999999+00:00",
            "20240310T0230Z": "2024-03-10T02:30:00+00:00",
            "2024-03-10": "2024-03-10T00:00:00+00:00",
            **dict.fromkeys(
                ["2024-02-30T00:00", "2024-03-10T02:30 EST", "yesterday", ""]
            ),
        },
    )


def test_timezone_aware_datetime_is_converted_to_utc(check):
    noon = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    check(lambda _: times.timestamp_literal(noon), {"": datetime(2025, 1, 1, 10)})


def test_12_hour_time_formatting(check):
    expected = {
        "2025-03-09 00:05": "12:05 AM",
        "2025-03-09 02:30": "02:30 AM",
        "2025-03-09 12:00": "12:00 PM",
    }
    check(lambda col: times.format_time_12h(col.cast(times.TIMESTAMP_TYPE)), expected)


def test_only_a_single_complete_json_object_is_accepted(check):
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        "{},{}",
        '{"a": [1,',
        "[{}]",
        "{'a': 1}",
        '{"a": 1,}',
        "null",
        "",
    ]
    check(
        json_text.whole_object,
        {' {"a": [1]}\n': ' {"a": [1]}\n', "{}": "{}"} | dict.fromkeys(invalid),
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", " ", "\\"])).map(
            "".join
        ),
        min_size=60,
    )
)
def test_csv_splitting_matches_standard_library(apply, contents):
    def parse_csv(col):
        fields = transform(csv_text.split_records(col), csv_text.split_fields)
        return when(~csv_text.has_broken_quoting(col), fields)

    for content, records in apply(parse_csv, contents).items():
        try:
            expected = [
                record
                for record in csv.reader(io.StringIO(content, newline=""), strict=True)
                if record
            ]
        except csv.Error:
            expected = None
        assert records == expected


def test_csv_splitting_handles_long_fields_and_files(apply):
    content = '"' + 'x""\n' * 50_000 + '"\n' + "a,b\n" * 50_000

    def count_records(col):
        return when(
            ~csv_text.has_broken_quoting(col), size(csv_text.split_records(col))
        )

    assert list(apply(count_records, [content]).values()) == [50_001]
