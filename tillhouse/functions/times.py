"""Date and timestamp parsing and formatting. Timestamps are ``timestamp_ntz`` values in UTC."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    get,
    lit,
    lpad,
    make_dt_interval,
    minute,
    quarter,
    regexp_replace,
    replace,
    rpad,
    when,
)

from tillhouse.functions.numbers import or_zero

TIMESTAMP_TYPE = "timestamp_ntz"

MONTHS = "January February March April May June July August September October November December".split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Spark's casts also accept '2025' or '2025-1-1 junk', so input is validated against these patterns first.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
SCHEDULE_PATTERN = rf"\A{DATE_PATTERN}(?:[T ][0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}})?)?\z"
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<part>\d+))?)?)?"
    r"(?:Z|(?<sign>[+-])(?<hours>[01]\d|2[0-3])(?::?(?<minutes>[0-5]\d))?)?)?\z"
)


def timestamp_literal(value: datetime) -> Column:
    """Convert a Python datetime to a UTC timestamp literal. Naive values are treated as UTC."""
    return lit(
        (value - (value.utcoffset() or timedelta())).replace(tzinfo=None).isoformat()
    ).cast(TIMESTAMP_TYPE)


def read_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` string as a date, returning null if invalid."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def read_schedule(text: Column) -> Column:
    """Parse a date with an optional ``HH:MM`` or ``HH:MM:SS`` as a timestamp, returning null if invalid."""
    return when(text.rlike(SCHEDULE_PATTERN), text.try_cast(TIMESTAMP_TYPE))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp, returning null if invalid. A missing offset defaults to UTC."""
    normalized = regexp_replace(
        text,
        ISO_TIMESTAMP_PATTERN,
        "${year}-${month}-${day} ${hour}:${minute}:${second}.${part}0",
    )
    local_ts = regexp_replace(normalized, r"(?<=[ :])(?=[:.])", "00").try_cast(
        TIMESTAMP_TYPE
    )
    hours, minutes = (
        or_zero(
            regexp_replace(
                text, ISO_TIMESTAMP_PATTERN, f"${{sign}}0${{{unit}}}"
            ).try_cast("int")
        )
        for unit in ("hours", "minutes")
    )
    return when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        local_ts - make_dt_interval(lit(0), hours, minutes),
    )


def format_iso_timestamp(ts: Column) -> Column:
    """Format a timestamp like ``2024-03-01T09:05:00.250000+00:00``, omitting fractional seconds when zero."""
    text = replace(ts.cast("string"), lit(" "), lit("T"))
    return concat(
        when(text.contains("."), rpad(text, 26, "0")).otherwise(text), lit("+00:00")
    )


def to_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        (ts - timestamp_literal(datetime(1970, 1, 1))).cast("decimal(20,6)") * 1_000_000
    ).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return (
        timestamp_literal(datetime(1970, 1, 1))
        + lit("0.000001").cast("interval second") * micros
    )


def month_label(date: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2024-02``."""
    return concat(_format_year(date), lit("-"), _pad_two_digits(F.month(date)))


def quarter_label(date: Column | str) -> Column:
    """Format a date as year and quarter, e.g. ``2024Q1``."""
    return concat(_format_year(date), lit("Q"), quarter(date).cast("string"))


def month_name(month: Column) -> Column:
    """Return the English name of a month (1 to 12). An array lookup is several times faster than ``date_format``."""
    return get(lit(MONTHS), month - 1)


def weekday_name(weekday: Column) -> Column:
    """Return the English name of an ISO weekday (1 = Monday, 7 = Sunday)."""
    return get(lit(WEEKDAYS), weekday - 1)


def month_index(date: Column | str) -> Column:
    """Return a date's sequential month index, where consecutive months differ by one."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("bigint")


def format_date(ts: Column, pattern: str = "MMMM dd, yyyy") -> Column:
    """Format the date part of a timestamp in English, by default like ``March 05, 2024``."""
    return date_format(ts.cast("date"), pattern)


def format_time_24h(ts: Column) -> Column:
    """Format the time of day like ``14:07``, avoiding ``date_format`` because it uses the session time zone."""
    return concat(_pad_two_digits(F.hour(ts)), lit(":"), _pad_two_digits(minute(ts)))


def format_time_12h(ts: Column) -> Column:
    """Format the time of day like ``02:07 PM``."""
    hour = F.hour(ts)
    am_pm = when(hour < 12, " AM").otherwise(" PM")
    return concat(
        _pad_two_digits((hour + 11) % 12 + 1),
        lit(":"),
        _pad_two_digits(minute(ts)),
        am_pm,
    )


def _format_year(date: Column | str) -> Column:
    year = F.year(date)
    return when(year.between(0, 999), lpad(year.cast("string"), 4, "0")).otherwise(
        year.cast("string")
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
