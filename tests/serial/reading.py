"""Helpers for parsing text input into typed values."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal


def strip(text):
    return (text or "").strip()


def round_to_cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def integer(text):
    is_valid = re.fullmatch(r"[+-]?[0-9]+", strip(text)) and abs(int(text)) < 10**9
    return int(text) if is_valid else None


def money(text):
    numeric_match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", strip(text)
    )
    return (
        round_to_cents(Decimal(text))
        if numeric_match and abs(Decimal(text)) < 10**9
        else None
    )


def parse_iso_time(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def pick(row, field_names, **extra_fields):
    """Select the whitespace-separated ``field_names`` from a row and merge in ``extra_fields``."""
    return {name: getattr(row, name) for name in field_names.split()} | extra_fields


def nullify_unless(values, condition):
    return values if condition else dict.fromkeys(values)
