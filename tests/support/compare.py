"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame


def rows_of(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def column(result: DataFrame, name: str, order: str = "seq") -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [row[name] for row in sorted(rows_of(result), key=lambda row: row[order])]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that column names, column order and values match, with a tolerance for floating-point rounding."""
    actual = sorted(actual, key=_exact_sort_key)
    expected = sorted(expected, key=_exact_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert actual_row == {
            name: _with_float_tolerance(value) for name, value in expected_row.items()
        }
    assert len(actual) == len(expected)


def _exact_sort_key(row: dict) -> list[str]:
    return [
        repr(float(value)) if hasattr(value, "real") else repr(value)
        for value in row.values()
        if type(value) is not float
    ]


def _with_float_tolerance(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
