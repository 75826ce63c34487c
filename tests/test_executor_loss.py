"""Tests that results are unchanged when Spark recomputes shuffle files after executor loss."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_same_rows, rows_of
from tests.support.expected import JOBS, expected_rows
from tests.support.losses import losing_shuffle_files


@pytest.mark.parametrize(
    "job", ["product_concentration_curve", "stock_ledger", "stock_reservation"]
)
def test_results_are_unchanged_after_shuffle_file_loss(crowded_spark, messy, job):
    with losing_shuffle_files(crowded_spark):
        rows = rows_of(JOBS[job](crowded_spark, messy.path))
    assert_same_rows(rows, expected_rows(job, messy))
