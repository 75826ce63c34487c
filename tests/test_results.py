"""Compare each job in ``EXACT_JOBS`` with an independent reference result."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_same_rows, rows_of
from tests.support.expected import EXACT_JOBS, JOBS, documented_columns, expected_rows
from tests.support.parallel import run_ahead


@pytest.fixture(scope="module")
def results(request, spark, crowded_spark, sample, messy, empty):
    scenarios = {
        "sample": (spark, sample),
        "messy": (crowded_spark, messy),
        "empty": (spark, empty),
    }

    def run_job(job, data):
        session, dataset = scenarios[data]
        result_df = JOBS[job](session, dataset.path)
        return result_df.dtypes, rows_of(result_df), expected_rows(job, dataset)

    with run_ahead(request, run_job) as get_result:
        yield get_result


@pytest.mark.parametrize("job", EXACT_JOBS)
@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_job_returns_the_expected_rows(results, job, data):
    dtypes, actual, expected = results(job=job, data=data)
    assert dtypes == documented_columns(job)
    assert expected or data == "empty"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name", ["sales_csv_ingest", "expense_ledger_scan", "shop_orders_import"]
)
def test_repartitioning_large_file_records_preserves_results(
    spark, messy, monkeypatch, name
):
    monkeypatch.setattr("tillhouse.sources.delivered.LARGE_FILE_BYTES", 100)
    assert_same_rows(rows_of(JOBS[name](spark, messy.path)), expected_rows(name, messy))
