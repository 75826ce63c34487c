"""Test a hot product that keeps selling out as failed payments release its stock. Accounts and tokens are synthetic."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_same_rows, rows_of
from tests.support.datasets import START, Dataset, make_event_log
from tests.support.expected import JOBS, expected_rows
from tests.support.parallel import run_ahead
from tillhouse.operators.ordering.slices import MIN_ROWS_SETTING

NUM_SHOPPERS = 2_000

# The product's events span 20 blocks. One full pass per block would far exceed these Spark job limits.
MAX_SPARK_JOBS = {
    "checkout_order_lines": 100,
    "open_cart_totals": 100,
    "payment_receipts": 100,
    "shop_closing_stock": 100,
    "shop_order_replay": 200,
    "shop_platform_replay": 400,
    "shop_request_outcomes": 150,
    "shop_session_replay": 500,
}


def relay():
    """Yield (user ID, event) pairs where each shopper needs the previous shopper's released stock plus one unit."""
    for user_id in range(1, NUM_SHOPPERS + 1):
        yield user_id, {"kind": "add", "product_id": "p", "quantity": user_id}
        if user_id < NUM_SHOPPERS:
            yield user_id, {
                "kind": "checkout",
                "method": "cod",
                "reference": str(user_id),
            }
            yield user_id, {
                "kind": "confirm",
                "reference": str(user_id),
                "delivered": False,
            }
            yield None, {"kind": "restock", "product_id": "p", "quantity": 1}


@pytest.fixture(scope="module")
def relayed(request, spark, tmp_path_factory):
    session = spark.newSession()
    user_ids = range(1, NUM_SHOPPERS + 1)
    session.conf.set(MIN_ROWS_SETTING, "3000")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    logins = (
        {"kind": "login", "username": str(n), "password_ok": True, "session_token": n}
        for n in user_ids
    )
    product = {
        "entry_id": "p",
        "kind": "product",
        "name": "p",
        "stock": 1,
        "created_at": START,
        "updated_at": START,
    }
    dataset = Dataset.write(
        tmp_path_factory.mktemp("relay"),
        accounts=[
            {"user_id": user_id, "username": str(user_id), "role": "admin"}
            for user_id in user_ids
        ],
        shop_catalog=[product],
        shop_events=make_event_log(
            *(event | {"user_id": user_id} for user_id, event in relay())
        ),
        shop_requests=make_event_log(
            *logins, *(event | {"session_token": user_id} for user_id, event in relay())
        ),
    )

    def run_job(job):
        sc, job_group = spark.sparkContext, f"relay {job}"
        sc.setJobGroup(job_group, job_group)
        rows = rows_of(JOBS[job](session, dataset.path))
        return (
            rows,
            expected_rows(job, dataset),
            len(sc.statusTracker().getJobIdsForGroup(job_group)),
        )

    with run_ahead(request, run_job) as get_result:
        yield get_result


@pytest.mark.parametrize("job", MAX_SPARK_JOBS)
def test_chained_stock_releases_do_not_require_one_pass_per_block(
    relayed, record_property, job
):
    actual, expected, num_spark_jobs = relayed(job=job)
    record_property("spark_jobs", num_spark_jobs)
    assert_same_rows(actual, expected)
    assert expected and 0 < num_spark_jobs < MAX_SPARK_JOBS[job]
