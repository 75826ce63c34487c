"""Correctness and performance tests for decisions with cross-key dependencies. All accounts are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import col, collect_list, sort_array

from tests.support.compare import assert_same_rows, column, rows_of
from tests.support.datasets import START, Dataset, make_event_log
from tests.support.expected import expected_rows
from tests.support.metrics import measured, get_next_job_id, collect_job_metrics
from tests.support.parallel import run_ahead
from tillhouse.operators.accounts import rights, signups
from tillhouse.operators.ordering.components import connected_components
from tillhouse.operators.ordering.slices import MIN_ROWS_SETTING
from tillhouse.plans.accounts.registry import shop_access_replay
from tillhouse.sources.buckets import BUCKET_ROWS_SETTING


def make_spark_session(spark, min_rows, bucket_rows=100_000):
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, min_rows)
    session.conf.set(BUCKET_ROWS_SETTING, bucket_rows)
    return session


def unlock_chain(length, first_is_free, logouts=0):
    """Build input tables for a chain of locked admins, each of whom tries to log in and unlock the next."""
    locked_admin = {"role": "admin", "locked_until": START + timedelta(days=9)}
    accounts = [
        {"user_id": user_id, "username": str(user_id), **locked_admin}
        for user_id in range(length + 1)
    ]
    accounts[0]["locked_until"] = (
        None if first_is_free else locked_admin["locked_until"]
    )
    requests = []
    for user_id in range(length):
        requests += [{"kind": "logout", "session_token": user_id}] * logouts
        requests.append(
            {
                "kind": "login",
                "username": str(user_id),
                "password_ok": True,
                "session_token": user_id,
            }
        )
        requests.append(
            {"kind": "unlock", "username": str(user_id + 1), "session_token": user_id}
        )
    return {"accounts": accounts, "shop_requests": make_event_log(*requests)}


def test_connected_components_contracts_long_chains_and_star_graph(crowded_spark):
    chains_df = crowded_spark.range(600).selectExpr("id", "id + 3")
    star_df = crowded_spark.range(1_000, 1_500).selectExpr(
        "id", "if(id = 1000, null, 1001)"
    )
    components_df = (
        connected_components(chains_df.union(star_df))
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    expected = [
        *(list(range(start, 603, 3)) for start in range(3)),
        list(range(1_001, 1_500)),
    ]
    assert sorted(nodes for _, nodes in components_df.collect()) == expected


def test_300_000_conflicting_signups_are_distributed_across_tasks(
    spark, table, monkeypatch
):
    partition_ids = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_decider = signups._decider

    def decider_spy(group):
        partition_ids.add([TaskContext.get().partitionId()])
        return original_decider(group)

    monkeypatch.setattr(signups, "_decider", decider_spy)
    # Build chains of 30 signups, each sharing a username or email with the previous one.
    events_df = spark.range(300_000).selectExpr(
        *"id AS seq; localtimestamp() AS ts; 'signup' AS kind; true AS password_given; true AS confirm_ok".split(
            ";"
        ),
        "string(id DIV 2) AS username",
        "concat(id DIV 30, '@', (id + 1) DIV 2) AS email",
    )
    decisions_df = signups.decide_blog_signups(events_df, table("accounts", []))

    outcome_counts_df = decisions_df.groupBy(col("seq") % 2, "outcome").count()
    assert sorted(outcome_counts_df.collect()) == [
        (0, "accepted", 150_000),
        (1, "taken", 150_000),
    ]
    assert len(partition_ids.value) == 10_000 and len(set(partition_ids.value)) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_job_count_does_not_grow_with_unlock_chain_length(spark, folder):
    job_counts = []
    for length, first_is_free in ((2, True), (50, True), (50, False)):
        with measured(spark) as metrics:
            allowed = column(
                shop_access_replay(
                    spark, folder(**unlock_chain(length, first_is_free))
                ),
                "allowed",
            )
        assert allowed == [first_is_free] * 2 * length
        job_counts.append(metrics.jobs)
    assert max(job_counts) < 1.1 * job_counts[0]


def test_chain_too_large_for_one_task_reads_only_changes_per_iteration(
    spark, folder, monkeypatch
):
    session = make_spark_session(spark, min_rows=1_000, bucket_rows=500)
    iteration_job_ids = []
    monkeypatch.setattr(
        rights.log, "info", lambda *_: iteration_job_ids.append(get_next_job_id(spark))
    )
    tables = unlock_chain(20, first_is_free=False, logouts=400)

    decisions_df = shop_access_replay(session, folder(**tables))

    assert decisions_df.filter("allowed = (kind = 'logout')").count() == len(
        tables["shop_requests"]
    )
    first_read, *later_reads = (
        collect_job_metrics(spark, range(*bounds)).rows_read
        for bounds in pairwise(iteration_job_ids)
    )
    assert (
        first_read > 8_000
        and len(later_reads) >= 18
        and sum(later_reads) / len(later_reads) < first_read / 8
    )


def test_large_component_without_corrections_is_evaluated_once(
    spark, folder, monkeypatch
):
    outlook_calls, outlook_cls = [], rights.Outlook
    monkeypatch.setattr(
        rights,
        "Outlook",
        lambda *args: outlook_calls.append(args) or outlook_cls(*args),
    )
    tables = unlock_chain(1, first_is_free=True, logouts=150)
    self_unlock = {"kind": "unlock", "username": "0", "session_token": 0}
    tables["shop_requests"] = make_event_log(*tables["shop_requests"], self_unlock)

    decisions_df = shop_access_replay(
        make_spark_session(spark, min_rows=100), folder(**tables)
    )

    assert column(decisions_df, "allowed") == [True] * 153
    assert len(outlook_calls) == 1


def generate_conflicting_requests(rng):
    """Yield requests that reuse a small pool of usernames and tokens. Many of the logins target one admin."""
    usernames = [*"aaaaabcdefghijkl", None]
    kind_weights = {
        "login": 12,
        "logout": 1,
        "signup": 3,
        "unlock": 3,
        "delete_user": 2,
        "reset_request": 1,
        "reset_use": 1,
    }
    for i, kind in enumerate(
        rng.choices(list(kind_weights), list(kind_weights.values()), k=500)
    ):
        username = rng.choice(usernames)
        token_owner = (
            username
            if kind == "login" and rng.random() < 0.99
            else rng.choice(usernames)
        )
        yield {
            "kind": kind,
            "ts": START + timedelta(seconds=10 * i + rng.randint(-99, 99)),
            "username": username,
            "session_token": token_owner and 2 * ord(token_owner) + rng.randrange(2),
            "reset_token": username and ord(username),
            "role": rng.choice(["admin", "admin", "admin", "customer"]),
            "password_ok": rng.random() < 0.25,
        }


@pytest.fixture(scope="module")
def tangled(request, spark, tmp_path_factory):
    accounts = [
        {"user_id": ord(username), "username": username, "role": "admin"}
        for username in "abcdefgh"
    ]
    requests = make_event_log(*generate_conflicting_requests(random.Random(3)))
    dataset = Dataset.write(
        tmp_path_factory.mktemp("tangled"), accounts=accounts, shop_requests=requests
    )

    def compute(min_rows):
        decisions_df = shop_access_replay(
            make_spark_session(spark, min_rows), dataset.path
        )
        return rows_of(decisions_df), expected_rows("shop_access_replay", dataset)

    with run_ahead(request, compute) as get_result:
        yield get_result


@pytest.mark.parametrize(
    "min_rows", [120, 400, 10_000], ids=["a large party", "many circles", "one circle"]
)
def test_interdependent_admin_permission_changes_are_applied_in_order(
    tangled, min_rows
):
    assert_same_rows(*tangled(min_rows=min_rows))
