"""Driver traffic and job counts for lockout replays. All accounts and logins are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.support.datasets import make_event_log
from tests.support.metrics import measured
from tillhouse.operators.accounts.lockout import Lockout
from tillhouse.operators.ordering.replay import replay
from tillhouse.operators.ordering.slices import MIN_ROWS_SETTING
from tillhouse.streaming.lockout import stream_login_lockout

NUM_ROWS = 12_000


@pytest.fixture
def session(spark):
    """Return a session that treats a few thousand rows as a large input."""
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "5000")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def test_large_batch_does_not_broadcast_usernames_or_accounts(session, folder):
    rng = random.Random(0)
    usernames = [rng.randbytes(16).hex() for _ in range(NUM_ROWS)]
    accounts = [
        {"user_id": user_id, "username": name, "failed_attempts": 4}
        for user_id, name in enumerate(usernames)
    ]
    data_dir = folder(
        accounts=accounts,
        auth_events=make_event_log(
            *({"kind": "login", "username": name} for name in usernames)
        ),
    )

    with measured(session) as metrics:
        assert stream_login_lockout(session, data_dir, batches=2).count() == NUM_ROWS

    assert metrics.bytes_to_driver < 5 * NUM_ROWS


def test_hot_account_login_attempts_are_not_broadcast(session):
    """At one failed login per minute, five trigger a lockout and the next fourteen are blocked by it."""
    attempts_df = session.range(NUM_ROWS).selectExpr(
        "'k' AS username",
        "id AS seq",
        "'login' AS kind",
        "id * 60000000 AS at",
        "false AS password_ok",
    )
    account_df = session.range(1).selectExpr("'k' AS username", "true AS usable")

    with measured(session) as metrics:
        decisions_df = replay(attempts_df, Lockout(), account_df)
        assert (
            decisions_df.filter("(outcome = 'locked_out') = (seq % 19 = 4)").count()
            == NUM_ROWS
        )

    assert metrics.bytes_to_driver < 5 * NUM_ROWS


def test_hot_account_block_initial_states_are_computed_in_few_jobs(session):
    with measured(session) as metrics:
        assert count_correct_lockout_decisions(session) == NUM_ROWS

    assert metrics.jobs < 45


def test_lockout_falls_back_to_pointer_traversal_above_block_limit(
    session, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.accounts.lockout.MAX_HANDED_BLOCKS", 10)
    monkeypatch.delattr(Lockout, "_handed_on")

    with measured(session) as metrics:
        assert count_correct_lockout_decisions(session) == NUM_ROWS

    assert metrics.bytes_to_driver < 5 * NUM_ROWS


def count_correct_lockout_decisions(session) -> int:
    """Count correct decisions at one failed login per minute, where only the 5th of every 19 triggers a lockout."""
    attempts_df = session.range(NUM_ROWS).selectExpr(
        "'k' AS username",
        "id AS seq",
        "'login' AS kind",
        "id * 60000000 AS at",
        "false AS password_ok",
    )
    account_df = session.range(1).selectExpr("'k' AS username", "true AS usable")
    return (
        replay(attempts_df, Lockout(), account_df)
        .filter("(outcome = 'locked_out') = (seq % 19 = 4)")
        .count()
    )
