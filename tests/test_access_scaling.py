"""Test the shuffle volume of the account service's log replay. All accounts and tokens are synthetic."""

from __future__ import annotations

from tests.support.datasets import make_event_log
from tests.support.metrics import measured
from tillhouse.operators.accounts.access import AccessState, replay_access
from tillhouse.operators.accounts.lockout import Lockout
from tillhouse.operators.ordering.slices import skew_detection_scope
from tillhouse.sources.tables import read_tables

NUM_REQUESTS = 4_000


def test_shop_requests_are_shuffled_only_for_deduplication_and_session_lookup(
    spark, folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    accounts = [
        {"user_id": user_id, "username": str(user_id), "role": "admin"}
        for user_id in (1, 2)
    ]
    logins = (
        {"kind": "login", "username": str(n), "password_ok": True, "session_token": n}
        for n in (1, 2)
    )
    cart_adds = [{"kind": "add", "session_token": 2}] * (NUM_REQUESTS // 2)
    log = make_event_log(
        *logins,
        *cart_adds,
        {"kind": "delete_user", "username": "2", "session_token": 1},
        *cart_adds,
    )
    requests, users = read_tables(
        session,
        folder(accounts=accounts, shop_requests=log),
        "shop_requests",
        "accounts",
    )

    with skew_detection_scope(requests), measured(session) as metrics:
        decisions = replay_access(
            requests, AccessState(users), 2, Lockout()
        ).decisions.collect()

    add_outcomes = [
        (row.caller, row.reason) for row in sorted(decisions) if row.kind == "add"
    ]
    assert add_outcomes == [("2", None)] * len(cart_adds) + [
        (None, "no_session")
    ] * len(cart_adds)
    assert metrics.rows_shuffled < 2.5 * NUM_REQUESTS
