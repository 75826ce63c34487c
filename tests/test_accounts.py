"""Test edge cases and output tables of the account jobs. All accounts and tokens are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support.compare import column
from tests.support.datasets import START, make_event_log
from tillhouse.plans.accounts.audits import login_lockout_replay, reset_token_audit
from tillhouse.plans.accounts.registry import (
    blog_signup_admission,
    shop_access_replay,
    shop_user_registry,
)
from tillhouse.sources.output import Output

ACCOUNTS = [
    {"user_id": 1, "username": "boss", "role": "admin"},
    {"user_id": 2, "username": "ann"},
]


def at(minutes, **event):
    return {"ts": START + timedelta(minutes=minutes), **event}


def login(minutes, password_ok):
    return at(minutes, kind="login", username="ann", password_ok=password_ok)


def signup(username, email=None):
    return {
        "kind": "signup",
        "username": username,
        "email": email,
        "password_given": True,
        "confirm_ok": True,
    }


def test_five_failed_logins_lock_account_for_exactly_fifteen_minutes(
    spark, folder, out
):
    events = make_event_log(
        *[login(0, False)] * 5, login(14.99, True), login(15, True), login(16, False)
    )

    logins = login_lockout_replay(
        spark, folder(accounts=ACCOUNTS, auth_events=events), out
    )

    assert column(logins, "outcome") == ["failed"] * 5 + ["locked", "success", "failed"]
    assert sorted(Output(spark, out).read("locks").collect()) == [
        (1, "boss", None, None),
        (2, "ann", 1, None),
    ]


def test_lockout_limits_are_configurable(spark, folder):
    data_dir = folder(
        accounts=ACCOUNTS,
        auth_events=make_event_log(login(0, False), login(59, True), login(60, True)),
    )
    logins = login_lockout_replay(spark, data_dir, max_failures=1, lock_minutes=60)
    assert column(logins, "outcome") == ["failed", "locked", "success"]


def test_duplicate_username_resolves_to_lowest_user_id(spark, folder):
    accounts = [{"user_id": 3, "username": "ann", "active": False}, *ACCOUNTS]
    reset_events = (
        {"kind": kind, "username": "ann", "token_id": "t"}
        for kind in ("reset_request", "reset_use")
    )
    data_dir = folder(
        accounts=accounts, auth_events=make_event_log(login(0, True), *reset_events)
    )

    assert column(login_lockout_replay(spark, data_dir), "outcome") == ["success"]
    assert column(reset_token_audit(spark, data_dir), "user_id") == [2]


def test_reset_token_is_single_use_and_expires_after_thirty_minutes(spark, folder):
    token_uses = (
        at(minutes, kind="reset_use", token_id="t") for minutes in (30.01, 30, 30, 31)
    )
    events = make_event_log(
        at(0, kind="reset_use", token_id="t"),
        at(0, kind="reset_request", username="ann", token_id="t"),
        *token_uses,
    )
    audit = reset_token_audit(spark, folder(accounts=ACCOUNTS, auth_events=events))
    assert column(audit, "outcome") == [
        "unknown",
        "expired",
        "accepted",
        "used",
        "used",
    ]


@pytest.mark.parametrize(
    ("session", "length"), [("spark", 5_000), ("crowded_spark", 50)]
)
def test_chained_signup_conflicts_accept_alternate_signups(
    request, folder, out, session, length
):
    spark = request.getfixturevalue(session)
    events = make_event_log(
        *(signup(f"name{i // 2}", f"mail{(i + 1) // 2}") for i in range(length))
    )

    decisions = blog_signup_admission(spark, folder(auth_events=events), out)

    assert column(decisions, "outcome") == ["accepted", "taken"] * (length // 2)
    assert column(decisions, "is_admin") == [True] + [False] * (length - 1)
    users = Output(spark, out).read("users")
    assert column(users, "role", "user_id") == ["admin"] + ["customer"] * (
        length // 2 - 1
    )


def test_reregistering_deleted_username_assigns_new_id(spark, folder, out):
    deletions = (
        {"kind": "delete_user", "username": name, "actor_id": 1}
        for name in ("boss", "ann")
    )
    events = make_event_log(*deletions, signup("ann"), signup("ann"))

    shop_user_registry(spark, folder(accounts=ACCOUNTS, auth_events=events[:2]), out)
    decisions = shop_user_registry(
        spark, folder(accounts=ACCOUNTS, auth_events=events), out
    )

    assert column(decisions, "outcome") == ["denied", "deleted", "registered", "taken"]
    assert sorted(
        Output(spark, out).read("users").select("user_id", "username").collect()
    ) == [(1, "boss"), (3, "ann")]


def test_sessions_stay_bound_to_account_across_runs_and_rejections_are_quarantined(
    spark, folder, out
):
    def make_request(kind, token=None, username=None, **fields):
        return {"kind": kind, "session_token": token, "username": username, **fields}

    accounts = [ACCOUNTS[0], {"user_id": 9, "username": "ann", "failed_attempts": 4}]
    cases = [
        (make_request("login", 1, "boss", password_ok=True), None),
        (make_request("login", 2, "ann"), "wrong_password"),
        (make_request("reset_request", None, "ann", reset_token=5), None),
        (make_request("login", 2, "ann", password_ok=True), "locked"),
        (make_request("reset_use", reset_token=5), None),
        (make_request("reset_use", reset_token=5), "bad_reset_token"),
        (make_request("login", 2, "ann", password_ok=True), None),
        (make_request("signup", 2, "cy", role="admin"), "not_admin"),
        (make_request("delete_user", 1, "boss"), "own_account"),
        (make_request("delete_user", 1, "ann"), None),
        (make_request("signup", None, "ann"), None),
        (make_request("add", 2), "no_session"),
        (make_request("login", 3, "ann"), "wrong_password"),
    ]
    log = make_event_log(*(request for request, _ in cases))

    for log_snapshot in (log[:3], log):
        decisions = shop_access_replay(
            spark, folder(accounts=accounts, shop_requests=log_snapshot), out
        )

    output = Output(spark, out)
    assert column(decisions, "allowed") == [reason is None for _, reason in cases]
    assert column(output.read("quarantine"), "reason") == [
        reason for _, reason in cases if reason
    ]
    users = output.read("users").select("user_id", "username", "failed_attempts")
    assert sorted(users.collect()) == [(1, "boss", 0), (10, "ann", 1)]
