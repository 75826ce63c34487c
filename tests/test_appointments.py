"""Test requests from administrators whose IDs are assigned during the same run. All accounts are synthetic."""

from __future__ import annotations

import random
from itertools import count

import pytest

from tests.support.compare import column
from tests.support.datasets import arrow_table, make_event_log
from tests.support.metrics import measured
from tillhouse.operators.accounts.appointments import find_new_administrators
from tillhouse.operators.accounts.signups import registry_requests
from tillhouse.operators.ordering import settling
from tillhouse.operators.ordering.slices import MIN_ROWS_SETTING
from tillhouse.operators.shop.platform import process_registry_events

STAFF = [
    {"user_id": user_id, "username": name, "role": "admin"}
    for user_id, name in enumerate("abc", 1)
]
ACCOUNTS = [
    *STAFF,
    {"user_id": 4, "username": "d"},
    {"user_id": 5, "username": "shopper 0"},
]
LAST_ID = 7


class ReferenceRegistry:
    """Reference implementation that processes signups and deletions sequentially."""

    def __init__(self):
        self.users = {user["username"]: user for user in ACCOUNTS}
        self.ids = count(LAST_ID + 1)

    @property
    def admins(self):
        return {
            user["user_id"]: name
            for name, user in self.users.items()
            if user.get("role") == "admin"
        }

    def serve(self, kind, username, role=None, actor_id=None):
        acting_admin = self.admins.get(actor_id)
        if kind == "delete_user":
            if acting_admin in (None, username):
                return "denied"
            return "deleted" if self.users.pop(username, None) else "absent"
        if username is None:
            return "invalid"
        if role == "admin" and actor_id is not None and acting_admin is None:
            return "denied"
        if username in self.users:
            return "taken"
        self.users[username] = {"user_id": next(self.ids), "role": role}
        return "registered"


def get_registry_outcomes(spark, requests):
    users = spark.createDataFrame(arrow_table("accounts", ACCOUNTS))
    events = spark.createDataFrame(
        arrow_table("auth_events", make_event_log(*requests) * 2)
    )
    return column(process_registry_events(users, events, LAST_ID)[0], "outcome")


def generate_conflicting_requests(rng):
    """Yield (request, expected outcome) pairs over a few usernames. Most actor IDs are admin IDs or adjacent to one."""
    registry = ReferenceRegistry()
    seen_admin_ids = set()
    for _ in range(300):
        seen_admin_ids |= set(registry.admins)
        current_id = rng.choice(list(registry.admins))
        historical_id = rng.choice(sorted(seen_admin_ids))
        request = {
            "kind": rng.choice(["signup", "signup", "delete_user"]),
            "username": rng.choice([*"abcdefghijkl", "", None]),
            "role": rng.choice(["admin", "admin", None]),
            "actor_id": rng.choice(
                [
                    current_id,
                    current_id,
                    current_id,
                    current_id + 1,
                    historical_id,
                    None,
                ]
            ),
        }
        if rng.random() < 0.2:
            request = {"kind": "signup", "username": f"shopper {rng.randrange(30)}"}
        yield request, registry.serve(**request)


@pytest.mark.parametrize("min_rows", [25, 10_000], ids=["sliced", "one walk"])
def test_signups_and_deletions_by_new_admins_are_processed_in_order(
    spark, monkeypatch, min_rows
):
    session, logged_passes = spark.newSession(), []
    session.conf.set(MIN_ROWS_SETTING, min_rows)
    monkeypatch.setattr(settling.log, "info", lambda *_: logged_passes.append(True))
    requests, expected_outcomes = zip(*generate_conflicting_requests(random.Random(1)))

    assert get_registry_outcomes(session, requests) == list(expected_outcomes)
    assert len(set(expected_outcomes)) == 6 and bool(logged_passes) == (
        min_rows < len(requests)
    )


def test_spark_job_count_does_not_scale_with_admin_chain_length(spark):
    job_counts = []
    for chain_length in (2, 50):
        requests = []
        for i in range(chain_length):
            actor_id = LAST_ID + 2 * i if i else 1
            requests.append({"kind": "signup", "username": f"customer {i}"})
            requests.append(
                {
                    "kind": "signup",
                    "username": f"admin {i}",
                    "role": "admin",
                    "actor_id": actor_id,
                }
            )
        with measured(spark) as metrics:
            assert (
                get_registry_outcomes(spark, requests)
                == ["registered"] * 2 * chain_length
            )
        job_counts.append(metrics.jobs)
    assert job_counts[1] < 1.1 * job_counts[0]


def test_replay_is_skipped_without_privileged_requests_from_assignable_ids(table):
    requests = make_event_log(
        {"kind": "signup", "username": "x", "role": "admin", "actor_id": 1},
        {"kind": "signup", "username": "y", "actor_id": LAST_ID + 1},
        {"kind": "delete_user", "username": "y", "actor_id": LAST_ID + 3},
    )
    for log in (requests, []):
        requests_df = registry_requests(table("auth_events", log))
        assert (
            find_new_administrators(requests_df, table("accounts", ACCOUNTS), LAST_ID)
            is None
        )
