"""Replay the account service from a single log in which callers are identified only by session token.

``rights`` first authorizes the protected requests, using only the few rows relevant to authorization. ``outlook`` then
evaluates the full log once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.operators.accounts import logins, signups
from tillhouse.operators.accounts.lockout import Lockout
from tillhouse.operators.accounts.outlook import (
    ISSUE,
    SESSION,
    USER,
    Outlook,
    account_key,
    requires_authorization,
)
from tillhouse.operators.accounts.permissions import ADMIN, deduplicate_by_username
from tillhouse.operators.accounts.rights import authorize_requests
from tillhouse.operators.keyed import (
    BEFORE_LOG_SEQ,
    lookup_join,
    filter_by_kind,
    stacked,
)
from tillhouse.session import checkpoint_to_parquet, saved, run_concurrently

REQUEST_FIELDS = (
    "seq",
    "ts",
    "kind",
    "session_token",
    "username",
    "role",
    "password_ok",
    "reset_token",
)


@dataclass(frozen=True)
class AccessState:
    """State carried between batches: ``users``, plus any open ``sessions`` and unused reset tokens (``resets``)."""

    users: DataFrame
    sessions: DataFrame | None = None
    resets: DataFrame | None = None


@dataclass(frozen=True)
class AccessRun:
    """The result of replaying one batch.

    Attributes:
        state: The state to pass to the next batch.
        everyone: All users that existed at any point during the batch.
        decisions: The request decisions produced by :class:`Outlook`.
    """

    state: AccessState
    everyone: DataFrame
    decisions: DataFrame

    def admitted(self, *kinds: str) -> DataFrame:
        """Return the ``seq`` of each accepted request of the given kinds, with the caller's ``user_id`` if any."""
        allowed = filter_by_kind(self.decisions, *kinds).filter(col("reason").isNull())
        callers = self.everyone.groupBy("account").agg(
            F.min("user_id").alias("user_id")
        )
        return lookup_join(allowed, callers, "account").select("seq", "user_id")


def replay_access(
    requests: DataFrame, state: AccessState, last_id: int, rule: Lockout
) -> AccessRun:
    """Evaluate a batch of requests as if processed sequentially. New users are assigned ids above ``last_id``."""
    events = saved(
        stacked(requests.select(*REQUEST_FIELDS).distinct(), _state_to_events(state))
    )
    granted = authorize_requests(events, rule).withColumn("granted", lit(True))
    protected_requests = saved(
        events.filter(requires_authorization()).join(granted, "seq", "left")
    )
    outlook = Outlook(
        stacked(events.filter(~requires_authorization()), protected_requests), rule
    )

    new_users, decisions = run_concurrently(
        requests.sparkSession,
        lambda: signups.create_accounts(
            outlook.registered.withColumn("email", lit(None).cast("string")), last_id
        ),
        lambda: checkpoint_to_parquet(outlook.decisions()),
    )
    all_users = stacked(
        state.users.withColumn("seq", lit(BEFORE_LOG_SEQ)), new_users
    ).withColumn("account", account_key())
    users = outlook.remaining(all_users).select(*state.users.columns)
    next_state = AccessState(users, outlook.open_sessions(), outlook.unused_resets())
    return AccessRun(next_state, all_users, decisions)


def _state_to_events(state: AccessState) -> DataFrame:
    events = deduplicate_by_username(
        state.users, "role", "active", *logins.LOCK_STATE
    ).withColumn("kind", lit(USER))
    if state.sessions is not None:
        role = when(col("is_admin"), ADMIN).alias("role")
        events = stacked(
            events,
            state.sessions.select(
                "session_token", "username", role, lit(SESSION).alias("kind")
            ),
        )
    reset_events = (
        None if state.resets is None else state.resets.withColumn("kind", lit(ISSUE))
    )
    return stacked(events.withColumn("seq", lit(BEFORE_LOG_SEQ)), reset_events)
