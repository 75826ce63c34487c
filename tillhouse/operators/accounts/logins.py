"""Resolve login identifiers to accounts and lock accounts after repeated failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.text import empty_if_null, stripped
from tillhouse.functions.times import from_micros, to_micros
from tillhouse.operators.accounts.lockout import Lockout
from tillhouse.operators.accounts.permissions import (
    deduplicate_by_username,
    with_admin_flag,
)
from tillhouse.operators.accounts.tokens import audit_resets
from tillhouse.operators.keyed import (
    filter_by_outcome,
    select_distinct_requests,
    lookup_join,
    filter_by_kind,
    stacked,
)
from tillhouse.operators.ordering.replay import replay
from tillhouse.session import checkpoint_to_parquet

LOCK_STATE = ("failed_attempts", "locked_until")


def resolve_identifiers(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match each login identifier to an account by username or email, taking the lowest ``user_id``.

    Unpivoting username and email into one join key turns the OR condition into an equi-join.
    """
    identifiers = accounts.unpivot(
        "user_id", ["username", "email"], "field", "identifier"
    ).filter(col("identifier") != "")
    account_lookup = identifiers.groupBy("identifier").agg(
        F.min("user_id").alias("user_id"),
        F.min(when(col("field") == "username", col("user_id"))).alias("named_id"),
    )
    user_id = col("user_id")
    matched_on = (
        when(user_id.isNull(), "none")
        .when(user_id == col("named_id"), "username")
        .otherwise("email")
    )
    logins = select_distinct_requests(
        events, "login", empty_if_null(stripped("username")).alias("identifier")
    )
    return lookup_join(logins, account_lookup, "identifier").select(
        "seq", "identifier", "user_id", matched_on.alias("matched_on")
    )


def lock_events(events: DataFrame, resets: DataFrame, staff: DataFrame) -> DataFrame:
    """Union logins with the events that clear a lock: administrator unlocks and accepted password ``resets``."""
    unlocks = with_admin_flag(
        filter_by_kind(events, "unlock"), staff, "actor_id"
    ).filter("is_admin")
    clearing_events = stacked(
        unlocks.select("seq", "kind", "username"),
        resets.select("seq", lit("reset_use").alias("kind"), "username"),
    )
    event_time = to_micros(col("ts")).alias("at")
    logins = filter_by_kind(events, "login").select(
        "seq", "kind", "username", event_time, "password_ok"
    )
    return stacked(logins, checkpoint_to_parquet(clearing_events))


def apply_lockout(events: DataFrame, accounts: DataFrame, rule: Lockout) -> DataFrame:
    """Replay :func:`lock_events` rows, returning each outcome and the new ``failed_attempts`` and ``locked_until``."""
    initial_states = deduplicate_by_username(accounts, "active", *LOCK_STATE).select(
        "username",
        (~col("active").eqNullSafe(False)).alias("usable"),
        or_zero("failed_attempts").alias("failures"),
        to_micros(col("locked_until")).alias("lock_end"),
    )
    return replay(events, rule, initial_states).select(
        "seq",
        "kind",
        "username",
        "outcome",
        col("failures").alias("failed_attempts"),
        from_micros(col("lock_end")).alias("locked_until"),
    )


def replay_logins(events: DataFrame, accounts: DataFrame, rule: Lockout) -> DataFrame:
    """Apply the lockout rule to the logins, unlocks and password resets in an event log."""
    resets = filter_by_outcome(audit_resets(events, accounts), "accepted")
    return apply_lockout(lock_events(events, resets, accounts), accounts, rule)


def login_outcomes(decisions: DataFrame) -> DataFrame:
    """Return each login with its user-facing outcome: ``success``, ``failed``, ``locked`` or ``invalid``."""
    outcome = col("outcome")
    return filter_by_kind(decisions, "login").select(
        "seq",
        "username",
        when(outcome == "locked_out", "failed").otherwise(outcome).alias("outcome"),
        *(when(outcome != "invalid", col(name)).alias(name) for name in LOCK_STATE),
    )


def get_final_lock_states(decisions: DataFrame) -> DataFrame:
    """Return each username's failure count and lock after its latest event, with that ``seq`` as ``last_seq``."""
    return decisions.groupBy("username").agg(
        F.max("seq").alias("last_seq"),
        *(max_by(name, "seq").alias(name) for name in LOCK_STATE),
    )


def with_locks(accounts: DataFrame, locks: DataFrame) -> DataFrame:
    """Update the accounts' stored failure counts and locks with the result of :func:`get_final_lock_states`."""
    joined = accounts.join(
        locks.select("username", struct(*LOCK_STATE).alias("lock")), "username", "left"
    )
    current_state = coalesce("lock", struct(*LOCK_STATE))
    return joined.withColumns(
        {name: current_state[name] for name in LOCK_STATE}
    ).select(*accounts.columns)
