"""Session tokens and password reset tokens.

A token's state depends only on the first occurrences of a few events, which are computed by aggregation.
Each request is then joined to a single row, so even a heavily replayed token needs no sort.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from tillhouse.operators.accounts.permissions import (
    may_manage_account,
    deduplicate_by_username,
    with_admin_flag,
)
from tillhouse.operators.keyed import (
    first_per_key,
    select_distinct_requests,
    lookup_join,
    filter_by_kind,
)

RESET_LIFETIME = timedelta(minutes=30)


def sessions(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per session token with its ``user_id``, ``login_seq`` and nullable ``logout_seq``.

    A session starts at the token's first login to an active account with the correct password and
    ends permanently at the next logout. There is no timeout.
    """
    active_accounts = deduplicate_by_username(
        accounts.filter(~col("active").eqNullSafe(False))
    )
    logins = filter_by_kind(events, "login").filter(
        col("password_ok") & col("token_id").isNotNull()
    )
    session_starts = (
        lookup_join(
            logins.select("seq", "username", "token_id"),
            active_accounts,
            "username",
            "inner",
        )
        .groupBy("token_id")
        .agg(min_by("user_id", "seq").alias("user_id"), F.min("seq").alias("login_seq"))
    )
    logouts = lookup_join(
        filter_by_kind(events, "logout").select("seq", "token_id"),
        session_starts,
        "token_id",
        "inner",
    )
    session_ends = (
        logouts.filter(col("seq") > col("login_seq"))
        .groupBy("token_id")
        .agg(F.min("seq").alias("logout_seq"))
    )
    return session_starts.join(session_ends, "token_id", "left")


def deleted_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return accounts deleted by another administrator, with the first such request's ``seq`` as ``end_seq``."""
    deletions = with_admin_flag(
        filter_by_kind(events, "delete_user"), accounts, "actor_id"
    ).filter(may_manage_account())
    first_deletions = deletions.groupBy("username").agg(F.min("seq").alias("end_seq"))
    return first_deletions.join(accounts, "username").select("user_id", "end_seq")


def audit_sessions(
    events: DataFrame, accounts: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Attribute each request to a user by token and assign an outcome: ``ok``, ``expired`` or ``user_deleted``."""
    session_lookup = lookup_join(sessions(events, accounts), deletions, "user_id")
    seq = col("seq")
    is_open = (seq > col("login_seq")) & (
        col("logout_seq").isNull() | (seq < col("logout_seq"))
    )
    account_status = when(col("end_seq") < seq, "user_deleted").otherwise("ok")
    return lookup_join(
        select_distinct_requests(events, "request", "token_id"),
        session_lookup,
        "token_id",
    ).select(
        "seq",
        "token_id",
        when(is_open, account_status).otherwise("expired").alias("outcome"),
        *(when(is_open, col(name)).alias(name) for name in ("user_id", "login_seq")),
    )


def audit_resets(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each reset attempt with its account and outcome: ``accepted``, ``unknown``, ``used`` or ``expired``.

    A token can only be issued by its first request, and only to an existing account. Tokens are single-use.
    """
    requests = (
        filter_by_kind(events, "reset_request")
        .select("seq", "ts", "token_id", "username")
        .dropna(subset="token_id")
    )
    issued_tokens = lookup_join(
        first_per_key(requests, "token_id"),
        deduplicate_by_username(accounts),
        "username",
        "inner",
    )
    attempts = lookup_join(
        select_distinct_requests(events, "reset_use", "ts", "token_id"),
        issued_tokens.select(
            "token_id", struct("seq", "ts", "user_id", "username").alias("issue")
        ),
        "token_id",
    )
    is_issued = (col("issue.seq") < col("seq")).eqNullSafe(True)
    is_unexpired = col("ts") <= col("issue.ts") + lit(RESET_LIFETIME)
    redemptions = (
        attempts.filter(is_issued & is_unexpired)
        .groupBy("token_id")
        .agg(F.min("seq").alias("redeem_seq"))
    )
    outcome = (
        when(~is_issued, "unknown")
        .when(col("redeem_seq") < col("seq"), "used")
        .when(is_unexpired, "accepted")
        .otherwise("expired")
    )
    return lookup_join(attempts, redemptions, "token_id").select(
        "seq",
        "token_id",
        outcome.alias("outcome"),
        *(
            when(is_issued, col("issue")[name]).alias(name)
            for name in ("user_id", "username")
        ),
    )
