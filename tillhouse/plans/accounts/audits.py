"""Jobs that audit the event logs against the stored accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.accounts import logins, tokens
from tillhouse.operators.accounts.lockout import LOCK_MINUTES, MAX_FAILURES, Lockout
from tillhouse.operators.accounts.permissions import audit_permissions
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.output import Output, replace
from tillhouse.sources.tables import read_tables


def login_identifier_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each login identifier to a single account by username or email."""
    return logins.resolve_identifiers(
        *read_tables(spark, data_dir, "auth_events", "accounts")
    )


def login_lockout_replay(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_failures: int = MAX_FAILURES,
    lock_minutes: int = LOCK_MINUTES,
) -> DataFrame:
    """Replay logins under the lockout policy and publish each account's final failure count and lock to ``locks``."""
    events, accounts = read_tables(spark, data_dir, "auth_events", "accounts")
    decisions = checkpoint_to_parquet(
        logins.replay_logins(events, accounts, Lockout(max_failures, lock_minutes))
    )
    initial_locks = accounts.select(
        "user_id", "username", "failed_attempts", "locked_until"
    )
    Output(spark, out).publish(
        locks=replace(
            logins.with_locks(initial_locks, logins.get_final_lock_states(decisions))
        )
    )
    return logins.login_outcomes(decisions)


def session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each request to a user by session token and flag stale tokens."""
    events, accounts = read_tables(spark, data_dir, "auth_events", "accounts")
    return tokens.audit_sessions(
        events, accounts, tokens.deleted_accounts(events, accounts)
    )


def reset_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each submitted password reset token was issued, unexpired and not already used."""
    return tokens.audit_resets(
        *read_tables(spark, data_dir, "auth_events", "accounts")
    ).drop("username")


def permission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every access-controlled action in the blog, shop and account logs as allowed or denied."""
    tables = read_tables(
        spark,
        data_dir,
        "blog_requests",
        "shop_events",
        "auth_events",
        "accounts",
        "blog_posts",
    )
    return audit_permissions(*tables)
