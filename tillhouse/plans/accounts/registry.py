"""User registration and access jobs. Each publishes the updated ``users`` and returns all ``decisions`` to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.accounts import signups
from tillhouse.operators.accounts.access import AccessRun, AccessState, replay_access
from tillhouse.operators.accounts.lockout import LOCK_MINUTES, MAX_FAILURES, Lockout
from tillhouse.operators.keyed import filter_by_outcome, filter_by_kind, stacked
from tillhouse.operators.ordering.numbering import get_max_id
from tillhouse.operators.ordering.slices import skew_detection_scope
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.output import TableChange, Output, append, replace


def blog_signup_admission(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process blog sign-ups in order, accepting those whose username and email are both unused."""
    output = Output(spark, out)
    auth_events, accounts = output.inputs(data_dir, "auth_events", "accounts")
    users = output.get("users", accounts)
    decisions = signups.decide_blog_signups(
        output.unseen(filter_by_kind(auth_events, "signup"), seen="decisions"), users
    )
    new_users = signups.create_blog_accounts(decisions, get_max_id("user_id", users))
    output.publish(
        users=output.extend("users", new_users.drop("seq"), users),
        decisions=append(decisions.drop("ts")),
        **output.late(decisions=decisions),
    )
    return output.read("decisions")


def shop_user_registry(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply shop sign-ups and user deletions. Deletion frees the username, but reserves the id and retains orders."""
    output = Output(spark, out)
    auth_events, accounts = output.inputs(data_dir, "auth_events", "accounts")
    users = output.get("users", accounts)
    new_events = output.unseen(
        filter_by_kind(auth_events, "signup", "delete_user"), seen="decisions"
    )
    requests = signups.with_permission(
        signups.registry_requests(new_events), staff=accounts
    )
    decisions = checkpoint_to_parquet(signups.decide_registry(requests, users))
    max_id = get_max_id("user_id", users, at_least=output.notes.get("last_id", 0))
    new_users = signups.create_accounts(
        filter_by_outcome(decisions, "registered"), max_id
    )
    output.publish(
        notes={"last_id": get_max_id("user_id", new_users, at_least=max_id)},
        users=replace(signups.drop_deleted_users(stacked(users, new_users), decisions)),
        decisions=append(decisions.select("seq", "kind", "username", "outcome")),
        **output.late(decisions=decisions),
    )
    return output.read("decisions")


def shop_access_replay(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_failures: int = MAX_FAILURES,
    lock_minutes: int = LOCK_MINUTES,
) -> DataFrame:
    """Replay the account service, authorizing each shop request by session token and point-in-time permissions.

    ``quarantine`` records rejection reasons. Open ``sessions`` and unused ``resets`` are persisted for the next run.
    """
    output = Output(spark, out)
    requests, accounts = output.inputs(data_dir, "shop_requests", "accounts")
    with skew_detection_scope(requests, output.get("users", accounts)):
        run, max_id = admit_requests(
            output, requests, accounts, Lockout(max_failures, lock_minutes)
        )
    output.publish(notes={"last_id": max_id}, **build_access_changes(output, run))
    return output.read("decisions")


def admit_requests(
    output: Output,
    requests: DataFrame,
    accounts: DataFrame,
    rule: Lockout,
    *user_id_tables: DataFrame,
) -> tuple[AccessRun, int]:
    """Authorize unprocessed requests. Return the run and the highest user id across all tables after it."""
    state = AccessState(
        output.get("users", accounts), output.get("sessions"), output.get("resets")
    )
    max_id = get_max_id(
        "user_id", state.users, *user_id_tables, at_least=output.notes.get("last_id", 0)
    )
    run = replay_access(output.unseen(requests, seen="decisions"), state, max_id, rule)
    return run, get_max_id("user_id", run.everyone, at_least=max_id)


def build_access_changes(output: Output, run: AccessRun) -> dict[str, TableChange]:
    """Build the table changes that persist an account service run."""
    decisions = run.decisions.drop("account")
    return {
        "users": replace(run.state.users),
        "sessions": replace(run.state.sessions),
        "resets": replace(run.state.resets),
        "decisions": append(
            decisions.select(
                "seq", "kind", "caller", col("reason").isNull().alias("allowed")
            )
        ),
        "quarantine": append(decisions.dropna(subset="reason")),
        **output.late(decisions=decisions),
    }
