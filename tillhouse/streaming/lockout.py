"""Streaming account lockout alerts.

A password reset references only its token, so each batch validates its reset tokens first. The accepted resets
are then combined with the login and unlock events for the same account.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.accounts import logins
from tillhouse.operators.accounts.lockout import LOCK_MINUTES, MAX_FAILURES, Lockout
from tillhouse.operators.accounts.permissions import ADMIN, deduplicate_by_username
from tillhouse.operators.accounts.tokens import RESET_LIFETIME
from tillhouse.operators.keyed import (
    filter_by_outcome,
    lookup_join,
    filter_by_kind,
    prevent_broadcast,
    stacked,
)
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.buckets import BucketedLookupTable
from tillhouse.sources.output import TableChange, Output, append
from tillhouse.sources.tables import read_table
from tillhouse.streaming.feed import BATCHES, process_table_incrementally
from tillhouse.streaming.state import OrderedBatch, ResumedBatch, build_ordered_writer

TOKEN_KINDS = ("reset_request", "reset_use")


def lockout_writer(
    events: DataFrame, accounts: DataFrame, output: Output, rule: Lockout = Lockout()
) -> DataStreamWriter:
    """Build a writer that appends a row to ``alerts`` for each login attempt that locks an account.

    Failure counts are stored in ``locks``, each reset token's first request and ``spent`` flag in ``tokens``,
    and late events in ``late``.
    """
    account_lookup = BucketedLookupTable(
        accounts.select("username", "user_id", "active", *logins.LOCK_STATE), "username"
    )
    admin_lookup = BucketedLookupTable(
        accounts.filter(col("role") == ADMIN).select("user_id", "username", "role"),
        "user_id",
    )

    def compute_changes(batch: OrderedBatch) -> dict[str, TableChange]:
        token_events = filter_by_kind(batch.rows, *TOKEN_KINDS).dropna(
            subset="token_id"
        )
        empty_token_state = token_events.limit(0).select(
            "token_id", "seq", "ts", "username", lit(False).alias("spent")
        )
        token_batch = batch.resume(
            token_events, "token_id", empty_token_state, "tokens"
        )
        token_states = checkpoint_to_parquet(
            _compute_token_states(token_batch, batch.is_large)
        )
        resets = token_states.select(col("use_seq").alias("seq"), "username").dropna()
        actors = admin_lookup.rows_of(
            filter_by_kind(batch.rows, "unlock").select(
                col("actor_id").alias("user_id")
            )
        )
        lock_events = logins.lock_events(batch.rows, resets, actors)
        lock_batch = batch.resume(
            lock_events,
            "username",
            account_lookup.rows_of(lock_events, batch.is_large),
            "locks",
        )
        outcomes = checkpoint_to_parquet(
            logins.apply_lockout(lock_batch.timely, lock_batch.state, rule)
        )
        unique_accounts = prevent_broadcast(
            deduplicate_by_username(lock_batch.state, "active"), batch.is_large
        )
        alerts = lookup_join(
            filter_by_outcome(outcomes, "locked_out"), unique_accounts, "username"
        )
        return {
            "alerts": append(
                alerts.select("seq", "user_id", "username", "locked_until")
            ),
            "locks": batch.keep(
                logins.get_final_lock_states(outcomes).join(
                    unique_accounts, "username"
                ),
                "username",
            ),
            "tokens": batch.keep(token_states.drop("use_seq"), "token_id"),
        }

    return build_ordered_writer(_select_lockout_events(events), output, compute_changes)


def stream_login_lockout(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    max_failures: int = MAX_FAILURES,
    lock_minutes: int = LOCK_MINUTES,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit an alert whenever repeated login failures lock an account."""
    output = Output(spark, out)
    rule = Lockout(max_failures, lock_minutes)
    job = partial(
        lockout_writer,
        accounts=read_table(spark, data_dir, "accounts"),
        output=output,
        rule=rule,
    )
    process_table_incrementally(
        output,
        data_dir,
        "auth_events",
        _select_lockout_events,
        job,
        batches,
        in_order=True,
    )
    return output.read("alerts")


def _select_lockout_events(events: DataFrame) -> DataFrame:
    columns = ["seq", "ts", "kind", "username", "password_ok", "actor_id", "token_id"]
    return filter_by_kind(events, "login", "unlock", *TOKEN_KINDS).select(*columns)


def _compute_token_states(token_batch: ResumedBatch, is_large: bool) -> DataFrame:
    """Return the updated state of each token that has on-time events in the batch.

    ``use_seq`` is the ``seq`` of the event that redeems the token, or null if it is not redeemed in this batch.
    """
    kind = col("kind")
    first_request = col("first")
    requests = stacked(
        filter_by_kind(token_batch.timely, "reset_request"),
        token_batch.state.dropna(subset="seq"),
    )
    first_requests = requests.groupBy("token_id").agg(
        F.min(struct("seq", "ts", "username", "spent")).alias("first")
    )
    in_validity_window = (col("seq") > first_request["seq"]) & (
        col("ts") <= first_request["ts"] + lit(RESET_LIFETIME)
    )
    was_spent = first_request["spent"].eqNullSafe(True)
    use_seq = F.min(
        when((kind == "reset_use") & in_validity_window & ~was_spent, col("seq"))
    ).alias("use_seq")
    by_token = lookup_join(
        token_batch.timely, prevent_broadcast(first_requests, is_large), "token_id"
    ).groupBy("token_id", "first")
    aggregated = by_token.agg(use_seq, F.max("seq").alias("last_seq"))
    is_spent = (was_spent | col("use_seq").isNotNull()).alias("spent")
    return aggregated.select(
        "token_id",
        "first.seq",
        "first.ts",
        "first.username",
        is_spent,
        "last_seq",
        "use_seq",
    )
