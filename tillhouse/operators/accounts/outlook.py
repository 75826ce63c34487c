"""Derive the state of usernames, resets, locks and sessions, given which privileged requests are granted.

Privileged requests change an account and require an administrator. Everything else is derived by sorting on username
and on token. A username can be reused after a deletion, so ``account`` is keyed by username and sign-up ``seq``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, min_by, when

from tillhouse.functions.times import to_micros
from tillhouse.operators.accounts import logins
from tillhouse.operators.accounts.deletions import effective_deletions
from tillhouse.operators.accounts.lockout import Lockout
from tillhouse.operators.accounts.permissions import ADMIN, SHOPPER_ACTIONS
from tillhouse.operators.accounts.tokens import RESET_LIFETIME
from tillhouse.operators.keyed import (
    BEFORE_LOG_SEQ,
    filter_by_outcome,
    last_per_key,
    lookup_join,
    filter_by_kind,
    stacked,
)
from tillhouse.operators.ordering.timeline import SkewAwareWindow, as_of
from tillhouse.session import checkpoint_to_parquet

# The ``kind`` values for users, open sessions and unused reset tokens carried over from earlier batches.
USER = "stored user"
SESSION = "stored session"
ISSUE = "stored reset"
STORED_KINDS = (USER, SESSION, ISSUE)

# These need no authentication. Of the other kinds, shopper actions need any caller and the rest an administrator.
OPEN_KINDS = (
    "login",
    "logout",
    "reset_request",
    "reset_use",
    "restock",
    "register_method",
    "remove_method",
)

# Only these can be rejected for a reason other than the caller's permissions.
FALLIBLE_KINDS = ("login", "signup", "unlock", "reset_request", "reset_use")


class Outlook:
    """Account state derived from a ``history`` of stored rows and distinct requests with a ``granted`` flag."""

    def __init__(self, history: DataFrame, rule: Lockout) -> None:
        self._history = history
        self._log = history.filter(~col("kind").isin(*STORED_KINDS))
        permitted = history.filter(~requires_authorization() | col("granted"))
        self._names = checkpoint_to_parquet(_effective_registry_changes(permitted))
        requests = permitted.select(
            "seq",
            "ts",
            "kind",
            "username",
            "password_ok",
            "session_token",
            "reset_token",
        )
        self._addressed = checkpoint_to_parquet(
            self._with_account(
                filter_by_kind(requests, "login", "unlock", "reset_request")
            )
        )
        self._redeemed = checkpoint_to_parquet(self._accepted_resets())

        lock_events = stacked(
            filter_by_kind(self._addressed, "login", "unlock"), self._redeemed
        ).dropna(subset="account")
        lockout_key = col("account").alias("username")
        accounts = filter_by_kind(self._names, "signup").select(
            lockout_key, "user_id", "active", *logins.LOCK_STATE
        )
        attempts = lock_events.select(
            "seq", "kind", lockout_key, to_micros(col("ts")).alias("at"), "password_ok"
        )
        self._locks = checkpoint_to_parquet(
            logins.apply_lockout(attempts, accounts, rule)
        )

    @property
    def registered(self) -> DataFrame:
        """The sign-ups that created an account."""
        return filter_by_kind(self._names, "signup").filter(col("seq") > BEFORE_LOG_SEQ)

    def deserved(self, is_pending: Column) -> DataFrame:
        """Return the ``seq`` of authorized privileged requests matching ``is_pending``, plus some already granted."""
        pending = checkpoint_to_parquet(self._with_caller(self._log.filter(is_pending)))
        # Re-evaluate whether each caller still exists, so a chain of deletions does not need one pass per deletion.
        deletions = (
            filter_by_kind(pending, "delete_user")
            .filter("session.is_admin")
            .select(
                "seq",
                "username",
                col("session.holder").alias("caller"),
                col("session.seq").alias("since"),
            )
        )
        granted_deletions = filter_by_kind(self._log, "delete_user").filter(
            ~is_pending & col("granted")
        )
        deletions = deletions.filter(~col("caller").eqNullSafe(col("username")))
        other_authorized = (
            filter_by_kind(pending, "signup", "unlock")
            .filter(_denial_reason().isNull())
            .select("seq")
        )
        return other_authorized.union(
            effective_deletions(
                deletions.union(
                    granted_deletions.select("seq", "username", "username", "seq")
                )
            )
        )

    def decisions(self) -> DataFrame:
        """Return every request with its ``caller``, the caller's ``account`` and the rejection ``reason``, if any."""
        kind = col("kind")
        outcome = col("outcome")
        success = lit("success").alias("outcome")
        succeeded = stacked(
            self.registered, self._redeemed, self._named("unlock", "reset_request")
        )
        outcomes = stacked(
            succeeded.select("seq", success),
            filter_by_kind(self._locks, "login").select("seq", "outcome"),
        )
        failure_reason = (
            when(outcome == "success", None)
            .when(outcome.isNotNull(), lit("wrong_password"))
            .when(
                kind == "signup",
                when(col("username").isNull(), "missing_name").otherwise("name_taken"),
            )
            .when(kind == "reset_use", "bad_reset_token")
            .when(kind.isin("login", "unlock", "reset_request"), "unknown_user")
        )
        blocked_reason = when(outcome == "invalid", "inactive").when(
            outcome == "locked", "locked"
        )
        may_fail = kind.isin(*FALLIBLE_KINDS)
        requests = stacked(
            self._log.filter(may_fail).join(outcomes, "seq", "left"),
            self._log.filter(~may_fail),
        )
        with_caller = self._with_caller(requests, "outcome")
        reason = coalesce(_denial_reason(), blocked_reason, failure_reason).alias(
            "reason"
        )
        return with_caller.select("seq", "kind", "caller", "account", reason)

    def remaining(self, all_users: DataFrame) -> DataFrame:
        """Drop deleted users, matching on ``account``, and update the failure counts and locks of the rest."""
        remaining = all_users.join(self._ends(), "account", "left_anti")
        keyed_by_account = remaining.withColumns(
            {"chosen_name": col("username"), "username": col("account")}
        )
        users = logins.with_locks(
            keyed_by_account, logins.get_final_lock_states(self._locks)
        )
        return users.withColumn("username", col("chosen_name"))

    def open_sessions(self) -> DataFrame:
        """Return each active ``session_token`` with its owner's ``username``."""
        active_sessions = (
            last_per_key(self._bindings, "session_token")
            .filter(isnull("end_seq"))
            .drop("end_seq")
            .dropna()
        )
        return active_sessions.select(
            "session_token", col("holder").alias("username"), "is_admin"
        )

    def unused_resets(self) -> DataFrame:
        """Return the latest issuance of each reset token, unless it has been redeemed."""
        redeemed = self._redeemed.select("reset_token", col("issue_seq").alias("seq"))
        return last_per_key(self._issues(), "reset_token").join(
            redeemed, ["reset_token", "seq"], "left_anti"
        )

    def _with_account(self, requests: DataFrame) -> DataFrame:
        """Add the ``account`` that owned the username as of each request, and its ``is_admin`` flag."""
        joined = as_of(
            requests,
            self._names.select("username", "seq", "kind", "account", "role"),
            "username",
            "name",
        )
        owner = when(col("name.kind") == "signup", col("name"))
        return joined.withColumns(
            {"account": owner.account, "is_admin": owner.role.eqNullSafe(ADMIN)}
        ).drop("name")

    def _named(self, *kinds: str) -> DataFrame:
        return filter_by_kind(self._addressed, *kinds).dropna(subset="account")

    def _ends(self) -> DataFrame:
        return filter_by_kind(self._names, "delete_user").select(
            "account", col("seq").alias("end_seq")
        )

    def _issues(self) -> DataFrame:
        issued = stacked(
            self._named("reset_request"), filter_by_kind(self._history, ISSUE)
        )
        return issued.select("reset_token", "seq", "ts", "username").dropna(
            subset="reset_token"
        )

    def _accepted_resets(self) -> DataFrame:
        """Return the first use of each token issuance for which the token is unexpired and the username exists."""
        uses = filter_by_kind(self._log, "reset_use").select(
            "seq", "ts", "kind", "reset_token"
        )
        joined = as_of(uses, self._issues(), "reset_token", "issue")
        unexpired = joined.filter(col("ts") <= col("issue.ts") + lit(RESET_LIFETIME))
        with_username = checkpoint_to_parquet(
            unexpired.select(
                *uses.columns, "issue.username", col("issue.seq").alias("issue_seq")
            )
        )
        by_issuance = (
            self._with_account(with_username)
            .dropna(subset="account")
            .groupBy("kind", "reset_token", "issue_seq")
        )
        return by_issuance.agg(
            F.min("seq").alias("seq"), min_by("account", "seq").alias("account")
        )

    @cached_property
    def _bindings(self) -> DataFrame:
        """Every change of a session token's ``holder``, with any account ``end_seq``. Both are null for logouts."""
        sessions = self._named("login").join(
            filter_by_outcome(self._locks, "success"), "seq", "left_semi"
        )
        stored_session_columns = {
            "account": account_key(),
            "is_admin": col("role").eqNullSafe(ADMIN),
        }
        sessions = stacked(
            sessions,
            filter_by_kind(self._history, SESSION).withColumns(stored_session_columns),
        )
        bindings = sessions.select(
            "session_token",
            "seq",
            col("username").alias("holder"),
            "account",
            "is_admin",
        )
        logouts = filter_by_kind(self._log, "logout").select("session_token", "seq")
        return checkpoint_to_parquet(
            stacked(lookup_join(bindings, self._ends(), "account"), logouts)
        )

    def _with_caller(self, requests: DataFrame, *extra_columns: str) -> DataFrame:
        """Add the token's binding as of each request as ``session``, and its owner as ``caller`` unless deleted."""
        projected = requests.select(
            "seq", "kind", "session_token", "username", "role", *extra_columns
        )
        joined = as_of(projected, self._bindings, "session_token", "session")
        is_deleted = (col("session.end_seq") < col("seq")).eqNullSafe(True)
        valid_session = when(~is_deleted, col("session"))
        return joined.withColumns(
            {"caller": valid_session["holder"], "account": valid_session["account"]}
        )


def _effective_registry_changes(permitted: DataFrame) -> DataFrame:
    """Return the stored users and the sign-ups and deletions that take effect, each with the affected ``account``."""
    kind = when(col("kind") == USER, "signup").otherwise(col("kind")).alias("kind")
    columns = ["seq", "ts", "username", "role", "user_id", "active", *logins.LOCK_STATE]
    events = filter_by_kind(permitted, USER, "signup", "delete_user").select(
        kind, *columns
    )
    is_signup = col("kind") == "signup"
    takes_effect = is_signup != col("was_taken").eqNullSafe(True)
    timeline = SkewAwareWindow.of(
        events.dropna(subset="username"), "username"
    ).with_previous("was_taken", is_signup)
    timeline = timeline.with_previous(
        "earlier", when(is_signup & takes_effect, account_key())
    )
    changes = timeline.rows.filter(takes_effect)
    return changes.select(
        *events.columns,
        when(is_signup, account_key()).otherwise(col("earlier")).alias("account"),
    )


def account_key() -> Column:
    return concat_ws(":", "seq", "username")


def requires_authorization() -> Column:
    """Return whether a request changes an account and depends on the caller's permissions."""
    kind = col("kind")
    return kind.isin("unlock", "delete_user") | (
        (kind == "signup") & col("role").eqNullSafe(ADMIN)
    )


def _denial_reason() -> Column:
    """Return the reason the ``caller`` is not authorized to make a request, or null if they are."""
    kind, caller = col("kind"), col("caller")
    is_public = kind.isin(*OPEN_KINDS) | (
        (kind == "signup") & (caller.isNull() | ~requires_authorization())
    )
    return (
        when(is_public, None)
        .when(caller.isNull(), "no_session")
        .when(~kind.isin(*SHOPPER_ACTIONS) & ~col("session.is_admin"), "not_admin")
        .when((kind == "delete_user") & (caller == col("username")), "own_account")
    )
