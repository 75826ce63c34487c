"""Authorize privileged requests: unlocks, deletions and administrator sign-ups.

The dependencies are cyclic: permissions determine who is deleted, created or unlocked, which determines which logins
succeed, which in turn determines permissions. Few usernames are involved, however, and they can be partitioned:

- A *party* is a set of usernames connected by session or reset tokens, usually just one. Its state depends only on
  which privileged requests targeting it are granted, and determines the outcome of those made with its tokens. Only
  parties that make such requests matter here.
- An *access group* (the ``circle`` column) is a connected component of parties linked by privileged requests, if it
  fits in one task. It is replayed sequentially, so a dependency chain of any length within it resolves in one pass.
  An oversized party, such as an account under attack, forms its own group and is evaluated with distributed sorts.
  In an oversized component, each party is replayed separately.

Cross-group requests are resolved by fixed-point iteration from an initial guess. Each pass reads and re-evaluates only
the groups targeted by a corrected request. A decision depends only on earlier requests, so each pass corrects at least
the earliest wrong guess, and the only fixed point is the result of processing the requests sequentially.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.functions.times import to_micros
from tillhouse.operators.accounts.lockout import Lockout
from tillhouse.operators.accounts.outlook import (
    ISSUE,
    SESSION,
    USER,
    Outlook,
    requires_authorization,
)
from tillhouse.operators.accounts.permissions import ADMIN
from tillhouse.operators.accounts.tokens import RESET_LIFETIME
from tillhouse.operators.keyed import last_per_key, lookup_join, filter_by_kind, stacked
from tillhouse.operators.ordering.components import (
    map_to_components,
    connected_components,
    node,
)
from tillhouse.operators.ordering.settling import (
    sort_and_deduplicate_groups,
    apply_decider,
)
from tillhouse.operators.ordering.slices import min_rows
from tillhouse.session import IterativeCheckpoint, saved
from tillhouse.sources.buckets import BucketedLookupTable

log = logging.getLogger(__name__)

NAMING_KINDS = (
    USER,
    SESSION,
    ISSUE,
    "login",
    "signup",
    "unlock",
    "delete_user",
    "reset_request",
)


def authorize_requests(history: DataFrame, rule: Lockout) -> DataFrame:
    """Return the ``seq`` of each authorized privileged request, given the same input rows as :class:`Outlook`."""
    events = saved(_assign_access_groups(history))
    group = col("circle")
    target = col("target")
    is_large = col("circle.is_large")
    # A sequential replay sees its own decisions. Others matter only if the target also makes privileged requests.
    is_provisional = col("asks") & target.isNotNull() & ((target != group) | is_large)
    # Large groups are expensive to compute, so always evaluate them in full and reuse their latest decisions.
    events_by_group = BucketedLookupTable(
        events.filter(target.isNotNull() | is_large), "circle"
    )
    stale_groups = events.filter(is_provisional | is_large).select("circle")
    corrections = None
    corrections_checkpoint = IterativeCheckpoint()
    decisions = None
    decisions_checkpoint = IterativeCheckpoint()
    for iteration in count(1):
        if (any_large := stale_groups.agg(F.max(is_large)).first()[0]) is None:
            break
        log.info("Pass %d over the circles whose rights are in doubt", iteration)
        evaluated = _evaluate_permissions(
            events_by_group.rows_of(stale_groups), corrections, rule, any_large
        ).withColumn("pass", lit(iteration))
        if any_large:
            decisions = decisions_checkpoint.replace(
                last_per_key(stacked(evaluated, decisions), "seq", order="pass")
            )
            evaluated = decisions.filter(col("pass") == iteration)
        mismatches = evaluated.filter(
            is_provisional & (col("deserved") != col("granted"))
        )
        mismatches = mismatches.select(
            "seq", "deserved", target.alias("circle"), "pass"
        )
        corrections = corrections_checkpoint.replace(
            last_per_key(stacked(mismatches, corrections), "seq", order="pass")
        )
        stale_groups = corrections.filter(col("pass") == iteration)
    small_group_decisions = _evaluate_permissions(
        events.filter(~is_large), corrections, rule, any_large=False
    )
    return saved(
        stacked(
            small_group_decisions,
            None if decisions is None else decisions.filter(is_large),
        )
        .filter("deserved")
        .select("seq")
    )


def _assign_access_groups(history: DataFrame) -> DataFrame:
    """Return the rows of all access groups, each with its group (``circle``) and its ``target`` group, if any.

    A privileged request has ``asks`` set in the caller's group, where it is evaluated, and is copied to the target
    group if that differs. ``granted`` holds the initial guess.
    """
    kind = col("kind")
    user_node = node("name", "username")
    session_node = node("session", "session_token")
    reset_node = node("reset", "reset_token")
    session_starts = history.filter(
        (kind == SESSION) | ((kind == "login") & col("password_ok"))
    )
    privileged_tokens = (
        history.filter(requires_authorization()).select("session_token").distinct()
    )
    edges = lookup_join(
        session_starts, privileged_tokens, "session_token", "left_semi"
    ).select(user_node, session_node)
    parties = connected_components(
        edges.union(
            filter_by_kind(history, "reset_request", ISSUE).select(
                user_node, reset_node
            )
        )
    )

    target_node = (
        when(kind.isin(*NAMING_KINDS), user_node)
        .when(kind == "logout", session_node)
        .when(kind == "reset_use", reset_node)
    )
    with_target = history.withColumn("target", target_node)
    unprivileged = map_to_components(
        with_target.filter(~requires_authorization()).dropna(subset="target"),
        "target",
        parties,
    )
    privileged = with_target.filter(requires_authorization()).withColumn(
        "circle", coalesce(session_node, node("nobody", "seq"))
    )
    privileged = saved(
        map_to_components(
            map_to_components(privileged, "target", parties), "circle", parties
        )
    )
    groups = saved(_find_access_groups(unprivileged, privileged))

    def map_to_groups(df: DataFrame, column: str, how: str) -> DataFrame:
        joined = lookup_join(df, groups.toDF(column, "_circle"), column, how)
        return joined.withColumn(column, col("_circle")).drop("_circle")

    caller_rows = map_to_groups(
        map_to_groups(privileged, "circle", "inner"), "target", "left"
    )
    target_rows = stacked(
        map_to_groups(unprivileged, "target", "inner"),
        caller_rows.filter(col("target") != col("circle")),
    )
    target_rows = target_rows.withColumns({"circle": col("target"), "asks": lit(False)})
    return stacked(target_rows, caller_rows.withColumn("asks", lit(True))).withColumn(
        "granted", kind != "delete_user"
    )


def _find_access_groups(unprivileged: DataFrame, privileged: DataFrame) -> DataFrame:
    """Return the access group (``circle``) of every ``party`` that makes a privileged request."""
    max_group_size = min_rows(unprivileged)
    size = col("size")
    party_rows = stacked(unprivileged, privileged).select(
        col("target").alias("party"), lit(False).alias("asks")
    )
    party_rows = party_rows.union(privileged.select("circle", lit(True))).groupBy(
        "party"
    )
    parties = saved(
        party_rows.agg(F.count("*").alias("size"), F.max("asks").alias("asks")).filter(
            "asks"
        )
    )

    edges = privileged.select("circle", "target")
    small_parties = parties.filter(size <= max_group_size).select("party")
    for endpoint in ("circle", "target"):
        edges = lookup_join(edges, small_parties.toDF(endpoint), endpoint, "left_semi")
    grouped = map_to_components(
        parties.withColumn("group", col("party")), "group", connected_components(edges)
    )
    with_group_size = lookup_join(
        grouped, grouped.groupBy("group").agg(F.sum(size).alias("group_size")), "group"
    )
    group_id = when(col("group_size") <= max_group_size, col("group")).otherwise(
        col("party")
    )
    return with_group_size.select(
        "party",
        struct(
            group_id.alias("leader"), (size > max_group_size).alias("is_large")
        ).alias("circle"),
    )


def _evaluate_permissions(
    events: DataFrame, corrections: DataFrame | None, rule: Lockout, any_large: bool
) -> DataFrame:
    """Evaluate the requests of complete access groups, setting ``deserved`` if authorized under the current guess."""
    if corrections is not None:
        corrected = events.join(corrections.select("seq", "deserved"), "seq", "left")
        events = corrected.withColumn("granted", coalesce("deserved", "granted")).drop(
            "deserved"
        )
    is_large = col("circle.is_large")
    output_columns = ["seq", "circle", "target", "asks", "granted", "deserved"]
    time_columns = {name: to_micros(col(name)) for name in ("ts", "locked_until")}
    small_groups = sort_and_deduplicate_groups(
        events.filter(~is_large).withColumns(time_columns),
        ["circle"],
        ["seq", "session_token", "username"],
    )
    decider_factory = partial(_AccessGroupState, rule.max_failures, rule.lock_micros)
    decisions = apply_decider(
        small_groups,
        ["circle"],
        _AccessGroupState.INPUTS,
        "deserved boolean",
        decider_factory,
    ).select(*output_columns)
    if any_large:
        large_groups = saved(events.filter(is_large))
        privileged = last_per_key(
            large_groups.filter(requires_authorization()), "seq", order="asks"
        )
        authorized = Outlook(
            saved(
                large_groups.filter(~requires_authorization()).unionByName(privileged)
            ),
            rule,
        ).deserved(col("asks"))
        large_group_decisions = privileged.join(
            authorized.withColumn("deserved", lit(True)), "seq", "left"
        )
        decisions = decisions.unionByName(
            large_group_decisions.fillna({"deserved": False}).select(*output_columns)
        )
    return decisions.filter("asks")


@dataclass
class _Account:
    name: str
    is_admin: bool
    usable: bool = True
    failures: int = 0
    lock_end: int | None = None


class _AccessGroupState:
    """Track the accounts, sessions and reset tokens of one access group during sequential replay."""

    INPUTS = """
        kind asks granted session_token username role ts password_ok reset_token active failed_attempts locked_until
    """.split()

    def __init__(self, max_failures: int, lock_micros: int, _key: tuple) -> None:
        self._max_failures = max_failures
        self._lock_micros = lock_micros
        self._accounts = {}
        self._sessions = {}
        self._issues = {}

    def __call__(
        self,
        kind: str,
        asks: bool,
        granted: bool,
        session_token: int,
        name: str,
        role: str,
        *args,
    ) -> tuple[bool]:
        if asks:
            granted = self._has_right(kind, session_token, name)
        if granted:
            self._apply(kind, session_token, name, role, *args)
        return (granted,)

    def _has_right(
        self, kind: str, session_token: int | None, name: str | None
    ) -> bool:
        caller = self._sessions.get(session_token)
        if (
            session_token is None
            or caller is None
            or self._accounts.get(caller.name) is not caller
        ):
            return kind == "signup"
        return caller.is_admin and not (kind == "delete_user" and caller.name == name)

    def _apply(
        self,
        kind,
        session_token,
        name,
        role,
        at,
        password_ok,
        reset_token,
        active,
        failures,
        lock_end,
    ) -> None:
        account = self._accounts.get(name)
        if kind in (USER, "signup") and name is not None and not account:
            self._accounts[name] = _Account(
                name, role == ADMIN, active is not False, failures or 0, lock_end
            )
        elif kind == "delete_user":
            self._accounts.pop(name, None)
        elif kind == "logout":
            self._sessions.pop(session_token, None)
        elif kind == SESSION or (
            kind == "login" and account and self._logs_in(account, at, password_ok)
        ):
            self._sessions[session_token] = account
        elif kind == ISSUE or (kind == "reset_request" and account):
            self._issues[reset_token] = name, at + RESET_LIFETIME // timedelta(
                microseconds=1
            )
        elif kind == "unlock" and account:
            account.failures, account.lock_end = 0, None
        elif kind == "reset_use" and reset_token in self._issues:
            name, expires_at = self._issues[reset_token]
            if at <= expires_at and (account := self._accounts.get(name)):
                account.failures, account.lock_end = 0, None
                del self._issues[reset_token]

    def _logs_in(self, account: _Account, at: int, password_ok: bool | None) -> bool:
        if not account.usable or (
            account.lock_end is not None and at < account.lock_end
        ):
            return False
        account.failures += 1
        if password_ok or account.failures >= self._max_failures:
            account.failures, account.lock_end = 0, (
                None if password_ok else at + self._lock_micros
            )
        return bool(password_ok)
