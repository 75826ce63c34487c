"""Resolve user deletions by administrators who may themselves have been deleted by an earlier request."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.operators.keyed import BEFORE_LOG_SEQ, lookup_join, stacked
from tillhouse.operators.ordering.components import node
from tillhouse.operators.ordering.settling import ACTUAL, ASSUMED, resolve_claims
from tillhouse.operators.ordering.slices import SLICE_COLUMN


def effective_deletions(requests: DataFrame) -> DataFrame:
    """Return the ``seq`` of each request whose ``caller`` was not deleted between ``since`` and the request.

    Each request comes from an administrator and holds another ``username`` to delete, or null if it deletes no one.
    If a deletes b, b deletes c and c deletes d, then b and d are deleted. Only requests involving a user who is both
    a caller and a target are processed sequentially.
    """
    caller_targets = (
        requests.select("caller")
        .intersect(requests.select("username"))
        .withColumn("is_both", lit(True))
    )
    flagged = lookup_join(
        lookup_join(requests, caller_targets, "caller"),
        caller_targets.toDF("username", "names_both"),
        "username",
    )
    claims = flagged.select(
        "seq",
        "caller",
        "since",
        "username",
        when(coalesce("is_both", "names_both").isNull(), True).alias("accepted"),
        lit(BEFORE_LOG_SEQ).alias(ASSUMED),
    )
    conflict_keys = [node("name", "caller"), node("name", "username")]
    resolved = resolve_claims(
        claims,
        conflict_keys,
        ["seq", "caller", "since", "username"],
        _decider,
        _with_earlier_deletion,
    )
    return resolved.filter("accepted").select("seq")


def _decider(_slice: tuple) -> Callable[..., tuple]:
    deleted_at = {}

    def decide(
        seq: int, caller: str, since: int, username: str | None, prior_deletion_seq: int
    ) -> tuple[bool]:
        caller_exists = deleted_at.get(caller, prior_deletion_seq) <= since
        if caller_exists:
            deleted_at[username] = seq
        return (caller_exists,)

    return decide


def _with_earlier_deletion(decided: DataFrame) -> DataFrame:
    """Add the ``seq`` at which each caller was last deleted in an earlier slice. The window has one row per slice."""
    deletions = decided.filter("accepted").select(
        col("username").alias("caller"), SLICE_COLUMN, "seq"
    )
    latest_per_slice = (
        stacked(deletions, decided.select("caller", SLICE_COLUMN))
        .groupBy("caller", SLICE_COLUMN)
        .agg(F.max("seq").alias("seq"))
    )
    prior_seq = F.max("seq").over(
        Window.partitionBy("caller")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_deletions = latest_per_slice.select(
        "caller", SLICE_COLUMN, coalesce(prior_seq, lit(BEFORE_LOG_SEQ)).alias(ACTUAL)
    )
    return lookup_join(decided, prior_deletions, ["caller", SLICE_COLUMN])
