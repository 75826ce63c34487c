"""Sign-up validation. The blog requires a unique username and email; the shop only a unique username."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from tillhouse.functions.text import empty_if_null, stripped
from tillhouse.operators.accounts.permissions import (
    ADMIN,
    may_manage_account,
    with_admin_flag,
)
from tillhouse.operators.keyed import (
    BEFORE_LOG_SEQ,
    filter_by_outcome,
    select_distinct_requests,
    lookup_join,
    stacked,
)
from tillhouse.operators.ordering.components import node
from tillhouse.operators.ordering.numbering import with_new_ids
from tillhouse.operators.ordering.settling import ACTUAL, ASSUMED, resolve_claims
from tillhouse.operators.ordering.slices import SLICE_COLUMN
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import checkpoint_to_parquet

ROLES = (ADMIN, "customer", "support", "fulfillment")
DEFAULT_ROLE = "customer"
UNIQUE_FIELDS = ("username", "email")


def normalize_role(role: Column) -> Column:
    """Replace a null or unknown role with the default role."""
    return when(role.isin(*ROLES), role).otherwise(DEFAULT_ROLE)


def decide_blog_signups(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign each sign-up an outcome: ``accepted``, ``missing_field``, ``mismatch`` or ``taken``.

    The result matches sequential processing. A rejected sign-up reserves neither its username nor
    its email, so given (a, x), (a, y) and (b, y), the first and third are accepted. If there are
    no existing accounts, the first accepted user becomes the administrator.
    """
    cleaned_cols = [
        empty_if_null(stripped(field)).alias(field) for field in UNIQUE_FIELDS
    ]
    is_incomplete = (
        (col("username") == "")
        | (col("email") == "")
        | ~col("password_given").eqNullSafe(True)
    )
    validation_error = when(is_incomplete, "missing_field").when(
        ~col("confirm_ok").eqNullSafe(True), "mismatch"
    )
    signups = select_distinct_requests(
        events, "signup", "ts", *cleaned_cols, "password_given", "confirm_ok"
    ).select("seq", "ts", *UNIQUE_FIELDS, validation_error.alias("outcome"))
    claims = _prescreen_claims(
        signups.filter(col("outcome").isNull()).drop("outcome"), accounts
    )
    claims = claims.withColumn(ASSUMED, lit(False))
    key_nodes = [node(field, field) for field in UNIQUE_FIELDS]
    resolved = resolve_claims(
        claims, key_nodes, UNIQUE_FIELDS, _decider, _with_earlier_conflict
    )

    admin_seq = (
        resolved.filter("accepted").agg(F.min("seq")).first()[0]
        if accounts.isEmpty()
        else None
    )
    outcome = when(col("accepted"), "accepted").otherwise("taken").alias("outcome")
    outcomes = resolved.select("seq", "ts", *UNIQUE_FIELDS, outcome).unionByName(
        signups.dropna(subset="outcome")
    )
    return outcomes.withColumn("is_admin", col("seq").eqNullSafe(lit(admin_seq)))


def create_blog_accounts(signups: DataFrame, after_id: int) -> DataFrame:
    """Create an account for each accepted blog sign-up."""
    return create_accounts(
        filter_by_outcome(signups, "accepted").withColumn(
            "role", when(col("is_admin"), ADMIN)
        ),
        after_id,
    )


def create_accounts(signups: DataFrame, after_id: int) -> DataFrame:
    """Create accounts with IDs greater than ``after_id``, keeping the ``seq`` of each sign-up."""
    return with_new_ids(
        signups.select("seq", "ts", "username", "email", "role"), "user_id", after_id
    ).select(
        "seq",
        "user_id",
        "username",
        "email",
        normalize_role(col("role")).alias("role"),
        lit(True).alias("active"),
        lit(0).cast("bigint").alias("failed_attempts"),
        col("ts").alias("created_at"),
    )


def registry_requests(events: DataFrame) -> DataFrame:
    """Return the shop's deduplicated sign-up and user deletion requests."""
    return select_distinct_requests(
        events,
        ["signup", "delete_user"],
        "ts",
        "kind",
        "username",
        "email",
        "role",
        "actor_id",
    )


def with_permission(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Add a ``permitted`` flag to each registry request, looking up administrators in ``staff``."""
    flagged_requests = with_admin_flag(requests, staff, "actor_id")
    return flagged_requests.select(
        *requests.columns, may_manage_account().alias("permitted")
    )


def decide_registry(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Assign outcomes, in log order, to sign-ups and deletions that have a ``permitted`` flag.

    A username is always registered after a permitted sign-up and available after a permitted deletion, even if
    the request was a no-op. Each outcome therefore follows from the previous permitted request for that username.
    """
    existing_users = users.select("username").withColumns(
        {"seq": lit(BEFORE_LOG_SEQ), "kind": lit("signup"), "permitted": lit(True)}
    )
    event_log = stacked(checkpoint_to_parquet(requests), existing_users)

    is_signup = col("kind") == "signup"
    is_permitted = col("permitted")
    missing_username = col("username").isNull()
    window = SkewAwareWindow.of(event_log, "username").with_previous(
        "registered", when(is_permitted & ~missing_username, is_signup)
    )
    outcome = (
        when(is_signup & missing_username, "invalid")
        .when(~is_permitted, "denied")
        .when(is_signup, when(col("registered"), "taken").otherwise("registered"))
        .otherwise(when(col("registered"), "deleted").otherwise("absent"))
    )
    decided = window.rows.filter(col("seq") > BEFORE_LOG_SEQ).select(
        *requests.columns, outcome.alias("outcome")
    )
    return decided.drop("permitted")


def drop_deleted_users(users: DataFrame, decided: DataFrame) -> DataFrame:
    """Drop users whose username was deleted after their sign-up. Users with a null ``seq`` predate the log."""
    deletions = (
        filter_by_outcome(decided, "deleted")
        .groupBy("username")
        .agg(F.max("seq").alias("delete_seq"))
    )
    is_retained = col("delete_seq").isNull() | (col("delete_seq") < col("seq"))
    return (
        users.join(deletions, "username", "left")
        .filter(is_retained)
        .select(*users.columns)
        .drop("seq")
    )


def _prescreen_claims(claims: DataFrame, accounts: DataFrame) -> DataFrame:
    """Set ``accepted`` for claims whose outcome does not depend on order.

    It is false if the claim conflicts with an existing account, true if it has no conflicts, and null otherwise.
    """
    screened = claims
    for field in UNIQUE_FIELDS:
        field_values = stacked(claims.select(field, "seq"), accounts.select(field))
        is_available = when(count("seq") < count("*"), False).when(
            count("*") == 1, True
        )
        screened = lookup_join(
            screened,
            field_values.groupBy(field).agg(is_available.alias(f"free_{field}")),
            field,
        )
    return screened.select(
        *claims.columns, (col("free_username") & col("free_email")).alias("accepted")
    )


def _decider(_slice: tuple) -> Callable[..., tuple]:
    """Return a function that accepts a sign-up unless it conflicts with one accepted in this or an earlier slice."""
    usernames, emails = set(), set()

    def decide(username: str, email: str, has_earlier_conflict: bool) -> tuple[bool]:
        if has_earlier_conflict or username in usernames or email in emails:
            return (False,)
        usernames.add(username)
        emails.add(email)
        return (True,)

    return decide


def _with_earlier_conflict(decided: DataFrame) -> DataFrame:
    """Flag sign-ups that conflict with one accepted in an earlier slice."""
    joined = decided
    for field in UNIQUE_FIELDS:
        first_slices = (
            decided.filter("accepted")
            .groupBy(field)
            .agg(F.min(SLICE_COLUMN).alias(f"{field}_slice"))
        )
        joined = lookup_join(joined, first_slices, field)
    has_earlier_conflict = least(
        *(f"{field}_slice" for field in UNIQUE_FIELDS), SLICE_COLUMN
    ) < col(SLICE_COLUMN)
    return joined.withColumn(ACTUAL, has_earlier_conflict)
