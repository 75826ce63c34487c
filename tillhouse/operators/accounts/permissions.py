"""Access control rules. An administrator is an account whose role is exactly ``admin``, active or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.operators.keyed import (
    first_per_key,
    select_distinct_requests,
    lookup_join,
    stacked,
)

ADMIN = "admin"
SHOPPER_ACTIONS = ("add", "remove", "checkout")
SHOP_ADMIN_ACTIONS = (
    "create_category",
    "delete_category",
    "add_product",
    "remove_product",
    "list_orders",
    "view_payment",
    "confirm",
)


def deduplicate_by_username(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return one account per ``username``, keeping the one with the lowest ``user_id``."""
    return first_per_key(
        accounts.select("username", "user_id", *columns), "username", order="user_id"
    )


def with_caller(
    requests: DataFrame, accounts: DataFrame, id_column: str = "user_id"
) -> DataFrame:
    """Add ``caller``, the username of the account matching ``id_column`` if there is one, and ``is_admin``.

    Accounts with a validity range, from ``seq`` to a nullable ``end_seq``, match only requests within that range.
    """
    validity_columns = ["seq", "end_seq"] if "end_seq" in accounts.columns else []
    callers = accounts.select(
        col("user_id").alias(id_column),
        struct("username", "role", *validity_columns).alias("_by"),
    )
    account, seq = col("_by"), col("seq")
    if validity_columns:
        account = when(
            (account.seq < seq) & (seq <= coalesce(account.end_seq, seq)), account
        )
    caller_columns = {
        "caller": account.username,
        "is_admin": account.role.eqNullSafe(ADMIN),
    }
    return (
        lookup_join(requests, callers, id_column)
        .withColumns(caller_columns)
        .drop("_by")
    )


def with_admin_flag(
    requests: DataFrame, accounts: DataFrame, id_column: str = "user_id"
) -> DataFrame:
    """Apply :func:`with_caller` to administrator accounts only, which keeps the join small."""
    return with_caller(requests, accounts.filter(col("role") == ADMIN), id_column)


def with_post_access(
    requests: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add the caller and their write ``access`` to the post: ``allowed`` for its owner or an administrator."""
    owners = posts.select(
        "post_id", col("author_id").alias("owner_id"), lit(True).alias("post_exists")
    )
    access = (
        when(col("caller").isNull(), "denied")
        .when(col("post_exists").isNull(), "not_found")
        .otherwise(
            _permission_outcome(col("is_admin") | (col("owner_id") == col("user_id")))
        )
    )
    joined = lookup_join(with_caller(requests, accounts), owners, "post_id")
    return joined.withColumn("access", access).drop("owner_id", "post_exists")


def is_open_signup() -> Column:
    """Return whether this is a sign-up that needs no administrator: a non-admin role, or no actor (initial setup)."""
    return (col("kind") == "signup") & (
        col("actor_id").isNull() | ~col("role").eqNullSafe(ADMIN)
    )


def may_manage_account() -> Column:
    """Return whether a sign-up, unlock or deletion is permitted for the caller identified by ``actor_id``.

    Administrators may not delete themselves.
    """
    kind, is_admin = col("kind"), col("is_admin")
    return (
        when(kind == "signup", is_admin | is_open_signup())
        .when(
            kind == "delete_user", is_admin & ~col("caller").eqNullSafe(col("username"))
        )
        .otherwise(is_admin)
    )


def audit_permissions(
    blog_requests: DataFrame,
    shop_events: DataFrame,
    auth_events: DataFrame,
    accounts: DataFrame,
    posts: DataFrame,
) -> DataFrame:
    """Return the outcome of each restricted action in the three logs, checked independently against stored tables."""
    blog = with_post_access(
        select_distinct_requests(
            blog_requests, ["dashboard", "edit", "delete"], "kind", "user_id", "post_id"
        ),
        posts,
        accounts,
    )
    shop = with_admin_flag(
        select_distinct_requests(shop_events, SHOP_ADMIN_ACTIONS, "kind", "user_id"),
        accounts,
    )
    candidate_events = auth_events.filter(
        (col("kind") != "signup") | (col("role") == ADMIN)
    )
    account_changes = select_distinct_requests(
        candidate_events,
        ["signup", "unlock", "delete_user"],
        "kind",
        "actor_id",
        "username",
        "role",
    )
    auth = with_admin_flag(account_changes, accounts, "actor_id")
    admin_only_outcome = _permission_outcome(col("is_admin"))
    return stacked(
        _to_audit_rows(
            blog,
            "blog",
            "user_id",
            when(col("kind") == "dashboard", admin_only_outcome).otherwise(
                col("access")
            ),
        ),
        _to_audit_rows(shop, "shop", "user_id", admin_only_outcome),
        _to_audit_rows(
            auth, "auth", "actor_id", _permission_outcome(may_manage_account())
        ),
    )


def _permission_outcome(is_permitted: Column) -> Column:
    return when(is_permitted, "allowed").otherwise("denied")


def _to_audit_rows(
    actions: DataFrame, source: str, actor_column: str, outcome: Column
) -> DataFrame:
    return actions.select(
        lit(source).alias("source"),
        "seq",
        "kind",
        col(actor_column).alias("actor_id"),
        outcome.alias("outcome"),
    )
