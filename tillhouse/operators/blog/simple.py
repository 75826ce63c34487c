"""Operators for the simple blog, which has no accounts, drafts or archive and does not trim whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from tillhouse.functions.text import empty_if_null
from tillhouse.operators.keyed import (
    delete_by_key,
    last_per_key,
    select_distinct_requests,
    lookup_join,
    filter_by_kind,
)
from tillhouse.operators.ordering.numbering import with_row_numbers, with_new_ids

DEFAULT_AUTHOR = "Admin"
TEXT_FIELDS = ["title", "content", "author"]
POST_COLUMNS = ["post_id", "create_seq", *TEXT_FIELDS, "created_at", "updated_at"]


def simple_posts(stored_posts: DataFrame) -> DataFrame:
    """Project stored posts to the simple blog schema. ``create_seq`` is set only for posts created by a request."""
    return stored_posts.withColumn("create_seq", lit(None).cast("bigint")).select(
        *POST_COLUMNS
    )


def decide_requests(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Classify creates, edits and deletes as ``ok``, ``not_found`` or ``missing_text``.

    Posts created by a request cannot be edited or deleted.
    """
    author = coalesce("author", lit(DEFAULT_AUTHOR)).alias("author")
    forms = select_distinct_requests(
        requests,
        ["create", "edit", "delete"],
        "ts",
        "kind",
        "post_id",
        "title",
        "content",
        author,
    )
    first_deletes = (
        filter_by_kind(requests, "delete")
        .groupBy("post_id")
        .agg(F.min("seq").alias("delete_seq"))
    )
    stored_posts = posts.filter(col("create_seq").isNull()).join(
        first_deletes, "post_id", "left"
    )
    kind = col("kind")
    is_missing_post = col("is_stored").isNull() | (col("delete_seq") < col("seq"))
    is_missing_text = (empty_if_null("title") == "") | (empty_if_null("content") == "")
    outcome = when((kind != "create") & is_missing_post, "not_found").when(
        (kind != "delete") & is_missing_text, "missing_text"
    )
    joined = lookup_join(
        forms,
        stored_posts.select("post_id", "delete_seq", lit(True).alias("is_stored")),
        "post_id",
    )
    return joined.select(*forms.columns, outcome.otherwise("ok").alias("outcome"))


def new_posts(accepted_requests: DataFrame, after_id: int) -> DataFrame:
    """Build posts from accepted create requests, assigning ids greater than ``after_id``."""
    created = with_new_ids(
        filter_by_kind(accepted_requests, "create").select("seq", "ts", *TEXT_FIELDS),
        "post_id",
        after_id,
    )
    timestamped = created.withColumns(
        {"create_seq": col("seq"), "created_at": col("ts"), "updated_at": col("ts")}
    )
    return timestamped.select(*POST_COLUMNS)


def apply_edits_and_deletes(
    posts: DataFrame, accepted_requests: DataFrame
) -> DataFrame:
    """Remove deleted posts and apply the latest accepted edit to each remaining post."""
    edit_columns = [*TEXT_FIELDS, "updated_at"]
    edits = filter_by_kind(accepted_requests, "edit").withColumnRenamed(
        "ts", "updated_at"
    )
    latest_edits = last_per_key(
        edits.select("post_id", "seq", struct(*edit_columns).alias("edit")), "post_id"
    )
    remaining = delete_by_key(
        posts, filter_by_kind(accepted_requests, "delete"), "post_id"
    ).join(latest_edits, "post_id", "left")
    current_values = coalesce("edit", struct(*edit_columns))
    return remaining.withColumns(
        {name: current_values[name] for name in edit_columns}
    ).select(*POST_COLUMNS)


def list_newest_first(posts: DataFrame) -> DataFrame:
    """Number all posts, newest first. Posts created by a request are identified by ``create_seq`` and sort last on ties."""
    listing = posts.withColumn(
        "post_id", when(col("create_seq").isNull(), col("post_id"))
    )
    order_by = [
        desc_nulls_last("created_at"),
        asc_nulls_last("post_id"),
        asc_nulls_last("create_seq"),
    ]
    return with_row_numbers(listing, order_by).select("position", *POST_COLUMNS)
