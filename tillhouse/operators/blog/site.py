"""End-to-end blog processing: apply sign-ups and requests with sequential semantics.

Both logs share one ``seq`` ordering. New users and posts get the next available ids, which later requests
may reference. No serial pass is needed because the dependencies are acyclic: sign-ups determine who can
create posts, creates determine what can be edited or archived, and archiving blocks later views and comments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    lit,
    max_by,
    sort_array,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.text import empty_if_null
from tillhouse.operators.accounts.signups import (
    decide_blog_signups,
    create_blog_accounts,
)
from tillhouse.operators.blog import posts as post_rules
from tillhouse.operators.blog.engagement import (
    HIT_KINDS,
    add_views,
    decide_comments,
    hit_counts,
)
from tillhouse.operators.blog.pages import live_posts
from tillhouse.operators.keyed import (
    filter_by_outcome,
    lookup_join,
    filter_by_kind,
    refused,
    stacked,
)
from tillhouse.operators.ordering.numbering import get_max_id
from tillhouse.session import checkpoint_to_parquet


@dataclass(frozen=True)
class SiteChanges:
    """Batch result: updated ``users`` and ``posts``, new ``comments``, accepted post ``forms`` and ``refusals``."""

    users: DataFrame
    posts: DataFrame
    comments: DataFrame
    forms: DataFrame
    refusals: DataFrame


def apply_site_batch(
    users: DataFrame, posts: DataFrame, auth_events: DataFrame, requests: DataFrame
) -> SiteChanges:
    """Apply a batch of sign-ups and requests to the users and posts."""
    signups = decide_blog_signups(auth_events, users)
    new_users = create_blog_accounts(signups, get_max_id("user_id", users))
    users = stacked(users, new_users.drop("seq"))
    requests = nullify_forward_references(requests, new_users, "user_id")

    creates = checkpoint_to_parquet(post_rules.decide_creates(requests, users))
    new_posts = post_rules.new_posts(
        filter_by_outcome(creates, "created"), get_max_id("post_id", posts)
    )
    posts = posts.unionByName(new_posts.drop("seq"))
    requests = nullify_forward_references(requests, new_posts, "post_id")

    edits = checkpoint_to_parquet(post_rules.decide_edits(requests, posts, users))
    deletes = checkpoint_to_parquet(post_rules.decide_deletes(requests, posts, users))
    accepted_edits = filter_by_outcome(edits, "edited")
    accepted_deletes = filter_by_outcome(deletes, "allowed")
    hits = checkpoint_to_parquet(_page_requests(requests, posts, accepted_deletes))
    comments = checkpoint_to_parquet(decide_comments(hits, posts, users))

    posts_with_views = add_views(
        post_rules.apply_edits(posts, accepted_edits), hit_counts(hits)
    )
    updated_posts = post_rules.archive_posts(posts_with_views, accepted_deletes)
    unmatched_views = (
        filter_by_kind(hits, "view").filter(col("post_id").isNull()).distinct()
    )
    rejected_by_kind = {
        "signup": refused(signups, "accepted"),
        "create": refused(creates, "created"),
        "edit": refused(edits, "edited"),
        "delete": refused(deletes, "allowed"),
        "comment": refused(comments, "accepted"),
        "view": unmatched_views.withColumn("reason", lit("not_found")),
    }
    return SiteChanges(
        users=users,
        posts=_set_updated_at(updated_posts, stacked(accepted_edits, hits)).select(
            *posts.columns
        ),
        comments=filter_by_outcome(comments, "accepted"),
        forms=stacked(filter_by_outcome(creates, "created"), accepted_edits).select(
            "seq", "category", "tags"
        ),
        refusals=stacked(
            *(
                df.select("seq", lit(kind).alias("kind"), "reason")
                for kind, df in rejected_by_kind.items()
            )
        ),
    )


def post_overview(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each post with its comment count and its tags as a comma-separated string."""
    comment_counts = comments.groupBy("post_id").agg(count("*").alias("comments"))
    return posts.join(comment_counts, "post_id", "left").withColumns(
        {
            "tags": empty_if_null(array_join(sort_array(array_distinct("tags")), ", ")),
            "comments": or_zero("comments"),
        }
    )


def nullify_forward_references(
    requests: DataFrame, new_records: DataFrame, key: str
) -> DataFrame:
    """Set ``key`` to null in requests that reference an id before it was assigned."""
    joined = lookup_join(
        requests, new_records.select(key, col("seq").alias("given_seq")), key
    )
    resolved_id = when(col("seq") <= col("given_seq"), None).otherwise(col(key))
    return joined.withColumn(key, resolved_id).drop("given_seq")


def _page_requests(
    requests: DataFrame, posts: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return view and comment requests, with ``post_id`` set to null unless the post was live at request time."""
    first_deletes = deletes.groupBy("post_id").agg(F.min("seq").alias("end_seq"))
    post_lifetimes = (
        live_posts(posts)
        .select("post_id", lit(True).alias("was_live"))
        .join(first_deletes, "post_id", "left")
    )
    hits = filter_by_kind(requests, *HIT_KINDS).select(
        "seq", "ts", "kind", "user_id", "post_id", "author", "content"
    )
    is_live = col("was_live") & (
        col("end_seq").isNull() | (col("seq") < col("end_seq"))
    )
    return (
        lookup_join(hits, post_lifetimes, "post_id")
        .withColumn("post_id", when(is_live, col("post_id")))
        .select(*hits.columns)
    )


def _set_updated_at(posts: DataFrame, events: DataFrame) -> DataFrame:
    """Set ``updated_at`` from the latest edit or hit by ``seq``, unless the post was archived after it."""
    latest_events = events.groupBy("post_id").agg(
        F.max("seq").alias("touch_seq"), max_by("ts", "seq").alias("touch_ts")
    )
    is_latest = col("touch_seq") >= coalesce("delete_seq", "touch_seq")
    updated_at = when(is_latest, col("touch_ts")).otherwise(col("updated_at"))
    return posts.join(latest_events, "post_id", "left").withColumn(
        "updated_at", updated_at
    )
