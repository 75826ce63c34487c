"""Point-in-time feeds and dashboards, reflecting all creates, edits and deletes before each request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    least,
    lit,
    stack,
    struct,
    try_multiply,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.text import ascii_lower, is_blank, empty_if_null
from tillhouse.operators.accounts.permissions import with_admin_flag
from tillhouse.operators.blog import posts as post_rules
from tillhouse.operators.blog.engagement import HIT_KINDS
from tillhouse.operators.blog.pages import POSTS_PER_PAGE, live_posts, newest_first
from tillhouse.operators.blog.schedules import TIME_BUCKET, ScheduleBuckets
from tillhouse.operators.blog.search import (
    TEXTS,
    feed_requests,
    collect_ordered_ids,
    match_terms,
)
from tillhouse.operators.blog.site import nullify_forward_references
from tillhouse.operators.keyed import (
    BEFORE_LOG_SEQ,
    filter_by_outcome,
    select_distinct_requests,
    lookup_join,
    filter_by_kind,
    prevent_broadcast,
    stacked,
)
from tillhouse.operators.ordering.numbering import with_row_numbers
from tillhouse.operators.ordering.ranking import pages_as_of
from tillhouse.operators.ordering.timeline import SkewAwareWindow, as_of
from tillhouse.session import checkpoint_to_parquet, saved


class PostHistory:
    """Change history, built from a request log, of every post that is live at some point.

    Attributes:
        lives: One row per post, with its ``position`` in the shared listing order and its initial ``views``.
            The post is live from ``seq`` until ``end_seq``, which is null if it is never deleted.
        versions: Each post's title, content, status and schedule as stored or created and after each edit.
            A version is valid from ``seq`` until ``end_seq``, if set.
    """

    def __init__(
        self, requests: DataFrame, stored_posts: DataFrame, accounts: DataFrame
    ) -> None:
        creates = filter_by_outcome(
            post_rules.decide_creates(requests, accounts), "created"
        )
        created_posts = post_rules.new_posts(
            creates, stored_posts.agg(or_zero(F.max("post_id"))).first()[0]
        )
        posts = live_posts(
            stored_posts.withColumn("seq", lit(BEFORE_LOG_SEQ)).unionByName(
                created_posts
            )
        )
        change_requests = nullify_forward_references(
            filter_by_kind(requests, "edit", "delete"), created_posts, "post_id"
        )
        deletes = filter_by_outcome(
            post_rules.decide_deletes(change_requests, posts, accounts), "allowed"
        )
        ranked = with_row_numbers(
            posts.select("post_id", "seq", "created_at", "views"), newest_first()
        )
        first_deletes = deletes.groupBy("post_id").agg(F.min("seq").alias("end_seq"))
        self.lives = saved(ranked.join(first_deletes, "post_id", "left"))

        edits = filter_by_outcome(
            post_rules.decide_edits(change_requests, posts, accounts), "edited"
        )
        revisions = saved(
            stacked(posts, edits).select(
                "post_id", "seq", *TEXTS, "status", "scheduled_for"
            )
        )
        status_updates = revisions.select("post_id", "seq", "status")
        statuses = (
            SkewAwareWindow.of(status_updates, "post_id")
            .with_previous("kept_status", col("status"))
            .rows
        )
        intervals = (
            SkewAwareWindow.of(statuses, "post_id", [bitwise_not("seq")])
            .with_previous("next_seq", col("seq"))
            .rows
        )
        ranked_intervals = lookup_join(
            intervals.drop("status"),
            self.lives.select("post_id", "position", "end_seq"),
            "post_id",
        )
        versions = (
            prevent_broadcast(revisions)
            .join(ranked_intervals, ["post_id", "seq"])
            .withColumns(
                {
                    "status": coalesce("status", "kept_status"),
                    "end_seq": least("next_seq", "end_seq"),
                }
            )
        )
        self.versions = versions.filter(
            col("end_seq").isNull() | (col("seq") < col("end_seq"))
        )


def replay_feeds(
    requests: DataFrame, history: PostHistory, per_page: int = POSTS_PER_PAGE
) -> DataFrame:
    """Return the match count and page of post IDs for each feed request, using the posts visible at that point."""
    queries = checkpoint_to_parquet(feed_requests(requests, "ts"))
    is_scheduled = (col("status") == "draft") & col("scheduled_for").isNotNull()
    eligible_versions = history.versions.filter(
        is_scheduled | (col("status") == post_rules.PUBLISHED)
    )
    version_cols = {
        "due": when(is_scheduled, col("scheduled_for")),
        "post_id": struct("post_id", "seq"),
    }
    versions = saved(
        eligible_versions.withColumns(version_cols).select(
            *version_cols, "position", "seq", "end_seq", *TEXTS
        )
    )

    # Carry the version columns along with the text. Spark estimates the size of the matches from their
    # unexploded arrays, so it would broadcast them if they were joined back to the versions afterwards.
    texts = versions.withColumns({name: ascii_lower(name) for name in TEXTS})
    matches = match_terms(queries.select("term").distinct(), texts).withColumn(
        "weight", lit(1)
    )
    buckets = ScheduleBuckets(queries, versions)
    offset = try_multiply(col("page") - 1, lit(per_page))
    pages = pages_as_of(
        buckets.requests.withColumn("skip", offset),
        buckets.stocked(matches),
        ["term", TIME_BUCKET],
        per_page,
    )

    page_posts = lookup_join(
        pages.shown, history.lives.select("position", "post_id"), "position"
    )
    page_post_ids = page_posts.groupBy("seq").agg(
        collect_ordered_ids("rank").alias("post_ids")
    )
    responses = queries.join(pages.totals, "seq", "left").join(
        page_post_ids, "seq", "left"
    )
    return responses.select(
        "seq",
        "page",
        or_zero("total").alias("total"),
        empty_if_null("post_ids").alias("post_ids"),
    )


def replay_dashboards(
    requests: DataFrame,
    stored_posts: DataFrame,
    accounts: DataFrame,
    history: PostHistory,
    limit: int = 10,
) -> DataFrame:
    """Return the newest live posts and site totals as of each dashboard request made by an administrator."""
    admin_requests = with_admin_flag(
        select_distinct_requests(requests, "dashboard", "user_id"), accounts
    ).filter("is_admin")
    queries = checkpoint_to_parquet(admin_requests.select("seq"))
    lifetimes = history.lives
    paging_cols = {"list": lit(0), "skip": lit(0), "weight": lit(1)}
    pages = pages_as_of(
        queries.withColumns(paging_cols),
        lifetimes.withColumns(paging_cols),
        "list",
        limit,
    )
    latest_posts = saved(
        lookup_join(
            pages.shown, lifetimes.select("position", "post_id"), "position"
        ).drop("position")
    )

    is_comment = (
        ((col("kind") == "comment") & ~is_blank("content"))
        .cast("int")
        .alias("new_comments")
    )
    intervals = lifetimes.select("post_id", col("seq").alias("start_seq"), "end_seq")
    hits_with_intervals = lookup_join(
        select_distinct_requests(requests, HIT_KINDS, "post_id", is_comment),
        intervals,
        "post_id",
    )
    valid_hits = hits_with_intervals.filter(
        col("seq").between(col("start_seq"), coalesce("end_seq", "seq"))
    )
    hits = saved(
        valid_hits.select("seq", "post_id", lit(1).alias("new_views"), "new_comments")
    )

    initial_views = lifetimes.select("post_id", "seq", col("views").alias("new_views"))
    post_deltas = stacked(initial_views, hits).join(
        latest_posts.select("post_id").distinct(), "post_id", "left_semi"
    )
    post_totals = _with_running_totals(
        latest_posts,
        post_deltas.withColumn(
            "new_readings", col("new_views").isNotNull().cast("int")
        ),
        "post_id",
    )
    post_metadata = history.versions.select("post_id", "seq", "title", "status")
    post_snapshots = as_of(
        checkpoint_to_parquet(post_totals), post_metadata, "post_id", "post"
    )

    post_count_deltas = lifetimes.select(
        stack(lit(2), "seq", lit(1), "end_seq", lit(-1)).alias("seq", "new_posts")
    ).dropna()
    stored_views = stored_posts.select(
        lit(BEFORE_LOG_SEQ).alias("seq"), col("views").alias("new_views")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("new_posts", "new_views"))
    totals = _with_running_totals(
        queries,
        stacked(
            stacked(post_count_deltas, stored_views).groupBy("seq").agg(*sum_exprs),
            hits.drop("post_id"),
        ),
    )
    site_totals = totals.select(
        "seq",
        *(col(name).alias(f"total_{name}") for name in ("posts", "views", "comments")),
    )
    position = (col("rank") + 1).alias("position")
    views = when(col("readings") > 0, col("views")).alias("views")
    dashboard_rows = post_snapshots.select(
        "seq", position, "post_id", "post.title", "post.status", views, "comments"
    )
    return dashboard_rows.join(site_totals, "seq")


def _with_running_totals(
    requests: DataFrame, deltas: DataFrame, *partition_cols: str
) -> DataFrame:
    """For each ``new_x`` column in ``deltas``, add a running total ``x`` of the values preceding each request."""
    window = SkewAwareWindow.of(
        stacked(deltas, requests.withColumn("is_request", lit(True))), partition_cols
    )
    delta_cols = [name for name in deltas.columns if name.startswith("new_")]
    for name in delta_cols:
        window = window.with_total(name.removeprefix("new_"), col(name))
    return window.rows.filter("is_request").drop("is_request", *delta_cols)
