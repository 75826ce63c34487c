"""View and comment metrics. Every request for a post's page counts as a hit, including comment submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.text import is_blank, strip_to_null, null_if_empty
from tillhouse.functions.times import format_time_12h, format_date
from tillhouse.operators.accounts.permissions import with_caller
from tillhouse.operators.blog.pages import live_posts, newest_first
from tillhouse.operators.keyed import (
    nullify_unless_outcome,
    counter_or_zero,
    select_distinct_requests,
    lookup_join,
    filter_by_kind,
)
from tillhouse.operators.ordering.numbering import top_rows
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import checkpoint_to_parquet

HIT_KINDS = ("view", "comment")
ANONYMOUS = "Anonymous"

# At this capacity, the sketch overestimates a post's count by at most 1/70,000 of total hits.
TRACKED_POSTS = 100_000
POPULAR_ONE_IN = 7_500
SKETCH_MERGERS = 256


def hits(requests: DataFrame) -> DataFrame:
    """Return post page requests without deduplicating them. Also supports streaming DataFrames."""
    return (
        filter_by_kind(requests, *HIT_KINDS)
        .select("seq", "ts", "kind", "post_id")
        .dropna()
    )


def hit_counts(requests: DataFrame) -> DataFrame:
    """Count deduplicated ``hits`` per requested post, with the maximum timestamp as ``last_hit_at``."""
    distinct_hits = hits(requests).drop("kind").distinct()
    return distinct_hits.groupBy("post_id").agg(
        count("*").alias("hits"), F.max("ts").alias("last_hit_at")
    )


def add_views(posts: DataFrame, counts: DataFrame) -> DataFrame:
    """Add new hits to the ``views`` and ``hits`` of live posts and set ``updated_at`` to the latest hit time."""
    joined = posts.join(counts.withColumnRenamed("hits", "new_hits"), "post_id", "left")
    new_hits = when(~col("is_deleted"), col("new_hits"))
    last_hit_at = greatest(
        "last_hit_at", when(counter_or_zero(posts, "hits") > 0, col("updated_at"))
    )
    updated_cols = {
        "hits": counter_or_zero(posts, "hits") + or_zero(new_hits),
        "views": coalesce(or_zero("views") + new_hits, "views"),
        "updated_at": when(new_hits.isNotNull(), last_hit_at).otherwise(
            col("updated_at")
        ),
    }
    return joined.withColumns(updated_cols).drop("new_hits", "last_hit_at")


def most_viewed_posts(requests: DataFrame) -> DataFrame:
    """Estimate hit counts for posts with at least roughly 1 in ``POPULAR_ONE_IN`` of all hits, duplicates included.

    Each task aggregates its rows into a fixed-size frequent-items sketch, so the shuffle size
    does not depend on the number of posts. Sketches are merged in two stages.
    """
    post_hits = filter_by_kind(requests, *HIT_KINDS).select("post_id").dropna()
    capacity = lit(TRACKED_POSTS)
    sketches = post_hits.groupBy(spark_partition_id() % SKETCH_MERGERS).agg(
        count("*").alias("hits"),
        call_function("approx_top_k_accumulate", "post_id", capacity).alias("sketch"),
    )
    # Group by a constant to handle empty input: Spark raises an error when combining zero sketches.
    merged_sketch = sketches.groupBy(lit("all")).agg(
        F.sum("hits").alias("total_hits"),
        call_function("approx_top_k_combine", "sketch", capacity).alias("sketch"),
    )
    top_k = call_function("approx_top_k_estimate", "sketch", lit(2 * POPULAR_ONE_IN))
    estimates = merged_sketch.select(
        inline(top_k).alias("post_id", "hits"), "total_hits"
    )
    return estimates.filter(col("hits") * POPULAR_ONE_IN >= col("total_hits"))


def decide_comments(
    requests: DataFrame, posts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Label comments ``accepted``, ``not_found`` or ``empty_body``, and resolve the authors of accepted ones."""
    submissions = select_distinct_requests(
        requests,
        "comment",
        "ts",
        "post_id",
        "user_id",
        "author",
        strip_to_null("content").alias("body"),
    )
    live_post_ids = live_posts(posts).select("post_id", lit(True).alias("is_live"))
    outcome = when(col("is_live").isNull(), "not_found").when(
        col("body").isNull(), "empty_body"
    )
    joined = lookup_join(with_caller(submissions, accounts), live_post_ids, "post_id")
    decided = joined.withColumn("outcome", outcome.otherwise("accepted"))
    comment_cols = {
        "user_id": when(col("caller").isNotNull(), col("user_id")),
        "author_name": coalesce(null_if_empty("author"), "caller", lit(ANONYMOUS)),
        "body": col("body"),
        "created_at": col("ts"),
    }
    return nullify_unless_outcome(decided, "accepted", comment_cols).select(
        "seq", "post_id", "outcome", *comment_cols
    )


def comment_counts(requests: DataFrame) -> DataFrame:
    """Count non-blank ``comments`` per post."""
    comments = select_distinct_requests(
        requests.filter(~is_blank("content")), "comment", "post_id"
    )
    return comments.groupBy("post_id").agg(count("*").alias("comments"))


def comment_threads(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each live post's comments, numbered oldest first, with the thread size."""
    body = strip_to_null("content").alias("body")
    comments = (
        filter_by_kind(requests, "comment")
        .select("seq", "ts", "post_id", body)
        .dropna()
    )
    threads = (
        SkewAwareWindow.of(comments, "post_id", ["ts", "seq"], distinct=True)
        .with_rank("position")
        .rows
    )
    thread_sizes = comment_counts(requests).join(
        live_posts(posts), "post_id", "left_semi"
    )
    posted_text = concat_ws(" ", format_date(col("ts")), format_time_12h(col("ts")))
    return lookup_join(threads, thread_sizes, "post_id", "inner").select(
        "post_id",
        "position",
        "seq",
        "body",
        posted_text.alias("posted_text"),
        col("comments").alias("thread_size"),
    )


def admin_dashboard(
    posts: DataFrame, requests: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the newest live posts with comment counts and site totals. Total views include archived posts."""
    live_df = live_posts(posts)
    comments = checkpoint_to_parquet(
        comment_counts(requests).join(live_df, "post_id", "left_semi")
    )
    latest_posts = top_rows(
        live_df.select("post_id", "title", "author", "status", "views", "created_at"),
        newest_first(),
        limit,
    )
    return latest_posts.join(comments, "post_id", "left").select(
        "position",
        "post_id",
        "title",
        "author",
        "status",
        "views",
        or_zero("comments").alias("comments"),
        posts.agg(count_if(~col("is_deleted"))).scalar().alias("total_posts"),
        posts.agg(or_zero(F.sum("views"))).scalar().alias("total_views"),
        comments.agg(or_zero(F.sum("comments"))).scalar().alias("total_comments"),
    )


def tag_engagement(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the post, view and comment counts and the most viewed post for each tag."""
    is_comment = (col("kind") == "comment") & ~is_blank("content")
    activity = (
        select_distinct_requests(
            requests, HIT_KINDS, "post_id", is_comment.alias("is_comment")
        )
        .groupBy("post_id")
        .agg(count("*").alias("hits"), count_if("is_comment").alias("comments"))
    )
    post_tags = posts.join(activity, "post_id", "left").select(
        explode(array_distinct(array_compact("tags"))).alias("tag"),
        "post_id",
        (or_zero("views") + or_zero("hits")).alias("views"),
        or_zero("comments").alias("comments"),
    )
    return post_tags.groupBy("tag").agg(
        count("*").alias("posts"),
        F.sum("views").alias("views"),
        F.sum("comments").alias("comments"),
        min_by("post_id", struct(-col("views"), "post_id")).alias("top_post_id"),
    )
