"""Post visibility, pagination and display formatting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc,
    call_function,
    col,
    concat,
    count,
    desc_nulls_last,
    greatest,
    lit,
    replace,
    sort_array,
)

from tillhouse.functions.text import capitalize, excerpt, empty_if_null
from tillhouse.functions.times import (
    format_time_12h,
    format_time_24h,
    format_date,
    timestamp_literal,
)
from tillhouse.operators.ordering.numbering import with_row_numbers

POSTS_PER_PAGE = 5
EXCERPT_LENGTH = 200


def live_posts(posts: DataFrame) -> DataFrame:
    """Return posts where ``is_deleted`` is false, excluding those where it is null."""
    return posts.filter(col("is_deleted") == lit(False))


def visible_posts(posts: DataFrame, as_of: datetime) -> DataFrame:
    """Return live posts that are published (regardless of schedule) or drafts scheduled at or before ``as_of``."""
    is_due_draft = (col("status") == "draft") & (
        col("scheduled_for") <= timestamp_literal(as_of)
    )
    return live_posts(posts).filter((col("status") == "published") | is_due_draft)


def newest_first() -> list[Column]:
    """Return the sort order for all post listings: newest first, with ties broken by ``post_id``."""
    return [desc_nulls_last("created_at"), asc("post_id")]


def page_number(position: Column, per_page: int) -> Column:
    """Return the page number for a 1-based position. Position 0 (an empty list) maps to page 1."""
    return call_function("div", greatest(position - 1, lit(0)), lit(per_page)) + 1


def paging_flags() -> list[Column]:
    """Derive ``has_prev`` and ``has_next`` from the ``page`` and ``pages`` columns."""
    return [
        (col("page") > 1).alias("has_prev"),
        (col("page") < col("pages")).alias("has_next"),
    ]


def feed_pages(posts: DataFrame, per_page: int = POSTS_PER_PAGE) -> DataFrame:
    """Paginate posts newest first, adding each post's slot on the page, excerpt and formatted date."""
    excerpt_col = excerpt("content", EXCERPT_LENGTH).alias("excerpt")
    summaries = posts.select("post_id", "created_at", "title", "author", excerpt_col)
    position = col("position")
    paginated = with_row_numbers(summaries, newest_first()).withColumns(
        {
            "page": page_number(position, per_page),
            "pages": page_number(posts.agg(count("*")).scalar(), per_page),
        }
    )
    return paginated.select(
        "post_id",
        "page",
        ((position - 1) % per_page + 1).alias("slot"),
        "pages",
        *paging_flags(),
        "title",
        "author",
        "excerpt",
        format_date(col("created_at")).alias("date_text"),
    )


def feed_page(
    posts: DataFrame, page: int = 1, per_page: int = POSTS_PER_PAGE
) -> DataFrame:
    """Return one page of posts with ``total`` and pagination columns, avoiding a full sort.

    Page numbers below 1 are clamped to 1.
    """
    page = max(page, 1)
    page_posts = (
        posts.orderBy(*newest_first()).offset((page - 1) * per_page).limit(per_page)
    )
    page_with_total = page_posts.withColumns(
        {"page": lit(page).cast("bigint"), "total": posts.agg(count("*")).scalar()}
    )
    return page_with_total.withColumn(
        "pages", page_number(col("total"), per_page)
    ).select("*", *paging_flags())


def detail_pages(posts: DataFrame) -> DataFrame:
    """Format each post for its detail page. Line feeds become ``<br>``, and HTML is not escaped."""
    created_at = col("created_at")
    scheduled_for = col("scheduled_for")
    return posts.select(
        "post_id",
        "title",
        empty_if_null("category").alias("category"),
        empty_if_null(array_join(sort_array(array_distinct("tags")), ", ")).alias(
            "tag_list"
        ),
        replace("content", lit("\n"), lit("<br>")).alias("content_html"),
        capitalize("status").alias("status_label"),
        concat(format_date(created_at), lit(" at "), format_time_12h(created_at)).alias(
            "created_text"
        ),
        concat(
            format_date(scheduled_for, "MMM dd, yyyy"),
            lit(" "),
            format_time_24h(scheduled_for),
        ).alias("schedule_text"),
        (~col("updated_at").eqNullSafe(created_at)).alias("edited"),
    )
