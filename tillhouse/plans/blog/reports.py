"""Pages and reports built from the stored posts and the request log."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.blog import engagement, history, pages, search
from tillhouse.operators.blog.index import SearchIndex, word_postings
from tillhouse.session import saved
from tillhouse.sources.output import Output, append, indexed, replace
from tillhouse.sources.tables import (
    DEFAULT_STORED_AT,
    read_table,
    read_tables,
    repartition_if_few_files,
    list_table_files,
)


def blog_home_feed(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_STORED_AT,
    per_page: int = pages.POSTS_PER_PAGE,
) -> DataFrame:
    """Build every page of the public feed: the visible posts, newest first, with excerpts."""
    return pages.feed_pages(
        pages.visible_posts(read_table(spark, data_dir, "blog_posts"), as_of), per_page
    )


def post_feed_page(
    spark: SparkSession,
    data_dir: str,
    term: str = "",
    page: int = 1,
    as_of: datetime = DEFAULT_STORED_AT,
    per_page: int = pages.POSTS_PER_PAGE,
) -> DataFrame:
    """Return one page of the visible posts matching ``term`` for a single feed or search request."""
    matches = search.search_posts(
        pages.visible_posts(read_table(spark, data_dir, "blog_posts"), as_of), term
    )
    return pages.feed_page(
        matches.select("post_id", "title", "author", "created_at"), page, per_page
    )


def blog_search_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_STORED_AT,
    per_page: int = pages.POSTS_PER_PAGE,
) -> DataFrame:
    """Return the match count, pagination details and page of posts for every logged feed or search request."""
    requests, posts = read_tables(spark, data_dir, "blog_requests", "blog_posts")
    return search.answer_feed_requests(
        requests,
        repartition_if_few_files(pages.visible_posts(posts, as_of), "post_id"),
        per_page,
    )


def blog_indexed_search(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = DEFAULT_STORED_AT,
    per_page: int = pages.POSTS_PER_PAGE,
) -> DataFrame:
    """Serve new feed and search requests from a persisted inverted index and append the results to ``answers``.

    The index consists of ``words``, ``postings`` and ``texts``. It is rebuilt only if the posts' files or ``as_of``
    have changed; otherwise the posts table is not read.
    """
    output = Output(spark, out)
    current_files = list_table_files(spark, data_dir, "blog_posts")
    indexed_files = output.get("indexed_files", current_files.limit(0))
    if (
        output.notes.get("as_of") != str(as_of)
        or not current_files.exceptAll(indexed_files)
        .union(indexed_files.exceptAll(current_files))
        .isEmpty()
    ):
        posts = repartition_if_few_files(
            pages.visible_posts(read_table(spark, data_dir, "blog_posts"), as_of),
            "post_id",
        )
        texts = saved(search.with_max_text_length(search.prepare_search_texts(posts)))
        postings = saved(word_postings(texts))
        output.publish(
            notes={"as_of": str(as_of)},
            indexed_files=replace(current_files),
            words=replace(postings.select("word").distinct()),
            postings=indexed(postings, "word"),
            texts=indexed(texts, "post_id"),
        )
    index = SearchIndex(
        output.read("words"),
        partial(output.read, "postings"),
        partial(output.read, "texts"),
    )
    new_requests = saved(
        output.unseen(
            search.feed_requests(*output.inputs(data_dir, "blog_requests")),
            seen="answers",
        )
    )
    matches = index.matches(new_requests.select("term").distinct())
    output.publish(
        answers=append(search.paginate_matches(new_requests, matches, per_page))
    )
    return output.read("answers")


def post_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every non-deleted post for display, with its category, tags, dates and line breaks."""
    return pages.detail_pages(
        pages.live_posts(read_table(spark, data_dir, "blog_posts"))
    )


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comment thread for each non-deleted post, oldest comment first."""
    return engagement.comment_threads(
        *read_tables(spark, data_dir, "blog_requests", "blog_posts")
    )


def blog_admin_dashboard(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return blog-wide totals and the latest posts with their view and comment counts."""
    return engagement.admin_dashboard(
        *read_tables(spark, data_dir, "blog_posts", "blog_requests"), count
    )


def blog_feed_replay(
    spark: SparkSession, data_dir: str, per_page: int = pages.POSTS_PER_PAGE
) -> DataFrame:
    """Return point-in-time results for every feed or search request, reflecting prior creates, edits and deletes."""
    requests, posts, accounts = read_tables(
        spark, data_dir, "blog_requests", "blog_posts", "accounts"
    )
    return history.replay_feeds(
        requests, history.PostHistory(requests, posts, accounts), per_page
    )


def blog_dashboard_replay(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the point-in-time totals and latest posts for every dashboard request by an administrator."""
    tables = read_tables(spark, data_dir, "blog_requests", "blog_posts", "accounts")
    return history.replay_dashboards(*tables, history.PostHistory(*tables), count)


def tag_engagement(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_STORED_AT
) -> DataFrame:
    """Aggregate the views and comments of visible posts by tag."""
    posts, requests = read_tables(spark, data_dir, "blog_posts", "blog_requests")
    return engagement.tag_engagement(pages.visible_posts(posts, as_of), requests)


def approx_most_viewed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most viewed posts in a single pass, with a count error below 1 per 10,000 hits."""
    return engagement.most_viewed_posts(read_table(spark, data_dir, "blog_requests"))
