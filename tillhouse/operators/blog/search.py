"""Post search for a single term or for all terms in a request log.

A post matches if its title or content contains the term. In a term, ``%`` matches any sequence
of characters and ``_`` matches exactly one. Matching is case-insensitive for ASCII letters only.

Terms and posts are never cross joined. Every match contains its term's anchor (the longest literal
substring), so each text is scanned once for anchors and only those candidates are verified.
Wildcard-only terms have no anchor and match on text length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    min_by,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    repeat,
    replace,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.text import WHITE_SPACE, ascii_lower, empty_if_null, stripped
from tillhouse.functions.times import to_micros
from tillhouse.operators.blog.pages import POSTS_PER_PAGE, page_number, paging_flags
from tillhouse.operators.keyed import (
    select_distinct_requests,
    lookup_join,
    filter_by_kind,
    stacked,
)
from tillhouse.operators.ordering.slices import skew_detection_scope
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import saved

# Maximum total length of the terms to broadcast. Above this, terms are joined to posts on n-grams.
BROADCAST_CHARACTERS = 2_000_000
GRAM_LENGTH = 4

# Row and term length limits for the initial sample. It usually covers all terms, which avoids a separate size aggregation.
GLANCE_TERMS, GLANCE_CHARACTERS = 10_000, 199

TEXTS = ("title", "content")

# Matches are counted in time buckets of 2**PERIOD_BITS microseconds (about 13 days).
PERIOD_BITS = 40


def search_posts(posts: DataFrame, term: str) -> DataFrame:
    """Return the posts that match a term. A blank term matches all posts."""
    if not term.strip(WHITE_SPACE):
        return posts
    pattern = _term_to_regex(_normalize_search_term(lit(term)))
    return posts.filter(
        regexp_like(ascii_lower("title"), pattern)
        | regexp_like(ascii_lower("content"), pattern)
    )


def feed_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return distinct feed requests with ``term`` normalized and ``page`` clamped to at least 1."""
    page = greatest("page", lit(1)).alias("page")
    return select_distinct_requests(
        requests,
        "feed",
        _normalize_search_term(col("term")).alias("term"),
        page,
        *columns,
    )


def collect_ordered_ids(order_by: str) -> Column:
    """Aggregate post ids into a comma-separated string, sorted by ``order_by``."""
    return array_join(
        sort_array(collect_list(struct(order_by, "post_id"))).post_id.cast(
            "array<string>"
        ),
        ",",
    )


def prepare_search_texts(posts: DataFrame) -> DataFrame:
    """Return each post's lowercased title and content, with an ``age`` key that sorts newest first."""
    age = coalesce(-to_micros(col("created_at")), lit(2**63 - 1)).alias("age")
    return posts.select(
        "post_id", age, *(ascii_lower(name).alias(name) for name in TEXTS)
    )


def answer_feed_requests(
    requests: DataFrame,
    posts: DataFrame,
    per_page: int = POSTS_PER_PAGE,
    broadcast_limit: int = BROADCAST_CHARACTERS,
) -> DataFrame:
    """Return the match count, pagination fields and requested page of post ids for each feed request."""
    terms = (
        filter_by_kind(requests, "feed")
        .select(_normalize_search_term(col("term")).alias("term"))
        .distinct()
    )
    with skew_detection_scope(posts):
        return paginate_matches(
            feed_requests(requests),
            match_terms(terms, prepare_search_texts(posts), broadcast_limit),
            per_page,
        )


def paginate_matches(
    requests: DataFrame, matches: DataFrame, per_page: int = POSTS_PER_PAGE
) -> DataFrame:
    """Build paginated results from :func:`feed_requests` output and materialized matches that include the post's ``age``.

    Matches are counted by term and post creation time bucket using map-side aggregation. The counts identify
    the buckets that overlap a requested page, and only the matches in those buckets are shuffled and ranked.
    """
    matches = matches.withColumn("period", shiftright("age", PERIOD_BITS))
    match_count = col("count")
    term_window = Window.partitionBy("term")
    count_columns = {
        "newer": F.sum(match_count).over(term_window.orderBy("period")) - match_count,
        "total": F.sum(match_count).over(term_window),
    }
    buckets = matches.groupBy("term", "period").count().withColumns(count_columns)
    first_page, last_page = (
        page_number(col("newer") + offset, per_page) for offset in (1, match_count)
    )
    overlaps_page = col("page").between(first_page, last_page).alias("holds_page")
    page_buckets = (
        requests.select("term", "page")
        .distinct()
        .join(buckets, "term")
        .select("*", overlaps_page)
    )
    required_buckets = saved(
        page_buckets.filter(col("holds_page") | (col("newer") == 0))
    )

    buckets_to_rank = (
        required_buckets.filter("holds_page")
        .select("term", "period", "newer")
        .distinct()
    )
    candidates = lookup_join(matches, buckets_to_rank, ["term", "period"], "inner")
    ranked = (
        SkewAwareWindow.of(candidates, ["term", "period"], ["age", "post_id"])
        .with_rank("rank")
        .rows
    )
    numbered = ranked.withColumn("position", col("newer") + col("rank"))
    by_page = numbered.groupBy(
        "term", page_number(col("position"), per_page).alias("page")
    )
    pages = by_page.agg(collect_ordered_ids("position").alias("post_ids"))

    page_results = (
        required_buckets.filter(col("newer") == 0)
        .select("term", "page", "total")
        .join(pages, ["term", "page"], "left")
    )
    responses = lookup_join(requests, page_results, ["term", "page"]).withColumn(
        "total", or_zero("total")
    )
    return responses.withColumn("pages", page_number(col("total"), per_page)).select(
        "seq",
        "page",
        "total",
        "pages",
        *paging_flags(),
        empty_if_null("post_ids").alias("post_ids"),
    )


def match_terms(
    terms: DataFrame, texts: DataFrame, broadcast_limit: int = BROADCAST_CHARACTERS
) -> DataFrame:
    """Return one row per distinct ``term`` from :func:`feed_requests` and matching post. Texts must be lowercased.

    The search runs once, eagerly. Each post's matching terms are materialized without its text, so rereads are cheap.
    """
    term = col("term")
    anchor = longest(split("term", "[%_]"))
    parsed_terms = terms.select(
        term,
        anchor.alias("anchor"),
        when(term != anchor, _term_to_regex(term)).alias("pattern"),
    )
    if (
        collected_terms := _collect_terms_within_limit(parsed_terms, broadcast_limit)
    ) is not None:
        terms_per_post = saved(
            texts.withColumn(
                "term", _match_broadcast_terms(terms.sparkSession, collected_terms)
            ).drop(*TEXTS)
        )
        return terms_per_post.withColumn("term", explode("term"))
    candidates = _join_by_ngrams(
        saved(parsed_terms.filter(col("anchor") != "").drop("pattern")), texts
    )
    matches = candidates.filter((term == col("anchor")) | matches_pattern())
    return saved(
        stacked(matches, matches_by_length(terms, with_max_text_length(texts))).drop(
            "anchor", "longest", *TEXTS
        )
    )


def longest(strings: Column) -> Column:
    """Return the longest string in an array."""
    return array_max(
        transform(strings, lambda text: struct(F.length(text), text.alias("text")))
    ).text


def with_max_text_length(texts: DataFrame) -> DataFrame:
    """Add ``longest``, the greater of each post's title and content lengths."""
    return texts.withColumn("longest", greatest(*map(F.length, TEXTS)))


def matches_pattern() -> Column:
    """Return whether a row's title or content matches its ``term``."""
    return regexp_like("title", _term_to_regex(col("term"))) | regexp_like(
        "content", _term_to_regex(col("term"))
    )


def matches_by_length(terms: DataFrame, posts_with_length: DataFrame) -> DataFrame:
    """Return one row per post from :func:`with_max_text_length` and wildcard-only ``term`` it is long enough to match."""
    # Safe to collect: n distinct lengths require about n * n / 2 characters across all terms.
    lengths = (
        terms.filter(col("term").rlike(r"\A_*+\z"))
        .agg(collect_set(F.length("term")))
        .first()[0]
    )
    matching_lengths = F.filter(
        lit(lengths).cast("array<int>"), lambda length: length <= col("longest")
    )
    matches = posts_with_length.withColumn(
        "term",
        explode(transform(matching_lengths, lambda length: repeat(lit("_"), length))),
    )
    return matches if lengths else matches.limit(0)


def _collect_terms_within_limit(terms: DataFrame, max_chars: int) -> list[Row] | None:
    """Collect all terms to the driver, or return None if their total size exceeds ``max_chars``."""
    length = F.length("term")
    sample = (
        terms.select(when(length <= GLANCE_CHARACTERS, struct("*")))
        .limit(GLANCE_TERMS)
        .collect()
    )
    sampled_terms = [row for (row,) in sample]
    if len(sampled_terms) < GLANCE_TERMS and all(sampled_terms):
        return (
            sampled_terms
            if sum(len(row.term) + 1 for row in sampled_terms) <= max_chars
            else None
        )
    return (
        terms.collect()
        if terms.agg(F.sum(length + 1)).first()[0] <= max_chars
        else None
    )


def _normalize_search_term(raw_term: Column) -> Column:
    """Trim and lowercase a term. A wildcard-only term keeps just its ``_`` characters, which give the minimum length."""
    term = ascii_lower(empty_if_null(stripped(raw_term)))
    return when(term.rlike(r"\A[%_]*+\z"), replace(term, lit("%"))).otherwise(term)


def _combined_text() -> Column:
    """Concatenate title and content with a separator that cannot occur in an anchor."""
    return concat_ws("%", *TEXTS)


def _term_to_regex(term: Column) -> Column:
    """Convert a term to a regex, with an atomic group per segment to prevent backtracking."""
    escaped = regexp_replace(term, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    return concat(lit(r"(?s)\A(?>.*?"), segments, lit(")"))


def _match_broadcast_terms(spark: SparkSession, terms: Sequence[Row]) -> Column:
    """Find a post's matching terms with one Aho-Corasick scan for anchors. The caller must check the broadcast size."""
    by_anchor = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for term, anchor, pattern in terms:
        by_anchor[anchor].append((term, pattern))
        automaton.add_word(anchor, anchor)
    automaton.make_automaton()
    broadcast_index = spark.sparkContext.broadcast((automaton, by_anchor))

    @arrow_udf("array<string>")
    def match_terms_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        (anchor_automaton, terms_by_anchor), compile_cached = (
            broadcast_index.value,
            cache(re.compile),
        )

        def find_matching_terms(*texts: str) -> Iterator[str]:
            yield from (
                term
                for term, _ in terms_by_anchor[""]
                if len(term) <= max(map(len, texts))
            )
            for anchor in {
                anchor
                for text in texts
                if len(anchor_automaton)
                for _, anchor in anchor_automaton.iter(text)
            }:
                for term, pattern in terms_by_anchor[anchor]:
                    if pattern is None or any(
                        map(compile_cached(pattern).match, texts)
                    ):
                        yield term

        for columns in batches:
            posts = zip(*(column.fill_null("").to_pylist() for column in columns))
            yield pa.array(
                [list(find_matching_terms(*texts)) for texts in posts],
                pa.list_(pa.string()),
            )

    return match_terms_udf(*TEXTS)


def _join_by_ngrams(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Join any number of terms to the posts containing their anchor, using the anchor's rarest n-gram as the join key."""

    def extract_ngrams(text: Column, length: Column) -> Column:
        pattern = concat(lit("(?s)(?=(.{"), length, lit("}))."))
        return array_distinct(regexp_extract_all(text, pattern, 1))

    length = least(F.length("anchor"), lit(GRAM_LENGTH))
    lengths = [row[0] for row in terms.select(length).distinct().collect()] or [
        GRAM_LENGTH
    ]
    text = _combined_text()
    postings = texts.select(
        "post_id",
        explode(concat(*(extract_ngrams(text, lit(n)) for n in lengths))).alias("gram"),
    )
    anchor_ngrams = terms.select(
        "*", explode(extract_ngrams(col("anchor"), length)).alias("gram")
    )
    rarest_ngrams = (
        lookup_join(anchor_ngrams, postings.groupBy("gram").count(), "gram")
        .groupBy(*terms.columns)
        .agg(min_by("gram", struct(or_zero("count"), "gram")).alias("gram"))
    )
    return (
        postings.join(rarest_ngrams, "gram")
        .drop("gram")
        .join(texts, "post_id")
        .filter(text.contains(col("anchor")))
    )
