"""A persisted inverted index of the words in posts, used to serve searches without scanning the posts.

A word is a run of non-whitespace characters or a single whitespace character. Any substring of a search term without
wildcards or whitespace must therefore fall within one word of a matching post. The longest such literal is looked up
in the vocabulary, which is much smaller than the full text, and only the postings of words containing it are read. If
the literal is the whole term, those postings are the matches. Otherwise, only the candidate posts' text is checked.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
)

from tillhouse.functions.text import empty_if_null
from tillhouse.operators.blog.search import (
    TEXTS,
    longest,
    match_terms,
    matches_by_length,
    matches_pattern,
)
from tillhouse.operators.keyed import lookup_join, stacked
from tillhouse.session import saved

MATCH_COLUMNS = ["term", "post_id", "age"]


def word_postings(texts: DataFrame) -> DataFrame:
    """Tokenize the output of ``prepare_search_texts`` into one row per post and distinct ``word``."""
    words = array_distinct(
        concat(
            *(
                regexp_extract_all(empty_if_null(name), lit(r"\S+|\s"), 0)
                for name in TEXTS
            )
        )
    )
    return texts.select(explode(words).alias("word"), "post_id", "age")


@dataclass(frozen=True)
class SearchIndex:
    """A vocabulary of distinct ``words``, with readers for given words' postings and given (or all) posts' text."""

    words: DataFrame
    postings: Callable[[DataFrame], DataFrame]
    texts: Callable[[DataFrame | None], DataFrame]

    def matches(self, terms: DataFrame) -> DataFrame:
        """Return one row per distinct ``term`` and matching post."""
        longest_literal = empty_if_null(
            longest(regexp_extract_all("term", lit(r"[^%_\s]+|\s"), 0))
        )
        terms = saved(terms.withColumn("part", longest_literal))
        literals = (
            terms.filter(col("part") != "").select(col("part").alias("term")).distinct()
        )
        word = col("word")
        vocabulary = self.words.select(
            word.alias("post_id"), word.alias("title"), lit("").alias("content")
        )
        matching_words = saved(
            match_terms(literals, vocabulary)
            .select("term", "post_id")
            .toDF("part", "word")
        )

        literal_matches = (
            self.postings(matching_words)
            .join(matching_words, "word")
            .select("part", "post_id", "age")
            .distinct()
        )
        candidates = saved(literal_matches.join(terms, "part"))
        is_single_literal = col("term") == col("part")
        unverified = candidates.filter(~is_single_literal)
        verified = lookup_join(
            unverified, self.texts(unverified).select("post_id", *TEXTS), "post_id"
        ).filter(matches_pattern())
        match_dfs = (
            candidates.filter(is_single_literal),
            verified,
            matches_by_length(terms, self.texts(None)),
        )
        return saved(stacked(*(df.select(*MATCH_COLUMNS) for df in match_dfs)))
