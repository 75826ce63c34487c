"""A text quality classifier that uses interpretable rules over document-level features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    size,
    split,
    struct,
)

from tillhouse.llm.columns import (
    hash_sample,
    bind_once,
    empty_if_null,
    with_fields,
    words,
)
from tillhouse.llm.rules import RuleEnsemble, fit_rules

# Matches any character other than letters, combining marks, digits, whitespace and ordinary prose punctuation.
SYMBOL_PATTERN = r"""[^\p{L}\s.,\p{M}\p{N};:'"()?-]"""


def text_statistics(text: Column) -> Column:
    """Return a struct of counts and ratios that distinguish prose from all-caps text, lists, symbol noise and repetition.

    All fields are non-null doubles: null text is treated as empty, and 0/0 ratios are 0.
    """
    text = empty_if_null(text)

    def compute_features(parts: Column) -> Column:
        tokens = parts["words"]
        lines = parts["lines"]
        char_count = parts["chars"]
        word_count = size(tokens)
        consecutive_repeats = F.filter(
            tokens, lambda word, index: word == get(tokens, index - 1)
        )
        return struct(
            word_count.cast("double").alias("words"),
            _safe_ratio(length(array_join(tokens, "")), word_count).alias(
                "word_length"
            ),
            _safe_ratio(size(array_distinct(tokens)), word_count).alias(
                "distinct_words"
            ),
            _safe_ratio(size(consecutive_repeats), word_count).alias("stuttered_words"),
            _safe_ratio(word_count, size(lines)).alias("words_per_line"),
            _safe_ratio(size(array_distinct(lines)), size(lines)).alias(
                "distinct_lines"
            ),
            _safe_ratio(regexp_count(text, lit(r"\p{Lu}")), char_count).alias(
                "capitals"
            ),
            _safe_ratio(regexp_count(text, lit("[0-9]")), char_count).alias("digits"),
            _safe_ratio(regexp_count(text, lit(SYMBOL_PATTERN)), char_count).alias(
                "symbols"
            ),
            _safe_ratio(_count_occurrences(text, "."), word_count).alias(
                "stops_per_word"
            ),
            _safe_ratio(_count_occurrences(text, ","), word_count).alias(
                "commas_per_word"
            ),
        )

    text_parts = struct(
        words(text).alias("words"),
        split(text, "\n").alias("lines"),
        length(text).alias("chars"),
    )
    return bind_once(text_parts, compute_features)


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit a rule ensemble on documents whose ``quality`` in ``labels`` is 0 or 1. Other labels are ignored.

    Samples at most ``max_examples`` labelled ids by hash. Only the sampled labels are broadcast, and only
    their documents' features are collected to the driver. Duplicate rows count once.
    With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", (col("quality") == 1).alias("good")
    )
    matched_labels = valid_labels.distinct().join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = hash_sample(matched_labels, max_examples)
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features_df = (
        with_fields(examples, text_statistics(col("text"))).drop("text").distinct()
    )
    sample = (
        features_df.orderBy(*features_df.columns)
        .limit(max_examples)
        .drop("doc_id")
        .toArrow()
    )
    columns = {name: sample[name].to_numpy() for name in sample.column_names}
    targets = columns.pop("good")
    return fit_rules(columns, targets)


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted`` (1 if score >= 0.5).

    Runs in a single scan with no shuffle. Null text is scored as an empty string, which has no words.
    Duplicate rows are preserved, and existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = with_fields(
        documents,
        text_statistics(col("text")),
        lambda features: struct(model.probability(features).alias("score")),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _count_occurrences(text: Column, char: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(char)))
