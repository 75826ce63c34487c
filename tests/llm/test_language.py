from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, when

from tests.llm.support import (
    TEXTS_SCHEMA,
    create_dataframe,
    generate_random_words,
    stored,
)
from tillhouse.llm.jobs import document_languages
from tillhouse.llm.language import (
    COMPRESSION_LEVEL,
    FRAME_TEMPLATE,
    fit_dictionaries,
    identify_languages,
)
from tillhouse.llm.tables import held_out, read_corpus_table

EXAMPLES_SCHEMA = "text string, lang string"

# Vocabularies for two synthetic test languages.
VOCABULARIES = {
    lang: generate_random_words(random.Random(lang), 200) for lang in ("xa", "xb")
}


def prose(lang: str, n_words: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=n_words))


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (prose(lang, 150, seed), lang) for lang in VOCABULARIES for seed in range(1, 30)
    ]
    return create_dataframe(
        spark,
        EXAMPLES_SCHEMA,
        [*rows, rows[0], (None, "none"), ("123", "digits"), ("unlabelled", None)],
    )


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, corpus):
    labels = {row["doc_id"]: row["lang"] for row in stored(corpus, "documents")}
    rows = document_languages(spark, corpus).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) >= 0.98
    )
    assert np.mean([row.rejected for row in held_out_rows]) <= 0.02


def test_scores_full_text_and_rejects_unidentifiable_text(spark, examples):
    texts = [
        prose("xa", 30).upper(),
        prose("xa", 2_000) + prose("xb", 100_000),
        "Неизвестный язык " * 9,
    ]
    rows = [(1, text) for text in [*texts, texts[0], None, "", "12 - 3 = 9 😀"]]
    documents_df = create_dataframe(spark, TEXTS_SCHEMA, rows).selectExpr(
        "*", "'x' AS score", "'xb' AS lang", "1 AS value"
    )
    actual = (
        identify_languages(documents_df, fit_dictionaries(examples))
        .drop("text")
        .collect()
    )
    assert [row.rejected for row in actual] == [
        False,
        False,
        True,
        False,
        True,
        True,
        True,
    ]
    assert [row.lang_pred for row in actual if not row.rejected] == ["xa", "xb", "xa"]
    assert [(row.lang_pred, row.score, row.value) for row in actual[4:]] == [
        ("und", 0.0, 1)
    ] * 3


def test_identifies_language_from_two_words(spark, examples):
    long_words = {
        lang: [word for word in words if len(word) > 4]
        for lang, words in VOCABULARIES.items()
    }
    rows = [
        (" ".join(pair), lang)
        for lang, words in long_words.items()
        for pair in pairwise(words)
    ]
    actual = identify_languages(
        create_dataframe(spark, EXAMPLES_SCHEMA, rows), fit_dictionaries(examples)
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in actual] == [
        (lang, False) for _, lang in rows
    ]


def test_ties_resolve_to_most_frequent_language(spark):
    text = prose("xa", 40)
    dictionaries = fit_dictionaries(
        create_dataframe(
            spark,
            EXAMPLES_SCHEMA,
            [(text, "xa"), (text, "xb"), (text, "xb"), (text, "xc")],
        )
    )
    result_df = identify_languages(
        create_dataframe(spark, TEXTS_SCHEMA, [(1, text)]), dictionaries
    )
    assert result_df.select("lang_pred", "score", "rejected").first() == (
        "xb",
        0.0,
        True,
    )


def test_model_is_size_bounded_and_deterministic(examples):
    dictionaries = fit_dictionaries(examples, passages=5, passage_chars=100)
    assert list(dictionaries) == ["xa", "xb"] and all(
        len(content) <= 505 for content in dictionaries.values()
    )
    assert (
        fit_dictionaries(examples.repartition(3), passages=5, passage_chars=100)
        == dictionaries
    )


def test_many_null_and_duplicate_texts_do_not_affect_dictionaries(spark, examples):
    nulls_and_duplicates_df = spark.range(100_000).selectExpr(
        f"if(id % 9 = 0, '{prose('xa', 150, 1)}', null) AS text", "'xa' AS lang"
    )
    assert fit_dictionaries(
        examples.union(nulls_and_duplicates_df)
    ) == fit_dictionaries(examples)


def test_size_bounded_model_distinguishes_300_languages(spark):
    rows = [
        (" ".join(generate_random_words(random.Random(i), 60)), f"x{i}")
        for i in range(300)
    ]
    train_df = create_dataframe(spark, EXAMPLES_SCHEMA, rows)
    dictionaries = fit_dictionaries(train_df, max_chars=45_000)
    assert len(dictionaries) == 300 and sum(map(len, dictionaries.values())) <= 45_000
    assert (
        identify_languages(train_df, dictionaries)
        .filter("lang = lang_pred AND NOT rejected")
        .count()
        == 300
    )


def test_predictions_match_brute_force_compression(spark, examples):
    def get_compressed_size(text, content):
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(COMPRESSION_LEVEL)
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dictionary, write_content_size=False
        )
        return len(compressor.compress(FRAME_TEMPLATE % text.encode()))

    dictionaries = fit_dictionaries(examples)
    mixed_language_df = create_dataframe(
        spark,
        TEXTS_SCHEMA,
        [
            (count, f"{prose('xa', count)} {prose('xb', 40 - count)}")
            for count in range(1, 40)
        ],
    )
    for row in identify_languages(mixed_language_df, dictionaries).collect():
        (best_size, lang), (second_size, _) = sorted(
            (get_compressed_size(row.text, content), lang)
            for lang, content in dictionaries.items()
        )
        assert (row.lang_pred, row.score, row.rejected) == (
            lang,
            1 - best_size / second_size,
            1 - best_size / second_size < 0.02,
        )


def test_held_out_labels_do_not_leak_into_predictions(spark, corpus, tmp_path):
    documents_df = read_corpus_table(spark, corpus, "documents")
    relabelled_df = documents_df.withColumn(
        "lang", when(held_out(), "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert set(document_languages(spark, str(tmp_path)).collect()) == set(
        document_languages(spark, corpus).collect()
    )


def test_handles_single_language_empty_model_and_empty_input(spark, examples):
    documents_df = create_dataframe(spark, TEXTS_SCHEMA, [(1, prose("xa", 40))])
    for train_filter, expected in (
        ("lang = 'xa'", ("xa", False)),
        ("false", ("und", True)),
    ):
        dictionaries = fit_dictionaries(examples.filter(train_filter))
        assert (
            identify_languages(documents_df, dictionaries)
            .select("lang_pred", "rejected")
            .first()
            == expected
        )
    assert identify_languages(documents_df, {"tiny": b"a"}).first().rejected
    assert identify_languages(documents_df.limit(0), {}).count() == 0
