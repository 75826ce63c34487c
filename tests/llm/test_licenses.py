from __future__ import annotations

import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import (
    TEXTS_SCHEMA,
    create_dataframe,
    generate_random_words,
    stored,
)
from tillhouse.llm import jobs
from tillhouse.llm.license_texts import TEMPLATES
from tillhouse.llm.licenses import LicenseScanner, scan_licenses
from tillhouse.llm.suffix_automaton import SuffixAutomaton

BASE_PHRASE_LABELS = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
SEQUENCES = st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=4)


def reference_words(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_digest(text):
    words = reference_words(text)
    ngrams = (
        (start, tuple(words[start : start + size]))
        for size in (2, 3)
        for start in range(len(words) - size + 1)
    )
    matches = [
        (start, BASE_PHRASE_LABELS[ngram])
        for start, ngram in ngrams
        if ngram in BASE_PHRASE_LABELS
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def collect_license_scan(spark, *texts, **options):
    return (
        scan_licenses(
            create_dataframe(spark, TEXTS_SCHEMA, enumerate(texts)), **options
        )
        .orderBy("doc_id")
        .collect()
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(sequences=SEQUENCES, text=st.text("abcd", max_size=30))
def test_matching_statistics_return_longest_match_at_each_position(sequences, text):
    automaton = SuffixAutomaton(sequences)
    expected = [
        max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in sequence for sequence in sequences)
        )
        for end in range(1, len(text) + 1)
    ]
    match_lengths = {
        position: length for position, _, length in automaton.matching_statistics(text)
    }
    assert [match_lengths.get(position, 0) for position in range(len(text))] == expected
    assert len(automaton.depths) <= 2 * sum(map(len, sequences))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    phrases=SEQUENCES,
    templates=SEQUENCES,
    text=st.text("abc", max_size=30),
    min_match=st.integers(1, 4),
)
def test_scanner_finds_all_mentions_and_maximal_matches(
    phrases, templates, text, min_match
):
    templates_by_label = {template: " ".join(template) for template in templates}
    scanner = LicenseScanner(
        {" ".join(phrase): phrase for phrase in phrases},
        templates_by_label,
        min_match,
        3,
        0.1,
    )
    _, mentions, matches = scanner.matches(" ".join(text).encode())

    expected_mentions = {
        (phrase, start)
        for phrase in phrases
        for start in range(len(text))
        if text.startswith(phrase, start)
    }
    assert sorted((label, start) for label, _, start in mentions) == sorted(
        expected_mentions
    )
    for template in templates:
        expected = []
        for shift in range(-len(text), len(template)):
            pairs = (
                (letter, template[i + shift :][:1] if i >= -shift else "")
                for i, letter in enumerate(text)
            )
            match_mask = "".join(
                "=" if text_char == template_char else " "
                for text_char, template_char in pairs
            )
            expected += [
                (run.end(), run.start(), shift)
                for run in re.finditer("=" * min_match + "+", match_mask)
            ]
        assert matches.get(template, []) == sorted(expected)
    for span in scanner.scan(" ".join(text).encode())[2]:
        assert span.covered <= min(len(span.label), span.end_word - span.first_word)


def test_embedded_templates_are_distinguished_from_similar_licenses(spark):
    filler = " ".join(generate_random_words(random.Random(0), 30))
    commented_texts = [
        f"{filler}\n/*{text.upper().replace(chr(10), ' * ')} */ {filler}"
        for text in TEMPLATES.values()
    ]
    for (label, text), row in zip(
        TEMPLATES.items(), collect_license_scan(spark, *commented_texts)
    ):
        word_count = len(reference_words(text))
        assert (
            row.spans == [(label, 30, 30 + word_count, word_count, 1.0)]
            and label in row.labels
            and row.score == 1
        )


def test_chains_matches_for_edited_partial_and_repeated_licenses_but_not_scattered_fragments(
    spark,
):
    # The company name is fictional.
    edited_text = (
        TEMPLATES["bsd-3-clause"]
        .replace("the copyright holder", "Example Widgets and Sons")
        .replace("2.", "")
    )
    words = reference_words(TEMPLATES["mit"])
    rng = random.Random(1)
    fragments = [
        " ".join(words[start : start + 9]) for start in range(0, len(words), 9)
    ]
    scattered_text = f" {' '.join(generate_random_words(rng, 50))} ".join(fragments)
    texts = (
        edited_text,
        " ".join(words[:100]),
        TEMPLATES["mit"] * 2 + TEMPLATES["isc"],
        " ".join(fragments[::-1]),
        scattered_text,
    )
    edited, partial, repeated, reordered, scattered = collect_license_scan(
        spark, *texts
    )

    assert edited.labels == ["bsd-3-clause"] and 0.95 < edited.score < 1
    assert partial.spans == [("mit", 0, 100, 100, 100 / len(words))]
    assert [span[:2] for span in repeated.spans] == [
        ("mit", 0),
        ("mit", len(words)),
        ("isc", 2 * len(words)),
    ]
    assert (reordered.labels, reordered.score, scattered.labels) == ([], 0, [])


def test_job_matches_brute_force_on_sample_and_edge_cases(spark, corpus, tmp_path):
    long_text = "x" * 65_530 + " all rights reserved " + "word " * 300_000 + "CC-BY"
    edge_cases = [
        None,
        "",
        "...",
        "cc cc by by CC_BY\0cc\nby",
        "ÀLL rights reserved, all rights réserved, cc by",
        long_text,
    ]
    rows = [(row["doc_id"], row["text"]) for row in stored(corpus, "documents")] + list(
        enumerate(edge_cases, -10)
    )
    create_dataframe(spark, TEXTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = {
        row.doc_id: row
        for row in jobs.document_licenses(spark, str(tmp_path)).collect()
    }

    assert {doc_id: row[1:6] for doc_id, row in actual.items()} == {
        doc_id: reference_digest(text) for doc_id, text in rows
    }
    for doc_id, text in rows:
        base_labels, labels = (
            set(filter(None, actual[doc_id][name].split(",")))
            for name in ("base_labels", "labels")
        )
        assert base_labels <= labels and actual[doc_id].score == bool(labels)
        assert ("mit" in labels) == ("mit license" in " ".join(reference_words(text)))
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0", "reserved"} <= {
        row.labels for row in actual.values()
    }


def test_handles_duplicate_rows_column_collisions_custom_licenses_and_empty_input(
    spark,
):
    df = create_dataframe(
        spark, TEXTS_SCHEMA, [(None, "For staff only!")] * 2
    ).withColumns({"labels": lit(1), "value": lit(2)})
    result = scan_licenses(df, {"staff only": "restricted"}, {})

    assert (
        result.select("doc_id", "value", "n_words", "labels").collect()
        == [(None, 2, 3, ["restricted"])] * 2
    )
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    assert scan_licenses(df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(df, {"...": "dots"})
