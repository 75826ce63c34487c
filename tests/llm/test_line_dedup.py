from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein

from tests.llm.support import (
    TEXTS_SCHEMA,
    create_dataframe,
    generate_random_words,
    uses_python_udf,
    stored,
)
from tillhouse.llm import line_dedup
from tillhouse.llm.edit_distance import (
    gram_parities,
    passes_parity_filter,
    within_edits,
)
from tillhouse.llm.jobs import deduplicated_lines
from tillhouse.llm.line_dedup import PADDING, drop_repeated_lines
from tillhouse.session import checkpoint_to_parquet


def are_close(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    offsets = ((1, 0), (0, 1), (1, 1))
    return mismatch is None or any(
        are_close(left[mismatch + a :], right[mismatch + b :], max_edits - 1)
        for a, b in offsets
    )


def brute_force_line_dedup(
    rows: list[tuple[int, str]], max_edits: int = 2, min_near_chars: int = 24
) -> list[tuple]:
    seen, lines_by_length, cleaned = set(), {}, []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(PADDING)
            lengths = range(
                max(len(line) - max_edits, min_near_chars), len(line) + max_edits + 1
            )
            candidates = (
                other for length in lengths for other in lines_by_length.get(length, ())
            )
            is_near_duplicate = len(line) >= min_near_chars and any(
                are_close(line, other, max_edits) for other in candidates
            )
            if not (line and (line in seen or is_near_duplicate)):
                retained_lines.append(raw_line)
            if line:
                seen.add(line)
                lines_by_length.setdefault(len(line), set()).add(line)
        cleaned.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return cleaned


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_edit_check_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 8, 20, 90])))
        for _ in range(1_500)
    ]
    pairs = create_dataframe(
        spark,
        "a string, b string",
        [(text, apply_random_edits(rng, text, rng.randint(0, 12))) for text in texts],
    )
    a, b = col("a"), col("b")
    prefilter = passes_parity_filter(gram_parities(a), gram_parities(b), max_edits)
    results = pairs.select(
        levenshtein(a, b) <= max_edits, within_edits(a, b, max_edits), prefilter
    ).collect()
    assert {(expected, actual) for expected, actual, _ in results} == {
        (True, True),
        (False, False),
    }
    assert all(
        passes_prefilter for expected, _, passes_prefilter in results if expected
    )


@pytest.mark.parametrize("max_edits, min_near_chars", [(1, 1), (2, 24), (3, 12)])
def test_near_duplicate_removal_in_tiled_buckets_matches_brute_force(
    spark, max_edits, min_near_chars
):
    rng = random.Random(max_edits)
    originals = [
        " ".join(generate_random_words(rng, 40))[:length] for length in range(3, 150, 3)
    ]
    lines = [
        apply_random_edits(
            rng, rng.choice(originals + originals[20:21] * 25), rng.randint(0, 6)
        )
        for _ in range(1_200)
    ]
    rows = [(i - 50, "\n".join(lines[i * 6 : i * 6 + 6])) for i in range(200)]
    result = drop_repeated_lines(
        create_dataframe(spark, TEXTS_SCHEMA, rows),
        max_edits,
        min_near_chars,
        tile_lines=16,
    )
    assert sorted(map(tuple, result.collect())) == brute_force_line_dedup(
        rows, max_edits, min_near_chars
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    max_tile_counts = []
    original_tiled = line_dedup._tiled
    codes = ["".join(rng.choices("0123456789abcdef", k=12)) for _ in range(20_000)]
    lines = [
        f"Thank you for your order, which we have filed as {code} and will send soon."
        for code in codes
    ]
    lines += [line.replace("soon", "son").replace("as ", "as #") for line in lines[:50]]

    def spy_tiled(df, *args, **kwargs):
        max_tile_counts.append(df.agg(F.max("tiles")).first()[0])
        return original_tiled(df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "_tiled", spy_tiled)
    duplicates = line_dedup.find_repeated_lines(
        checkpoint_to_parquet(create_dataframe(spark, TEXTS_SCHEMA, enumerate(lines)))
    )
    assert sorted(row.doc_id for row in duplicates.collect()) == list(
        range(20_000, 20_050)
    ) and max_tile_counts == [1, 1]


def test_job_matches_brute_force_without_python_udfs(spark, corpus):
    result = deduplicated_lines(spark, corpus)
    expected = brute_force_line_dedup(
        [(row["doc_id"], row["text"]) for row in stored(corpus, "documents")]
    )
    assert sorted(
        map(tuple, result.drop("n_chars").collect())
    ) == expected and not uses_python_udf(result)


def test_handles_null_blank_padded_long_and_duplicate_rows(spark):
    long_text = " ".join(generate_random_words(random.Random(0), 20_000))
    rows = [
        (None, "first"),
        (1, None),
        (2, ""),
        (3, "a\r\n\n \nfirst\n\n a"),
        (4, "b\nb"),
        (4, "b\nb"),
        (5, "b"),
    ]
    rows += [
        (6, long_text),
        (7, f"x{long_text[:-1]}"),
        (8, "\n".join(["again"] * 50_000)),
    ]
    documents = create_dataframe(spark, TEXTS_SCHEMA, rows).selectExpr(
        "*", "1 AS document", "2 AS gone", "'x' AS lines_removed"
    )
    cleaned = drop_repeated_lines(documents).orderBy("doc_id").collect()
    assert [row.text for row in cleaned] == [
        "first",
        None,
        "",
        "a\r\n\n \n",
        "b",
        "b",
        "",
        long_text,
        "",
        "again",
    ]
    assert [row.lines_removed for row in cleaned] == [0, 0, 0, 2, 1, 1, 1, 0, 1, 49_999]
    assert {(row.document, row.gone) for row in cleaned} == {(1, 2)}


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_dataframe(spark, TEXTS_SCHEMA, [])).count() == 0
