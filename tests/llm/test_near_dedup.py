from __future__ import annotations

import logging
import random
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    TEXTS_SCHEMA,
    create_dataframe,
    generate_random_words,
    reference_connected_components,
    split_words,
)
from tillhouse.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    tree_count,
)
from tillhouse.llm.shingles import shingle_sets


def shingles_of(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(rows: list[tuple[int, str]]) -> list[tuple]:
    shingles = {doc_id: shingles_of(text) for doc_id, text in rows}
    pairs = combinations([item for item in shingles.items() if item[1]], 2)
    component_ids = reference_connected_components(
        shingles,
        ((a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 75 * len(x | y)),
    )
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def collect_duplicate_groups(spark, rows, **options) -> list[tuple]:
    return sorted(
        map(
            tuple,
            near_duplicate_groups(
                create_dataframe(spark, TEXTS_SCHEMA, rows), **options
            ).collect(),
        )
    )


def edited(rng: random.Random, words: list[str], num_edits: int) -> str:
    replacements = dict(
        zip(
            rng.sample(range(len(words)), num_edits),
            generate_random_words(rng, num_edits, "qrstuvwxyz"),
        )
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0\x00", max_size=30), min_size=2, max_size=5)
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), 5)]
    unhashed = list(map(shingles_of, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_links_pairs_at_jaccard_threshold_but_not_below(spark):
    rng, rows = random.Random(0), []
    for pair in range(300):
        words = generate_random_words(rng, 104)
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 79 - (pair % 3 == 0)])),
        ]
    actual = collect_duplicate_groups(spark, rows)
    assert (
        actual == brute_force_duplicate_groups(rows)
        and sum(not is_retained for *_, is_retained in actual) == 200
    )


def test_oversized_nodes_preserve_duplicate_groups(spark, caplog):
    rng = random.Random(1)
    original = generate_random_words(rng, 120)
    shared_prefix = generate_random_words(rng, 80)
    variants = [
        edited(rng, original, rng.choice([0, 1, 1, 2, 3, 4, 5])) for _ in range(200)
    ]
    prefixed_docs = [shared_prefix + generate_random_words(rng, 20) for _ in range(100)]
    texts = (
        variants
        + [" ".join(words) for words in prefixed_docs]
        + [edited(rng, words, 1) for words in prefixed_docs[:30]]
    )
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    with caplog.at_level(logging.INFO, "tillhouse"):
        assert collect_duplicate_groups(
            spark, rows, task_shingles=10_000
        ) == brute_force_duplicate_groups(rows)
    assert "depth 6" in caplog.text


def test_handles_short_empty_long_and_duplicate_rows(spark):
    words = generate_random_words(random.Random(2), 200_000)
    rows = [
        (1, "One two"),
        (2, " ONE\tTWO\n"),
        (3, "one two three"),
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, " \n"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (10, " ".join(words)),
        (11, " ".join(words[20_000:])),
        (2, " ONE\tTWO\n"),
    ]
    assert collect_duplicate_groups(
        spark, rows, task_shingles=100_000
    ) == brute_force_duplicate_groups(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(2, "a b"), (1, "A B"), (1, "A B"), (3, None), (4, None), (None, "a b")]
    documents = create_dataframe(spark, TEXTS_SCHEMA, rows).selectExpr(
        "'x' AS kept", "*", "7 AS id", "8 AS node"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
        4,
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_duplicate_groups(spark, []) == []


def test_higher_recall_requires_more_trees():
    assert 1 == tree_count(1.0, 0.999) < tree_count(0.75, 0.9) < tree_count(0.75, 0.999)


def test_shared_template_does_not_increase_tree_depth(spark, caplog):
    rng = random.Random(4)
    template = " ".join(generate_random_words(rng, 84))
    rows = [
        (doc_id, f"{template} {' '.join(generate_random_words(rng, 20))}")
        for doc_id in range(500)
    ]
    rows += [
        (
            doc_id - 99,
            f"{text.rsplit(' ', 14)[0]} {' '.join(generate_random_words(rng, 14))}",
        )
        for doc_id, text in rows[:15]
    ]
    with caplog.at_level(logging.INFO, "tillhouse.llm.near_dedup"):
        actual = collect_duplicate_groups(spark, rows, task_shingles=15_000)
    assert (
        actual == brute_force_duplicate_groups(rows)
        and sum(not is_retained for *_, is_retained in actual) == 15
        and len(caplog.records) == 1
    )
