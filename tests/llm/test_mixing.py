from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tests.llm.support import create_dataframe, uses_python_udf, split_words, stored
from tillhouse.llm import mixing
from tillhouse.llm.jobs import source_mix
from tillhouse.llm.mixing import mix_sources, explode_copies, explode_truncated_copies

SOURCE_TEXTS_SCHEMA = "doc_id bigint, text string, source string"


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    """Allocate the budget by weight, capping sources at their repeat limit and redistributing the remainder."""
    capped = {}
    while True:
        remaining, uncapped = (
            budget * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if shares[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mix_matches_targets(rows: list, budget: float, max_repeats: int) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_budget_allocation(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), budget, max_repeats
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        row.source_size == sizes[row.source] and 0 <= row.copies <= max_repeats
        for row in rows
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            <= 0.5 + 1e-6
        )


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build a corpus that is skewed toward one source and large enough to require boundary bucket refinement."""
    rng = random.Random(0)
    sources = rng.choices(
        ["a", "B", "é", "😀", "～", "", None], [20, 60, 8, 6, 3, 1, 2], k=30_000
    )
    return create_dataframe(
        spark,
        SOURCE_TEXTS_SCHEMA,
        [
            (doc_id, "w " * rng.randint(0, 4), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def test_job_meets_targets_without_python_udfs(spark, corpus):
    result = source_mix(spark, corpus)
    rows = result.collect()
    assert_mix_matches_targets(rows, 1.5, 2)
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in stored(corpus, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes and not uses_python_udf(
        result
    )
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    assert (
        max(
            Counter(
                row.source for row in rows if row.taken != row.size * row.copies
            ).values()
        )
        == 1
    )


def test_threshold_sampling_matches_cumulative_sum_in_hash_order(lopsided):
    sample_hash = shiftrightunsigned(xxhash64(lit(0), "doc_id"), 64 - mixing.DRAW_BITS)
    cumulative_sizes = Counter()
    for row in mix_sources(lopsided, (5, 2, 1), 0.3).orderBy(sample_hash).collect():
        assert (
            abs(
                row.taken
                - min(row.size, max(0, row.target - cumulative_sizes[row.source]))
            )
            <= 0.5
        )
        cumulative_sizes[row.source] += row.size


def test_single_document_source_meets_target_with_truncated_copy(spark):
    mixed = mix_sources(
        create_dataframe(spark, SOURCE_TEXTS_SCHEMA, [(1, " a\tb\n\nc d e ", "x")]),
        (1,),
        budget=1.6,
        max_repeats=2,
    )
    assert explode_truncated_copies(mixed).select("copy", "text").collect() == [
        (0, " a\tb\n\nc d e "),
        (1, " a\tb\n\nc"),
    ]


def test_larger_budget_samples_superset_of_smaller_budget(lopsided):
    copies = []
    for budget in (0.3, 1.5):
        rows = sorted(mix_sources(lopsided, (5, 2, 1), budget, 2).collect())
        assert_mix_matches_targets(rows, budget, 2)
        copies.append([row.copies for row in rows])
    assert all(
        low_budget_copies <= high_budget_copies
        for low_budget_copies, high_budget_copies in zip(*copies)
    )


def test_mix_is_independent_of_partitioning_and_broadcasting(lopsided, monkeypatch):
    broadcast_rows = sorted(mix_sources(lopsided, (5, 2, 1), 0.5).collect())
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert (
        sorted(mix_sources(lopsided.repartition(3), (5, 2, 1), 0.5).collect())
        == broadcast_rows
    )


def test_handles_named_weights_edge_case_rows_and_budget_exceeding_all_caps(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, None, "empty"),
        (None, "w " * 300_000, None),
        (4, "c", "unnamed"),
    ]
    documents = create_dataframe(spark, SOURCE_TEXTS_SCHEMA, rows).selectExpr(
        "*", "'k' AS key", "'p' AS plan", "'s' AS size"
    )
    mixed = mix_sources(
        documents, {"x": 1, "empty": 1, None: 3}, budget=10, max_repeats=3
    )
    actual = [
        (row.size, row.target, row.copies, row.key, row.plan)
        for row in mixed.orderBy("doc_id").collect()
    ]
    expected = [(300_000, 900_000, 3), (2, 12, 3), (2, 12, 3), (0, 0, 0), (1, 0, 0)]
    assert actual == [(*row, "k", "p") for row in expected]
    assert Counter(
        row.doc_id for row in explode_copies(mixed).select("doc_id").collect()
    ) == {None: 3, 1: 6}


def test_meets_targets_with_null_doc_ids(spark):
    rows = [(None, f"note {i}", "ab"[i % 2]) for i in range(400)]
    assert_mix_matches_targets(
        mix_sources(
            create_dataframe(spark, SOURCE_TEXTS_SCHEMA, rows), (5, 2, 1), 0.5
        ).collect(),
        0.5,
        1,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(create_dataframe(spark, SOURCE_TEXTS_SCHEMA, []), (1,)).count() == 0
    )
