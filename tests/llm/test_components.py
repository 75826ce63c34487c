from __future__ import annotations

import random
from itertools import pairwise

import numpy as np

from tests.llm.support import create_dataframe, reference_connected_components
from tillhouse.llm.columns import prefilter_by_key
from tillhouse.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    union_components,
)


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(-20, 20), 40)))
    edges += [(500, leaf) for leaf in range(100, 400)] + [
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_dataframe(spark, LINKS_SCHEMA, edges)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(create_dataframe(spark, LINKS_SCHEMA, [])).count() == 0


def test_local_union_find_uses_smallest_index_as_root():
    left, right = np.random.default_rng(0).integers(0, 300, (2, 200))
    roots = np.arange(300)
    union_components(roots, left[:100], right[:100])
    union_components(roots, left[100:], right[100:])
    assert dict(enumerate(roots.tolist())) == reference_connected_components(
        range(300), zip(left.tolist(), right.tolist())
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-50_000, 50_000).selectExpr("id", "1 AS word", "2 AS bits")
    filtered_df = prefilter_by_key(df, df.filter("id % 100 = 0"), "id")
    ids = {row.id for row in filtered_df.collect()}
    assert (
        filtered_df.columns == df.columns
        and ids >= set(range(-50_000, 50_000, 100))
        and len(ids) < 1_050
    )
