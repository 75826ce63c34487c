"""Check that corpus jobs with shuffles return the same rows when Spark recomputes lost shuffle files."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest

from tests.support.losses import LOSSES, losing_shuffle_files
from tillhouse.llm import jobs

SHUFFLING_JOBS = [
    jobs.near_duplicate_documents,
    jobs.near_duplicate_embeddings,
    jobs.deduplicated_lines,
    jobs.hard_negatives,
    jobs.token_alignments,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_file_loss(spark, job):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    start = time.monotonic()
    expected = Counter(job(spark, data_dir).collect())

    # The second run is faster, so spread the injected failures over half the duration of the first.
    with losing_shuffle_files(spark, (time.monotonic() - start) / (2 * LOSSES)):
        actual = Counter(job(spark, data_dir).collect())

    assert expected and actual == expected
