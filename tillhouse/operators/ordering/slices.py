"""Range-partition the ordered rows of skewed keys into slices that each fit in one task.

A bounded sample identifies the skewed keys and their slice boundaries. The boundaries become
literals in the query plan, so a retried task assigns every row to the same slice. The sample
affects only load balancing, never the results.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillhouse.operators.keyed import stacked
from tillhouse.session import checkpoint_to_parquet, get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Keys with fewer rows than this are not worth splitting.
MIN_ROWS_SETTING = "spark.tillhouse.slice.minRows"
DEFAULT_MIN_ROWS = 100_000

SLICES_PER_PARTITION = 2
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20
MAX_SAMPLES = MAX_SLICES * SAMPLES_PER_SLICE

_skew_possible = ContextVar("may_be_busy", default=True)


@dataclass(frozen=True)
class SlicePlan:
    """Sorted slice boundaries for skewed keys, limited to roughly ``MAX_SLICES``.

    Duplicate rows always fall in the same slice. If ``has_many_copies`` is set, deduplicate first
    with ``distinct``, which removes duplicates map-side before the shuffle.
    """

    is_busy: Column
    place: Column
    cuts: Column
    cut_count: int
    has_many_copies: bool

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, which increases in sort order within a skewed key and is constant within other keys."""
        slice_index = col(SLICE_COLUMN)
        rows = rows.withColumns({"_place": self.place, SLICE_COLUMN: lit(0)})
        # Binary search for the number of boundaries at or before each row, using one projection per step.
        for power in reversed(range(self.cut_count.bit_length())):
            candidate_index = slice_index + (1 << power)
            reached_boundary = get(self.cuts, candidate_index - 1) <= col("_place")
            rows = rows.withColumn(
                SLICE_COLUMN,
                when(reached_boundary, candidate_index).otherwise(slice_index),
            )
        return rows.drop("_place")


def skew_detection_scope(*tables: DataFrame) -> AbstractContextManager[None]:
    """Skip skew detection in this context if ``tables``, all inputs of a job, are too small to hold a skewed key."""
    rows = stacked(*(table.select() for table in tables))
    return working_on_rows(rows, rows.count())


@contextmanager
def working_on_rows(rows: DataFrame, count: int) -> Iterator[None]:
    """Like :func:`skew_detection_scope`, but with a precomputed row count."""
    token = _skew_possible.set(count >= min_rows(rows))
    try:
        yield
    finally:
        _skew_possible.reset(token)


def plan_slices(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    size_factor: int = 1,
) -> SlicePlan | None:
    """Plan slices for ``key_cols``, sorted ascending by ``order_by``; return None if no key is skewed.

    A slice is half a shuffle partition, but at least ``size_factor`` times the minimum size. Without keys,
    the whole table is one ordered group. Only the key and sort columns are read.
    """
    if not may_be_busy():
        return None
    spark = rows.sparkSession
    min_slice_rows = size_factor * min_rows(rows)
    key_hash = xxhash64(lit(0), *key_cols)
    sort_key = struct(key_hash.alias("_key"), *order_by)
    sort_keys_df = rows.select(sort_key.alias("place"))
    min_stride = min(SAMPLES_PER_SLICE, min_slice_rows)
    sample = _sorted_sample(sort_keys_df, min_stride / min_slice_rows)
    stride = max(
        min_stride,
        len(sample)
        // min(MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    bounds = [
        bound
        for _, key_samples in groupby(sample, lambda row: row["_key"])
        for bound in list(key_samples)[stride::stride]
    ]
    if not bounds:
        return None
    return SlicePlan(
        is_busy=key_hash.isin(sorted({bound["_key"] for bound in bounds})),
        place=sort_key,
        cuts=from_json(
            lit(json.dumps(bounds)), ArrayType(sort_keys_df.schema["place"].dataType)
        ),
        cut_count=len(bounds),
        has_many_copies=any(
            bound == next_bound for bound, next_bound in pairwise(bounds)
        ),
    )


def may_be_busy() -> bool:
    """Return False if :func:`skew_detection_scope` found too few rows for any key to be skewed."""
    return _skew_possible.get()


def min_rows(rows: DataFrame) -> int:
    """Return the configured row count below which a key is not split."""
    return int(rows.sparkSession.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def _sorted_sample(sort_keys_df: DataFrame, fraction: float) -> list[dict]:
    """Collect a sorted sample of the sort keys, downsampled to about ``MAX_SAMPLES`` for very large inputs."""

    def collect_sorted(df: DataFrame) -> list[dict]:
        return json.loads(df.agg(to_json(sort_array(collect_list("place")))).first()[0])

    sampled_df = sort_keys_df.sample(fraction, seed=0)
    sample = collect_sorted(sampled_df.limit(MAX_SAMPLES))
    if len(sample) < MAX_SAMPLES:
        return sample
    sampled_df = checkpoint_to_parquet(sampled_df)
    return collect_sorted(
        sampled_df.sample(min(1.0, MAX_SAMPLES / sampled_df.count()), seed=1)
    )
