"""Exact hard negative mining for contrastive training.

A hard negative for an anchor-positive pair has a different label and scores within a window below the positive:
high enough to be informative, but not so high that it is probably mislabelled. Vectors are quantized to integers
first, so scores do not depend on summation order and ties are exact.

Anchors and candidates are partitioned into blocks. Each task multiplies one anchor block by one candidate block,
tile by tile with Strassen's algorithm, and keeps a top-k heap per anchor and score window. The global top-k is
contained in the per-block heaps, so a final top-k merges them. The first pass finds positives, searching only
blocks that share a label. Their scores define the windows for the second pass, which searches all blocks.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.llm.columns import explode_range
from tillhouse.llm.strassen import strassen_product
from tillhouse.llm.vectors import as_matrix

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Number of hash buckets for labels. Only the bucket sizes are collected to the driver.
NUM_LABEL_BUCKETS = 1024

# A tile of scores takes 1 MB, so it fits in the CPU cache.
TILE_ANCHORS, TILE_CANDIDATES = 128, 1024

ANCHOR_COLUMNS = ["id", "label"]


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = 32_768,
) -> DataFrame:
    """Mine triplets for each anchor from ``embeddings``. Both inputs have ``vec_id``, ``embedding`` and ``label``.

    Each component x is quantized to ``floor(scale * x)``. Rows are ranked by inner product with the anchor, with
    ties going to the smaller id. An anchor's positives are the top ``num_positives`` other rows with its label.
    For each positive, returns the top ``num_negatives`` rows with a different label that score within
    ``percent_range`` of the positive's score. The output columns are ``anchor_id``, ``positive_id``, ``rank``
    (1-based), ``negative_id``, ``positive_score``, ``negative_score`` and the anchor's ``label``. A positive that
    scores below 0 has an empty score window and produces no rows.

    Rows are dropped if the id, label, vector or any component is null, or if a component is non-finite or overflows
    a bigint once scaled. Pairs whose score overflows a bigint are skipped. Shorter vectors are zero-padded, and zero
    or empty vectors score 0. Rows are deduplicated by id and label, keeping the vector that sorts first. Other
    columns are ignored, and an empty input produces no rows.
    """
    if (
        min(num_positives, num_negatives, scale, block_rows) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "counts and scale must be positive, and the window must lie within 0 and 100 percent"
        )
    anchor_df = _filter_valid_embeddings(anchors, scale)
    candidate_df = _filter_valid_embeddings(embeddings, scale)
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    anchor_layout = _BlockLayout.of(anchor_df, block_rows)
    candidate_layout = _BlockLayout.of(candidate_df, block_rows, parallelism)
    anchor_df = anchor_df.withColumn("anchor_block", anchor_layout.own_block())
    candidate_df = candidate_df.withColumn(
        "candidate_block", candidate_layout.own_block()
    )

    unbounded_windows = array(
        struct(lit(LOWEST + 1).alias("low"), lit(HIGHEST).alias("high"))
    )
    positives = _top_k_per_window(
        anchor_df.withColumn("windows", unbounded_windows).withColumn(
            "candidate_block", candidate_layout.blocks_of_label()
        ),
        candidate_df.withColumn("anchor_block", anchor_layout.blocks_of_label()),
        _BlockSearch(num_positives, same_label=True, scale=scale),
    )
    one_percent = col("score").cast("decimal(19,0)") / 100
    bounds = F.ceil(one_percent * percent_range[0]).cast("bigint"), floor(
        one_percent * percent_range[1]
    ).cast("bigint")
    score_window = struct(
        bounds[0].alias("low"), bounds[1].alias("high"), "found_id", "score"
    )
    score_windows = positives.groupBy(*ANCHOR_COLUMNS).agg(
        sort_array(collect_list(score_window)).alias("windows")
    )
    negatives = _top_k_per_window(
        anchor_df.join(score_windows, ANCHOR_COLUMNS).withColumn(
            "candidate_block", explode_range(candidate_layout.blocks)
        ),
        candidate_df.withColumn("anchor_block", explode_range(anchor_layout.blocks)),
        _BlockSearch(num_negatives, same_label=False, scale=scale),
    )
    return negatives.select(
        col("id").alias("anchor_id"),
        col("window.found_id").alias("positive_id"),
        "rank",
        col("found_id").alias("negative_id"),
        col("window.score").alias("positive_score"),
        col("score").alias("negative_score"),
        "label",
    )


def _filter_valid_embeddings(df: DataFrame, scale: int) -> DataFrame:
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    fits_bigint = forall(
        "embedding", lambda value: F.abs(value.cast("double") * scale) < float(HIGHEST)
    )
    projected = df.select(
        col("vec_id").cast("bigint").alias("id"), "label", "embedding"
    )
    return projected.where(fits_bigint).dropna(subset=ANCHOR_COLUMNS)


@dataclass(frozen=True)
class _BlockLayout:
    """Partitions rows into blocks of roughly equal size, in label bucket order, without sorting them.

    A frequent label spans many blocks, while rare labels share a block.
    """

    zone_starts: list[int]
    block_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, max_block_rows: int, min_blocks: int = 1
    ) -> _BlockLayout:
        bucket_sizes = dict(df.groupBy(_label_bucket()).count().collect())
        bucket_offsets = list(
            accumulate(
                (bucket_sizes.get(bucket, 0) for bucket in range(NUM_LABEL_BUCKETS)),
                initial=0,
            )
        )
        num_blocks = max(min_blocks, ceil(bucket_offsets[-1] / max_block_rows))
        return cls(bucket_offsets, max(1, ceil(bucket_offsets[-1] / num_blocks)))

    @property
    def blocks(self) -> int:
        return max(1, ceil(self.zone_starts[-1] / self.block_rows))

    def own_block(self) -> Column:
        start, end = self._zone_span()
        return self._block_at(
            start + pmod(xxhash64("id"), greatest(end - start, lit(1)))
        )

    def blocks_of_label(self) -> Column:
        """Return an expression that explodes each row into the blocks that may contain its label."""
        start, end = self._zone_span()
        return explode(
            when(start < end, sequence(self._block_at(start), self._block_at(end - 1)))
        )

    def _zone_span(self) -> tuple[Column, Column]:
        bucket_offsets = from_json(lit(json.dumps(self.zone_starts)), "array<bigint>")
        return get(bucket_offsets, _label_bucket()), get(
            bucket_offsets, _label_bucket() + 1
        )

    def _block_at(self, position: Column) -> Column:
        return call_function("div", position, lit(self.block_rows))


def _label_bucket() -> Column:
    return pmod(F.hash(col("label").cast("string")), lit(NUM_LABEL_BUCKETS))


@dataclass(frozen=True)
class _BlockSearch:
    """Searches a candidate block for the top ``keep`` matches in each score window of an anchor block."""

    keep: int
    same_label: bool
    scale: int

    def in_blocks(self, anchors: pa.Table, candidates: pa.Table) -> list:
        """Return the top matches for a block pair as columns: anchor id, anchor label, window, score, candidate id."""
        width = max(
            pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
            for table in (anchors, candidates)
        )
        (anchors, left), (candidates, right) = self._by_id(anchors, width), self._by_id(
            candidates, width
        )
        ids = [table["id"].to_numpy() for table in (anchors, candidates)]
        anchor_labels = anchors["label"].unique()
        label_codes = [
            pc.index_in(table["label"], anchor_labels).fill_null(-1).to_numpy()
            for table in (anchors, candidates)
        ]

        heaps = _TopKHeaps(anchors["windows"].combine_chunks(), self.keep)
        for row_start, col_start in product(
            range(0, len(left), TILE_ANCHORS), range(0, len(right), TILE_CANDIDATES)
        ):
            row_slice = slice(row_start, row_start + TILE_ANCHORS)
            col_slice = slice(col_start, col_start + TILE_CANDIDATES)
            scores = _scores(left[row_slice], right[col_slice])
            wrong_label = (
                label_codes[0][row_slice, None] == label_codes[1][col_slice]
            ) != self.same_label
            scores[wrong_label | (ids[0][row_slice, None] == ids[1][col_slice])] = (
                LOWEST
            )
            heaps.offer(row_slice, scores, ids[1][col_slice])

        window_indices, scores, match_ids = heaps.entries()
        return [
            *anchors.select(ANCHOR_COLUMNS).take(heaps.owners[window_indices]).columns,
            heaps.windows.take(window_indices),
            scores,
            match_ids,
        ]

    def _by_id(self, table: pa.Table, width: int) -> tuple[pa.Table, np.ndarray]:
        """Deduplicate rows by id and label, and return them sorted by id along with their quantized vectors."""
        matrix = np.floor(as_matrix(table["embedding"], width) * self.scale).astype(
            np.int64
        )
        keys = np.column_stack(
            [
                table["id"].to_numpy(),
                pc.index_in(table["label"], table["label"].unique()).to_numpy(),
            ]
        )
        order = np.lexsort([*matrix.T[::-1], *keys.T[::-1]])
        unique_indices = order[np.unique(keys[order], axis=0, return_index=True)[1]]
        return table.take(unique_indices), matrix[unique_indices]


class _TopKHeaps:
    """Tracks the top candidates for each anchor and score window in a bounded min-heap."""

    def __init__(self, windows: pa.ListArray, keep: int) -> None:
        self.windows = windows.flatten()
        self.owners = windows.value_parent_indices().to_numpy()
        self._low, self._high = (
            self.windows.field(bound).to_numpy().copy() for bound in ("low", "high")
        )
        self._keep, self._heaps = keep, defaultdict(list)

    def offer(self, anchor_slice: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the heaps from a score tile. Ids must ascend within and across tiles so a full heap can reject ties."""
        window_indices = np.arange(
            *np.searchsorted(self.owners, [anchor_slice.start, anchor_slice.stop])
        )
        for start in range(0, len(window_indices), TILE_ANCHORS):
            batch = window_indices[start : start + TILE_ANCHORS]
            batch_scores = scores[self.owners[batch] - anchor_slice.start]
            in_window = (batch_scores >= self._low[batch, None]) & (
                batch_scores <= self._high[batch, None]
            )
            has_match = in_window.any(axis=1)
            self._push_best(
                batch[has_match],
                np.where(in_window[has_match], batch_scores[has_match], LOWEST),
                ids,
            )

    def entries(self) -> np.ndarray:
        """Return all heap entries as an array with three rows: window index, score and candidate id."""
        records = [
            (window_index, score, ~inverted_id)
            for window_index, heap in self._heaps.items()
            for score, inverted_id in heap
        ]
        return np.array(records, np.int64).reshape(-1, 3).T

    def _push_best(
        self, window_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        for _ in range(self._keep):
            best = np.arange(len(window_indices)), scores.argmax(axis=1)
            for window_index, score, match_id in zip(
                window_indices.tolist(), scores[best].tolist(), ids[best[1]].tolist()
            ):
                if score > LOWEST:
                    self._push(window_index, (score, ~match_id))
            scores[best] = LOWEST

    def _push(self, window_index: int, entry: tuple[int, int]) -> None:
        heap = self._heaps[window_index]
        (heapq.heappush if len(heap) < self._keep else heapq.heappushpop)(heap, entry)
        if len(heap) == self._keep:
            self._low[window_index] = min(heap[0][0] + 1, HIGHEST)


def _scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute a tile's inner products. Overflows are detected with a floating-point product and set to ``LOWEST``."""
    scores = strassen_product(anchors, candidates.T)
    if (
        float(np.abs(anchors).max())
        * float(np.abs(candidates).max())
        * anchors.shape[1]
        >= HIGHEST
    ):
        scores[
            np.abs(anchors.astype(float) @ candidates.T.astype(float) - scores)
            >= HIGHEST
        ] = LOWEST
    return scores


def _top_k_per_window(
    anchors: DataFrame, candidates: DataFrame, search: _BlockSearch
) -> DataFrame:
    """Search every block pair that the rows were replicated to, and merge the results into a top-k per window."""
    block_keys = ["anchor_block", "candidate_block"]
    key_schema = anchors.select(
        *ANCHOR_COLUMNS, get("windows", 0).alias("window")
    ).schema.toNullable()
    schema = key_schema.add("score", "long").add("found_id", "long")
    arrow_schema = to_arrow_schema(schema)
    # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    cogrouped = anchors.groupBy(*block_keys).cogroup(
        candidates.toDF(*candidates.columns).groupBy(*block_keys)
    )
    matches = cogrouped.applyInArrow(
        lambda left, right: pa.table(
            search.in_blocks(left, right), schema=arrow_schema
        ),
        schema,
    )
    rank = row_number().over(
        Window.partitionBy(*ANCHOR_COLUMNS, "window").orderBy(desc("score"), "found_id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= search.keep)
