"""Deduplicate a stream of requests, no matter how late a duplicate arrives.

``dropDuplicates`` would keep one state row per request indefinitely. Here the state store has one row per block of
``seq`` values, covering several thousand requests. Dense blocks are stored as bitmaps and sparse blocks are
delta-encoded, so each request takes between one bit and a few bytes of state.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from tillhouse.sources.output import TableChange, Output
from tillhouse.streaming.feed import SEQ_GAP, Batch, build_batch_writer

REQUESTS_PER_BLOCK = 8192

# A bitmap is smaller than delta encoding once about one in this many offsets has been seen.
BITMAP_DENSITY = 16


def build_deduplicating_writer(
    requests: DataFrame,
    output: Output,
    changes: Callable[[Batch], dict[str, TableChange]],
    seq_gap: int = 1,
) -> DataStreamWriter:
    """Build a writer like ``build_batch_writer`` that deduplicates requests by ``seq`` within and across batches.

    ``seq_gap`` is the approximate spacing of ``seq`` values. It sets the block size, is fixed by the first non-empty
    batch, and does not affect results. Columns pass through pandas, so they must be strings or non-null numbers.
    """
    seq_gap = output.notes.get(SEQ_GAP, seq_gap)
    offset_bits = min(62, (seq_gap * REQUESTS_PER_BLOCK - 1).bit_length())

    def deduplicate_block(
        key: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen = unpack_block(*state.get) if state.exists else np.zeros(0, np.int64)
        for pdf in pdf_iter:
            offsets, row_indices = np.unique(
                pdf["seq"].to_numpy() - (int(key[0]) << offset_bits), return_index=True
            )
            is_new = ~np.isin(offsets, seen, assume_unique=True)
            seen = np.insert(
                seen, np.searchsorted(seen, offsets[is_new]), offsets[is_new]
            )
            yield pdf.iloc[row_indices[is_new], :-1]
        state.update(pack_block(seen))

    def compute_changes_and_record_gap(batch: Batch) -> dict[str, TableChange]:
        if SEQ_GAP not in output.notes and not batch.rows.isEmpty():
            batch.notes[SEQ_GAP] = seq_gap
        return changes(batch)

    blocks = requests.withColumn("_block", shiftright("seq", offset_bits)).groupBy(
        "_block"
    )
    deduplicated = blocks.applyInPandasWithState(
        deduplicate_block,
        requests.schema,
        "bitmap binary, gaps binary",
        "append",
        "NoTimeout",
    )
    return build_batch_writer(deduplicated, output, compute_changes_and_record_gap)


def pack_block(offsets: np.ndarray) -> tuple[bytes | None, bytes | None]:
    """Compress a non-empty array of increasing, non-negative offsets as either a bitmap or deltas."""
    if offsets[-1] < BITMAP_DENSITY * len(offsets):
        return zlib.compress(np.packbits(np.bincount(offsets).astype(bool))), None
    byte_planes = (
        np.diff(offsets, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T
    )
    return None, zlib.compress(byte_planes.tobytes())


def unpack_block(bitmap: bytes | None, deltas: bytes | None) -> np.ndarray:
    """Decode the offsets compressed by :func:`pack_block`."""
    if bitmap is not None:
        return np.flatnonzero(
            np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        )
    return (
        np.frombuffer(zlib.decompress(deltas), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .cumsum()
    )
