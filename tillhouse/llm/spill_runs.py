"""Sorted spill runs of (key, value) records, compressed with zstandard and streamed back one frame at a time."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

FRAME_RECORDS = 32_768
LENGTH_BYTES = 4

# Parallel arrays of keys, in ascending order, and their values.
Frame = tuple[np.ndarray, np.ndarray]


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> Frame:
    """Sum the values for each key and return them sorted by key. The input may be unsorted."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values[order], starts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def concat_frames(frames: Iterable[Frame]) -> Frame:
    """Concatenate one or more frames in input order."""
    keys, values = zip(*frames)
    return np.concatenate(keys), np.concatenate(values)


def write_run(frames: Iterable[Frame]) -> bytes:
    """Compress consecutive frames into a run. Keys are delta-encoded, then keys and values are byte-shuffled."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for keys, values in frames:
        for start in range(0, len(keys), FRAME_RECORDS):
            chunk = slice(start, start + FRAME_RECORDS)
            payload = np.concatenate(
                [np.diff(keys[chunk], prepend=0), values[chunk]]
            ).astype("<i8")
            compressed = compressor.compress(
                payload.view(np.uint8).reshape(-1, 8).T.tobytes()
            )
            parts += len(compressed).to_bytes(LENGTH_BYTES), compressed
    return b"".join(parts)


def read_run(run: bytes) -> Iterator[Frame]:
    """Decompress a run and yield its frames. Frames are never empty."""
    remaining = memoryview(run)
    while remaining:
        end = LENGTH_BYTES + int.from_bytes(remaining[:LENGTH_BYTES])
        byte_planes = np.frombuffer(
            zstandard.decompress(remaining[LENGTH_BYTES:end]), np.uint8
        ).reshape(8, -1)
        deltas, values = byte_planes.T.copy().view("<i8").reshape(2, -1)
        yield deltas.cumsum(), values
        remaining = remaining[end:]


def merge_runs(runs: Sequence[bytes]) -> Iterator[Frame]:
    """K-way merge sorted runs, summing values by key and buffering one frame per run.

    A min-heap orders the runs by the last key of their buffered frame. No unread frame can contain a key below the
    heap minimum, so all records up to that bound are emitted and the run whose frame ends there is advanced.
    """
    readers = [read_run(run) for run in runs]
    buffers = {}
    heap = []

    def advance(run_idx: int) -> None:
        buffers.pop(run_idx, None)
        if frame := next(readers[run_idx], None):
            buffers[run_idx] = frame
            heapq.heappush(heap, (frame[0][-1], run_idx))

    for run_idx in range(len(readers)):
        advance(run_idx)
    while heap:
        bound, ready_frames = heap[0][0], []
        for run_idx, (keys, values) in buffers.items():
            split_idx = np.searchsorted(keys, bound, "right")
            ready_frames.append((keys[:split_idx], values[:split_idx]))
            buffers[run_idx] = keys[split_idx:], values[split_idx:]
        yield sum_by_key(*concat_frames(ready_frames))
        while heap and heap[0][0] == bound:
            advance(heapq.heappop(heap)[1])
