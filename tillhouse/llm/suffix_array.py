"""Suffix array search for all occurrences of many short patterns in a single text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import concat_ranges

# Texts and patterns are stored as UTF-8 with each byte incremented by one, reserving 0 for separators and padding.
SEPARATOR = 0
MAX_BYTE = b"\xff"


class PatternSet:
    """Non-empty UTF-8 patterns, preprocessed for multi-pattern search."""

    def __init__(self, patterns: Sequence[bytes]) -> None:
        self.lengths = np.array([len(pattern) for pattern in patterns])
        self.depth = (int(self.lengths.max()) // 8 + 1) * 8
        shifted = [bytes(byte + 1 for byte in pattern) for pattern in patterns]
        # A suffix starts with a pattern if and only if it sorts between these lower and upper bounds.
        self._lowest = np.array(shifted, f"S{self.depth}")
        self._beyond = np.array(
            [pattern + MAX_BYTE for pattern in shifted], f"S{self.depth}"
        )

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match in a text of shifted bytes and separators."""
        padded = np.concatenate([text, np.zeros(self.depth, np.uint8)])
        suffixes = _sort_suffixes(padded, len(text), self.depth)
        windows = sliding_window_view(padded, self.depth)
        prefixes = windows[suffixes].view(self._lowest.dtype).ravel()
        first = np.searchsorted(prefixes, self._lowest)
        counts = np.searchsorted(prefixes, self._beyond) - first
        return suffixes[concat_ranges(first, counts)], np.repeat(
            np.arange(len(counts), dtype=np.int32), counts
        )


def _sort_suffixes(padded: np.ndarray, count: int, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, or up to a separator.

    Each pass compares eight bytes, and later passes only re-sort ties.
    """
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    sep_counts = np.cumsum(np.append(False, padded == SEPARATOR), dtype=np.int32)
    suffixes = np.arange(count, dtype=np.int32)
    positions = np.arange(count)
    group = np.zeros(count, np.int64)
    for offset in range(0, depth, 8):
        keys = words[suffixes[positions] + offset].astype(np.uint64)
        order = np.lexsort((keys, group)) if offset else np.argsort(keys)
        starts = suffixes[positions] = suffixes[positions][order]
        keys = keys[order]
        differs = np.append(True, (keys[1:] != keys[:-1]) | (group[1:] != group[:-1]))
        tied = ~(differs & np.append(differs[1:], True)) & (
            sep_counts[starts + offset + 8] == sep_counts[starts]
        )
        positions = positions[tied]
        group = np.cumsum(differs)[tied]
        if not len(positions):
            break
    return suffixes
