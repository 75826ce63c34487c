"""Align two tokenizations of the same texts by splitting them into groups at shared token boundaries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import offsets, concat_ranges
from tillhouse.llm.byte_tokenizers import ByteTokenizer

# An id pair is packed into one integer: side B's id in the low ID_BITS bits and side A's id in the bits above.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1


@dataclass(frozen=True)
class GroupedTokenIds:
    """Flattened token ``ids`` of all texts. ``bounds`` holds each group's start offset, then the final end offset."""

    ids: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and occurrence count of each distinct (group, id) pair."""
        groups = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        keys, counts = np.unique(groups << ID_BITS | self.ids, return_counts=True)
        return keys >> ID_BITS, keys & ID_MASK, counts


@dataclass(frozen=True)
class TokenGroups:
    """Aligned groups for both sides. ``texts`` holds each text's first group index, then the total group count."""

    a: GroupedTokenIds
    b: GroupedTokenIds
    texts: np.ndarray

    def sizes(self) -> list[np.ndarray]:
        """Return per-text counts of side A tokens, side B tokens, groups and links."""
        link_offsets = offsets(np.diff(self.a.bounds) * np.diff(self.b.bounds))
        starts = (
            self.a.bounds[self.texts],
            self.b.bounds[self.texts],
            self.texts,
            link_offsets[self.texts],
        )
        return [np.diff(positions) for positions in starts]

    def lists(self, side: GroupedTokenIds) -> list[pa.Array]:
        """Return each text's token ids and group sizes for one side, as Arrow list arrays."""
        sizes = pa.ListArray.from_arrays(
            self.texts, np.diff(side.bounds).astype(np.int32)
        )
        return [pa.ListArray.from_arrays(side.bounds[self.texts], side.ids), sizes]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed id pair, text index and link count for each pair of A and B ids that share a group.

        Counts of repeated ids are multiplied instead of enumerating every pair, which keeps the output small for long
        spans with no shared token boundary.
        """
        (group_a, id_a, counts_a), (group_b, id_b, counts_b) = (
            self.a.distinct(),
            self.b.distinct(),
        )
        widths = np.bincount(group_b, minlength=self.texts[-1])
        left = np.repeat(np.arange(len(id_a)), widths[group_a])
        right = concat_ranges(offsets(widths)[group_a], widths[group_a])
        group_to_text = np.repeat(np.arange(len(self.texts) - 1), np.diff(self.texts))
        return (
            id_a[left] << ID_BITS | id_b[right],
            group_to_text[group_a[left]],
            counts_a[left] * counts_b[right],
        )


def make_aligner(
    a: ByteTokenizer, b: ByteTokenizer
) -> Callable[[pa.Array], TokenGroups]:
    """Build a function that maps texts to their aligned token groups.

    A text has no groups if it is empty or does not round-trip through both tokenizers.
    """
    encoders = a.start(), b.start()
    vocabs = [pa.array(tokenizer.tokens, pa.large_binary()) for tokenizer in (a, b)]
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))

    def align(texts: pa.Array) -> TokenGroups:
        strings = texts.to_pylist()
        expected = pc.binary_join_element_wise(space, texts.cast(space.type), empty)
        encoded = [
            pa.array(encode(strings), pa.large_list(pa.int32())) for encode in encoders
        ]
        is_valid = pc.not_equal(expected, space)
        for ids, vocab in zip(encoded, vocabs):
            decoded = pc.binary_join(
                pa.LargeListArray.from_arrays(ids.offsets, vocab.take(ids.values)),
                empty,
            )
            is_valid = pc.and_(is_valid, pc.equal(decoded, expected))

        text_starts = offsets(
            pc.if_else(is_valid, pc.binary_length(expected), 0).to_numpy()
        )
        valid_ids = [ids.filter(is_valid).flatten().to_numpy() for ids in encoded]
        starts = [
            offsets(pc.binary_length(vocab).to_numpy()[ids])
            for ids, vocab in zip(valid_ids, vocabs)
        ]
        boundary_counts = np.zeros(text_starts[-1] + 1, np.int8)
        for positions in starts:
            boundary_counts[positions] += 1
        bounds = [
            np.flatnonzero(boundary_counts[positions] == 2) for positions in starts
        ]
        return TokenGroups(
            *map(GroupedTokenIds, valid_ids, bounds),
            np.searchsorted(starts[0][bounds[0]], text_starts),
        )

    return align


def make_group_formatter(vocab_size: int) -> Callable[[TokenGroups], pa.Array]:
    """Build a function that formats each text's groups as a string such as ``a1,a2|b1;a3|b2,b3``."""
    delimiters = ",", "|", ";", ""
    id_strings = pa.array(
        [f"{sep}{token_id}" for sep in delimiters for token_id in range(vocab_size)],
        pa.large_string(),
    )

    def format_groups(groups: TokenGroups) -> pa.Array:
        a, b = groups.a, groups.b
        group_starts = a.bounds + b.bounds
        b_starts = a.bounds[1:] + b.bounds[:-1]
        ids = np.empty(group_starts[-1], np.int32)
        sep_idx = np.zeros(group_starts[-1] + 1, np.int32)
        ids[concat_ranges(group_starts[:-1], np.diff(a.bounds))] = a.ids
        ids[concat_ranges(b_starts, np.diff(b.bounds))] = b.ids
        for sep, positions in (
            ("|", b_starts),
            (";", group_starts),
            ("", group_starts[groups.texts]),
        ):
            sep_idx[positions] = delimiters.index(sep)
        parts = pa.LargeListArray.from_arrays(
            group_starts[groups.texts], id_strings.take(sep_idx[:-1] * vocab_size + ids)
        )
        return pc.binary_join(parts, pa.scalar("", id_strings.type)).cast(pa.string())

    return format_groups
