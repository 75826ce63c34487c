"""Word shingle sets, MinHash signatures and exact Jaccard comparison for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import offsets

NUM_PERMUTATIONS = 128

# The multipliers are odd, so each one defines a permutation of the 32-bit shingle hashes.
PERMUTATION_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(bytes([i])) | 1 for i in range(NUM_PERMUTATIONS)], np.uint32
)

# 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, after lowercasing ASCII letters.

    A text with fewer than ``ngram_size`` words produces one shingle of all its words, or none if it has no words.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary)), np.uint64
    )[encoded.indices.to_numpy()]
    word_counts = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        minlength=len(texts),
    )
    ngram_hashes = _hash_ngrams(word_hashes, ngram_size)
    return [
        (
            _sorted_unique(ngram_hashes[start : end - ngram_size + 1])
            if end - start >= ngram_size
            else _hash_ngrams(word_hashes[start:end], end - start)
        )
        for start, end in pairwise(offsets(word_counts).tolist())
    ]


def minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's minimum hash under each of ``NUM_PERMUTATIONS`` permutations.

    The fraction of positions at which two signatures match estimates the Jaccard similarity of their sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(sets), NUM_PERMUTATIONS), np.uint32)
    signatures[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in PERMUTATION_MULTIPLIERS
        ]
    )
    return signatures.view(np.int32)


def link_within_nodes(
    sets: list[np.ndarray], nodes_per_set: list[list[int]], threshold: float
) -> np.ndarray:
    """Label connected components, linking sets that share a node and have Jaccard similarity >= ``threshold``.

    The result is exact for all pairs that share a node. A pair's intersection is skipped only if the sets are
    already connected, or if too few of their shingles occur in any other set to reach the threshold.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared_shingles = [
        ids[frequencies[ids] > 1] for ids in np.split(shingle_ids, offsets(sizes)[1:-1])
    ]
    shared_sizes = np.array([len(ids) for ids in shared_shingles])
    labels = np.arange(len(sets))
    in_current_set = np.zeros(len(frequencies), bool)
    members_by_node = _group_members_by_node(nodes_per_set)
    for current, nodes in enumerate(nodes_per_set):
        shares_node = np.zeros(len(sets), bool)
        for node in nodes:
            shares_node[members_by_node[node]] = True
        candidates = np.flatnonzero(shares_node[:current])
        max_overlap = np.minimum(shared_sizes[candidates], shared_sizes[current])
        max_jaccard = max_overlap / (sizes[candidates] + sizes[current] - max_overlap)
        ranked_candidates = candidates[np.argsort(-max_jaccard, kind="stable")][
            : np.count_nonzero(max_jaccard >= threshold)
        ]
        in_current_set[shared_shingles[current]] = True
        for candidate in ranked_candidates.tolist():
            if labels[candidate] != labels[current]:
                overlap = np.count_nonzero(in_current_set[shared_shingles[candidate]])
                if overlap / (sizes[candidate] + sizes[current] - overlap) >= threshold:
                    labels[labels == labels[current]] = labels[candidate]
        in_current_set[shared_shingles[current]] = False
    return labels


def _group_members_by_node(nodes_per_set: list[list[int]]) -> dict[int, np.ndarray]:
    members_by_node: dict[int, list[int]] = {}
    for set_index, nodes in enumerate(nodes_per_set):
        for node in nodes:
            members_by_node.setdefault(node, []).append(set_index)
    return {node: np.array(members) for node, members in members_by_node.items()}


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sequence of ``ngram_size`` consecutive words."""
    ngram_hashes = np.zeros(
        max(len(word_hashes) - ngram_size + 1, 0) if ngram_size else 0, np.uint64
    )
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]
