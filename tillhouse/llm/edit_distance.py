"""Column expressions that test whether two strings are within a given edit distance."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    get,
    least,
    lit,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.columns import bind_once, single_bit

# The diagonal band plus a carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30

GRAM_SIZES = (1, 2)


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``max_edits``.

    The common prefix and suffix are stripped first, which does not affect the distance.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    stripped = _strip_common_affix(
        _strip_common_affix(array(left, right), F.left, F.right), F.right, F.left
    )
    return bind_once(
        transform(stripped, _split_characters),
        lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits),
    )


def gram_parities(text: Column) -> Column:
    """Return 64-bit signatures for character unigrams and bigrams, marking the hash buckets with an odd count."""

    def compute_parity(characters: Column, size: int) -> Column:
        positions = sequence(lit(1 - size), F.size(characters) - 1, lit(1))

        def toggle_bit(bits: Column, position: Column) -> Column:
            return bits.bitwiseXOR(
                single_bit(
                    F.hash(
                        *(get(characters, position + offset) for offset in range(size))
                    )
                )
            )

        return aggregate(positions, _bigint_literal(0), toggle_bit)

    return bind_once(
        split(text, ""),
        lambda characters: array(
            *(compute_parity(characters, size) for size in GRAM_SIZES)
        ),
    )


def passes_parity_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Compare parity signatures as a cheap prefilter with no false negatives: one edit replaces at most q q-grams."""
    hamming_distances = (
        (bit_count(left[index].bitwiseXOR(right[index])), size)
        for index, size in enumerate(GRAM_SIZES)
    )
    return reduce(
        and_, (distance <= 2 * size * max_edits for distance, size in hamming_distances)
    )


def _strip_common_affix(pair: Column, take_affix, take_rest) -> Column:
    """Strip two strings' longest common prefix or suffix (selected by ``take_affix``), found by binary search."""

    def trim(texts: Column, min_length: Column) -> Column:
        def extend_match(length: Column, step: Column) -> Column:
            is_match = (length + step <= min_length) & (
                take_affix(texts[0], length + step)
                == take_affix(texts[1], length + step)
            )
            return when(is_match, length + step).otherwise(length)

        affix_length = aggregate(
            lit([1 << power for power in reversed(range(31))]), lit(0), extend_match
        )
        return bind_once(
            affix_length,
            lambda length: transform(
                texts, lambda text: take_rest(text, F.length(text) - length)
            ),
        )

    return bind_once(
        pair,
        lambda texts: bind_once(
            least(F.length(texts[0]), F.length(texts[1])), lambda n: trim(texts, n)
        ),
    )


def _banded_edit_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """Test for at most ``max_edits`` edits using bit-parallel edit distance (Myers, 1999) on a diagonal band (Hyyro, 2003).

    Bit k represents diagonal ``k - max_edits``. The ``rises`` and ``falls`` fields mark the cells of a column with a
    vertical delta of +1 and -1 (VP and VN). ``distance`` tracks the diagonal that ends in the last cell.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    padding_mask = (1 << max_edits) - 1
    length_diff = F.size(pattern) - F.size(text)

    def build_state(vp: Column, vn: Column, distance: Column, column: Column) -> Column:
        return struct(
            vp.alias("rises"),
            vn.alias("falls"),
            distance.alias("distance"),
            column.alias("column"),
        )

    def advance(state: Column, character: Column) -> Column:
        vp = state["rises"]
        vn = state["falls"]
        band_start = state["column"] - max_edits
        match_bits = (
            when(
                get(pattern, band_start + bit) == character, _bigint_literal(1 << bit)
            ).otherwise(0)
            for bit in range(width)
        )

        def diagonal_zero_mask(matches: Column) -> Column:
            carry_bits = (matches.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry_bits.bitwiseOR(matches).bitwiseOR(vn).bitwiseAND(band_mask)

        def next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(d0.bitwiseOR(vp).bitwiseXOR(band_mask))
            shifted_d0 = shiftright(d0, 1)
            return build_state(
                d0.bitwiseAND(vp).bitwiseOR(
                    shifted_d0.bitwiseOR(hp).bitwiseXOR(band_mask)
                ),
                shifted_d0.bitwiseAND(hp),
                state["distance"] + 1 - bit_get(d0, length_diff + max_edits),
                state["column"] + 1,
            )

        return when(state["distance"] > max_edits, state).otherwise(
            bind_once(bind_once(sum(match_bits), diagonal_zero_mask), next_state)
        )

    initial = build_state(
        _bigint_literal(band_mask - padding_mask),
        _bigint_literal(padding_mask),
        F.abs(length_diff),
        lit(0),
    )
    return aggregate(text, initial, advance)["distance"] <= max_edits


def _split_characters(text: Column) -> Column:
    return when(text != "", split(text, "")).otherwise(array())


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")
