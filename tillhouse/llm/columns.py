"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    transform,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bitmap size for ``prefilter_by_key``: at most 2^19 rows of 64 bits each.
FILTER_BITS = 1 << 25

# Oversample by this factor, since the sample size varies and the distinct count is approximate.
OVERSAMPLING = 4
MIN_SAMPLE_ROWS = 100


def words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_fields(
    df: DataFrame,
    value: Column,
    to_struct: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Add the fields of the struct ``to_struct(value)`` as columns, replacing any with the same names.

    ``value`` is evaluated once per row. Passing it through a generator prevents Spark from inlining it
    into every field and into downstream filters.
    """
    temp_col = unique_column_name(df, "value")
    struct_df = df.withColumn(temp_col, explode(array(value))).withColumn(
        temp_col, to_struct(col(temp_col))
    )
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` is in ``keys_df``, plus possible false positives, without shuffling ``df``.

    Use this before a selective join on a large, wide table. It broadcasts a fixed-size bitmap of hashed keys
    (a single-hash Bloom filter), so a very large key set only raises the false positive rate.
    """
    slot = pmod(xxhash64(key), lit(FILTER_BITS))
    word_index = shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bitmap_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(single_bit(bit_index)).alias(bits_col)
    )
    return df.join(
        broadcast(bitmap_df),
        (word_index == col(word_col)) & (bit_get(bits_col, bit_index) == 1),
        "left_semi",
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows deterministically, regardless of partitioning or duplicates.

    Only a small multiple of ``size`` rows is shuffled. A plain top-k would send ``size`` rows from every task to a single one.
    """
    row_hash = uniform(*df.columns)
    distinct_count = df.agg(approx_count_distinct(row_hash)).first()[0]
    return (
        df.filter(row_hash * distinct_count < max(MIN_SAMPLE_ROWS, OVERSAMPLING * size))
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` (modulo 64) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer in [0, ``count``). ``count`` must be positive."""
    return explode(sequence(lit(0).cast("bigint"), lit(count).cast("bigint") - 1))
