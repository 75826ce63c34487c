"""Hash-bucketed tables that support partition pruning for key lookups.

The bucket count scales with table size and is always a power of two. Buckets are numbered like the nodes of a binary
tree over the hash space: 1 covers all of it, 2 and 3 a half each, and 4 to 7 a quarter each. A single filter on the
keys' leaf buckets and their ancestors therefore works for tables and table parts of any size.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.keyed import prevent_broadcast
from tillhouse.session import saved

BUCKET_COLUMN = "key_bucket"

# Approximate maximum rows per bucket, until a table reaches the limit of ``2 ** MAX_BITS`` buckets.
BUCKET_ROWS_SETTING = "spark.tillhouse.bucket.rows"
DEFAULT_BUCKET_ROWS = 65_536
MAX_BITS = 14


def bucket_bits(spark: SparkSession, row_count: int) -> int:
    """Return the number of hash bits used to assign buckets in a table with ``row_count`` rows."""
    rows_per_bucket = int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))
    return min(MAX_BITS, (max(row_count - 1, 0) // rows_per_bucket).bit_length())


def partition_into_buckets(df: DataFrame, key: str, bits: int) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and rebalance to write one file per bucket, or several for a bucket with a hot key."""
    return df.withColumn(BUCKET_COLUMN, _bucket_id(key, bits)).hint(
        "rebalance", BUCKET_COLUMN
    )


def bucket_pruning_filter(keys: DataFrame, key: str, bits: int) -> Column:
    """Return a predicate matching the buckets, up to depth ``bits``, that may contain any of ``keys``.

    A null bucket ID is treated as the root bucket, 1.
    """
    if not bits:
        return lit(True)
    leaf_buckets = keys.agg(collect_set(_bucket_id(key, bits))).first()[0]
    bucket_ids = sorted(
        {1} | {bucket >> shift for bucket in leaf_buckets for shift in range(bits)}
    )
    return expr(f"coalesce({BUCKET_COLUMN}, 1) IN ({', '.join(map(str, bucket_ids))})")


class BucketedLookupTable:
    """A table optimized for repeated lookups of a few keys. A bucketed copy is materialized on first use."""

    def __init__(self, df: DataFrame, key: str) -> None:
        self._rows, self._key = df, key

    def rows_of(self, keys: DataFrame, disable_broadcast: bool = False) -> DataFrame:
        """Return the rows whose key is in ``keys``. Set ``disable_broadcast`` if ``keys`` is too large to broadcast."""
        (df, bits), lookup_keys = self._stored, prevent_broadcast(
            keys.select(self._key).distinct(), disable_broadcast
        )
        matches = df.filter(bucket_pruning_filter(keys, self._key, bits)).join(
            lookup_keys, self._key, "left_semi"
        )
        return matches.select(*self._rows.columns)

    @cached_property
    def _stored(self) -> tuple[DataFrame, int]:
        bits = bucket_bits(self._rows.sparkSession, self._rows.count())
        return (
            saved(partition_into_buckets(self._rows, self._key, bits), BUCKET_COLUMN)
            if bits
            else self._rows
        ), bits


def _bucket_id(key: str, bits: int) -> Column:
    """Compute the bucket ID. Keys are hashed as strings so that equal numbers of different types share a bucket."""
    return (
        shiftrightunsigned(xxhash64(col(key).cast("string")), 64 - bits) + 2**bits
    ).cast("int")
