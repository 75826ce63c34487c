"""Building blocks for request logs and keyed tables.

Selecting one row per key uses an aggregate rather than a window: partial aggregation reduces a
hot key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, min_by, struct, when

ColumnNames = str | Sequence[str]

# The ``seq`` assigned to a stored row when it is merged into a log, so that it sorts first.
BEFORE_LOG_SEQ = -(2**63)


def as_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    """Return the rows of the given kinds, including duplicates."""
    return df.filter(col("kind").isin(*kinds))


def select_distinct_requests(
    log: DataFrame, kinds: ColumnNames, *columns: Column | str
) -> DataFrame:
    """Select ``seq`` and ``columns`` from requests of the given kinds, dropping duplicates."""
    return filter_by_kind(log, *as_list(kinds)).select("seq", *columns).distinct()


def stacked(*tables: DataFrame | None) -> DataFrame:
    """Union the tables by column name, skipping ``None`` and filling missing columns with null."""
    dfs = (df for df in tables if df is not None)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, key: ColumnNames, order: ColumnNames = "seq"
) -> DataFrame:
    """Return the earliest row for each key."""
    return _one_per_key(df, key, order, min_by)


def last_per_key(
    df: DataFrame, key: ColumnNames, order: ColumnNames = "seq"
) -> DataFrame:
    """Return the latest row for each key."""
    return _one_per_key(df, key, order, max_by)


def _one_per_key(
    df: DataFrame, key: ColumnNames, order: ColumnNames, agg_func
) -> DataFrame:
    keys = as_list(key)
    values = struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, struct(*as_list(order))).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(*df.columns)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: ColumnNames, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with one row per key.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits the skewed partitions.
    Skew handling only applies if the join shares its partitioning with no other operator, such as an aggregation
    on the same key before or after it. Wrapping the key in a no-op expression on input and output isolates the join.
    """
    key_exprs = {key: greatest(key, key) for key in as_list(on)}
    return df.join(lookup.withColumns(key_exprs), list(key_exprs), how).withColumns(
        key_exprs
    )


def prevent_broadcast(df: DataFrame, is_large: bool = True) -> DataFrame:
    """Hint a sort-merge join so that a large table is not broadcast, even if its compressed files are small."""
    return df.hint("merge") if is_large else df


def key_lookup(table: DataFrame, keys: DataFrame, on: ColumnNames) -> DataFrame:
    """Left join each row of ``keys`` to its earliest match in ``table``, adding a ``found`` flag."""
    earliest = first_per_key(table, on).drop("seq").withColumn("found", lit(True))
    return lookup_join(keys, earliest, on).fillna({"found": False})


def delete_by_key(table: DataFrame, keys: DataFrame, on: ColumnNames) -> DataFrame:
    """Remove the rows that match ``keys``. Unknown keys are ignored, and deletes do not cascade."""
    return table.join(
        keys.select(*as_list(on)).distinct(), as_list(on), "left_anti"
    ).select(*table.columns)


def keyed_upsert(
    updates: DataFrame, key: str, existing: DataFrame | None = None
) -> DataFrame:
    """Upsert ``updates`` into a keyed table: a key's last write sets its values, and its first sets its order.

    Returns the key, the values, ``writes``, ``first_seq`` and ``last_seq``. The result can be passed back
    as ``existing`` with the next batch. Batches may arrive in any order. Null keys are ignored.
    """
    value_cols = [name for name in updates.columns if name not in (key, "seq")]
    entries = updates.filter(col(key).isNotNull()).select(
        key,
        *value_cols,
        lit(1).alias("writes"),
        col("seq").alias("first_seq"),
        col("seq").alias("last_seq"),
    )
    if existing is not None:
        entries = entries.unionByName(existing.select(*entries.columns))
    merged = entries.groupBy(key).agg(
        max_by(struct(*value_cols), "last_seq").alias("_latest"),
        F.sum("writes").alias("writes"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    return merged.select(key, "_latest.*", "writes", "first_seq", "last_seq")


def refused(decisions: DataFrame, *accepted: str) -> DataFrame:
    """Return the rows whose ``outcome`` is not in ``accepted``, renaming that column to ``reason``."""
    return decisions.filter(~col("outcome").isin(*accepted)).withColumnRenamed(
        "outcome", "reason"
    )


def nullify_unless_outcome(
    decisions: DataFrame, outcome: str, values: Mapping[str, Column]
) -> DataFrame:
    """Set the given columns on rows with the given ``outcome``, and set them to null elsewhere."""
    return decisions.withColumns(
        {name: when(col("outcome") == outcome, value) for name, value in values.items()}
    )


def filter_by_outcome(decisions: DataFrame, *outcomes: str) -> DataFrame:
    """Return the rows with one of the given outcomes, dropping the ``outcome`` column."""
    return decisions.filter(col("outcome").isin(*outcomes)).drop("outcome")


def counter_or_zero(df: DataFrame, col_name: str) -> Column:
    """Return a counter column written by earlier batches, or 0 if the column does not exist yet."""
    return col(col_name) if col_name in df.columns else lit(0)
