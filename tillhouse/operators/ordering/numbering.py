"""Global row numbering without shuffling the table into a single partition."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillhouse.operators.keyed import stacked
from tillhouse.session import checkpoint_to_parquet

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
ROW_MASK = (1 << 33) - 1


def with_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str = "position",
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order``, which must have no ties.

    The rows are range-partitioned, sorted and checkpointed, which freezes the partition boundaries. A row's
    number is its position in its partition plus the sizes of the preceding partitions, so only one summary per
    partition is collected. ``running_totals`` maps output to source columns for sums computed the same way.
    """
    totals = dict(running_totals or {})
    partitioned = checkpoint_to_parquet(
        df.orderBy(*order).withColumns(
            {
                "_range": spark_partition_id(),
                output_col: monotonically_increasing_id().bitwiseAND(ROW_MASK) + 1,
            }
        )
    )
    sums = [F.sum(source).alias(total) for total, source in totals.items()]
    partition_stats = partitioned.groupBy("_range").agg(
        count("*").alias(output_col), *sums
    )
    by_partition = {row["_range"]: row for row in partition_stats.collect()}

    def get_offset(measure: str) -> Column:
        amounts = (
            by_partition[i][measure] or 0 if i in by_partition else 0
            for i in range(max(by_partition, default=0))
        )
        offsets = json.dumps([str(offset) for offset in accumulate(amounts, initial=0)])
        array_type = f"array<{partition_stats.schema[measure].dataType.simpleString()}>"
        return get(from_json(lit(offsets), "array<string>").cast(array_type), "_range")

    running_window = (
        Window.partitionBy("_range")
        .orderBy(output_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {
        total: F.sum(source).over(running_window) + get_offset(total)
        for total, source in totals.items()
    }
    return partitioned.withColumns(
        {**columns, output_col: col(output_col) + get_offset(output_col)}
    ).drop("_range")


def top_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task keeps its local top rows, avoiding a full sort."""
    top_n = df.orderBy(*order).limit(limit)
    return top_n.withColumn(
        output_col, row_number().over(Window.orderBy(*order)).cast("bigint")
    )


def list_in_arrival_order(df: DataFrame, first: int | None = None) -> DataFrame:
    """Add each row's ``position`` in ``seq`` order, optionally limiting the result to ``first`` rows as a preview."""
    return (
        with_row_numbers(df, ["seq"]) if first is None else top_rows(df, ["seq"], first)
    )


def get_max_id(id_col: str, *tables: DataFrame, at_least: int = 0) -> int:
    """Return the maximum of ``id_col`` across the tables, with ``at_least`` as a lower bound."""
    ids = stacked(*(table.select(id_col) for table in tables))
    return ids.agg(greatest(F.max(id_col), lit(at_least))).first()[0]


def with_new_ids(
    df: DataFrame,
    id_col: str,
    after: int,
    order: Sequence[str] = ("seq",),
    taken: DataFrame | None = None,
) -> DataFrame:
    """Assign the lowest ids greater than ``after``, skipping any that already exist in ``taken``."""
    numbered = with_row_numbers(df, order, id_col)
    used_ids = (
        None
        if taken is None
        else taken.select(id_col).filter(col(id_col) > after).distinct()
    )
    if used_ids is None or not (num_used := used_ids.count()):
        return numbered.withColumn(id_col, col(id_col) + after)
    candidate_ids = df.sparkSession.range(
        after + 1, after + 1 + numbered.count() + num_used
    ).toDF(id_col)
    available_ids = with_row_numbers(
        candidate_ids.join(used_ids, id_col, "left_anti"), [id_col], "_turn"
    )
    return (
        numbered.withColumnRenamed(id_col, "_turn")
        .join(available_ids, "_turn")
        .select(*numbered.columns)
    )
