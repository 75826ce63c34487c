"""Exact sequential decisions over an event log, computed in parallel.

Claims with no direct or transitive conflict are independent, so each connected component of the conflict graph
is processed separately in ``seq`` order. Only components too large for one task are split into slices.

Each slice is processed from an assumed state of the preceding slices.
The assumptions are then compared with the actual results, and slices with incorrect assumptions
are recomputed. The first slice needs no assumption, so every iteration finalizes at least one more slice,
and the result matches a single sequential pass over the log. A few iterations suffice unless a decision
cascades through many later slices.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.keyed import stacked
from tillhouse.operators.ordering.components import (
    map_to_components,
    connected_components,
)
from tillhouse.operators.ordering.slices import SLICE_COLUMN, plan_slices, may_be_busy
from tillhouse.operators.ordering.timeline import deduplicate_within_groups
from tillhouse.session import IterativeCheckpoint, checkpoint_to_parquet, saved

log = logging.getLogger(__name__)

# Columns holding each row's assumed and actual state from the preceding slices.
ASSUMED = "_assumed"
ACTUAL = "_actual"

COMPONENT = "_conflict"

# Each pass of ``iterate_to_fixed_point`` costs several shuffles, so scale up its minimum slice size by this factor.
CONVERGENCE_SLICE_FACTOR = 3

# A factory called with the key at the start of each group; returns a function mapping a row's inputs to its outputs.
Decider = Callable[[tuple], Callable[..., tuple]]


def sort_and_deduplicate_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Colocate each group in one partition, deduplicated and sorted by ``order_by``.

    The deduplication window also makes the grouping a required distribution of the plan. A bare ``repartition``
    would not: Spark drops it after a join on the same key, and may then re-plan that join and split the groups.
    """
    return deduplicate_within_groups(df, group_cols, order_by).sortWithinPartitions(
        *group_cols, *order_by
    )


def apply_decider(
    df: DataFrame,
    group_cols: Sequence[str],
    input_cols: Sequence[str],
    output_ddl: str,
    make_decider: Decider,
) -> DataFrame:
    """Apply a new decider to each group and append the columns defined by ``output_ddl``.

    The input must be prepared with :func:`sort_and_deduplicate_groups`. Rows are streamed in Arrow batches,
    so a whole group is never held in memory. Struct columns are passed to the decider as tuples.
    """
    decision_schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(decision_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = decide = None
        for batch in batches:
            decisions = []
            for group_key, values in zip(
                _as_tuples(batch.select(group_cols).columns),
                _as_tuples(batch.select(input_cols).columns),
            ):
                if group_key != current_key:
                    current_key = group_key
                    decide = make_decider(group_key)
                decisions.append(decide(*values))
            yield _with_decisions(batch, fields, decisions)

    return df.mapInArrow(
        process_batches, StructType(df.schema.fields + decision_schema.fields)
    )


def iterate_to_fixed_point(
    sliced_df: DataFrame,
    decide: Callable[[DataFrame], DataFrame],
    add_actual_state: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute stale slices until ``ASSUMED`` equals ``ACTUAL`` for every row.

    ``sliced_df`` must contain ``SLICE_COLUMN`` and ``ASSUMED``; ``add_actual_state`` adds ``ACTUAL``.
    """
    decisions_df = checkpoint_to_parquet(decide(sliced_df))
    checkpoint = IterativeCheckpoint()
    while True:
        checked_df = checkpoint.replace(
            add_actual_state(decisions_df).select(*decisions_df.columns, ACTUAL)
        )
        mismatched_df = checked_df.where(~col(ASSUMED).eqNullSafe(col(ACTUAL)))
        stale_slices = [
            row[SLICE_COLUMN]
            for row in mismatched_df.select(SLICE_COLUMN).distinct().collect()
        ]
        if not stale_slices:
            return checked_df.drop(ACTUAL)
        log.info("Slices to walk again: %d", len(stale_slices))
        is_stale = col(SLICE_COLUMN).isin(stale_slices)
        corrected_df = (
            checked_df.where(is_stale)
            .withColumn(ASSUMED, col(ACTUAL))
            .select(*sliced_df.columns)
        )
        decisions_df = (
            checked_df.where(~is_stale)
            .drop(ACTUAL)
            .unionByName(checkpoint_to_parquet(decide(corrected_df)))
        )


def resolve_claims(
    claims: DataFrame,
    conflict_keys: Sequence[Column],
    input_cols: Sequence[str],
    make_decider: Decider,
    add_actual_state: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Fill null ``accepted`` values for claims that conflict across keys, such as claims on unique names.

    ``conflict_keys`` are the graph nodes for all state a claim's decision reads or writes; the first must not be null.
    ``ASSUMED`` initially holds the state before the log. Decider state is scoped to one component or slice.
    """
    claims = checkpoint_to_parquet(claims)
    pending_df = claims.where(col("accepted").isNull()).drop("accepted")

    def decide(df: DataFrame) -> DataFrame:
        group_cols = [COMPONENT, SLICE_COLUMN]
        return apply_decider(
            sort_and_deduplicate_groups(df, group_cols),
            group_cols,
            [*input_cols, ASSUMED],
            "accepted boolean",
            make_decider,
        )

    unsliced_df = pending_df.withColumn(COMPONENT, lit(0))
    sliced_results = None
    if may_be_busy():
        components = connected_components(
            pending_df.select(conflict_keys[0], explode(array(*conflict_keys[1:])))
        )
        unsliced_df = checkpoint_to_parquet(
            map_to_components(
                pending_df.withColumn(COMPONENT, conflict_keys[0]),
                COMPONENT,
                components,
            )
        )
    if slice_plan := plan_slices(
        unsliced_df, [COMPONENT], ["seq"], CONVERGENCE_SLICE_FACTOR
    ):
        sliced_results = iterate_to_fixed_point(
            slice_plan.label(unsliced_df.where(slice_plan.is_busy)),
            decide,
            add_actual_state,
        )
        unsliced_df = unsliced_df.where(~slice_plan.is_busy)
    resolved_df = stacked(
        checkpoint_to_parquet(decide(unsliced_df.withColumn(SLICE_COLUMN, lit(0)))),
        sliced_results,
    )
    return (
        claims.dropna(subset="accepted")
        .unionByName(resolved_df.drop(COMPONENT, SLICE_COLUMN))
        .drop(ASSUMED)
    )


def _with_decisions(
    batch: pa.RecordBatch, fields: Sequence[pa.Field], decisions: Sequence[tuple]
) -> pa.RecordBatch:
    """Append ``decisions``, one tuple per row, to the batch as new columns."""
    for index, field in enumerate(fields):
        batch = batch.append_column(
            field, pa.array([decision[index] for decision in decisions], field.type)
        )
    return batch


def _as_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Convert Arrow columns to row tuples of Python values, with structs as nested tuples."""
    return zip(*(_to_list(column) for column in columns))


def _to_list(column: pa.Array) -> list:
    if pa.types.is_struct(column.type):
        return list(_as_tuples(column.flatten()))
    # NumPy conversion is much faster, but would cast integer columns containing nulls to float.
    if column.null_count and pa.types.is_integer(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
