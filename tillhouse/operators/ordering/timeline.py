"""Window functions that distribute skewed keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    least,
    max_by,
    struct,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.operators.keyed import ColumnNames, as_list
from tillhouse.operators.ordering.slices import SLICE_COLUMN, SlicePlan, plan_slices
from tillhouse.session import checkpoint_to_parquet

SORT_KEY_PREFIX = "_sort_key_"


@dataclass(frozen=True)
class SkewAwareWindow:
    """An ordered, per-key window for adding ranks, running totals and previous values.

    An unskewed key is one window partition. A skewed key is split into slices: the window runs within
    each slice and is combined with one summary row per preceding slice. Null is treated as a
    regular key. The input is read several times, so checkpoint it if it is expensive to compute.
    """

    _rows: DataFrame
    _by: list[str]
    _order: list[str]
    _slicing: SlicePlan | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partition_by: ColumnNames,
        order_by: Sequence[Column | str] = ("seq",),
        distinct: bool = False,
        then: ColumnNames = (),
    ) -> SkewAwareWindow:
        """Create an ascending window. Only duplicates may tie; ``distinct`` drops them in the same shuffle.

        The ``then`` columns break ties in ``order_by``. They are never sampled or used as slice boundaries,
        so their values may be of any length.
        """
        slice_plan = plan_slices(df, as_list(partition_by), order_by)
        if distinct and slice_plan and slice_plan.has_many_copies:
            return cls.of(
                checkpoint_to_parquet(df.distinct()), partition_by, order_by, then=then
            )
        # Project computed sort keys as columns; otherwise Spark re-sorts for every window over an expression.
        sort_cols = [
            key if isinstance(key, str) else f"{SORT_KEY_PREFIX}{index}"
            for index, key in enumerate(order_by)
        ]
        computed_keys = {
            name: key
            for name, key in zip(sort_cols, order_by)
            if not isinstance(key, str)
        }
        keyed_df = (slice_plan.label(df) if slice_plan else df).withColumns(
            computed_keys
        )
        window = cls(
            keyed_df, as_list(partition_by), [*sort_cols, *as_list(then)], slice_plan
        )
        if distinct:
            return replace(
                window,
                _rows=deduplicate_within_groups(
                    keyed_df, window._partition, window._order
                ),
            )
        return window

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal helper columns."""
        return self._rows.drop(
            SLICE_COLUMN,
            *(name for name in self._order if name.startswith(SORT_KEY_PREFIX)),
        )

    def with_rank(self, output_col: str) -> SkewAwareWindow:
        """Add the 1-based row number within each key."""
        row_number = F.row_number().over(self._window).cast("bigint")
        return self._with(output_col, row_number, count("*"), F.sum, _add_offset)

    def with_total(self, output_col: str, value: Column) -> SkewAwareWindow:
        """Add the running total of ``value``, including the current row and treating nulls as 0."""
        running_total = F.sum(or_zero(value)).over(
            self._window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._with(output_col, running_total, F.sum(value), F.sum, _add_offset)

    def with_previous(self, output_col: str, value: Column) -> SkewAwareWindow:
        """Add the last non-null ``value`` among the key's preceding rows."""
        previous = _last_non_null(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, -1)
        )
        last_in_slice = max_by(value, when(value.isNotNull(), struct(*self._order)))
        return self._with(output_col, previous, last_in_slice, _last_non_null, coalesce)

    def with_lowest(self, output_col: str, value: Column) -> SkewAwareWindow:
        """Add the minimum ``value`` among the key's preceding rows."""
        preceding_min = F.min(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._with(output_col, preceding_min, F.min(value), F.min, least)

    @property
    def _partition(self) -> list[str]:
        return [*self._by, SLICE_COLUMN] if self._slicing else self._by

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self._order)

    def _with(
        self,
        output_col: str,
        window_expr: Column,
        slice_agg: Column,
        cross_slice_agg: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> SkewAwareWindow:
        df = self._rows.withColumn(output_col, window_expr)
        if self._slicing:
            skewed_df = self._rows.filter(self._slicing.is_busy)
            summaries = skewed_df.groupBy(*self._partition).agg(
                slice_agg.alias("_summary")
            )
            preceding_slices = (
                Window.partitionBy(*self._by)
                .orderBy(SLICE_COLUMN)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            # Structs compare null fields as equal, which makes the join null-safe.
            join_key = struct(*self._partition)
            prefix_aggregates = summaries.select(
                join_key.alias("_part"),
                cross_slice_agg(col("_summary"))
                .over(preceding_slices)
                .alias("_carried"),
            )
            # Safe to broadcast: one row per slice, bounded by ``MAX_SLICES``.
            df = df.join(broadcast(prefix_aggregates), join_key == col("_part"), "left")
            df = df.withColumn(
                output_col, combine(col(output_col), col("_carried"))
            ).drop("_part", "_carried")
        return replace(self, _rows=df)


def deduplicate_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep one row per sort key in each group. Later windows over the same groups reuse the shuffle and sort."""
    sort_key = struct(*order_by)
    flagged_df = df.withColumn(
        "_is_copy",
        lag(sort_key)
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .eqNullSafe(sort_key),
    )
    return flagged_df.filter(~col("_is_copy")).drop("_is_copy")


def as_of(
    requests: DataFrame,
    changes: DataFrame,
    join_key: str,
    output_col: str,
    following: bool = False,
    identity: ColumnNames = (),
) -> DataFrame:
    """As-of join each request to the latest change with the same key and a lower ``seq``.

    The change's non-key columns are added as the struct ``output_col``, which is null if there is no match;
    null keys never match. With ``following``, match the next change instead. Requests and changes
    are sorted together, so the cost per key scales with the sum of their row counts, not the product.
    Requests with the same key and ``seq`` are deduplicated unless their ``identity`` columns differ.
    """
    payload = struct(*(column for column in changes.columns if column != join_key))
    keyed_changes = changes.filter(col(join_key).isNotNull()).select(
        join_key, "seq", payload.alias("_change")
    )
    combined_df = requests.unionByName(keyed_changes, allowMissingColumns=True)
    order_by = [
        bitwise_not("seq") if following else "seq",
        col("_change").isNotNull(),
        *as_list(identity),
    ]
    matched_df = (
        SkewAwareWindow.of(combined_df, join_key, order_by, distinct=True)
        .with_previous(output_col, col("_change"))
        .rows
    )
    return matched_df.filter(col("_change").isNull()).drop("_change")


def _add_offset(own: Column, carried: Column) -> Column:
    return own + or_zero(carried)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)
