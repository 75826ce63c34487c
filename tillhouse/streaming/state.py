"""State management for order-dependent streams.

Batches must arrive in ascending ``seq`` order, but rows within a batch may be unordered. An event at or below the last
``seq`` applied for its key is a duplicate or a late arrival; it is written to ``late`` and does not update state.

State is bucketed by key, so a batch's I/O scales with the keys it contains, not with the total state size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.keyed import (
    last_per_key,
    lookup_join,
    prevent_broadcast,
    stacked,
)
from tillhouse.operators.ordering.slices import min_rows, working_on_rows
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.output import TableChange, Output, append, upsert
from tillhouse.streaming.feed import Batch, build_batch_writer


@dataclass(frozen=True)
class ResumedBatch:
    """A batch's on-time events (``timely``) and the prior ``state`` of its keys."""

    timely: DataFrame
    state: DataFrame


class OrderedBatch:
    """A micro-batch of an order-dependent stream.

    Attributes:
        overlaps: Whether its minimum ``seq`` is at or below the highest ``seq`` of earlier batches. Only an
            overlapping batch can contain late events.
        is_large: Whether it has too many rows to broadcast their keys or state through the driver.
    """

    def __init__(self, batch: Batch) -> None:
        self.rows = batch.rows
        self._output = batch.output
        self._late = []
        self.size, min_seq, max_seq = batch.rows.agg(
            count("*"), F.min("seq"), F.max("seq")
        ).first()
        high_watermark = batch.output.notes.get("last_seq")
        self.overlaps = (
            None not in (min_seq, high_watermark) and min_seq <= high_watermark
        )
        self.is_large = self.size >= min_rows(batch.rows)
        if self.size:
            batch.notes["last_seq"] = (
                max_seq if high_watermark is None else max(max_seq, high_watermark)
            )

    def resume(
        self, events: DataFrame, key: str, initial_state: DataFrame, state_table: str
    ) -> ResumedBatch:
        """Load the state for the keys in ``events`` and filter out late events.

        Each key's state and ``last_seq`` are read from ``state_table``, falling back to ``initial_state``.
        """
        if state_table not in self._output.tables:
            return ResumedBatch(events, initial_state)
        state_versions = self._output.versions(state_table, events, self.is_large)
        latest_state = checkpoint_to_parquet(
            last_per_key(stacked(initial_state, state_versions), key, order="last_seq")
        )
        if self.overlaps:
            with_last_seq = checkpoint_to_parquet(
                lookup_join(
                    events,
                    prevent_broadcast(
                        latest_state.select(key, "last_seq"), self.is_large
                    ),
                    key,
                )
            )
            is_late = (col("seq") <= col("last_seq")).eqNullSafe(True)
            self._late.append(with_last_seq.filter(is_late).select("seq"))
            events = with_last_seq.filter(~is_late).drop("last_seq")
        return ResumedBatch(events, latest_state.select(*initial_state.columns))

    def keep(self, state: DataFrame, key: str) -> TableChange:
        """Return an upsert of the new state and ``last_seq`` for the keys in this batch."""
        return upsert(state, key, at_most=self.size)

    def set_aside(self) -> dict[str, TableChange]:
        """Return the change that appends this batch's late events to the ``late`` table."""
        if self._late:
            return {
                "late": append(
                    self.rows.join(
                        prevent_broadcast(stacked(*self._late), self.is_large),
                        "seq",
                        "left_semi",
                    )
                )
            }
        return (
            {}
            if "late" in self._output.tables
            else {"late": append(self.rows.limit(0))}
        )


def build_ordered_writer(
    stream: DataFrame,
    output: Output,
    compute_changes: Callable[[OrderedBatch], dict[str, TableChange]],
) -> DataStreamWriter:
    """Build a writer that commits each batch's table changes along with its late events."""

    def compute_all_changes(raw_batch: Batch) -> dict[str, TableChange]:
        batch = OrderedBatch(raw_batch)
        with working_on_rows(batch.rows, batch.size):
            return compute_changes(batch) | batch.set_aside()

    return build_batch_writer(stream, output, compute_all_changes)
