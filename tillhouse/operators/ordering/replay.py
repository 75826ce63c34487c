"""Replay an event log through a stateful rule whose decisions depend on its earlier decisions.

A rejected request leaves the state unchanged, so a running sum cannot determine which requests succeed: from a stock
of 5, taking 3, 3 and 2 ends at 0, not -3. Each key's events are therefore collected into a sorted array, and the rule,
a column expression, is folded over it. This takes one shuffle and no Python UDFs.

Array sizes must stay bounded. A hot key is split into blocks that are folded in parallel once the opening state of
each block is known. Each rule implements its own way of computing those states.
"""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline_outer,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tillhouse.functions.arrays import running_aggregate
from tillhouse.operators.keyed import lookup_join, stacked
from tillhouse.operators.ordering.slices import may_be_busy, min_rows
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import (
    checkpoint_to_parquet,
    saved,
    get_shuffle_partitions,
    run_concurrently,
)

BLOCK = "_block"
EVENTS = "_events"
OPENING = "_opening"
POSITION = "_position"

# Lower bound on the block size, which is otherwise a tenth of the hot-key threshold.
MIN_BLOCK_SIZE = 128


@dataclass(frozen=True)
class Blocks:
    """The events of hot keys, split into blocks.

    ``rows`` holds the key, the zero-based ``BLOCK`` index, its sorted ``EVENTS`` and the key's ``OPENING`` state.
    Every block of a key except the last has ``size`` events.
    """

    rows: DataFrame
    key: str
    size: int

    @property
    def events(self) -> DataFrame:
        """One row per event, with its key, the key's ``OPENING`` state and its zero-based ``POSITION`` in the key."""
        exploded = self.rows.select(
            self.key, BLOCK, OPENING, posexplode(EVENTS).alias(POSITION, EVENTS)
        )
        position = col(BLOCK) * self.size + col(POSITION)
        return exploded.select(
            self.key, OPENING, position.alias(POSITION), f"{EVENTS}.*"
        )

    @property
    def starts(self) -> DataFrame:
        """Each key's state before the log, at ``POSITION`` -1."""
        start_position = lit(-1).cast("bigint").alias(POSITION)
        return self.rows.filter(col(BLOCK) == 0).select(
            self.key, start_position, f"{OPENING}.*"
        )


class ReplayRule(ABC):
    """State transitions for the events of one key. Events with a null key must leave the state unchanged.

    Attributes:
        key: The key column. Each of its values has an independent state.
        state: The type and initial value of each state field.
        unreported: State fields that are too large to include in the output for every event.
        longest_fold: An upper bound on the hot-key threshold, for rules whose state grows with the event count.
    """

    key: str
    state: Mapping[str, tuple[str, Any]]
    unreported: tuple[str, ...] = ()
    longest_fold: int = sys.maxsize

    @abstractmethod
    def step(self, state: Column, event: Column) -> Column:
        """Apply one event to ``state`` and return the :meth:`decision`."""

    @abstractmethod
    def open_blocks(self, blocks: Blocks) -> DataFrame:
        """For each key and ``BLOCK``, return the state fields before the block's first event."""

    def decision(self, outcome: Column | str, state: Column, **updates: Any) -> Column:
        """Build a struct of the ``outcome`` and the state fields with ``updates`` applied."""
        fields = (
            lit(updates.get(name, state[name])).cast(dtype).alias(name)
            for name, dtype in self._types
        )
        return struct(lit(outcome).alias("outcome"), *fields)

    def opening(self, df: DataFrame) -> Column:
        """Build a state struct from the columns of ``df``, using initial values for missing or null fields."""
        columns = {name: col(name) for name in df.columns}
        fields = (
            coalesce(columns.get(name, lit(None)), lit(initial)).cast(dtype).alias(name)
            for name, (dtype, initial) in self.state.items()
        )
        return struct(*fields)

    def decisions(self) -> Column:
        """Return the decision for each of a row's ``EVENTS``, starting from its ``OPENING`` state."""
        fields_ddl = ", ".join(f"{name} {dtype}" for name, dtype in self._types)
        initial = self.decision("", col(OPENING)).cast(
            f"struct<outcome string, {fields_ddl}>"
        )
        results = running_aggregate(col(EVENTS), initial, self.step)
        return (
            transform(results, lambda state: state.dropFields(*self.unreported))
            if self.unreported
            else results
        )

    @property
    def _types(self) -> list[tuple[str, str]]:
        return [(name, dtype) for name, (dtype, _) in self.state.items()]


def replay(
    events: DataFrame, rule: ReplayRule, prior_state: DataFrame | None = None
) -> DataFrame:
    """Add the ``outcome`` and resulting state to each event. Duplicate events are dropped.

    ``prior_state`` holds each key's state before the log; missing values default to the rule's initial state.
    """
    key = rule.key
    threshold = max(MIN_BLOCK_SIZE, min(min_rows(events), rule.longest_fold))
    prior_state = (
        events.select(key).limit(0)
        if prior_state is None
        else prior_state.dropna(subset=key)
    )
    opening_states = prior_state.select(key, rule.opening(prior_state).alias(OPENING))
    state_defaults = {OPENING: coalesce(OPENING, rule.opening(events.select()))}
    packed = events.select(
        key, "seq", struct("seq", *events.drop(key, "seq").columns).alias(EVENTS)
    )

    hot_keys, hot_blocks = (
        events.groupBy(col(key).alias("_busy"))
        .count()
        .filter(col("count") > threshold),
        None,
    )
    if may_be_busy() and not (hot_keys := saved(hot_keys)).isEmpty():
        is_hot = col(key).eqNullSafe(col("_busy"))
        hot_events, packed = (
            packed.join(hot_keys, is_hot, how) for how in ("left_semi", "left_anti")
        )
        hot_events, hot_states = run_concurrently(
            events.sparkSession,
            partial(saved, hot_events),
            partial(saved, opening_states.join(hot_keys, is_hot, "left_semi")),
        )
        block_size = max(MIN_BLOCK_SIZE, threshold // 10)
        ranked = (
            SkewAwareWindow.of(hot_events, key, distinct=True).with_rank(POSITION).rows
        )
        block_index = call_function("div", col(POSITION) - 1, lit(block_size)).alias(
            BLOCK
        )
        # Set the partition count explicitly: AQE would coalesce partitions by byte size, ignoring the cost of the fold.
        repartitioned = ranked.select(key, block_index, EVENTS).repartition(
            get_shuffle_partitions(events.sparkSession), key, BLOCK
        )
        blocks = repartitioned.groupBy(key, BLOCK).agg(
            sort_array(collect_list(EVENTS)).alias(EVENTS)
        )
        blocks = checkpoint_to_parquet(
            lookup_join(blocks, hot_states, key).withColumns(state_defaults)
        )
        block_states = rule.open_blocks(
            Blocks(blocks.dropna(subset=key), key, block_size)
        )
        block_states = saved(
            block_states.select(key, BLOCK, rule.opening(block_states).alias(OPENING))
        )
        hot_blocks = blocks.drop(OPENING).join(block_states, [key, BLOCK], "left")

    sorted_events = sort_array(collect_set(EVENTS)).alias(EVENTS)
    # Union the opening states with the events so that they share one shuffle, avoiding a join.
    grouped = (
        stacked(packed, opening_states)
        .repartition(key)
        .groupBy(key)
        .agg(sorted_events, F.max(OPENING).alias(OPENING))
    )
    all_blocks = stacked(grouped.filter(F.size(EVENTS) > 0), hot_blocks).withColumns(
        state_defaults
    )
    output_fields = (name for name in rule.state if name not in rule.unreported)
    return explode_decisions(all_blocks, rule.decisions(), key).select(
        *events.columns, "outcome", *output_fields
    )


def explode_decisions(
    blocks: DataFrame, decisions: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode each block's ``EVENTS`` into one row per event, with the fields of its decision."""
    pairs = zip_with(
        EVENTS,
        decisions,
        lambda event, decision: struct(event.alias("event"), decision.alias("then")),
    )
    return blocks.select(*passthrough_cols, inline_outer(pairs)).select(
        *passthrough_cols, "event.*", "then.*"
    )
