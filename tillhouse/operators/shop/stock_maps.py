"""Compute each block's opening stock for high-volume products without replaying their requests sequentially.

If a cart add with insufficient stock were partially filled, the stock could be derived from running sums. That
value is a lower bound, the floor. The actual stock exceeds the floor by less than the largest add: the two only
diverge when an add is rejected, and at that point the stock is less than the rejected quantity.

A block's opening stock therefore lies in a narrow range that can be precomputed. Over that range, its closing stock
is a piecewise linear transfer function (a map) with few segments, each of slope 0 or 1. As in a parallel prefix scan,
these functions are composed up a tree, and the known initial stock is then propagated back down.

With increasingly large, distinct quantities, a function can have exponentially many segments; evaluating such a log
is P-complete. Functions are therefore left uncomposed if the result would be too large, and a block whose own
function is too large falls back to its raw stock changes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    col,
    greatest,
    inline_outer,
    least,
    lit,
    shiftright,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.arrays import running_aggregate
from tillhouse.operators.ordering.settling import sort_and_deduplicate_groups
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import checkpoint_to_parquet, saved, get_shuffle_partitions

PLACE = ["stretch", "seq"]

# The tree has a fan-out of 2**NODE_BITS.
NODE_BITS = 5

# Maximum segment counts for a stored transfer function and for a block's function while it is being built.
MAX_PIECES, MAX_DRAFT_PIECES = 4096, 262_144

# A segment is (lowest opening stock, closing stock at that opening, slope of 0 or 1).
MapSegment = Sequence[int]


class StockTransferFunction:
    """Piecewise linear function from opening stock (up to ``top``) to closing stock, with segments in descending order."""

    def __init__(self, max_opening: int, pieces: Iterable[MapSegment] = ()) -> None:
        self.top, self.pieces = max_opening, list(pieces)

    @classmethod
    def of(
        cls, changes: Sequence[int], floor: int, max_opening: int
    ) -> StockTransferFunction | None:
        """Build the function for ``changes`` over ``[floor, max_opening]``, or return None if it has too many segments.

        Iterates in reverse over the cart adds that exceed the floor. Stock levels that cover an add follow the
        function built so far. Lower levels are unchanged by the rejected add, so a shifted slice of the function is
        appended at its lower end.
        """
        level, shortages = floor, []
        for change in changes:
            if change < 0 and level + change < 0:
                shortages.append((level, -change))
                level = 0
            else:
                level += change
        offset = 0
        draft = cls(
            max([max_opening - floor, *(quantity for _, quantity in shortages)]),
            [(0, level, 1)],
        )
        for level, quantity in reversed(shortages):
            draft.extend(
                draft.between(offset + level, offset + quantity - 1), -quantity
            )
            offset -= quantity - level
            if len(draft.pieces) > MAX_DRAFT_PIECES:
                return None
        return (
            cls(max_opening)
            .extend(draft.between(offset, offset + max_opening - floor), floor - offset)
            .unless_large()
        )

    def __call__(self, opening: int) -> int:
        start, closing, slope = self.pieces[self._holding(opening)]
        return closing + slope * (opening - start)

    def then(self, next_fn: StockTransferFunction) -> StockTransferFunction | None:
        """Return the composition ``next_fn(self(x))``, or None if it has too many segments.

        The domain of ``next_fn`` must cover every output of this function.
        """
        composed = StockTransferFunction(self.top)
        end = self.top
        for start, closing, slope in self.pieces:
            segments = (
                next_fn.between(closing, closing + end - start)
                if slope
                else [(closing, next_fn(closing), 0)]
            )
            if not composed.extend(segments, start - closing).unless_large():
                return None
            end = start - 1
        return composed

    def between(self, low: int, high: int) -> list[MapSegment]:
        """Return the segments covering opening stock from ``low`` to ``high``, inclusive."""
        *upper_segments, (start, closing, slope) = self.pieces[
            self._holding(high) : self._holding(low) + 1
        ]
        return [*upper_segments, (low, closing + slope * (low - start), slope)]

    def extend(
        self, pieces: Iterable[MapSegment], offset: int
    ) -> StockTransferFunction:
        """Append segments at the lower end, shifted by ``offset``, merging adjacent collinear segments."""
        for start, closing, slope in pieces:
            start += offset
            prev_start, *prev_line = self.pieces[-1] if self.pieces else (self.top + 1,)
            slope = slope if prev_start - start > 1 else 0
            if prev_line == [closing + slope * (prev_start - start), slope]:
                self.pieces.pop()
            self.pieces.append((start, closing, slope))
        return self

    def unless_large(self) -> StockTransferFunction | None:
        """Return this function, or None if it exceeds the ``MAX_PIECES`` storage limit."""
        return self if len(self.pieces) <= MAX_PIECES else None

    def _holding(self, opening: int) -> int:
        return bisect_left(self.pieces, -opening, key=lambda segment: -segment[0])


def compute_block_opening_stock(blocks: DataFrame) -> DataFrame:
    """Compute the opening ``stock`` of every block, keyed by the ``PLACE`` columns.

    A ``stretch`` is a sequence of blocks ordered by a non-negative ``seq``. Each input row holds the block's requested
    stock ``changes`` and the initial ``stock`` of the whole sequence, which may be null.
    """
    levels = [checkpoint_to_parquet(_build_leaf_maps(blocks.dropna(subset="stock")))]
    max_seq = levels[0].agg(F.max("seq")).first()[0] or 0
    while max_seq >> NODE_BITS * len(levels):
        levels.append(
            checkpoint_to_parquet(
                _apply_per_node(
                    levels[-1], len(levels), _compose_maps, levels[0].schema
                )
            )
        )
    opening_stock = blocks.groupBy("stretch").agg(
        F.min("seq").alias("seq"), F.min("stock").alias("stock")
    )
    while levels:
        level_with_stock = levels.pop().join(opening_stock, PLACE, "left")
        opening_stock = saved(
            _apply_per_node(
                level_with_stock, len(levels) + 1, _handed_on, opening_stock.schema
            )
        )
    return blocks.select(*PLACE).join(opening_stock, PLACE, "left")


def _build_leaf_maps(blocks: DataFrame) -> DataFrame:
    """Build each block's transfer function (``top`` and ``pieces``), falling back to its ``changes`` if too large."""
    changes = col("changes")
    stock = col("stock")
    zero = lit(0).cast("decimal(38,0)")
    supply = aggregate(
        changes, zero, lambda acc, change: acc + greatest(change, lit(0))
    )
    supply_window = SkewAwareWindow.of(
        saved(blocks.select(*PLACE, "stock", supply.alias("supply"))), "stretch"
    )
    ceiling = (
        least(stock + col("supplied") - col("supply"), lit(2**63 - 1))
        .cast("bigint")
        .alias("ceiling")
    )
    ceilings = saved(
        supply_window.with_total("supplied", col("supply")).rows.select(*PLACE, ceiling)
    )

    # Drop cart adds that exceed the cumulative supply: they are always rejected and would only widen the bounds.
    running_supply = running_aggregate(
        changes,
        zero + col("ceiling"),
        lambda acc, change: acc + greatest(change, lit(0)),
    )
    feasible_changes = zip_with(
        changes,
        running_supply,
        lambda change, max_stock: when(
            (change > 0) | (change + max_stock >= 0), change
        ),
    )
    feasible_changes = when(-array_min(changes) <= col("ceiling"), changes).otherwise(
        feasible_changes
    )
    repartitioned = blocks.join(ceilings, PLACE).repartition(
        get_shuffle_partitions(blocks.sparkSession), *PLACE
    )
    blocks = checkpoint_to_parquet(
        repartitioned.withColumn("changes", array_compact(feasible_changes))
    )

    def build_transfer_functions(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            transfer_fn = StockTransferFunction.of(
                row["changes"], row["floor"], row["top"]
            )
            yield (
                row | {"pieces": transfer_fn.pieces, "changes": None}
                if transfer_fn
                else row
            )

    bounded_blocks = blocks.select(*PLACE, "changes").join(
        saved(_compute_opening_bounds(blocks)), PLACE
    )
    null_segments = lit(None).cast("array<array<bigint>>")
    return _map_rows(
        bounded_blocks,
        build_transfer_functions,
        bounded_blocks.drop("floor").withColumn("pieces", null_segments).schema,
    )


def _compute_opening_bounds(blocks: DataFrame) -> DataFrame:
    """Compute the lower (``floor``) and upper (``top``) bounds of each block's opening stock."""

    def make_accumulator(net: Column, min_net: Column) -> Column:
        return struct(
            net.cast("decimal(38,0)").alias("net"),
            min_net.cast("decimal(38,0)").alias("dip"),
        )

    def accumulate_change(acc: Column, change: Column) -> Column:
        net = acc["net"] + change
        return make_accumulator(net, least(acc["dip"], when(change < 0, net)))

    changes = col("changes")
    prior_net = col("total") - col("net")
    block_stats = inline_outer(
        array(
            aggregate(changes, make_accumulator(lit(0), lit(None)), accumulate_change)
        )
    )
    summaries = blocks.select(
        *PLACE, "stock", "ceiling", array_min(changes).alias("largest_add"), block_stats
    )
    window = SkewAwareWindow.of(saved(summaries), "stretch").with_total(
        "total", col("net")
    )
    window = window.with_lowest("deepest", prior_net + col("dip")).with_lowest(
        "widest", col("largest_add")
    )
    floor = prior_net + greatest("stock", -col("deepest"))
    max_opening = least(floor + greatest(-col("widest") - 1, lit(0)), "ceiling")
    return window.rows.select(
        *PLACE,
        floor.cast("bigint").alias("floor"),
        max_opening.cast("bigint").alias("top"),
    )


def _compose_maps(children: Iterator[dict]) -> Iterator[dict]:
    """Compose consecutive transfer functions, yielding several if a single result would exceed the size limit."""
    current = next(children)
    for child in children:
        if (
            current["pieces"]
            and child["pieces"]
            and (composed := _map_from_row(current).then(_map_from_row(child)))
        ):
            current["pieces"] = composed.pieces
        else:
            yield current
            current = child
    yield current


def _handed_on(children: Iterator[dict]) -> Iterator[dict]:
    """Propagate the opening ``stock`` through consecutive children. The first child must already have it set."""
    stock = None
    for child in children:
        child["stock"] = stock = stock if child["stock"] is None else child["stock"]
        yield child
        stock = (
            _map_from_row(child)(stock)
            if child["pieces"]
            else reduce(_after, child["changes"], stock)
        )


def _after(stock: int, change: int) -> int:
    return stock + change if change > 0 or stock + change >= 0 else stock


def _map_from_row(row: dict) -> StockTransferFunction:
    return StockTransferFunction(row["top"], row["pieces"])


def _apply_per_node(
    df: DataFrame, height: int, transform: Callable, schema: StructType
) -> DataFrame:
    """Group rows by their parent node at ``height`` and lazily apply ``transform`` to each group."""
    node_keys = ["stretch", "node"]

    def transform_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            row
            for _, children in groupby(rows, itemgetter(*node_keys))
            for row in transform(children)
        )

    children = df.withColumn("node", shiftright("seq", NODE_BITS * height))
    return _map_rows(
        sort_and_deduplicate_groups(children, node_keys), transform_partition, schema
    )


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform`` to each partition's rows as dicts using ``mapInArrow``.

    Rows are converted one at a time because each represents thousands of requests.
    """
    arrow_schema = to_arrow_schema(schema.toNullable())

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        return (
            pa.RecordBatch.from_pylist([row], arrow_schema)
            for row in transform(input_rows)
        )

    return df.mapInArrow(transform_batches, schema.toNullable())
