"""Traverse the event chains of a hot key by pointer doubling.

Some events overwrite a key's state regardless of its previous value, such as making a loan or setting a lock. Assuming
such an event takes effect, the next one to take effect can be looked up. Every event therefore has a pointer, and the
events that actually take effect are those reachable from the start.

Within each block, doubling maps every event to the last event of its chain in that block. Only the events that another
block points to are kept, and doubling over those composes the per-block mappings in O(log(number of blocks)) passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.operators.keyed import lookup_join, prevent_broadcast, stacked
from tillhouse.operators.ordering.replay import BLOCK, POSITION, Blocks
from tillhouse.operators.ordering.timeline import as_of
from tillhouse.session import IterativeCheckpoint, saved

NEXT, LINK = "_next", "_link"


def find_preceding_links(links: DataFrame, blocks: Blocks) -> DataFrame:
    """For each key and ``BLOCK``, return the last ``LINK`` of the key's chain before that block.

    ``links`` has one row per ``POSITION`` in the blocks, plus one at -1, where the chain starts. Each row has the
    ``NEXT`` position in its chain, or null, and any additional columns.
    """
    key, links = blocks.key, saved(links)
    start = links.filter(col(POSITION) < 0).select(
        key, POSITION, col(POSITION).alias("_last"), NEXT
    )
    reachable = _find_reachable_hops(
        stacked(start, _traverse_blocks(links.filter(col(POSITION) >= 0), blocks)), key
    )
    exit_links = links.join(
        reachable.select(key, col("_last").alias(POSITION)),
        [key, POSITION],
        "left_semi",
    )
    block_starts = blocks.rows.select(
        key, BLOCK, (col(BLOCK) * blocks.size).alias("seq")
    )
    return as_of(
        block_starts, saved(exit_links.withColumnRenamed(POSITION, "seq")), key, LINK
    ).drop("seq")


def _traverse_blocks(links: DataFrame, blocks: Blocks) -> DataFrame:
    """Map each position to the ``_last`` position of its chain within the block, and the ``NEXT`` one after that."""
    first_position = col("_first")
    pointers = col("_pointers")
    sorted_pointers = sort_array(collect_list(struct(POSITION, NEXT)))[NEXT].alias(
        "_pointers"
    )
    block_start = col(POSITION) - col(POSITION) % blocks.size
    grouped = links.groupBy(blocks.key, block_start.alias("_first")).agg(
        sorted_pointers
    )

    def to_local_index(pointer: Column, index: Column) -> Column:
        return when(
            pointer - first_position < blocks.size,
            (pointer - first_position).cast("int"),
        ).otherwise(index)

    def build_hop(last: Column, index: Column) -> Column:
        return struct(
            (first_position + index).alias(POSITION),
            (first_position + last).alias("_last"),
            pointers[last].alias(NEXT),
        )

    passes = sequence(lit(1), lit(blocks.size.bit_length()))
    last_indices = aggregate(
        passes,
        transform(pointers, to_local_index),
        lambda acc, _: transform(acc, lambda i: acc[i]),
    )
    return grouped.select(blocks.key, inline(transform(last_indices, build_hop)))


def _find_reachable_hops(hops: DataFrame, key: str) -> DataFrame:
    """Return the hops reachable from position -1. Each pass doubles the pointers and drops unreferenced hops."""
    is_reached = col("_reached")
    checkpoint = IterativeCheckpoint()
    hops = checkpoint.replace(hops).withColumn("_reached", col(POSITION) < 0)
    while not hops.filter(is_reached & col(NEXT).isNotNull()).isEmpty():
        incoming = hops.groupBy(key, col(NEXT).alias(POSITION)).agg(
            bool_or(is_reached).alias("_arrived")
        )
        joined = hops.join(prevent_broadcast(incoming), [key, POSITION], "left")
        active = joined.filter(is_reached | col("_arrived").isNotNull())
        doubled = lookup_join(
            active,
            prevent_broadcast(
                active.select(key, POSITION, NEXT).toDF(key, NEXT, "_further")
            ),
            [key, NEXT],
        )
        reached = (is_reached | col("_arrived")).alias("_reached")
        hops = checkpoint.replace(
            doubled.select(key, POSITION, "_last", col("_further").alias(NEXT), reached)
        )
    return hops.filter(is_reached)
