"""Weighted source mixing that samples by hash threshold instead of sorting.

Each document gets a deterministic sampling hash (``draw``). A source is included in full as many times as its target
allows, and the remainder is filled with documents whose hash is below a threshold. The threshold is found from
histograms of word count by hash, refining only the bucket in which the budget is exhausted. Samples are
nested, so a larger budget selects a superset of what a smaller budget selects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    WORD_PATTERN,
    explode_range,
    unique_column_name,
    with_fields,
    words,
)
from tillhouse.operators.keyed import lookup_join, stacked
from tillhouse.operators.ordering.numbering import with_row_numbers
from tillhouse.session import checkpoint_to_parquet

Weights = Mapping[str | None, float] | Sequence[float]

DRAW_BITS = 60
BUCKET_BITS = 12

# Tables with one row per source are broadcast if their estimated size is within this limit.
BROADCAST_BYTES = 16 << 20
PLAN_ROW_BYTES = 100


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each document to sample for a weighted mix of sources.

    A total of ``budget`` times the corpus word count is allocated to the sources by ``weights``: either a mapping
    from source name to weight (unlisted sources get 0), or a sequence cycled over the sources in code point order,
    nulls last. Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed.
    ``taken`` meets each target to the nearest word by including a fraction of the document at the threshold.
    ``copies`` rounds that fraction to a whole document or none.

    Adds ``size`` (word count), ``source_size``, ``target``, ``taken`` and ``copies`` to every row, overwriting existing
    columns with those names. Null texts have zero words, and very long texts are counted in full. A null source is
    treated as a separate source, and a source with no words contributes nothing.

    Rows with the same ``doc_id`` share a sampling hash, so they are sampled together within a source. Rows with
    a null id are hashed by text. The result depends on ``seed`` and the input rows, but not on row order.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_repeats) < 0:
        raise ValueError(
            "a mix needs weights, and neither they nor the budget or the repeats may be negative"
        )
    fallback_text = when(col("doc_id").isNull(), col("text"))
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", fallback_text), 64 - DRAW_BITS
    )
    with_sizes = with_fields(
        documents, struct(F.size(words(col("text"))).cast("bigint").alias("size"))
    )
    # Wrap the source in a struct to make the join key null-safe.
    key_col = unique_column_name(with_sizes, "key")
    plan_col = unique_column_name(with_sizes, "plan")
    keyed = with_sizes.withColumn(key_col, struct("source"))
    sample_hashes = checkpoint_to_parquet(
        keyed.select(col(key_col).alias("key"), "size", sample_hash.alias("draw"))
    )

    sources = _with_weights(
        sample_hashes.groupBy("key").agg(F.sum("size").alias("source_size")), weights
    )
    row_bytes = coalesce(octet_length("key.source"), lit(0)) + PLAN_ROW_BYTES
    totals = (
        sources.agg(F.sum("source_size"), F.sum("weight"), F.sum(row_bytes))
        .fillna(0)
        .first()
    )
    total_words, total_weight, plan_bytes = totals
    join_sources = partial(_join_sources, broadcast=plan_bytes <= BROADCAST_BYTES)
    targets = _compute_source_targets(
        sources, budget * total_words, total_weight, max_repeats
    )
    plans = targets.join(
        _compute_sampling_thresholds(sample_hashes, targets, join_sources),
        "key",
        "left",
    )

    with_plans = join_sources(
        keyed,
        plans.select(col("key").alias(key_col), struct("*").alias(plan_col)),
        key_col,
    )
    plan = col(plan_col)
    fraction = (
        when(sample_hash < plan["threshold"], 1)
        .when(sample_hash == plan["threshold"], plan["part"])
        .otherwise(0)
    )
    output_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "taken": plan["passes"] * col("size")
        + F.round(fraction * col("size")).cast("bigint"),
        "copies": plan["passes"] + F.round(fraction).cast("bigint"),
    }
    return with_plans.withColumns(output_columns).drop(key_col, plan_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` whole documents, adding a zero-based ``copy`` index."""
    return mixed.filter(col("copies") > 0).withColumn(
        "copy", explode_range(col("copies"))
    )


def explode_truncated_copies(mixed: DataFrame) -> DataFrame:
    """Explode each row into indexed copies totaling ``taken`` words, truncating the last copy's ``text`` if needed."""
    remaining = col("taken") - col("copy") * col("size")
    words_with_whitespace = regexp_extract_all("text", lit(rf"\G\s*+{WORD_PATTERN}"), 0)
    truncated_text = when(
        remaining < col("size"),
        array_join(F.slice(words_with_whitespace, 1, remaining.cast("int")), ""),
    )
    copies = mixed.filter(col("taken") > 0).withColumn(
        "copy", explode_range(ceil(col("taken") / col("size")))
    )
    return copies.withColumn("text", truncated_text.otherwise(col("text")))


def _join_sources(
    rows: DataFrame, by_source: DataFrame, on: str | list[str], broadcast: bool
) -> DataFrame:
    return lookup_join(
        rows, F.broadcast(by_source) if broadcast else by_source, on, "inner"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("key.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = get(
            lit([float(value) for value in weights]),
            ((col("position") - 1) % len(weights)).cast("int"),
        )
    return with_row_numbers(sources, [source.asc_nulls_last()]).select(
        "key", "source_size", weight.alias("weight")
    )


def _compute_source_targets(
    sources: DataFrame, total: float, total_weight: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target`` word count and the number of full ``passes`` it allows.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Treating each prefix of that
    order as capped gives a candidate number of words per unit weight, and the largest candidate is the solution.
    """
    cap, weight = col("cap"), col("weight")
    sources = sources.withColumn("cap", col("source_size") * max_repeats)
    running_totals = {"caps": "cap", "weights": "weight"}
    ranked = with_row_numbers(
        sources.filter(weight > 0),
        [try_divide(cap, weight), "key"],
        running_totals=running_totals,
    )
    uncapped_weight = greatest(total_weight - (col("weights") - weight), weight)
    words_per_weight = (
        ranked.agg(F.max((total - (col("caps") - cap)) / uncapped_weight)).first()[0]
        or 0.0
    )
    target = least(cap.cast("double"), weight * words_per_weight)
    passes = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    return sources.select(
        "key", "source_size", target.alias("target"), passes.alias("passes")
    )


def _compute_sampling_thresholds(
    sample_hashes: DataFrame, targets: DataFrame, join_sources: Callable[..., DataFrame]
) -> DataFrame:
    """For each source with budget left after its full passes, find the hash ``threshold`` and the fraction (``part``) taken at it."""
    remaining, size = col("left"), col("size")
    partial_pass_words = col("target") - col("passes") * col("source_size")
    unresolved = targets.select(
        "key", lit(0).cast("bigint").alias("bucket"), partial_pass_words.alias("left")
    ).filter(remaining > 0)
    preceding_words = (
        F.sum(size).over(Window.partitionBy("key").orderBy("bucket")) - size
    )
    thresholds = []
    for shift in reversed(range(0, DRAW_BITS, BUCKET_BITS)):
        coarse_bucketed = sample_hashes.filter(size > 0).withColumn(
            "bucket", _bucket(shift + BUCKET_BITS)
        )
        fine_bucketed = join_sources(
            coarse_bucketed, unresolved, ["key", "bucket"]
        ).withColumn("bucket", _bucket(shift))
        histogram = fine_bucketed.groupBy("key", "left", "bucket").agg(
            F.sum(size).alias("size"),
            F.min("draw").alias("first"),
            (F.min("draw") == F.max("draw")).alias("single"),
        )
        boundary = checkpoint_to_parquet(
            histogram.withColumn("left", remaining - preceding_words).filter(
                (remaining >= 0) & (remaining < size)
            )
        )
        thresholds.append(
            boundary.filter("single")
            .select("key", "first", remaining / size)
            .toDF("key", "threshold", "part")
        )
        unresolved = boundary.filter(~col("single")).select("key", "bucket", "left")
        if unresolved.isEmpty():
            break
    return stacked(*thresholds)


def _bucket(shift: int) -> Column:
    return shiftright("draw", shift)
