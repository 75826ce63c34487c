"""Exact and near-duplicate line removal in pure Spark SQL.

If a line is split into ``max_edits + 1`` segments, ``max_edits`` edits must leave at least one intact (Li et al.,
2011). Each line is therefore indexed by its segments and length class, and probes the index with the few
substrings that could be an intact segment of a similar line. Candidate pairs in the same bucket are then verified.

Lines generated from one template share every segment that has no variable field, which skews the buckets. Segments
need not be equally long, so oversized buckets are re-segmented at the positions where their lines differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bool_or,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.columns import (
    explode_range,
    bind_once,
    prefilter_by_key,
    unique_column_name,
    uniform,
    with_fields,
)
from tillhouse.llm.edit_distance import (
    gram_parities,
    passes_parity_filter,
    within_edits,
)
from tillhouse.operators.keyed import lookup_join
from tillhouse.session import checkpoint_to_parquet

PADDING = " \t\r\x0b\x0c"

# Maximum re-segmentation rounds for oversized buckets, and roughly how many lines to sample from each to pick split points.
RECUTS = 2
RECUT_SAMPLE = 32


def drop_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_near_chars: int = 24,
    tile_lines: int = 512,
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_lines` from each ``text`` and add a ``lines_removed`` count.

    All rows are preserved, and an existing ``lines_removed`` column is overwritten. Remaining lines keep their
    order and whitespace. A text becomes empty if all its lines are removed, and null texts stay null.
    """
    doc_key_col = unique_column_name(documents, "document")
    removed_col = unique_column_name(documents, "gone")
    duplicates = find_repeated_lines(documents, max_edits, min_near_chars, tile_lines)
    by_document = duplicates.groupBy(struct("doc_id", "text_hash").alias(doc_key_col))
    removals = by_document.agg(collect_list("line_no").alias(removed_col))
    # Use a shuffle hash join with the line numbers as the build side to avoid sorting the texts.
    joined = lookup_join(
        documents.withColumn(doc_key_col, struct(*_document_key_columns())),
        removals.hint("shuffle_hash"),
        doc_key_col,
    )

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), col(removed_col))
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    text = when(col(removed_col).isNull(), col("text")).otherwise(
        bind_once(split("text", "\n"), concat_remaining_lines)
    )
    removed_count = coalesce(array_size(removed_col), lit(0)).cast("bigint")
    return joined.withColumns({"text": text, "lines_removed": removed_count}).drop(
        doc_key_col, removed_col
    )


def find_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_near_chars: int = 24,
    tile_lines: int = 512,
) -> DataFrame:
    """Find every line that duplicates an earlier line in the corpus, ordering by ``doc_id`` and then line number.

    Texts are split on line feeds and lines are trimmed before comparison. Two lines are duplicates if they are equal,
    or if both have at least ``min_near_chars`` code points and are within ``max_edits`` edits. The result is exact.
    Buckets with more than ``tile_lines`` distinct lines are re-segmented, then searched in tiles if still oversized.

    Returns ``doc_id``, the document's ``text_hash``, a zero-based ``line_no`` and an ``exact`` duplicate flag.
    Blank lines and null texts are ignored. Rows with the same ``doc_id`` and ``text`` count as one document. Rows
    that share only a ``doc_id`` are ordered by text hash, and a null ``doc_id`` sorts first.
    """
    exploded = documents.select(*_document_key_columns(), "text").select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    position = struct("doc_id", "text_hash", "line_no")
    trimmed_line = btrim("line", lit(PADDING))
    normalized = with_fields(
        exploded.select(position.alias("place"), "line"),
        struct(trimmed_line.alias("line")),
    )
    lines = normalized.filter(col("line") != "")
    long_lines = lines.withColumn("chars", length("line")).filter(
        col("chars") >= min_near_chars
    )
    near_duplicates = _find_near_duplicates(
        long_lines, max_edits, tile_lines
    ).withColumn("exact", lit(False))
    return (
        _find_exact_duplicates(lines)
        .withColumn("exact", lit(True))
        .union(near_duplicates)
        .select("place.*", "exact")
    )


def _document_key_columns() -> list[Column]:
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of all but the first occurrence of each line. Shuffles 128-bit hashes instead of text."""
    hashed = lines.select(
        "place", xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
    )
    hash_counts = hashed.groupBy("high", "low").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    duplicate_hashes = checkpoint_to_parquet(hash_counts.filter(col("copies") > 1))
    occurrences = lookup_join(
        prefilter_by_key(hashed, duplicate_hashes, "high"),
        duplicate_hashes,
        ["high", "low"],
        "inner",
    )
    return occurrences.filter(col("place") != col("first")).select("place").distinct()


def _find_near_duplicates(
    lines: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the first position of each distinct line that is within ``max_edits`` of an earlier, different line.

    One earlier match is enough, so each probe is first compared with the earliest line in its bucket. This resolves
    large clusters of variants with one comparison per line. Unmatched probes scan their buckets until the first match.
    """
    entries = _build_index_entries(lines, max_edits)
    buckets = _summarize_buckets(entries)
    for _ in range(RECUTS):
        oversized_buckets = buckets.filter(col("size") > tile_lines)
        if not oversized_buckets.count():
            break
        entries = _split_oversized_buckets(entries, oversized_buckets, max_edits)
        buckets = _summarize_buckets(entries)

    indexed = entries.filter("indexed").select("key", col("entry").alias("other"))
    buckets = buckets.withColumn("tiles", ceil(col("size") / tile_lines))
    entry, other = col("entry"), col("other")
    is_earlier = other["place"] < entry["place"]
    is_candidate = is_earlier & (F.abs(other["chars"] - entry["chars"]) <= max_edits)
    is_candidate &= passes_parity_filter(
        other["parities"], entry["parities"], max_edits
    )
    is_duplicate = when(
        is_candidate, within_edits(other["line"], entry["line"], max_edits)
    ).otherwise(False)

    probes = (
        lookup_join(entries, buckets, "key", "inner")
        .filter(is_earlier)
        .withColumn("place", entry["place"])
    )
    initial_matches = checkpoint_to_parquet(
        probes.filter(is_duplicate).select("place").distinct()
    )
    unmatched_probes = (
        probes.filter(col("size") > 1)
        .drop("other")
        .join(initial_matches, "place", "left_anti")
    )
    candidates = lookup_join(
        indexed, buckets.filter(col("size") > 1).select("key", "tiles"), "key", "inner"
    )
    left = _tiled(unmatched_probes, entry, own_axis=0)
    right = _tiled(candidates, other, own_axis=1)
    right = right.select(col("tile").alias("other_tile"), "other")
    tile_matches = left.join(
        right, (col("tile") == col("other_tile")) & is_duplicate, "left_semi"
    )
    return initial_matches.union(tile_matches.select("place").distinct())


def _build_index_entries(lines: DataFrame, max_edits: int) -> DataFrame:
    """Build one entry per distinct line and key, keeping only keys that are indexed and shared with another line.

    Shared keys are computed from hashes alone, so the many lines with no candidate match are never shuffled.
    """
    keyed = _with_segment_keys(lines.withColumn("hash", xxhash64("line")), max_edits)
    shared_keys = _find_shared_keys(keyed)
    distinct_lines = (
        prefilter_by_key(keyed, shared_keys, "key")
        .groupBy("line", "chars")
        .agg(F.min("place").alias("place"))
    )
    with_parities = with_fields(
        distinct_lines, struct(gram_parities(col("line")).alias("parities"))
    )
    entry = struct("place", "chars", "parities", "line").alias("entry")
    entries = _with_segment_keys(with_parities, max_edits).select(
        "key", "indexed", entry
    )
    return checkpoint_to_parquet(lookup_join(entries, shared_keys, "key", "inner"))


def _find_shared_keys(keyed: DataFrame) -> DataFrame:
    is_shared = bool_or("indexed") & (F.min("hash") != F.max("hash"))
    return checkpoint_to_parquet(
        keyed.groupBy("key")
        .agg(is_shared.alias("shared"))
        .filter("shared")
        .select("key")
    )


def _summarize_buckets(entries: DataFrame) -> DataFrame:
    """Aggregate the indexed lines by key into the earliest entry, the line count and the ``shortest`` line length."""
    aggregations = (
        F.min("entry").alias("other"),
        count("*").alias("size"),
        F.min("entry.chars").alias("shortest"),
    )
    return checkpoint_to_parquet(
        entries.filter("indexed").groupBy("key").agg(*aggregations)
    )


def _split_oversized_buckets(
    entries: DataFrame, oversized_buckets: DataFrame, max_edits: int
) -> DataFrame:
    """Split oversized buckets by re-segmenting their lines at quantiles of the positions where they differ."""
    line, cuts = col("entry.line"), col("cuts")
    is_sampled = col("indexed") & (uniform("entry.place") * col("size") < RECUT_SAMPLE)
    mismatch_flags = zip_with(
        split(line, ""),
        split("other.line", ""),
        lambda char, other_char: char != other_char,
    )
    mismatch_positions = array_compact(
        transform(
            F.slice(mismatch_flags, 1, "shortest"), lambda flag, pos: when(flag, pos)
        )
    )
    sample = (
        lookup_join(entries, oversized_buckets, "key", "inner")
        .filter(is_sampled)
        .select("key", "shortest", explode(mismatch_positions))
    )
    quantiles = percentile_approx(
        "col", [i / (max_edits + 1) for i in range(max_edits + 1)]
    )
    bounds = concat(array(lit(0)), F.slice(quantiles, 2, max_edits), array("shortest"))
    bucket_cuts = checkpoint_to_parquet(
        sample.groupBy("key", "shortest").agg(bounds.alias("cuts"))
    )

    probes = []
    for segment_index in range(max_edits + 1):
        for shift in range(-segment_index, segment_index + 1):
            segment = substring(
                line,
                cuts[segment_index] + shift + 1,
                cuts[segment_index + 1] - cuts[segment_index],
            )
            key = xxhash64("key", lit(segment_index), segment)
            probes.append(
                struct(
                    key.alias("key"),
                    (col("indexed") & lit(shift == 0)).alias("indexed"),
                )
            )
    with_cuts = checkpoint_to_parquet(
        lookup_join(entries, bucket_cuts.hint("shuffle_hash"), "key")
    )
    rekeyed = with_cuts.filter(cuts.isNotNull()).select(
        inline(array(*probes)), "entry", xxhash64(line).alias("hash")
    )
    split_entries = prefilter_by_key(rekeyed, _find_shared_keys(rekeyed), "key").drop(
        "hash"
    )
    return (
        with_cuts.filter(cuts.isNull())
        .select(*split_entries.columns)
        .union(split_entries)
    )


def _with_segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Explode each line into one row per probe substring, flagging the line's own segments as ``indexed``.

    At least one intact segment has no more edits than segments on either side of it. Segment offsets are therefore
    measured from the nearer end of the line, and can shift by at most the number of segments on that side.
    """
    chars, width = col("chars"), col("width")
    index_width, min_width, max_width = (
        _segment_width(chars + delta, max_edits) for delta in (0, -max_edits, max_edits)
    )
    probes = []
    for n_before in range(max_edits + 1):
        n_after = max_edits - n_before
        start = (
            n_before * width if n_before <= n_after else chars - (n_after + 1) * width
        )
        for shift in range(-min(n_before, n_after), min(n_before, n_after) + 1):
            key = xxhash64(
                width, lit(n_before), substring("line", start + shift + 1, width)
            )
            probes.append(
                struct(
                    key.alias("key"),
                    ((width == index_width) & lit(shift == 0)).alias("indexed"),
                )
            )
    by_length_class = lines.withColumn(
        "width", explode(array_distinct(array(min_width, max_width)))
    )
    return by_length_class.select("*", inline(array(*probes)))


def _segment_width(chars: Column, max_edits: int) -> Column:
    """Return the segment width for a line's length class. Classes are wide enough that similar lines span at most two."""
    base_width = greatest(floor(chars / (max_edits + 1)), lit(0)).cast("int")
    return base_width - base_width % when(base_width < 32, 2).otherwise(8)


def _tiled(rows: DataFrame, entry: Column, own_axis: int) -> DataFrame:
    """Replicate each entry across one row or column of its bucket's tile grid, so each pair joins in exactly one tile."""
    axes = [col("across"), col("across")]
    axes[own_axis] = pmod(xxhash64(entry["place"]), col("tiles"))
    return rows.withColumn("across", explode_range(col("tiles"))).withColumn(
        "tile", xxhash64("key", *axes)
    )
