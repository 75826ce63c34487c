"""Read JSON documents of any size in parallel, whether pretty-printed or on a single line.

A document is an object of sections, each an object of records. It is read as fragments delimited by closing braces,
which makes it splittable. Each fragment is annotated with its quote count and its change in nesting depth for both
possible start states: outside or inside a string. Running totals then identify the braces that end a record or section.
The totals are computed within chunks of adjacent fragments, and one summary row per chunk provides its initial state.

The text between two such braces is a parse unit. Each unit is wrapped in its enclosing braces to form a small document
and parsed strictly. The full document is well formed if and only if every unit is valid and the last one closes it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    max_by,
    octet_length,
    raise_error,
    regexp_replace,
    repeat,
    replace,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.json_text import sorted_members, whole_object
from tillhouse.operators.keyed import last_per_key, lookup_join, stacked
from tillhouse.operators.ordering.slices import min_rows
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import checkpoint_to_parquet, saved
from tillhouse.sources.large_csv import MAX_RECORD_BYTES, read_positioned_lines
from tillhouse.sources.single_file import SingleFile

# Nesting depth inside a section. Brackets are weighted higher so that a parse unit never ends inside an array.
SECTION_DEPTH = 2
BRACKET_DEPTH = SECTION_DEPTH + 1

# Placeholder for the text preceding a parse unit, keyed by the unit's starting depth.
JSON_PREFIX_BY_DEPTH = {1: '{"":{}', 2: '{"":{"":{}'}

BYTE_ORDER_MARK_BYTES = 3

# A chunk (the ``stretch`` column) is a run of consecutive fragments from one file split, small enough for one task.
CHUNK_KEY = ["file_id", "stretch"]


def read_json_records(
    file: SingleFile, sections: Sequence[str], redacted_fields: Sequence[str] = ()
) -> DataFrame:
    """Read the JSON ``record`` for each ``section`` and ``record_key``. Plain string values yield a null ``record``.

    For duplicate sections or keys, the last occurrence is kept. Missing or non-object sections are treated as empty.
    String values of ``redacted_fields`` are blanked on read. Raises ValueError unless the file is exactly one JSON object.
    """
    if not (size := file.size()):
        raise ValueError(f"{file.path} is empty, and so is no JSON document")
    fragments = read_positioned_lines(file.spark, file.path, "}").withColumns(
        {"file_id": lit(0), "file_size": lit(size)}
    )
    records, errors = parse_json_records(fragments, sections, redacted_fields)
    if error := errors.first():
        location = (
            "at its end"
            if error["byte"] is None
            else f"at or behind byte {error['byte']}"
        )
        raise ValueError(f"{file.path} is cut off or malformed {location}")
    return records.drop("file_id")


def parse_json_records(
    fragments: DataFrame, sections: Sequence[str], redacted_fields: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse records per ``file_id`` from files already split on closing braces. See :func:`read_json_records`.

    Files that are not exactly one JSON object yield no records. The second DataFrame lists them, each with the
    ``byte`` offset at or after which its first error occurs, or null if the error is at the end of the file.
    """
    fragments = fragments.withColumn("bytes", octet_length("record") + 1)
    for name in redacted_fields:
        redaction_pattern = rf'("{re.escape(name)}"\s*+:\s*+")[^"\\\x00-\x1F]*+'
        fragments = fragments.withColumn(
            "record", regexp_replace("record", redaction_pattern, "$1")
        )
    fragments = _annotate_fragments(fragments)
    chunks = _summarise_chunks(fragments)
    units = saved(_parse_units(_assemble_parse_units(fragments, chunks)))

    # Only the file size shows whether a brace follows the last fragment. If not, one extra brace has been counted.
    ends_in_brace = (F.max("file_size") - F.sum("bytes")).isin(0, BYTE_ORDER_MARK_BYTES)
    invalid_units = units.filter(~col("is_valid")).select(
        "file_id", col("place.block").alias("byte")
    )
    file_status = (
        stacked(chunks, invalid_units)
        .groupBy("file_id")
        .agg(
            F.min("byte").alias("byte"),
            (max_by("depth", "stretch") == when(ends_in_brace, 0).otherwise(-1)).alias(
                "is_closed"
            ),
        )
    )
    errors = saved(
        file_status.filter(col("byte").isNotNull() | ~col("is_closed")).drop(
            "is_closed"
        )
    )
    return (
        _extract_records(lookup_join(units, errors, "file_id", "left_anti"), sections),
        errors,
    )


def _annotate_fragments(fragments: DataFrame) -> DataFrame:
    """Add each fragment's chunk ID (``stretch``), ``quotes`` count and depth deltas (``from_outside``, ``from_inside``)."""
    structural_chars = replace(
        regexp_replace("record", r'(?s)\\.|[^"\\{\[\]]++', ""), lit('""')
    )
    annotated = fragments.withColumn(
        "marks", explode(array(concat(structural_chars, lit("}"))))
    )
    transitions = {
        "quotes": _count_occurrences(col("marks"), '"'),
        "from_outside": _depth_change(col("marks")),
        "from_inside": _depth_change(concat(lit('"'), "marks")),
    }
    chunk_id = struct(
        "place.block", expr(f"place.line div {min_rows(fragments)}").alias("part")
    )
    return saved(annotated.withColumns(transitions).drop("marks")).withColumn(
        "stretch", chunk_id
    )


def _summarise_chunks(fragments: DataFrame) -> DataFrame:
    """Compute each chunk's ``bytes``, initial state, final ``depth`` and ``last_ending``.

    ``last_ending`` is the nearest preceding chunk in which a parse unit ends. Like a fragment, a chunk may start
    outside or inside a string, so it is first aggregated for both cases.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    delta = _choose_by_quote_parity(outside, inside)
    flipped_delta = _choose_by_quote_parity(inside, outside)
    has_even_quotes = col("all_quotes") % 2 == 0
    depths = fragments.withColumn(
        "all_quotes", F.sum("quotes").over(_running_chunk_window())
    ).withColumns(
        {
            "if_outside": F.sum(delta).over(_running_chunk_window()),
            "if_inside": F.sum(flipped_delta).over(_running_chunk_window()),
        }
    )
    summaries = depths.groupBy(*CHUNK_KEY, "file_size").agg(
        F.sum("bytes").alias("bytes"),
        F.sum("quotes").alias("quotes"),
        F.sum(delta).alias("from_outside"),
        F.sum(flipped_delta).alias("from_inside"),
        F.min(when(has_even_quotes, col("if_outside"))).alias("lowest_outside"),
        F.min(when(~has_even_quotes, col("if_inside"))).alias("lowest_inside"),
    )
    opening_quotes = col("all_quotes") - col("quotes")
    opening_depth = col("depth") - delta
    min_depth = opening_depth + _choose_by_quote_parity(
        col("lowest_outside"), col("lowest_inside")
    )
    annotated = (
        SkewAwareWindow.of(checkpoint_to_parquet(summaries), "file_id", ["stretch"])
        .with_total("all_quotes", col("quotes"))
        .with_total("depth", delta)
        .with_previous("last_ending", when(min_depth <= SECTION_DEPTH, col("stretch")))
    ).rows
    return annotated.withColumns(
        {"opening_quotes": opening_quotes, "opening_depth": opening_depth}
    )


def _assemble_parse_units(fragments: DataFrame, chunks: DataFrame) -> DataFrame:
    """Group fragments into units with ``text`` (including the last brace), ``place``, ``start`` depth and final ``depth``."""
    delta = _choose_by_quote_parity(col("from_outside"), col("from_inside"))
    ends_unit = ((col("all_quotes") % 2 == 0) & (col("depth") <= SECTION_DEPTH)).cast(
        "int"
    )
    full_chunk_window = _running_chunk_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated = (
        fragments.join(
            chunks.select(*CHUNK_KEY, "opening_quotes", "opening_depth", "last_ending"),
            CHUNK_KEY,
        )
        .withColumn(
            "all_quotes",
            col("opening_quotes") + F.sum("quotes").over(_running_chunk_window()),
        )
        .withColumn(
            "depth", col("opening_depth") + F.sum(delta).over(_running_chunk_window())
        )
        .withColumns(
            {
                "earlier_ends": F.sum(ends_unit).over(_running_chunk_window())
                - ends_unit,
                "ends": F.sum(ends_unit).over(full_chunk_window),
            }
        )
    )
    # Key each unit by the chunk where the previous unit ended and the number of later units that end in that chunk.
    prev_ends_in_chunk = col("earlier_ends") > 0
    prev_end_chunk = when(prev_ends_in_chunk, col("stretch")).otherwise(
        col("last_ending")
    )
    remaining_ends = when(
        prev_ends_in_chunk, col("ends") - col("earlier_ends")
    ).otherwise(0)
    is_oversized = (
        col("place.block") - coalesce(prev_end_chunk["block"], lit(0))
        > MAX_RECORD_BYTES
    )
    prev_end_chunk = when(
        is_oversized, raise_error("a JSON string or record never closes")
    ).otherwise(prev_end_chunk)
    sorted_fragments = sort_array(collect_list(struct("place", "record"))).record
    units = annotated.groupBy(
        "file_id", prev_end_chunk.alias("after"), remaining_ends
    ).agg(
        concat(array_join(sorted_fragments, "}"), lit("}")).alias("text"),
        F.min("place").alias("place"),
        max_by("depth", "place").alias("depth"),
        F.sum(delta).alias("change"),
    )
    return units.withColumn(
        "start", when(col("after").isNotNull(), col("depth") - col("change"))
    )


def _running_chunk_window() -> WindowSpec:
    return (
        Window.partitionBy(*CHUNK_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _choose_by_quote_parity(outside: Column, inside: Column) -> Column:
    """Return ``inside`` if the row starts inside a string (odd number of preceding quotes), otherwise ``outside``."""
    return when((col("all_quotes") - col("quotes")) % 2 == 1, inside).otherwise(outside)


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _depth_change(structural_chars: Column) -> Column:
    unquoted = regexp_replace(structural_chars, '"[^"]*+"?', "")
    braces, brackets = (
        _count_occurrences(unquoted, opening) - _count_occurrences(unquoted, closing)
        for opening, closing in ("{}", "[]")
    )
    return braces + BRACKET_DEPTH * brackets


def _parse_units(units: DataFrame) -> DataFrame:
    """Parse each unit into ``is_valid`` and ``members``. The first member continues the previous unit, if any."""
    start_depth = col("start")
    end_depth = col("depth")
    text = col("text")
    prefix = coalesce(
        when(start_depth.isNull(), ""),
        *(
            when(start_depth == depth, placeholder)
            for depth, placeholder in JSON_PREFIX_BY_DEPTH.items()
        ),
    )
    suffix = when(
        end_depth.between(0, SECTION_DEPTH), repeat(lit("}"), end_depth.cast("int"))
    )
    documents = units.withColumn(
        "document", explode(array(whole_object(concat(prefix, text, suffix))))
    )
    is_trailing_whitespace = start_depth.eqNullSafe(0) & text.rlike(
        r"\A[ \t\r\n]++\}\z"
    )
    is_valid = col("document").isNotNull() | is_trailing_whitespace
    members = sorted_members(col("document"), nested=True)
    parsed = documents.select(
        "file_id",
        "place",
        "start",
        is_valid.alias("is_valid"),
        members.alias("members"),
    )
    return parsed.withColumn(
        "has_heading", start_depth.isNull() | (array_size("members") > 1)
    )


def _extract_records(units: DataFrame, sections: Sequence[str]) -> DataFrame:
    position, name = col("position"), col("name")
    section_parts = units.withColumn("member", explode("members")).select(
        "file_id",
        "has_heading",
        array("place.block", "place.line", "member.place").alias("position"),
        when(
            col("start").isNull() | (col("member.place") > 0), col("member.key")
        ).alias("name"),
        col("member.value").alias("text"),
        (col("start").eqNullSafe(SECTION_DEPTH) & (col("member.place") == 0))
        .cast("int")
        .alias("stand_ins"),
    )

    def contains_position(span: Column) -> Column:
        return (position >= span["first"]) & (
            span["end"].isNull() | (position < span["end"])
        )

    # Few units have a section heading, so Parquet predicate pushdown on the stored flag skips nearly all of them.
    headings = checkpoint_to_parquet(
        section_parts.filter("has_heading")
        .select("file_id", "position", "name")
        .dropna(subset="name")
    )
    parts_with_spans = lookup_join(
        section_parts, saved(_section_spans(headings, sections)), "file_id", "inner"
    )
    selected_parts = parts_with_spans.withColumn(
        "section", explode(F.filter("spans", contains_position)["section"])
    )
    members = inline(sorted_members(col("text"), nested=True))
    records = selected_parts.select(
        "file_id", "section", "position", "stand_ins", members
    )
    without_placeholders = records.filter(col("place") >= col("stand_ins"))
    deduplicated = last_per_key(
        without_placeholders, ["file_id", "section", "key"], order=["position", "place"]
    )
    return deduplicated.select(
        "file_id",
        "section",
        col("key").alias("record_key"),
        col("value").alias("record"),
    )


def _section_spans(headings: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Return per-file ``spans``, from each requested ``section``'s last heading up to the next heading, if any."""
    position, name = col("position"), col("name")
    by_section = headings.filter(name.isin(*sections)).groupBy(
        "file_id", name.alias("section")
    )
    heading_pairs = headings.select("file_id", "position").join(
        by_section.agg(F.max(position).alias("first")), "file_id"
    )
    end = F.min(when(position > col("first"), position)).alias("end")
    spans = heading_pairs.groupBy("file_id", "section", "first").agg(end)
    return spans.groupBy("file_id").agg(
        collect_list(struct("section", "first", "end")).alias("spans")
    )
