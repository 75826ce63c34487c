"""Strict JSON parsing, one nesting level at a time, so a malformed field does not affect its siblings.

A field declared ``string`` yields a scalar's text or a nested value's JSON. A field declared
``variant`` keeps its JSON type, which distinguishes the number 200 from the string "200". Where an
object or array is expected, a string containing serialized JSON is parsed as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    concat,
    from_json,
    greatest,
    is_variant_null,
    lit,
    map_entries,
    map_values,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A string can only hold a serialized object or array if its opening quote is followed by a bracket or an escape.
EMBEDDED_JSON_PATTERN = r'" *+[{\[\\]'


def parse(text: Column | str, schema: str) -> Column:
    """Parse a JSON string with the given schema and strict options."""
    return from_json(text, schema, STRICT_JSON_OPTIONS)


def whole_object(text: Column) -> Column:
    """Return ``text`` if it is exactly one JSON object, otherwise null.

    Spark stops parsing after the first value. Wrapping the text in an array, followed by a sentinel
    element, detects both truncated objects and trailing content.
    """
    elements = parse(
        concat(lit("["), text, lit(',{"\\u0000":true}]')), "array<struct<`\0`:boolean>>"
    )
    reached_sentinel = array_position(elements["\0"], True) == 2
    return when(text.rlike(r"\A[ \t\r\n]*\{") & reached_sentinel, text)


def fields(text: Column, schema: str, *nested: str) -> Column:
    """Parse an object with ``schema``, appending the objects or arrays named in ``nested`` as JSON strings."""
    full_schema = ", ".join(
        filter(None, [schema, *(f"{name} string" for name in nested)])
    )
    parsed = parse(text, full_schema)
    validated = parsed
    for name in nested:
        validated = validated.withField(
            name, _null_if_string(parsed[name], parse(text, f"{name} variant")[name])
        )
    return (
        when(text.rlike(EMBEDDED_JSON_PATTERN), validated).otherwise(parsed)
        if nested
        else parsed
    )


def nested_elements(text: Column) -> Column:
    """Return each object or array in a JSON array as a JSON string."""
    variants = when(text.rlike(EMBEDDED_JSON_PATTERN), parse(text, "array<variant>"))
    return zip_with(
        parse(text, "array<string>"), coalesce(variants, array()), _null_if_string
    )


def sorted_members(text: Column, nested: bool = False) -> Column:
    """Return an object's members as ``(key, place, value)`` structs sorted by key.

    ``place`` is the original zero-based position. Set ``nested`` when the values should be objects or arrays.
    """
    entries = map_entries(parse(text, "map<string,string>"))
    if nested:
        variants = when(
            text.rlike(EMBEDDED_JSON_PATTERN),
            map_values(parse(text, "map<string,variant>")),
        )
        entries = zip_with(
            entries,
            coalesce(variants, array()),
            lambda entry, value: entry.withField(
                "value", _null_if_string(entry.value, value)
            ),
        )
    indexed = transform(
        entries,
        lambda entry, index: struct(entry.key, index.alias("place"), entry.value),
    )
    return sort_array(indexed.cast("array<struct<key:string,place:int,value:string>>"))


def deduplicate_members(members: Column) -> Column:
    """Deduplicate the output of :func:`sorted_members`, keeping the last occurrence of each key."""
    next_members = F.slice(members, 2, greatest(size(members), lit(0)))
    last_per_key = zip_with(
        members,
        next_members,
        lambda curr, next_: when(~curr.key.eqNullSafe(next_.key), curr),
    )
    return array_compact(last_per_key)


def is_present(value: Column) -> Column:
    """Return whether a variant field is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint, or return null if it is not a JSON integer."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a variant to double, or return null if it is not a JSON number."""
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def as_boolean(value: Column) -> Column:
    """Cast a variant to boolean, or return null if it is not a JSON boolean."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def _null_if_string(json: Column, value: Column) -> Column:
    return when(~schema_of_variant(value).eqNullSafe("STRING"), json)
