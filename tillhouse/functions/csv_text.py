"""Parse CSV stored in a string column.

Spark's CSV reader requires files, silently repairs malformed quoting and cannot number records, so
the raw text is split with regular expressions instead. The patterns use possessive quantifiers, so
matching takes linear time and constant stack space regardless of field or file length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
QUOTED_FIELD = f'{UNCLOSED_QUOTED_FIELD}"'
UNQUOTED_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
FIELD = f"(?>{QUOTED_FIELD}|{UNQUOTED_FIELD})"
RECORD = f"{FIELD}(?:,{FIELD})*+"
LINE_END = r"\r?\n"


def has_broken_quoting(content: Column) -> Column:
    """Return whether any quoted field is unterminated or has text after its closing quote."""
    return ~content.rlike(rf"\A{RECORD}(?:{LINE_END}{RECORD})*+\z")


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf"\A(?:{FIELD},)*+{UNCLOSED_QUOTED_FIELD}\z"
    )


def split_records(content: Column) -> Column:
    """Split CSV content into raw records, preserving order and skipping empty lines."""
    records = regexp_extract_all(content, lit(rf"\G({RECORD})(?:{LINE_END}|\z)"), 1)
    return array_remove(records, "")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, with no other cleaning."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({FIELD}),"), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
