"""Cleaning and formatting of user-entered text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substr,
    transform,
    translate,
    upper,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return null_if_empty(stripped(text))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return empty_if_null(stripped(text)) == ""


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    first_char = left(text, lit(1))
    # Lowercase the whole string before slicing, because Greek final sigma depends on the surrounding characters.
    return concat(
        upper(first_char), substr(lower(text), F.length(lower(first_char)) + 1)
    )


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters; ``initcap`` treats only spaces as word boundaries."""
    runs = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = transform(
        runs, lambda run: when(run.rlike(r"^\p{L}"), capitalize(run)).otherwise(run)
    )
    return array_join(capitalized, "")


def excerpt(text: Column | str, length: int) -> Column:
    """Truncate text to ``length`` characters for display, appending ``...`` if it was longer."""
    return concat(
        left(text, lit(length)), when(F.length(text) > length, "...").otherwise("")
    )
