"""SQL fragments shared by the ``sql`` modules, which define the DuckDB reference queries used in tests."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace, treating null as ``''``."""
    return f"regexp_replace(coalesce({expr}, ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def integer(expr: str) -> str:
    """Return SQL that parses a string as an integer, yielding null if it is invalid or out of range."""
    return f"""CASE WHEN regexp_full_match({strip_sql(expr)}, '[+-]?[0-9]+')
        AND abs(TRY_CAST({strip_sql(expr)} AS DOUBLE)) < 1e9 THEN TRY_CAST({strip_sql(expr)} AS BIGINT) END"""


def money(expr: str) -> str:
    """Return SQL that parses a string as ``DECIMAL(18, 2)``, yielding null if it is invalid or out of range."""
    return f"""CASE WHEN regexp_full_match({strip_sql(expr)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND abs(TRY_CAST({strip_sql(expr)} AS DOUBLE)) < 1e9 THEN TRY_CAST({strip_sql(expr)} AS DECIMAL(18, 2)) END"""


def distinct_events_sql(table: str, *kinds: str) -> str:
    """Return a subquery that selects the deduplicated events of the given kinds from ``table``."""
    return f"(SELECT DISTINCT * FROM {table} WHERE kind IN ({', '.join(map(repr, kinds))}))"
