"""Parsing of user-entered numbers, exact money arithmetic and number formatting."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    get,
    lit,
    regexp_extract_all,
    try_divide,
    try_mod,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# A numeric string is valid if it matches one of these patterns once stripped and its magnitude is below one billion.
INTEGER_PATTERN = r"[+-]?0*[0-9]{1,9}"
DECIMAL_PATTERN = r"[+-]?(?:0*[0-9]{1,9}(?:\.[0-9]*+)?|\.[0-9]++)"
SCIENTIFIC_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)[eE][+-]?[0-9]++"
MAGNITUDE_LIMIT = 1_000_000_000


def read_integer(text: Column | str) -> Column:
    """Parse a string as a bigint, returning null for invalid input such as ``2.0`` or ``1_000``."""
    return _match_or_null(text, INTEGER_PATTERN).try_cast("bigint")


def read_money(text: Column | str) -> Column:
    """Parse an amount and round it half up to cents, returning null for invalid input such as ``$5`` or ``NaN``."""
    scientific = _match_or_null(text, SCIENTIFIC_PATTERN)
    # Check the magnitude as a double so extreme exponents never reach decimal arithmetic.
    magnitude = F.abs(scientific.try_cast("double"))
    is_in_range = (magnitude < MAGNITUDE_LIMIT) | (
        (magnitude == MAGNITUDE_LIMIT) & scientific.rlike(r"\A[+-]?[0.]*9")
    )
    amount = coalesce(
        _match_or_null(text, DECIMAL_PATTERN),
        when(magnitude < 0.001, "0").when(is_in_range, scientific),
    )
    return amount.try_cast(MONEY_TYPE)


def _match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the stripped text if it fully matches ``pattern``, otherwise null."""
    matches = regexp_extract_all(text, lit(rf"(?U)\A\s*+({pattern})\s*+\z"), 1)
    return get(matches, 0)


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def line_total(price: Column, quantity: Column) -> Column:
    """Multiply price by quantity using exact decimal arithmetic."""
    return (price.cast(MONEY_TYPE) * quantity.cast("decimal(19,0)")).cast(
        MONEY_TOTAL_TYPE
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null on division by zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return ratio(part, total) * 100


def percent_change(before: Column, after: Column) -> Column:
    """Return the percentage change from ``before`` to ``after``, e.g. 50 for a change from 100 to 150."""
    return percent(after - before, before)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide by a positive ``denominator``, rounding half away from zero to ``scale`` decimal places.

    Plain decimal division rounds to six places first, which can cause double-rounding errors.
    """
    doubled = F.abs(numerator) * (2 * 10**scale) + denominator
    unscaled = try_divide(
        doubled - try_mod(doubled, denominator * 2), denominator * 2
    ).cast("decimal(32,0)")
    return when(numerator < 0, -unscaled).otherwise(unscaled) * lit(
        Decimal(1).scaleb(-scale)
    )


def format_dollars(amount: Column | str) -> Column:
    """Format an amount with cent precision as dollars, e.g. ``$1,234.50``."""
    return concat(lit("$"), format_number(amount, 2))


def format_percent(part: Column, total: Column) -> Column:
    """Format ``part`` as a percentage of ``total`` with one decimal place, e.g. ``41.0%``."""
    return concat(rounded_ratio(part * 100, total, 1).cast("string"), lit("%"))
