"""Exact percentage calculations and numeric string parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_extract,
    try_divide,
    when,
)

from driftgate.functions.text import as_column, trimmed

_DECIMAL = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def safe_pct(count: Column | str, total: Column | str) -> Column:
    """Return ``100 * count / total`` rounded to two decimal places, or null if ``total`` is 0.

    Uses decimal division so that ties round away from zero: 23 out of 160 is 14.38, whereas
    floating point would give 14.37.
    """
    ratio = try_divide(as_column(count).cast("decimal(19,0)"), total)
    return (F.round(ratio, 4) * 100).cast("double")


def change_pct(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from the previous count to the current one."""
    previous = as_column(previous)
    return safe_pct(as_column(current) - previous, previous)


def exceeds_threshold(pct: Column | str, threshold: Column | float) -> Column:
    """Return whether ``abs(pct)`` is strictly greater than ``threshold``; false for null input."""
    return coalesce(F.abs(pct) > threshold, lit(False))


def lenient_number(text: Column | str) -> Column:
    """Parse a finite decimal number; return null for anything else, e.g. 'NaN', '3,5' or '4.1%'."""
    number = regexp_extract(trimmed(text), _DECIMAL, 0).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def two_decimals(text: Column | str) -> Column:
    """Format a numeric string to two decimal places, rounding its exact decimal value."""
    trimmed_text = trimmed(text)
    overflow_fallback = format_string("%.2f", trimmed_text.try_cast("double"))
    formatted = coalesce(
        trimmed_text.try_cast("decimal(38,2)").cast("string"), overflow_fallback
    )
    return when(lenient_number(text).isNotNull(), formatted)
