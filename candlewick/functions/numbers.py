"""Strict numeric parsing and price ratio expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation. A plain cast would also accept NaN, Infinity, 1d and hexadecimal strings.
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def extract_numeric_string(text: Column) -> Column:
    """Return the trimmed string if it is numeric, otherwise null."""
    return F.when(text.rlike(rf"^ *{_NUMBER_PATTERN} *\z"), F.trim(text))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [``low``, ``high``], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def truncate_to_long(numeric_string: Column) -> Column:
    """Truncate a numeric string towards zero, returning null if the result overflows 64 bits.

    The value is cast via decimal because a double would lose precision for large values.
    """
    magnitude = F.abs(numeric_string.try_cast("double"))
    return F.when(magnitude < 1, F.lit(0)).when(
        magnitude < 1e19, numeric_string.try_cast("decimal(38,19)").try_cast("bigint")
    )


def percent_change(start: Column | str, end: Column | str) -> Column:
    """Return the percent change from ``start`` to ``end``, or null if ``start`` is null or zero."""
    return (F.try_divide(end, start) - 1) * 100


def log_ratio(start: Column | str, end: Column | str) -> Column:
    """Return the natural logarithm of ``end / start``, or null if the ratio is not positive."""
    return F.ln(F.try_divide(end, start))
