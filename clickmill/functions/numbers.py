"""Strict numeric parsing and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric formats. Unlike a cast, these reject "1d", "0x1p3" and surrounding whitespace.
INTEGER = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
NON_FINITE_PATTERN = r"^(?:NaN|-?Inf(?:inity)?)\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN (which Spark sorts above infinity). Nulls propagate."""
    return (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return F.when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return ratio_or_zero(numerator * 100.0, denominator)
