"""Helpers for aggregating monetary amounts in cents.

Doubles represent integers exactly up to 2**53, so a sum of cents is independent of partitioning
and costs no more than a regular sum. Sums are rounded once, after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.functions.numbers import is_finite


def to_cents(amount: Column) -> Column:
    """Convert to cents, removing floating-point noise but keeping fractional cents. Return null if non-finite."""
    return F.when(is_finite(amount), F.rint(amount * 1e8) / 1e6)


def from_cents(cents: Column) -> Column:
    """Convert cents to an amount, rounding half up to whole cents."""
    return F.round(cents) / 100


def amount_or_zero(cents: Column) -> Column:
    """Apply :func:`from_cents`, returning 0 for null input such as a sum over no rows."""
    return F.coalesce(from_cents(cents), F.lit(0.0))


def format_money(amount: Column) -> Column:
    """Format an amount to two decimal places, without an exponent, thousands separators or negative zero."""
    return F.when(amount.isNotNull(), F.format_string("%.2f", F.round(amount, 2)))
