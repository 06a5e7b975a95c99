"""Percentage expressions. Division by zero returns null, so a single context cannot fail the whole run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when


def percent_of(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * (numerator / denominator)`` as a double."""
    return lit(100.0) * try_divide(numerator, denominator)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or 100 if ``previous`` is null."""
    return when(previous.isNull(), 100.0).otherwise(
        percent_of(current - previous, previous)
    )


def null_to_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))
