"""Exact decimal arithmetic for averages and rounding.

Money never goes through a double. Averages are a decimal sum divided by a
decimal count, which Spark carries to 18 places before rounding half up, so the
result equals the exact mean rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, scale: int, precision: int) -> Column:
    """``total / count`` rounded half up to ``scale`` places as
    ``decimal(precision, scale)``; NULL when ``count`` is 0.

    ``total`` is a sum of money or of integers (at most 20 integer digits).
    As ``decimal(24,4)`` divided by ``decimal(20,0)`` Spark keeps 18 decimal
    places, so the final rounding is the only one that matters; a wider
    numerator would leave only 6 places and round twice.
    """
    quotient = total.cast("decimal(24,4)") / F.nullif(count, F.lit(0)).cast("decimal(20,0)")
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def mean_of(col: Column | str, scale: int, precision: int) -> Column:
    """Aggregate: exact mean of non-NULL values, rounded half up."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_mean(F.sum(c), F.count(c), scale, precision)
