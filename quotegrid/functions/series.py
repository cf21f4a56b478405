"""Summary statistics of the embedded seven-day price series.

The series is an array of hourly prices without timestamps.  All three
statistics are Catalyst array expressions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_mean(prices: str | Column) -> Column:
    """Left-to-right sum divided by the length.

    NULL when the array is NULL or empty, or holds a NULL element (the sum
    turns NULL), instead of failing on a division by zero.
    """
    a = _col(prices)
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(a).cast("double"))


def series_high(prices: str | Column) -> Column:
    """Largest non-NULL element; NULL for a NULL, empty or all-NULL array."""
    return F.array_max(_col(prices))


def series_low(prices: str | Column) -> Column:
    """Smallest non-NULL element; NULL for a NULL, empty or all-NULL array."""
    return F.array_min(_col(prices))
