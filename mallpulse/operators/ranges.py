"""Ranges of an orderable column that stay the same however often a plan is evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, col: str, n: int) -> list:
    """At most n - 1 ascending values that cut a numeric column into about equal parts; none for an empty table."""
    if n < 2:
        return []
    found = df.select(F.percentile_approx(col, [k / n for k in range(1, n)], 100 * n)).first()[0]
    return sorted(set(found or []))


def range_number(col: str, bounds: list) -> Column:
    """Number of the range that a value lies in, from 0; a range starts at its bound. NULL is in range 0.

    The bounds are plain values in the plan, unlike those of a range partitioning, which Spark samples anew
    each time the partitioning is evaluated.
    """
    if not bounds:
        return F.lit(0)
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(F.col(col) < F.lit(bounds[mid]), search(low, mid)).otherwise(search(mid + 1, high))

    return F.when(F.col(col).isNull(), 0).otherwise(search(0, len(bounds)))
