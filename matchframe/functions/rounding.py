"""Means and rates to two places, rounded half-even on the exact decimal value.

Ratings carry at most a few decimals, so they are summed as decimals: the sum
is then exact and independent of row order, and the half-even rounding is
applied to the exact quotient rather than to a binary approximation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean2(col: Column) -> Column:
    """Null-skipping mean rounded half-even to two places, as double."""
    total = F.sum(col.cast("decimal(12,6)"))
    return F.bround(F.try_divide(total, F.count(col)), 2).cast("double")


def round2_ratio(num: Column, den: Column, scale: int = 1) -> Column:
    """``num / den * scale`` rounded half-even to two places, as double."""
    exact = F.try_divide(num.cast("decimal(20,0)") * F.lit(scale), den.cast("decimal(20,0)"))
    return F.bround(exact, 2).cast("double")


def round2(col: Column) -> Column:
    """A single double rounded half-even to two places on its decimal value."""
    return F.bround(col.cast("decimal(20,6)"), 2).cast("double")
