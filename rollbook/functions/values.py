"""Comparisons and rounding that treat NaN as a missing value.

Spark orders NaN above every number, so a plain `grades >= 7` would qualify a NaN grade for a scholarship.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def at_least(value: Column, threshold: float) -> Column:
    """Return `value >= threshold` (false for NaN) in a form that supports predicate pushdown."""
    return (value >= threshold) & ~F.isnan(value)


def above(value: Column, threshold: float) -> Column:
    """Return `value > threshold` (false for NaN) in a form that supports predicate pushdown."""
    return (value > threshold) & ~F.isnan(value)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so it can be safely negated or used as a flag."""
    return F.coalesce(condition, F.lit(False))


def round_half_even(value: Column, digits: int) -> Column:
    """Round to `digits` decimal places by scaling, rounding half to even, and scaling back.

    This matches NumPy and pandas. `round` and `bround` use the decimal representation and differ on values like 1.015.
    """
    scale = 10.0**digits
    return F.rint(value * scale) / scale
