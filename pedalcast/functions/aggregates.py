"""Aggregate expressions. All support partial aggregation before the shuffle, so they scale to any group size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    covar_pop,
    expr,
    lit,
    rint,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from pedalcast.functions.numbers import clamp, to_hundredths, mean_of_hundredths

# Relative tolerance: sums and means of equal values can differ by this much from summation order alone.
_VARIANCE_TOLERANCE = 1e-13


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def deterministic_sum(value: Column) -> Column:
    """Sum doubles rounded to six decimals, so the result does not depend on summation order."""
    return F.sum(rint(value * 1e6).cast("long")) / 1e6


def exact_mean(value: Column) -> Column:
    """Return the exact mean of two-decimal values, rounded half away from zero to two decimals. Nulls are ignored."""
    return mean_of_hundredths(F.sum(to_hundredths(value)), count(value))


def deterministic_max_by(column: str, score: Column) -> Column:
    """Return `column` from the row with the highest score. Unlike `max_by`, ties resolve to the smallest value."""
    return F.min(struct(0 - score, column))[column]


def has_variance(value: Column) -> Column:
    """Check whether the values vary by more than the floating-point tolerance."""
    return F.max(value) - F.min(value) > F.max(F.abs(value)) * _VARIANCE_TOLERANCE


def safe_corr(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null (rather than NaN or an error) if either series is constant."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance(x) & has_variance(y), clamp(correlation, -1.0, 1.0))
