"""Two-decimal arithmetic whose results do not depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, rint, signum, when


def round_to_hundredths(value: Column) -> Column:
    """Round a double to two decimals based on its exact binary value, rounding exact ties to even.

    Spark's `round` and `bround` use the shortest decimal representation instead: they round 1.015, which is stored as
    1.01499..., to 1.02. Multiplying by 100 can only change the result when the product ends in exactly .5; the sign of
    the floating-point error then breaks the tie. That error can be computed exactly because 100 = 64 + 32 + 4.
    """
    scaled = value * 100
    error = value * 64 - scaled + value * 32 + value * 4
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    return rint(when(is_tie, scaled + signum(error) / 4).otherwise(scaled)) / 100


def to_hundredths(value: Column) -> Column:
    """Convert a two-decimal double to integer hundredths, which can be summed exactly."""
    return rint(value * 100).cast("long")


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Return the mean of `count` values summing to `total` hundredths, rounded half away from zero to two decimals."""
    rounded_abs = call_function("div", F.abs(total) * 2 + count, count * 2)
    return when(count > 0, when(total < 0, -rounded_abs).otherwise(rounded_abs) / 100)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to the range [lower, upper], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
