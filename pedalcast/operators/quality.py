"""Data quality checks that either produce a report or fail a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    map_from_arrays,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from pedalcast.functions.labels import any_of

# Parquet footers always include a null count for these types. It is omitted for columns with very long strings.
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)


class DataQualityError(ValueError):
    """Raised when data violates a table constraint."""


def not_null_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check `columns` for nulls in a single pass, returning `n_rows`, `failures` and `passed` for each column."""
    null_counts = map_from_arrays(
        lit(list(columns)), array(*(_count_nulls(df, name) for name in columns))
    )
    return (
        df.agg(_null_safe_count("*").alias("n_rows"), null_counts.alias("nulls"))
        .select("n_rows", explode("nulls").alias("column_name", "failures"))
        .select(
            "column_name", "n_rows", "failures", (col("failures") == 0).alias("passed")
        )
    )


def find_key_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their `n_rows` and any extra aggregates."""
    counts = df.groupBy(*keys).agg(count("*").alias("n_rows"), *extra_aggs)
    return counts.filter((col("n_rows") > 1) | any_of(isnull(key) for key in keys))


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DataQualityError` unless `keys` are unique and non-null."""
    violations = find_key_violations(df, keys).count()
    if violations:
        raise DataQualityError(
            f"{violations} values of the key ({', '.join(keys)}) are repeated or null"
        )


def _count_nulls(df: DataFrame, name: str) -> Column:
    """Count a column's nulls. Spark can read plain counts from Parquet footers, but conditional counts need a scan."""
    if isinstance(df.schema[name].dataType, _FIXED_WIDTH_TYPES):
        return _null_safe_count("*") - _null_safe_count(f"`{name}`")
    return count_if(isnull(f"`{name}`"))


def _null_safe_count(column: str) -> Column:
    """Count values, returning 0 instead of the null that a footer-based count gives when every file is empty.

    Uses `greatest` because Spark would optimize away a `coalesce` around a count.
    """
    return greatest(count(column), lit(0))
