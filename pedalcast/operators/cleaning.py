"""Missing-value handling and deduplication.

Deduplication uses aggregations rather than window functions. Partial aggregation collapses duplicates before the
shuffle, so even a heavily skewed key contributes only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from pedalcast.functions.missing import is_missing
from pedalcast.operators.joins import skew_safe_join
from pedalcast.workspace import materialize


def missing_flags(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, Column]:
    """Map each of `columns` (default: all) to a flag that is true for null, NaN or a missing-value marker."""
    return {name: is_missing(df.schema, name) for name in columns or df.columns}


def nullify_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN and missing-value markers with null."""
    return df.withColumns(
        {
            name: when(~flag, col(name))
            for name, flag in missing_flags(df, columns).items()
        }
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop the rows in which any of `columns` (default: all) is missing."""
    return df.filter(~is_missing(df.schema, *columns or df.columns))


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its row count in `copies`."""
    return collapse_with_counts(df.select(*keys), keys)


def find_singleton_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur exactly once."""
    return drop_duplicated_keys(df.select(*keys), keys)


def collapse_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with its row count in `copies`. Non-key columns are meaningful only if the count is 1."""
    value_aggs = [
        expr(f"first(`{name}`) AS `{name}`") for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(count("*").alias("copies"), *value_aggs)


def drop_duplicated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every row whose key occurs more than once. Unlike `dropDuplicates`, this keeps none of the duplicates."""
    return collapse_with_counts(df, keys).filter(col("copies") == 1).select(*df.columns)


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the row with the highest `order_by` per key, preserving its null values. Tied rows must be identical."""
    value_aggs = [
        expr(f"max_by(`{name}`, `{order_by}`) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*value_aggs).select(*df.columns)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys` on all columns of `keys`, which may be as large as `df` itself."""
    return skew_safe_join(df, materialize(keys), keys.columns, "left_semi")
