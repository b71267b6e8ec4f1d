"""Helpers for selecting, renaming and casting columns, unioning DataFrames and exploding arrays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from pedalcast.functions.times import time_literal


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply `renames`, then select and cast columns to match the fields, order and types of `schema`."""
    renamed = df.withColumnsRenamed(dict(renames)) if renames else df
    return renamed.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def create_literal_row(
    spark: SparkSession, schema: StructType, **values: Any
) -> DataFrame:
    """Create a single-row DataFrame of literals without a Python worker. Datetimes are treated as wall-clock times."""
    literals = {
        name: time_literal(v) if isinstance(v, datetime) else lit(v)
        for name, v in values.items()
    }
    return conform_to_schema(
        spark.sql("SELECT 1").select(*alias_columns(literals)), schema
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, expensive_columns: Sequence[str]) -> DataFrame:
    """Prevent predicate pushdown from re-evaluating `expensive_columns`. These columns move to the end of the schema.

    The optimizer pushes a filter below a projection by inlining the projection's expressions, so a parser would run
    again for every reference in the filter. It cannot inline the output of a generator.
    """
    other_columns = (
        f"`{name}`" for name in df.columns if name not in expensive_columns
    )
    return df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(expensive_columns)})))"
    )


def explode_parallel_arrays(
    df: DataFrame, array_columns: Sequence[str], position_column: str = "slot"
) -> DataFrame:
    """Explode parallel array columns into one row per position. Arrays of unequal length raise an error."""
    other_columns = [name for name in df.columns if name not in array_columns]
    lengths_match = (
        array_size(array_distinct(array(*map(array_size, array_columns)))) == 1
    )
    zipped = when(lengths_match, arrays_zip(*array_columns)).otherwise(
        raise_error("parallel arrays differ in length")
    )
    return df.select(
        *other_columns, posexplode(zipped).alias(position_column, "_values")
    ).select(*other_columns, position_column, "_values.*")


def preview(df: DataFrame, order_by: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` sorted by `order_by` as a deterministic sample. Each task keeps only `n_rows`."""
    return df.orderBy(*order_by).limit(n_rows)
