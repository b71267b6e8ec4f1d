"""Read CSV files without a declared schema, for exploring a new source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, when

from pedalcast.functions.labels import first_matching_label
from pedalcast.functions.missing import DECIMAL_PATTERN, INTEGER_PATTERN
from pedalcast.operators.cleaning import nullify_missing
from pedalcast.sources.formats import CSV


def read_csv_with_inferred_types(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, convert missing-value markers to null and infer the column types.

    Each column is cast to bigint, double or string based on all of its values. Spark's built-in schema inference
    supports only one null marker, so a single "NA" would turn a numeric column into a string column.
    """
    raw_df = spark.read.options(**CSV.read_options).csv(path)
    # Header names may contain any character, so use positional names and restore the originals at the end.
    string_df = nullify_missing(
        raw_df.toDF(*(f"column_{position}" for position in range(len(raw_df.columns))))
    )
    types = string_df.agg(
        *(_infer_column_type(string_df[name]).alias(name) for name in string_df.columns)
    ).first()
    return string_df.select(
        *(string_df[name].cast(types[name]) for name in string_df.columns)
    ).toDF(*raw_df.columns)


def _infer_column_type(column: Column) -> Column:
    """Return an aggregate expression for the narrowest type that fits all non-null values of a string column."""
    is_integer = when(
        column.isNotNull(),
        column.rlike(INTEGER_PATTERN) & column.try_cast("bigint").isNotNull(),
    )
    return first_matching_label(
        {
            "bigint": bool_and(is_integer),
            "double": bool_and(column.rlike(DECIMAL_PATTERN)),
        },
        "string",
    )
