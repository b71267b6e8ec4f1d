"""Derive load statuses, ride records and column profiles from trip archives.

Every public function takes a manifest of the expected archives, plus the names and bytes of those that have landed.
Each archive is decoded once, in the task that reads it. The output is then joined to the manifest on the archive name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    when,
)

from pedalcast import schemas
from pedalcast.functions.aggregates import total
from pedalcast.functions.labels import first_matching_label
from pedalcast.functions.missing import DECIMAL_PATTERN, INTEGER_PATTERN, parse_decimal
from pedalcast.operators.cleaning import nullify_missing
from pedalcast.operators.joins import skew_safe_join
from pedalcast.sources.archives import examine, read_columns, read_records
from pedalcast.workspace import materialize, materialize_with_metric

READABLE_STATUSES = ("loaded", "missing_column")

_COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")


class ExtractResult(NamedTuple):
    """The load status of each archive and the ride records from those that loaded."""

    statuses: DataFrame
    records: DataFrame


def get_load_statuses(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the load status (loaded, or the reason it is skipped) and row count of each expected archive."""
    return _select_statuses(
        _join_archive_statuses(manifest, examine(manifest, landed), "left")
    )


def extract(
    manifest: DataFrame, landed: DataFrame, more_to_come: bool = False
) -> ExtractResult:
    """Read the loadable archives, resolving columns by header name. With `more_to_come`, none is reported as absent."""
    decoded = materialize(read_records(manifest, landed))
    statuses = materialize(
        _join_archive_statuses(manifest, decoded, "inner" if more_to_come else "left")
    )
    raw_records = _get_decoded_contents(
        decoded, statuses.filter(col("status") == "loaded")
    ).select(*schemas.RIDE_EXTRACT.names)
    cleaned = nullify_missing(
        raw_records,
        [name for name in schemas.RIDE_SOURCE.names if name not in _COORDINATES],
    )
    return ExtractResult(
        _select_statuses(statuses),
        cleaned.withColumns({name: parse_decimal(col(name)) for name in _COORDINATES}),
    )


def _join_archive_statuses(
    manifest: DataFrame, decoded: DataFrame, how: str
) -> DataFrame:
    """Join each manifest row to its archive's status and record count."""
    statuses = decoded.filter(isnotnull("status")).select(
        "archive_name", "status", "n_records"
    )
    return manifest.drop("member_name").join(statuses, "archive_name", how)


def _get_decoded_contents(
    decoded: DataFrame, selected_archives: DataFrame
) -> DataFrame:
    """Return the decoded rows of archives selected from `_join_archive_statuses`, with place, month and record count."""
    contents = decoded.filter(isnull("status")).drop("status", "n_records")
    counts = selected_archives.select(
        "archive_name", col("n_records").alias("count")
    ).distinct()
    return skew_safe_join(
        contents, selected_archives.drop("status"), ["archive_name"], "inner", counts
    )


def _select_statuses(statuses: DataFrame) -> DataFrame:
    status = coalesce("status", lit("absent"))
    n_rows = when(status == "loaded", col("n_records")).otherwise(0)
    return statuses.select(
        "place_id",
        "file_month",
        "archive_name",
        status.alias("status"),
        n_rows.alias("n_rows"),
    )


def infer_column_types(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the type that schema inference would assign to each column of each file."""
    profiles, _ = _profile_columns(manifest, landed)
    type_conditions = {
        "empty": col("n_values") == 0,
        "integer": col("integers"),
        "double": col("decimals"),
    }
    inferred_type = first_matching_label(type_conditions, "string").alias(
        "inferred_type"
    )
    return profiles.select(
        "place_id", "file_month", "column_name", "n_values", inferred_type
    )


def summarize_schema_drift(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """For each column name, count the rows in which it would be absent, empty or populated in a union of all files."""
    profiles, total_rows = _profile_columns(manifest, landed)
    return profiles.groupBy("column_name").agg(
        col("column_name").isin(schemas.RIDE_SOURCE.names).alias("declared"),
        count("*").alias("n_archives"),
        F.min("file_month").alias("first_month"),
        F.max("file_month").alias("last_month"),
        (total_rows - F.sum("n_records")).alias("absent_rows"),
        F.sum(col("n_records") - col("n_values")).alias("missing_rows"),
        F.sum("n_values").alias("filled_rows"),
    )


def _profile_columns(manifest: DataFrame, landed: DataFrame) -> tuple[DataFrame, int]:
    """Return one profile row per readable file and column name, and the total record count of those files."""
    decoded = materialize(read_columns(manifest, landed))
    readable = _join_archive_statuses(manifest, decoded, "inner").filter(
        col("status").isin(*READABLE_STATUSES)
    )
    readable, n_records = materialize_with_metric(readable, total("n_records"))
    fields = nullify_missing(
        _get_decoded_contents(decoded, readable).withColumn(
            "field", explode_outer("fields")
        ),
        ["field"],
    )
    profiles = fields.groupBy("place_id", "file_month", "n_records", "column_name").agg(
        count("field").alias("n_values"),
        bool_and(col("field").rlike(INTEGER_PATTERN)).alias("integers"),
        bool_and(col("field").rlike(DECIMAL_PATTERN)).alias("decimals"),
    )
    return profiles, n_records
