"""Bulk load external CSV files into a table with a declared schema, mapping columns by position.

Only the files are required: plain, gzip or zipped UTF-8 with one header line, which is skipped regardless of content.
Each file is loaded in full or not at all, and a rejected file does not block the others.
"""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    get,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from pedalcast.functions.aggregates import total
from pedalcast.functions.labels import first_matching_label
from pedalcast.functions.missing import INTEGER_PATTERN, parse_decimal
from pedalcast.functions.times import parse_ride_time
from pedalcast.jobs.reports import LoadReport, report_invalid_rows
from pedalcast.operators.cleaning import nullify_missing
from pedalcast.operators.columns import alias_columns
from pedalcast.operators.joins import skew_safe_join
from pedalcast.sources import zip_members
from pedalcast.sources.archives import decode_files
from pedalcast.sources.tables import Table
from pedalcast.workspace import materialize

log = logging.getLogger(__name__)

REJECTION_REASONS = ("unreadable", "field_count", "bad_value")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, into `file_name` and `content` columns. Each file is limited to 2 GB."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select(col("path").alias("file_name"), "content")


def load_files(
    files: DataFrame,
    schema: StructType,
    target: Table,
    manifest: DataFrame | None = None,
) -> LoadReport:
    """Overwrite `target` with the records of all files that match `schema`. If none match, the table is unchanged.

    A record is valid if it has exactly one field per column, and each field is a missing-value marker or parses as the
    column's type. Rejected files are listed in the `refused_files` companion table. If a `manifest` is given, only the
    files in its `file_name` column are considered, and its other columns are joined onto their rows.
    """
    decoded = decode_files(
        files.select("file_name", "content"),
        zip_members.by_position,
        ["fields ARRAY<STRING>"],
    )
    parsed = materialize(_typed(decoded, schema))
    file_results = _validate_files(parsed)
    file_results = materialize(
        file_results if manifest is None else file_results.join(manifest, "file_name")
    )

    is_accepted = isnull("reason")
    n_rows = total(when(is_accepted, col("count")))
    metrics = report_invalid_rows(
        file_results,
        "reason",
        REJECTION_REASONS,
        target.companion("refused_files"),
        n_rows=n_rows,
    )
    report = LoadReport(
        metrics["sound"], metrics["faulty"], {"loaded": metrics["n_rows"]}
    )
    log.info(
        "%d files with %d rows are accepted for %s",
        metrics["sound"],
        metrics["n_rows"],
        target.location,
    )
    if report.inputs_loaded:
        accepted_files = file_results.filter(is_accepted).drop(
            "reason", "column_name", "count"
        )
        records = parsed.filter(isnull("status")).select("file_name", "record")
        valid_df = skew_safe_join(
            records,
            accepted_files,
            ["file_name"],
            "inner",
            file_results.select("file_name", "count").distinct(),
        )
        target.replace(
            valid_df.select("record.*", *accepted_files.drop("file_name").columns),
            report=asdict(report),
        )
    return report


def _typed(decoded: DataFrame, schema: StructType) -> DataFrame:
    """Parse `fields` into a typed `record`. Invalid rows get a `reason` and, for bad values, the `column_name`."""
    fields = {
        f"field_{position}": get("fields", position) for position in range(len(schema))
    }
    raw_values = dict(zip(schema.names, map(col, fields), strict=True))
    record = struct(
        *alias_columns(
            {
                column.name: _parse_field(raw_values[column.name], column.dataType)
                for column in schema
            }
        )
    )
    invalid_column = first_matching_label(
        {
            name: text.isNotNull() & col("record")[name].isNull()
            for name, text in raw_values.items()
        }
    )
    reason = first_matching_label(
        {
            "field_count": array_size("fields") != len(schema),
            "bad_value": invalid_column.isNotNull(),
        }
    )
    return (
        nullify_missing(decoded.withColumns(fields), list(fields))
        .withColumn("record", record)
        .withColumns(
            {
                "reason": reason,
                "column_name": when(reason == "bad_value", invalid_column),
            }
        )
        .select("file_name", "status", "record", "reason", "column_name")
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return parse_ride_time(text)
    if isinstance(data_type, DoubleType):
        return parse_decimal(text)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def _validate_files(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its record `count` and, if rejected, the `reason` and any invalid `column_name`."""
    unreadable = F.max(when(col("status") != "loaded", "unreadable"))
    return parsed.groupBy("file_name").agg(
        coalesce(unreadable, F.min("reason")).alias("reason"),
        F.min("column_name").alias("column_name"),
        count_if(isnull("status")).alias("count"),
    )
