"""Queries that round-trip full tables through each file format and table type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from pedalcast import schemas
from pedalcast.jobs.rides import load_rides, transform_rides
from pedalcast.operators.columns import alias_columns
from pedalcast.operators.history import get_run_extract, iter_run_times
from pedalcast.plans import archives, hourly, located, polls, ridership
from pedalcast.queries.inputs import (
    DataFolder,
    create_temp_landing,
    create_temp_table,
    create_temp_warehouse,
)
from pedalcast.queries.rides import rides_within_duration_limit
from pedalcast.sources.formats import CSV, GZIP_CSV, JSON_LINES
from pedalcast.sources.loose_csv import read_csv_with_inferred_types


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the expected ZIP member of each successfully loaded archive."""
    return archives.extract(*DataFolder(spark, data_dir).archives()).records


def skipped_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected archives that were not loaded, with the skip reason."""
    statuses_df = archives.get_load_statuses(*DataFolder(spark, data_dir).archives())
    return statuses_df.filter(col("status") != "loaded").drop("n_rows")


def rides_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned rides as CSV with a header and read them back."""
    export_table = create_temp_table(spark, "ride_export", CSV)
    export_table.replace(DataFolder(spark, data_dir).rides())
    return export_table.read()


def rides_through_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cleaned rides as gzip CSV and bulk load them into a typed table by column position."""
    staging_table = create_temp_table(spark, "cleaned_rides", GZIP_CSV)
    target = create_temp_table(spark, "rides")
    transform_rides(DataFolder(spark, data_dir).table("rides_raw"), staging_table)
    load_rides(staging_table, target)
    return target.read()


def extract_through_untyped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw extract as CSV and read it back with schema inference."""
    landing = create_temp_landing(spark, CSV)
    landing.land(DataFolder(spark, data_dir).table("rides_raw"))
    return read_csv_with_inferred_types(spark, landing.folder)


def payloads_through_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the weather archive payloads through JSON, replacing `variables` with the length of each series."""
    landing = create_temp_landing(spark, JSON_LINES)
    landing.land(DataFolder(spark, data_dir).payloads())
    length_cols = {
        f"{name}_length": array_size(values)
        for name, values in hourly.series_columns().items()
    }
    return (
        landing.read(schemas.HOURLY_PAYLOADS)
        .select("*", *alias_columns(length_cols))
        .drop("variables")
    )


def polls_through_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the polls through JSON and return their observations."""
    landing = create_temp_landing(spark, JSON_LINES)
    landing.land(DataFolder(spark, data_dir).polls())
    return polls.observations(landing.read(schemas.POLLS))


def document_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the location and current conditions from each valid document, using only its body."""
    return located.observations(
        located.parse(DataFolder(spark, data_dir).polls().select("body"))
    )


def stored_weather_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored current weather to the raw layer and read it back by its SQL name."""
    stored_df = polls.normalize_stored_weather(
        DataFolder(spark, data_dir).table("weather_stored")
    )
    create_temp_warehouse(spark).store("raw_data", "weather_stored", stored_df)
    return spark.table("raw_data_weather_stored")


def summary_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly summary of rides within the duration limit as a table built on an inlined view."""
    rides_within_duration_limit(spark, data_dir)
    summary_df = ridership.monthly_summary(spark.table("rides_within_duration_limit"))
    return create_temp_warehouse(spark).store(
        "analytics", "summary_without_outliers", summary_df
    )


def rides_after_full_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the ride table with each daily extract in order and return the final state."""
    extracts_df = DataFolder(spark, data_dir).table("ride_reloads")
    target = create_temp_table(spark, "rides")
    for run_at in iter_run_times(extracts_df):
        transform_rides(get_run_extract(extracts_df, run_at), target)
    return target.read(or_empty=schemas.RIDES)
