"""Ride ingestion queries: archive extraction, cleaning, loading and audits of each stage."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pedalcast import schemas
from pedalcast.jobs import bulk_load
from pedalcast.jobs import rides as jobs
from pedalcast.operators.columns import preview
from pedalcast.plans import archives, places, rides
from pedalcast.queries.inputs import DataFolder, create_temp_table
from pedalcast.sources import archives as archive_files
from pedalcast.sources.formats import CSV, GZIP_CSV
from pedalcast.sources.warehouse import register_temp_view


def month_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly archives and CSV members to fetch for each place."""
    return archive_files.build_month_manifest(
        DataFolder(spark, data_dir).table("places")
    )


def archive_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected archive loads, or why it is skipped."""
    return archives.get_load_statuses(*DataFolder(spark, data_dir).archives())


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns would be null-filled if files with different headers were unioned by name."""
    return archives.summarize_schema_drift(*DataFolder(spark, data_dir).archives())


def archive_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, to find files that would be misread without an explicit schema."""
    return archives.infer_column_types(*DataFolder(spark, data_dir).archives())


def rides_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract stage: combine all loadable archives into one CSV dataset with a header."""
    data = DataFolder(spark, data_dir)
    target = create_temp_table(spark, "ride_extract", CSV)
    jobs.extract_rides(data.table("places"), data.landing("ride_archives"), target)
    return target.read(or_empty=schemas.RIDE_EXTRACT)


def rides_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ride job end to end, from monthly archives to the cleaned, validated and published ride table."""
    data = DataFolder(spark, data_dir)
    target = create_temp_table(spark, "rides")
    jobs.ingest_rides(data.table("places"), data.landing("ride_archives"), target)
    return target.read(or_empty=schemas.RIDES)


def rides_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage: drop incomplete rows and all rows with duplicate ids, and log the row counts."""
    target = create_temp_table(spark, "rides")
    jobs.transform_rides(DataFolder(spark, data_dir).table("rides_raw"), target)
    return target.read()


def rides_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ride table in restartable stages: CSV, then cleaned gzip CSV, then a typed load."""
    extract_table = create_temp_table(spark, "ride_extract", CSV)
    cleaned_table = create_temp_table(spark, "cleaned_rides", GZIP_CSV)
    target = create_temp_table(spark, "rides")
    extract_table.replace(DataFolder(spark, data_dir).table("rides_raw"))
    jobs.transform_rides(extract_table.read(), cleaned_table)
    jobs.load_rides(cleaned_table, target)
    return target.read()


def rides_external_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the source CSV files by column position, without cleaning. Files with any bad record are skipped."""
    manifest, landed_archives = DataFolder(spark, data_dir).archives()
    readable_archives = archives.get_load_statuses(manifest, landed_archives).filter(
        col("status").isin(*archives.READABLE_STATUSES)
    )
    file_manifest = readable_archives.select(
        col("archive_name").alias("file_name"), "place_id", "file_month"
    )
    target = replace(
        create_temp_table(spark, "delivered_rides"), schema=schemas.DELIVERED_RIDES
    )
    bulk_load.load_files(
        landed_archives.toDF("file_name", "content"),
        schemas.TYPED_RIDE_SOURCE,
        target,
        file_manifest,
    )
    return target.read(or_empty=schemas.DELIVERED_RIDES)


def rides_within_duration_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rides without duration outliers, and register them as a temp view with this query's name."""
    return register_temp_view(
        rides.drop_duration_outliers(DataFolder(spark, data_dir).rides()),
        "rides_within_duration_limit",
    )


def rides_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned rides, ordered by id."""
    return preview(DataFolder(spark, data_dir).rides(), ["ride_id"])


def ride_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rides that cleaning rejects, and return them with the rejection reason."""
    quarantine = create_temp_table(spark, "ride_quarantine")
    jobs.quarantine_rides(DataFolder(spark, data_dir).table("rides_raw"), quarantine)
    columns = [
        "ride_id",
        "started_at",
        "ended_at",
        "place_id",
        "file_month",
        "reason",
        "column_name",
    ]
    return quarantine.read().select(*columns)


def ride_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing ride ids in the raw extract."""
    return rides.key_violations(DataFolder(spark, data_dir).table("rides_raw"))


def ride_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per monthly file and column, and the rides missing only that column."""
    return rides.summarize_missing_values(
        DataFolder(spark, data_dir).table("rides_raw")
    )


def late_ride_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's late-arriving rides and the rides invalidated by a duplicate in a later file."""
    return rides.summarize_late_arriving_rides(
        DataFolder(spark, data_dir).table("rides_raw")
    )


def clock_change_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose duration is wrong because they span a DST transition, with the actual elapsed minutes."""
    data = DataFolder(spark, data_dir)
    return places.rides_across_clock_changes(data.rides(), data.table("places"))
