"""Queries that ingest, audit and compare the two weather feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast import schemas
from pedalcast.jobs import weather as jobs
from pedalcast.jobs.analytics import build_comfort
from pedalcast.plans import feeds, hourly, polls
from pedalcast.queries.inputs import (
    DataFolder,
    create_temp_landing,
    create_temp_table,
    create_temp_warehouse,
)
from pedalcast.sources.formats import JSON_LINES
from pedalcast.sources.warehouse import register_temp_view
from pedalcast.workspace import materialize


def weather_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the weather archive payloads as JSON, run the hourly job and return the published table of complete hours."""
    landing = create_temp_landing(spark, JSON_LINES)
    target = create_temp_table(spark, "weather_hourly")
    landing.land(DataFolder(spark, data_dir).payloads())
    jobs.ingest_hourly_weather(landing, target)
    return target.read()


def weather_publish_or_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after all daily refreshes. A place whose load fails retains its previous rows."""
    target = create_temp_table(spark, "weather_hourly")
    jobs.refresh_hourly_weather(
        DataFolder(spark, data_dir).table("hourly_reloads"), target
    )
    return target.read(or_empty=schemas.LOADED_HOURLY_WEATHER)


def hourly_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the validity, completeness and coordinates of each weather archive payload."""
    data = DataFolder(spark, data_dir)
    return hourly.audit_payloads(data.payloads(), data.table("places"))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each place's daily extremes, means, rainfall and hours per comfort level."""
    return hourly.daily_summary(DataFolder(spark, data_dir).hours())


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours missing from the hourly table, interpolating values for short gaps."""
    return hourly.fill_gaps(DataFolder(spark, data_dir).hours())


def weather_current_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid current-conditions document into the weather table's schema."""
    target = create_temp_table(spark, "weather_current")
    jobs.ingest_observations(
        DataFolder(spark, data_dir).landing("weather_polls"), target
    )
    return target.read()


def weather_documents_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polled documents without poll metadata, matching each to a place by its reported coordinates."""
    data = DataFolder(spark, data_dir)
    target = create_temp_table(spark, "weather_documents")
    jobs.ingest_documents(data.landing("weather_polls"), data.table("places"), target)
    return target.read()


def weather_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored current-weather table after merging all polls into it by place and date."""
    data = DataFolder(spark, data_dir)
    target = create_temp_table(spark, "weather_current")
    jobs.create_current_weather(data.table("weather_stored"), target)
    jobs.merge_observations(data.landing("weather_polls"), target)
    return target.read()


def weather_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest observations into the raw layer and build the analytics table that adds their comfort index."""
    data = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    jobs.ingest_observations(
        data.landing("weather_polls"), warehouse.table("raw_data", "weather_current")
    )
    return build_comfort(warehouse)


def dated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored current-weather rows that have a date, offered to other queries as a view of this name."""
    stored_df = polls.normalize_stored_weather(
        DataFolder(spark, data_dir).table("weather_stored")
    )
    return register_temp_view(polls.drop_undated(stored_df), "dated_observations")


def poll_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid polls and return them with their rejection reason."""
    quarantine_table = create_temp_table(spark, "poll_quarantine")
    jobs.quarantine_polls(
        polls.parse(DataFolder(spark, data_dir).polls()), quarantine_table
    )
    return quarantine_table.read().drop("body")


def poll_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed, duplicate, revised and out-of-order polls per place and day."""
    return polls.summarize_feed_health(
        materialize(polls.parse(DataFolder(spark, data_dir).polls()).drop("body"))
    )


def observation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live observations whose temperature differs sharply from the preceding and following readings."""
    return polls.find_temperature_spikes(DataFolder(spark, data_dir).observations())


def weather_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each place's archived hourly weather and newer live observations into one UTC timeline."""
    data = DataFolder(spark, data_dir)
    return feeds.build_weather_timeline(
        data.hours(), data.observations(), data.table("places")
    )


def weather_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's live feed with the archive to detect incorrect coordinates, time zones or units."""
    data = DataFolder(spark, data_dir)
    return feeds.compare_live_to_archive(
        data.hours(), data.observations(), data.table("places")
    )
