"""SCD Type 2 histories of rides and weather, and reports derived from them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pedalcast.jobs.history import update_history, rebuild_current_weather_history
from pedalcast.operators import history
from pedalcast.plans import histories, hourly, rides
from pedalcast.queries.inputs import DataFolder, create_temp_table

DEFAULT_AS_OF = datetime(2024, 11, 3, 21, 30)


def rides_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ride history from each daily extract in turn, closing the version of any ride missing from one."""
    return _build_history_from_runs(
        DataFolder(spark, data_dir).table("ride_reloads"),
        rides.clean,
        histories.RIDES_SCD_CONFIG,
    )


def weather_hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly weather history from the updates, inserts and deletes in each daily fetch."""
    return _build_history_from_runs(
        DataFolder(spark, data_dir).table("hourly_reloads"),
        hourly.hourly_weather,
        histories.WEATHER_SCD_CONFIG,
    )


def rides_history_without_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ride history treating extracts as partial, so a missing ride's version stays open."""
    extracts = DataFolder(spark, data_dir).table("ride_reloads")
    return _build_history_from_runs(
        extracts, rides.clean, histories.RIDES_SCD_CONFIG, close_missing=False
    )


def rides_history_rebuilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the same versions as `rides_history` from all extracts in a single pass."""
    extracts, schedule = _load_cleaned_extracts(spark, data_dir)
    return history.rebuild_history(extracts, histories.RIDES_SCD_CONFIG, schedule)


def weather_current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history of each place's current weather from all polls and return the stored table."""
    target = create_temp_table(spark, "weather_current_history")
    rebuild_current_weather_history(
        DataFolder(spark, data_dir).landing("weather_polls"), target
    )
    return target.read().drop(*history.AUDIT_COLUMNS)


def ride_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ride as inserted, changed, unchanged or deleted between consecutive daily extracts."""
    extracts, schedule = _load_cleaned_extracts(spark, data_dir)
    return history.changes_between_runs(extracts, histories.RIDES_SCD_CONFIG, schedule)


def rides_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of the ride table from its history."""
    return history.as_of(rides_history_rebuilt(spark, data_dir), as_of)


def ride_history_stale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that the ride history misses because their columns are not tracked for changes."""
    return histories.find_stale_ride_values(*_load_cleaned_extracts(spark, data_dir))


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much each daily fetch revised each place's hourly weather."""
    hours, schedule = _load_fetched_hours(spark, data_dir)
    return histories.summarize_weather_revisions(
        history.rebuild_history(hours, histories.WEATHER_SCD_CONFIG, schedule)
    )


def _load_cleaned_extracts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    extracts = DataFolder(spark, data_dir).table("ride_reloads")
    return rides.clean(extracts, within=["run_at"]), history.build_run_schedule(
        extracts
    )


def _load_fetched_hours(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    fetches = DataFolder(spark, data_dir).table("hourly_reloads")
    return hourly.hourly_weather(
        fetches, within=["run_at"]
    ), history.build_run_schedule(fetches)


def _build_history_from_runs(
    reloads: DataFrame,
    transform: Callable[..., DataFrame],
    scd_config: history.ScdConfig,
    close_missing: bool = True,
) -> DataFrame:
    extracts = transform(reloads, within=["run_at"])
    target = create_temp_table(reloads.sparkSession, "history")
    for run_at in history.iter_run_times(reloads):
        update_history(
            target,
            history.get_run_extract(extracts, run_at),
            scd_config,
            run_at,
            close_missing,
        )
    return target.read(or_empty=history.versions_schema(extracts.drop("run_at"))).drop(
        *history.AUDIT_COLUMNS
    )
