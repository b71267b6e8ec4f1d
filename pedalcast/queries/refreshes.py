"""Scheduled refreshes, with their row counts and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pedalcast import schemas
from pedalcast.functions.times import time_literal
from pedalcast.jobs import analytics
from pedalcast.jobs.catalog import create_catalog_session, describe_tables
from pedalcast.jobs.daily import refresh_raw_layer
from pedalcast.jobs.history import rebuild_current_weather_history, replace_history
from pedalcast.jobs.rides import transform_rides
from pedalcast.jobs.weather import ingest_hourly_weather, ingest_observations
from pedalcast.operators import history
from pedalcast.operators.columns import union_by_name
from pedalcast.operators.history import AUDIT_COLUMNS, get_run_extract, iter_run_times
from pedalcast.plans import hourly, polls, ridership, rides
from pedalcast.queries.inputs import (
    DataFolder,
    create_temp_table,
    create_temp_warehouse,
)
from pedalcast.sources.warehouse import Warehouse
from pedalcast.workspace import materialize, run_concurrently


def daily_historical_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ride table, then the hourly weather table, and return a summary of both."""
    data = DataFolder(spark, data_dir)
    now = datetime.now(UTC).replace(tzinfo=None)
    archives = data.landing("ride_archives")
    payloads = data.landing("hourly_payloads")
    return refresh_raw_layer(
        data.table("places"), archives, payloads, create_temp_warehouse(spark), now
    )


def analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh analytics for each daily run and return the log of tables built, check results and history growth."""
    refresh_log = _refresh_every_run(DataFolder(spark, data_dir)).table(
        "analytics", "refresh_log"
    )
    return refresh_log.read(or_empty=schemas.REFRESH_LOG).orderBy("run_at")


def checked_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history of current weather, which is updated only by refreshes whose checks pass."""
    warehouse = _refresh_every_run(DataFolder(spark, data_dir), ["weather_current"])
    history_table = warehouse.table("snapshots", "weather_current_history")
    return history_table.read(or_empty=schemas.OBSERVATION_VERSIONS).drop(
        *AUDIT_COLUMNS
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three layers, then describe their columns from a new session given only the warehouse path."""
    data = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    raw_table = partial(warehouse.table, "raw_data")
    snapshot_table = partial(warehouse.table, "snapshots")

    def rebuild_history_table(
        name: str, reloads: DataFrame, transform: Callable[..., DataFrame]
    ) -> None:
        scd_config = analytics.HISTORY_CONFIGS[name]
        versions = history.rebuild_history(
            transform(reloads, within=["run_at"]),
            scd_config,
            history.build_run_schedule(reloads),
        )
        replace_history(snapshot_table(f"{name}_history"), versions, scd_config.keys)

    def rebuild_current_weather(parsed_polls: DataFrame) -> None:
        rebuild_current_weather_history(
            data.landing("weather_polls"),
            snapshot_table("weather_current_history"),
            parsed_polls,
        )

    run_concurrently(
        spark,
        partial(transform_rides, data.table("rides_raw"), raw_table("rides")),
        partial(
            ingest_hourly_weather,
            data.landing("hourly_payloads"),
            raw_table("weather_hourly"),
        ),
        partial(
            ingest_observations,
            data.landing("weather_polls"),
            raw_table("weather_current"),
            then=rebuild_current_weather,
        ),
        partial(
            rebuild_history_table, "rides", data.table("ride_reloads"), rides.clean
        ),
        partial(
            rebuild_history_table,
            "weather_hourly",
            data.table("hourly_reloads"),
            hourly.hourly_weather,
        ),
    )
    analytics.build_monthly_summary(warehouse)
    analytics.build_comfort(warehouse)
    return describe_tables(Warehouse(create_catalog_session(spark), warehouse.root))


def ride_summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose published summary was restated by a daily extract."""
    extracts = DataFolder(spark, data_dir).table("ride_reloads")
    summary_table = create_temp_table(spark, "ride_monthly_summary")
    summaries = materialize(
        ridership.monthly_summary(
            rides.clean(extracts, within=["run_at"]), by=["run_at"]
        )
    )
    for run_at in iter_run_times(extracts):
        analytics.restate_summary(
            get_run_extract(summaries, run_at), summary_table, run_at
        )
    return summary_table.companion("restatements").read(or_empty=schemas.RESTATEMENTS)


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four not-null checks on the two analytics tables."""
    data = DataFolder(spark, data_dir)
    summary = ridership.monthly_summary(data.rides())
    comfort = polls.with_comfort(data.observations())
    return analytics.run_not_null_checks(
        {"ride_monthly_summary": summary, "weather_comfort": comfort}
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the ride and hourly weather transforms."""
    data = DataFolder(spark, data_dir)
    counts_by_flow = {
        "rides": rides.aggregate_by_ride_id(data.table("rides_raw")).agg(
            *rides.stage_counts()
        ),
        "weather_hourly": hourly.stage_counts(data.payloads()),
    }
    counts = union_by_name(
        *(df.withColumn("flow", lit(flow)) for flow, df in counts_by_flow.items())
    )
    return counts.unpivot(
        "flow", ["extracted", "complete", "unique"], "stage", "n_rows"
    )


def _refresh_every_run(
    data: DataFolder, history_names: Collection[str] = tuple(analytics.HISTORY_CONFIGS)
) -> Warehouse:
    """Clean all daily runs at once, then replay each: load the raw layer as of that run and refresh the analytics."""
    warehouse = create_temp_warehouse(data.spark)
    extracts = data.table("ride_reloads")
    fetches = data.table("hourly_reloads")
    cleaned_reloads = {"rides": rides.clean(extracts, within=["run_at"])}
    if "weather_hourly" in history_names:
        cleaned_reloads["weather_hourly"] = hourly.hourly_weather(
            fetches, within=["run_at"]
        )
    observations, *stored_reloads = run_concurrently(
        data.spark,
        partial(materialize, polls.accepted(polls.parse(data.polls()))),
        *(partial(history.stored_by_run, df) for df in cleaned_reloads.values()),
    )
    for run_at in iter_run_times(
        extracts.select("run_at").union(fetches.select("run_at"))
    ):
        observations_as_of_run = observations.filter(
            col("polled_at") <= time_literal(run_at)
        ).drop("polled_at")
        raw_layer = {
            name: get_run_extract(df, run_at)
            for name, df in zip(cleaned_reloads, stored_reloads, strict=True)
        }
        raw_layer["weather_current"] = polls.get_latest_per_place(
            observations_as_of_run
        )
        load_tasks = [
            partial(warehouse.table("raw_data", name).replace, df)
            for name, df in raw_layer.items()
        ]
        run_concurrently(data.spark, *load_tasks)
        analytics.refresh_analytics(warehouse, run_at, history_names)
    return warehouse
