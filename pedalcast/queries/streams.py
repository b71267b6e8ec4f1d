"""Queries that replay a full feed through a streaming job and return the resulting sink table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pedalcast import schemas
from pedalcast.functions.times import to_epoch
from pedalcast.jobs import nowcast
from pedalcast.operators.history import AUDIT_COLUMNS
from pedalcast.queries.inputs import (
    DataFolder,
    create_temp_landing,
    create_temp_table,
    create_temp_warehouse,
)
from pedalcast.sources.formats import JSON_LINES, PARQUET
from pedalcast.sources.tables import Table
from pedalcast.sources.warehouse import Warehouse
from pedalcast.streaming import rides, weather
from pedalcast.streaming.replay import replay_feed
from pedalcast.workspace import materialize, new_scratch_path

NOWCAST_CUTOFF = datetime(2024, 10, 28)

# Maps each feed to its landing file format and a factory for the numeric column that defines its arrival order.
_FEEDS = {
    "weather_polls": (JSON_LINES, lambda: col("poll_seq")),
    "hourly_payloads": (JSON_LINES, lambda: col("payload_id")),
    "rides_raw": (PARQUET, lambda: col("file_month")),
    "ride_archives": (PARQUET, lambda: to_epoch(col("landed_at"))),
}


def stream_current_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each place's latest valid poll as its current weather."""
    target = create_temp_table(spark, "weather_current")
    _replay_feed(
        DataFolder(spark, data_dir),
        "weather_polls",
        weather.keep_current_weather,
        target,
    )
    return target.read(or_empty=schemas.OBSERVATIONS)


def stream_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming observations by place and date."""
    target = create_temp_table(spark, "observations")
    _replay_feed(
        DataFolder(spark, data_dir), "weather_polls", weather.keep_observations, target
    )
    return target.read(or_empty=schemas.OBSERVATIONS)


def stream_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full live pipeline (current weather, comfort index, checks and versioning) and return the history."""
    warehouse = create_temp_warehouse(spark)
    _replay_feed(
        DataFolder(spark, data_dir),
        "weather_polls",
        weather.keep_current_weather_history,
        warehouse,
    )
    history_table = warehouse.table("snapshots", "weather_polls_history")
    return history_table.read(or_empty=schemas.OBSERVATION_VERSIONS).drop(
        *AUDIT_COLUMNS
    )


def stream_observation_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live observations and aggregate them by hour."""
    target = create_temp_table(spark, "observation_rollup")
    _replay_feed(
        DataFolder(spark, data_dir), "weather_polls", weather.keep_hourly_rollup, target
    )
    return target.read(or_empty=schemas.OBSERVATION_ROLLUP)


def stream_comfort_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for every change in a place's comfort index."""
    target = create_temp_table(spark, "comfort_changes")
    _replay_feed(
        DataFolder(spark, data_dir),
        "weather_polls",
        weather.append_comfort_changes,
        target,
    )
    return target.read(or_empty=schemas.COMFORT_CHANGES)


def stream_poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: intervals in which a place's feed delivered no valid document."""
    target = create_temp_table(spark, "poll_outages")
    _replay_feed(
        DataFolder(spark, data_dir),
        "weather_polls",
        weather.append_poll_outages,
        target,
    )
    return target.read(or_empty=schemas.POLL_OUTAGES)


def stream_hourly_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and revised hours from weather archive payloads into the hourly table."""
    target = create_temp_table(spark, "weather_hourly")
    _replay_feed(
        DataFolder(spark, data_dir),
        "hourly_payloads",
        weather.keep_hourly_weather,
        target,
    )
    return target.read(or_empty=schemas.MERGED_HOURLY_WEATHER)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as they land, keeping the ride table equivalent to a full refresh."""
    data = DataFolder(spark, data_dir)
    target = create_temp_table(spark, "rides")
    _replay_feed(
        data, "ride_archives", partial(rides.keep_rides, data.table("places")), target
    )
    return target.read(or_empty=schemas.RIDES)


def stream_ride_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each place's monthly summary, accounting for late-arriving and retracted rides."""
    target = create_temp_table(spark, "place_monthly_summary")
    _replay_feed(
        DataFolder(spark, data_dir), "rides_raw", rides.keep_monthly_summary, target
    )
    return target.read(or_empty=schemas.PLACE_MONTHLY_SUMMARY)


def stream_ridership_by_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each place's daily ride counts by comfort index as rides arrive."""
    data = DataFolder(spark, data_dir)
    target = create_temp_table(spark, "daily_rides_by_comfort")
    start_stream = partial(
        rides.keep_rides_by_comfort,
        rides.materialize_hourly_comfort(data.hours()),
        data.table("places"),
    )
    _replay_feed(data, "rides_raw", start_stream, target)
    return target.read(or_empty=schemas.DAILY_RIDES_BY_COMFORT)


def stream_demand_nowcast(
    spark: SparkSession, data_dir: str, cutoff: datetime = NOWCAST_CUTOFF
) -> DataFrame:
    """Predict the ride count for the hour of each live observation, using a model trained on hours before `cutoff`."""
    data = DataFolder(spark, data_dir)
    model_table = create_temp_table(spark, "model")
    target = create_temp_table(spark, "nowcasts")
    demand_df = materialize(data.hourly_demand())
    places_df = data.table("places")
    nowcast.train_model(demand_df, places_df, cutoff, model_table)
    _replay_feed(
        data,
        "weather_polls",
        partial(weather.append_nowcasts, model_table, places_df),
        target,
    )
    return nowcast.evaluate_predictions(
        target.read(or_empty=schemas.NOWCASTS), demand_df, model_table
    ).predictions


def _replay_feed(
    data: DataFolder,
    feed: str,
    start_stream: Callable[..., StreamingQuery],
    target: Table | Warehouse,
) -> None:
    file_format, get_arrival_order = _FEEDS[feed]
    landing = create_temp_landing(data.spark, file_format)
    checkpoint_path = new_scratch_path(data.spark, "stream")
    replay_feed(
        data.table(feed),
        get_arrival_order(),
        landing,
        lambda: start_stream(landing, target, checkpoint_path, interval=None),
    )
