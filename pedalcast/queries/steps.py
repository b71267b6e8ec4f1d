"""Individual job steps, each run in isolation over a full table, for inspecting intermediate results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, when

from pedalcast import schemas
from pedalcast.functions import aggregates, numbers, times
from pedalcast.operators import cleaning, history, merge, quality
from pedalcast.operators.columns import union_by_name
from pedalcast.plans import histories, hourly, polls, ridership, rides
from pedalcast.queries.inputs import DataFolder
from pedalcast.sources.archives import DEFAULT_PUBLISHER

_SOURCE_COLUMNS = schemas.RIDE_SOURCE.names


def delivering_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source archive name for each monthly file in the raw extract."""
    data = DataFolder(spark, data_dir)
    files_df = data.table("rides_raw").select("place_id", "file_month").distinct()
    archive_name = DEFAULT_PUBLISHER.archive_name(
        col("archive_prefix"), col("file_month")
    )
    places_with_feed_df = data.table("places").filter(isnotnull("archive_prefix"))
    return files_df.join(places_with_feed_df, "place_id").select(
        "place_id", "file_month", archive_name.alias("archive_name")
    )


def stacked_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw extract and the daily extracts by column name, filling missing columns with null."""
    data = DataFolder(spark, data_dir)
    return union_by_name(data.table("rides_raw"), data.table("ride_reloads"))


def padded_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamp strings, padded so that all include fractional seconds."""
    padded_cols = (
        times.pad_fraction(col(name)).alias(name) for name in ("started_at", "ended_at")
    )
    return (
        DataFolder(spark, data_dir).table("rides_raw").select("ride_id", *padded_cols)
    )


def parsed_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw timestamps, returning null for missing or malformed values."""
    parsed_cols = (
        times.parse_ride_time(col(name)).alias(name)
        for name in ("started_at", "ended_at")
    )
    return (
        DataFolder(spark, data_dir).table("rides_raw").select("ride_id", *parsed_cols)
    )


def complete_raw_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with no missing values in any source column."""
    return cleaning.drop_incomplete_rows(
        DataFolder(spark, data_dir).table("rides_raw"), _SOURCE_COLUMNS
    )


def copies_per_ride_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per ride ID in `complete_raw_rides`."""
    return cleaning.count_by_key(complete_raw_rides(spark, data_dir), ["ride_id"])


def single_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride IDs that occur exactly once in `complete_raw_rides`."""
    return cleaning.find_singleton_keys(
        complete_raw_rides(spark, data_dir), ["ride_id"]
    )


def unrepeated_raw_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `complete_raw_rides`, dropping every row whose ride ID is duplicated."""
    return cleaning.drop_duplicated_keys(
        complete_raw_rides(spark, data_dir), ["ride_id"]
    )


def raw_rows_of_single_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows whose ID is in `single_ride_ids`, including incomplete duplicates."""
    raw_df = DataFolder(spark, data_dir).table("rides_raw")
    return cleaning.filter_by_keys(raw_df, single_ride_ids(spark, data_dir))


def ride_start_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, day and hour from each ride's start time."""
    start_times_df = DataFolder(spark, data_dir).rides().select("ride_id", "started_at")
    return start_times_df.withColumns(
        times.calendar_parts(col("started_at"), prefix="start_")
    )


def ride_start_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ride's start time as a string with second precision."""
    formatted_start = times.format_to_second(col("started_at"))
    return (
        DataFolder(spark, data_dir)
        .rides()
        .select("ride_id", formatted_start.alias("started"))
    )


def unrounded_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's signed duration in wall-clock minutes, before rounding."""
    minutes = times.minutes_between(col("started_at"), col("ended_at"))
    return (
        DataFolder(spark, data_dir).rides().select("ride_id", minutes.alias("minutes"))
    )


def rounded_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `unrounded_durations` with a `duration` column rounded to two decimal places."""
    return unrounded_durations(spark, data_dir).withColumn(
        "duration", numbers.round_to_hundredths(col("minutes"))
    )


def ride_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ride's route columns. Unselected columns are pruned before the shuffle."""
    return (
        DataFolder(spark, data_dir)
        .rides()
        .select("ride_id", "place_id", "start_station_id", "end_station_id")
    )


def cleaned_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rides without materializing them."""
    return DataFolder(spark, data_dir).rides()


def monthly_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per month."""
    return _select_monthly_measures(spark, data_dir, "total_rides")


def monthly_rider_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member and casual rides per month."""
    return _select_monthly_measures(
        spark,
        data_dir,
        *(f"{rider_type}_rides" for rider_type in ridership.RIDER_TYPES),
    )


def monthly_bike_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per month for each bike type."""
    return _select_monthly_measures(
        spark, data_dir, *(f"{bike_type}_rides" for bike_type in ridership.BIKE_TYPES)
    )


def monthly_average_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average duration per month."""
    return _select_monthly_measures(spark, data_dir, "average_duration")


def months_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full monthly summary sorted by year and month, without materializing it."""
    return ridership.sort_by_period(
        ridership.monthly_summary(cleaned_rides(spark, data_dir))
    )


def station_average_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average duration per start station, where small groups often produce rounding ties."""
    rides_by_station = cleaned_rides(spark, data_dir).groupBy(
        "place_id", "start_station_id"
    )
    return rides_by_station.agg(
        aggregates.exact_mean(col("duration")).alias("average_duration")
    )


def net_ride_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ride's net change between the first and last daily extracts."""
    extracts_df = DataFolder(spark, data_dir).table("ride_reloads")
    run_bounds = extracts_df.agg(F.min("run_at"), F.max("run_at")).first()
    first_df, last_df = (
        rides.clean(history.get_run_extract(extracts_df, run_at or datetime.min))
        for run_at in run_bounds
    )
    return history.classify_changes(
        first_df, last_df, histories.RIDES_SCD_CONFIG
    ).select("ride_id", "change")


def payload_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC start and end timestamps of each payload's time grid."""
    bound_cols = (
        times.from_epoch(col(name)).alias(name) for name in ("time_start", "time_end")
    )
    return (
        DataFolder(spark, data_dir)
        .table("hourly_payloads")
        .select("payload_id", *bound_cols)
    )


def payload_time_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid payload's time grid into one row per UTC timestamp."""
    grid = times.time_grid(col("time_start"), col("time_end"), col("interval_seconds"))
    valid_df = (
        DataFolder(spark, data_dir)
        .payloads()
        .filter(hourly.payload_status() == "valid")
    )
    return valid_df.select("payload_id", explode(grid).alias("date"))


def payload_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid payload's parallel arrays into rows, keeping missing values as null."""
    exploded_df = hourly.explode_payloads(DataFolder(spark, data_dir).payloads())
    return cleaning.nullify_missing(exploded_df, schemas.MEASURES)


def weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC date of each hourly weather record."""
    return (
        DataFolder(spark, data_dir)
        .hours()
        .selectExpr("place_id", "date", "CAST(date AS DATE) AS weather_day")
    )


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly weather table without materializing it."""
    return hourly.hourly_weather(DataFolder(spark, data_dir).payloads())


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly temperature with that day's maximum and minimum."""
    return hourly_weather(spark, data_dir).select(
        "place_id", "date", "temp", "day_temp_max", "day_temp_min"
    )


def hourly_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the comfort index for each hour of archived weather."""
    hourly_df = DataFolder(spark, data_dir).hours()
    return polls.with_comfort(
        hourly_df.select("place_id", "date", "temp", "humidity", "rain")
    )


def parsed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every poll with its five parsed JSON fields, or with its rejection reason."""
    parsed_df = polls.parse(DataFolder(spark, data_dir).polls())
    field_cols = (
        when(isnull("reason"), col(name)).alias(field)
        for field, (_, name) in polls.JSON_FIELDS.items()
    )
    return parsed_df.select("poll_seq", *field_cols, "reason")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-weather rows of all usable polls as a plan, without storing them."""
    return DataFolder(spark, data_dir).observations()


def observation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local observation time of each valid poll, at minute precision."""
    return observations(spark, data_dir).select("poll_seq", "date")


def stored_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize previously loaded rows to the weather table's column names, order and types."""
    return polls.normalize_stored_weather(
        DataFolder(spark, data_dir).table("weather_stored")
    )


def stored_weather_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a not-null check on the date and each measure of `stored_weather`."""
    return quality.not_null_report(
        stored_weather(spark, data_dir), ["date", *schemas.MEASURES]
    )


def stored_weather_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and incomplete keys in `stored_weather`."""
    return quality.find_key_violations(
        stored_weather(spark, data_dir), ["place_id", "date"]
    )


def merged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all observations into `stored_weather` without publishing the result."""
    stored_df = stored_weather(spark, data_dir)
    observations_df = observations(spark, data_dir)
    return merge.upsert(stored_df, observations_df, ["place_id", "date"], "poll_seq")


def _select_monthly_measures(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    return ridership.monthly_summary(cleaned_rides(spark, data_dir)).select(
        "year", "month", *measures
    )
