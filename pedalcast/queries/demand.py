"""Queries on how weather affects ride demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.plans import demand
from pedalcast.queries.inputs import DataFolder
from pedalcast.schemas import MEASURES


def rides_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to the hourly weather and comfort index at its start time."""
    data = DataFolder(spark, data_dir)
    columns = [
        "ride_id",
        "place_id",
        "started_at",
        "rideable_type",
        "member_casual",
        "duration",
    ]
    rides = demand.with_weather(data.rides(), data.hours(), data.table("places"))
    return rides.select(
        *columns, "started_utc", "weather_hour", *MEASURES, "comfort_index"
    )


def rides_with_latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to the latest live observation in the hour before it started, dropping unmatched rides."""
    data = DataFolder(spark, data_dir)
    rides = demand.with_latest_observation(data.rides(), data.observations())
    return rides.select(
        "ride_id",
        "place_id",
        "started_at",
        "poll_seq",
        "observed_at",
        *MEASURES,
        "comfort_index",
    )


def hourly_demand_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ride counts with the weather, including hours with no rides."""
    return DataFolder(spark, data_dir).hourly_demand()


def daily_ridership_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ride counts with the weather and a seven-day trend."""
    return demand.daily_demand(DataFolder(spark, data_dir).hourly_demand())


def ridership_by_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rides per hour at each comfort level, by place and month."""
    return demand.aggregate_by_comfort(DataFolder(spark, data_dir).hourly_demand())


def ridership_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand, casual share and electric share by temperature and rain band."""
    return demand.aggregate_by_weather_band(DataFolder(spark, data_dir).hourly_demand())


def ridership_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each place's daily rides with temperature, humidity and rain."""
    return demand.weather_correlation(DataFolder(spark, data_dir).hourly_demand())


def rain_spell_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ride counts in each continuous period of rain with the same hours a week earlier."""
    return demand.find_rain_spells(DataFolder(spark, data_dir).hourly_demand())
