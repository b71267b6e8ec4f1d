"""Models trained on ride data. Predictive models are evaluated on rows from `cutoff` onward and log their error."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pedalcast.models import (
    demand_forecast,
    destination,
    duration,
    outlook,
    rider_type,
    sensitivity,
    station_clusters,
)
from pedalcast.plans import demand
from pedalcast.queries.inputs import DataFolder

DEFAULT_CUTOFF = datetime(2024, 9, 1)


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the ride count of each held-out hour from calendar and weather features."""
    data = DataFolder(spark, data_dir)
    return demand_forecast.backtest(
        data.hourly_demand(), data.table("places"), cutoff
    ).predictions


def ride_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the duration of each held-out ride from its route, bike type, rider type, start time and weather."""
    data = DataFolder(spark, data_dir)
    return duration.backtest(
        demand.with_weather(data.rides(), data.hours(), data.table("places")), cutoff
    ).predictions


def rider_type_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each held-out or unlabelled ride was taken by a casual rider."""
    return rider_type.backtest(DataFolder(spark, data_dir).rides(), cutoff).predictions


def ride_destination_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the three most likely end stations of each held-out ride."""
    return destination.backtest(DataFolder(spark, data_dir).rides(), cutoff).predictions


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in each place's daily rides per degree, per millimetre of rain and on weekends."""
    return sensitivity.weather_sensitivity(
        demand.filter_full_days(DataFolder(spark, data_dir).hourly_demand())
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by their ride start times."""
    return station_clusters.cluster_stations_by_usage(
        DataFolder(spark, data_dir).rides()
    )


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each ride's duration is, to detect outliers that the fixed duration limit misses."""
    return duration.score_anomalies(DataFolder(spark, data_dir).rides())


def ridership_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each place's rides for the next twelve months, with an 80% prediction interval."""
    data = DataFolder(spark, data_dir)
    return outlook.ridership_outlook(data.rides(), data.hours())
