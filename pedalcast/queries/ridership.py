"""Ridership reports over the cleaned rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.jobs import analytics
from pedalcast.jobs.rides import transform_rides
from pedalcast.plans import estimates, ridership
from pedalcast.queries.inputs import DataFolder, create_temp_warehouse


def ride_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate monthly ride counts by rider and bike type, with average duration, from the raw layer."""
    warehouse = create_temp_warehouse(spark)
    transform_rides(
        DataFolder(spark, data_dir).table("rides_raw"),
        warehouse.table("raw_data", "rides"),
    )
    summary = analytics.build_monthly_summary(warehouse)
    analytics.report_checks(
        analytics.run_not_null_checks({"ride_monthly_summary": summary})
    )
    return ridership.sort_by_period(summary)


def ride_outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excluding rides over the duration limit changes each place's monthly average duration."""
    return ridership.outlier_impact(DataFolder(spark, data_dir).rides())


def ridership_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's month-over-month and year-over-year ride growth."""
    return ridership.monthly_growth(DataFolder(spark, data_dir).rides())


def ridership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride counts and average duration by place, year, rider type and bike type, with all subtotals."""
    return ridership.cube(DataFolder(spark, data_dir).rides())


def weekly_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize member and casual rides by weekday and local hour."""
    return ridership.weekly_profile(DataFolder(spark, data_dir).rides())


def ride_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize straight-line distance and speed by place and bike type."""
    return ridership.distance_and_speed(DataFolder(spark, data_dir).rides())


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides per place and day."""
    return ridership.peak_concurrency(DataFolder(spark, data_dir).rides())


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of ride duration per month and rider type."""
    return estimates.estimate_duration_percentiles(DataFolder(spark, data_dir).rides())


def approx_active_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active stations and routes per month, per year and overall."""
    return estimates.estimate_active_routes(DataFolder(spark, data_dir).rides())


def approx_busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent start stations (heavy hitters) in the raw extract."""
    return estimates.find_busiest_stations(
        DataFolder(spark, data_dir).table("rides_raw")
    )
