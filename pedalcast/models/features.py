"""Feature definitions shared across models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, isnull, log, log1p, when

from pedalcast.functions.numbers import clamp
from pedalcast.functions.times import is_weekend
from pedalcast.plans.ridership import straight_line_km

# Weekday commute hours, as inclusive ranges.
MORNING_HOURS = (6, 9)
EVENING_HOURS = (16, 19)

# Weather values are clamped to these ranges, as more extreme values have no further effect on demand.
TEMP_RANGE = (0, 110)
RAIN_RANGE = (0, 30)

# Longer distances are implausible on a shared bike and indicate invalid coordinates.
_MAX_DISTANCE_KM = 100

# Time overhead of undocking and docking a bike, expressed as an approximate equivalent riding distance.
_DOCKING_KM = 0.1


def is_in_workday_hours(local_time: Column, hour_range: tuple[int, int]) -> Column:
    """Check whether a local time falls on a weekday within the inclusive `hour_range`."""
    return ~is_weekend(local_time) & hour(local_time).between(*hour_range)


def with_trip_geometry(rides: DataFrame) -> DataFrame:
    """Add `is_loop` (same start and end station) and `log_km` (null for loops and missing or implausible coordinates)."""
    km = col("km")
    is_loop = col("start_station_id") == col("end_station_id")
    log_km = when(~is_loop & (km <= _MAX_DISTANCE_KM), log(km + _DOCKING_KM))
    return (
        rides.withColumn("km", straight_line_km())
        .withColumns({"is_loop": is_loop, "log_km": log_km})
        .drop("km")
    )


def trip_features() -> dict[str, Column]:
    """Return distance and bike type features. Requires the columns added by `with_trip_geometry`."""
    is_electric = col("rideable_type") == "electric_bike"
    return {
        "log_km": col("log_km"),
        "log_km_squared": col("log_km") ** 2,
        "loop": col("is_loop"),
        "no_distance": isnull("log_km") & ~col("is_loop"),
        "electric": is_electric,
        "electric_log_km": when(is_electric, col("log_km")),
        "electric_loop": is_electric & col("is_loop"),
        "docked": col("rideable_type") == "docked_bike",
    }


def start_time_features() -> dict[str, Column]:
    """Return weekend and time-of-day indicators for a ride's start time."""
    started_at = col("started_at")
    return {
        "weekend": is_weekend(started_at),
        "morning": is_in_workday_hours(started_at, MORNING_HOURS),
        "evening": is_in_workday_hours(started_at, EVENING_HOURS),
        "night": hour(started_at) < 5,
    }


def weather() -> dict[str, Column]:
    """Return temperature and rain features. All are 0 for a dry hour at 60 degrees."""
    scaled_temp = (clamp(col("temp"), *TEMP_RANGE) - 60) / 20
    return {
        "warmth": scaled_temp,
        "warmth_squared": scaled_temp**2,
        "wet": col("rain") > 0,
        "log_rain": log1p(clamp(col("rain"), *RAIN_RANGE)),
    }
