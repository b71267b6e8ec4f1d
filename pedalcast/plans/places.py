"""Convert between local time and UTC using each place's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pedalcast.functions.numbers import round_to_hundredths
from pedalcast.functions.times import (
    valid_timezone_or_null,
    local_to_utc,
    minutes_between,
    utc_to_local,
)
from pedalcast.operators.joins import skew_safe_join

_DAY = timedelta(days=1)


def with_time_zone(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add the `zone` of each row's place; null if the place or its zone is unknown."""
    return skew_safe_join(
        df,
        places.select("place_id", valid_timezone_or_null(col("tz_id")).alias("zone")),
        ["place_id"],
    )


def with_utc(
    df: DataFrame, places: DataFrame, local_col: str, utc_col: str
) -> DataFrame:
    """Add `utc_col` by converting `local_col` from the place's time zone to UTC; null if the zone is unknown."""
    return (
        with_time_zone(df, places)
        .withColumn(utc_col, local_to_utc(col(local_col), col("zone")))
        .drop("zone")
    )


def rides_across_clock_changes(rides: DataFrame, places: DataFrame) -> DataFrame:
    """Return rides that span a clock change such as DST, with `elapsed_minutes` alongside the wall-clock `duration`.

    An ambiguous end time resolves to its first occurrence, unless the ride would then end before it started.
    """
    zone = col("zone")
    started_at = col("started_at")
    ended_at = col("ended_at")
    start_utc = local_to_utc(started_at, zone)
    earlier_end_utc = local_to_utc(ended_at, zone)
    later_end_utc = local_to_utc(ended_at + _DAY, zone) - _DAY
    end_utc = when(
        (earlier_end_utc < start_utc) & (utc_to_local(later_end_utc, zone) == ended_at),
        later_end_utc,
    ).otherwise(earlier_end_utc)
    return (
        with_time_zone(rides, places)
        .withColumn("elapsed_minutes", minutes_between(start_utc, end_utc))
        .filter(col("elapsed_minutes") != minutes_between(started_at, ended_at))
        .withColumn("elapsed_minutes", round_to_hundredths(col("elapsed_minutes")))
        .select(
            "ride_id",
            "place_id",
            "started_at",
            "ended_at",
            "duration",
            "elapsed_minutes",
        )
    )
