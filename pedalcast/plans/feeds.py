"""Combine and compare the two weather feeds. The archive is in UTC and the live feed is in local time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from pedalcast.functions.comfort import comfort_index
from pedalcast.functions.times import floor_to_hour
from pedalcast.operators.cleaning import drop_incomplete_rows, keep_latest
from pedalcast.operators.columns import alias_columns
from pedalcast.operators.joins import skew_safe_join
from pedalcast.plans import polls
from pedalcast.plans.places import with_utc
from pedalcast.schemas import MEASURES
from pedalcast.workspace import materialize

_COMPARED_MEASURES = ("temp", "humidity", "rain")


def build_weather_timeline(
    hours: DataFrame, observations: DataFrame, places: DataFrame
) -> DataFrame:
    """Union each place's archived hours with the live observations after its last archived hour. Gaps are not filled."""
    hours = materialize(hours.select("place_id", "date", *MEASURES))
    archive = hours.select(
        "place_id",
        col("date").alias("date_utc"),
        lit("archive").alias("source"),
        *MEASURES,
    )
    last_archived_hours = materialize(
        hours.groupBy("place_id").agg(F.max("date").alias("last_hour"))
    )
    observations_utc = with_utc(observations, places, "date", "date_utc").filter(
        isnotnull("date_utc")
    )
    new_observations = skew_safe_join(
        observations_utc, last_archived_hours, ["place_id"]
    ).filter(isnull("last_hour") | (col("date_utc") > col("last_hour")))
    live = keep_latest(
        new_observations, ["place_id", "date_utc"], "poll_seq"
    ).withColumn("source", lit("live"))
    return polls.with_comfort(archive.unionByName(live.select(*archive.columns)))


def compare_live_to_archive(
    hours: DataFrame, observations: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute per-place error metrics for live observations against the archived weather for the same hour."""
    live = with_utc(
        drop_incomplete_rows(
            polls.get_latest_per_place_and_date(observations), _COMPARED_MEASURES
        ),
        places,
        "date",
        "date_utc",
    )
    archived = hours.select(
        "place_id", "date", struct(*_COMPARED_MEASURES).alias("archived")
    )
    pairs = live.withColumn("date", floor_to_hour(col("date_utc"))).join(
        archived.hint("merge"), ["place_id", "date"]
    )
    errors = {name: col(name) - col("archived")[name] for name in _COMPARED_MEASURES}
    return pairs.groupBy("place_id").agg(
        count("*").alias("n_pairs"),
        avg(errors["temp"]).alias("temp_bias"),
        *alias_columns(
            {f"{name}_mae": avg(F.abs(error)) for name, error in errors.items()}
        ),
        count_if(comfort_index() == comfort_index(col("archived"))).alias(
            "comfort_matches"
        ),
    )
