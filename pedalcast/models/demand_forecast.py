"""Forecast hourly ride demand from calendar and weather features.

Demand is the product of three factors. An hour-of-day curve and a Poisson regression on weather are shared by all
places. The third is a scale for each place and hour of day, weighted towards recent months.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    datediff,
    exp,
    explode,
    hour,
    lit,
    map_from_entries,
    rint,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from pedalcast.functions.aggregates import deterministic_sum
from pedalcast.functions.numbers import clamp
from pedalcast.functions.times import is_weekend, utc_to_local
from pedalcast.models import features, holdout, linear
from pedalcast.operators.joins import skew_safe_join
from pedalcast.plans.places import with_time_zone
from pedalcast.workspace import materialize

HALF_LIFE_DAYS = 60

# Smoothing prior: a place's slot deviates from the shared daily curve only once it has well over this many rides.
_PRIOR_RIDES = 200
_N_SLOTS = 48


@dataclass(frozen=True)
class DemandResponse:
    """Hourly demand relative to the place's mean, modelled as a slot factor times a weather factor."""

    curve: Sequence[float]
    weather: linear.LinearModel = linear.ZERO_MODEL

    def factor(self) -> Column:
        """Return the demand multiplier for rows produced by `with_slot`."""
        return lit(list(self.curve))[col("slot")] * exp(
            self.weather.predictor(features.weather())
        )


@dataclass(frozen=True)
class DemandModel:
    """A fitted demand model: the shared response, plus the `scale` and `place_mean` for each place and slot."""

    response: DemandResponse
    scales: DataFrame

    def predict(self, hourly_df: DataFrame) -> DataFrame:
        """Add `predicted_rides` to the output of `with_slot`. Rows for places not seen in training are dropped."""
        prediction = F.round(col("scale") * self.response.factor(), 6)
        return skew_safe_join(
            hourly_df, self.scales, ["place_id", "slot"], "inner"
        ).withColumn("predicted_rides", prediction)


def with_slot(hourly_df: DataFrame, places: DataFrame) -> DataFrame:
    """Add the local hour of day as `slot`: 0-23 on weekdays, 24-47 at weekends. Uses UTC if the time zone is missing."""
    local_time = coalesce(utc_to_local(col("date"), col("zone")), col("date"))
    return (
        with_time_zone(hourly_df, places)
        .withColumn("slot", hour(local_time) + is_weekend(local_time).cast("int") * 24)
        .drop("zone")
    )


def train(demand: DataFrame) -> DemandModel:
    """Train the model on hourly demand produced by `with_slot`."""
    place_stats_df = demand.groupBy("place_id").agg(
        avg("total_rides").alias("place_mean"), F.max("date").alias("last_hour")
    )
    demand = skew_safe_join(demand, materialize(place_stats_df), ["place_id"])
    response = _fit_response(demand)
    return DemandModel(response, materialize(_fit_scales(demand, response)))


def _fit_response(demand: DataFrame) -> DemandResponse:
    """Fit the curve, then the weather model given the curve, then refit the curve, as hour and temperature correlate.

    Rows are first aggregated by slot and weather bucket, so the regression's input does not grow with the data.
    """
    temp_bucket = rint(clamp(col("temp"), *features.TEMP_RANGE) / 2) * 2
    rain_bucket = ceil(clamp(col("rain"), *features.RAIN_RANGE) * 2) / 2
    buckets_df = demand.groupBy(
        "slot", temp_bucket.alias("temp"), rain_bucket.alias("rain")
    ).agg(
        F.sum("total_rides").alias("rides"),
        deterministic_sum(col("place_mean")).alias("exposure"),
    )
    buckets_df = materialize(buckets_df.filter(col("exposure") > 0))
    expected_rides = (
        col("exposure")
        * DemandResponse(_fit_slot_factors(buckets_df, linear.ZERO_MODEL)).factor()
    )
    weather_model = linear.fit(
        buckets_df,
        features.weather(),
        col("rides") / expected_rides,
        "poisson",
        weight=expected_rides,
    )
    return DemandResponse(_fit_slot_factors(buckets_df, weather_model), weather_model)


def _fit_slot_factors(
    buckets_df: DataFrame, weather_model: linear.LinearModel
) -> list[float]:
    """Return each slot's ratio of actual rides to those expected from weather alone. Add-one smoothing keeps it above 0."""
    expected_rides = deterministic_sum(
        col("exposure") * exp(weather_model.predictor(features.weather()))
    )
    ratios = dict(
        buckets_df.groupBy("slot")
        .agg((F.sum("rides") + 1) / (expected_rides + 1))
        .collect()
    )
    return [ratios.get(slot, 1.0) for slot in range(_N_SLOTS)]


def _fit_scales(demand: DataFrame, response: DemandResponse) -> DataFrame:
    """Compute the smoothed, recency-weighted ratio of actual rides to the shared response for each place and slot."""
    recency_weight = F.pow(0.5, datediff("last_hour", "date") / HALF_LIFE_DAYS)
    slot_totals_df = demand.groupBy("place_id", "place_mean", "slot").agg(
        deterministic_sum(recency_weight * col("total_rides")).alias("seen"),
        deterministic_sum(recency_weight * response.factor()).alias("expected"),
    )

    place_window = Window.partitionBy("place_id")
    level = coalesce(
        try_divide(
            F.sum("seen").over(place_window), F.sum("expected").over(place_window)
        ),
        lit(0.0),
    )
    correction = (col("seen") + _PRIOR_RIDES) / (
        col("expected") * col("level") + _PRIOR_RIDES
    )
    place_factors_df = (
        slot_totals_df.withColumn("level", F.round(level, 9))
        .groupBy("place_id", "place_mean", "level")
        .agg(
            map_from_entries(collect_list(struct("slot", correction))).alias(
                "corrections"
            )
        )
    )

    all_slots_df = place_factors_df.withColumn(
        "slot", explode(sequence(lit(0), lit(_N_SLOTS - 1)))
    )
    scale = col("level") * coalesce(try_element_at("corrections", "slot"), lit(1.0))
    return all_slots_df.select("place_id", "slot", "place_mean", scale.alias("scale"))


def backtest(
    demand: DataFrame, places: DataFrame, cutoff: datetime
) -> holdout.Evaluation:
    """Train on hours before `cutoff` and evaluate on the rest. The baseline predicts each place's mean."""
    hourly_df = materialize(
        with_slot(
            demand.select("place_id", "date", "temp", "rain", "total_rides"), places
        )
    )
    train_df, test_df = holdout.split(hourly_df, "date", cutoff)
    columns = ["place_id", "date", "total_rides", "predicted_rides"]
    return holdout.evaluate(
        "hourly demand", train(train_df).predict(test_df), columns, **squared_errors()
    )


def squared_errors() -> dict[str, Column]:
    """Return aggregate expressions for the sum of squared errors of the model and of the place-mean baseline."""
    prediction_columns = {
        "squared_error": "predicted_rides",
        "baseline_squared_error": "place_mean",
    }
    return {
        name: F.sum((col("total_rides") - col(column)) ** 2)
        for name, column in prediction_columns.items()
    }
