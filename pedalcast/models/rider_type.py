"""Classify rides as casual or member with a logistic regression on time, pace and target-encoded stations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    when,
)

from pedalcast.functions.numbers import clamp
from pedalcast.functions.times import time_literal
from pedalcast.models import features, holdout, linear
from pedalcast.operators.joins import skew_safe_join
from pedalcast.plans.ridership import RIDER_TYPES
from pedalcast.plans.stations import ROUTE_KEY
from pedalcast.workspace import materialize, materialize_with_metric

# Pseudo-count of rides used to smooth each station's casual share towards the overall share.
_PRIOR_RIDES = 20
_DECIMALS = 5
_ENDPOINTS = ("start", "end")
_VISITS_STRUCT = "struct(visits, casual_visits)"


@dataclass(frozen=True)
class RiderTypeModel:
    """A fitted regression with per-station `visits` and `casual_visits` counts and the overall casual share."""

    regression: linear.LinearModel
    stations: DataFrame
    casual_share: float

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `casual_probability` to rides prepared by `with_trip_geometry`. The rider type label is not used."""
        log_odds = self.regression.predictor(
            _build_features(self.casual_share, in_training=False)
        )
        probability = F.round(1 / (1 + exp(-log_odds)), _DECIMALS)
        return _with_station_visits(rides, self.stations).select(
            *rides.columns, probability.alias("casual_probability")
        )


def train(labelled_rides: DataFrame) -> RiderTypeModel:
    """Fit the model on rides prepared by `with_trip_geometry`. Every ride must be labelled member or casual."""
    station_id = explode(array_distinct(array("start_station_id", "end_station_id")))
    stations, casual_share = materialize_with_metric(
        labelled_rides.withColumn("station_id", station_id)
        .groupBy("place_id", "station_id")
        .agg(count("*").alias("visits"), count_if(_is_casual()).alias("casual_visits")),
        coalesce((F.sum("casual_visits") + 1) / (F.sum("visits") + 2), lit(0.5)),
    )
    feature_cols = _build_features(casual_share, in_training=True)
    regression = linear.fit(
        _with_station_visits(labelled_rides, stations),
        feature_cols,
        _is_casual(),
        "binomial",
    )
    return RiderTypeModel(regression, stations, casual_share)


def backtest(rides: DataFrame, cutoff: datetime) -> holdout.Evaluation:
    """Train on labelled rides before `cutoff`, then score the later rides and unlabelled rides of any date."""
    columns = [
        "ride_id",
        *ROUTE_KEY,
        "rideable_type",
        "member_casual",
        "started_at",
        "duration",
        "is_loop",
        "log_km",
    ]
    prepared = materialize(features.with_trip_geometry(rides).select(*columns))
    is_labelled = col("member_casual").isin(*RIDER_TYPES)
    is_train = is_labelled & (col("started_at") < time_literal(cutoff))
    scored = train(prepared.filter(is_train)).predict(prepared.filter(~is_train))
    scored = materialize(
        scored.select("ride_id", "member_casual", "casual_probability")
    )
    return holdout.log_evaluation(
        "rider type",
        scored,
        {"area_under_roc": area_under_roc(scored.filter(is_labelled))},
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC with casual as the positive class and ties counting half, or None if a class is absent."""
    if scored.select("member_casual").distinct().count() < len(RIDER_TYPES):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="casual_probability", numBins=0
    )
    return evaluator.evaluate(scored.withColumn("label", _is_casual().cast("double")))


def _is_casual() -> Column:
    return col("member_casual") == "casual"


def _with_station_visits(rides: DataFrame, stations: DataFrame) -> DataFrame:
    for endpoint in _ENDPOINTS:
        counts = stations.selectExpr(
            "place_id",
            f"station_id AS {endpoint}_station_id",
            f"{_VISITS_STRUCT} AS {endpoint}",
        )
        rides = skew_safe_join(rides, counts, ["place_id", f"{endpoint}_station_id"])
    return rides


def _build_features(casual_share: float, in_training: bool) -> dict[str, Column]:
    def station_log_odds(endpoint: str) -> Column:
        visits, casual_visits = (
            coalesce(col(endpoint)[field], lit(0))
            for field in ("visits", "casual_visits")
        )
        if in_training:
            # Leave-one-out encoding: exclude the ride from its own stations' counts to prevent target leakage.
            visits = visits - 1
            casual_visits = casual_visits - _is_casual().cast("int")
        smoothed_share = (casual_visits + _PRIOR_RIDES * casual_share) / (
            visits + _PRIOR_RIDES
        )
        return log(smoothed_share / (1 - smoothed_share))

    log_minutes = log(clamp(col("duration"), 1, 120))
    pace_features = {
        "log_minutes": log_minutes,
        "log_minutes_squared": log_minutes**2,
        "log_minutes_by_log_km": log_minutes * col("log_km"),
        "loop_log_minutes": when(col("is_loop"), log_minutes),
    }
    return (
        features.trip_features()
        | features.start_time_features()
        | pace_features
        | {
            f"{endpoint}_log_odds": station_log_odds(endpoint)
            for endpoint in _ENDPOINTS
        }
    )
