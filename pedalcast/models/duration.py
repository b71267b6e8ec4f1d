"""Predict ride durations and flag anomalously long or short rides.

Log duration is modelled as a linear function of the trip features plus a per-route offset. The offset captures
detours, bridges and hills that straight-line distance misses.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
)

from pedalcast.functions.aggregates import deterministic_sum
from pedalcast.functions.labels import first_matching_label
from pedalcast.functions.numbers import clamp
from pedalcast.models import features, holdout, linear
from pedalcast.operators.joins import skew_safe_join
from pedalcast.operators.ordered import lower_median
from pedalcast.plans.rides import (
    MAX_DURATION_MINUTES,
    filter_plausible_durations,
    drop_duration_outliers,
)
from pedalcast.plans.stations import ROUTE_KEY
from pedalcast.workspace import materialize

# Smoothing prior: shrink each route's offset towards 0 as if it had this many extra rides with zero residual.
_PRIOR_RIDES = 20
_MIN_DURATION_MINUTES = 0.01

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
_MIN_SIGMA = 0.05

_RIDE_COLUMNS = [
    "ride_id",
    *ROUTE_KEY,
    "rideable_type",
    "member_casual",
    "started_at",
    "duration",
    "is_loop",
    "log_km",
]


@dataclass(frozen=True)
class DurationModel:
    """A regression over named features, plus an `offset` for each route seen in training."""

    inputs: Mapping[str, Column]
    regression: linear.LinearModel
    offsets: DataFrame

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `predicted_duration`, in minutes, to the output of `with_trip_geometry`."""
        log_duration = self.regression.predictor(self.inputs) + coalesce(
            "offset", lit(0.0)
        )
        minutes = exp(
            clamp(
                col("predicted_duration"),
                math.log(_MIN_DURATION_MINUTES),
                math.log(MAX_DURATION_MINUTES),
            )
        )
        predictions_df = skew_safe_join(rides, self.offsets, ROUTE_KEY).withColumn(
            "predicted_duration", log_duration
        )
        return predictions_df.withColumn("predicted_duration", minutes).drop("offset")


def train(rides: DataFrame, use_weather: bool = False) -> DurationModel:
    """Train the model on the output of `with_trip_geometry`, already filtered to plausible durations."""
    is_casual = col("member_casual") == "casual"
    feature_columns = (
        features.trip_features()
        | features.start_time_features()
        | {"casual": is_casual}
        | (features.weather() if use_weather else {})
    )
    regression = linear.fit(rides, feature_columns, log("duration"))
    # Clip residuals so that one outlier, such as an unreturned bike, cannot bias the whole route's offset.
    clipped_residual = clamp(col("residual"), -1, 1)
    offsets_df = (
        rides.withColumn(
            "residual", log("duration") - regression.predictor(feature_columns)
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            (deterministic_sum(clipped_residual) / (count("*") + _PRIOR_RIDES)).alias(
                "offset"
            )
        )
    )
    return DurationModel(feature_columns, regression, materialize(offsets_df))


def backtest(rides_with_weather: DataFrame, cutoff: datetime) -> holdout.Evaluation:
    """Train on rides before `cutoff` and evaluate on the rest. The baseline predicts the training median."""
    rides = features.with_trip_geometry(
        filter_plausible_durations(rides_with_weather)
    ).select(*_RIDE_COLUMNS, "temp", "rain")
    train_df, test_df = holdout.split(materialize(rides), "started_at", cutoff)
    median_duration = train_df.agg(percentile_approx("duration", 0.5)).first()[0]
    columns = ["ride_id", "duration", "predicted_duration"]
    return holdout.evaluate(
        "ride duration",
        train(train_df, use_weather=True).predict(test_df).select(*columns),
        columns,
        log_error=avg(F.abs(log(col("predicted_duration") / col("duration")))),
        baseline_log_error=avg(F.abs(log(lit(median_duration) / col("duration")))),
    )


def score_anomalies(rides: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each ride within the duration limit by its deviation from the expected duration for its route, bike and hour.

    `anomaly_score` is a robust z-score of log duration, negative for rides shorter than expected. Round trips vary far
    more than one-way trips, so the deviation is estimated separately for each trip type in each place. `suspicion` is
    null unless the absolute score exceeds `threshold` or the duration is not positive.
    """
    features_df = materialize(
        features.with_trip_geometry(drop_duration_outliers(rides)).select(
            *_RIDE_COLUMNS
        )
    )
    residual = log(
        greatest("duration", lit(_MIN_DURATION_MINUTES)) / col("predicted_duration")
    )
    residuals_df = (
        train(filter_plausible_durations(features_df))
        .predict(features_df)
        .withColumn("residual", residual)
    )

    group_keys = ["place_id", "is_loop"]
    histogram_df = materialize(
        residuals_df.groupBy(
            *group_keys, F.round(F.abs("residual"), 2).alias("deviation")
        ).count()
    )
    mad_df = materialize(
        lower_median(histogram_df, group_keys, "deviation", "count", width=1)
    )
    score = col("residual") / greatest(
        col("deviation") * _MAD_TO_SIGMA, lit(_MIN_SIGMA)
    )
    anomaly_rules = {
        "not_positive": col("duration") <= 0,
        "too_slow": score > threshold,
        "too_quick": score < -threshold,
    }
    return skew_safe_join(residuals_df, mad_df, group_keys).select(
        "ride_id",
        "place_id",
        "started_at",
        "duration",
        col("predicted_duration").alias("usual_duration"),
        score.alias("anomaly_score"),
        first_matching_label(anomaly_rules).alias("suspicion"),
    )
