"""Predict the most likely end stations for a ride that has just started."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    sort_array,
    struct,
    try_divide,
)

from pedalcast.functions.aggregates import sum_columns
from pedalcast.models import holdout
from pedalcast.operators.joins import skew_safe_join
from pedalcast.operators.ordered import top_n_per_key
from pedalcast.plans.stations import ROUTE_KEY
from pedalcast.workspace import materialize

# A ride in the reverse direction is also evidence that two stations are related, but weaker than a forward ride.
_REVERSE_WEIGHT = 0.5

# Smoothing prior: the place's overall destination distribution counts as this many rides from each station.
_PRIOR_RIDES = 10

_START_KEYS = ["place_id", "start_station_id"]


@dataclass(frozen=True)
class DestinationModel:
    """Top end stations per start station (`from_station`), with a per-place fallback (`in_place`) for unseen starts."""

    by_station: DataFrame
    by_place: DataFrame
    n_stations: int

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `predicted_stations`, most likely first. The array is empty for places not seen in training."""
        candidate_arrays = (
            coalesce(name, array()) for name in ("from_station", "in_place")
        )
        prediction = F.slice(
            array_distinct(concat(*candidate_arrays)), 1, self.n_stations
        )
        joined_df = skew_safe_join(
            skew_safe_join(rides, self.by_station, _START_KEYS),
            self.by_place,
            ["place_id"],
        )
        return joined_df.withColumn("predicted_stations", prediction)


def train(rides: DataFrame, n_stations: int = 3) -> DestinationModel:
    """Rank each station's destinations by smoothed ride counts. Only observed station pairs are generated."""
    routes_df = materialize(rides.groupBy(*ROUTE_KEY).agg(count("*").alias("rides")))
    arrivals_df = routes_df.groupBy("place_id", "end_station_id").agg(
        F.sum("rides").alias("arrivals")
    )
    popularity_df = skew_safe_join(
        arrivals_df,
        routes_df.groupBy("place_id").agg(F.sum("rides").alias("place_rides")),
        ["place_id"],
    )
    reversed_routes_df = routes_df.select(
        "place_id", "end_station_id", "start_station_id", col("rides") * _REVERSE_WEIGHT
    )
    weighted_counts_df = (
        routes_df.union(reversed_routes_df)
        .groupBy(*ROUTE_KEY)
        .agg(*sum_columns("rides"))
    )
    candidates_df = weighted_counts_df.join(
        popularity_df, ["place_id", "end_station_id"]
    )
    score = col("rides") + _PRIOR_RIDES * col("arrivals") / col("place_rides")
    return DestinationModel(
        by_station=_collect_top_k(
            candidates_df, _START_KEYS, score, n_stations, "from_station"
        ),
        by_place=_collect_top_k(
            arrivals_df, ["place_id"], col("arrivals"), n_stations, "in_place"
        ),
        n_stations=n_stations,
    )


def backtest(rides: DataFrame, cutoff: datetime) -> holdout.Evaluation:
    """Train on rides before `cutoff` and evaluate on the rest. The baseline predicts each place's top end stations."""
    train_df, test_df = holdout.split(
        materialize(rides.select("ride_id", "started_at", *ROUTE_KEY)),
        "started_at",
        cutoff,
    )

    def hit_rate(stations_column: str) -> Column:
        return try_divide(
            count_if(array_contains(stations_column, col("end_station_id"))), count("*")
        )

    return holdout.evaluate(
        "ride destination",
        train(train_df).predict(test_df),
        ["ride_id", "end_station_id", "predicted_stations"],
        hit_rate=hit_rate("predicted_stations"),
        baseline_hit_rate=hit_rate("in_place"),
    )


def _collect_top_k(
    candidates_df: DataFrame,
    keys: Sequence[str],
    score: Column,
    k: int,
    output_column: str,
) -> DataFrame:
    top_k_df = top_n_per_key(
        candidates_df, keys, [score.desc(), asc("end_station_id")], k, "rank"
    )
    ranked_stations = sort_array(collect_list(struct("rank", "end_station_id")))[
        "end_station_id"
    ]
    return materialize(
        top_k_df.groupBy(*keys).agg(ranked_stations.alias(output_column))
    )
