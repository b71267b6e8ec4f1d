"""Cluster stations by the distribution of their departure times."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    transform,
)

from pedalcast.functions.aggregates import deterministic_sum
from pedalcast.functions.times import is_weekend
from pedalcast.models.features import EVENING_HOURS, MORNING_HOURS, is_in_workday_hours
from pedalcast.operators.columns import alias_columns
from pedalcast.workspace import materialize_with_metric

SHARE_COLUMNS = ("morning_share", "evening_share", "weekend_share", "other_share")

# K-means has converged when no centroid moves further than this in one iteration.
_CONVERGENCE_TOLERANCE = 1e-3


def build_usage_profiles(rides: DataFrame, min_departures: int = 20) -> DataFrame:
    """Compute each station's share of departures on workday mornings, workday evenings, weekends and other times."""
    started_at = col("started_at")
    is_morning = is_in_workday_hours(started_at, MORNING_HOURS)
    is_evening = is_in_workday_hours(started_at, EVENING_HOURS)
    periods = [
        is_morning,
        is_evening,
        is_weekend(started_at),
        ~(is_morning | is_evening | is_weekend(started_at)),
    ]
    shares = {
        name: count_if(period) / count("*")
        for name, period in zip(SHARE_COLUMNS, periods, strict=True)
    }
    by_station = rides.groupBy("place_id", col("start_station_id").alias("station_id"))
    return by_station.agg(
        count("*").alias("departures"), *alias_columns(shares)
    ).filter(col("departures") >= min_departures)


def cluster_stations_by_usage(rides: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Return the output of `build_usage_profiles` with a k-means `cluster` label. Supports up to four clusters.

    MLlib's k-means initialization depends on how rows are partitioned. To be deterministic, this version takes the
    profile that maximizes each share as a seed, runs one trial per combination of seeds in the same passes over the
    data, and keeps the trial with the lowest cost.
    """
    seed_agg = array(
        *(
            F.max(struct(share, array(*SHARE_COLUMNS).alias("profile")))["profile"]
            for share in SHARE_COLUMNS
        )
    )
    profiles, seeds = materialize_with_metric(build_usage_profiles(rides), seed_agg)
    if seeds[0] is None:
        return profiles.withColumn("cluster", lit(0))

    trial_centroids = np.array(list(itertools.combinations(seeds, n_clusters)))
    while True:
        new_centroids, costs = _run_lloyd_iteration(profiles, trial_centroids)
        if (
            np.linalg.norm(new_centroids - trial_centroids, axis=-1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            best_trial = np.nansum(costs, axis=1).argmin()
            nonempty_centroids = trial_centroids[best_trial][
                ~np.isnan(costs[best_trial])
            ]
            return profiles.withColumn(
                "cluster",
                _nearest_centroid(lit(nonempty_centroids.tolist()))["cluster"],
            )
        trial_centroids = new_centroids


def _run_lloyd_iteration(
    profiles: DataFrame, trial_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated centroids and each cluster's sum of squared distances to its old centroid (NaN if empty)."""
    centroid = array(
        *(deterministic_sum(col(share)) / count("*") for share in SHARE_COLUMNS)
    )
    clusters = (
        profiles.select(
            *SHARE_COLUMNS,
            posexplode(lit(trial_centroids.tolist())).alias("trial", "centres"),
        )
        .withColumn("nearest", _nearest_centroid(col("centres")))
        .groupBy("trial", "nearest.cluster")
        .agg(centroid, deterministic_sum(col("nearest.cost")))
    )
    new_centroids = trial_centroids.copy()
    costs = np.full(trial_centroids.shape[:2], np.nan)
    for trial, cluster, mean, cost in clusters.collect():
        new_centroids[trial, cluster], costs[trial, cluster] = mean, cost
    return new_centroids, costs


def _nearest_centroid(centroids: Column) -> Column:
    """Return the `cost` (squared distance) and `cluster` index of the centroid nearest to a row's profile."""

    def score_centroid(centroid: Column, cluster: Column) -> Column:
        cost = sum(
            (col(share) - centroid[axis]) ** 2
            for axis, share in enumerate(SHARE_COLUMNS)
        )
        return struct(cost.alias("cost"), cluster.alias("cluster"))

    return array_min(transform(centroids, score_centroid))
