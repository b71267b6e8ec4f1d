"""Approximate ride statistics with known error, for when exact results would require sorting or shuffling all rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from pedalcast.functions.aggregates import total
from pedalcast.operators.cleaning import drop_incomplete_rows
from pedalcast.plans.ridership import start_month
from pedalcast.workspace import materialize_with_metric

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_duration_percentiles(rides: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate monthly duration percentiles by rider type. Each is an observed value with rank error <= n / accuracy."""
    estimates = rides.groupBy(*start_month(), "member_casual").agg(
        count("*").alias("n_rides"),
        percentile_approx("duration", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    return estimates.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def estimate_active_routes(rides: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct start stations and routes per month, per year (null month) and overall (null year and month).

    Each month gets a HyperLogLog sketch of 2 ** precision registers (0.8% standard error by default), and longer
    periods merge the sketches instead of rescanning the rides.
    """

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64("place_id", *columns), precision)

    monthly_sketches = rides.groupBy(*start_month()).agg(
        count("*").alias("n_rides"),
        build_sketch("start_station_id").alias("stations"),
        build_sketch("start_station_id", "end_station_id").alias("routes"),
    )
    return monthly_sketches.rollup("year", "month").agg(
        F.sum("n_rides").alias("n_rides"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("n_stations"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("n_routes"),
    )


def find_busiest_stations(raw_rides: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the start stations that account for at least `min_share` of the raw rides with a start station.

    Partial aggregation by station already reduces the shuffle to the size of a sketch, so the counts are exact.
    """
    stations = drop_incomplete_rows(
        raw_rides.select("place_id", col("start_station_id").alias("station_id"))
    )
    counts = stations.groupBy("place_id", "station_id").agg(
        count("*").alias("est_rows")
    )
    counts, n_rows = materialize_with_metric(counts, total("est_rows"))
    return counts.filter(col("est_rows") >= min_share * n_rows).withColumn(
        "total_rows", lit(n_rows).cast("long")
    )
