"""Stations and routes derived from ride records. A station is identified by its place id and station id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    greatest,
    hour,
    inline,
    lit,
    struct,
    when,
)

from pedalcast.functions.aggregates import deterministic_max_by, sum_columns
from pedalcast.functions.geo import is_valid_coordinate
from pedalcast.functions.missing import is_missing
from pedalcast.operators.columns import alias_columns
from pedalcast.operators.joins import skew_safe_join
from pedalcast.operators.nearest import find_nearest_site
from pedalcast.operators.ordered import lower_median, running_peak, top_n_per_key
from pedalcast.plans.ridership import ride_counts
from pedalcast.workspace import materialize

STATION_KEY = ["place_id", "station_id"]
ROUTE_KEY = ["place_id", "start_station_id", "end_station_id"]

_POSITION_COLUMNS = ["latitude", "longitude"]

# Bucket widths for computing medians: about a metre of latitude, and five minutes of duration.
_BUCKET_WIDTH_DEGREES = 1e-5
_BUCKET_WIDTH_MINUTES = 5


def sightings(rides: DataFrame) -> DataFrame:
    """Explode each ride into two events: a departure from its start station and an arrival at its end station."""

    def build_event(endpoint: str, time_column: str) -> Column:
        return struct(
            col(f"{endpoint}_station_id").alias("station_id"),
            col(f"{endpoint}_station_name").alias("station_name"),
            col(f"{endpoint}_lat").alias("latitude"),
            col(f"{endpoint}_lng").alias("longitude"),
            col(time_column).alias("instant"),
            lit(endpoint == "start").alias("departs"),
        )

    return rides.select(
        "place_id",
        inline(
            array(build_event("start", "started_at"), build_event("end", "ended_at"))
        ),
    )


def build_directory(rides: DataFrame) -> DataFrame:
    """Build one row per station with its most frequent name, median position, traffic and first and last seen times."""
    event_counts = materialize(
        sightings(rides)
        .groupBy(*STATION_KEY, "station_name", *_POSITION_COLUMNS)
        .agg(
            *_traffic_aggregates(),
            count("*").alias("count"),
            *_first_last_seen_aggregates(),
        )
    )
    aggregates = {
        "departures": F.sum("departures"),
        "arrivals": F.sum("arrivals"),
        "first_seen": F.min("first_seen"),
        "last_seen": F.max("last_seen"),
    }
    station_stats = (
        event_counts.groupBy(*STATION_KEY, "station_name")
        .agg(*sum_columns("count"), *alias_columns(aggregates))
        .groupBy(*STATION_KEY)
        .agg(
            deterministic_max_by("station_name", col("count")).alias("station_name"),
            *alias_columns({"n_names": count("*"), **aggregates}),
        )
    )
    directory = station_stats.join(_median_positions(event_counts), STATION_KEY)
    return directory.select(
        *STATION_KEY, "station_name", "n_names", *_POSITION_COLUMNS, *aggregates
    )


def names(rides: DataFrame) -> DataFrame:
    """For stations with multiple names, return each name with its event count and first and last seen times."""
    name_stats = (
        sightings(rides)
        .groupBy(*STATION_KEY, "station_name")
        .agg(count("*").alias("sightings"), *_first_last_seen_aggregates())
    )
    name_stats = materialize(name_stats)
    multi_name_stations = (
        name_stats.groupBy(*STATION_KEY).count().filter(col("count") > 1).drop("count")
    )
    return skew_safe_join(name_stats, multi_name_stations, STATION_KEY, "left_semi")


def _first_last_seen_aggregates() -> list[Column]:
    return [F.min("instant").alias("first_seen"), F.max("instant").alias("last_seen")]


def compute_positions(rides: DataFrame) -> DataFrame:
    """Compute each station's median `latitude` and `longitude`, without the other `build_directory` columns."""
    return _median_positions(
        materialize(sightings(rides).groupBy(*STATION_KEY, *_POSITION_COLUMNS).count())
    )


def _median_positions(position_counts: DataFrame) -> DataFrame:
    value_counts = (
        position_counts.unpivot(
            [*STATION_KEY, "count"], _POSITION_COLUMNS, "axis", "degrees"
        )
        .groupBy(*STATION_KEY, "axis", "degrees")
        .agg(*sum_columns("count"))
    )
    medians = lower_median(
        value_counts, [*STATION_KEY, "axis"], "degrees", "count", _BUCKET_WIDTH_DEGREES
    )
    pivot_columns = {
        axis: F.max(when(col("axis") == axis, col("degrees")))
        for axis in _POSITION_COLUMNS
    }
    return medians.groupBy(*STATION_KEY).agg(*alias_columns(pivot_columns))


def daily_flow(rides: DataFrame) -> DataFrame:
    """Count departures and arrivals per station and local day, with the bikes needed at midnight to meet all demand."""
    day_key = [*STATION_KEY, "ride_day"]
    events = sightings(rides).withColumn("ride_day", col("instant").cast("date"))
    event_counts = events.groupBy(*day_key, "instant").agg(*_traffic_aggregates())
    net_outflow = col("departures") - col("arrivals")
    peaks = running_peak(
        event_counts,
        day_key,
        "instant",
        net_outflow,
        bucket=hour("instant"),
        totals=["departures", "arrivals"],
    )
    flow_columns = {"net_flow": -net_outflow, "bikes_needed": greatest("peak", lit(0))}
    return peaks.withColumns(flow_columns).drop("peak", "peak_at")


def _traffic_aggregates() -> list[Column]:
    return [
        count_if("departs").alias("departures"),
        count_if(~col("departs")).alias("arrivals"),
    ]


def route_durations(rides: DataFrame) -> DataFrame:
    """Count rides per route and duration. Durations have two decimals, so even the busiest route has few rows."""
    return materialize(
        rides.groupBy(*ROUTE_KEY, "duration").agg(
            *ride_counts(["casual"], bike_types=())
        )
    )


def median_durations(durations: DataFrame) -> DataFrame:
    """Compute each route's lower median `duration` and `total_rides` from the output of `route_durations`."""
    return lower_median(
        durations, ROUTE_KEY, "duration", "total_rides", _BUCKET_WIDTH_MINUTES
    )


def top_routes(rides: DataFrame, limit: int = 10) -> DataFrame:
    """Return each place's top `limit` routes by ride count, with their median duration."""
    durations = route_durations(rides)
    route_totals = durations.groupBy(*ROUTE_KEY).agg(
        *sum_columns("total_rides", "casual_rides")
    )
    sort_order = [desc("total_rides"), asc("start_station_id"), asc("end_station_id")]
    ranked_routes = materialize(
        top_n_per_key(route_totals, ["place_id"], sort_order, limit, "route_rank")
    )
    medians = median_durations(
        durations.join(ranked_routes, ROUTE_KEY, "left_semi")
    ).drop("total_rides")
    return ranked_routes.join(medians, ROUTE_KEY).select(
        "place_id",
        "route_rank",
        "start_station_id",
        "end_station_id",
        "total_rides",
        "casual_rides",
        col("duration").alias("median_duration"),
    )


def match_undocked_to_nearest_station(
    raw: DataFrame, stations: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Match raw rides with valid end coordinates but no end station to their place's nearest station in `radius_m`."""
    point_key = ["place_id", "end_lat", "end_lng"]
    is_undocked = is_missing(raw.schema, "end_station_id")
    undocked = raw.filter(
        is_undocked & is_valid_coordinate(col("end_lat"), col("end_lng"))
    ).select("ride_id", *point_key)
    sites = stations.filter(
        is_valid_coordinate(col("latitude"), col("longitude"))
    ).select(*STATION_KEY, *_POSITION_COLUMNS)
    points = undocked.select(*point_key).toDF("place_id", *_POSITION_COLUMNS)
    matches = find_nearest_site(
        points, sites, ["place_id"], "station_id", radius_m / 1000
    ).select(
        "place_id",
        col("latitude").alias("end_lat"),
        col("longitude").alias("end_lng"),
        col("station_id").alias("nearest_station_id"),
        F.round(col("km") * 1000).cast("int").alias("distance_m"),
    )
    return skew_safe_join(undocked, matches, point_key).select(
        "ride_id", *point_key, "nearest_station_id", "distance_m"
    )
