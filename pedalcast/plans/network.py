"""Graph analytics for each place, with stations as nodes and rides as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least

from pedalcast.functions.aggregates import deterministic_max_by, sum_columns
from pedalcast.functions.numbers import to_hundredths
from pedalcast.operators import graphs
from pedalcast.operators.communities import communities
from pedalcast.operators.joins import skew_safe_join
from pedalcast.plans import stations
from pedalcast.plans.rides import filter_plausible_durations
from pedalcast.workspace import materialize

_PLACE_KEY = ["place_id"]
_EDGE_RENAMES = {"start_station_id": "src", "end_station_id": "dst"}


def routes(rides: DataFrame) -> DataFrame:
    """Build the directed edges between stations, weighted by ride count."""
    return materialize(
        rides.groupBy(*stations.ROUTE_KEY)
        .agg(count("*").alias("weight"))
        .withColumnsRenamed(_EDGE_RENAMES)
    )


def station_rank(rides: DataFrame) -> DataFrame:
    """Compute each station's PageRank within its place, showing where ride traffic concentrates."""
    return graphs.page_rank(routes(rides), _PLACE_KEY).withColumnRenamed(
        "node", "station_id"
    )


def station_components(rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Find the connected components of the station graph. An edge needs `min_rides` across both directions."""
    edges = routes(rides)
    grouped_by_pair = edges.groupBy(
        "place_id",
        least("src", "dst").alias("src"),
        greatest("src", "dst").alias("dst"),
    )
    undirected_edges = grouped_by_pair.agg(*sum_columns("weight")).filter(
        col("weight") >= min_rides
    )
    components_df = materialize(
        graphs.connected_components(
            graphs.get_nodes(edges, _PLACE_KEY), undirected_edges, _PLACE_KEY
        )
    )
    sizes_df = components_df.groupBy("place_id", "component").agg(
        count("*").alias("component_size")
    )
    return skew_safe_join(components_df, sizes_df, ["place_id", "component"]).select(
        "place_id",
        col("node").alias("station_id"),
        col("component").alias("component_id"),
        "component_size",
    )


def hub_travel_times(rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Compute the shortest travel time from each place's busiest station to every other; null if unreachable.

    Paths use only routes with at least `min_rides`, weighted by median ride duration.
    """
    durations_df = stations.route_durations(filter_plausible_durations(rides))
    edges = materialize(
        stations.median_durations(durations_df).withColumnsRenamed(_EDGE_RENAMES)
    )
    departures_df = edges.groupBy("place_id", "src").agg(*sum_columns("total_rides"))
    hubs_df = materialize(
        departures_df.groupBy("place_id").agg(
            deterministic_max_by("src", col("total_rides")).alias("hub_id")
        )
    )
    eligible_edges = edges.filter(
        (col("total_rides") >= min_rides) & (col("src") != col("dst"))
    )
    paths_df = graphs.shortest_paths(
        hubs_df.withColumnRenamed("hub_id", "node"),
        eligible_edges.withColumn("cost", to_hundredths(col("duration"))),
        _PLACE_KEY,
    )
    return skew_safe_join(
        graphs.get_nodes(edges, _PLACE_KEY).join(
            paths_df, ["place_id", "node"], "left"
        ),
        hubs_df,
        _PLACE_KEY,
    ).select(
        "place_id",
        col("node").alias("station_id"),
        "hub_id",
        (col("cost") / 100).alias("minutes"),
        col("hops").alias("n_legs"),
    )


def station_communities(rides: DataFrame) -> DataFrame:
    """Use community detection to find service areas: groups of stations within which most rides stay."""
    edges = routes(rides.filter(col("start_station_id") != col("end_station_id")))
    renames = {"node": "station_id", "degree": "n_rides", "community": "community_id"}
    return communities(edges, _PLACE_KEY).withColumnsRenamed(renames)
