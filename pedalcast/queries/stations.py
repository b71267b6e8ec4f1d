"""Queries on stations, routes and the station graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.plans import network, rebalancing, stations
from pedalcast.queries.inputs import DataFolder
from pedalcast.workspace import materialize


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per station from the names and coordinates in the ride records."""
    return stations.build_directory(DataFolder(spark, data_dir).rides())


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List station renames and misspellings, which split a station in any report grouped by name."""
    return stations.names(DataFolder(spark, data_dir).rides())


def station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily departures and arrivals, and the bikes it needs at midnight."""
    return stations.daily_flow(DataFolder(spark, data_dir).rides())


def station_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan nightly bike transfers between nearby stations, with any remaining shortfall supplied by the depot."""
    rides = materialize(DataFolder(spark, data_dir).rides())
    return rebalancing.plan_moves(
        stations.daily_flow(rides), stations.compute_positions(rides)
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's top ten routes by ride count, with their median duration."""
    return stations.top_routes(DataFolder(spark, data_dir).rides())


def undocked_ride_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known station for each ride with no end station."""
    data = DataFolder(spark, data_dir)
    return stations.match_undocked_to_nearest_station(
        data.table("rides_raw"), stations.compute_positions(data.rides())
    )


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank in its place's ride graph."""
    return network.station_rank(DataFolder(spark, data_dir).rides())


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of stations linked by regularly used routes."""
    return network.station_components(DataFolder(spark, data_dir).rides())


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths by typical ride duration from each place's busiest station to every other station."""
    return network.hub_travel_times(DataFolder(spark, data_dir).rides())


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each place's stations into communities: service areas within which most rides start and end."""
    return network.station_communities(DataFolder(spark, data_dir).rides())
