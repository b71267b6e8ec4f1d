"""Check the physical plan properties that the queries need in order to scale."""

import re

import pytest

from pedalcast.queries import (
    demand,
    histories,
    ridership,
    rides,
    stations,
    steps,
    weather,
)
from pedalcast.queries.inputs import DataFolder
from pedalcast.sources import archives
from tests.compare import get_shuffled_or_sorted_columns, get_physical_plan


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (steps.observations, 0),
        (steps.cleaned_rides, 1),
        (rides.rides_preview, 1),
        (steps.hourly_weather, 2),
        (steps.monthly_ride_counts, 2),
    ],
)
def test_input_is_scanned_once_with_minimal_shuffles(
    spark, data_dir, query, n_shuffles
):
    plan = get_physical_plan(query(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, n_shuffles)


@pytest.mark.parametrize(
    "query", [histories.rides_history_rebuilt, histories.ride_history_stale_values]
)
def test_runs_are_scanned_once_and_broadcast_joined_to_schedule(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert (plan.count("FileScan parquet [ride_id"), plan.count("FileScan")) == (1, 2)
    assert [
        *map(plan.count, ["Exchange hashpartitioning", "BroadcastExchange", "Exchange"])
    ] == [2, 1, 3]


@pytest.mark.parametrize("query", [weather.weather_gap_fill, weather.weather_timeline])
def test_reused_hourly_data_is_exploded_only_once(spark, data_dir, query):
    assert "variables" not in get_physical_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "read", [archives.examine, archives.read_records, archives.read_columns]
)
def test_archives_are_decoded_once_without_shuffling_contents(
    spark, data_dir, without_broadcasts, read
):
    decoded_df = read(*DataFolder(spark, data_dir).archives())
    assert (
        get_shuffled_or_sorted_columns(decoded_df) == {"slot"}
        and get_physical_plan(decoded_df).count("MapInArrow") == 1
    )


def test_archive_bytes_are_not_shuffled_or_sorted(spark, data_dir, without_broadcasts):
    shuffled_or_sorted_columns = get_shuffled_or_sorted_columns(
        rides.archive_load_status(spark, data_dir)
    )
    assert (
        "archive_name" in shuffled_or_sorted_columns
        and "zip_bytes" not in shuffled_or_sorted_columns
    )


def test_duplicate_ids_are_aggregated_map_side_and_timestamps_are_parsed_once(
    spark, data_dir
):
    plan = get_physical_plan(steps.cleaned_rides(spark, data_dir))
    assert "partial_count" in plan and "Window" not in plan
    assert plan.count("RLIKE") == 2


def test_unused_columns_are_pruned_before_shuffle(spark, data_dir):
    plan = get_physical_plan(steps.monthly_ride_counts(spark, data_dir))
    assert re.findall(r"partial_first\((\w+)#", plan) == ["started_at"]


def test_filtering_observations_does_not_reparse_json(spark, data_dir):
    observations_df = steps.observations(spark, data_dir)
    filtered_df = observations_df.filter("date IS NOT NULL AND temp > 0")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        observations_df
    ).count("from_json")


def test_filter_is_pushed_down_to_parquet_scan(spark, data_dir):
    assert "PushedFilters: [IsNotNull(observed_at)]" in get_physical_plan(
        weather.dated_observations(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        demand.rides_with_weather,
        ridership.peak_concurrent_rides,
        stations.station_daily_flow,
        weather.poll_feed_health,
        weather.weather_gap_fill,
    ],
)
def test_plan_has_no_python_udfs_single_partitions_or_cross_joins(
    spark, data_dir, without_broadcasts, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)
