import math
import random

import pytest

from pedalcast.operators.nearest import find_nearest_site
from pedalcast.plans import stations
from tests.builders import at, cleaned, make_df, raw_ride
from tests.compare import rows_of


def test_directory_uses_most_frequent_name_and_lower_median_coordinates(spark):
    station_records = [
        ("b", 1.0, 9.0),
        ("a", 2.0, 8.0),
        ("b", 3.0, 7.0),
        ("a", 4.0, 6.0),
    ]
    raw_rides = [
        raw_ride(str(lat), start_station_name=name, start_lat=lat, start_lng=lng)
        for name, lat, lng in station_records
    ]
    station_df = stations.build_directory(cleaned(spark, raw_rides)).filter(
        "station_id = 'A'"
    )
    columns = [
        "station_name",
        "n_names",
        "latitude",
        "longitude",
        "departures",
        "arrivals",
    ]
    assert rows_of(station_df, *columns) == [("a", 2, 2.0, 7.0, 4, 0)]


def test_simultaneous_arrival_offsets_departure_in_bikes_needed(spark):
    raw_rides = [
        raw_ride("in", at("2024-05-06 07:50"), 10, "BA"),
        raw_ride("out at once", at("2024-05-06 08:00"), 10, "AC"),
        raw_ride("out later", at("2024-05-06 17:00"), 10, "AC"),
        raw_ride("back", at("2024-05-06 18:00"), 10, "CA"),
    ]
    assert rows_of(
        stations.daily_flow(cleaned(spark, raw_rides)),
        "station_id",
        "net_flow",
        "bikes_needed",
    ) == [
        ("A", 0, 1),
        ("B", -1, 1),
        ("C", 1, 0),
    ]


def haversine_km(origin, destination):
    (lat1, lng1), (lat2, lng2) = (
        map(math.radians, point) for point in (origin, destination)
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def test_nearest_site_matches_brute_force_including_pole_and_antimeridian(spark):
    rng = random.Random(1)
    area_samplers = [
        lambda: (40 + rng.gauss(0, 0.01), -74 + rng.gauss(0, 0.01)),
        lambda: (rng.gauss(0, 0.02), (rng.gauss(0, 0.02) % 360) - 180),
        lambda: (90 - abs(rng.gauss(0, 0.03)), rng.uniform(-180, 180)),
    ]
    sites = [
        (area, *sampler(), f"site {i}")
        for area, sampler in enumerate(area_samplers)
        for i in range(40)
    ]
    sites += [(*site[:3], "a twin") for site in sites[::40]]
    points = [
        (area, *sampler())
        for area, sampler in enumerate(area_samplers)
        for _ in range(300)
    ]
    points += [site[:3] for site in sites[::20]]

    expected = {}
    for point in points:
        km, name = min(
            (haversine_km(point[1:], site[1:3]), site[3])
            for site in sites
            if site[0] == point[0]
        )
        if km <= 1:
            expected[point] = (name, pytest.approx(km))
    point_schema = "area INT, latitude DOUBLE, longitude DOUBLE"
    points_df = make_df(spark, point_schema, points * 2)
    sites_df = make_df(spark, f"{point_schema}, name STRING", sites)
    nearest_df = find_nearest_site(points_df, sites_df, ["area"], "name", radius_km=1)
    actual = rows_of(nearest_df, "area", "latitude", "longitude", "name", "km")
    assert [(row[:3], row[3:]) for row in actual] == sorted(expected.items())
    assert len(points) / 2 < len(expected) < len(points)
