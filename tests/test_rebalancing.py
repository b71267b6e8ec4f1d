import math
import random
from collections import Counter
from datetime import date, timedelta

from pedalcast.plans import rebalancing
from pedalcast.queries.stations import station_rebalancing_moves
from tests.builders import at, make_df, raw_ride, write_folder
from tests.compare import sort_rows, rows_of

FLOW_SCHEMA = "place_id BIGINT, station_id STRING, ride_day DATE, net_flow BIGINT, bikes_needed BIGINT"
POSITIONS_SCHEMA = (
    "place_id BIGINT, station_id STRING, latitude DOUBLE, longitude DOUBLE"
)


def haversine_metres(origin, destination):
    (lat, lng), (to_lat, to_lng) = (
        map(math.radians, point) for point in (origin, destination)
    )
    haversine = (
        math.sin((to_lat - lat) / 2) ** 2
        + math.cos(lat) * math.cos(to_lat) * math.sin((to_lng - lng) / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(math.sqrt(haversine)))


def expected_moves(flow, positions):
    nightly_balances, moves = {}, []
    valid_coords = {
        row[:2]: row[2:]
        for row in positions
        if any(row[2:]) and abs(row[2]) <= 90 and abs(row[3]) <= 180
    }
    for place, station, day, net_flow, bikes_needed in flow:
        nightly_balances.setdefault((place, day), Counter())[station] -= bikes_needed
        nightly_balances.setdefault((place, day + timedelta(days=1)), Counter())[
            station
        ] += (bikes_needed + net_flow)
    for (place, day), balances in nightly_balances.items():
        coords = {
            station: valid_coords[place, station]
            for station in balances
            if (place, station) in valid_coords
        }
        pairs = [
            (haversine_metres(coords[src], coords[dst]), src, dst)
            for src in coords
            for dst in coords
            if balances[src] > 0 > balances[dst]
        ]
        for distance, src, dst in sorted(pairs):
            if distance <= 1000 and (n_bikes := min(balances[src], -balances[dst])):
                balances.update({src: -n_bikes, dst: n_bikes})
                moves.append((place, day, src, dst, n_bikes, distance))
        moves += [
            (place, day, None, station, -balance, None)
            for station, balance in balances.items()
            if balance < 0
        ]
    return sort_rows(moves)


def test_moves_match_brute_force_greedy_matching(spark):
    rng = random.Random(1)
    stations = [(place, f"s{i}") for place in (1, 2) for i in range(30)]
    positions = [
        (*station, 40 + rng.randrange(6) / 250, -74 + rng.randrange(6) / 250)
        for station in stations
    ]
    positions[:2] = [(*station, 0.0, 0.0) for station in stations[:2]]
    flow = [
        (*station, date(2024, 5, day), rng.randrange(-bikes_needed, 5), bikes_needed)
        for station in stations
        for day in rng.sample(range(1, 8), 5)
        for bikes_needed in [rng.randrange(6)]
    ]
    moves_df = rebalancing.plan_moves(
        make_df(spark, FLOW_SCHEMA, flow), make_df(spark, POSITIONS_SCHEMA, positions)
    )
    assert rows_of(moves_df) == expected_moves(flow, positions)


def test_deficit_is_filled_from_depot_then_from_surplus_station(spark, tmp_path):
    rides = [
        raw_ride(day, at(f"2024-05-{day} 08:00"), end_lat=40.005, end_lng=-74.0)
        for day in ("06", "07")
    ]
    assert rows_of(
        station_rebalancing_moves(spark, write_folder(tmp_path, rides_raw=rides))
    ) == [
        (1, date(2024, 5, 6), None, "A", 1, None),
        (1, date(2024, 5, 7), "B", "A", 1, 556),
    ]
