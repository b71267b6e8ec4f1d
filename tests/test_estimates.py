"""Compare approximate queries with exact results on synthetic rides."""

import bisect
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from pedalcast.plans.estimates import QUANTILES
from pedalcast.queries import ridership as queries
from tests.builders import raw_ride, write_folder
from tests.compare import rows_of


def build_rides():
    rng = random.Random(1)
    for _ in range(30_000):
        start = datetime(rng.choice([2023, 2024]), rng.choice([1, 1, 1, 2]), 1)
        route = (str(int(rng.paretovariate(0.6))), str(rng.randrange(200)))
        yield start, round(rng.lognormvariate(2, 1.5) - 1, 1), route, rng.choice([1, 2])
    yield datetime(2022, 7, 1), -3.0, ("lone", "lone"), 3


RIDES = list(build_rides())


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    raw_rides = [
        raw_ride(str(i), *ride[:3], place_id=ride[3]) for i, ride in enumerate(RIDES)
    ]
    return write_folder(
        tmp_path_factory.mktemp("estimates"),
        rides_raw=[*raw_rides, *[raw_ride("no station", start_station_id="NA")] * 500],
    )


def test_approx_percentiles_are_observed_durations_within_rank_tolerance(spark, folder):
    durations = defaultdict(list)
    for start, minutes, _, _ in RIDES:
        bisect.insort(durations[start.year, start.month], minutes)
    estimates = rows_of(queries.approx_duration_percentiles(spark, folder))
    assert [(row[:2], row[3]) for row in estimates] == sorted(
        (month, len(values)) for month, values in durations.items()
    )
    for year, month, _, n, *values in estimates:
        for quantile, value in zip(QUANTILES.values(), values, strict=True):
            min_rank = bisect.bisect_left(durations[year, month], value) + 1
            max_rank = bisect.bisect_right(durations[year, month], value)
            assert min_rank <= max_rank and min_rank - (
                0.001 * n + 1
            ) <= quantile * n <= max_rank + (0.001 * n + 1)


def test_approx_distinct_counts_are_within_three_percent(spark, folder):
    routes_by_period = defaultdict(list)
    for start, _, route, place_id in RIDES:
        for period in ((start.year, start.month), (start.year, None), (None, None)):
            routes_by_period[period].append((place_id, *route))
    expected = {
        period: (
            len(routes),
            pytest.approx(len({route[:2] for route in routes}), rel=0.03),
            pytest.approx(len(set(routes)), rel=0.03),
        )
        for period, routes in routes_by_period.items()
    }
    assert {
        row[:2]: row[2:] for row in rows_of(queries.approx_active_routes(spark, folder))
    } == expected


def test_busiest_stations_meet_ride_share_threshold(spark, folder):
    counts = Counter((place_id, route[0]) for _, _, route, place_id in RIDES)
    expected = sorted(
        (*station, count, len(RIDES))
        for station, count in counts.items()
        if count >= 0.0015 * len(RIDES)
    )
    assert rows_of(queries.approx_busiest_stations(spark, folder)) == expected
