"""Generate a small synthetic test dataset with frequent data quality issues of every kind and many key collisions."""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

from pedalcast import schemas
from tests.builders import (
    Row,
    at,
    make_weather_json,
    payload,
    make_place,
    raw_ride,
    write_folder,
)

NAN = float("nan")

# Shortly before the DST start (skipped hour), the DST end (repeated hour) and a year boundary.
BASE_TIMESTAMPS = [
    at("2024-03-09 20:00"),
    at("2024-11-02 20:00"),
    at("2023-12-31 20:00"),
]
RUN_TIMES = [at("2024-11-01 21:30") + timedelta(days=day) for day in range(4)]

# Place 3 has an unknown time zone and place 4 is missing from the places table.
PLACES = [
    make_place(1),
    make_place(2, tz_id="America/St_Johns"),
    make_place(3, tz_id="Nowhere"),
    make_place(5, latitude=NAN),
]
PLACE_IDS = [1, 1, 1, 2, 3, 4]


def write_messy_folder(path: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_folder(
        path,
        places=PLACES,
        rides_raw=[_random_ride(rng, rng.randrange(4_000)) for _ in range(1_500)],
        ride_reloads=list(_random_ride_reloads(rng)),
        hourly_payloads=[_random_payload(rng, payload_id) for payload_id in range(150)],
        hourly_reloads=[
            _random_payload(rng, payload_id) | {"run_at": rng.choice(RUN_TIMES[1:])}
            for payload_id in range(60)
        ],
        weather_polls=[_random_poll(rng, poll_index) for poll_index in range(600)],
        weather_stored=[_random_stored_observation(rng) for _ in range(100)],
    )


def _random_timestamp(rng: random.Random, step_minutes: int) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + timedelta(
        minutes=rng.randrange(0, 12 * 60, step_minutes)
    )


def _random_ride(rng: random.Random, ride_id: int) -> Row:
    ride = raw_ride(
        str(ride_id),
        _random_timestamp(rng, 10) + timedelta(milliseconds=rng.choice([0, 0, 100])),
        rng.choice([-60, 0, 0.125, 1.015, 10, 10, 20, 240, 1500, 1500.01]),
        rng.choices(
            ["A", "a", "B", "é", "4.10", "😀", "￮"], [9, 4, 4, 2, 1, 0.1, 0.1], k=2
        ),
        place_id=rng.choice(PLACE_IDS),
        member_casual=rng.choice(["member", "casual", "Member"]),
        rideable_type=rng.choice(
            ["classic_bike", "electric_bike", "docked_bike", "classic_bike "]
        ),
        start_station_name=rng.choice(["Quay", "quay", ' "Quay",\r\n\\']),
        end_lat=rng.choice([40.01, 40.0, 0.0, 91.0, round(rng.gauss(40, 0.01), 4)]),
        end_lng=rng.choice([-74.01, -74.01, -74.0, 0.0]),
    )
    if rng.random() < 0.2:
        column = rng.choice([*schemas.RIDE_SOURCE.names, *["end_station_id"] * 5])
        ride[column] = rng.choice(
            [None, NAN]
            if isinstance(ride[column], float)
            else [None, "", "NA", "2024-02-30"]
        )
    return ride


def _random_ride_reloads(rng: random.Random) -> Iterator[Row]:
    for ride_id in range(150):
        ride = _random_ride(rng, ride_id)
        for run_at in RUN_TIMES[:3]:
            if rng.random() < 0.4:
                column = rng.choice(schemas.RIDE_SOURCE.names)
                ride = ride | {column: _random_ride(rng, ride_id)[column]}
            yield from [ride | {"run_at": run_at}] * rng.choice(
                [0, 1, 1, 1, 1, 1, 1, 2]
            )


def _random_payload(rng: random.Random, payload_id: int) -> Row:
    length = rng.choice([0, 1, 3, 6, 12])

    def random_series(*values: float) -> list[float | None]:
        return rng.choices([*values, None, NAN], [*[10] * len(values), 1, 1], k=length)

    start = _random_timestamp(rng, 60) - timedelta(weeks=rng.choice([0, 0, 1]))
    response = payload(
        payload_id,
        str(start),
        random_series(-0.5, 60, 70, 86),
        rng.choice([3600, 3600, 3600, 1800, 10800]),
        humidity=random_series(39, 81),
        rain=random_series(0, 0.1, 10, 10.5),
        place_id=rng.choice([*PLACE_IDS, 5]),
        longitude=rng.choice([-74.0, 74.0, None]),
    )
    invalid_overrides = [
        {"interval_seconds": -1},
        {"time_end": None},
        {"variables": None},
        {"variables": [[1.0]] * 4},
    ]
    return response | (rng.choice(invalid_overrides) if rng.random() < 0.1 else {})


def _random_poll(rng: random.Random, poll_index: int) -> Row:
    observed_at = rng.choice(
        [
            None,
            *[f"{_random_timestamp(rng, 60):%Y-%m-%d %H}:{rng.choice(['00', '30'])}"]
            * 15,
        ]
    )
    observed_at = (
        f"2024-11-03 0{poll_index // 100}:15" if rng.random() < 0.4 else observed_at
    )
    valid_body = make_weather_json(
        observed_at,
        temp_f=rng.choice([70, 70, 86, None]),
        humidity=rng.choice([39, 39, 81]),
    )
    return {
        "poll_seq": poll_index * 300_007 - 5_000_000,
        "place_id": rng.choice([*PLACE_IDS, 6]),
        "polled_at": RUN_TIMES[0]
        + timedelta(minutes=8 * poll_index, seconds=rng.choice([0, 0.5, -3000])),
        "body": rng.choice(
            [
                None,
                "{}",
                valid_body[:-2],
                make_weather_json("soon"),
                make_weather_json(humidity="wet"),
                *[valid_body] * 20,
            ]
        ),
    }


def _random_stored_observation(rng: random.Random) -> Row:
    measures = {
        name: rng.choice([1.0, 2.0, None, NAN])
        for name in ("temp_f", "temp_feel", "humidity", "rain")
    }
    return {
        "place_id": rng.choice(PLACE_IDS),
        "observed_at": rng.choice([None, *[_random_timestamp(rng, 60)] * 5]),
        **measures,
    }
