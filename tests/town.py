"""Synthetic ride and weather data with known patterns, for testing that the models recover them."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np

from tests.builders import Row, payload, raw_ride

OPENING, N_HOURS = datetime(2024, 6, 1), 122 * 24

# Departures peak at home stations in the morning, office stations in the evening, and park stations
# (mostly casual riders) at weekends.
DESTINATION_BY_KIND = {"home": "office", "office": "home", "park": "park"}
STATIONS_PER_KIND = 6


def weather() -> Row:
    rng = random.Random(1)
    temps = [
        65 + 15 * math.sin(hour / 170) + rng.gauss(0, 2) for hour in range(N_HOURS)
    ]
    rain = [3.0 if math.sin(hour / 11) > 0.9 else 0.0 for hour in range(N_HOURS)]
    return payload(1, str(OPENING), temps, rain=rain)


def rides() -> Iterator[Row]:
    """Generate synthetic rides for a place in the UTC time zone."""
    rng = random.Random(2)
    count_rng = np.random.default_rng(3)
    temps, _, _, rain = weather()["variables"]
    for hour in range(N_HOURS):
        start = OPENING + timedelta(hours=hour)
        peak_kind = (
            "park"
            if start.weekday() >= 5
            else {8: "home", 17: "office"}.get(start.hour)
        )
        rate = (
            {"park": 2, None: 0.4}.get(peak_kind, 12)
            * math.exp((temps[hour] - 65) / 40)
            * (0.3 if rain[hour] else 1)
        )
        for i in range(count_rng.poisson(rate)):
            yield _random_ride(
                rng,
                f"{hour}-{i}",
                start,
                peak_kind or rng.choice(list(DESTINATION_BY_KIND)),
            )


def _random_ride(
    rng: random.Random, ride_id: str, start: datetime, origin_kind: str
) -> Row:
    origin = rng.randrange(STATIONS_PER_KIND)
    destination = (origin + rng.choice([1, 1, 1, 2, 2, 3, 4])) % STATIONS_PER_KIND
    is_casual = rng.random() < (0.8 if origin_kind == "park" else 0.1)
    distance_km = 1.11 * abs(origin**2 - destination**2) / 4
    minutes = distance_km * (7 if is_casual else 5) * rng.lognormvariate(0, 0.15)
    coords = {
        "start_lat": 40 + origin**2 / 400,
        "end_lat": 40 + destination**2 / 400,
        "end_lng": -74.0,
    }
    route = (
        f"{origin_kind} {origin}",
        f"{DESTINATION_BY_KIND[origin_kind]} {destination}",
    )
    return raw_ride(
        ride_id,
        start,
        round(minutes, 1),
        route,
        member_casual="casual" if is_casual else "member",
        **coords,
    )
