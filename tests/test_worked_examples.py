"""Test report queries against hand-computed results on small datasets covering ties, nulls and boundary values."""

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from pedalcast.queries import demand, histories, ridership, rides, stations, weather
from tests.builders import (
    START,
    at,
    make_weather_json,
    payload,
    make_place,
    poll,
    raw_ride,
    write_folder,
)
from tests.compare import rows_of

UTC_PLACES = [make_place(1, tz_id="UTC"), make_place(2, tz_id="UTC")]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows_of(
        query(spark, write_folder(tmp_path, **{"places": UTC_PLACES, **tables}))
    )


def make_rides_at(start, count, **changes):
    return [
        raw_ride(f"{start} {changes} {i}", at(start), **changes) for i in range(count)
    ]


def test_later_duplicate_retracts_ride_and_is_not_counted_as_late(run):
    file_months_by_ride = {
        "punctual": [5],
        "copied": [5, 6, 7],
        "late": [7],
        "late and copied": [6, 7],
        "never alone": [5, 5, 6],
    }
    raw_rides = [
        raw_ride(ride_id, file_month=202400 + month)
        for ride_id, months in file_months_by_ride.items()
        for month in months
    ]
    raw_rides.append(raw_ride("late", end_lat=None))
    assert run(rides.late_ride_filings, rides_raw=raw_rides) == [
        (2024, 5, 0, 2, 0, 0.5),
        (2024, 5, 1, 1, 1, 0.75),
        (2024, 5, 2, 1, 1, 1.0),
    ]


def test_top_routes_break_ties_by_code_point_and_use_lower_median(run):
    raw_rides = [
        raw_ride(f"loop {minutes}", minutes=minutes, route="zz")
        for minutes in (-3, 4, 9, 2000)
    ]
    raw_rides += [
        raw_ride(route, route=route, member_casual="casual")
        for route in ("aB", "Ba", "BA", "éa")
    ]
    raw_rides += [
        raw_ride(end, route=f"b{end}", member_casual="Casual") for end in "123456"
    ] + [raw_ride("x", place_id=2)]
    assert run(stations.top_routes, rides_raw=raw_rides) == [
        (1, 1, "z", "z", 4, 0, 4),
        (1, 2, "B", "A", 1, 1, 10),
        (1, 3, "B", "a", 1, 1, 10),
        (1, 4, "a", "B", 1, 1, 10),
        *[(1, 4 + end, "b", str(end), 1, 0, 10) for end in range(1, 7)],
        (2, 1, "A", "B", 1, 0, 10),
    ]


def test_cube_is_case_sensitive_and_rounds_half_away_from_zero(run):
    raw_rides = [
        raw_ride("a", minutes=-1),
        raw_ride("b", minutes=-1.01, member_casual="Member"),
    ]
    expected_by_rider_type = [
        (None, 2, -1.01),
        ("Member", 1, -1.01),
        ("member", 1, -1.0),
    ]
    assert run(ridership.ridership_cube, rides_raw=raw_rides) == [
        (place_id, year, rider_type, bike_type, count, avg_minutes)
        for place_id in (None, 1)
        for year in (None, 2024)
        for rider_type, count, avg_minutes in expected_by_rider_type
        for bike_type in (None, "classic_bike")
    ]


def test_weekly_profile_starts_monday_midnight_and_includes_empty_hours(run):
    raw_rides = make_rides_at("2024-05-06 00:00", 2) + make_rides_at(
        "2024-05-05 23:59:59", 1, member_casual="casual"
    )
    raw_rides += make_rides_at("2024-03-10 02:30", 1, member_casual="staff")
    profile = run(ridership.weekly_usage_profile, rides_raw=raw_rides)
    assert len(profile) == 168 and profile[1] == (1, 1, 1, 0, 0, 0, 0)
    hours_with_rides = [row[1:] for row in profile if row[3]]
    assert hours_with_rides == [
        (1, 0, 2, 2, 0, 0.5),
        (7, 2, 1, 0, 0, 0.25),
        (7, 23, 1, 0, 1, 0.25),
    ]


def test_speed_excludes_invalid_durations_invalid_coordinates_and_round_trips(run):
    equator_coords = {
        "start_lat": 0.0,
        "start_lng": 180.0,
        "end_lat": 0.0,
        "end_lng": -179.0,
    }
    raw_rides = [
        raw_ride(str(minutes), minutes=minutes, **equator_coords)
        for minutes in (0, 300, 1500, 1500.01)
    ]
    raw_rides += [
        raw_ride("loop", route="AA"),
        raw_ride("no fix", end_lat=0.0, end_lng=0.0),
        raw_ride("off", end_lat=90.5),
    ]
    km_per_degree = 6371 * math.pi / 180
    assert run(ridership.ride_distance_speed, rides_raw=raw_rides) == [
        (
            1,
            "classic_bike",
            2,
            approx(2 * km_per_degree),
            approx(km_per_degree),
            approx(2 * km_per_degree / 30),
        )
    ]


def test_outlier_filter_keeps_negative_durations_and_can_exclude_all_rides(run):
    raw_rides = [
        raw_ride(str(minutes), minutes=minutes) for minutes in (-30, 0, 1500, 1500.02)
    ]
    assert run(
        ridership.ride_outlier_impact,
        rides_raw=[*raw_rides, raw_ride("alone", at("2024-06-30 23:59"), 2000)],
    ) == [
        (1, 2024, 5, 4, 1, 2, 742.51, 490),
        (1, 2024, 6, 1, 1, 0, 2000, None),
    ]


def test_key_violations_count_incomplete_duplicates_and_group_missing_ids(run):
    raw_rides = [raw_ride(ride_id) for ride_id in ("a", "a", "A", "a ", "na", "NA")]
    raw_rides.append(raw_ride("a", end_lat=None, place_id=2, file_month=202407))
    assert run(rides.ride_key_violations, rides_raw=raw_rides) == [
        (None, 1, 1, 202405, 202405),
        ("a", 3, 2, 202405, 202407),
    ]


def test_missing_values_distinguish_nulls_from_markers_and_single_from_multiple_missing_fields(
    run,
):
    raw_rides = [
        raw_ride(None),
        raw_ride("", end_lat=None),
        raw_ride("na", end_lat=math.nan),
        raw_ride(" ", ended_at="soon"),
    ]
    report = run(rides.ride_missing_values, rides_raw=raw_rides)
    assert len(report) == 13 and {row[:1] + row[2:3] for row in report} == {(202405, 4)}
    assert [(row[1], *row[3:]) for row in report if any(row[3:])] == [
        ("end_lat", 1, 1, 1),
        ("ride_id", 1, 1, 1),
    ]


def test_name_variants_list_only_stations_with_multiple_names(run):
    later_start = at("2024-06-01 08:00")
    raw_rides = [
        raw_ride("a"),
        raw_ride("b", later_start),
        raw_ride("c", route="BA", end_station_name="station a "),
    ]
    raw_rides.append(raw_ride("elsewhere", place_id=2, start_station_name="Other"))
    assert run(stations.station_name_variants, rides_raw=raw_rides) == [
        (1, "A", "Station A", 2, START, later_start),
        (1, "A", "station a ", 1, at("2024-05-06 08:10"), at("2024-05-06 08:10")),
    ]


def test_lift_uses_monthly_baseline_and_is_null_without_rides(run):
    payloads = [payload(1, "2024-05-31 20:00", [50] * 5, rain=[0, 0, 10, 10.1, 0])]
    raw_rides = make_rides_at("2024-05-31 20:59", 3) + make_rides_at(
        "2024-05-31 23:00", 5, member_casual="casual"
    )
    assert run(
        demand.ridership_by_comfort, rides_raw=raw_rides, hourly_payloads=payloads
    ) == [
        (1, 2024, 5, 3, 1, 5, 0, 5, 5.0, 2.5),
        (1, 2024, 5, 4, 3, 3, 3, 0, 1.0, 0.5),
        (1, 2024, 6, 4, 1, 0, 0, 0, 0.0, None),
    ]


def test_weather_bands_floor_temperature_and_classify_10mm_rain_as_light(run):
    payloads = [
        payload(
            1, "2024-05-06 00:00", [-0.5, -10, 0, 9.9, 10], rain=[0, 0, 0.1, 10, 10.1]
        )
    ]
    raw_rides = make_rides_at("2024-05-06 02:00", 3, member_casual="casual")
    raw_rides += make_rides_at("2024-05-06 03:00", 1, rideable_type="electric_bike")
    assert run(
        demand.ridership_by_weather_band, rides_raw=raw_rides, hourly_payloads=payloads
    ) == [
        (-10, "dry", 2, 0, 0.0, None, None),
        (0, "light", 2, 4, 2.0, 0.75, 0.25),
        (10, "heavy", 1, 0, 0.0, None, None),
    ]


def test_rolling_average_spans_seven_calendar_days_and_skips_days_without_weather(run):
    payloads = [
        payload(1, "2024-05-01 22:00", [40, 50], rain=[1, 2]),
        payload(2, "2024-05-07 23:00", [60, 70]),
    ]
    raw_rides = make_rides_at(
        "2024-05-01 22:00", 4, member_casual="casual"
    ) + make_rides_at("2024-05-08 00:00", 1)
    assert run(
        demand.daily_ridership_weather,
        rides_raw=raw_rides + make_rides_at("2024-05-04", 9),
        hourly_payloads=payloads,
    ) == [
        (1, date(2024, 5, 1), 2, 4, 4, 50, 40, 45, 50, 3, 4.0),
        (1, date(2024, 5, 7), 1, 0, 0, 60, 60, 60, 50, 0, 2.0),
        (1, date(2024, 5, 8), 1, 1, 0, 70, 70, 70, 50, 0, 0.5),
    ]


def test_correlation_requires_three_full_days_and_nonzero_variance(run):
    temps = [40] * 24 + [60] * 24 + [50] * 24 + [99] * 23
    rain = [2] * 24 + [1] * 24 + [0] * 47
    payloads = [
        payload(1, "2024-05-01", temps, rain=rain),
        payload(2, "2024-05-01", temps[:48], place_id=2),
    ]
    raw_rides = (
        make_rides_at("2024-05-02", 1)
        + make_rides_at("2024-05-03", 2)
        + make_rides_at("2024-05-01", 1, place_id=2)
    )
    assert run(
        demand.ridership_weather_correlation,
        rides_raw=raw_rides,
        hourly_payloads=payloads,
    ) == [
        (1, 3, approx(0.5), None, approx(-1)),
        (2, 2, None, None, None),
    ]


def test_feed_agreement_uses_latest_poll_per_date_even_if_incomplete(run):
    readings = [("08:00", 99, 0), ("08:00", 53, 0), ("08:59", 49, 11)]
    readings += [("08:30", 70, 0), ("08:30", None, 0), ("09:00", 1, 0)]
    polls = [
        poll(seq, make_weather_json(f"2024-05-06 {time}", temp_f=temp, precip_mm=rain))
        for seq, (time, temp, rain) in enumerate(readings)
    ]
    tables = {
        "places": [make_place()],
        "hourly_payloads": [payload(1, "2024-05-06 12:00", [50])],
        "weather_polls": polls,
    }
    assert run(weather.weather_feed_agreement, **tables) == [
        (1, 2, 1.0, 2.0, 8.0, 5.5, 1)
    ]


def test_revisions_distinguish_inserted_updated_and_deleted_hours(run):
    run_times = [START + timedelta(days=day) for day in range(4)]
    readings_per_run = [
        ([50, 50, 50, None], 0),
        ([47, 50, None, 50], 11),
        ([47, 50, None, 50], 11),
        ([47, 50, 80, 50], 11),
    ]
    payloads = [
        payload(i, "2024-05-01", temps, rain=[0, rain, 0, 0], run_at=run_times[i])
        for i, (temps, rain) in enumerate(readings_per_run)
    ]
    assert run(histories.weather_revisions, hourly_reloads=payloads) == [
        (1, run_times[0], 3, 0, 0, None, 0),
        (1, run_times[1], 1, 2, 1, 3.0, 1),
        (1, run_times[3], 1, 0, 0, None, 0),
    ]


def test_spike_differs_by_over_15_degrees_from_both_neighbours_within_two_hours(run):
    temp_by_minute = {
        0: 99,
        30: 50,
        60: 50,
        90: 65,
        120: 50,
        150: 50,
        210: 34.5,
        270: 50,
        300: 50,
        360: 90,
        421: 50,
        450: 99,
    }
    polls = [
        poll(
            1000 - minute,
            make_weather_json(
                f"{START + timedelta(minutes=minute):%Y-%m-%d %H:%M}", temp_f=temp
            ),
        )
        for minute, temp in (temp_by_minute | {200: None}).items()
    ]
    assert run(weather.observation_spikes, weather_polls=polls) == [
        (1, at("2024-05-06 11:30"), 34.5, 50, 50),
        (1, at("2024-05-06 15:01"), 50, 90, 99),
    ]
