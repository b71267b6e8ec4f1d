import math
import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array_size, col, struct

from pedalcast.functions import geo, numbers, times
from pedalcast.functions.aggregates import safe_corr, exact_mean
from pedalcast.functions.comfort import comfort_index
from pedalcast.functions.missing import MISSING_MARKERS, is_missing, parse_decimal
from tests.builders import at, make_df


def evaluate(spark, schema, rows, column):
    return [row[0] for row in make_df(spark, schema, rows).select(column).collect()]


def apply_to_texts(spark, func, texts):
    results = evaluate(
        spark, "text STRING", [(text,) for text in texts], func(col("text"))
    )
    return dict(zip(texts, results, strict=True))


def test_missing_markers_require_exact_match(spark):
    non_missing = ["na", "none", " ", "NA ", "Null", "0"]
    df = make_df(
        spark,
        "text STRING",
        [(text,) for text in (*MISSING_MARKERS, None, *non_missing)],
    )
    assert sorted(
        row.text for row in df.filter(~is_missing(df.schema, "text")).collect()
    ) == sorted(non_missing)


def test_parse_decimal_accepts_only_decimal_numbers(spark):
    expected = {"1": 1.0, "-74.50": -74.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01}
    expected |= dict.fromkeys(
        [
            " 1",
            "1 ",
            "1\n",
            "1d",
            "0x10",
            "Infinity",
            "NaN",
            "1,5",
            ".",
            "-",
            "1e",
            "١",
            "",
        ]
    )
    assert apply_to_texts(spark, parse_decimal, expected) == expected


def test_parse_ride_time_is_strict(spark):
    expected = {
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
        "2024-03-10 02:30:00.5": at("2024-03-10 02:30:00.5"),
        "2024-01-01 00:00:00.999999999": at("2024-01-01 00:00:00.999999"),
    }
    out_of_range = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    invalid_format = [
        "2024-01-01T10:00:00",
        "2024-01-01 10:00",
        "2024-1-1 10:00:00",
        "01/02/2024 10:00",
    ]
    invalid_suffix = [
        f"2024-01-01 10:00:00{suffix}"
        for suffix in (".", " ", "\n", "Z", ".1234567890")
    ]
    expected |= dict.fromkeys(out_of_range + invalid_format + invalid_suffix)
    assert apply_to_texts(spark, times.parse_ride_time, expected) == expected


def test_parse_minute_is_strict(spark):
    expected = {
        "2024-12-05 15:30": at("2024-12-05 15:30"),
        "2024-12-05 15:30:00": None,
        "2024-12-05 5:30": None,
    }
    assert apply_to_texts(spark, times.parse_minute, expected) == expected


def test_fractional_seconds_are_padded_only_when_missing(spark):
    expected = {
        "2024-01-01 10:00:00": "2024-01-01 10:00:00.000000",
        "2024-01-01 10:00:00.5": "2024-01-01 10:00:00.5",
        None: None,
    }
    assert apply_to_texts(spark, times.pad_fraction, expected) == expected


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    time = col("time")
    columns = struct(
        times.floor_to_hour(time),
        times.format_to_second(time),
        times.from_epoch(times.to_epoch(time)),
        times.seconds_between(times.time_literal(at("2024-03-10 01:30")), time),
    )
    (actual,) = evaluate(
        spark, "time TIMESTAMP_NTZ", [(at("2024-03-10 02:30:15.25"),)], columns
    )
    assert tuple(actual) == (
        at("2024-03-10 02:00"),
        "2024-03-10 02:30:15",
        at("2024-03-10 02:30:15"),
        3615.25,
    )


def test_dst_transitions_use_earlier_offset_and_invalid_timezones_return_null(spark):
    cases = {
        (at("2024-03-10 02:30"), "America/New_York"): at("2024-03-10 07:30"),
        (at("2024-11-03 01:30"), "America/New_York"): at("2024-11-03 05:30"),
        (at("2024-07-01 12:00"), "America/St_Johns"): at("2024-07-01 14:30"),
        (at("2024-07-01 12:00"), "Nowhere/Town"): None,
        (at("2024-07-01 12:00"), ""): None,
        (at("2024-07-01 12:00"), None): None,
    }
    utc_time = times.local_to_utc(
        col("time"), times.valid_timezone_or_null(col("zone"))
    )
    assert evaluate(spark, "time TIMESTAMP_NTZ, zone STRING", cases, utc_time) == list(
        cases.values()
    )


def test_time_grid_end_is_exclusive(spark):
    cases = {
        (0, 7200, 3600): 2,
        (0, 7201, 3600): 3,
        (5, 5, 60): 0,
        (9, 5, 60): 0,
        (0, 9, 0): None,
        (None, 9, 1): None,
    }
    schema = "start BIGINT, end BIGINT, step INT"
    bounds = [col(name) for name in ("start", "end", "step")]
    assert evaluate(spark, schema, cases, times.grid_slots(*bounds)) == list(
        cases.values()
    )
    assert evaluate(spark, schema, cases, array_size(times.time_grid(*bounds))) == list(
        cases.values()
    )
    assert evaluate(
        spark, schema, [(-(2**63), 2**63 - 1, 2**30)], times.grid_slots(*bounds)
    ) == [2**34]


def test_duration_rounding_matches_python_round(spark):
    start = at("2024-06-01 08:00")
    deltas = [timedelta(milliseconds=100 * tenths) for tenths in range(-2_000, 40_000)]
    deltas += [
        timedelta(microseconds=random.Random(seed).randrange(10**13))
        for seed in range(2_000)
    ]
    duration = numbers.round_to_hundredths(
        times.minutes_between(col("start"), col("end"))
    )
    actual = evaluate(
        spark,
        "start TIMESTAMP_NTZ, end TIMESTAMP_NTZ",
        [(start, start + delta) for delta in deltas],
        duration,
    )
    assert actual == [round(delta.total_seconds() / 60, 2) for delta in deltas]


def test_exact_mean_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    groups = {
        key: [rng.randrange(-300, 300) for _ in range(rng.choice([1, 2, 4, 7]))]
        for key in range(300)
    }
    df = make_df(
        spark,
        "key INT, value DOUBLE",
        [(key, value / 100) for key, values in groups.items() for value in values],
    )
    actual = dict(df.groupBy("key").agg(exact_mean(col("value"))).collect())
    for key, values in groups.items():
        assert actual[key] == float(
            (Decimal(sum(values)) / len(values)).quantize(1, ROUND_HALF_UP) / 100
        )


def test_comfort_index_boundary_values(spark):
    cases = {
        (70, 30, 20.1): 3,
        (90, 90, 10.1): 3,
        (None, None, 15): 3,
        (85.1, 81, 10): 1,
        (85, 81, 0): 4,
        (90, 80, 0): 4,
        (60, 39, 10): 2,
        (75, 39, 0): 2,
        (59.9, 39, 0): 4,
        (75.1, 39, 0): 4,
        (70, 40, 0): 4,
        (70, 30, None): 4,
        (None, 30, 0): 4,
    }
    assert evaluate(
        spark, "temp DOUBLE, humidity DOUBLE, rain DOUBLE", cases, comfort_index()
    ) == list(cases.values())


def test_distance_km_returns_great_circle_distance(spark):
    columns = [col(name) for name in "abcd"]
    cases = [
        (0, 0, 0, 90),
        (10, 20, -10, -160),
        (0, 179.5, 0, -179.5),
        (40, -74, 40, -74),
    ]
    actual = evaluate(
        spark,
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE",
        cases,
        geo.distance_km(*columns),
    )
    assert actual == pytest.approx(
        [6371 * math.radians(degrees) for degrees in (90, 180, 1, 0)]
    )


def test_correlation_is_null_for_constant_series(spark):
    df = make_df(
        spark,
        "x DOUBLE, y DOUBLE, flat DOUBLE",
        [(1, 6, 0.3), (2, 4, 0.1 + 0.2), (3, 2, 0.3)],
    )
    actual = df.agg(
        safe_corr(col("x"), col("y")), safe_corr(col("x"), col("flat"))
    ).first()
    assert tuple(actual) == (pytest.approx(-1), None)
