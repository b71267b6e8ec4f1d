import calendar
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from pedalcast import schemas
from pedalcast.models import (
    demand_forecast,
    destination,
    duration,
    outlook,
    rider_type,
    sensitivity,
    station_clusters,
)
from pedalcast.plans import demand, hourly
from pedalcast.queries import models as queries
from pedalcast.queries.inputs import DataFolder
from pedalcast.workspace import materialize
from tests import town
from tests.builders import at, cleaned, make_df, make_place, raw_ride, write_folder
from tests.compare import rows_of

CUTOFF = queries.DEFAULT_CUTOFF
AFTER_CUTOFF = at("2024-09-15 12:00")
HOLDOUT_FILTER = "started_at >= TIMESTAMP_NTZ '2024-09-01 00:00:00'"
EDGE_CASE_RIDES = [
    raw_ride(
        "unseen stations", AFTER_CUTOFF, route=("new", "newer"), rideable_type="tandem"
    ),
    raw_ride("unseen place", AFTER_CUTOFF, place_id=9),
    raw_ride(
        "no fix",
        AFTER_CUTOFF,
        route=("home 1", "home 1"),
        start_lat=0.0,
        start_lng=0.0,
        end_lat=float("inf"),
    ),
    raw_ride("unlabelled", at("2024-06-15 12:00"), member_casual="Member"),
    raw_ride("backwards", AFTER_CUTOFF, -3),
    raw_ride(
        "forgotten",
        at("2024-07-01 08:00"),
        900,
        ("home 0", "office 1"),
        end_lat=40.0025,
        end_lng=-74.0,
    ),
    raw_ride(
        "teleported",
        at("2024-07-01 08:00"),
        0.5,
        ("home 5", "office 0"),
        end_lat=40.0625,
        end_lng=-74.0,
    ),
    raw_ride(None, AFTER_CUTOFF),
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    tables = {
        "rides_raw": [*town.rides(), *EDGE_CASE_RIDES],
        "hourly_payloads": [town.weather()],
        "places": [make_place(tz_id="UTC")],
    }
    return DataFolder(spark, write_folder(tmp_path_factory.mktemp("town"), **tables))


@pytest.fixture(scope="module")
def rides(data):
    return materialize(data.rides())


def perturb_holdout_labels(df, holdout_filter, label_col, new_label):
    """Overwrite the holdout labels, then repartition to change the row order and partitioning."""
    return df.withColumn(
        label_col, when(expr(holdout_filter), new_label).otherwise(col(label_col))
    ).repartition(5)


def test_demand_forecast_beats_mean_baseline_without_label_leakage(data):
    demand_df = materialize(data.hourly_demand())
    places_df = data.table("places")
    predictions_df, metrics = demand_forecast.backtest(demand_df, places_df, CUTOFF)
    assert metrics["squared_error"] < 0.4 * metrics["baseline_squared_error"]
    expected = rows_of(predictions_df, "date", "predicted_rides")
    assert len(expected) == 30 * 24 and all(
        0 <= predicted_rides < 100 for _, predicted_rides in expected
    )
    perturbed_df = perturb_holdout_labels(
        demand_df, HOLDOUT_FILTER.replace("started_at", "date"), "total_rides", 500
    )
    assert (
        rows_of(
            demand_forecast.backtest(perturbed_df, places_df, CUTOFF).predictions,
            "date",
            "predicted_rides",
        )
        == expected
    )


def test_duration_model_beats_median_baseline_without_label_leakage(data, rides):
    enriched_df = materialize(
        demand.with_weather(
            rides.filter("duration > 0"), data.hours(), data.table("places")
        )
    )
    predictions_df, metrics = duration.backtest(enriched_df, CUTOFF)
    assert metrics["log_error"] < 0.3 * metrics["baseline_log_error"]
    expected = dict(rows_of(predictions_df, "ride_id", "predicted_duration"))
    assert all(
        0 < expected[ride_id] <= 1500
        for ride_id in ("unseen stations", "unseen place", "no fix")
    )
    perturbed_df = perturb_holdout_labels(enriched_df, HOLDOUT_FILTER, "duration", 99.0)
    assert (
        dict(
            rows_of(
                duration.backtest(perturbed_df, CUTOFF).predictions,
                "ride_id",
                "predicted_duration",
            )
        )
        == expected
    )


def test_rider_type_model_classifies_casual_rides_without_label_leakage(rides):
    predictions_df, metrics = rider_type.backtest(rides, CUTOFF)
    scores = {
        label: np.array(
            rows_of(
                predictions_df.filter(col("member_casual") == label),
                "casual_probability",
            )
        )
        for label in ("casual", "member")
    }
    pairwise_signs = np.sign(scores["casual"] - scores["member"].T)
    assert (
        metrics["area_under_roc"] == pytest.approx((pairwise_signs.mean() + 1) / 2)
        and metrics["area_under_roc"] > 0.9
    )
    expected = dict(rows_of(predictions_df, "ride_id", "casual_probability"))
    assert all(
        0 <= expected[ride_id] <= 1
        for ride_id in (
            "unseen stations",
            "unseen place",
            "no fix",
            "unlabelled",
            "backwards",
        )
    )
    perturbed_df = perturb_holdout_labels(
        rides, HOLDOUT_FILTER, "member_casual", "casual"
    )
    assert (
        dict(
            rows_of(
                rider_type.backtest(perturbed_df, CUTOFF).predictions,
                "ride_id",
                "casual_probability",
            )
        )
        == expected
    )


def test_destination_model_beats_popularity_baseline_without_label_leakage(rides):
    predictions_df, metrics = destination.backtest(rides, CUTOFF)
    assert metrics["hit_rate"] > max(0.6, 2 * metrics["baseline_hit_rate"])
    expected = dict(rows_of(predictions_df, "ride_id", "predicted_stations"))
    assert {
        ride_id for ride_id, stations in expected.items() if len(set(stations)) != 3
    } == {"unseen place"}
    assert expected["unseen place"] == []
    perturbed_df = perturb_holdout_labels(
        rides, HOLDOUT_FILTER, "end_station_id", "elsewhere"
    )
    assert (
        dict(
            rows_of(
                destination.backtest(perturbed_df, CUTOFF).predictions,
                "ride_id",
                "predicted_stations",
            )
        )
        == expected
    )


def test_destination_model_only_predicts_end_stations_seen_in_training(spark):
    rides_df = cleaned(
        spark,
        [raw_ride("earlier", route="AB"), raw_ride("later", AFTER_CUTOFF, route="BA")],
    )
    assert rows_of(destination.backtest(rides_df, CUTOFF).predictions) == [
        ("later", "A", ["B"])
    ]


def test_flags_anomalous_rides(spark, data):
    anomalies = dict(
        rows_of(
            queries.ride_anomaly_scores(spark, data.path).filter(
                "suspicion IS NOT NULL"
            ),
            "ride_id",
            "suspicion",
        )
    )
    assert {
        "forgotten": "too_slow",
        "teleported": "too_quick",
        "backwards": "not_positive",
    }.items() <= anomalies.items()
    assert len(anomalies) < 10


def test_stations_cluster_by_type_regardless_of_partitioning(spark, data, rides):
    clusters = rows_of(
        queries.station_usage_clusters(spark, data.path), "station_id", "cluster"
    )
    type_clusters = {(station.split()[0], cluster) for station, cluster in clusters}
    assert (
        len(clusters) == 3 * town.STATIONS_PER_KIND
        and len(type_clusters) == len({cluster for _, cluster in type_clusters}) == 3
    )
    assert (
        rows_of(
            station_clusters.cluster_stations_by_usage(rides.repartition(5)),
            "station_id",
            "cluster",
        )
        == clusters
    )


def test_cluster_ids_are_contiguous_with_fewer_usage_profiles_than_clusters(spark):
    start_times = {
        "A": at("2024-05-04 12:00"),
        "B": at("2024-05-06 08:00"),
        "C": at("2024-05-06 08:00"),
    }
    raw_rides = [
        raw_ride(f"{station}{i}", start, route=station * 2)
        for station, start in start_times.items()
        for i in range(20)
    ]
    clusters = dict(
        rows_of(
            station_clusters.cluster_stations_by_usage(cleaned(spark, raw_rides)),
            "station_id",
            "cluster",
        )
    )
    assert clusters["B"] == clusters["C"] and set(clusters.values()) == {0, 1}


def test_weather_sensitivity_matches_least_squares_when_solution_is_unique(spark):
    rng = random.Random(1)
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(60)]
    temps, rain_totals = (
        [rng.uniform(0, upper_bound) for _ in days] for upper_bound in (80, 5)
    )
    ride_counts = [
        round(2 * temp - 3 * rain + rng.gauss(100, 9))
        for temp, rain in zip(temps, rain_totals, strict=True)
    ]
    rows_by_place = {
        1: zip(days, temps, rain_totals, ride_counts, strict=True),
        2: zip(days, temps, [0.0] * 60, ride_counts, strict=True),
        3: zip(
            days, temps, [0.1 * temp + 1 for temp in temps], ride_counts, strict=True
        ),
        4: zip(days, temps, rain_totals, [7] * 60, strict=True),
        5: zip(days[:29], temps, rain_totals, ride_counts, strict=False),
    }
    schema = "place_id BIGINT, weather_day DATE, temp_mean DOUBLE, rain_total DOUBLE, total_rides BIGINT"
    daily_df = make_df(
        spark,
        schema,
        [(place_id, *row) for place_id, rows in rows_by_place.items() for row in rows],
    )
    fits = rows_of(sensitivity.weather_sensitivity(daily_df))
    design_matrix = np.column_stack(
        [np.ones(60), temps, rain_totals, [day.weekday() >= 5 for day in days]]
    )
    coefficients, (rss,), _, _ = np.linalg.lstsq(design_matrix, ride_counts)
    assert fits[0] == pytest.approx(
        (1, 60, *coefficients, 1 - rss / (60 * np.var(ride_counts))), rel=1e-9
    )
    assert fits[1:] == [
        (place_id, 60, None, None, None, None, None) for place_id in (2, 3, 4)
    ]


def test_outlook_extrapolates_trend_and_seasonality_even_with_short_history(spark):
    def true_monthly_rides(base_rate, month_index):
        year = 2021 + month_index // 12
        month = month_index % 12 + 1
        trend = 0.15 * month_index / 12
        seasonality = -0.6 * math.cos((month - 1) * math.pi / 6)
        return (
            base_rate
            * calendar.monthrange(year, month)[1]
            * math.exp(trend + seasonality)
        )

    rng = random.Random(2)
    base_rates = {1: 20, 2: 8, 3: 12}
    first_months = {1: 0, 2: 6, 3: 31}
    daily_counts = [
        (
            place_id,
            datetime(2021 + month_index // 12, month_index % 12 + 1, day),
            round(
                true_monthly_rides(base_rate, month_index)
                * rng.lognormvariate(0, 0.1)
                / 2
            ),
        )
        for place_id, base_rate in base_rates.items()
        for month_index in range(first_months[place_id], 36)
        for day in (
            1,
            calendar.monthrange(2021 + month_index // 12, month_index % 12 + 1)[1],
        )
    ]
    rides_df = make_df(
        spark, "place_id BIGINT, started_at TIMESTAMP_NTZ, n INT", daily_counts
    ).selectExpr(
        "*",
        "year(started_at) AS start_year",
        "month(started_at) AS start_month",
        "explode(sequence(1, n))",
    )
    empty_weather_df = hourly.get_latest_hours(
        make_df(spark, schemas.HOURLY_PAYLOADS, [])
    )
    forecasts = rows_of(outlook.ridership_outlook(rides_df, empty_weather_df))
    assert [row[:4] for row in forecasts] == [
        (place_id, 2024, month, month)
        for place_id in base_rates
        for month in range(1, 13)
    ]
    for place_id, _, month, _, predicted, lower, upper in forecasts:
        true_value = true_monthly_rides(base_rates[place_id], 35 + month)
        assert (
            predicted == pytest.approx(true_value, rel=0.12)
            and lower < true_value < upper < 2 * lower
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.hourly_demand_forecast,
        queries.ride_duration_model,
        queries.rider_type_model,
        queries.ride_anomaly_scores,
        queries.ridership_outlook,
    ],
)
@pytest.mark.parametrize(
    "earlier",
    [[], [raw_ride("only", at("2024-07-01 12:00"))]],
    ids=["no ride", "one ride"],
)
def test_models_return_finite_values_with_little_or_no_training_data(
    spark, tmp_path, query, earlier
):
    folder = write_folder(
        tmp_path,
        rides_raw=[*earlier, raw_ride("later", AFTER_CUTOFF)],
        hourly_payloads=[town.weather()],
        places=[make_place()],
    )
    result_df = query(spark, folder)
    double_values = [
        value
        for row in rows_of(
            result_df, *(name for name, dtype in result_df.dtypes if dtype == "double")
        )
        for value in row
    ]
    assert double_values and all(math.isfinite(value) for value in double_values)
