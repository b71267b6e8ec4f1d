from functools import partial

import pytest

from pedalcast import schemas
from pedalcast.jobs import analytics
from pedalcast.jobs.daily import refresh_raw_layer
from pedalcast.jobs.history import get_version_counts
from pedalcast.operators.quality import DataQualityError
from pedalcast.plans import hourly, polls, ridership
from pedalcast.queries.inputs import DataFolder
from pedalcast.queries.refreshes import daily_historical_refresh, warehouse_catalog
from tests.builders import (
    START,
    archive,
    at,
    cleaned,
    make_csv_text,
    make_weather_json,
    make_df,
    payload,
    make_place,
    poll,
    raw_ride,
    write_folder,
)
from tests.compare import rows_of
from tests.faults import Stopped, stopping_at

FIRST = at("2024-11-01 21:30")
SECOND = at("2024-11-02 21:30")
PAYLOADS = [
    payload(1, "2024-01-01 00:00", [1, 2]),
    payload(2, "2024-01-01 00:00", []),
    payload(3, "2024-01-01 00:00", [1], rain=[]),
]
EXPECTED_FEED_SUMMARIES = [
    (1, "rides", 1, 2, 1, 1, START, START),
    (2, "weather_hourly", 2, 1, 2, 1, at("2024-01-01 00:00"), at("2024-01-01 01:00")),
]


@pytest.fixture
def daily(spark, tmp_path, warehouse):
    tables = {
        "places": [make_place()],
        "ride_archives": [archive(202401, make_csv_text([raw_ride("a")]))],
        "hourly_payloads": PAYLOADS,
    }
    data_folder = DataFolder(spark, write_folder(tmp_path / "data", **tables))
    return partial(
        refresh_raw_layer,
        data_folder.table("places"),
        data_folder.landing("ride_archives"),
        data_folder.landing("hourly_payloads"),
        warehouse,
    )


def get_raw_versions(warehouse):
    return [
        warehouse.table("raw_data", name).version().number
        for name in ("rides", "weather_hourly")
    ]


@pytest.mark.parametrize(
    ("failing", "published"),
    [("raw_data/rides", [0, 1]), ("raw_data/weather_hourly", [1, 0])],
)
def test_daily_refresh_retry_reruns_only_failed_step(
    daily, warehouse, failing, published
):
    with stopping_at(failing), pytest.raises(ExceptionGroup) as exc_info:
        daily(FIRST)
    assert exc_info.group_contains(Stopped) and get_raw_versions(warehouse) == published
    assert rows_of(daily(FIRST)) == EXPECTED_FEED_SUMMARIES
    assert get_raw_versions(warehouse) == [1, 1]


def test_next_day_refresh_reruns_both_steps(daily, warehouse):
    assert rows_of(daily(FIRST)) == rows_of(daily(SECOND)) == EXPECTED_FEED_SUMMARIES
    assert get_raw_versions(warehouse) == [2, 2]


def test_unpublished_table_is_reported_as_empty(spark, tmp_path):
    summary_df = daily_historical_refresh(
        spark, write_folder(tmp_path, places=[make_place()], hourly_payloads=PAYLOADS)
    )
    assert rows_of(summary_df) == [
        (1, "rides", 0, 3, 0, 0, None, None),
        EXPECTED_FEED_SUMMARIES[1],
    ]


def load_raw_layer(warehouse, ride_ids, body):
    spark = warehouse.spark
    warehouse.table("raw_data", "rides").replace(
        cleaned(spark, map(raw_ride, ride_ids))
    )
    warehouse.table("raw_data", "weather_hourly").replace(
        hourly.hourly_weather(make_df(spark, schemas.HOURLY_PAYLOADS, PAYLOADS))
    )
    current_weather_df = polls.observations(
        make_df(spark, schemas.POLLS, [poll(1, body)])
    )
    warehouse.table("raw_data", "weather_current").replace(current_weather_df)


def get_history_counts(warehouse):
    return [
        get_version_counts(warehouse.table("snapshots", f"{name}_history"))
        for name in analytics.HISTORY_CONFIGS
    ]


def test_failed_quality_check_publishes_summaries_but_skips_history(warehouse, caplog):
    load_raw_layer(warehouse, "a", make_weather_json())
    assert analytics.refresh_analytics(warehouse, FIRST)
    load_raw_layer(warehouse, "bc", make_weather_json(None))
    assert not analytics.refresh_analytics(warehouse, SECOND)
    assert "weather_comfort.date is null in 1 of 1 rows" in caplog.text
    assert rows_of(
        warehouse.table("analytics", "ride_monthly_summary").read(), "total_rides"
    ) == [(2,)]
    assert get_history_counts(warehouse) == [(1, 1), (2, 2), (1, 1)]


def test_analytics_refresh_retry_does_not_duplicate_versions(warehouse):
    load_raw_layer(warehouse, "a", make_weather_json())
    analytics.refresh_analytics(warehouse, FIRST)
    load_raw_layer(warehouse, "", make_weather_json("2024-12-05 16:00"))
    with stopping_at("rides_history"), pytest.raises(Stopped):
        analytics.refresh_analytics(warehouse, SECOND)
    analytics.refresh_analytics(warehouse, SECOND)
    assert get_history_counts(warehouse) == [(1, 0), (2, 2), (2, 1)]
    assert rows_of(warehouse.table("analytics", "refresh_log").read()) == [
        (FIRST, 1, 1, 1, 0, True, 1, 2, 1, 4),
        (SECOND, 0, 0, 1, 0, True, 1, 2, 2, 3),
    ]


def test_history_uses_validated_snapshot_despite_concurrent_publish(
    spark, warehouse, monkeypatch
):
    def report_then_publish(checks, original_report_checks=analytics.report_checks):
        results = original_report_checks(checks)
        load_raw_layer(warehouse, "bc", make_weather_json(None))
        return results

    load_raw_layer(warehouse, "a", make_weather_json())
    monkeypatch.setattr(analytics, "report_checks", report_then_publish)
    assert analytics.refresh_analytics(warehouse, FIRST)
    assert rows_of(warehouse.table("snapshots", "rides_history").read(), "ride_id") == [
        ("a",)
    ]
    weather_history_df = warehouse.table("snapshots", "weather_current_history").read()
    assert rows_of(weather_history_df, "date") == [(at("2024-12-05 15:30"),)]


def test_no_history_table_is_updated_if_any_fails_validation(warehouse):
    load_raw_layer(warehouse, "a", make_weather_json())
    rides_table = warehouse.table("raw_data", "rides")
    rides_table.replace(rides_table.read().union(rides_table.read()))
    with pytest.raises(DataQualityError):
        analytics.refresh_analytics(warehouse, FIRST)
    assert get_history_counts(warehouse) == [(0, 0)] * 3


def test_replaying_old_run_preserves_its_log_row(warehouse):
    for ride_ids, run_at in [("a", FIRST), ("bc", SECOND), ("def", FIRST)]:
        load_raw_layer(warehouse, ride_ids, make_weather_json())
        assert analytics.refresh_analytics(warehouse, run_at)
    refresh_log_df = warehouse.table("analytics", "refresh_log").read()
    assert rows_of(refresh_log_df, "run_at", "total_rides") == [(FIRST, 1), (SECOND, 2)]


def test_catalog_lists_all_declared_columns_including_empty_tables(spark, tmp_path):
    tables = {
        "rides_raw": [raw_ride("a"), raw_ride("b")],
        "ride_reloads": [raw_ride("a", run_at=FIRST), raw_ride("b", run_at=SECOND)],
        "weather_polls": [
            poll(1, make_weather_json()),
            poll(2, make_weather_json(None)),
            poll(3, None),
        ],
    }
    catalog = {
        row[:3]: row[3:]
        for row in rows_of(warehouse_catalog(spark, write_folder(tmp_path, **tables)))
    }
    assert len(catalog) == 18 + 12 + 11 + 9 + 12 + 20 + 14 + 13
    assert catalog["raw_data", "rides", "started_at"] == (3, "timestamp_ntz", 2, 0)
    assert catalog["raw_data", "weather_hourly", "day_temp_min"] == (12, "double", 0, 0)
    assert catalog["analytics", "ride_monthly_summary", "year"] == (1, "int", 1, 0)
    assert catalog["analytics", "weather_comfort", "date"] == (3, "timestamp_ntz", 2, 1)
    assert catalog["snapshots", "rides_history", "valid_to"] == (
        20,
        "timestamp_ntz",
        2,
        1,
    )
    assert catalog["snapshots", "weather_current_history", "poll_seq"] == (
        1,
        "bigint",
        1,
        0,
    )


def test_restatements_are_idempotent_across_failure_and_rerun(spark, table):
    def make_monthly_summary(*months):
        raw_rides = [
            raw_ride(str(i), at(f"2024-0{month}-01")) for i, month in enumerate(months)
        ]
        return ridership.monthly_summary(cleaned(spark, raw_rides))

    analytics.restate_summary(make_monthly_summary(1, 2, 3), table, FIRST)
    with stopping_at("table"), pytest.raises(Stopped):
        analytics.restate_summary(make_monthly_summary(2, 3, 3, 4), table, SECOND)
    for _ in range(2):
        analytics.restate_summary(make_monthly_summary(2, 3, 3, 4), table, SECOND)
    changes = rows_of(
        table.companion("restatements").read(),
        "run_at",
        "month",
        "change",
        "total_delta",
    )
    assert changes[3:] == [
        (SECOND, 1, "removed", -1),
        (SECOND, 3, "revised", 1),
        (SECOND, 4, "added", 1),
    ]
    assert rows_of(table.read(), "month", "total_rides") == [(2, 1), (3, 2), (4, 1)]
