import pytest

from pedalcast import schemas
from pedalcast.jobs.weather import ingest_hourly_weather, refresh_hourly_weather
from pedalcast.plans import hourly
from pedalcast.sources.formats import JSON_LINES
from pedalcast.sources.landing import Landing
from tests.builders import at, make_df, payload, make_place
from tests.compare import rows_of

NAN = float("nan")


def make_payloads_df(spark, *rows):
    return make_df(spark, schemas.HOURLY_PAYLOADS, rows)


def test_daily_min_and_max_exclude_incomplete_hours(spark):
    hours_df = hourly.hourly_weather(
        make_payloads_df(
            spark,
            payload(1, "2024-01-01 21:00", [30, 99, 20, 10], rain=[0, None, 0, 0]),
        )
    )
    assert rows_of(hours_df, "day", "hour", "day_temp_max", "day_temp_min") == [
        (1, 21, 30, 20),
        (1, 23, 30, 20),
        (2, 0, 10, 10),
    ]


def test_series_are_mapped_to_columns_by_position(spark):
    response = payload(
        1,
        "2024-01-01 00:00",
        [0],
        variables=[[1], [2], [3], [4], [5, 6]],
        utc_offset_seconds=-18000,
    )
    assert rows_of(
        hourly.hourly_weather(make_payloads_df(spark, response)),
        "date",
        *schemas.MEASURES,
    ) == [(at("2024-01-01"), 1, 3, 2, 4)]


def test_later_payload_overrides_earlier_only_for_complete_hours(spark):
    overlapping_df = make_payloads_df(
        spark,
        payload(9, "2024-01-01 00:00", [NAN, 21]),
        payload(2, "2024-01-01 00:00", [10, 11, 12]),
    )
    assert rows_of(hourly.get_latest_hours(overlapping_df), "temp", "payload_id") == [
        (10, 2),
        (12, 2),
        (21, 9),
    ]


def test_three_year_payload_explodes_to_one_row_per_hour(spark):
    hours_df = hourly.hourly_weather(
        make_payloads_df(spark, payload(1, "2021-10-01 00:00", [50.0] * 27_048))
    )
    assert tuple(hours_df.selectExpr("count(*)", "max(date)").first()) == (
        27_048,
        at("2024-10-31 23:00"),
    )


def test_audit_reports_first_validation_error_per_payload(spark):
    def make_payload(payload_id, **overrides):
        return payload(payload_id, "2024-01-01 00:00", [1, NAN], **overrides)

    payloads_df = make_payloads_df(
        spark,
        make_payload(1),
        make_payload(2, interval_seconds=0, variables=None),
        make_payload(3, time_end=None, longitude=74.0),
        make_payload(4, variables=[[1, 2]] * 3, latitude=NAN, longitude=74.0),
        make_payload(5, variables=[[1, 2], None, [1], [1]], place_id=7),
        make_payload(6, rain=[0], latitude=40.5),
        make_payload(7, time_end=0, variables=[[]] * 4),
    )
    assert rows_of(
        hourly.audit_payloads(
            payloads_df,
            make_df(spark, schemas.DATA_FOLDER_SCHEMAS["places"], [make_place()]),
        )
    ) == [
        (1, 1, "valid", 2, 1, False),
        (2, 1, "bad_grid", None, None, False),
        (3, 1, "bad_grid", None, None, True),
        (4, 1, "missing_series", 2, None, None),
        (5, 7, "missing_series", 2, None, None),
        (6, 1, "length_mismatch", 2, None, False),
        (7, 1, "valid", 0, 0, False),
    ]


def test_short_gaps_are_interpolated_and_long_gaps_stay_null(spark):
    readings = [
        ("2024-01-01 22:30", 10),
        ("2024-01-02 01:00", 20),
        ("2024-01-02 09:00", 0),
        ("2024-01-02 10:00", 0),
    ]
    hours_df = hourly.get_latest_hours(
        make_payloads_df(
            spark,
            *(payload(i, start, [temp]) for i, (start, temp) in enumerate(readings)),
        )
    )
    gaps = rows_of(hourly.fill_gaps(hours_df), "date", "gap_hours", "temp")
    assert gaps[:2] == [
        (at("2024-01-01 23:00"), 2, pytest.approx(12)),
        (at("2024-01-02 00:00"), 2, pytest.approx(16)),
    ]
    assert [gap[1:] for gap in gaps[2:]] == [(7, None)] * 7


def test_daily_summary_breaks_temperature_ties_by_earliest_hour(spark):
    summary_df = hourly.daily_summary(
        hourly.get_latest_hours(
            make_payloads_df(
                spark, payload(1, "2024-01-01 00:00", [5, 9, 0.0, 9, -0.0])
            )
        )
    )
    assert rows_of(summary_df, "hottest_at", "coldest_at") == [
        (at("2024-01-01 01:00"), at("2024-01-01 02:00"))
    ]


def test_ingest_reports_invalid_payloads_and_preserves_table_on_corrupt_file(
    spark, tmp_path, table
):
    landing = Landing(spark, str(tmp_path / "landing"), JSON_LINES)
    landing.land(
        make_payloads_df(
            spark,
            payload(1, "2024-01-01 00:00", [1, NAN, None]),
            payload(2, "2024-01-01 00:00", [1], rain=[]),
        )
    )
    report = ingest_hourly_weather(landing, table)
    assert (report.inputs_loaded, report.inputs_skipped, report.rows) == (
        1,
        1,
        {"extracted": 3, "complete": 1},
    )
    assert rows_of(
        table.companion("invalid_payloads").read(), "payload_id", "status"
    ) == [(2, "length_mismatch")]

    # Intentionally truncated JSON file.
    (tmp_path / "landing" / "cut.json").write_text('{"payload_id": 3, "varia')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest_hourly_weather(landing, table)
    assert table.read().count() == 1


def test_failed_load_retains_previous_rows_for_affected_place_only(spark, table):
    def make_payload(run_at, place_id, temp, **overrides):
        return payload(
            place_id,
            "2024-01-01 00:00",
            [temp],
            place_id=place_id,
            run_at=run_at,
            **overrides,
        )

    first_run = at("2024-02-01")
    second_run = at("2024-02-02")
    initial_payloads = [
        make_payload(first_run, place_id, 10) for place_id in (1, 2, 3, 4)
    ]
    bad_payloads = [
        make_payload(second_run, 2, 20, variables=None),
        make_payload(second_run, 3, None),
        make_payload(second_run, 5, NAN),
    ]
    for payloads in (
        initial_payloads,
        [
            *initial_payloads,
            make_payload(second_run, 1, 20),
            make_payload(second_run, 2, 20),
            *bad_payloads,
        ],
    ):
        refresh_hourly_weather(
            make_df(spark, schemas.DATA_FOLDER_SCHEMAS["hourly_reloads"], payloads),
            table,
        )

    assert table.version().number == 2
    assert rows_of(table.read(), "place_id", "temp", "run_at") == [
        (1, 20, second_run),
        (2, 10, first_run),
        (3, 10, first_run),
        (4, 10, first_run),
    ]
    failed_loads = rows_of(table.companion("failed_loads").read())
    assert failed_loads == [
        (2, second_run, "invalid_payload"),
        (3, second_run, "no_rows"),
        (5, second_run, "no_rows"),
    ]
