"""Test that each stream matches its batch plan when interrupted and restarted after every table commit."""

import random
import re
from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from pedalcast import schemas
from pedalcast.jobs import nowcast
from pedalcast.jobs.history import get_version_counts
from pedalcast.operators.history import AUDIT_COLUMNS
from pedalcast.plans import demand, hourly, polls, ridership
from pedalcast.sources.formats import CSV, JSON_LINES, ZIP_FILES
from pedalcast.sources.landing import Landing
from pedalcast.sources.tables import PARTITION_COLUMN, Table
from pedalcast.streaming import rides, weather
from pedalcast.streaming.batches import repartition_by_bucket_and_month
from pedalcast.streaming.replay import replay_feed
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
)
from tests.compare import (
    max_partition_size,
    get_shuffled_or_sorted_columns,
    get_physical_plan,
    rows_of,
    count_scanned_rows,
)
from tests.faults import stopping_once_after_each_table


def random_polls():
    rng = random.Random(1)
    for seq in range(90):
        observed_at = at("2024-12-05 22:00") + timedelta(
            minutes=15 * (seq // 6 + rng.choice([0, 0, 0, -5]))
        )
        valid_json = make_weather_json(
            f"{observed_at:%Y-%m-%d %H:%M}",
            temp_f=rng.choice([70, 70, 50, None]),
            humidity=30,
        )
        yield poll(
            seq,
            rng.choice([valid_json] * 6 + [None, "{}", make_weather_json(None)]),
            place_id=rng.choice([1, 1, 2]),
        )


POLLS = list(random_polls())
POLL_WAVES = [POLLS[:30], POLLS[30:60], POLLS[60:]]

# "twice" is retracted by its second copy and not restored by its third; "pair" is duplicated within the first batch.
RIDE_WAVES = [
    [
        raw_ride("twice", at("2024-01-31 23:30"), 7),
        raw_ride("kept", minutes=10.01),
        raw_ride("pair"),
        raw_ride("pair"),
    ],
    [
        raw_ride("twice", place_id=2),
        raw_ride("kept", end_lat=None),
        raw_ride("late", at("2023-12-01")),
        raw_ride("pair"),
    ],
    [raw_ride("twice"), raw_ride("last", member_casual="casual")],
]


@pytest.fixture
def run_stream(spark, tmp_path):
    """Run a stream over input batches. The second batch is interrupted and replayed once for each table it changes."""

    def run(stream, target, write_batch, batches, file_format=JSON_LINES):
        landing = Landing(spark, str(tmp_path / "landing"), file_format)
        start_query = partial(
            stream, landing, target, str(tmp_path / "checkpoint"), interval=None
        )
        for batch_index, batch in enumerate(batches):
            write_batch(landing, batch)
            if batch_index == 1:
                with stopping_once_after_each_table() as interruptions:
                    while not run_stream_to_completion(start_query):
                        pass
                assert interruptions
            else:
                start_query().awaitTermination()

    return run


def run_stream_to_completion(start_query):
    try:
        start_query().awaitTermination()
    except StreamingQueryException as exc:
        if "Stopped" not in str(exc):
            raise
        return False
    return True


def make_landing_writer(schema):
    return lambda landing, rows: landing.land(
        make_df(landing.spark, schema, rows).coalesce(2)
    )


@pytest.fixture(scope="module")
def parsed(spark):
    return polls.parse(make_df(spark, schemas.POLLS, POLLS))


def test_current_weather_keeps_latest_poll_by_arrival(run_stream, table, parsed):
    run_stream(
        weather.keep_current_weather,
        table,
        make_landing_writer(schemas.POLLS),
        POLL_WAVES,
    )
    assert rows_of(table.read()) == rows_of(
        polls.get_latest_per_place(polls.accepted(parsed)).drop("polled_at")
    )
    assert rows_of(table.companion("rejected_polls").read(), "poll_seq") == rows_of(
        parsed.filter("reason IS NOT NULL"), "poll_seq"
    )


def test_undated_observations_are_added_once(run_stream, table, parsed):
    run_stream(
        weather.keep_observations, table, make_landing_writer(schemas.POLLS), POLL_WAVES
    )
    observations_df = polls.accepted(parsed).drop("polled_at")
    assert rows_of(table.read()) == rows_of(
        polls.get_latest_per_place_and_date(observations_df).union(
            observations_df.filter("date IS NULL")
        )
    )


def test_hourly_rollup_reflects_revisions(run_stream, table, parsed):
    run_stream(
        weather.keep_hourly_rollup,
        table,
        make_landing_writer(schemas.POLLS),
        POLL_WAVES,
    )
    assert rows_of(table.read()) == rows_of(
        polls.hourly_rollup(polls.get_latest_per_place_and_date(polls.accepted(parsed)))
    )


def test_live_pipeline_updates_all_three_tables(run_stream, warehouse, parsed, caplog):
    run_stream(
        weather.keep_current_weather_history,
        warehouse,
        make_landing_writer(schemas.POLLS),
        POLL_WAVES,
    )
    history_table = warehouse.table("snapshots", "weather_polls_history")
    expected_rows = rows_of(polls.versions(polls.accepted(parsed)))
    assert rows_of(history_table.read().drop(*AUDIT_COLUMNS)) == expected_rows
    assert get_version_counts(history_table) == (len(expected_rows), 2)
    current_df = polls.get_latest_per_place(polls.accepted(parsed)).drop("polled_at")
    assert rows_of(
        warehouse.table("analytics", "weather_comfort_live").read()
    ) == rows_of(polls.with_comfort(current_df))
    assert not warehouse.table("analytics", "weather_comfort").exists()
    assert "weather_comfort.date is null" in caplog.text


def test_each_comfort_change_is_appended_once(run_stream, table, parsed):
    run_stream(
        weather.append_comfort_changes,
        table,
        make_landing_writer(schemas.POLLS),
        POLL_WAVES,
    )
    assert rows_of(table.read()) == rows_of(
        polls.comfort_changes(polls.select_comfort_readings(polls.accepted(parsed)))
    )


def test_outage_counts_rejected_polls_across_batches(run_stream, table):
    batches = [
        [poll(0, None), poll(1, make_weather_json()), poll(2, None)],
        [poll(3, "{}"), poll(4, None)],
        [poll(5, make_weather_json()), poll(6, make_weather_json())],
    ]
    run_stream(
        weather.append_poll_outages, table, make_landing_writer(schemas.POLLS), batches
    )
    assert rows_of(table.read(), "poll_seq", "gap_seconds", "rejected_polls") == [
        (5, 7200, 3)
    ]


def test_revision_lowers_daily_max_on_rows_outside_the_batch(run_stream, table):
    batches = [
        [payload(1, "2024-01-31 22:00", [10, 30, 50])],
        [
            payload(2, "2024-01-31 23:00", [20, None]),
            payload(3, "2024-01-31 22:00", [99], variables=None),
        ],
        [payload(4, "2024-02-01 01:00", [40])],
    ]
    run_stream(
        weather.keep_hourly_weather,
        table,
        make_landing_writer(schemas.HOURLY_PAYLOADS),
        batches,
    )
    assert rows_of(table.read(), "temp", "day_temp_max", "payload_id") == [
        (10, 20, 1),
        (20, 20, 2),
        (40, 50, 4),
        (50, 50, 1),
    ]
    assert rows_of(table.companion("invalid_payloads").read(), "payload_id") == [(3,)]


def test_monthly_summary_retracts_duplicate_rides(spark, run_stream, table):
    run_stream(
        rides.keep_monthly_summary,
        table,
        make_landing_writer(schemas.RIDE_EXTRACT),
        RIDE_WAVES,
        CSV,
    )
    assert rows_of(table.read()) == [
        (1, 2023, 12, 1, 1, 0, 0, 0, 1, 10.0),
        (1, 2024, 5, 2, 1, 1, 0, 0, 2, 10.01),
    ]


def test_counts_by_comfort_retract_duplicate_rides(spark, run_stream, table):
    places_df = make_df(spark, schemas.DATA_FOLDER_SCHEMAS["places"], [make_place()])
    payloads = [
        payload(1, "2024-02-01 04:00", [50], rain=[20]),
        payload(2, f"{START:%Y-%m-%d} 12:00", [50]),
    ]
    hourly_df = hourly.get_latest_hours(
        make_df(spark, schemas.HOURLY_PAYLOADS, payloads)
    )
    batches = [*RIDE_WAVES, [raw_ride("month's end", at("2024-01-31 23:30"))]]
    run_stream(
        partial(rides.keep_rides_by_comfort, hourly_df, places_df),
        table,
        make_landing_writer(schemas.RIDE_EXTRACT),
        batches,
    )
    enriched_df = demand.with_weather(
        cleaned(spark, sum(batches, [])), hourly_df, places_df
    )
    expected_df = enriched_df.groupBy(
        "place_id", col("started_at").cast("date"), "comfort_index"
    ).agg(*ridership.ride_counts(bike_types=()))
    assert rows_of(table.read()) == rows_of(expected_df)
    assert rows_of(table.read(), "comfort_index", "total_rides") == [
        (None, 1),
        (3, 1),
        (4, 2),
    ]


def test_archives_are_ingested_incrementally(spark, tmp_path, run_stream, table):
    def write_archives(landing, archives):
        (tmp_path / "landing").mkdir(exist_ok=True)
        for archive_row in archives:
            (tmp_path / "landing" / archive_row["archive_name"]).write_bytes(
                archive_row["zip_bytes"]
            )

    first, second, third = (
        archive(202401 + i, make_csv_text(batch)) for i, batch in enumerate(RIDE_WAVES)
    )
    batches = [
        [first],
        [second, archive(202404, zip_bytes=b"no archive")],
        [third],
        [archive(202312, make_csv_text([raw_ride("kept")]))],
    ]
    places_df = make_df(
        spark, schemas.DATA_FOLDER_SCHEMAS["places"], [make_place(last_month=202406)]
    )
    run_stream(
        partial(rides.keep_rides, places_df), table, write_archives, batches, ZIP_FILES
    )
    assert rows_of(table.read()) == rows_of(cleaned(spark, sum(RIDE_WAVES, [])))
    assert rows_of(
        table.companion("skipped_archives").read(), "file_month", "status"
    ) == [(202404, "corrupt")]


def test_new_checkpoint_fails_instead_of_retracting_reprocessed_rides(
    spark, tmp_path, table
):
    landing = Landing(spark, str(tmp_path / "landing"), CSV)
    landing.land(make_df(spark, schemas.RIDE_EXTRACT, [raw_ride("once")]))
    rides.keep_monthly_summary(
        landing, table, str(tmp_path / "first"), interval=None
    ).awaitTermination()
    with pytest.raises(
        StreamingQueryException, match="not filled from this checkpoint"
    ):
        rides.keep_monthly_summary(
            landing, table, str(tmp_path / "second"), interval=None
        ).awaitTermination()
    assert rows_of(table.read(), "total_rides") == [(1,)]


@pytest.fixture
def feed(spark, tmp_path):
    """Write one batch of rows to the landing zone and run a stream to process it."""
    landing = Landing(spark, str(tmp_path / "landing"), JSON_LINES)

    def process_batch(stream, target, schema, rows):
        landing.land(make_df(spark, schema, rows))
        stream(
            landing, target, str(tmp_path / "checkpoint"), interval=None
        ).awaitTermination()

    return process_batch


@pytest.mark.parametrize(
    "stream", [weather.append_poll_outages, weather.append_comfort_changes]
)
def test_out_of_order_polls_are_rejected(feed, table, stream):
    feed(
        stream,
        table,
        schemas.POLLS,
        [poll(0, make_weather_json()), poll(3, make_weather_json())],
    )
    feed(stream, table, schemas.POLLS, [poll(-1, make_weather_json(), place_id=2)])
    version_before = table.version()
    with pytest.raises(
        StreamingQueryException, match="polls of 1 places landed after later ones"
    ):
        feed(
            stream,
            table,
            schemas.POLLS,
            [poll(1, make_weather_json()), poll(2, make_weather_json())],
        )
    assert table.version() == version_before


@pytest.mark.parametrize(
    ("stream", "schema", "row"),
    [
        (
            weather.keep_hourly_weather,
            schemas.HOURLY_PAYLOADS,
            partial(payload, start="2024-05-06", temps=[50]),
        ),
        (
            rides.keep_monthly_summary,
            schemas.RIDE_EXTRACT,
            lambda ride_id, **overrides: raw_ride(str(ride_id), **overrides),
        ),
    ],
    ids=["hours", "summary"],
)
def test_single_place_batch_does_not_rewrite_other_buckets(
    feed, table, stream, schema, row
):
    feed(stream, table, schema, [row(i, place_id=i) for i in range(12)])
    partitions_before = table.version().parts
    feed(stream, table, schema, [row(99, place_id=1)])
    assert (
        len(partitions_before) > 3
        and len(table.version().parts.items() - partitions_before.items()) == 1
    )


def test_merge_shuffles_and_sorts_existing_hours_once(feed, table):
    merge = partial(feed, weather.keep_hourly_weather, table, schemas.HOURLY_PAYLOADS)
    merge([payload(1, "2024-05-06", [50, 60])])
    with patch.object(
        Table, "_save", autospec=True, side_effect=Table._save
    ) as save_spy:
        merge([payload(2, "2024-05-06", [70])])
    # The writer sorts by the partition column unless the rows are already in that order.
    plan = get_physical_plan(
        save_spy.call_args.args[1].sortWithinPartitions(PARTITION_COLUMN)
    )
    post_union_plan, union_inputs_plan = plan.split("Union", 1)
    assert (post_union_plan.count("Exchange"), post_union_plan.count("Sort [")) == (
        1,
        1,
    )
    assert "partial_max_by" in union_inputs_plan


def test_merge_of_duplicate_late_and_null_place_payloads_matches_batch_plan(
    spark, feed, table
):
    make_payload = partial(payload, start="2024-01-31 22:00")
    batches = [
        [make_payload(9, temps=[])],
        [make_payload(5, temps=[10, 30, 50])] * 2
        + [make_payload(6, temps=[1, 2], place_id=None)],
        [
            make_payload(5, temps=[10, 30, 50]),
            make_payload(2, temps=[99, 99, 99, 40]),
            make_payload(7, temps=[3, None], place_id=None),
        ],
        [make_payload(None, temps=[77] * 5), make_payload(8, temps=[float("nan"), 5])],
    ]
    for batch in batches:
        feed(weather.keep_hourly_weather, table, schemas.HOURLY_PAYLOADS, batch)
    expected_df = hourly.with_derived_columns(
        hourly.get_latest_hours(
            make_df(spark, schemas.HOURLY_PAYLOADS, sum(batches, []))
        )
    )
    assert rows_of(table.read()) == rows_of(
        expected_df, *schemas.MERGED_HOURLY_WEATHER.names
    )
    assert rows_of(table.read(), "payload_id") == [
        (None,),
        (2,),
        (5,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]


@pytest.mark.parametrize("n_buckets", [2, 8])
@pytest.mark.parametrize(
    ("place_id", "month"),
    [("id", "0"), ("1L", "id % 24")],
    ids=["one month", "one place"],
)
def test_repartition_by_bucket_and_month_avoids_skew(
    spark, table, n_buckets, place_id, month
):
    table.replace(spark.range(1), n_buckets=n_buckets)
    df = spark.range(2400).selectExpr(
        f"{place_id} AS place_id", f"add_months(DATE'2024-01-01', {month}) AS date"
    )
    assert (
        max_partition_size(repartition_by_bucket_and_month(table, df, col("date")))
        < 1.2 * 2400 / 8
    )


def test_comfort_scan_is_pruned_to_batch_months(spark, feed, table):
    places_df = make_df(spark, schemas.DATA_FOLDER_SCHEMAS["places"], [make_place()])
    two_year_payloads = [
        payload(i, "2023-01-01", [50.0] * 24 * 730, place_id=i) for i in range(8)
    ]
    comfort_df = rides.materialize_hourly_comfort(
        hourly.get_latest_hours(
            make_df(spark, schemas.HOURLY_PAYLOADS, two_year_payloads)
        ).coalesce(1)
    )
    with patch.object(demand, "with_weather", wraps=demand.with_weather) as join_spy:
        feed(
            partial(rides.keep_rides_by_comfort, comfort_df, places_df),
            table,
            schemas.RIDE_EXTRACT,
            [raw_ride("a")],
        )
    join_input_df = join_spy.call_args.args[1]
    month_index = START.year * 12 + START.month - 1
    assert re.search(rf"_month#\d+ = {month_index}", get_physical_plan(join_input_df))
    assert (
        count_scanned_rows(comfort_df.filter(col("_month") == month_index))
        < comfort_df.count() / 3
    )
    assert not set(join_input_df.columns) & set(schemas.MEASURES)
    assert rows_of(table.read(), "comfort_index", "total_rides") == [(4, 1)]


@pytest.mark.parametrize("stored", [False, True], ids=["plain hours", "stored comfort"])
def test_comfort_of_edge_case_and_late_rides_matches_batch_plan(
    spark, feed, table, stored
):
    place_rows = [
        make_place(1),
        make_place(2, tz_id="Pacific/Auckland"),
        make_place(3, tz_id=None),
    ]
    places_df = make_df(spark, schemas.DATA_FOLDER_SCHEMAS["places"], place_rows)
    rainy_hour = {
        "place_id": 1,
        "date": at("2024-05-06 12:00"),
        "temp": 50.0,
        "rain": 20.0,
    }
    overrides = [
        {"temp": None},
        {"place_id": None},
        {"date": None},
        {"date": at("2020-01-01 04:00")},
    ]
    overrides += [{"place_id": 2, "date": at("2024-02-29 11:00"), "rain": None}]
    hourly_df = make_df(
        spark, schemas.WEATHER, [rainy_hour | override for override in overrides]
    )
    batches = [
        [
            raw_ride("no temp"),
            raw_ride("no place", place_id=None),
            raw_ride("no zone", place_id=3),
            raw_ride("twice"),
        ],
        [raw_ride(None), raw_ride("no time", started_at=None)],
        [
            raw_ride("late", at("2019-12-31 23:30")),
            raw_ride("east", at("2024-03-01"), place_id=2),
            raw_ride("twice"),
        ],
    ]
    stream = partial(
        rides.keep_rides_by_comfort,
        rides.materialize_hourly_comfort(hourly_df) if stored else hourly_df,
        places_df,
    )
    for batch in batches:
        feed(stream, table, schemas.RIDE_EXTRACT, batch)
    expected_df = demand.with_weather(
        cleaned(spark, sum(batches, [])), hourly_df, places_df
    )
    assert rows_of(table.read(), "place_id", "comfort_index") == rows_of(
        expected_df, "place_id", "comfort_index"
    )
    assert rows_of(table.read(), "comfort_index", "total_rides") == [(None, 1)] * 3 + [
        (3, 1),
        (4, 1),
    ]


def test_ledger_join_shuffles_only_the_batch(spark, feed, table, without_broadcasts):
    for batch in RIDE_WAVES[:2]:
        feed(rides.keep_monthly_summary, table, schemas.RIDE_EXTRACT, batch)
    ledger_entries_df = rides.lookup_ledger_entries(
        make_df(spark, schemas.RIDE_EXTRACT, RIDE_WAVES[2]),
        rides.get_ledger_table(table).read(),
    )
    assert get_shuffled_or_sorted_columns(ledger_entries_df) == {"ride_id"}
    assert rows_of(ledger_entries_df, "ride_id", "sign") == [
        ("twice", -1),
        ("twice", 1),
    ]


def test_nowcasts_score_each_dated_observation_once_with_saved_model(
    spark, run_stream, table, parsed
):
    places_df = make_df(
        spark, schemas.DATA_FOLDER_SCHEMAS["places"], [make_place(1), make_place(2)]
    )
    model_table = table.companion("model")
    dates = [at("2024-11-01") + timedelta(hours=hour) for hour in range(24 * 40)]
    hourly_demand = [
        (1, date, 50.0 + date.day, 0.0, 30 * (date.hour == 4)) for date in dates
    ]
    hourly_demand = make_df(
        spark,
        "place_id BIGINT, date TIMESTAMP_NTZ, temp DOUBLE, rain DOUBLE, total_rides BIGINT",
        hourly_demand,
    )
    nowcast.train_model(hourly_demand, places_df, at("2024-12-01"), model_table)
    run_stream(
        partial(weather.append_nowcasts, model_table, places_df),
        table,
        make_landing_writer(schemas.POLLS),
        POLL_WAVES,
    )

    observations_df = polls.accepted(parsed)
    assert rows_of(table.read(), "poll_seq") == rows_of(
        polls.drop_undated(observations_df).filter("place_id = 1"), "poll_seq"
    )
    assert rows_of(table.read()) == rows_of(
        nowcast.predict_demand(
            nowcast.load_model(model_table), observations_df, places_df
        )
    )
    metrics = nowcast.evaluate_predictions(
        table.read(), hourly_demand, model_table
    ).metrics
    assert (
        metrics["squared_error"] < 0.2 * metrics["baseline_squared_error"]
        and model_table.version().number == 1
    )


def test_running_stream_picks_up_new_files_on_trigger_interval(spark, tmp_path, table):
    landing = Landing(spark, str(tmp_path / "landing"), JSON_LINES, files_per_batch=1)
    landing.land(
        make_df(spark, schemas.POLLS, [poll(1, make_weather_json("2024-12-05 15:30"))])
    )
    query = weather.keep_current_weather(
        landing, table, str(tmp_path / "checkpoint"), interval="200 milliseconds"
    )
    try:
        landing.land(
            make_df(
                spark, schemas.POLLS, [poll(2, make_weather_json("2024-12-05 15:00"))]
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(table.read(), "date") == [(at("2024-12-05 15:00"),)]


@pytest.mark.parametrize("waves", [1, 4])
def test_replay_writes_each_row_exactly_once(spark, tmp_path, table, parsed, waves):
    landing = Landing(spark, str(tmp_path / "landing"), JSON_LINES)
    polls_df = make_df(spark, schemas.POLLS, POLLS)
    start_query = partial(
        weather.append_poll_outages,
        landing,
        table,
        str(tmp_path / "checkpoint"),
        interval=None,
    )
    replay_feed(polls_df, col("poll_seq"), landing, start_query, waves)
    assert rows_of(landing.read(schemas.POLLS)) == rows_of(polls_df)
    assert rows_of(table.read()) == rows_of(
        polls.find_outages(polls.compute_poll_intervals(parsed))
    )
