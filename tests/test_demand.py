from pedalcast import schemas
from pedalcast.plans import demand, feeds, hourly, polls
from tests.builders import (
    at,
    cleaned,
    make_weather_json,
    make_df,
    payload,
    make_place,
    poll,
    raw_ride,
)
from tests.compare import rows_of


def places(spark, *rows):
    return make_df(spark, schemas.DATA_FOLDER_SCHEMAS["places"], rows)


def hours(spark, *payloads):
    return hourly.get_latest_hours(make_df(spark, schemas.HOURLY_PAYLOADS, payloads))


def observations(spark, *rows):
    return polls.observations(make_df(spark, schemas.POLLS, rows))


def test_weather_join_keeps_rides_with_missing_timezone_or_weather(spark):
    ambiguous_time = at("2024-11-03 01:30")
    rides_df = cleaned(
        spark,
        [
            raw_ride(str(place_id), ambiguous_time, place_id=place_id)
            for place_id in (1, 2, 3, 4)
        ],
    )
    places_df = places(
        spark,
        make_place(1),
        make_place(2, tz_id="America/St_Johns"),
        make_place(3, tz_id="Nowhere"),
    )
    enriched_df = demand.with_weather(
        rides_df, hours(spark, payload(1, "2024-11-03 05:00", [41, 42])), places_df
    )
    assert rows_of(
        enriched_df, "place_id", "weather_hour", "temp", "comfort_index"
    ) == [
        (1, at("2024-11-03 05:00"), 41, 4),
        (2, at("2024-11-03 04:00"), None, None),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_place_with_invalid_timezone_keeps_zero_demand_hours(spark):
    weather_df = hours(
        spark,
        payload(1, "2024-05-06 08:00", [50]),
        payload(2, "2024-05-06 08:00", [50], place_id=2),
    )
    demand_df = demand.hourly_demand(
        cleaned(spark, [raw_ride("a")]),
        weather_df,
        places(spark, make_place(tz_id="Nowhere"), make_place(2)),
    )
    assert rows_of(demand_df, "place_id", "total_rides") == [(1, 0)]


def test_observation_is_valid_for_exactly_one_hour(spark):
    observations_df = observations(
        spark,
        poll(3, make_weather_json("2024-05-06 08:45")),
        poll(1, make_weather_json("2024-05-06 08:45")),
        poll(5, make_weather_json("2024-05-06 08:15")),
    )
    start_times = ["08:14:59", "08:15:00", "08:44:59.9", "09:45:00", "09:45:00.001"]
    rides_df = cleaned(
        spark, [raw_ride(start, at(f"2024-05-06 {start}")) for start in start_times]
    )
    assert rows_of(
        demand.with_latest_observation(rides_df, observations_df), "ride_id", "poll_seq"
    ) == [
        ("08:15:00", 5),
        ("08:44:59.9", 5),
        ("09:45:00", 3),
    ]


def test_rain_spells_span_midnight_and_split_on_dry_or_missing_hours(spark):
    weather_df = hours(
        spark,
        payload(1, "2024-04-23 23:00", [50] * 4),
        payload(2, "2024-04-30 23:00", [50] * 7, rain=[1, 2, 0, 1, 1, None, 4]),
    )
    rides_df = cleaned(
        spark,
        [
            raw_ride("earlier", at("2024-04-24 00:10")),
            raw_ride("wet", at("2024-05-01 02:10")),
        ],
    )
    spells_df = demand.find_rain_spells(
        demand.hourly_demand(
            rides_df, weather_df, places(spark, make_place(tz_id="UTC"))
        )
    )
    assert rows_of(spells_df.drop("place_id", "last_hour")) == [
        (at("2024-04-30 23:00"), 2, 3.0, 0, 1),
        (at("2024-05-01 02:00"), 2, 2.0, 1, None),
        (at("2024-05-01 05:00"), 1, 4.0, 0, None),
    ]


def test_dry_row_between_consecutive_wet_hours_splits_rain_spell(spark):
    weather_df = hours(
        spark, payload(1, "2024-05-06 10:00", [50] * 3, step=1800, rain=[1, 0, 2])
    )
    spells_df = demand.find_rain_spells(
        demand.hourly_demand(
            cleaned(spark, [raw_ride("a")]), weather_df, places(spark, make_place())
        )
    )
    assert rows_of(spells_df, "first_hour", "n_hours") == [
        (at("2024-05-06 10:00"), 1),
        (at("2024-05-06 11:00"), 1),
    ]


def test_rain_spell_can_span_many_buckets(spark):
    weather_df = hours(
        spark, payload(1, "2024-01-01 00:00", [50] * 2_000, rain=[1] * 2_000)
    )
    spells_df = demand.find_rain_spells(
        demand.hourly_demand(
            cleaned(spark, [raw_ride("a")]), weather_df, places(spark, make_place())
        )
    )
    assert rows_of(spells_df, "n_hours") == [(2_000,)]


def test_live_rows_extend_archive_without_backfilling_gaps(spark):
    archive_df = hours(spark, payload(1, "2024-03-10 04:00", [1, None, 3]))
    local_times = ["00:00", "01:00", "03:30", "02:30"]
    live_df = observations(
        spark,
        *(
            poll(seq, make_weather_json(f"2024-03-10 {time}", temp_f=10 + seq))
            for seq, time in enumerate(local_times)
        ),
    )
    assert rows_of(
        feeds.build_weather_timeline(archive_df, live_df, places(spark, make_place())),
        "date_utc",
        "source",
        "temp",
    ) == [
        (at("2024-03-10 04:00"), "archive", 1),
        (at("2024-03-10 06:00"), "archive", 3),
        (at("2024-03-10 07:30"), "live", 13),
    ]
