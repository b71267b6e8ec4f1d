import random
from datetime import timedelta

import pytest

from pedalcast import schemas
from pedalcast.jobs.history import (
    OPEN_PART,
    update_history,
    rebuild_current_weather_history,
    get_version_counts,
)
from pedalcast.operators import history
from pedalcast.operators.quality import DataQualityError
from pedalcast.queries import histories as queries
from pedalcast.sources.formats import JSON_LINES
from pedalcast.sources.landing import Landing
from tests.builders import (
    START,
    at,
    make_weather_json,
    make_df,
    poll,
    raw_ride,
    write_folder,
)
from tests.compare import sort_rows, rows_of

SCHEMA = "key STRING, checked INT, unchecked STRING"
TRACKING = history.ScdConfig(("key",), ("checked",))
RUN_TIMES = [at("2024-03-08 02:30") + timedelta(days=day) for day in range(6)]


def expected_history(extracts):
    closed_versions, open_versions = [], {}
    for run_at, rows in zip(RUN_TIMES, extracts, strict=False):
        rows_by_key = {row[0]: row for row in rows}
        for key, version in list(open_versions.items()):
            if key not in rows_by_key or rows_by_key[key][1] != version[1]:
                closed_versions.append((*open_versions.pop(key), run_at))
        open_versions = {
            key: (*row, run_at) for key, row in rows_by_key.items()
        } | open_versions
    return sort_rows(
        closed_versions + [(*version, None) for version in open_versions.values()]
    )


def test_scd2_handles_inserts_updates_deletes_and_reinserts(spark, table):
    second_extract = [("a", 2, "x"), ("b", 1, "y"), ("d", 5, "x"), ("e", 1, "x")]
    extracts = [
        [("a", 1, "x"), ("b", 1, "x"), ("c", 1, "x"), ("d", None, "x")],
        second_extract,
        *[[*second_extract, ("c", 1, "x")]] * 2,
    ]
    counts = []
    for run_at, rows in zip(RUN_TIMES, extracts, strict=False):
        update_history(table, make_df(spark, SCHEMA, rows), TRACKING, run_at)
        counts.append(get_version_counts(table))
    assert counts == [(4, 4), (7, 4), (8, 5), (8, 5)]
    versions_df = table.read().filter("key IN ('b', 'c')")
    assert rows_of(
        versions_df, "key", "unchecked", "valid_from", "valid_to", "updated_at"
    ) == [
        ("b", "x", RUN_TIMES[0], None, RUN_TIMES[0]),
        ("c", "x", RUN_TIMES[0], RUN_TIMES[1], RUN_TIMES[1]),
        ("c", "x", RUN_TIMES[2], None, RUN_TIMES[2]),
    ]
    assert table.read().select("version_id").distinct().count() == 8


def test_incremental_update_and_full_rebuild_match_reference_implementation(
    spark, table
):
    rng = random.Random(1)
    extracts = [
        [
            (str(key), rng.choice([1, 1, 1, 2, None]), rng.choice("xy"))
            for key in range(80)
            if rng.random() < sample_rate
        ]
        for sample_rate in (0.8, 0.8, 0.8, 0, 0.8, 0.8)
    ]
    for run_at, rows in zip(RUN_TIMES, extracts, strict=True):
        update_history(table, make_df(spark, SCHEMA, rows), TRACKING, run_at)
    all_rows = [
        (*row, run_at)
        for run_at, rows in zip(RUN_TIMES, extracts, strict=True)
        for row in rows
    ]
    schedule = history.build_run_schedule(
        make_df(spark, "run_at TIMESTAMP_NTZ", zip(RUN_TIMES[::-1] * 2))
    )
    assert list(history.iter_run_times(schedule)) == RUN_TIMES
    rebuilt_df = history.rebuild_history(
        make_df(spark, f"{SCHEMA}, run_at TIMESTAMP_NTZ", all_rows), TRACKING, schedule
    )
    assert (
        rows_of(table.read().drop(*history.AUDIT_COLUMNS))
        == rows_of(rebuilt_df)
        == expected_history(extracts)
    )
    assert rows_of(history.as_of(rebuilt_df, RUN_TIMES[1]), "key") == sort_rows(
        row[:1] for row in extracts[1]
    )
    assert history.as_of(rebuilt_df, RUN_TIMES[0] - timedelta(seconds=1)).isEmpty()


def test_update_is_idempotent_and_never_rewrites_closed_versions(spark, table):
    def apply_run(run_index, value):
        update_history(
            table,
            make_df(spark, SCHEMA, [("a", value, "x")]),
            TRACKING,
            RUN_TIMES[run_index],
        )

    apply_run(0, 1)
    apply_run(1, 2)
    version_before = table.version()
    apply_run(1, 3)
    apply_run(0, 4)
    assert table.version() == version_before
    apply_run(2, 5)
    assert all(
        table.version().parts[name] == folder
        for name, folder in version_before.parts.items()
        if name != OPEN_PART
    )


def test_rejects_extract_with_duplicate_keys(spark, table):
    update_history(
        table, make_df(spark, SCHEMA, [("a", 1, "x")]), TRACKING, RUN_TIMES[0]
    )
    with pytest.raises(DataQualityError):
        update_history(
            table,
            make_df(spark, SCHEMA, [("a", 2, "x"), ("a", 3, "x")]),
            TRACKING,
            RUN_TIMES[1],
        )
    assert rows_of(table.read(), "checked", "valid_to") == [(1, None)]


def test_partial_extract_does_not_close_missing_keys(spark, table):
    for run_at, key in zip(RUN_TIMES, "ab", strict=False):
        update_history(
            table,
            make_df(spark, SCHEMA, [(key, 1, "x")]),
            TRACKING,
            run_at,
            close_missing=False,
        )
    assert get_version_counts(table) == (2, 2)


def test_detects_ride_changes_and_stale_values(spark, tmp_path):
    edits_by_ride = {
        "rewritten": [{}, {"started_at": "2024-05-06 08:00:00.000"}, {}, {}],
        "renamed": [
            {},
            {},
            {},
            {
                "end_station_name": "New",
                "rideable_type": "electric_bike",
                "end_lat": 1.0,
            },
        ],
        "incomplete": [{}, {"end_lat": None}, {}, {"end_lat": 1.0}],
        "reverted": [{}, {"member_casual": "casual"}, {}, {}],
        "corrected": [
            {},
            {"start_lat": 1.0, "end_lng": 1.0},
            {"end_lng": 2.0},
            {"start_lat": 1.0, "end_lng": 3.0},
        ],
    }
    rows = [
        raw_ride(ride_id, run_at=RUN_TIMES[i], **edit)
        for ride_id, edits in edits_by_ride.items()
        for i, edit in enumerate(edits)
    ]
    folder = write_folder(tmp_path, ride_reloads=rows)
    changes = rows_of(queries.ride_changes(spark, folder))
    assert [
        row for row in changes if row[0] != RUN_TIMES[0] and row[2] != "unchanged"
    ] == [
        (RUN_TIMES[1], "incomplete", "deleted", None),
        (RUN_TIMES[2], "incomplete", "inserted", None),
        (RUN_TIMES[3], "renamed", "changed", "rideable_type,end_station_name"),
    ]
    assert rows_of(queries.ride_history_stale_values(spark, folder)) == [
        ("corrected", "end_lng", RUN_TIMES[0], RUN_TIMES[1]),
        ("corrected", "start_lat", RUN_TIMES[0], RUN_TIMES[3]),
        ("incomplete", "end_lat", RUN_TIMES[2], RUN_TIMES[3]),
    ]


def test_polls_with_same_timestamp_get_distinct_version_ids(spark, tmp_path, table):
    landing = Landing(spark, str(tmp_path / "landing"), JSON_LINES)
    landing.land(
        make_df(
            spark,
            schemas.POLLS,
            [
                poll(seq, make_weather_json(temp_f=seq % 2), polled_at=START)
                for seq in range(3)
            ],
        )
    )
    for _ in range(2):
        rebuild_current_weather_history(landing, table)
    assert get_version_counts(table) == (3, 1)
    assert len(set(rows_of(table.read(), "version_id"))) == table.read().count() == 3
