import gzip
import logging
from datetime import date
from pathlib import Path

import pytest

from pedalcast import schemas
from pedalcast.jobs.rides import load_rides, quarantine_rides, transform_rides
from pedalcast.operators.quality import DataQualityError
from pedalcast.plans import ridership, rides
from pedalcast.plans.places import rides_across_clock_changes
from pedalcast.queries.ridership import ride_monthly_summary
from pedalcast.queries.rides import rides_preview, rides_within_duration_limit
from pedalcast.sources.formats import GZIP_CSV
from pedalcast.sources.tables import Table
from tests.builders import at, cleaned, make_df, make_place, raw_ride, write_folder
from tests.compare import rows_of

RAW_RIDES = [
    raw_ride(
        "ordinary",
        at("2021-10-06 18:00"),
        ended_at="2021-10-06 18:50:22",
        rideable_type="electric_bike",
    ),
    raw_ride("repeated", at("2021-10-07 09:00")),
    raw_ride("repeated", at("2021-11-08 09:00"), place_id=2),
    raw_ride("half_copied", at("2021-10-09 10:00"), member_casual="casual"),
    raw_ride(
        "half_copied", at("2021-10-09 10:00"), end_station_id=None, end_lat=float("nan")
    ),
    raw_ride(
        "at_limit",
        at("2021-10-31 23:00"),
        1500,
        rideable_type="docked_bike",
        member_casual="casual",
    ),
    raw_ride("over_limit", at("2021-10-31 23:00"), ended_at="2021-11-02 00:00:01"),
    raw_ride("clock_change", at("2021-11-07 01:55"), -50),
    raw_ride(
        "misspelt",
        at("2024-06-01 08:00:00.100"),
        ended_at="2024-06-01 08:01:01",
        rideable_type="cargo",
        member_casual="Member",
    ),
    raw_ride("bad_time", ended_at="2024-05-06T08:10:00"),
    raw_ride("NULL", started_at="yesterday"),
]


@pytest.fixture
def raw(spark):
    return make_df(spark, schemas.RIDE_EXTRACT, RAW_RIDES)


def test_incomplete_rows_are_dropped_before_duplicate_ids(raw):
    assert dict(rows_of(rides.clean(raw), "ride_id", "duration")) == {
        "ordinary": 50.37,
        "half_copied": 10.0,
        "at_limit": 1500.0,
        "over_limit": 1500.02,
        "clock_change": -50.0,
        "misspelt": 1.01,
    }


def test_monthly_summary_includes_outliers_and_is_sorted(spark, tmp_path):
    summary_df = ride_monthly_summary(
        spark, write_folder(tmp_path, rides_raw=RAW_RIDES[::-1])
    )
    assert summary_df.collect() == [
        (2021, 10, 4, 2, 2, 1, 1, 2, 765.1),
        (2021, 11, 1, 1, 0, 0, 0, 1, -50.0),
        (2024, 6, 1, 0, 0, 0, 0, 0, 1.01),
    ]


def test_duration_limit_view_has_no_lower_bound(spark, tmp_path):
    rides_within_duration_limit(spark, write_folder(tmp_path, rides_raw=RAW_RIDES))
    duration_range_df = spark.sql(
        "SELECT min(duration), max(duration) FROM rides_within_duration_limit"
    )
    assert rows_of(duration_range_df) == [(-50, 1500)]


def test_preview_is_sorted_by_code_point(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        rides_raw=[
            raw_ride(ride_id)
            for ride_id in ["😀", "\uffee", "a", "A", "A", "B", "é", "😁"]
        ],
    )
    assert [ride.ride_id for ride in rides_preview(spark, folder).collect()] == [
        "B",
        "a",
        "é",
        "\uffee",
        "😀",
    ]


def test_transform_reports_row_counts_per_stage(raw, table, caplog):
    with caplog.at_level(logging.INFO, "pedalcast"):
        counts = transform_rides(raw, table)
    assert counts == {"extracted": 11, "complete": 8, "unique": 6, "malformed_time": 1}
    assert "extracted=11, complete=8, unique=6, malformed_time=1" in caplog.text


def test_transform_reports_counts_when_all_rows_are_dropped(spark, table):
    counts = transform_rides(
        make_df(spark, schemas.RIDE_EXTRACT, [raw_ride(None)]), table
    )
    assert counts == {"extracted": 1, "complete": 0, "unique": 0, "malformed_time": 0}


def test_quarantine_stores_full_rows_with_first_rejection_reason(raw, table):
    quarantine_rides(raw, table)
    assert table.read().columns == [
        *schemas.RIDE_EXTRACT.names,
        "reason",
        "column_name",
    ]
    assert rows_of(table.read(), "ride_id", "reason", "column_name") == [
        ("NULL", "missing_value", "ride_id"),
        ("bad_time", "malformed_time", "ended_at"),
        ("half_copied", "missing_value", "end_station_id"),
        ("repeated", "repeated_id", "ride_id"),
        ("repeated", "repeated_id", "ride_id"),
    ]


@pytest.fixture
def handed_over(spark, raw, tmp_path):
    staging_table = Table(spark, str(tmp_path / "cleaned"), GZIP_CSV)
    transform_rides(raw, staging_table)
    return staging_table


def test_transform_and_load_are_idempotent(raw, handed_over, table):
    transform_rides(raw, handed_over)
    assert load_rides(handed_over, table) == load_rides(handed_over, table) == 6
    assert rows_of(table.read()) == rows_of(rides.clean(raw))


@pytest.mark.parametrize(
    ("damage", "error"),
    [("not a number", "FAILED_READ_FILE"), ("40.0", "but 6 were written")],
)
def test_load_fails_on_corrupt_files_and_leaves_table_unchanged(
    handed_over, table, damage, error
):
    load_rides(handed_over, table)
    # Add a synthetic extra file whose record causes either a type error or a row count mismatch.
    record = f"stray,bike,2024-01-01 00:00:00,2024-01-01 00:01:00,a,a,b,b,{damage},1,1,1,member,2024,1,1,1.0,1"
    staging_dir = Path(handed_over.read().inputFiles()[0].removeprefix("file:")).parent
    (staging_dir / "stray.csv.gz").write_bytes(
        gzip.compress(f"{','.join(schemas.RIDES.names)}\n{record}\n".encode())
    )
    with pytest.raises(Exception, match=error):
        load_rides(handed_over, table)
    assert table.read().count() == 6


def test_load_with_duplicate_ids_is_not_published(handed_over, table):
    handed_over.replace(handed_over.read().union(handed_over.read()), n_rows=12)
    with pytest.raises(DataQualityError):
        load_rides(handed_over, table)
    assert not table.exists()


def test_monthly_growth_includes_months_without_rides(spark):
    start_dates = [
        "2023-01-05",
        "2023-01-06",
        "2023-12-01",
        "2024-01-01",
        "2024-01-02",
        "2024-01-03",
    ]
    growth = rows_of(
        ridership.monthly_growth(
            cleaned(spark, [raw_ride(start, at(start)) for start in start_dates])
        )
    )
    assert len(growth) == 13
    assert growth[:3] == [
        (1, 2023, 1, 2, None, None, 2),
        (1, 2023, 2, 0, -1.0, None, 2),
        (1, 2023, 3, 0, None, None, 2),
    ]
    assert growth[-1] == (1, 2024, 1, 3, 2.0, 0.5, 3)


def test_peak_concurrency_handles_midnight_and_back_to_back_rides(spark):
    raw = [
        raw_ride("first", at("2024-05-01 10:00"), 30),
        raw_ride("just after", at("2024-05-01 10:30"), 30),
        raw_ride("over two midnights", at("2024-05-02 23:50"), 1470),
        raw_ride("up to midnight", at("2024-05-02 23:55"), 5),
        raw_ride("alone up to midnight", at("2024-05-10 23:00"), 60),
        raw_ride("backwards", at("2024-05-20 10:00"), -5),
    ]
    assert rows_of(
        ridership.peak_concurrency(cleaned(spark, raw)),
        "ride_day",
        "peak_rides",
        "peak_at",
    ) == [
        (date(2024, 5, 1), 1, at("2024-05-01 10:00")),
        (date(2024, 5, 2), 2, at("2024-05-02 23:55")),
        (date(2024, 5, 3), 1, at("2024-05-03 00:00")),
        (date(2024, 5, 4), 1, at("2024-05-04 00:00")),
        (date(2024, 5, 10), 1, at("2024-05-10 23:00")),
    ]


def test_durations_are_corrected_for_dst_transitions(spark):
    raw = [
        raw_ride("forward", at("2024-03-10 01:55"), 70),
        raw_ride("back", at("2024-11-03 01:55"), -50),
        raw_ride("within the repeated hour", at("2024-11-03 01:10"), 10),
        raw_ride("plainly backwards", at("2024-11-02 12:00"), -5),
    ]
    corrected_df = rides_across_clock_changes(
        cleaned(spark, raw),
        make_df(spark, schemas.DATA_FOLDER_SCHEMAS["places"], [make_place()]),
    )
    assert rows_of(corrected_df, "ride_id", "elapsed_minutes") == [
        ("back", 10),
        ("forward", 10),
    ]
