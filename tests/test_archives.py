import csv
import random
import zipfile

import pytest

from pedalcast import schemas
from pedalcast.jobs.rides import extract_rides, ingest_rides
from pedalcast.queries import rides as queries
from pedalcast.queries import transfers
from pedalcast.queries.streams import stream_archive_ingest
from pedalcast.sources import zip_members
from pedalcast.sources.archives import Publisher, build_month_manifest, read_archives
from pedalcast.sources.formats import CSV, ZIP_FILES
from pedalcast.sources.landing import Landing
from pedalcast.sources.tables import Table
from tests.builders import (
    archive,
    make_csv_text,
    make_df,
    member_name,
    make_place,
    raw_ride,
    write_folder,
    zipped,
)
from tests.compare import sort_rows, rows_of

COLUMNS = schemas.RIDE_SOURCE.names
PLACES_SCHEMA = schemas.DATA_FOLDER_SCHEMAS["places"]
SPECIAL_CHARS_RIDE = raw_ride(
    "awkward", start_station_name=' Quay, "North"\r\n\\ é ', start_station_id="4014.10"
)
FULLY_QUOTED_CSV = make_csv_text(
    [raw_ride("quoted")], quoting=csv.QUOTE_ALL, lineterminator="\r\n"
)
MISSING_VALUES_CSV = make_csv_text(
    [raw_ride("marked", end_lat="north", end_station_id="N/A")]
)


def good(ride_id):
    return make_csv_text([raw_ride(ride_id)])


def make_bad_checksum_archive(file_month):
    content = zipped({member_name(file_month): good("readable")}, zipfile.ZIP_STORED)
    return archive(file_month, zip_bytes=content.replace(b"readable", b"tampered"))


# Synthetic archives, many deliberately corrupted, each with its expected status and row count.
CASES = [
    (
        archive(202301, make_csv_text([SPECIAL_CHARS_RIDE, raw_ride("twice")])),
        "loaded",
        2,
    ),
    (archive(202302, "\ufeff" + FULLY_QUOTED_CSV), "loaded", 1),
    (
        archive(
            202303,
            make_csv_text([raw_ride("twice", fare="3")], ["fare", *reversed(COLUMNS)]),
        ),
        "loaded",
        1,
    ),
    (archive(202304, f"\n{MISSING_VALUES_CSV}\r\n\nshort,bike"), "loaded", 2),
    (archive(202305, make_csv_text([])), "loaded", 0),
    (
        archive(
            202306,
            zip_bytes=zipped(
                {"draft.csv": good("draft"), member_name(202306): good("beside")}
            ),
        ),
        "loaded",
        1,
    ),
    (archive(202307, zip_bytes=b"<html>Not found</html>"), "corrupt", 0),
    (
        archive(202308, zip_bytes=archive(202308, good("cut"))["zip_bytes"][:-30]),
        "corrupt",
        0,
    ),
    (
        archive(
            202309,
            zip_bytes=zipped({f"folder/{member_name(202309)}": good("misplaced")}),
        ),
        "no_member",
        0,
    ),
    (make_bad_checksum_archive(202310), "bad_member", 0),
    (archive(202311, good("latin").encode() + b"caf\xe9\n"), "bad_member", 0),
    (archive(202312, good("open") + 'next,"never closed\n'), "bad_member", 0),
    (archive(202401, good("long") + "," * 13 + "\n"), "bad_member", 0),
    (archive(202402, "\n\n"), "bad_member", 0),
    (
        archive(
            202403,
            make_csv_text(
                [raw_ride("renamed", Ride_Id="7")], ["Ride_Id", *COLUMNS[1:]]
            ),
        ),
        "missing_column",
        0,
    ),
]
UNLISTED_ARCHIVE = archive(202212, good("quoted"))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    archives = [UNLISTED_ARCHIVE, *(case[0] for case in CASES)]
    return write_folder(
        tmp_path_factory.mktemp("archives"),
        places=[make_place(first_month=202301, last_month=202404)],
        ride_archives=archives,
    )


def land_files(spark, path, archives):
    path.mkdir(exist_ok=True)
    for archive_row in archives:
        (path / archive_row["archive_name"]).write_bytes(archive_row["zip_bytes"])
    return Landing(spark, str(path), ZIP_FILES)


def test_manifest_applies_stop_month_only_when_in_range(spark):
    month_ranges = [
        (202110, 202410),
        (202409, 202501),
        (202412, 202501),
        (202411, 202501),
        (202403, 202401),
        (202400, 202403),
        (None, 202403),
    ]
    places = [
        make_place(place_id, first_month=first, last_month=last)
        for place_id, (first, last) in enumerate(month_ranges)
    ]
    manifest = build_month_manifest(
        make_df(spark, PLACES_SCHEMA, [*places, make_place(9, archive_prefix=None)])
    )
    assert rows_of(manifest.groupBy("place_id").count()) == [(0, 37), (1, 2), (2, 2)]
    assert rows_of(
        manifest.filter("file_month IN (202207, 202208)"), "archive_name"
    ) == [
        ("AB-202207-bikshare-tripdata.csv.zip",),
        ("AB-202208-bikeshare-tripdata.csv.zip",),
    ]


def test_manifest_uses_custom_publisher_file_names(spark):
    places = make_df(
        spark,
        PLACES_SCHEMA,
        [make_place(archive_prefix="5%", first_month=202411, last_month=202411)],
    )
    manifest = build_month_manifest(
        places, Publisher("%s_%d.csv", overrides={}, stop_month=None)
    )
    assert rows_of(manifest) == [(1, 202411, "5%_202411.csv.zip", "5%_202411.csv")]


def test_each_archive_gets_first_matching_status(spark, folder):
    expected = [
        (archive_row["archive_name"], status, n_rows)
        for archive_row, status, n_rows in CASES
    ]
    expected.append((f"{member_name(202404)}.zip", "absent", 0))
    assert (
        rows_of(
            queries.archive_load_status(spark, folder),
            "archive_name",
            "status",
            "n_rows",
        )
        == expected
    )
    assert rows_of(
        transfers.skipped_archives(spark, folder), "archive_name", "status"
    ) == [row[:2] for row in expected if row[1] != "loaded"]


@pytest.mark.parametrize("query", [queries.rides_extract, transfers.archive_records])
def test_extracts_records_unchanged_from_valid_archives_only(spark, folder, query):
    short_record = dict.fromkeys(COLUMNS) | {
        "ride_id": "short",
        "rideable_type": "bike",
    }
    rides_by_month = {
        202301: [SPECIAL_CHARS_RIDE, raw_ride("twice")],
        202302: [raw_ride("quoted")],
        202303: [raw_ride("twice")],
        202304: [raw_ride("marked", end_lat=None, end_station_id=None), short_record],
        202306: [raw_ride("beside")],
    }
    expected = [
        (*(ride[name] for name in COLUMNS), 1, month)
        for month, rides in rides_by_month.items()
        for ride in rides
    ]
    assert rows_of(query(spark, folder)) == sort_rows(expected)


@pytest.mark.parametrize("query", [queries.rides_ingest, stream_archive_ingest])
def test_ingest_cleans_and_deduplicates_across_archives(spark, folder, query):
    assert rows_of(query(spark, folder), "ride_id", "start_station_id") == [
        ("awkward", "4014.10"),
        ("beside", "A"),
        ("quoted", "A"),
    ]


def test_schema_drift_reports_nulls_a_union_would_produce(spark, folder):
    drift = {
        row[0]: row[1:] for row in rows_of(queries.archive_schema_drift(spark, folder))
    }
    assert drift["ride_id"] == (True, 6, 202301, 202306, 1, 0, 7)
    assert drift["Ride_Id"] == (False, 1, 202403, 202403, 7, 0, 1)
    assert drift["end_station_id"] == (True, 7, 202301, 202403, 0, 2, 6)
    assert len(drift) == 15 and {sum(counts[-3:]) for counts in drift.values()} == {8}


def test_infers_column_types_per_file(spark, folder):
    types = {
        row[1:3]: row[3:]
        for row in rows_of(queries.archive_column_types(spark, folder))
    }
    assert types[202303, "fare"] == (1, "integer")
    assert types[202301, "end_lat"] == (2, "double")
    assert types[202304, "end_lat"] == (1, "string")
    assert types[202304, "end_station_id"] == types[202305, "ride_id"] == (0, "empty")
    assert len(types) == 7 * 13 + 1


def test_reads_multi_chunk_member_with_duplicate_column(spark, tmp_path):
    n_rides = 2 * zip_members.RECORDS_PER_CHUNK
    lines = make_csv_text(raw_ride(str(i)) for i in range(n_rides)).splitlines()
    text = "\n".join([f"{lines[0]},ride_id", *(f"{line},second" for line in lines[1:])])
    folder = write_folder(
        tmp_path, places=[make_place()], ride_archives=[archive(202401, text)]
    )
    assert rows_of(queries.rides_ingest(spark, folder), "ride_id") == sort_rows(
        (str(i),) for i in range(n_rides)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_bare_carriage_return_in_field(spark, tmp_path, line_end):
    rides = [raw_ride("a"), raw_ride("b", route="CD")]
    text = make_csv_text(rides, lineterminator=line_end).replace(
        "Station A", "Main\rSt"
    )
    folder = write_folder(
        tmp_path, places=[make_place()], ride_archives=[archive(202401, text)]
    )
    assert rows_of(queries.rides_ingest(spark, folder), "start_station_name") == [
        ("Main\rSt",),
        ("Station C",),
    ]


def test_malformed_record_in_later_chunk_skips_whole_archive(
    spark, tmp_path, without_broadcasts
):
    text = make_csv_text(
        raw_ride(str(i)) for i in range(2 * zip_members.RECORDS_PER_CHUNK + 1)
    )
    archives = [archive(202401, text + '"never closed'), archive(202402, good("sound"))]
    folder = write_folder(tmp_path, places=[make_place()], ride_archives=archives)
    assert rows_of(queries.rides_extract(spark, folder), "ride_id") == [("sound",)]


def test_places_with_same_archive_prefix_get_same_rides(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        places=[make_place(1), make_place(2)],
        ride_archives=[archive(202401, good("shared"))],
    )
    assert rows_of(queries.rides_extract(spark, folder), "ride_id", "place_id") == [
        ("shared", 1),
        ("shared", 2),
    ]


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_random_byte_corruption_never_raises_or_partially_loads(compression):
    rng = random.Random(compression)
    valid_zip = zipped(
        {"rides.csv": make_csv_text(raw_ride(str(i)) for i in range(5))}, compression
    )
    for _ in range(1_500):
        corrupted_zip = bytearray(valid_zip)
        corrupted_zip[rng.randrange(len(valid_zip))] = rng.randrange(256)
        (result,) = zip_members.parse_file_in_chunks(
            "rides.csv.zip", bytes(corrupted_zip), None, COLUMNS
        )
        (status,), (n_records,) = result.values()
        assert (status, n_records) in [
            ("loaded", 5),
            ("corrupt", 0),
            ("no_member", 0),
            ("bad_member", 0),
        ]


def test_ingest_reports_skipped_archives_and_is_idempotent(spark, tmp_path, table):
    landing = land_files(
        spark,
        tmp_path / "landing",
        [
            archive(202401, good("one")),
            make_bad_checksum_archive(202402),
            UNLISTED_ARCHIVE,
        ],
    )
    for _ in range(2):
        report = ingest_rides(
            make_df(spark, PLACES_SCHEMA, [make_place()]), landing, table
        )
        assert (report.inputs_loaded, report.inputs_skipped, report.rows["unique"]) == (
            1,
            2,
            1,
        )
        assert rows_of(table.read(), "ride_id") == [("one",)]
        assert rows_of(
            table.companion("skipped_archives").read(), "file_month", "status"
        ) == [
            (202402, "bad_member"),
            (202403, "absent"),
        ]


def test_ignores_archives_not_in_manifest(spark, tmp_path):
    landing = land_files(spark, tmp_path, [archive(202401), UNLISTED_ARCHIVE])
    archives_df = read_archives(
        landing, build_month_manifest(make_df(spark, PLACES_SCHEMA, [make_place()]))
    )
    assert rows_of(archives_df, "archive_name") == [(archive(202401)["archive_name"],)]


def test_nothing_is_published_if_no_archive_loads(spark, tmp_path, table):
    places = make_df(spark, PLACES_SCHEMA, [make_place()])
    extract_table = Table(spark, str(tmp_path / "extract"), CSV)
    ingest_rides(
        places,
        land_files(spark, tmp_path / "sound", [archive(202401, good("kept"))]),
        table,
    )
    corrupt_landing = land_files(
        spark, tmp_path / "damaged", [make_bad_checksum_archive(202401)]
    )
    ingest_rides(places, corrupt_landing, table)
    extract_rides(places, corrupt_landing, extract_table)
    assert rows_of(table.read(), "ride_id") == [("kept",)]
    assert not extract_table.exists()
