import gzip
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from pedalcast import schemas
from pedalcast.jobs.bulk_load import load_files, read_files
from pedalcast.queries.rides import rides_external_load
from pedalcast.sources.tables import SchemaMismatchError
from tests.builders import (
    START,
    archive,
    at,
    make_csv_text,
    make_place,
    raw_ride,
    write_folder,
    zipped,
)
from tests.compare import rows_of
from tests.faults import Stopped, stopping_at

SCHEMA = (
    StructType()
    .add("id", "string")
    .add("seen", "timestamp_ntz")
    .add("km", "double")
    .add("n", "integer")
)
VALID_LINE = "sound,2024-05-06 08:00:00,1,1\n"

# Synthetic input files. The last seven are deliberately malformed, with the defect following any valid record.
FILES = {
    "plain.csv": b'\xef\xbb\xbfany,header\r\n" a,""b""",2024-05-06 08:00:00.123456789,-1e2,+3\r\n\r\nNA,,null,N/A',
    "deeper/packed.csv.gz": gzip.compress(f"h\n{VALID_LINE}{VALID_LINE}".encode()),
    "zipped.csv.zip": zipped({"zipped.csv": "only,a,header"}),
    "short.csv": f"h\n{VALID_LINE}a,,1\n".encode(),
    "long.csv": f"h\n{VALID_LINE}a,,1,1,\n".encode(),
    "no_such_day.csv": f"h\n{VALID_LINE}a,2024-02-30 08:00:00,1,1\n".encode(),
    "padded.csv": f"h\n{VALID_LINE}a,, 1,1\n".encode(),
    "fraction.csv": f"h\n{VALID_LINE}a,,1,1.5\n".encode(),
    "latin.csv": f"h\n{VALID_LINE}caf\xe9,,1,1\n".encode("latin-1"),
    "cut.csv.gz": gzip.compress(f"h\n{VALID_LINE}".encode())[:-5],
}


def write_and_read_files(spark, folder, *names):
    for name in names:
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(FILES[name])
    return read_files(spark, str(folder))


def test_loads_columns_by_position_and_rejects_malformed_files_entirely(
    spark, tmp_path, table
):
    files = write_and_read_files(spark, tmp_path / "files", *FILES)
    for _ in range(2):
        report = load_files(files, SCHEMA, table)
    assert (report.inputs_loaded, report.inputs_skipped, report.rows) == (
        3,
        7,
        {"loaded": 4},
    )
    assert rows_of(table.read()) == [
        (None, None, None, None),
        (' a,"b"', at("2024-05-06 08:00:00.123456"), -100, 3),
        *[("sound", START, 1, 1)] * 2,
    ]
    rejected_df = table.companion("refused_files").read()
    assert rows_of(
        rejected_df.selectExpr(
            "substring_index(file_name, '/', -1) AS name", "reason", "column_name"
        )
    ) == [
        ("cut.csv.gz", "unreadable", None),
        ("fraction.csv", "bad_value", "n"),
        ("latin.csv", "unreadable", None),
        ("long.csv", "field_count", None),
        ("no_such_day.csv", "bad_value", "seen"),
        ("padded.csv", "bad_value", "km"),
        ("short.csv", "field_count", None),
    ]


def test_table_is_unchanged_after_interruption_schema_mismatch_or_rejected_load(
    spark, tmp_path, table
):
    write_and_read_files(spark, tmp_path / "first", "plain.csv", "short.csv")
    load_files(read_files(spark, str(tmp_path / "first" / "plain.csv")), SCHEMA, table)
    initial_version = table.version()
    valid_files = write_and_read_files(spark, tmp_path / "second", "zipped.csv.zip")
    with stopping_at("table"), pytest.raises(Stopped):
        load_files(valid_files, SCHEMA, table)
    with pytest.raises(SchemaMismatchError):
        load_files(valid_files, SCHEMA, replace(table, schema=schemas.RIDES))
    assert not load_files(
        write_and_read_files(spark, tmp_path / "third", "long.csv"), SCHEMA, table
    ).inputs_loaded
    assert table.version() == initial_version and table.read().count() == 2


def test_external_load_ignores_header_names_and_does_not_clean_rides(spark, tmp_path):
    columns = schemas.RIDE_SOURCE.names
    archives = [
        archive(
            202401,
            make_csv_text([raw_ride("twice"), raw_ride("twice", end_lat=None)]).replace(
                "ride_id", "Trip"
            ),
        ),
        archive(202402, make_csv_text([raw_ride("reordered")], columns[::-1])),
        archive(202404, make_csv_text([raw_ride("not asked for")])),
    ]
    loaded_df = rides_external_load(
        spark, write_folder(tmp_path, places=[make_place()], ride_archives=archives)
    )
    assert loaded_df.dtypes == [
        (column.name, column.dataType.simpleString())
        for column in schemas.DELIVERED_RIDES
    ]
    assert rows_of(
        loaded_df, "ride_id", "started_at", "end_lat", "place_id", "file_month"
    ) == [
        ("twice", START, None, 1, 202401),
        ("twice", START, 40.01, 1, 202401),
    ]
