import gzip
import json

import pytest

from pedalcast import cli
from tests.builders import (
    archive,
    make_csv_text,
    make_weather_json,
    payload,
    make_place,
    poll,
    raw_ride,
    write_folder,
)
from tests.compare import rows_of


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Write one landing file per feed and return a CLI runner that resolves location names to paths."""
    folder = write_folder(
        tmp_path / "data", places=[make_place()], rides_raw=[raw_ride("a")]
    )
    ride_archive = archive(
        202401, make_csv_text([raw_ride("a"), raw_ride("b"), raw_ride("b")])
    )
    files = {
        f"archives/{ride_archive['archive_name']}": ride_archive["zip_bytes"],
        "payloads/1.json": json.dumps(payload(1, "2024-05-06 12:00", [50])).encode(),
        "polls/1.json": json.dumps(poll(1, make_weather_json()), default=str).encode(),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)

    def run_command(*args, **locations):
        paths = {"places": f"{folder}/places.parquet", "warehouse": warehouse.root}
        return cli.main(
            [
                *args,
                *(
                    f"--{option}={paths.get(name, tmp_path / name)}"
                    for option, name in locations.items()
                ),
            ]
        )

    return run_command


def test_daily_pipeline_end_to_end(run, tmp_path, warehouse):
    def ingest_polls():
        return run(
            "stream",
            "current-weather",
            "--once",
            landing="polls",
            warehouse="warehouse",
            checkpoint="checkpoint",
        )

    assert (
        run(
            "refresh-daily",
            places="places",
            archives="archives",
            payloads="payloads",
            warehouse="warehouse",
        )
        == 0
    )
    assert ingest_polls() == 0
    assert (
        run(
            "refresh-analytics",
            "--run-at=2024-11-01T17:30-04:00",
            warehouse="warehouse",
        )
        == 0
    )
    history_df = warehouse.table("snapshots", "rides_history").read()
    assert rows_of(history_df.selectExpr("ride_id", "string(valid_from)")) == [
        ("a", "2024-11-01 21:30:00")
    ]

    (tmp_path / "polls" / "2.json").write_text(
        json.dumps(poll(2, make_weather_json(None)), default=str)
    )
    ingest_polls()
    assert run("refresh-analytics", warehouse="warehouse") == 1


def test_etl_stages_run_individually(run, warehouse):
    with pytest.raises(FileNotFoundError):
        run("transform-rides", staging="staging")
    run("extract-rides", places="places", landing="archives", staging="staging")
    run("transform-rides", staging="staging")
    run("load-rides", staging="staging", warehouse="warehouse")
    assert rows_of(warehouse.table("raw_data", "rides").read(), "ride_id") == [("a",)]


def test_query_runs_by_name_and_writes_output(spark, run, tmp_path):
    run("query", "ridership_growth", data="data", output="result")
    assert rows_of(
        spark.read.parquet(str(tmp_path / "result")), "year", "month", "total_rides"
    ) == [(2024, 5, 1)]


def test_external_files_are_loaded_and_queryable_by_table_name(run, tmp_path, capsys):
    (tmp_path / "trips.csv.gz").write_bytes(
        gzip.compress(make_csv_text([raw_ride("from elsewhere")]).encode())
    )
    (tmp_path / "now.json").write_text(
        json.dumps(json.loads(make_weather_json()), indent=2)
    )
    assert run("load-csv", files="trips.csv.gz", warehouse="warehouse") == 0
    assert (
        run(
            "ingest-documents",
            places="places",
            landing="now.json",
            warehouse="warehouse",
        )
        == 0
    )
    run("sql", "SELECT ride_id FROM raw_data_delivered_rides", warehouse="warehouse")
    assert "from elsewhere" in capsys.readouterr().out
    run("describe", warehouse="warehouse")
    assert "location_name" in capsys.readouterr().out
