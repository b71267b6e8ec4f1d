"""Test data builders. All rides, stations, documents and archives here are synthetic."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalcast import schemas
from pedalcast.plans import rides as ride_plans

Row = dict[str, Any]

START = datetime(2024, 5, 6, 8)


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def make_df(
    spark: SparkSession,
    schema: StructType | str,
    rows: Iterable[Mapping[str, Any] | Sequence[Any]],
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_folder(folder: Path, **tables: Sequence[Row]) -> str:
    """Write one Parquet file per table to a data folder and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.DATA_FOLDER_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_place(place_id: int = 1, **changes: Any) -> Row:
    location = {"latitude": 40.0, "longitude": -74.0, "tz_id": "America/New_York"}
    feed = {"archive_prefix": "AB", "first_month": 202401, "last_month": 202403}
    return {"place_id": place_id, "place_name": "Town", **location, **feed, **changes}


def raw_ride(
    ride_id: str | None,
    start: datetime = START,
    minutes: float = 10,
    route: Sequence[str] = "AB",
    **changes: Any,
) -> Row:
    """Build a fully populated raw ride record between the two stations in `route`."""
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": str(start),
        "ended_at": str(start + timedelta(minutes=minutes)),
        "start_station_name": f"Station {route[0]}",
        "start_station_id": route[0],
        "end_station_name": f"Station {route[1]}",
        "end_station_id": route[1],
        "start_lat": 40.0,
        "start_lng": -74.0,
        "end_lat": 40.01,
        "end_lng": -74.01,
        "member_casual": "member",
        "place_id": 1,
        "file_month": start.year * 100 + start.month,
        **changes,
    }


def cleaned(spark: SparkSession, raw_rides: Iterable[Row]) -> DataFrame:
    return ride_plans.clean(make_df(spark, schemas.RIDE_EXTRACT, raw_rides))


def payload(
    payload_id: int,
    start: str,
    temps: Sequence[float | None],
    step: int = 3600,
    **changes: Any,
) -> Row:
    """Build a valid weather API response. `humidity`, `temp_feel` and `rain` default to constant series."""
    defaults = {"humidity": 50.0, "temp_feel": 60.0, "rain": 0.0}
    other_series = [
        changes.pop(name, [value] * len(temps)) for name, value in defaults.items()
    ]
    start_epoch = int(at(start).replace(tzinfo=UTC).timestamp())
    time_range = {
        "time_start": start_epoch,
        "time_end": start_epoch + step * len(temps),
        "interval_seconds": step,
    }
    location = {"place_id": 1, "latitude": 40.0, "longitude": -74.0}
    return {
        "payload_id": payload_id,
        **location,
        **time_range,
        "variables": [list(temps), *other_series],
        **changes,
    }


def make_weather_json(
    last_updated: str | None = "2024-12-05 15:30", **changes: Any
) -> str:
    current = {
        "last_updated": last_updated,
        "temp_f": 37.9,
        "feelslike_f": 27.5,
        "humidity": 42,
        "precip_mm": 0.0,
    }
    return json.dumps({"location": {"name": "Town"}, "current": current | changes})


def poll(poll_seq: int, body: str | None, **changes: Any) -> Row:
    """Build a poll record for a feed that is polled every 30 minutes."""
    return {
        "poll_seq": poll_seq,
        "place_id": 1,
        "polled_at": START + timedelta(minutes=30 * poll_seq),
        "body": body,
        **changes,
    }


def make_csv_text(
    rides: Iterable[Row],
    columns: Sequence[str] = tuple(schemas.RIDE_SOURCE.names),
    **dialect: Any,
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", **{"lineterminator": "\n", **dialect}
    )
    writer.writeheader()
    writer.writerows(rides)
    return buffer.getvalue()


def member_name(file_month: int, prefix: str = "AB") -> str:
    return f"{prefix}-{file_month}-bikeshare-tripdata.csv"


def zipped(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for name, data in members.items():
            zip_file.writestr(name, data)
    return buffer.getvalue()


def archive(
    file_month: int, csv_content: str | bytes = "", prefix: str = "AB", **changes: Any
) -> Row:
    """Build a monthly archive record whose ZIP contains a single CSV file with the expected name."""
    name = member_name(file_month, prefix)
    landed_at = datetime(file_month // 100, file_month % 100, 28)
    return {
        "archive_name": f"{name}.zip",
        "zip_bytes": zipped({name: csv_content}),
        "landed_at": landed_at,
        **changes,
    }
