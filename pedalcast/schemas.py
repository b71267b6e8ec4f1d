"""Explicit schemas for the landed feeds and stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _merge_schemas(*schemas: StructType) -> StructType:
    """Merge schemas in order. A duplicate column keeps its first position and takes the last type."""
    return _build_schema(
        **{field.name: field.dataType for schema in schemas for field in schema}
    )


# Rides. Timestamps are local wall-clock times; duration is in minutes.
RIDE_SOURCE = _build_schema(
    ride_id=_TEXT,
    rideable_type=_TEXT,
    started_at=_TEXT,
    ended_at=_TEXT,
    start_station_name=_TEXT,
    start_station_id=_TEXT,
    end_station_name=_TEXT,
    end_station_id=_TEXT,
    start_lat=_DOUBLE,
    start_lng=_DOUBLE,
    end_lat=_DOUBLE,
    end_lng=_DOUBLE,
    member_casual=_TEXT,
)
_LINEAGE_COLUMNS = _build_schema(place_id=_LONG, file_month=_INT)
RIDE_EXTRACT = _merge_schemas(RIDE_SOURCE, _LINEAGE_COLUMNS)
TYPED_RIDE_SOURCE = _merge_schemas(
    RIDE_SOURCE, _build_schema(started_at=_TIME, ended_at=_TIME)
)
DELIVERED_RIDES = _merge_schemas(TYPED_RIDE_SOURCE, _LINEAGE_COLUMNS)
RIDES = _merge_schemas(
    TYPED_RIDE_SOURCE,
    _build_schema(
        start_year=_INT,
        start_month=_INT,
        start_day=_INT,
        duration=_DOUBLE,
        place_id=_LONG,
    ),
)
ARCHIVES = _build_schema(archive_name=_TEXT, zip_bytes=BinaryType())

# Weather. Temperatures are in degrees Fahrenheit, humidity in percent and rain in millimetres.
# `date` is UTC in the hourly tables and local time in the current-weather tables.
MEASURES = ("temp", "temp_feel", "humidity", "rain")
HOURLY_PAYLOADS = _build_schema(
    payload_id=_LONG,
    place_id=_LONG,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    elevation=_DOUBLE,
    timezone=_TEXT,
    utc_offset_seconds=_INT,
    time_start=_LONG,
    time_end=_LONG,
    interval_seconds=_INT,
    variables=ArrayType(ArrayType(_DOUBLE)),
)
POLLS = _build_schema(poll_seq=_LONG, place_id=_LONG, polled_at=_TIME, body=_TEXT)
DOCUMENTS = _build_schema(body=_TEXT)
WEATHER = _merge_schemas(
    _build_schema(place_id=_LONG, date=_TIME),
    _build_schema(**dict.fromkeys(MEASURES, _DOUBLE)),
    _build_schema(year=_INT, month=_INT, day=_INT, hour=_INT),
)
HOURLY_WEATHER = _merge_schemas(
    WEATHER, _build_schema(day_temp_max=_DOUBLE, day_temp_min=_DOUBLE)
)
MERGED_HOURLY_WEATHER = _merge_schemas(HOURLY_WEATHER, _build_schema(payload_id=_LONG))
OBSERVATIONS = _merge_schemas(_build_schema(poll_seq=_LONG), WEATHER)
LOADED_HOURLY_WEATHER = _merge_schemas(HOURLY_WEATHER, _build_schema(run_at=_TIME))
WEATHER_COMFORT = _merge_schemas(OBSERVATIONS, _build_schema(comfort_index=_INT))
LOCATED_OBSERVATIONS = _merge_schemas(
    _build_schema(
        place_id=_LONG,
        location_name=_TEXT,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        tz_id=_TEXT,
    ),
    _build_schema(
        fetched_utc=_TIME,
        observed_utc=_TIME,
        date=_TIME,
        **dict.fromkeys(MEASURES, _DOUBLE),
    ),
)

# SCD Type 2 history tables. Each stored version also has audit columns: an identifying hash and its last update time.
_VALIDITY = _build_schema(valid_from=_TIME, valid_to=_TIME)
_BOOKKEEPING = _build_schema(version_id=_TEXT, updated_at=_TIME)
OBSERVATION_VERSIONS = _merge_schemas(OBSERVATIONS, _VALIDITY)

# Input tables in a data folder, each stored as <name>.parquet.
DATA_FOLDER_SCHEMAS = {
    "places": _build_schema(
        place_id=_LONG,
        place_name=_TEXT,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
        tz_id=_TEXT,
        archive_prefix=_TEXT,
        first_month=_INT,
        last_month=_INT,
    ),
    "rides_raw": RIDE_EXTRACT,
    "ride_archives": _merge_schemas(ARCHIVES, _build_schema(landed_at=_TIME)),
    "ride_reloads": _merge_schemas(
        RIDE_SOURCE, _build_schema(place_id=_LONG, run_at=_TIME)
    ),
    "hourly_payloads": HOURLY_PAYLOADS,
    "hourly_reloads": _merge_schemas(HOURLY_PAYLOADS, _build_schema(run_at=_TIME)),
    "weather_polls": POLLS,
    "weather_stored": _build_schema(
        place_id=_LONG,
        observed_at=_TIME,
        temp_f=_DOUBLE,
        temp_feel=_DOUBLE,
        humidity=_DOUBLE,
        rain=_DOUBLE,
    ),
}

# Streaming output tables.
_RIDER_COUNTS = _build_schema(total_rides=_LONG, member_rides=_LONG, casual_rides=_LONG)
_MONTHLY_MEASURES = _merge_schemas(
    _RIDER_COUNTS,
    _build_schema(
        electric_bike_rides=_LONG,
        docked_bike_rides=_LONG,
        classic_bike_rides=_LONG,
        average_duration=_DOUBLE,
    ),
)
MONTHLY_SUMMARY = _merge_schemas(
    _build_schema(year=_INT, month=_INT), _MONTHLY_MEASURES
)
PLACE_MONTHLY_SUMMARY = _merge_schemas(_build_schema(place_id=_LONG), MONTHLY_SUMMARY)
NOWCASTS = _build_schema(
    poll_seq=_LONG, place_id=_LONG, weather_hour=_TIME, predicted_rides=_DOUBLE
)
DAILY_RIDES_BY_COMFORT = _merge_schemas(
    _build_schema(place_id=_LONG, ride_day=DateType(), comfort_index=_INT),
    _RIDER_COUNTS,
)
OBSERVATION_ROLLUP = _build_schema(
    place_id=_LONG,
    hour_start=_TIME,
    n_observations=_LONG,
    temp_mean=_DOUBLE,
    temp_min=_DOUBLE,
    temp_max=_DOUBLE,
    humidity_mean=_DOUBLE,
    rain_max=_DOUBLE,
)
COMFORT_CHANGES = _build_schema(
    poll_seq=_LONG, place_id=_LONG, date=_TIME, previous_index=_INT, comfort_index=_INT
)
POLL_OUTAGES = _build_schema(
    poll_seq=_LONG,
    place_id=_LONG,
    last_good_at=_TIME,
    recovered_at=_TIME,
    gap_seconds=_LONG,
    rejected_polls=_LONG,
)

# Job metadata and audit tables.
REFRESH_LOG = _build_schema(
    run_at=_TIME,
    summary_rows=_LONG,
    total_rides=_LONG,
    comfort_rows=_LONG,
    check_failures=_LONG,
    passed=BooleanType(),
    ride_versions=_LONG,
    hourly_versions=_LONG,
    current_versions=_LONG,
    open_versions=_LONG,
)
CATALOG = _build_schema(
    layer=_TEXT,
    table_name=_TEXT,
    column_name=_TEXT,
    column_position=_INT,
    data_type=_TEXT,
    n_rows=_LONG,
    n_nulls=_LONG,
)
RESTATEMENTS = _merge_schemas(
    _build_schema(run_at=_TIME, year=_INT, month=_INT, change=_TEXT),
    _MONTHLY_MEASURES,
    _build_schema(total_delta=_LONG),
)

# Standard warehouse tables, keyed by layer and table name.
WAREHOUSE_SCHEMAS = {
    "raw_data": {
        "rides": RIDES,
        "weather_hourly": HOURLY_WEATHER,
        "weather_current": OBSERVATIONS,
    },
    "analytics": {
        "ride_monthly_summary": MONTHLY_SUMMARY,
        "weather_comfort": WEATHER_COMFORT,
    },
    "snapshots": {
        "rides_history": _merge_schemas(RIDES, _VALIDITY, _BOOKKEEPING),
        "weather_hourly_history": _merge_schemas(
            HOURLY_WEATHER, _VALIDITY, _BOOKKEEPING
        ),
        "weather_current_history": _merge_schemas(OBSERVATION_VERSIONS, _BOOKKEEPING),
    },
}
