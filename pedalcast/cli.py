"""The command line: one command per job, for a scheduler or a person. A failure gives a non-zero exit status."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pedalcast import queries, schemas
from pedalcast.jobs import (
    analytics,
    bulk_load,
    catalog,
    daily,
    history,
    nowcast,
    rides,
    weather,
)
from pedalcast.plans import demand
from pedalcast.session import build_session
from pedalcast.sources import formats
from pedalcast.sources.landing import Landing
from pedalcast.sources.tables import Table
from pedalcast.sources.warehouse import Warehouse
from pedalcast.streaming import rides as ride_streams
from pedalcast.streaming import weather as weather_streams
from pedalcast.streaming.batches import POLL_INTERVAL

FORMATS = {
    "zip": formats.ZIP_FILES,
    "json": formats.JSON_LINES,
    "csv": formats.CSV,
    "parquet": formats.PARQUET,
}

ParsedArgs = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pedalcast").setLevel(logging.INFO)
    return (
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
        or 0
    )


def ingest_rides(spark: SparkSession, args: ParsedArgs) -> None:
    """Refresh raw_data.rides from landed archives."""
    rides.ingest_rides(
        _places(spark, args),
        _get_landing(spark, args),
        _table(spark, args, "raw_data.rides"),
    )


def extract_rides(spark: SparkSession, args: ParsedArgs) -> None:
    """Stage 1 of 3: combine landed archives into CSV."""
    rides.extract_rides(
        _places(spark, args), _get_landing(spark, args), _get_extract_table(spark, args)
    )


def transform_rides(spark: SparkSession, args: ParsedArgs) -> None:
    """Stage 2 of 3: clean the extracted CSV into gzip CSV."""
    rides.transform_rides(
        _get_extract_table(spark, args).read(), _get_cleaned_table(spark, args)
    )


def load_rides(spark: SparkSession, args: ParsedArgs) -> None:
    """Stage 3 of 3: load the cleaned CSV into raw_data.rides."""
    rides.load_rides(
        _get_cleaned_table(spark, args), _table(spark, args, "raw_data.rides")
    )


def load_csv(spark: SparkSession, args: ParsedArgs) -> int:
    """Replace a table by CSV files from elsewhere, bound by position. Files that do not fit are refused whole."""
    schema = (
        StructType.fromDDL(args.schema) if args.schema else schemas.TYPED_RIDE_SOURCE
    )
    target = _table(spark, args, args.table)
    declared = replace(target, schema=target.schema or schema)
    return (
        0
        if bulk_load.load_files(
            bulk_load.read_files(spark, args.files), schema, declared
        ).inputs_loaded
        else 1
    )


def ingest_documents(spark: SparkSession, args: ParsedArgs) -> None:
    """Refresh raw_data.weather_documents from the weather service's own JSON documents, one per file."""
    landing = Landing(spark, args.landing, formats.WHOLE_TEXTS)
    weather.ingest_documents(
        landing, _places(spark, args), _table(spark, args, "raw_data.weather_documents")
    )


def ingest_hourly(spark: SparkSession, args: ParsedArgs) -> None:
    """Refresh raw_data.weather_hourly from landed archive responses."""
    weather.ingest_hourly_weather(
        _get_landing(spark, args), _table(spark, args, "raw_data.weather_hourly")
    )


def merge_polls(spark: SparkSession, args: ParsedArgs) -> None:
    """Merge landed polls into raw_data.weather_merged by place and date."""
    weather.merge_observations(
        _get_landing(spark, args), _table(spark, args, "raw_data.weather_merged")
    )


def rebuild_poll_history(spark: SparkSession, args: ParsedArgs) -> None:
    """Rebuild snapshots.weather_replayed_history from all landed polls."""
    target = _table(spark, args, "snapshots.weather_replayed_history")
    history.rebuild_current_weather_history(_get_landing(spark, args), target)


def refresh_daily(spark: SparkSession, args: ParsedArgs) -> None:
    """Refresh raw_data.rides and then raw_data.weather_hourly. Give the same --run-at to resume."""
    archives = Landing(spark, args.archives, FORMATS[args.format or "zip"])
    payloads = Landing(spark, args.payloads, FORMATS[args.format or "json"])
    warehouse = Warehouse(spark, args.warehouse)
    daily.refresh_raw_layer(
        _places(spark, args), archives, payloads, warehouse, args.run_at
    ).show(truncate=False)


def refresh_analytics(spark: SparkSession, args: ParsedArgs) -> int:
    """Rebuild the summaries, check them and, if they pass, advance the histories."""
    return (
        0
        if analytics.refresh_analytics(Warehouse(spark, args.warehouse), args.run_at)
        else 1
    )


def train_demand(spark: SparkSession, args: ParsedArgs) -> None:
    """Learn analytics.demand_model from the raw layer, for the demand-nowcast stream."""
    places = _places(spark, args)
    model = _table(spark, args, "analytics.demand_model")
    cleaned, hours = (
        _table(spark, args, f"raw_data.{name}").read()
        for name in ("rides", "weather_hourly")
    )
    nowcast.train_model(
        demand.hourly_demand(cleaned, hours, places), places, args.before, model
    )


def describe(spark: SparkSession, args: ParsedArgs) -> None:
    """List the columns of all published tables, with their types and nulls."""
    _output_result(
        catalog.describe_tables(
            Warehouse(catalog.create_catalog_session(spark), args.warehouse)
        ),
        args,
    )


def sql(spark: SparkSession, args: ParsedArgs) -> None:
    """Run a SQL statement over the published tables, which it names as <layer>_<table>."""
    Warehouse(spark, args.warehouse).offer_tables()
    _output_result(spark.sql(args.statement), args)


# Each stream with the table that it keeps, the format in which its feed usually lands, and the tables that it consults.
STREAMS = {
    "current-weather": (
        weather_streams.keep_current_weather,
        "raw_data.weather_current",
        "json",
        (),
    ),
    "observations": (
        weather_streams.keep_observations,
        "raw_data.weather_observations",
        "json",
        (),
    ),
    "weather-history": (weather_streams.keep_current_weather_history, None, "json", ()),
    "hourly-rollup": (
        weather_streams.keep_hourly_rollup,
        "analytics.observation_rollup",
        "json",
        (),
    ),
    "comfort-changes": (
        weather_streams.append_comfort_changes,
        "analytics.comfort_changes",
        "json",
        (),
    ),
    "poll-outages": (
        weather_streams.append_poll_outages,
        "analytics.poll_outages",
        "json",
        (),
    ),
    "demand-nowcast": (
        weather_streams.append_nowcasts,
        "analytics.demand_nowcast",
        "json",
        ("model", "places"),
    ),
    "hourly-weather": (
        weather_streams.keep_hourly_weather,
        "raw_data.weather_hourly_merged",
        "json",
        (),
    ),
    "rides": (ride_streams.keep_rides, "raw_data.rides_merged", "zip", ("places",)),
    "monthly-summary": (
        ride_streams.keep_monthly_summary,
        "analytics.place_monthly_summary",
        "csv",
        (),
    ),
    "rides-by-comfort": (
        ride_streams.keep_rides_by_comfort,
        "analytics.rides_by_comfort",
        "csv",
        ("hours", "places"),
    ),
}


def stream(spark: SparkSession, args: ParsedArgs) -> None:
    """Keep a table current as files land."""
    start, table_name, usual_format, consults = STREAMS[args.name]
    readers = {
        "places": partial(_places, spark, args),
        "hours": _table(spark, args, "raw_data.weather_hourly").read,
        "model": partial(_table, spark, args, "analytics.demand_model"),
    }
    landing = Landing(
        spark, args.landing, FORMATS[args.format or usual_format], args.files_per_batch
    )
    target = (
        _table(spark, args, table_name)
        if table_name
        else Warehouse(spark, args.warehouse)
    )
    consulted = [readers[name]() for name in consults]
    start(
        *consulted,
        landing,
        target,
        args.checkpoint,
        None if args.once else args.interval,
    ).awaitTermination()


def query(spark: SparkSession, args: ParsedArgs) -> None:
    """Run a ready-made query over a data folder, and show or store its result."""
    _output_result(available_queries()[args.name](spark, args.data), args)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function in `pedalcast.queries` that takes a session and a data folder."""
    found = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                found[name] = function
    return found


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pedalcast",
        description="Bike-share and weather data jobs on Apache Spark.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    locations = {
        "places": "Parquet table of the places, with their zones, archive prefixes and month ranges",
        "landing": "folder of landed files",
        "files": "a CSV file, plain, gzip or zipped, or a folder of them",
        "archives": "folder of landed ride archives",
        "payloads": "folder of landed weather responses",
        "staging": "folder in which the stages hand over CSV files",
        "warehouse": "root folder of the tables",
        "checkpoint": "folder in which the stream keeps its progress",
        "data": "data folder with one Parquet table per feed",
    }

    def command(
        run: Callable, *needs: str, **landed_as: str | None
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in needs:
            subparser.add_argument(f"--{name}", required=True, help=locations[name])
        if landed_as:
            subparser.add_argument(
                "--format",
                choices=FORMATS,
                help="format of the landed files",
                **landed_as,
            )
        return subparser

    command(ingest_rides, "places", "landing", "warehouse", default="zip")
    command(extract_rides, "places", "landing", "staging", default="zip")
    command(transform_rides, "staging")
    command(load_rides, "staging", "warehouse")
    bulk = command(load_csv, "files", "warehouse")
    bulk.add_argument(
        "--table",
        default="raw_data.delivered_rides",
        help="<layer>.<table>; default: %(default)s",
    )
    bulk.add_argument(
        "--schema",
        help="the files' columns, such as 'id STRING, km DOUBLE'; default: those of a ride",
    )
    command(ingest_documents, "places", "landing", "warehouse")
    for job in (ingest_hourly, merge_polls, rebuild_poll_history):
        command(job, "landing", "warehouse", default="json")
    daily_refresh = command(
        refresh_daily, "places", "archives", "payloads", "warehouse", default=None
    )
    now = datetime.now(UTC).isoformat()
    for refresh in (daily_refresh, command(refresh_analytics, "warehouse")):
        refresh.add_argument(
            "--run-at",
            type=_utc,
            default=now,
            help="the run's time in ISO form; default: now",
        )
    training = command(train_demand, "places", "warehouse")
    training.add_argument(
        "--before",
        type=_utc,
        default=now,
        help="learn from the hours before this; default: now",
    )

    streams = command(stream, "landing", "warehouse", "checkpoint", default=None)
    streams.add_argument("name", choices=STREAMS)
    streams.add_argument("--places", help=locations["places"])
    streams.add_argument(
        "--interval",
        default=POLL_INTERVAL,
        help="time between batches; default: %(default)s",
    )
    streams.add_argument(
        "--files-per-batch", type=int, help="the most files to take into one batch"
    )
    streams.add_argument(
        "--once", action="store_true", help="take in what has landed, then stop"
    )

    ready_made = command(query, "data")
    ready_made.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    statement = command(sql, "warehouse")
    statement.add_argument("statement")
    for reader in (ready_made, statement, command(describe, "warehouse")):
        reader.add_argument(
            "--output",
            help="new folder for the result as Parquet; default: show the first rows",
        )
        reader.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show; default: %(default)s",
        )
    return parser


def _output_result(result: DataFrame, args: ParsedArgs) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _utc(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _places(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    if not args.places:
        raise SystemExit("pedalcast: this stream needs --places")
    return formats.PARQUET.read(
        spark, args.places, schemas.DATA_FOLDER_SCHEMAS["places"]
    )


def _get_landing(spark: SparkSession, args: ParsedArgs) -> Landing:
    return Landing(spark, args.landing, FORMATS[args.format])


def _table(spark: SparkSession, args: ParsedArgs, name: str) -> Table:
    return Warehouse(spark, args.warehouse).table(*name.split("."))


def _get_extract_table(spark: SparkSession, args: ParsedArgs) -> Table:
    return Table(spark, f"{args.staging}/extract", formats.CSV)


def _get_cleaned_table(spark: SparkSession, args: ParsedArgs) -> Table:
    return Table(spark, f"{args.staging}/cleaned", formats.GZIP_CSV)
