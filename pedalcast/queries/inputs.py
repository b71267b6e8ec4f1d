"""Readers for a data folder's tables, and base DataFrames shared by the queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pedalcast import schemas
from pedalcast.plans import demand, hourly, polls, rides
from pedalcast.session import ensure_shared_folder
from pedalcast.sources.archives import build_month_manifest
from pedalcast.sources.formats import PARQUET, FileFormat
from pedalcast.sources.landing import Landing
from pedalcast.sources.tables import Table
from pedalcast.sources.warehouse import Warehouse
from pedalcast.workspace import new_scratch_path


@dataclass(frozen=True)
class DataFolder:
    """A folder containing the tables defined in `schemas.DATA_FOLDER_SCHEMAS`."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        ensure_shared_folder(self.spark)

    def landing(self, name: str) -> Landing:
        """Return a table as a landing zone for use as job input."""
        return Landing(self.spark, f"{self.path}/{name}.parquet", PARQUET)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without transforming it."""
        return self.landing(name).read(schemas.DATA_FOLDER_SCHEMAS[name])

    def archives(self) -> tuple[DataFrame, DataFrame]:
        """Return the manifest of expected archives and the archives that have landed."""
        return build_month_manifest(self.table("places")), self.landing(
            "ride_archives"
        ).read(schemas.ARCHIVES)

    def payloads(self) -> DataFrame:
        """Read the raw responses from the weather archive."""
        return self.landing("hourly_payloads").read(schemas.HOURLY_PAYLOADS)

    def polls(self) -> DataFrame:
        """Read the raw polls of the live weather feed."""
        return self.landing("weather_polls").read(schemas.POLLS)

    def rides(self) -> DataFrame:
        """Return the cleaned rides from the raw extract."""
        return rides.clean(self.table("rides_raw"))

    def hours(self) -> DataFrame:
        """Return the latest weather measures for each place and UTC hour."""
        return hourly.get_latest_hours(self.payloads())

    def observations(self) -> DataFrame:
        """Return one weather observation per valid poll."""
        return polls.observations(self.polls())

    def hourly_demand(self) -> DataFrame:
        """Return hourly weather and ride counts for the places that have rides."""
        return demand.hourly_demand(self.rides(), self.hours(), self.table("places"))


def create_temp_table(
    spark: SparkSession, name: str, file_format: FileFormat = PARQUET
) -> Table:
    """Create an unpublished temporary table in the shared folder."""
    return Table(
        spark, new_scratch_path(ensure_shared_folder(spark), name), file_format
    )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse in the shared folder."""
    return Warehouse(spark, new_scratch_path(ensure_shared_folder(spark), "warehouse"))


def create_temp_landing(spark: SparkSession, file_format: FileFormat) -> Landing:
    """Create an empty temporary landing zone in the shared folder."""
    return Landing(
        spark, new_scratch_path(ensure_shared_folder(spark), "landing"), file_format
    )
