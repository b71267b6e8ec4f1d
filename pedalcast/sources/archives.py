"""Manifest generation and readers for the monthly trip archives."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    format_string,
    lit,
    pmod,
    sequence,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pedalcast import schemas
from pedalcast.functions.times import to_month_index, from_month_index
from pedalcast.sources import zip_members
from pedalcast.sources.formats import ZIP_FILES
from pedalcast.sources.landing import Landing

cloudpickle.register_pickle_by_value(zip_members)

SKIP_REASONS = ("absent", "corrupt", "no_member", "bad_member", "missing_column")

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# Archive names are hashed into this many buckets to bound the broadcast size regardless of manifest length.
_NAME_HASH_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Publisher:
    """A source's naming convention for monthly files, and the month at which extraction stops.

    Templates take the place's prefix and the month as yyyyMM. The default override handles one misspelt file name.
    """

    template: str = "%s-%d-bikeshare-tripdata.csv"
    overrides: Mapping[int, str] = field(
        default_factory=lambda: {202207: "%s-%d-bikshare-tripdata.csv"}
    )
    stop_month: int | None = 202411

    def member_name(self, prefix: Column, file_month: Column) -> Column:
        """Return the name of the CSV file inside a month's archive."""
        override_cols = [
            when(file_month == month, format_string(template, prefix, file_month))
            for month, template in self.overrides.items()
        ]
        return coalesce(
            *override_cols, format_string(self.template, prefix, file_month)
        )

    def archive_name(self, prefix: Column, file_month: Column) -> Column:
        """Return the file name of a month's archive."""
        return concat(self.member_name(prefix, file_month), lit(".zip"))


DEFAULT_PUBLISHER = Publisher()


def build_month_manifest(
    month_ranges_df: DataFrame, publisher: Publisher = DEFAULT_PUBLISHER
) -> DataFrame:
    """Build one row per place and month to extract, from `place_id`, `archive_prefix`, `first_month` and `last_month`.

    Both bounds are inclusive. A range that contains the publisher's stop month ends at the preceding month.
    """
    first_index = _parse_yyyymm(col("first_month"))
    last_index = _parse_yyyymm(col("last_month"))
    stop_index = _parse_yyyymm(lit(publisher.stop_month).cast("int"))
    end_index = when(
        stop_index.between(first_index, last_index), stop_index - 1
    ).otherwise(last_index)
    prefix = col("archive_prefix")
    file_month = col("file_month")
    return (
        month_ranges_df.where(prefix.isNotNull())
        .select(
            "place_id",
            prefix,
            explode(
                when(first_index <= end_index, sequence(first_index, end_index))
            ).alias("number"),
        )
        .withColumns(from_month_index(col("number")))
        .withColumn("file_month", col("year") * 100 + col("month"))
        .select(
            "place_id",
            file_month,
            publisher.archive_name(prefix, file_month).alias("archive_name"),
            publisher.member_name(prefix, file_month).alias("member_name"),
        )
    )


def _parse_yyyymm(yyyymm: Column) -> Column:
    year, month = floor(yyyymm / 100), yyyymm % 100
    return when(
        year.between(1000, 9999) & month.between(1, 12), to_month_index(year, month)
    )


def read_archives(landing: Landing, manifest: DataFrame) -> DataFrame:
    """Read the `archive_name` and `zip_bytes` of landed archives.

    The landing zone holds either ZIP files or a table with one file per row. ZIP files for months that are not in
    the manifest are pruned from the file listing, so they are never opened.
    """
    if landing.file_format != ZIP_FILES:
        return landing.read(schemas.ARCHIVES)
    months = manifest.agg(collect_set("file_month")).first()[0]
    files_df = landing.read(StructType.fromDDL(_BINARY_FILE_SCHEMA))
    return _select_archive_columns(
        files_df.where(col("_metadata.file_name").rlike("|".join(map(str, months))))
    )


def stream_archives(landing: Landing) -> DataFrame:
    """Stream the `archive_name` and `zip_bytes` of archives as they land."""
    if landing.file_format == ZIP_FILES:
        return _select_archive_columns(
            landing.stream(StructType.fromDDL(_BINARY_FILE_SCHEMA))
        )
    return landing.stream(schemas.ARCHIVES)


def _select_archive_columns(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        substring_index("path", "/", -1).alias("archive_name"),
        col("content").alias("zip_bytes"),
    )


def examine(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Return a status row per landed archive in the manifest: its `status`, and `n_records` if its member is readable."""
    return _decode_listed_archives(manifest, landed, None, [])


def read_records(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Read, in one pass, the status rows of `examine` and a row of raw strings per record, with a null `status`."""
    column_names = schemas.RIDE_SOURCE.names
    return _decode_listed_archives(
        manifest,
        landed,
        partial(zip_members.by_name, names=column_names),
        [f"{n} STRING" for n in column_names],
    )


def read_columns(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Read, in one pass, the status rows of `examine` and column chunks (`column_name`, `fields`) with a null `status`."""
    return _decode_listed_archives(
        manifest,
        landed,
        zip_members.by_column,
        ["column_name STRING", "fields ARRAY<STRING>"],
    )


def decode_files(
    files_df: DataFrame,
    layout: zip_members.ChunkFormatter | None,
    column_ddls: Sequence[str],
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `zip_members.parse_file_in_chunks` to (file name, bytes) rows within the tasks that read them."""
    schema = StructType.fromDDL(
        ", ".join(
            [
                f"{files_df.columns[0]} STRING, status STRING, n_records BIGINT",
                *column_ddls,
            ]
        )
    )
    decoder = partial(
        zip_members.decode,
        schema=to_arrow_schema(schema),
        layout=layout,
        required=required,
    )
    return files_df.mapInArrow(decoder, schema)


def _decode_listed_archives(
    manifest: DataFrame,
    landed: DataFrame,
    layout: zip_members.ChunkFormatter | None,
    column_ddls: Sequence[str],
) -> DataFrame:
    """Decode the listed archives without shuffling their bytes. On a hash collision, an unlisted one is decoded but unused."""
    hash_bucket = pmod(xxhash64("archive_name"), lit(_NAME_HASH_BUCKETS)).alias("slot")
    candidates_df = landed.select("*", hash_bucket).join(
        broadcast(manifest.select(hash_bucket).distinct()), "slot", "left_semi"
    )
    return decode_files(
        candidates_df.select("archive_name", "zip_bytes"),
        layout,
        column_ddls,
        schemas.RIDE_SOURCE.names,
    )
