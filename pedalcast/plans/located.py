"""Parse raw weather API documents, which include a `location` object but no poll sequence number or place id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    from_json,
    isnull,
    sequence,
    struct,
    when,
)

from pedalcast import schemas
from pedalcast.functions.aggregates import deterministic_max_by
from pedalcast.functions.geo import distance_km
from pedalcast.functions.labels import all_of
from pedalcast.functions.times import from_epoch
from pedalcast.operators.documents import as_integer, as_number, as_text
from pedalcast.operators.joins import skew_safe_join
from pedalcast.plans import polls
from pedalcast.workspace import materialize

# Fields read in addition to `polls.JSON_FIELDS`. VARIANT keeps a type mismatch in one from affecting the others.
DOCUMENT_SCHEMA = (
    "location STRUCT<name VARIANT, lat VARIANT, lon VARIANT, tz_id VARIANT, localtime_epoch VARIANT>, "
    "current STRUCT<last_updated_epoch VARIANT>"
)

# The range of epoch seconds covering the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
_POSITION_COLUMNS = ["latitude", "longitude"]


def parse(documents: DataFrame) -> DataFrame:
    """Apply `polls.parse` and extract the location fields and UTC timestamps from `body`; null where absent."""
    # For duplicate JSON keys the last value wins. If it is not an object, the struct would still hold the previous one.
    is_object = from_json("body", "location STRING")["location"].startswith("{")
    location = when(is_object, col("_document.location"))
    parsed_df = documents.withColumn(
        "_document", from_json("body", DOCUMENT_SCHEMA)
    ).withColumn("_location", location)
    fields = {
        "location_name": as_text(col("_location.name")),
        "latitude": as_number(col("_location.lat")),
        "longitude": as_number(col("_location.lon")),
        "tz_id": as_text(col("_location.tz_id")),
        "fetched_utc": _parse_epoch_utc(col("_location.localtime_epoch")),
        "observed_utc": _parse_epoch_utc(col("_document.current.last_updated_epoch")),
    }
    return polls.parse(parsed_df.withColumns(fields).drop("_document", "_location"))


def observations(parsed_df: DataFrame) -> DataFrame:
    """Return the location and current conditions of each valid document."""
    return parsed_df.filter(isnull("reason")).select(
        *schemas.LOCATED_OBSERVATIONS.names[1:]
    )


def with_nearest_place(
    df: DataFrame, places: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Add the `place_id` nearest to each row's position, among the places within `tolerance` degrees on both axes.

    Ties go to the smallest id. Each place is indexed under the few grid cells that its search area overlaps, so each
    distinct position only joins on its own cell.
    """
    cell_size = 2 * tolerance
    search_radius = tolerance + 1e-9
    place_cells_df = places.select("place_id", struct(*_POSITION_COLUMNS).alias("site"))
    for axis in _POSITION_COLUMNS:
        first_cell, last_cell = (
            floor((col("site")[axis] + offset) / cell_size)
            for offset in (-search_radius, search_radius)
        )
        place_cells_df = place_cells_df.withColumn(
            f"{axis}_cell", explode(sequence(first_cell, last_cell))
        )

    position_counts_df = materialize(df.groupBy(*_POSITION_COLUMNS).count())
    cell_cols = {
        f"{axis}_cell": floor(col(axis) / cell_size) for axis in _POSITION_COLUMNS
    }
    distance = distance_km(
        *map(col, _POSITION_COLUMNS), col("site.latitude"), col("site.longitude")
    )
    nearest_df = (
        position_counts_df.withColumns(cell_cols)
        .join(place_cells_df, list(cell_cols))
        .filter(
            all_of(
                F.abs(col(axis) - col("site")[axis]) <= tolerance
                for axis in _POSITION_COLUMNS
            )
        )
        .groupBy(*_POSITION_COLUMNS)
        .agg(deterministic_max_by("place_id", -distance).alias("place_id"))
    )
    return skew_safe_join(
        df, materialize(nearest_df), _POSITION_COLUMNS, counts=position_counts_df
    ).select("place_id", *df.columns)


def _parse_epoch_utc(field: Column) -> Column:
    seconds = as_integer(field)
    return when(seconds.between(*_EPOCH_RANGE), from_epoch(seconds))
