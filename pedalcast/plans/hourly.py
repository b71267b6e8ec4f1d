"""Hourly weather: flatten the parallel arrays in archive payloads into one row per place and UTC hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnan,
    lead,
    sequence,
    struct,
    when,
)

from pedalcast import schemas
from pedalcast.functions.aggregates import deterministic_max_by, total
from pedalcast.functions.comfort import COMFORT_LEVELS, comfort_index
from pedalcast.functions.labels import all_of, any_of, first_matching_label
from pedalcast.functions.missing import is_missing
from pedalcast.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    calendar_parts,
    from_epoch,
    grid_slots,
    grid_time,
    to_epoch,
)
from pedalcast.operators.cleaning import (
    drop_incomplete_rows,
    keep_latest,
    nullify_missing,
)
from pedalcast.operators.columns import explode_parallel_arrays, alias_columns
from pedalcast.operators.joins import skew_safe_join
from pedalcast.operators.ordered import with_previous
from pedalcast.schemas import MEASURES
from pedalcast.workspace import materialize

# The order of the arrays in a payload. It differs from the table's column order.
SERIES_NAMES = ("temp", "humidity", "temp_feel", "rain")

PAYLOAD_ERRORS = ("bad_grid", "missing_series", "length_mismatch")
LOAD_ERRORS = ("invalid_payload", "no_rows")

# Each place's rows are sorted in 30-day buckets.
BUCKET_SECONDS = 30 * DAY_SECONDS


def hourly_weather(payloads: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build the hourly weather table from payloads, processing each group of the `within` columns independently."""
    return with_derived_columns(get_latest_hours(payloads, within), within).select(
        *schemas.HOURLY_WEATHER.names, *within
    )


def explode_payloads(
    payloads: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode valid payloads into one row per time slot, complete or not, with its `payload_id` and UTC `date`."""
    metadata_cols = ["payload_id", "place_id", *passthrough_cols]
    valid_df = payloads.filter(payload_status() == "valid")
    slots_df = explode_parallel_arrays(
        valid_df.select(
            *metadata_cols,
            "time_start",
            "interval_seconds",
            *alias_columns(series_columns()),
        ),
        SERIES_NAMES,
    )
    date = grid_time(col("time_start"), col("interval_seconds"), col("slot"))
    return slots_df.select(*metadata_cols, date.alias("date"), *MEASURES)


def explode_complete_slots(
    payloads: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows from `explode_payloads` that have all four measures."""
    return drop_incomplete_rows(explode_payloads(payloads, passthrough_cols), MEASURES)


def get_latest_hours(payloads: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest complete record per place and hour. A later incomplete record does not overwrite it."""
    return keep_latest(
        explode_complete_slots(payloads, within),
        ["place_id", "date", *within],
        "payload_id",
    )


def deduplicate_hours(hourly_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the latest payload's row per place and hour, given a union of individually deduplicated tables.

    If the rows are already partitioned by `within`, this and `with_derived_columns` share one sort and need no shuffle.
    """
    partition_cols = [*within, "place_id", col("date").cast("date")]
    order_cols = ["date", "payload_id"]
    is_revised = (
        lead("date")
        .over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
        .eqNullSafe(col("date"))
    )
    flagged_df = hourly_df.sortWithinPartitions(
        *partition_cols, *order_cols
    ).withColumn("_is_revised", is_revised)
    return flagged_df.filter(~col("_is_revised")).drop("_is_revised")


def with_derived_columns(hourly_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the calendar fields and the minimum and maximum temperature per place and UTC day."""
    day_window = Window.partitionBy(*within, "place_id", col("date").cast("date"))
    temp_extremes = {
        "day_temp_max": F.max("temp").over(day_window),
        "day_temp_min": F.min("temp").over(day_window),
    }
    return hourly_df.withColumns(temp_extremes).withColumns(calendar_parts(col("date")))


def series_columns() -> dict[str, Column]:
    """Map each series name to its array in the payload, or to null if the payload has too few arrays."""
    return {name: get("variables", index) for index, name in enumerate(SERIES_NAMES)}


def payload_status() -> Column:
    """Return the first of `PAYLOAD_ERRORS` that applies to a payload, or `valid` if none does."""
    expected_length = _grid_slots()
    arrays = series_columns().values()
    error_conditions = {
        "bad_grid": expected_length.isNull(),
        "missing_series": any_of(array.isNull() for array in arrays),
        "length_mismatch": any_of(
            array_size(array) != expected_length for array in arrays
        ),
    }
    return first_matching_label(error_conditions, "valid")


def with_validation_status(payloads: DataFrame) -> DataFrame:
    """Replace each payload's arrays with its `status`, its `grid_slots` and, if it is valid, its `complete_slots`."""
    zipped = arrays_zip(*alias_columns(series_columns()))
    complete_slots = F.filter(
        zipped,
        lambda slot: all_of(
            slot[name].isNotNull() & ~isnan(slot[name]) for name in SERIES_NAMES
        ),
    )
    return (
        payloads.withColumns({"status": payload_status(), "grid_slots": _grid_slots()})
        .withColumn(
            "complete_slots",
            when(col("status") == "valid", array_size(complete_slots).cast("long")),
        )
        .drop("variables")
    )


def audit_payloads(
    payloads: DataFrame, places: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Report each payload's validation status and flag coordinates over `tolerance` degrees from its place."""
    coordinate_cols = ["latitude", "longitude"]
    expected_df = nullify_missing(places, coordinate_cols).select(
        "place_id", struct(*coordinate_cols).alias("asked")
    )
    offsets = [F.abs(col(name) - col("asked")[name]) for name in coordinate_cols]
    exceeds_tolerance = when(
        all_of(offset.isNotNull() for offset in offsets), greatest(*offsets) > tolerance
    )
    return skew_safe_join(
        nullify_missing(with_validation_status(payloads), coordinate_cols),
        expected_df,
        ["place_id"],
    ).select(
        "payload_id",
        "place_id",
        "status",
        "grid_slots",
        "complete_slots",
        exceeds_tolerance.alias("wrong_position"),
    )


def validate_loads(fetches: DataFrame) -> DataFrame:
    """Validate the payloads of each place and `run_at` as one load: `passed`, or the first matching `LOAD_ERRORS`."""
    error_conditions = {
        "invalid_payload": bool_or(col("status") != "valid"),
        "no_rows": F.sum("complete_slots") == 0,
    }
    status = first_matching_label(error_conditions, "passed")
    return (
        with_validation_status(fetches)
        .groupBy("place_id", "run_at")
        .agg(status.alias("status"))
    )


def stage_counts(payloads: DataFrame) -> DataFrame:
    """Return one row with the counts of `extracted`, `complete` and `unique` hours, computed in a single pass."""
    is_complete = ~is_missing(schemas.WEATHER, *MEASURES)
    grouped_by_hour = explode_payloads(payloads).groupBy("place_id", "date")
    return grouped_by_hour.agg(
        count("*").alias("slots"), count_if(is_complete).alias("complete_slots")
    ).agg(
        total("slots").alias("extracted"),
        total("complete_slots").alias("complete"),
        count_if(col("complete_slots") > 0).alias("unique"),
    )


def daily_aggregates() -> dict[str, Column]:
    """Return the daily aggregate expressions: max, min and mean temperature, mean humidity and total rain."""
    return {
        "day_temp_max": F.max("temp"),
        "day_temp_min": F.min("temp"),
        "temp_mean": avg("temp"),
        "humidity_mean": avg("humidity"),
        "rain_total": F.sum("rain"),
    }


def daily_summary(hourly_df: DataFrame) -> DataFrame:
    """Aggregate weather per place and UTC day, including the hottest and coldest hours (the earliest on ties)."""
    agg_exprs = daily_aggregates()
    return hourly_df.groupBy(
        "place_id", col("date").cast("date").alias("weather_day")
    ).agg(
        count("*").alias("n_hours"),
        *alias_columns(
            {name: agg_exprs[name] for name in ("day_temp_max", "day_temp_min")}
        ),
        deterministic_max_by("date", col("temp")).alias("hottest_at"),
        deterministic_max_by("date", -col("temp")).alias("coldest_at"),
        *alias_columns(
            {
                name: agg_exprs[name]
                for name in ("temp_mean", "humidity_mean", "rain_total")
            }
        ),
        *alias_columns(
            {
                f"comfort_{level}_hours": count_if(comfort_index() == level)
                for level in COMFORT_LEVELS
            }
        ),
    )


def fill_gaps(hourly_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Generate each place's missing hours. Gaps up to `max_gap_hours` are interpolated; longer ones get nulls."""
    epoch_df = materialize(
        hourly_df.select("place_id", to_epoch(col("date")).alias("second"), *MEASURES)
    )
    start = col("previous.second")
    end = col("second")
    first_hour = floor(start / HOUR_SECONDS) + 1
    last_hour = ceil(end / HOUR_SECONDS) - 1
    missing_epoch = col("missing_hour") * HOUR_SECONDS
    gap_hours = last_hour - first_hour + 1

    def interpolate(name: str) -> Column:
        previous_value = col("previous")[name]
        fraction = (missing_epoch - start) / (end - start)
        return when(
            gap_hours <= max_gap_hours,
            previous_value + (col(name) - previous_value) * fraction,
        )

    return (
        with_previous(
            epoch_df, ["place_id"], end, ["second", *MEASURES], BUCKET_SECONDS
        )
        .filter(gap_hours > 0)
        .withColumn("missing_hour", explode(sequence(first_hour, last_hour)))
        .select(
            "place_id",
            from_epoch(missing_epoch).alias("date"),
            gap_hours.alias("gap_hours"),
            *alias_columns({name: interpolate(name) for name in MEASURES}),
        )
    )


def _grid_slots() -> Column:
    return grid_slots(col("time_start"), col("time_end"), col("interval_seconds"))
