"""Ride cleaning transformations and audits of the rows they reject.

A raw row is complete if none of its 13 source columns is missing and both timestamps parse. Incomplete rows are
dropped first. All rows whose id is still duplicated are then dropped, since there is no way to tell which is correct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    floor,
    isnull,
    length,
    lit,
    month,
    posexplode,
    replace,
    sort_array,
    struct,
    when,
    year,
)

from pedalcast import schemas
from pedalcast.functions.aggregates import total
from pedalcast.functions.labels import any_of, first_matching_label
from pedalcast.functions.missing import is_missing
from pedalcast.functions.numbers import round_to_hundredths
from pedalcast.functions.times import (
    calendar_parts,
    minutes_between,
    to_month_index,
    parse_ride_time,
)
from pedalcast.operators import quality
from pedalcast.operators.cleaning import (
    missing_flags,
    nullify_missing,
    collapse_with_counts,
)
from pedalcast.operators.columns import with_pushdown_barrier, alias_columns
from pedalcast.operators.joins import skew_safe_join
from pedalcast.workspace import materialize

# Rides longer than this many minutes (25 hours) are outliers.
MAX_DURATION_MINUTES = 1500

REJECT_REASONS = ("missing_value", "malformed_time", "repeated_id")

_SOURCE_COLUMNS = schemas.RIDE_SOURCE.names
_TIME_COLUMNS = ("started_at", "ended_at")


def clean(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Clean a raw extract into the ride table. Each group of the `within` columns is treated as a separate extract."""
    return select_valid_rides(aggregate_by_ride_id(raw, within), within)


def aggregate_by_ride_id(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Group complete rows by ride id and incomplete rows by `fault`, with each group's row count in `copies`.

    This is the only shuffle in cleaning. The result also supports exact row counts per stage: see `stage_counts`.
    """
    overrides = {
        "ride_id": "if(fault IS NULL, ride_id, NULL)",
        **{name: f"_{name}" for name in _TIME_COLUMNS},
    }
    columns = (
        f"{overrides.get(name, name)} AS {name}"
        for name in (*_SOURCE_COLUMNS, "place_id", "fault", *within)
    )
    return collapse_with_counts(
        _with_validation_error(raw).selectExpr(*columns), ["ride_id", "fault", *within]
    )


def select_valid_rides(aggregated: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Select the complete, unique rides from the output of `aggregate_by_ride_id` and add their derived columns."""
    return with_derived_columns(aggregated.filter(_is_valid_and_unique())).select(
        *schemas.RIDES.names, *within
    )


def with_derived_columns(rides: DataFrame) -> DataFrame:
    """Add the start year, month and day, and the duration in minutes to two decimals. The duration may be negative."""
    started_at = col("started_at")
    date_parts = calendar_parts(started_at, ["year", "month", "day"], prefix="start_")
    enriched = rides.withColumns(
        {**date_parts, "duration": minutes_between(started_at, col("ended_at"))}
    )
    return enriched.withColumn("duration", round_to_hundredths(col("duration")))


def stage_counts() -> list[Column]:
    """Return aggregates over `aggregate_by_ride_id` output: rows left per stage and rows with malformed timestamps."""
    row_count = col("copies")
    validation_error = col("fault")
    return [
        total(row_count).alias("extracted"),
        total(when(validation_error.isNull(), row_count)).alias("complete"),
        count_if(_is_valid_and_unique()).alias("unique"),
        total(when(validation_error == "malformed_time", row_count)).alias(
            "malformed_time"
        ),
    ]


def drop_duration_outliers(
    rides: DataFrame, limit: float = MAX_DURATION_MINUTES
) -> DataFrame:
    """Drop rides longer than `limit` minutes. There is no lower bound: zero and negative durations are kept."""
    return rides.filter(col("duration") <= limit)


def filter_plausible_durations(
    rides: DataFrame, limit: float = MAX_DURATION_MINUTES
) -> DataFrame:
    """Keep rides whose duration is positive and at most `limit` minutes."""
    return drop_duration_outliers(rides, limit).filter(col("duration") > 0)


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning rejects, unmodified, with the `reason` and the first failing `column_name`."""
    is_complete = col("fault").isNull()
    # Incomplete rows have a null `_id`. It never matches, but is counted so the join spreads it like any other hot key.
    duplicates = (
        aggregate_by_ride_id(raw)
        .filter("copies > 1")
        .groupBy(col("ride_id").alias("_id"))
        .agg(F.sum("copies").alias("count"))
    )
    duplicates = materialize(duplicates)
    validated = _with_validation_error(raw).withColumn(
        "_id", when(is_complete, col("ride_id"))
    )
    malformed_flags = {name: col(f"_{name}").isNull() for name in _TIME_COLUMNS}
    failing_column = coalesce(
        first_matching_label(missing_flags(raw, _SOURCE_COLUMNS)),
        first_matching_label(malformed_flags),
        lit("ride_id"),
    )
    return (
        skew_safe_join(validated, duplicates, ["_id"], counts=duplicates)
        .filter(~is_complete | col("count").isNotNull())
        .select(
            *raw.columns,
            coalesce("fault", lit("repeated_id")).alias("reason"),
            failing_column.alias("column_name"),
        )
    )


def key_violations(raw: DataFrame) -> DataFrame:
    """Find duplicate and missing `ride_id` values in the raw extract, with their place count and file month range."""
    return quality.find_key_violations(
        nullify_missing(raw, ["ride_id"]),
        ["ride_id"],
        count_distinct("place_id").alias("n_places"),
        F.min("file_month").alias("first_file_month"),
        F.max("file_month").alias("last_file_month"),
    )


def summarize_missing_values(raw: DataFrame) -> DataFrame:
    """Count nulls, placeholder values and rows missing only that column, per monthly file and column."""
    # Pre-aggregate by missing-value pattern, so only those few rows are exploded across the 13 columns.
    missing_codes = [
        when(isnull(name), "n").when(missing, "m").otherwise("-")
        for name, missing in missing_flags(raw, _SOURCE_COLUMNS).items()
    ]
    pattern_counts = raw.groupBy(
        "file_month", concat(*missing_codes).alias("pattern")
    ).count()
    missing_code = col("pattern").substr(col("position") + 1, lit(1))
    row_count = col("count")
    is_only_missing = (missing_code != "-") & (
        length(replace("pattern", lit("-"))) == 1
    )
    return (
        pattern_counts.select(
            "*", posexplode(lit(_SOURCE_COLUMNS)).alias("position", "column_name")
        )
        .groupBy("file_month", "column_name")
        .agg(
            total(row_count).alias("n_rows"),
            total(when(missing_code == "n", row_count)).alias("null_rows"),
            total(when(missing_code == "m", row_count)).alias("marker_rows"),
            total(when(is_only_missing, row_count)).alias("only_missing_rows"),
        )
    )


def summarize_late_arriving_rides(raw: DataFrame) -> DataFrame:
    """Count each month's rides by how many months late they first appeared in a monthly file.

    A ride counts in `n_rides` for the first file that contains it, unless its id is duplicated in that file. A
    duplicate in a later file is not a late arrival: it removes the original from the monthly summary and counts in
    `n_withdrawn` for that later file. A month's rides minus its withdrawals equal its total in the summary.
    `share_so_far` is the cumulative share of `n_rides`, showing how complete the month is after each delay.
    """
    file_month_index = to_month_index(
        floor(col("file_month") / 100), col("file_month") % 100
    )
    # Each id has one entry per monthly file regardless of duplicates, so the number of months bounds the list size.
    rides = (
        _with_validation_error(raw)
        .filter(isnull("fault"))
        .groupBy("ride_id", file_month_index.alias("filed"))
        .agg(count("*").alias("copies"), F.min("_started_at").alias("started_at"))
        .groupBy("ride_id")
        .agg(
            sort_array(collect_list(struct("filed", "copies", "started_at"))).alias(
                "filings"
            )
        )
        .filter("filings[0].copies = 1")
        .selectExpr(
            "filings[0].started_at AS started_at",
            "posexplode(slice(filings.filed, 1, 2)) AS (turn, filed)",
        )
    )
    started_at = col("started_at")
    month_window = Window.partitionBy("year", "month")
    months_late = (
        col("filed") - to_month_index(year(started_at), month(started_at))
    ).cast("int")
    cumulative_share = F.sum("n_rides").over(
        month_window.orderBy("months_late")
    ) / F.sum("n_rides").over(month_window)
    return (
        rides.groupBy(
            *alias_columns(calendar_parts(started_at, ["year", "month"])),
            months_late.alias("months_late"),
        )
        .agg(
            count_if(col("turn") == 0).alias("n_rides"),
            count_if(col("turn") == 1).alias("n_withdrawn"),
        )
        .withColumn("share_so_far", cumulative_share)
    )


def _with_validation_error(raw: DataFrame) -> DataFrame:
    """Add the parsed `_started_at` and `_ended_at`, and the validation error in `fault` (null for complete rows)."""
    parsed_times = {f"_{name}": parse_ride_time(col(name)) for name in _TIME_COLUMNS}
    error_conditions = {
        "missing_value": is_missing(schemas.RIDE_SOURCE, *_SOURCE_COLUMNS),
        "malformed_time": any_of(map(isnull, parsed_times)),
    }
    return with_pushdown_barrier(
        raw.withColumns(parsed_times).withColumn(
            "fault", first_matching_label(error_conditions)
        ),
        [*parsed_times, "fault"],
    )


def _is_valid_and_unique() -> Column:
    return col("fault").isNull() & (col("copies") == 1)
