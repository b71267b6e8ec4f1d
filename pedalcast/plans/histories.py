"""SCD Type 2 configuration for rides and weather, and reports on their change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from pedalcast import schemas
from pedalcast.functions.comfort import comfort_index
from pedalcast.operators.columns import alias_columns
from pedalcast.operators.history import ScdConfig, with_adjacent_runs

# Business keys and tracked columns. A change in a tracked column creates a new version.
RIDES_SCD_CONFIG = ScdConfig(
    ("ride_id",),
    (
        "rideable_type",
        "started_at",
        "ended_at",
        "start_station_name",
        "end_station_name",
    ),
)
WEATHER_SCD_CONFIG = ScdConfig(("place_id", "date"), schemas.MEASURES)


def find_stale_ride_values(extracts: DataFrame, schedule: DataFrame) -> DataFrame:
    """Find untracked columns where a ride's current version differs from the latest extract, and since when.

    `extracts` holds the cleaned rides of every run in `schedule`. Every step is keyed by ride, so they shuffle once.
    """
    untracked_cols = [
        name
        for name in schemas.RIDE_SOURCE.names
        if name not in RIDES_SCD_CONFIG.keys + RIDES_SCD_CONFIG.checked
    ]
    valid_from = F.max(when(col("change") != "unchanged", col("run_at"))).over(
        RIDES_SCD_CONFIG.by_run()
    )
    version_window = Window.partitionBy("ride_id", "valid_from").orderBy("run_at")
    matched_at = {
        name: when(col(name) == first(name).over(version_window), col("run_at"))
        for name in untracked_cols
    }
    # A column becomes stale in the run after its last match with the version. This is null if the latest run matches.
    stale_since = {name: max_by("next_run", name) for name in untracked_cols}
    return (
        with_adjacent_runs(extracts, RIDES_SCD_CONFIG, schedule)
        .withColumn("valid_from", valid_from)
        .withColumns(matched_at)
        .groupBy("ride_id", "valid_from")
        .agg(bool_or(isnull("next_run")).alias("is_open"), *alias_columns(stale_since))
        .filter("is_open")
        .unpivot(
            ["ride_id", "valid_from"], untracked_cols, "column_name", "stale_since"
        )
        .filter(isnotnull("stale_since"))
        .select("ride_id", "column_name", "valid_from", "stale_since")
    )


def summarize_weather_revisions(history_df: DataFrame) -> DataFrame:
    """Count the hours added, revised and withdrawn per place and run, and measure the size of the revisions."""
    key_window = Window.partitionBy(*WEATHER_SCD_CONFIG.keys).orderBy("valid_from")
    replaces_previous = lag("valid_to").over(key_window) == col("valid_from")
    is_replaced = lead("valid_from").over(key_window).eqNullSafe(col("valid_to"))
    versions_df = history_df.withColumns(
        {
            "old": when(
                replaces_previous,
                lag(struct(*WEATHER_SCD_CONFIG.checked)).over(key_window),
            ),
            "withdrawn_at": when(~is_replaced, col("valid_to")),
        }
    )
    upsert_event = struct(col("valid_from").alias("run_at"), lit(True).alias("opens"))
    delete_event = struct(
        col("withdrawn_at").alias("run_at"), lit(False).alias("opens")
    )
    is_revision = col("opens") & isnotnull("old")
    return (
        versions_df.select("*", inline(array(upsert_event, delete_event)))
        .filter(isnotnull("run_at"))
        .groupBy("place_id", "run_at")
        .agg(
            count_if(col("opens") & isnull("old")).alias("added_hours"),
            count_if(is_revision).alias("revised_hours"),
            count_if(~col("opens")).alias("withdrawn_hours"),
            F.max(when(is_revision, F.abs(col("temp") - col("old.temp")))).alias(
                "max_temp_change"
            ),
            count_if(
                is_revision & (comfort_index() != comfort_index(col("old")))
            ).alias("comfort_changes"),
        )
    )
