"""Slowly changing dimension (SCD) Type 2 history: one row per key and version, valid from one run until a later one.

Every extract must have unique, non-null keys. A join or window by key therefore sees at most one row per key and run,
regardless of skew in the raw data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lag,
    lead,
    lit,
    md5,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from pedalcast.functions.labels import all_matching_labels, any_of, first_matching_label
from pedalcast.functions.times import time_literal
from pedalcast.operators.joins import skew_safe_join
from pedalcast.workspace import materialize

AUDIT_COLUMNS = ("version_id", "updated_at")


@dataclass(frozen=True)
class ScdConfig:
    """The business key (`keys`) and the tracked columns (`checked`) whose changes create a new version."""

    keys: tuple[str, ...]
    checked: tuple[str, ...]

    def differences(self, old: Column, new: Column) -> dict[str, Column]:
        """Map each tracked column to a null-safe check of whether it differs between two structs."""
        return {name: ~old[name].eqNullSafe(new[name]) for name in self.checked}

    def change(self, old: Column, new: Column) -> Column:
        """Classify a key as inserted, deleted, changed or unchanged. A null struct represents a missing row."""
        is_changed = any_of(self.differences(old, new).values())
        return first_matching_label(
            {"inserted": old.isNull(), "deleted": new.isNull(), "changed": is_changed},
            "unchanged",
        )

    def by_run(self) -> WindowSpec:
        """Return a window partitioned by key and ordered by `run_at`."""
        return Window.partitionBy(*self.keys).orderBy("run_at")


def iter_run_times(extracts: DataFrame) -> Iterator[datetime]:
    """Lazily iterate over the distinct `run_at` values in ascending order."""
    return (
        row.run_at
        for row in extracts.select("run_at")
        .distinct()
        .orderBy("run_at")
        .toLocalIterator()
    )


def build_run_schedule(extracts: DataFrame) -> DataFrame:
    """Return one row per distinct `run_at` with its `next_run`, which is null for the last run."""
    next_run = lead("run_at").over(Window.orderBy("run_at"))
    return materialize(
        extracts.select("run_at").distinct().withColumn("next_run", next_run)
    )


def stored_by_run(extracts: DataFrame) -> DataFrame:
    """Materialize unioned extracts partitioned by `run_at`, so that `get_run_extract` reads a single partition."""
    return materialize(extracts, partition_by=["run_at"])


def get_run_extract(extracts: DataFrame, run_at: datetime) -> DataFrame:
    """Return the rows extracted by the given run."""
    return extracts.filter(col("run_at") == time_literal(run_at)).drop("run_at")


def with_audit_columns(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `version_id`, a hash of the key and `valid_from`, and `updated_at`, the version's last write time."""
    hash_input = to_json(
        array(*(col(name).cast("string") for name in (*keys, "valid_from")))
    )
    return versions.withColumns(
        {
            "version_id": md5(hash_input),
            "updated_at": coalesce("valid_to", "valid_from"),
        }
    )


def versions_schema(extract: DataFrame) -> StructType:
    """Return the schema of an extract's history table, excluding `AUDIT_COLUMNS`."""
    validity_fields = [
        StructField(name, TimestampNTZType()) for name in ("valid_from", "valid_to")
    ]
    return StructType([*extract.schema, *validity_fields])


def classify_changes(
    old_df: DataFrame, new_df: DataFrame, config: ScdConfig
) -> DataFrame:
    """Return every key in either table with its `change` type and both rows as the structs `old` and `new`."""
    keys = list(config.keys)
    before = old_df.select(*keys, struct("*").alias("old"))
    after = new_df.select(*keys, struct("*").alias("new"))
    return before.join(after, keys, "full_outer").withColumn(
        "change", config.change(col("old"), col("new"))
    )


def apply_scd2_extract(
    open_versions: DataFrame,
    extract: DataFrame,
    config: ScdConfig,
    run_at: datetime,
    close_missing: bool = True,
) -> DataFrame:
    """Apply one extract to a history's open versions. Return those versions, closed if expired, plus the new ones.

    A version keeps its original values even if untracked columns change. With `close_missing`, the extract is treated
    as a full snapshot, and keys missing from it are closed.
    """
    run_time = time_literal(run_at)
    candidates = extract.withColumns(
        {"valid_from": run_time, "valid_to": lit(None).cast("timestamp_ntz")}
    )
    changes = classify_changes(
        open_versions.select(*candidates.columns), candidates, config
    )
    should_close = col("change").isin(
        ["changed", "deleted"] if close_missing else ["changed"]
    )
    old_version = col("old").withField("valid_to", when(should_close, run_time))
    new_version = when(col("change") != "unchanged", col("new"))
    versions = changes.select(explode(array(old_version, new_version)).alias("version"))
    return versions.filter(col("version").isNotNull()).select("version.*")


def with_adjacent_runs(
    extracts: DataFrame, config: ScdConfig, schedule: DataFrame
) -> DataFrame:
    """Compare each row of unioned full extracts with the same key's rows in the previous and next runs.

    Adds `next_run` (null for the last run), the previous run's tracked columns as the struct `old`, this run's `change`
    and the `next_change`. `schedule` must list every run, including those that produced no rows.
    """
    tracked = struct(*config.checked)
    run_window = config.by_run()
    return (
        skew_safe_join(extracts, schedule, ["run_at"])
        .withColumns(
            {
                "old": when(
                    lag("next_run").over(run_window) == col("run_at"),
                    lag(tracked).over(run_window),
                ),
                "_later": when(
                    lead("run_at").over(run_window) == col("next_run"),
                    lead(tracked).over(run_window),
                ),
            }
        )
        .withColumns(
            {
                "change": config.change(col("old"), tracked),
                "next_change": config.change(tracked, col("_later")),
            }
        )
        .drop("_later")
    )


def rebuild_history(
    extracts: DataFrame, config: ScdConfig, schedule: DataFrame
) -> DataFrame:
    """Build the same versions as calling `apply_scd2_extract` for every run, with one shuffle instead of one per run."""
    opens_version = col("change") != "unchanged"
    closes_version = col("next_change") != "unchanged"
    valid_to = when(closes_version, col("next_run")).otherwise(
        lead("next_run").over(config.by_run())
    )
    return (
        with_adjacent_runs(extracts, config, schedule)
        .filter(opens_version | closes_version)
        .withColumns({"valid_from": col("run_at"), "valid_to": valid_to})
        .filter(opens_version)
        .select(*extracts.drop("run_at").columns, "valid_from", "valid_to")
    )


def changes_between_runs(
    extracts: DataFrame, config: ScdConfig, schedule: DataFrame
) -> DataFrame:
    """For each run, return the `change` and `changed_columns` of every key present in that run or the previous one."""
    changed_columns = all_matching_labels(
        config.differences(col("old"), struct(*config.checked))
    )
    current_event = struct(
        "run_at",
        "change",
        when(col("change") == "changed", changed_columns).alias("changed_columns"),
    )
    delete_event = struct(
        when(col("next_change") == "deleted", col("next_run")).alias("run_at"),
        col("next_change").alias("change"),
        lit(None).cast("string").alias("changed_columns"),
    )
    return (
        with_adjacent_runs(extracts, config, schedule)
        .select(*config.keys, inline(array(current_event, delete_event)))
        .filter(col("run_at").isNotNull())
        .select("run_at", *config.keys, "change", "changed_columns")
    )


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at `timestamp`, including changes from a run at exactly that time."""
    as_of_time = time_literal(timestamp)
    return versions.filter(
        (col("valid_from") <= as_of_time)
        & (col("valid_to").isNull() | (col("valid_to") > as_of_time))
    )
