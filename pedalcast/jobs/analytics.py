"""Analytics refresh: build summaries from the raw layer, validate them, and update history tables if they pass."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pedalcast import schemas
from pedalcast.functions.times import time_literal
from pedalcast.jobs.history import prepare_history, get_version_counts
from pedalcast.jobs.runs import is_run_processed, format_run_id, build_run_metadata
from pedalcast.operators.columns import create_literal_row, union_by_name
from pedalcast.operators.quality import not_null_report
from pedalcast.plans import histories, polls, ridership
from pedalcast.sources.tables import Table
from pedalcast.sources.warehouse import Warehouse
from pedalcast.workspace import run_concurrently

log = logging.getLogger(__name__)

# Columns that must never be null, by analytics table.
NOT_NULL_COLUMNS = {
    "ride_monthly_summary": ("year", "month"),
    "weather_comfort": ("date", "comfort_index"),
}

# SCD config for each raw table that is tracked in a `<name>_history` table.
HISTORY_CONFIGS = {
    "rides": histories.RIDES_SCD_CONFIG,
    "weather_hourly": histories.WEATHER_SCD_CONFIG,
    "weather_current": histories.WEATHER_SCD_CONFIG,
}


def refresh_analytics(
    warehouse: Warehouse,
    run_at: datetime,
    tracked_tables: Collection[str] = tuple(HISTORY_CONFIGS),
) -> bool:
    """Run one refresh, log it to `analytics.refresh_log`, and return whether the data quality checks passed.

    Each raw table is pinned to one version, so the histories of `tracked_tables` get exactly the rows that were
    checked, even if a stream publishes concurrently. No history is published until all are written and validated. The
    refresh is idempotent: an interrupted run can be retried, and rerunning a completed one is a no-op.
    """
    spark = warehouse.spark
    refresh_log = warehouse.table("analytics", "refresh_log")
    if format_run_id(run_at) in refresh_log.version().parts:
        return refresh_log.read([format_run_id(run_at)]).first().passed

    sources = {
        name: warehouse.table("raw_data", name).read()
        for name in {"rides", "weather_current", *tracked_tables}
    }
    targets = {
        name: warehouse.table("snapshots", f"{name}_history")
        for name in HISTORY_CONFIGS
    }
    summary, comfort = run_concurrently(
        spark,
        partial(build_monthly_summary, warehouse, sources["rides"]),
        partial(build_comfort, warehouse, sources["weather_current"]),
    )
    row_counts, n_failures = report_checks(
        run_not_null_checks(
            {"ride_monthly_summary": summary, "weather_comfort": comfort}
        )
    )
    if tracked_tables and not n_failures:
        tasks = (
            partial(
                prepare_history,
                targets[name],
                sources[name],
                HISTORY_CONFIGS[name],
                run_at,
            )
            for name in tracked_tables
        )
        for publish in run_concurrently(spark, *tasks):
            publish()

    version_counts = {
        name: get_version_counts(target) for name, target in targets.items()
    }
    log_entry = create_literal_row(
        spark,
        schemas.REFRESH_LOG,
        run_at=run_at,
        summary_rows=row_counts["ride_monthly_summary"],
        total_rides=summary.agg(F.sum("total_rides")).first()[0] or 0,
        comfort_rows=row_counts["weather_comfort"],
        check_failures=n_failures,
        passed=not n_failures,
        ride_versions=version_counts["rides"][0],
        hourly_versions=version_counts["weather_hourly"][0],
        current_versions=version_counts["weather_current"][0],
        open_versions=sum(n_open for _, n_open in version_counts.values()),
    )
    refresh_log.draft_part(format_run_id(run_at), log_entry).publish()
    return not n_failures


def build_monthly_summary(
    warehouse: Warehouse, rides: DataFrame | None = None
) -> DataFrame:
    """Rebuild `analytics.ride_monthly_summary` from a version of `raw_data.rides`, by default the current one."""
    rides = warehouse.table("raw_data", "rides").read() if rides is None else rides
    return warehouse.store(
        "analytics", "ride_monthly_summary", ridership.monthly_summary(rides)
    )


def build_comfort(warehouse: Warehouse, weather: DataFrame | None = None) -> DataFrame:
    """Rebuild `analytics.weather_comfort` from a version of `raw_data.weather_current`, by default the current one."""
    weather = (
        warehouse.table("raw_data", "weather_current").read()
        if weather is None
        else weather
    )
    return warehouse.store("analytics", "weather_comfort", polls.with_comfort(weather))


def run_not_null_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the `NOT_NULL_COLUMNS` checks on analytics tables keyed by name, returning one row per check."""
    reports = [
        not_null_report(df, NOT_NULL_COLUMNS[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    ]
    return union_by_name(*reports)


def report_checks(checks: DataFrame) -> tuple[dict[str, int], int]:
    """Log each result of `run_not_null_checks`. Return the row count per table and the total number of failures."""
    results = checks.collect()
    for table, column, n_rows, n_failures, passed in results:
        log_fn = log.info if passed else log.warning
        log_fn("%s.%s is null in %d of %d rows", table, column, n_failures, n_rows)
    return {check.table_name: check.n_rows for check in results}, sum(
        check.failures for check in results
    )


def restate_summary(recomputed: DataFrame, summary: Table, run_at: datetime) -> None:
    """Overwrite the monthly summary with `recomputed` and append changed months to its `restatements` table."""
    if is_run_processed(summary, run_at):
        return
    draft = summary.draft(recomputed)
    changed_months = ridership.restatements(
        summary.read(or_empty=recomputed.schema), draft.read()
    )
    # Publish the summary last: until then, a retry detects the same changes and overwrites the same part.
    restatements = changed_months.select(time_literal(run_at).alias("run_at"), "*")
    summary.companion("restatements").draft_part(
        format_run_id(run_at), restatements
    ).publish()
    draft.publish(**build_run_metadata(run_at))
