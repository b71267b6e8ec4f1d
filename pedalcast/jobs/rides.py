"""ETL job that loads monthly archives into the ride table.

`ingest_rides` runs it end to end. `extract_rides`, `transform_rides` and `load_rides` run it as separate stages with
intermediate CSV files. A stage publishes its files only once they are complete, so each can be rerun independently.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pedalcast.jobs.reports import LoadReport, format_counts, report_invalid_rows
from pedalcast.operators.quality import DataQualityError, require_primary_key
from pedalcast.plans import archives, rides
from pedalcast.sources.archives import (
    DEFAULT_PUBLISHER,
    SKIP_REASONS,
    Publisher,
    build_month_manifest,
    read_archives,
)
from pedalcast.sources.landing import Landing
from pedalcast.sources.tables import StagedWrite, Table

log = logging.getLogger(__name__)


def ingest_rides(
    month_ranges: DataFrame,
    landing: Landing,
    target: Table,
    publisher: Publisher = DEFAULT_PUBLISHER,
    **notes: Any,
) -> LoadReport:
    """Overwrite the ride table with cleaned records from the requested archives. If none loads, leave it unchanged."""
    records, report = _read_records(month_ranges, landing, target, publisher)
    if report.inputs_loaded:
        staged, counts = _stage_cleaned_rides(records, target)
        require_primary_key(staged.read(), ["ride_id"])
        report = replace(report, rows=counts)
        staged.publish(report=asdict(report), **notes)
    return report


def extract_rides(
    month_ranges: DataFrame,
    landing: Landing,
    target: Table,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> LoadReport:
    """Combine the requested archives into one raw dataset. If none loads, nothing is written."""
    records, report = _read_records(month_ranges, landing, target, publisher)
    if report.inputs_loaded:
        target.replace(records, report=asdict(report))
    return report


def transform_rides(raw: DataFrame, target: Table) -> dict[str, int]:
    """Overwrite `target` with the cleaned rows of an extract, and return the row count for each stage."""
    staged, counts = _stage_cleaned_rides(raw, target)
    staged.publish(n_rows=counts["unique"])
    return counts


def load_rides(source: Table, target: Table) -> int:
    """Overwrite the ride table with the output of `transform_rides`, and return the row count.

    The load fails if a record does not match the schema, if the row count differs from the number written or if
    `ride_id` is not a valid primary key.
    """
    expected_rows = source.note("n_rows")
    log.info("loading %s rides from %s", expected_rows, source.location)
    metrics = Observation()
    staged = target.draft(source.read().observe(metrics, count("*").alias("n_rows")))
    if metrics.get["n_rows"] != expected_rows:
        raise DataQualityError(
            f"{source.location} holds {metrics.get['n_rows']} rides, but {expected_rows} were written"
        )
    require_primary_key(staged.read(), ["ride_id"])
    staged.publish(n_rows=expected_rows)
    return expected_rows


def quarantine_rides(raw: DataFrame, quarantine: Table) -> None:
    """Quarantine every raw row dropped during cleaning, with all its columns and the rejection reason."""
    report_invalid_rows(
        rides.find_rejected_rows(raw), "reason", rides.REJECT_REASONS, quarantine
    )


def report_skipped_archives(
    statuses: DataFrame, target: Table, part: str | None = None
) -> LoadReport:
    """Record each skipped archive and its reason in the target's `skipped_archives` companion table."""
    skipped_table = target.companion("skipped_archives")
    stats = report_invalid_rows(
        statuses, "status", SKIP_REASONS, skipped_table, part, extracted=F.sum("n_rows")
    )
    return LoadReport(
        stats["sound"], stats["faulty"], {"extracted": stats["extracted"] or 0}
    )


def _read_records(
    month_ranges: DataFrame, landing: Landing, target: Table, publisher: Publisher
) -> tuple[DataFrame, LoadReport]:
    manifest = build_month_manifest(month_ranges, publisher)
    statuses, records = archives.extract(manifest, read_archives(landing, manifest))
    report = report_skipped_archives(statuses, target)
    if not report.inputs_loaded:
        log.warning("no archive could be loaded; %s is left as it was", target.location)
    return records, report


def _stage_cleaned_rides(
    raw: DataFrame, target: Table
) -> tuple[StagedWrite, dict[str, int]]:
    # Collect the counts after the shuffle, in the write tasks, where task retries are never double-counted.
    metrics = Observation()
    staged = target.draft(
        rides.select_valid_rides(
            rides.aggregate_by_ride_id(raw).observe(metrics, *rides.stage_counts())
        )
    )
    log.info("rides: %s", format_counts(metrics.get))
    return staged, metrics.get
