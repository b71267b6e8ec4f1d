"""The weather jobs: the hourly table from archive responses, and the current-weather table from polls."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pedalcast import schemas
from pedalcast.functions.aggregates import total
from pedalcast.functions.times import time_literal
from pedalcast.jobs.reports import LoadReport, format_counts, report_invalid_rows
from pedalcast.jobs.runs import is_run_processed, build_run_metadata
from pedalcast.operators.history import get_run_extract, iter_run_times
from pedalcast.operators.joins import skew_safe_join
from pedalcast.operators.merge import upsert
from pedalcast.plans import hourly, located, polls
from pedalcast.sources.landing import Landing
from pedalcast.sources.tables import Table
from pedalcast.workspace import cached, materialize, run_concurrently

log = logging.getLogger(__name__)


def ingest_hourly_weather(landing: Landing, target: Table, **notes: Any) -> LoadReport:
    """Overwrite the hourly table with the complete hourly records from all landed responses."""
    payloads = landing.read(schemas.HOURLY_PAYLOADS)
    report, staged = run_concurrently(
        target.spark,
        lambda: report_invalid_payloads(payloads, target),
        lambda: target.draft(hourly.hourly_weather(payloads)),
    )
    staged.publish(report=asdict(report), **notes)
    return report


def report_invalid_payloads(
    payloads: DataFrame, target: Table, part: str | None = None
) -> LoadReport:
    """Record each invalid response and its reason in the target's `invalid_payloads` companion table."""
    stats = report_invalid_rows(
        hourly.with_validation_status(payloads),
        "status",
        hourly.PAYLOAD_ERRORS,
        target.companion("invalid_payloads"),
        part,
        extracted=total(when(col("status") == "valid", col("grid_slots"))),
        complete=total("complete_slots"),
    )
    row_counts = {stage: stats[stage] for stage in ("extracted", "complete")}
    log.info("hourly weather: %s", format_counts(row_counts))
    return LoadReport(stats["sound"], stats["faulty"], row_counts)


def refresh_hourly_weather(fetches: DataFrame, target: Table) -> None:
    """Apply full refreshes to the hourly table in `run_at` order, publishing after each unprocessed run.

    A place's rows are replaced only if all its responses are valid and yield at least one hourly record. Otherwise its
    existing rows are retained and the load is recorded in the `failed_loads` companion table.
    """
    load_statuses = materialize(hourly.validate_loads(fetches))
    report_invalid_rows(
        load_statuses, "status", hourly.LOAD_ERRORS, target.companion("failed_loads")
    )
    valid_loads = load_statuses.filter(col("status") == "passed").drop("status")
    hourly_df = hourly.hourly_weather(
        skew_safe_join(fetches, valid_loads, valid_loads.columns, "left_semi"),
        within=["run_at"],
    )
    for run_at in iter_run_times(load_statuses):
        if not is_run_processed(target, run_at):
            existing_df = target.read(or_empty=schemas.LOADED_HOURLY_WEATHER)
            retained_df = skew_safe_join(
                existing_df,
                get_run_extract(valid_loads, run_at),
                ["place_id"],
                "left_anti",
            )
            new_df = hourly_df.filter(col("run_at") == time_literal(run_at))
            target.replace(
                new_df.unionByName(retained_df), **build_run_metadata(run_at)
            )


def ingest_observations(
    landing: Landing, target: Table, then: Callable[[DataFrame], None] | None = None
) -> None:
    """Overwrite `target` with one row per valid landed poll. The `then` callback receives the cached parsed polls."""
    with parsed_polls(landing.read(schemas.POLLS), target) as parsed_df:
        target.replace(polls.accepted(parsed_df).drop("polled_at"))
        if then:
            then(parsed_df)


def ingest_documents(landing: Landing, places: DataFrame, target: Table) -> LoadReport:
    """Overwrite `target` with one row per valid weather service document, matched to its nearest place.

    Invalid documents are recorded in the `rejected_documents` companion table with their file path and reason.
    """
    documents = landing.read(schemas.DOCUMENTS).select("body", "_metadata.file_path")
    with cached(located.parse(documents)) as parsed_df:
        quarantine = target.companion("rejected_documents")
        stats = report_invalid_rows(
            parsed_df.select("file_path", "body", "reason"),
            "reason",
            polls.REJECT_REASONS,
            quarantine,
        )
        target.replace(
            located.with_nearest_place(located.observations(parsed_df), places)
        )
    return LoadReport(stats["sound"], stats["faulty"])


def create_current_weather(existing_df: DataFrame, target: Table) -> None:
    """Create the current-weather table from the rows that earlier loads left. An existing table is kept."""
    if not target.exists():
        target.replace(polls.normalize_stored_weather(existing_df))


def merge_observations(landing: Landing, target: Table) -> None:
    """Merge the landed polls into the current-weather table by place and date, in their order of arrival."""
    with parsed_polls(landing.read(schemas.POLLS), target) as parsed_df:
        existing_df = target.read(or_empty=schemas.WEATHER)
        target.replace(
            upsert(
                existing_df, polls.accepted(parsed_df), ["place_id", "date"], "poll_seq"
            )
        )


def quarantine_polls(
    parsed_df: DataFrame, quarantine: Table, part: str | None = None
) -> None:
    """Quarantine each rejected poll with its body and rejection reason."""
    report_invalid_rows(
        parsed_df.select(*schemas.POLLS.names, "reason"),
        "reason",
        polls.REJECT_REASONS,
        quarantine,
        part,
    )


@contextmanager
def parsed_polls(
    landed: DataFrame, target: Table, part: str | None = None
) -> Iterator[DataFrame]:
    """Parse and cache polls for reuse, and record rejected ones in the target's `rejected_polls` companion table."""
    with cached(polls.parse(landed)) as parsed_df:
        quarantine_polls(parsed_df, target.companion("rejected_polls"), part)
        yield parsed_df
