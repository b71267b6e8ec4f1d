"""Track the last run applied to a table so that reruns are idempotent."""

from __future__ import annotations

import logging
from datetime import datetime

from pedalcast.sources.tables import Table

log = logging.getLogger(__name__)


def build_run_metadata(run_at: datetime) -> dict[str, str]:
    """Build the table metadata to publish with a run's rows."""
    return {"run_at": run_at.isoformat()}


def format_run_id(run_at: datetime) -> str:
    """Format a run timestamp for use in a partition name."""
    return run_at.strftime("%Y%m%dT%H%M%S.%f")


def is_run_processed(table: Table, run_at: datetime) -> bool:
    """Return whether this run or a later one has been published to the table. Runs are never applied out of order."""
    last_run_at = table.note("run_at")
    is_processed = (
        last_run_at is not None and datetime.fromisoformat(last_run_at) >= run_at
    )
    if is_processed:
        log.info(
            "%s already stands at the run of %s; skipping the run of %s",
            table.location,
            last_run_at,
            run_at,
        )
    return is_processed
