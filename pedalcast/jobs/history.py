"""Persisted SCD Type 2 history tables.

Open versions share one partition, and the versions closed by each run get their own. A run therefore reads and
rewrites only the open partition, regardless of the size of the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, isnull, when

from pedalcast import schemas
from pedalcast.jobs.runs import is_run_processed, format_run_id, build_run_metadata
from pedalcast.operators import history
from pedalcast.operators.quality import require_primary_key
from pedalcast.plans import polls
from pedalcast.sources.landing import Landing
from pedalcast.sources.tables import StagedWrite, Table
from pedalcast.workspace import materialize

OPEN_PART = "open"


def update_history(
    target: Table,
    extract: DataFrame,
    tracking: history.ScdConfig,
    run_at: datetime,
    close_missing: bool = True,
) -> None:
    """Apply one run's extract to a history table. An extract with duplicate or null keys is rejected."""
    prepare_history(target, extract, tracking, run_at, close_missing)()


def prepare_history(
    target: Table,
    extract: DataFrame,
    tracking: history.ScdConfig,
    run_at: datetime,
    close_missing: bool = True,
) -> Callable[[], None]:
    """Stage and validate the changes for `update_history`. They become visible when the returned function is called."""
    if is_run_processed(target, run_at):
        return lambda: None
    open_versions = target.read([OPEN_PART], or_empty=history.versions_schema(extract))
    versions = history.apply_scd2_extract(
        open_versions, extract, tracking, run_at, close_missing
    )
    staged, counts = stage_versions(
        target, versions, tracking.keys, format_run_id(run_at)
    )
    require_primary_key(staged.read([OPEN_PART]), tracking.keys)
    return partial(staged.publish, **counts, **build_run_metadata(run_at))


def replace_history(
    target: Table, versions: DataFrame, id_columns: Sequence[str]
) -> None:
    """Overwrite an entire history table with fully recomputed versions."""
    staged, counts = stage_versions(
        target, versions, id_columns, "rebuilt", from_scratch=True
    )
    staged.publish(**counts)


def rebuild_current_weather_history(
    landing: Landing, target: Table, parsed_df: DataFrame | None = None
) -> None:
    """Rebuild the current-weather history by replaying all landed polls. Pass `parsed_df` to reuse cached polls."""
    if parsed_df is None:
        observations = materialize(
            polls.accepted(polls.parse(landing.read(schemas.POLLS)))
        )
    else:
        observations = polls.accepted(parsed_df)
    replace_history(target, polls.versions(observations), ["poll_seq"])


def stage_versions(
    target: Table,
    versions: DataFrame,
    id_columns: Sequence[str],
    run_id: str,
    from_scratch: bool = False,
) -> tuple[StagedWrite, dict[str, Any]]:
    """Stage a run's open and closed versions. Also return the metadata that `get_version_counts` reads."""
    is_open = isnull("valid_to")
    metrics = Observation()
    output_df = history.with_audit_columns(versions, id_columns).observe(
        metrics, count_if(is_open).alias("open"), count_if(~is_open).alias("closed")
    )
    previous = target.version()
    replaced, prev_closed = (
        (previous.parts, 0)
        if from_scratch
        else ([OPEN_PART], previous.notes.get("closed_versions", 0))
    )
    staged = target.draft_parts(
        replaced, output_df, when(is_open, OPEN_PART).otherwise(f"closed-{run_id}")
    )
    return staged, {
        "open_versions": metrics.get["open"],
        "closed_versions": prev_closed + metrics.get["closed"],
    }


def get_version_counts(table: Table) -> tuple[int, int]:
    """Return the total and open version counts from table metadata, without scanning the data."""
    metadata = table.version().notes
    n_open = metadata.get("open_versions", 0)
    return n_open + metadata.get("closed_versions", 0), n_open
