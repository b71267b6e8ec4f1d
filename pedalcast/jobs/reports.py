"""Job reporting: invalid rows are written to a table, and only their counts are logged."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from pedalcast.operators.columns import alias_columns
from pedalcast.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and skipped inputs, and the row count after each stage of a load."""

    inputs_loaded: int
    inputs_skipped: int
    rows: Mapping[str, int] = field(default_factory=dict)


def report_invalid_rows(
    df: DataFrame,
    column: str,
    error_codes: Sequence[str],
    target: Table,
    part: str | None = None,
    **metrics: Column,
) -> dict[str, int]:
    """Write the rows whose `column` is in `error_codes` to `target`, and log the count for each code.

    The rows overwrite the table, or are added as a partition if `part` is given. Returns the invalid (`faulty`) and
    valid (`sound`) row counts, plus any extra `metrics`, which are computed over all rows in the same pass.
    """
    is_invalid = col(column).isin(*error_codes)
    counts = {code: count_if(col(column) == code) for code in error_codes}
    totals = {
        "faulty": count_if(is_invalid),
        "sound": F.count("*") - count_if(is_invalid),
    }
    observation = Observation()
    invalid_df = df.observe(
        observation, *alias_columns(counts | totals | metrics)
    ).filter(is_invalid)
    staged = (
        target.draft(invalid_df)
        if part is None
        else target.draft_part(part, invalid_df)
    )
    stats = observation.get
    if part is None or stats["faulty"]:
        staged.publish()
    if stats["faulty"]:
        error_counts = {code: stats[code] for code in error_codes if stats[code]}
        log.warning(
            "set aside %s; see %s", format_counts(error_counts), target.location
        )
    return stats


def format_counts(counts: Mapping[str, int]) -> str:
    """Format named counts as a single log line."""
    return ", ".join(f"{name}={count}" for name, count in counts.items())
