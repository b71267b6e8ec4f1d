"""Daily refresh of the raw layer: rides first, then hourly weather."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from pedalcast import schemas
from pedalcast.jobs.reports import LoadReport
from pedalcast.jobs.rides import ingest_rides
from pedalcast.jobs.runs import is_run_processed, build_run_metadata
from pedalcast.jobs.weather import ingest_hourly_weather
from pedalcast.operators.columns import union_by_name
from pedalcast.sources.archives import DEFAULT_PUBLISHER, Publisher
from pedalcast.sources.landing import Landing
from pedalcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _LoadStep:
    table_name: str
    schema: StructType
    time_column: str
    load: Callable[..., LoadReport]


def refresh_raw_layer(
    month_ranges: DataFrame,
    archives: Landing,
    payloads: Landing,
    warehouse: Warehouse,
    run_at: datetime,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> DataFrame:
    """Refresh `raw_data.rides`, then `raw_data.weather_hourly`, and return one summary row per table.

    Each table is published with `run_at` in its metadata, so retrying the same run skips completed steps. A failed
    step leaves its table unchanged and does not block the next; all errors are raised together at the end.
    """
    steps = [
        _LoadStep(
            "rides",
            schemas.RIDES,
            "started_at",
            partial(ingest_rides, month_ranges, archives, publisher=publisher),
        ),
        _LoadStep(
            "weather_hourly",
            schemas.HOURLY_WEATHER,
            "date",
            partial(ingest_hourly_weather, payloads),
        ),
    ]
    summaries, errors = [], []
    for step_number, step in enumerate(steps, start=1):
        try:
            summaries.append(_run_step(step_number, step, warehouse, run_at))
        except Exception as exc:
            log.exception(
                "step %d failed; raw_data.%s is left as it was",
                step_number,
                step.table_name,
            )
            errors.append(exc)
    if errors:
        raise ExceptionGroup(f"the daily refresh of {run_at} failed", errors)
    return union_by_name(*summaries)


def _run_step(
    step_number: int, step: _LoadStep, warehouse: Warehouse, run_at: datetime
) -> DataFrame:
    table = warehouse.table("raw_data", step.table_name)
    report = (
        LoadReport(**table.note("report"))
        if is_run_processed(table, run_at)
        else step.load(table, **build_run_metadata(run_at))
    )
    return table.read(or_empty=step.schema).agg(
        lit(step_number).alias("step"),
        lit(step.table_name).alias("table_name"),
        lit(report.inputs_loaded).cast("long").alias("inputs_loaded"),
        lit(report.inputs_skipped).cast("long").alias("inputs_skipped"),
        count("*").alias("n_rows"),
        count_distinct("place_id").alias("n_places"),
        F.min(step.time_column).alias("first_time"),
        F.max(step.time_column).alias("last_time"),
    )
