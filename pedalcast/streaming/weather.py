"""Streaming jobs for the weather feeds.

Polls may be out of order by event time. The history, comfort change and outage streams depend on arrival order, so
they fail on a batch containing a poll that should have arrived in an earlier batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from pedalcast import schemas
from pedalcast.jobs import nowcast
from pedalcast.jobs.analytics import run_not_null_checks, report_checks
from pedalcast.jobs.history import OPEN_PART, stage_versions
from pedalcast.jobs.weather import parsed_polls, report_invalid_payloads
from pedalcast.operators.cleaning import keep_latest
from pedalcast.operators.columns import union_by_name
from pedalcast.operators.merge import latest_per_key
from pedalcast.operators.quality import DataQualityError
from pedalcast.plans import hourly, polls
from pedalcast.sources.landing import Landing
from pedalcast.sources.tables import Table
from pedalcast.sources.warehouse import Warehouse
from pedalcast.streaming.batches import (
    REPARTITION_COLUMNS,
    POLL_INTERVAL,
    MicroBatch,
    day_partition,
    repartition_by_bucket_and_month,
    month_partition,
    place_partition,
    stage_partition_rewrite,
    start,
    get_affected_partitions,
)
from pedalcast.workspace import cached, run_concurrently

_PLACE_DATE_KEY = ["place_id", "date"]


def keep_current_weather(
    landing: Landing,
    target: Table,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain a table with the latest valid poll for each place."""
    return _start_poll_stream(
        landing,
        target,
        lambda batch: _replace_current(batch, target),
        checkpoint,
        interval,
    )


def keep_observations(
    landing: Landing,
    target: Table,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Upsert observations by place and date, keeping the last to arrive. Rows with a null date are all kept."""
    return _start_poll_stream(
        landing,
        target,
        lambda batch: _upsert_observations(batch, target),
        checkpoint,
        interval,
    )


def keep_hourly_rollup(
    landing: Landing,
    target: Table,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain a rollup of observations by local hour. A revision can lower a maximum, so affected days are recomputed."""
    observations_table = target.companion("observations")

    def process_batch(batch: MicroBatch) -> None:
        affected_days = _upsert_observations(batch, observations_table)
        rollup_df = polls.hourly_rollup(observations_table.read(affected_days))
        stage_partition_rewrite(
            target,
            schemas.OBSERVATION_ROLLUP,
            affected_days,
            day_partition(col("hour_start")),
            lambda _: rollup_df,
        ).publish()

    return _start_poll_stream(landing, target, process_batch, checkpoint, interval)


def keep_current_weather_history(
    landing: Landing,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain `raw_data.weather_current`, `analytics.weather_comfort_live` and `snapshots.weather_polls_history`.

    Each poll is applied to the history individually, even when several share a batch. A poll that fails the not-null
    checks still updates its place's current weather, but not the history. The analytics refresh writes none of these
    tables, so it can run concurrently.
    """
    current_table = warehouse.table("raw_data", "weather_current")
    history_table = warehouse.table("snapshots", "weather_polls_history")

    def refresh_tables(batch: MicroBatch) -> None:
        _replace_current(batch, current_table)
        warehouse.store(
            "analytics",
            "weather_comfort_live",
            polls.with_comfort(current_table.read()),
        )

    def run_quality_checks(batch: MicroBatch) -> None:
        report_checks(
            run_not_null_checks(
                {"weather_comfort": polls.with_comfort(polls.accepted(batch.rows))}
            )
        )

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            warehouse.spark,
            partial(refresh_tables, batch),
            partial(run_quality_checks, batch),
        )
        if batch.is_new_to(history_table):
            _update_history(batch, history_table)

    return _start_poll_stream(
        landing,
        current_table,
        _with_order_check(history_table, process_batch),
        checkpoint,
        interval,
    )


def append_comfort_changes(
    landing: Landing,
    target: Table,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Append an event whenever a place's comfort index changes."""
    state_table = target.companion("newest_readings")

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(state_table):
            return
        incoming_df = polls.select_comfort_readings(polls.accepted(batch.rows))
        previous_df = state_table.read(or_empty=incoming_df.schema)
        staged_events, staged_state = run_concurrently(
            target.spark,
            lambda: target.draft_part(
                batch.name, polls.comfort_changes(incoming_df, previous_df)
            ),
            lambda: state_table.draft(
                polls.newest_readings(incoming_df.unionByName(previous_df))
            ),
        )
        staged_events.publish()
        batch.publish(staged_state)

    return _start_poll_stream(
        landing, target, _with_order_check(target, process_batch), checkpoint, interval
    )


def append_poll_outages(
    landing: Landing,
    target: Table,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Append an outage record whenever a place's feed recovers from a period with no valid payload."""
    state_table = target.companion("unfinished_waits")

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(state_table):
            return
        intervals_df = polls.compute_poll_intervals(
            batch.rows, state_table.read([OPEN_PART]) if state_table.exists() else None
        )
        staged_state = state_table.draft_parts(
            [OPEN_PART, "finished"],
            intervals_df,
            when(isnull("until"), OPEN_PART).otherwise("finished"),
        )
        target.draft_part(
            batch.name, polls.find_outages(staged_state.read(["finished"]))
        ).publish()
        batch.publish(staged_state)

    return _start_poll_stream(
        landing, target, _with_order_check(target, process_batch), checkpoint, interval
    )


def append_nowcasts(
    model: Table,
    places: DataFrame,
    landing: Landing,
    target: Table,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Append the predicted ride count for each observation's hour. The demand model is loaded once, at startup."""
    demand_model = nowcast.load_model(model)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(target):
            batch.publish(
                target.draft_part(
                    batch.name,
                    nowcast.predict_demand(
                        demand_model, polls.accepted(batch.rows), places
                    ),
                )
            )

    return _start_poll_stream(landing, target, process_batch, checkpoint, interval)


def keep_hourly_weather(
    landing: Landing,
    target: Table,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Merge archive responses into the hourly table, rewriting only the affected (place bucket, month) partitions."""
    partition_key = place_partition(target, month_partition(col("date")))

    def merge_batch(batch: MicroBatch) -> None:
        incoming_df = hourly.explode_complete_slots(batch.rows)

        def upsert(existing_df: DataFrame) -> DataFrame:
            # Only the batch can contain duplicate hours. Deduplicate it first so existing rows need only one shuffle.
            combined_df = keep_latest(
                incoming_df, _PLACE_DATE_KEY, "payload_id"
            ).unionByName(existing_df.select(*incoming_df.columns))
            repartitioned_df = repartition_by_bucket_and_month(
                target, combined_df, col("date")
            )
            return hourly.with_derived_columns(
                hourly.deduplicate_hours(repartitioned_df, REPARTITION_COLUMNS),
                REPARTITION_COLUMNS,
            )

        batch.publish(
            stage_partition_rewrite(
                target,
                schemas.MERGED_HOURLY_WEATHER,
                get_affected_partitions(incoming_df, partition_key),
                partition_key,
                upsert,
            )
        )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as payloads_df:
            report_invalid_payloads(payloads_df, target, batch.name)
            merge_batch(replace(batch, rows=payloads_df))

    return start(
        landing.stream(schemas.HOURLY_PAYLOADS), process_batch, checkpoint, interval
    )


def _start_poll_stream(
    landing: Landing,
    target: Table,
    process_batch: Callable[[MicroBatch], object],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that passes parsed polls to `process_batch`. Rejected polls are reported alongside `target`."""

    def on_batch(batch: MicroBatch) -> None:
        with parsed_polls(batch.rows, target, batch.name) as parsed_df:
            process_batch(replace(batch, rows=parsed_df))

    return start(landing.stream(schemas.POLLS), on_batch, checkpoint, interval)


def _with_order_check(
    target: Table, process_batch: Callable[[MicroBatch], None]
) -> Callable[[MicroBatch], None]:
    """Wrap `process_batch` to fail before it runs if any `poll_seq` is at or below its place's high-water mark."""
    high_water_marks = target.companion("last_polls")

    def check_and_process(batch: MicroBatch) -> None:
        if not batch.is_new_to(high_water_marks):
            return
        incoming_df = batch.rows.select("place_id", "poll_seq")
        late_metrics = Observation()
        previous_df = high_water_marks.read(
            or_empty=incoming_df.schema
        ).withColumnRenamed("poll_seq", "earlier")
        by_place = union_by_name(incoming_df, previous_df).groupBy("place_id")
        max_seq = F.max(coalesce("poll_seq", "earlier"))
        is_late = F.min("poll_seq") <= F.max("earlier")
        flagged_df = by_place.agg(max_seq.alias("poll_seq"), is_late.alias("is_late"))
        staged = high_water_marks.draft(
            flagged_df.observe(
                late_metrics, count_if("is_late").alias("n_places")
            ).drop("is_late")
        )
        if n_late_places := late_metrics.get.get("n_places"):
            raise DataQualityError(
                f"polls of {n_late_places} places landed after later ones; rebuild {target.location} in order"
            )
        process_batch(batch)
        batch.publish(staged)

    return check_and_process


def _replace_current(batch: MicroBatch, target: Table) -> None:
    incoming_df = polls.accepted(batch.rows).drop("polled_at")
    target.replace(
        polls.get_latest_per_place(
            incoming_df.unionByName(target.read(or_empty=schemas.OBSERVATIONS))
        )
    )


def _update_history(batch: MicroBatch, history_table: Table) -> None:
    """Apply a batch's polls on top of the open versions in the history table. Closed versions are left unchanged."""
    incoming_df = polls.accepted(batch.rows)
    open_versions_df = history_table.read(
        [OPEN_PART], or_empty=schemas.OBSERVATION_VERSIONS
    )
    previous_polls_df = open_versions_df.withColumnRenamed(
        "valid_from", "polled_at"
    ).select(*incoming_df.columns)
    staged, counts = stage_versions(
        history_table,
        polls.versions(incoming_df.unionByName(previous_polls_df)),
        ["poll_seq"],
        batch.name,
    )
    batch.publish(staged, **counts)


def _upsert_observations(batch: MicroBatch, target: Table) -> list[str]:
    """Upsert a batch into a table partitioned by day and return the affected days."""
    incoming_df = polls.accepted(batch.rows).drop("polled_at")
    day_key = day_partition(col("date"))
    undated_partition = f"undated-{batch.name}"
    affected_days = get_affected_partitions(incoming_df, day_key)

    def upsert(existing_df: DataFrame) -> DataFrame:
        return latest_per_key(
            incoming_df.unionByName(existing_df), _PLACE_DATE_KEY, "poll_seq"
        )

    stage_partition_rewrite(
        target,
        schemas.OBSERVATIONS,
        [*affected_days, undated_partition],
        coalesce(day_key, lit(undated_partition)),
        upsert,
    ).publish()
    return affected_days
