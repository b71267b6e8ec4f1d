"""Streaming jobs for ride data. After each micro-batch, the tables match a batch run over all rows received so far.

A duplicate ride ID retracts the original ride, no matter how late it arrives. Each stream therefore maintains a ledger
of the IDs it has seen, with only the columns needed for a retraction. The ledger is bucketed by ID, so joins shuffle
only the incoming batch. Only the table partitions for the places and months in the batch are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnull,
    lit,
    month,
    sequence,
    struct,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from pedalcast import schemas
from pedalcast.functions.times import to_month_index
from pedalcast.jobs.rides import report_skipped_archives
from pedalcast.operators.merge import add_totals, compute_ledger_entries
from pedalcast.plans import archives, demand, ridership, rides
from pedalcast.sources.archives import (
    DEFAULT_PUBLISHER,
    Publisher,
    build_month_manifest,
    stream_archives,
)
from pedalcast.sources.bucketed import BucketedTable
from pedalcast.sources.landing import Landing
from pedalcast.sources.tables import Table
from pedalcast.streaming.batches import (
    POLL_INTERVAL,
    MicroBatch,
    get_bucket_count,
    month_partition,
    place_partition,
    stage_partition_rewrite,
    start,
    get_affected_partitions,
)
from pedalcast.workspace import materialize, materialize_with_metric


def keep_rides(
    month_ranges: DataFrame,
    landing: Landing,
    target: Table,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
    publisher: Publisher = DEFAULT_PUBLISHER,
) -> StreamingQuery:
    """Ingest ride archives as they arrive, reading each archive once."""
    manifest = build_month_manifest(month_ranges, publisher)
    partition_key = place_partition(target, month_partition(col("started_at")))
    ledger_columns = ["ride_id", "copies", "place_id", "started_at"]

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(target):
            return
        statuses_df, records_df = archives.extract(
            manifest, batch.rows, more_to_come=True
        )
        report_skipped_archives(statuses_df, target, batch.name)
        incoming_df = _deduplicate_complete_rows(records_df, schemas.RIDES.names)
        entries_df = _record_batch_in_ledger(
            batch, target, incoming_df, lambda df: df.select(*ledger_columns)
        )
        changes_df = entries_df.filter(col("sign") != 0)

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            inserts_df = incoming_df.join(
                entries_df.filter(col("sign") == 1), "ride_id", "left_semi"
            ).drop("copies")
            return existing_df.join(
                entries_df.filter(col("sign") == -1), "ride_id", "left_anti"
            ).unionByName(inserts_df)

        batch.publish(
            stage_partition_rewrite(
                target,
                schemas.RIDES,
                get_affected_partitions(changes_df, partition_key),
                partition_key,
                apply_changes,
            )
        )

    return start(stream_archives(landing), process_batch, checkpoint, interval)


def keep_monthly_summary(
    landing: Landing,
    target: Table,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Incrementally update each place's monthly summary by adding each batch's rides to the running totals."""
    totals_table = target.companion("totals")
    columns = [
        "ride_id",
        "place_id",
        "start_year",
        "start_month",
        "member_casual",
        "rideable_type",
        "duration",
    ]
    partition_key = place_partition(totals_table)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(totals_table):
            entries_df = _record_batch_in_ledger(
                batch, target, _deduplicate_complete_rows(batch.rows, columns)
            )
            deltas_df = ridership.monthly_totals(
                entries_df, by=["place_id"], weight=col("sign")
            )
            apply_deltas = partial(
                add_totals,
                changes=deltas_df,
                keys=["place_id", "year", "month"],
                count="total_rides",
            )
            affected_partitions = get_affected_partitions(entries_df, partition_key)
            batch.publish(
                stage_partition_rewrite(
                    totals_table,
                    deltas_df.schema,
                    affected_partitions,
                    partition_key,
                    apply_deltas,
                ),
                touched=affected_partitions,
            )
        affected_partitions = totals_table.note("touched")
        summary_df = ridership.with_average_duration(
            totals_table.read(affected_partitions)
        )
        stage_partition_rewrite(
            target,
            schemas.PLACE_MONTHLY_SUMMARY,
            affected_partitions,
            partition_key,
            lambda _: summary_df,
        ).publish()

    return start(
        landing.stream(schemas.RIDE_EXTRACT), process_batch, checkpoint, interval
    )


def keep_rides_by_comfort(
    hours: DataFrame,
    places: DataFrame,
    landing: Landing,
    target: Table,
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain daily ride counts per place and comfort index, looking up each ride's start hour in `hours`.

    With a plain hourly weather table, every batch does a full scan. Pass the result of `materialize_hourly_comfort`
    instead to read only the months that the batch's rides fall in.
    """
    keys = ["place_id", "ride_day", "comfort_index"]
    partition_key = place_partition(target, year("ride_day"))
    comfort_df = hours if "_month" in hours.columns else _compute_hourly_comfort(hours)

    def with_comfort(incoming_df: DataFrame) -> DataFrame:
        enriched_df = demand.with_weather(
            incoming_df,
            _filter_hours_for_batch(incoming_df, comfort_df),
            places,
            rated=True,
        )
        dated_df = enriched_df.withColumn("ride_day", col("started_at").cast("date"))
        return dated_df.select("ride_id", "copies", "member_casual", *keys)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(target):
            return
        incoming_df = _deduplicate_complete_rows(
            batch.rows, ["ride_id", "place_id", "started_at", "member_casual"]
        )
        entries_df = _record_batch_in_ledger(batch, target, incoming_df, with_comfort)
        deltas_df = entries_df.groupBy(*keys).agg(
            *ridership.ride_counts(bike_types=(), weight=col("sign"))
        )

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            return add_totals(existing_df, deltas_df, keys, "total_rides")

        batch.publish(
            stage_partition_rewrite(
                target,
                schemas.DAILY_RIDES_BY_COMFORT,
                get_affected_partitions(entries_df, partition_key),
                partition_key,
                apply_deltas,
            )
        )

    return start(
        landing.stream(schemas.RIDE_EXTRACT), process_batch, checkpoint, interval
    )


def materialize_hourly_comfort(hours: DataFrame) -> DataFrame:
    """Materialize the hourly comfort index in files sorted by `_month`, so that filters on it can skip pages."""
    return materialize(_compute_hourly_comfort(hours).sortWithinPartitions("_month"))


def get_ledger_table(target: Table) -> BucketedTable:
    """Return the ledger table of the stream that writes to `target`, bucketed by `ride_id`."""
    table = target.companion("ledger")
    return BucketedTable(
        table.spark, table.location, key="ride_id", n_buckets=get_bucket_count(table)
    )


def lookup_ledger_entries(incoming_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the ledger entries for the incoming ride IDs. The hash join neither shuffles nor sorts the bucketed ledger."""
    return ledger_df.join(
        incoming_df.select("ride_id").hint("shuffle_hash"), "ride_id", "left_semi"
    )


def _compute_hourly_comfort(hours: DataFrame) -> DataFrame:
    return demand.with_comfort_rating(hours).select(
        "place_id", "date", "comfort_index", _month(col("date")).alias("_month")
    )


def _filter_hours_for_batch(incoming_df: DataFrame, hours: DataFrame) -> DataFrame:
    """Filter `hours` to the places and days that a batch's rides can match. Only the `_month` filter is pushed down."""
    start_date = col("started_at").cast("date")
    # UTC offsets are less than 24 hours, so one day on either side covers every time zone.
    days_df = incoming_df.select(
        "place_id", explode(sequence(start_date - 1, start_date + 1)).alias("_day")
    ).distinct()
    date_bounds = struct(
        F.min("_day"), F.max("_day") + 1, collect_set(_month(col("_day")))
    )
    days_df, (min_day, max_day, months) = materialize_with_metric(days_df, date_bounds)
    in_range_df = hours.filter(
        col("date").between(
            *(lit(day).cast("timestamp_ntz") for day in (min_day, max_day))
        )
    )
    pruned_df = in_range_df.filter(col("_month").isin(months)).withColumn(
        "_day", col("date").cast("date")
    )
    return pruned_df.join(days_df, ["place_id", "_day"], "left_semi").drop("_day")


def _month(timestamp: Column) -> Column:
    return to_month_index(year(timestamp), month(timestamp))


def _deduplicate_complete_rows(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a batch's complete rows by ride ID, with each ID's row count in `copies`."""
    complete_df = rides.aggregate_by_ride_id(raw_df).filter(isnull("fault"))
    return materialize(
        rides.with_derived_columns(complete_df).select(*columns, "copies")
    )


def _record_batch_in_ledger(
    batch: MicroBatch,
    target: Table,
    incoming_df: DataFrame,
    project: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Idempotently append a batch to the ledger of `target` and return its entries. `project` selects their columns."""
    ledger = get_ledger_table(target)
    if batch.is_new_to(ledger):
        projected_df = project(incoming_df)
        ledger_df = ledger.read(
            or_empty=projected_df.withColumn("sign", lit(0)).drop("copies").schema
        )
        entries_df = compute_ledger_entries(
            projected_df, lookup_ledger_entries(incoming_df, ledger_df), "ride_id"
        )
        batch.publish(ledger.draft_part(batch.name, entries_df))
    return ledger.read([batch.name])
