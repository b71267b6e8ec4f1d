"""Helpers for applying a stream to tables one micro-batch at a time.

State is kept in tables rather than in the state store. Late data must never be dropped, so state never expires. Tables
can hold state of any size and make it readable by other jobs.

After a restart, Spark replays the in-flight batch. Each update is therefore either idempotent, or committed with the
batch's name and skipped if the table has already recorded that name.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    lit,
    month,
    pmod,
    xxhash64,
    year,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pedalcast.functions.times import to_month_index
from pedalcast.sources.folders import Folder
from pedalcast.sources.tables import PARTITION_COLUMN, StagedWrite, Table

POLL_INTERVAL = "30 minutes"

# Columns added by `repartition_by_bucket_and_month`. A window whose partition keys include them needs no extra shuffle.
REPARTITION_COLUMNS = (PARTITION_COLUMN, "_task")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, identified by its batch number and the stream ID stored in the checkpoint."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def name(self) -> str:
        """A batch identifier that is stable across replays and unique across batches and streams."""
        return f"{self.stream_id}-{self.number}"

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch has not yet been committed to the table.

        Raises if the table was not populated from this checkpoint, because a stream with a new checkpoint reprocesses
        all files and would double-count them.
        """
        version = table.version()
        last_batch = version.notes.get("batch", "")
        if version.number and not last_batch.startswith(self.stream_id):
            raise RuntimeError(
                f"{table.location} was not filled from this checkpoint; restore it or use a new table"
            )
        return last_batch != self.name

    def publish(self, staged: StagedWrite, **notes: Any) -> None:
        """Commit a staged write and record this batch in the table's metadata."""
        staged.publish(
            batch=self.name, n_buckets=get_bucket_count(staged.table), **notes
        )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, triggered every `interval`.

    Without an interval, the query processes all available data and stops.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            Folder(batch_df.sparkSession, checkpoint).read_text("metadata")
        )["id"]
        process_batch(MicroBatch(batch_df, stream_id, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )


def day_partition(timestamp: Column) -> Column:
    """Return the daily partition key (yyyy-MM-dd) for a timestamp."""
    return timestamp.cast("date").cast("string")


def month_partition(timestamp: Column) -> Column:
    """Return the monthly partition key (yyyyMM) for a timestamp."""
    return (year(timestamp) * 100 + month(timestamp)).cast("string")


def get_bucket_count(table: Table) -> int:
    """Return the table's number of hash buckets, fixed at the session's shuffle partition count on the first batch."""
    return table.note("n_buckets") or _get_shuffle_partitions(table)


def place_partition(table: Table, *periods: Column) -> Column:
    """Return a partition key made of the `place_id` hash bucket followed by any `periods`."""
    return concat_ws(
        "-", pmod(xxhash64("place_id"), lit(get_bucket_count(table))), *periods
    )


def get_affected_partitions(df: DataFrame, part: Column) -> list[str]:
    """Collect the distinct partition keys in `df`. The result size is bounded by the date range and bucket count."""
    return df.agg(collect_set(part)).first()[0]


def repartition_by_bucket_and_month(
    table: Table, df: DataFrame, timestamp: Column
) -> DataFrame:
    """Repartition rows for writing to a table partitioned by place bucket and month.

    Table partitions are assigned to tasks round-robin, since hashing the few partitions of one month would cause skew.
    If the session has more shuffle partitions than the table has buckets, each table partition is split by place.
    """
    n_buckets = get_bucket_count(table)
    n_tasks = n_buckets * math.ceil(_get_shuffle_partitions(table) / n_buckets)
    task_id = pmod(xxhash64("place_id"), lit(n_tasks)).cast("int") + to_month_index(
        year(timestamp), month(timestamp)
    )
    repartitioned_df = df.withColumn("_task", task_id).repartitionById(n_tasks, "_task")
    return repartitioned_df.withColumn(
        PARTITION_COLUMN, place_partition(table, month_partition(timestamp))
    )


def stage_partition_rewrite(
    table: Table,
    schema: StructType,
    names: list[str],
    part: Column,
    transform: Callable[[DataFrame], DataFrame],
) -> StagedWrite:
    """Stage a rewrite of the named partitions by applying `transform` to them. Other partitions are not read or written.

    If `transform` has already repartitioned its output, it should include `PARTITION_COLUMN` to skip the rebalance.
    """
    updated_df = transform(table.read(names, or_empty=schema))
    if PARTITION_COLUMN in updated_df.columns:
        return table.draft_parts(
            names, updated_df.select(*schema.names, PARTITION_COLUMN)
        )
    # Rebalancing produces a few evenly sized files per partition and splits large partitions across tasks.
    rebalanced_df = (
        updated_df.select(*schema.names)
        .withColumn("_part", part)
        .hint("rebalance", "_part")
        .drop("_part")
    )
    return table.draft_parts(names, rebalanced_df, part)


def _get_shuffle_partitions(table: Table) -> int:
    return int(table.spark.conf.get("spark.sql.shuffle.partitions"))
