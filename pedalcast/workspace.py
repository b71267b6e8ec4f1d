"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pedalcast.sources.folders import Folder

# `spark.checkpoint.dir` cannot be set on a running session. This key can, and is used as a fallback.
FALLBACK_CHECKPOINT_DIR_KEY = "spark.pedalcast.checkpoint.dir"

# Intermediate paths written by the current thread within the innermost `materialize_alone` call.
_steps: ContextVar[list[str]] = ContextVar("steps")


def get_configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, or None if none is configured."""
    conf = spark.conf
    checkpoint_dir = (
        conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or conf.get(FALLBACK_CHECKPOINT_DIR_KEY, None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`."""
    if checkpoint_dir := get_configured_checkpoint_dir(spark):
        return checkpoint_dir.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/pedalcast-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving the optimizer accurate size stats."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.options(**(options or {})).parquet(path, partitionBy=list(partition_by))
    _steps.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return them with an aggregate metric observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("metric"))),
        observation.get["metric"],
    )


def materialize_alone(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute`, then delete only the intermediate results that `compute` materialized."""
    intermediate_paths: list[str] = []
    token = _steps.set(intermediate_paths)
    try:
        df = compute()
    finally:
        _steps.reset(token)
    result = materialize(df)
    for path in intermediate_paths:
        Folder(df.sparkSession, path).delete()
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising a failure, so none is left writing in the background.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
