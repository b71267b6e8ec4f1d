"""Checkpoint the steps of a long job to the shared folder, so that losing an executor recomputes at most one step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from pedalcast.session import ensure_shared_folder
from pedalcast.workspace import materialize, materialize_alone, materialize_with_metric

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default, the Parquet writer uses 128 MB row groups and checks their size only every 100 to 10,000 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` and return it as a Parquet scan."""
    with _shuffle_cleanup(ensure_shared_folder(df.sparkSession)):
        return materialize(df)


def store_large_rows(df: DataFrame) -> DataFrame:
    """Like `store`, for megabyte-sized rows. A scan decodes thousands of rows at once, but at most one row group."""
    with _shuffle_cleanup(ensure_shared_folder(df.sparkSession)):
        return materialize(df, options=_SMALL_ROW_GROUP_OPTIONS)


def store_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `store`, but also return the value of the aggregate `metric` over `df`."""
    with _shuffle_cleanup(ensure_shared_folder(df.sparkSession)):
        return materialize_with_metric(df, metric)


def leaving_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transform with large or sensitive intermediates to materialize its result and then delete them."""

    @wraps(compute)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with _shuffle_cleanup(ensure_shared_folder(df.sparkSession)):
            return materialize_alone(lambda: compute(df, *args, **kwargs))

    return wrapper


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup unless already configured. A written step's shuffle files are never reread."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
