"""Skew-safe joins from a fact table to a dimension table with one row per key."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from pedalcast.functions.aggregates import total
from pedalcast.workspace import materialize

# A key is salted only if it holds more than this share of all rows, so fewer than 10,000 hot keys are broadcast.
_MIN_HOT_KEY_SHARE = 1e-4

# Hot keys are split into slices sized to give about this many per core, subject to the row limits below.
_SLICES_PER_CORE = 16
_MIN_SLICE_ROWS, _MAX_SLICE_ROWS = 100, 1_000_000

_WORD_BYTES = 8


def skew_safe_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` (inner, left, left_semi or left_anti) without sending a hot key to a single task.

    The dimension's size is measured first, so it should be cheap to read twice: a stored or materialized table. It is
    broadcast if it fits the session's broadcast threshold. Otherwise the hot keys are salted. Finding them takes an
    extra pass over the facts, unless the caller provides `counts`: the frequent keys, each with its `count`.
    """
    keys = list(keys)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    hot_keys = _find_hot_keys(
        facts.groupBy(*keys).count() if counts is None else counts, keys
    )
    return _salted_join(facts, dimension, keys, how, broadcast(hot_keys))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the measured, uncompressed size of `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return False
    row_bytes = lit(_WORD_BYTES * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return df.agg(total(row_bytes)).first()[0] <= threshold


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Join after distributing each hot key's facts across its salts and replicating its dimension row for each salt.

    The salt is derived from a row's position in its partition, so exact duplicates are distributed too. Facts are
    sorted first so that a retried task assigns the same rows to each salt, regardless of input order.
    """
    n_salts = coalesce("_salts", lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            hot_keys, [col(key).eqNullSafe(col("_hot")[key]) for key in keys], "left"
        ).drop("_hot")

    sort_keys = (
        when(n_salts > 1, key_func(*facts.columns)) for key_func in (xxhash64, struct)
    )
    salt = pmod(xxhash64(monotonically_increasing_id()), n_salts)
    salted_facts = (
        with_salt_count(facts)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_salt", salt)
    )
    replicated_dim = with_salt_count(dimension).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_facts.drop("_salts")
        .join(replicated_dim.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with more rows than fit in one slice, as the struct `_hot`, with their salt count in `_salts`."""
    count, observation = col("count"), Observation()
    frequent_keys = materialize(
        counts.observe(observation, total(count).alias("n_rows")).filter(
            count > _MIN_SLICE_ROWS
        )
    )
    n_rows = observation.get.get("n_rows", 0)
    n_slices = _SLICES_PER_CORE * counts.sparkSession.sparkContext.defaultParallelism
    slice_rows = min(max(n_rows // n_slices, _MIN_SLICE_ROWS), _MAX_SLICE_ROWS)
    hot_keys = frequent_keys.filter(
        count > max(slice_rows, n_rows * _MIN_HOT_KEY_SHARE)
    )
    return hot_keys.select(
        struct(*keys).alias("_hot"), ceil(count / slice_rows).alias("_salts")
    )
