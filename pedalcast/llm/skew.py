"""Skew handling for keys that may hold a third of all rows. These helpers affect partitioning only, never results.

Rows are divided into notional equal-sized *slices*, several per shuffle partition. A key is *skewed* if it fills more
than one slice. There are therefore always fewer than `MAX_SLICES` skewed keys, so they are safe to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pedalcast.functions.aggregates import total
from pedalcast.llm.steps import store_with_metric

MAX_SLICES = 1 << 15

_SLICES_PER_PARTITION = 8
_MIN_SLICE_ROWS = 32
_ONE_DOCUMENT_IN, _MIN_SIGHTINGS = 32, 4


def slice_rows(
    spark: SparkSession, n_rows: int, at_least: int = _MIN_SLICE_ROWS
) -> int:
    """Return the number of rows per slice for a dataset of `n_rows` rows."""
    n_slices = min(
        _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SLICES,
    )
    return max(math.ceil(n_rows / n_slices), at_least)


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the skewed keys from a fixed-rate sample of documents, for use when key counts are not yet known."""
    sample = df.filter(pmod(xxhash64("doc_id"), lit(_ONE_DOCUMENT_IN)) == 0)
    frequent_keys = sample.groupBy(*keys).count().filter(col("count") >= _MIN_SIGHTINGS)
    frequent_keys, n_occurrences = store_with_metric(frequent_keys, total("count"))
    return frequent_keys.filter(
        col("count") > slice_rows(df.sparkSession, n_occurrences, at_least=0)
    ).select(*keys)


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups`, a materialized table with one row per key and that key's row count in column `size`.

    Rows with a skewed key are salted by a hash of `spread_by`, so a retried task sends each row to the same partition.
    The matching `groups` row is replicated once per salt.
    """
    n_rows, max_group_size = groups.agg(total(size), F.max(size)).first()
    keys = list(keys)
    rows_per_salt = slice_rows(groups.sparkSession, n_rows)
    if not n_rows or max_group_size <= rows_per_salt:
        return df.join(groups, keys, how)

    required_salts = ceil(col(size) / rows_per_salt).cast("int").alias("_salts")
    skewed_keys = broadcast(groups.select(*keys, required_salts).filter("_salts > 1"))
    n_salts = coalesce("_salts", lit(1))
    salted = df.join(skewed_keys, keys, "left").withColumn(
        "_salt", pmod(F.hash(*spread_by), n_salts)
    )
    replicated = groups.join(skewed_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
