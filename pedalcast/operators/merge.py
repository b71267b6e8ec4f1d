"""Upserts and incremental merges of new rows into an existing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, isnotnull, isnull, struct, when

from pedalcast.functions.aggregates import sum_columns
from pedalcast.functions.labels import all_of
from pedalcast.operators.cleaning import keep_latest
from pedalcast.operators.columns import union_by_name
from pedalcast.operators.joins import skew_safe_join
from pedalcast.workspace import materialize


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Upsert `source` into `target`, as if its rows were applied one at a time in ascending `order_col` order.

    A matched source row overwrites every matching target row, even with nulls; an unmatched one is inserted. As in
    SQL, a key containing a null never matches, so such rows on both sides bypass the joins.
    """
    value_cols = [name for name in target.columns if name not in keys]
    has_key = all_of(col(key).isNotNull() for key in keys)
    latest_source = materialize(
        latest_per_key(source.select(*target.columns, order_col), keys, order_col).drop(
            order_col
        )
    )
    keyed_source = latest_source.filter(has_key)
    keyed_target = target.filter(has_key)

    updated = (
        skew_safe_join(
            keyed_target,
            keyed_source.select(*keys, struct(*value_cols).alias("_new")),
            keys,
        )
        .select(*keys, coalesce("_new", struct(*value_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )
    inserted = keyed_source.join(
        keyed_target.select(*keys).distinct(), list(keys), "left_anti"
    )
    return union_by_name(
        target.filter(~has_key), updated, inserted, latest_source.filter(~has_key)
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_col` and every row whose key contains a null.

    To upsert into a table that stores `order_col` with each row, union it with the new rows and call this function.
    """
    null_key_discriminator = when(
        ~all_of(col(key).isNotNull() for key in keys), col(order_col)
    )
    return keep_latest(
        df.withColumn("_apart", null_key_discriminator), [*keys, "_apart"], order_col
    ).drop("_apart")


def add_totals(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Add signed deltas to the stored totals and drop keys whose `count` is no longer positive."""
    combined = changes.unionByName(stored)
    return (
        combined.groupBy(*keys)
        .agg(*sum_columns(*changes.drop(*keys).columns))
        .filter(col(count) > 0)
    )


def compute_ledger_entries(batch: DataFrame, ledger: DataFrame, key: str) -> DataFrame:
    """Compute a batch's changelog entries for a table that holds only the keys seen exactly once.

    `batch` has one row per key with its occurrence count in `copies`, and `ledger` holds the existing entries. `sign`
    is 1 when a new key occurs once, -1 when a later duplicate retracts that row (the entry repeats its values), and 0
    when a new key is already duplicated. Further duplicates add no entry, so a ledger has at most two rows per key.
    """
    payload = struct(*batch.drop(key, "copies").columns)
    key_state = ledger.groupBy(key).agg(
        F.sum("sign").alias("_net"), first(payload).alias("_counted")
    )
    sign = when(isnull("_net"), (col("copies") == 1).cast("int")).when(
        col("_net") == 1, -1
    )
    return (
        batch.join(key_state, key, "left")
        .select(key, sign.alias("sign"), coalesce("_counted", payload).alias("_facts"))
        .filter(isnotnull("sign"))
        .select(key, "sign", "_facts.*")
    )
