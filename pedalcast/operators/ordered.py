"""Order-dependent calculations within groups of any size.

A window over a whole group runs in a single task. These operators split each group into buckets of adjacent rows,
process the buckets in parallel, and run the group-wide window over just one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    rint,
    row_number,
    shiftright,
    struct,
)

from pedalcast.functions.aggregates import sum_columns
from pedalcast.operators.columns import union_by_name
from pedalcast.workspace import materialize

BUCKET_ROWS = 10_000


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Column, output_col: str
) -> DataFrame:
    """Materialize `df` with a nearly consecutive position that increases with `order_by` and is unique within a key.

    A distributed sort range-partitions the rows, and each task numbers its own partition. Bucketing by this position
    gives evenly sized buckets, however sparse or skewed the `order_by` values are.
    """
    return materialize(
        df.orderBy(*keys, order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: Column,
    output_col: str,
    width: int | None = None,
) -> DataFrame:
    """Add the maximum `value` over the preceding rows with the same key, or null if there are none.

    `position` is an integer that is unique within a key. Pass a bucket `width` if positions are known to be dense, as
    in an hourly time series; `df` is then read twice. Otherwise the rows are first renumbered by `with_position`.
    """
    if width is None:
        indexed = with_position(df, keys, position, "_turn")
        return with_preceding_max(
            indexed, keys, col("_turn"), value, output_col, BUCKET_ROWS
        ).drop("_turn")

    bucketed = df.withColumns(
        {"_position": position, "_bucket": floor(position / width), output_col: value}
    )
    across_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_bucket = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # Seed each bucket with an extra row holding the maximum of all earlier buckets. Its null position sorts first.
    bucket_maxima = bucketed.groupBy(*keys, "_bucket").agg(
        F.max(output_col).alias(output_col)
    )
    seeded = union_by_name(
        bucketed,
        bucket_maxima.withColumn(output_col, F.max(output_col).over(across_buckets)),
    )
    running_max = seeded.withColumn(output_col, F.max(output_col).over(within_bucket))
    return running_max.filter(col("_position").isNotNull()).drop("_position", "_bucket")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    columns: Sequence[str],
    width: int | None = None,
) -> DataFrame:
    """Add the struct `previous` with `columns` from the key's previous row, like `lag`; null on the first row."""
    return with_preceding_max(
        df,
        keys,
        position,
        struct(position.alias("_position"), *columns),
        "previous",
        width,
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    columns: Sequence[str],
    width: int | None = None,
) -> DataFrame:
    """Add the struct `next` with `columns` from the key's next row, like `lead`; null on the last row."""
    reverse_position = bitwise_not(position)
    return with_preceding_max(
        df,
        keys,
        reverse_position,
        struct(reverse_position.alias("_position"), *columns),
        "next",
        width,
    )


def running_peak(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    delta: Column,
    bucket: Column,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return each key's maximum running sum of `delta` (`peak`) and the time it is first reached (`peak_at`).

    `df` must have one row per key and `time_col` value, and `bucket` must be non-decreasing over time. The columns
    named in `totals` are summed in the same pass.
    """
    within_bucket = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    across_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def earliest_peak(running_sum: Column, timestamp: Column) -> Column:
        return F.min(
            struct((-running_sum).alias("depth"), timestamp.alias("at"))
        ).alias("_best")

    bucket_peaks = (
        df.withColumns({"_bucket": bucket, "_change": delta})
        .withColumn("_level", F.sum("_change").over(within_bucket))
        .groupBy(*keys, "_bucket")
        .agg(
            earliest_peak(col("_level"), col(time_col)),
            *sum_columns("_change", *totals),
        )
    )
    return (
        bucket_peaks.withColumn(
            "_level",
            coalesce(F.sum("_change").over(across_buckets), lit(0))
            - col("_best.depth"),
        )
        .groupBy(*keys)
        .agg(earliest_peak(col("_level"), col("_best.at")), *sum_columns(*totals))
        .select(
            *keys,
            *totals,
            (-col("_best.depth")).alias("peak"),
            col("_best.at").alias("peak_at"),
        )
    )


def lower_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    width: float,
) -> DataFrame:
    """Return each key's exact median of `value_col` (the lower one for an even count) and its total `weight_col`.

    `histogram` holds each value with its frequency. It is read twice: first to find which bucket of size `width`
    contains the median, then to sort only that bucket.
    """
    bucketed = histogram.select(
        *keys, value_col, weight_col, rint(col(value_col) / width).alias("_bucket")
    )
    across_buckets = Window.partitionBy(*keys).orderBy("_bucket")
    median_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum(weight_col).alias("_inside"))
        .withColumns(
            {
                "_total": F.sum("_inside").over(Window.partitionBy(*keys)),
                "_below": F.sum("_inside").over(across_buckets) - col("_inside"),
            }
        )
        .withColumn("_rank", shiftright(col("_total") + 1, 1) - col("_below"))
        .filter(col("_rank").between(1, col("_inside")))
    )
    return (
        bucketed.join(median_buckets, [*keys, "_bucket"])
        .withColumn(
            "_reached",
            F.sum(weight_col).over(
                Window.partitionBy(*keys, "_bucket").orderBy(value_col)
            ),
        )
        .filter(col("_reached") >= col("_rank"))
        .groupBy(*keys, "_bucket")
        .agg(F.min(value_col).alias(value_col), F.max("_total").alias(weight_col))
        .drop("_bucket")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in `rank_col`.

    Spark applies a small limit on both sides of the shuffle, so a task sends at most `limit` rows per key.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)
