"""Mix sources to target weights using only DataFrame operations.

Each document gets a pseudo-random hash key. A source's keys are split into ranges that are sorted in parallel, and the
range totals turn the local running sums into prefix sums over the whole source. Each source contributes as many full
epochs as its word budget allows, followed by a partial epoch that ends exactly at the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    split,
    sqrt,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from pedalcast.llm.documents import (
    deduplicate_by_id,
    pack_columns,
    text_or_empty,
    unpack_columns,
    word_count,
)
from pedalcast.llm.skew import salted_join
from pedalcast.llm.steps import store

_KEY_SPACE = 2.0**64


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a `weight` to each `source` by cycling through `pattern`, with sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(
        lit([float(weight) for weight in pattern]), source_index % len(pattern)
    )
    return documents.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document, including repeats.

    A budget of `total_share` times the total word count is allocated to sources by `weights` (`source`, `weight`). Each
    target is capped at `max_epochs` times the source's size, and the excess is redistributed by weight. Returns
    `doc_id`, `size`, `source_size`, `target`, `taken` and `source`. Per source, `taken` sums to the rounded target.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null or empty text
    has size 0. Key ties are broken by id, so the plan depends on `seed` but not on partitioning. Ids are handled as in
    `deduplicate_by_id`, and other columns are ignored.
    """
    if total_share < 0 or max_epochs <= 0:
        raise ValueError(
            "total_share must not be negative and max_epochs must be positive"
        )
    documents = deduplicate_by_id(documents.select("doc_id", "text", "source"))
    key = xxhash64(lit(seed), "doc_id")
    doc_sizes = store(
        documents.select(
            "doc_id",
            _null_safe_source_key(),
            word_count(text_or_empty()).alias("size"),
            key.alias("key"),
        )
    )
    source_targets = store(
        _compute_source_targets(doc_sizes, weights, total_share, max_epochs)
    )
    prefix_sums = _with_prefix_sums(
        salted_join(
            doc_sizes,
            source_targets,
            ["pool"],
            size="n_documents",
            spread_by=["doc_id"],
        )
    )

    budget = F.round("target").cast("long")
    partial_epoch_budget = coalesce(try_mod(budget, col("source_size")), lit(0))
    full_epochs = coalesce(
        F.round(try_divide(budget - partial_epoch_budget, col("source_size"))), lit(0)
    ).cast("long")
    partial_epoch_words = least(
        greatest(partial_epoch_budget - col("size_before"), lit(0)), col("size")
    )
    sampled_words = full_epochs * col("size") + partial_epoch_words
    return prefix_sums.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "pool.source",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document for each zero-based `epoch` in which the plan samples it.

    The text that exhausts a source's budget is truncated after the last budgeted word. Documents without words are
    excluded. An existing `epoch` column is overwritten.
    """
    sampled = (
        plan.filter("taken > 0").select("doc_id", "size", "taken").hint("shuffle_hash")
    )
    epochs = explode(sequence(lit(0), expr("int((taken - 1) div size)")))
    exploded = (
        pack_columns(deduplicate_by_id(documents))
        .join(sampled, "doc_id")
        .withColumn("epoch", epochs)
    )
    n_words = col("taken") - col("epoch") * col("size")
    text = when(n_words >= col("size"), col("text")).otherwise(
        _truncate_to_words(col("text"), n_words.cast("int"))
    )
    return unpack_columns(exploded, documents.columns, text=text, epoch=col("epoch"))


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to use it as a null-safe join key."""
    return struct("source").alias("pool")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `n_documents`, `source_size` and `target`. The windows see only one row per source.

    Targets are min(cap, level * weight), solved by water-filling. Sources are ordered by when they reach their caps.
    Each yields a candidate level assuming that only the preceding sources are capped, and the true level is the maximum.
    """
    source_sizes = doc_sizes.groupBy("pool").agg(
        count("*").alias("n_documents"), F.sum("size").alias("source_size")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    cap = when(
        col("weight").isNotNull(), col("source_size") * float(max_epochs)
    ).otherwise(0.0)

    saturation_order = Window.orderBy(cap / col("weight"), "pool")
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = total_share * F.sum("source_size").over(full_window) - coalesce(
        F.sum(cap).over(preceding_window), lit(0)
    )
    remaining_weight = F.sum("weight").over(full_window) - coalesce(
        F.sum("weight").over(preceding_window), lit(0)
    )
    candidate_levels = source_sizes.join(positive_weights, "pool", "left").withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    )
    target = least(cap, F.max("level").over(full_window) * col("weight"))
    return candidate_levels.select(
        "pool", "n_documents", "source_size", target.alias("target")
    )


def _with_prefix_sums(doc_sizes: DataFrame) -> DataFrame:
    """Add `size_before`, the total word count of documents in the same source with smaller keys.

    Keys are uniformly distributed, so balanced ranges need no sampling. A source of n documents gets sqrt(n) ranges of
    about sqrt(n) documents, which keeps both the sorts and the list of range totals small even for large sources.
    """
    normalised_key = col("key") / _KEY_SPACE + 0.5
    bucketed = doc_sizes.withColumn(
        "range", floor(normalised_key * ceil(sqrt("n_documents")))
    )
    range_totals = bucketed.groupBy("pool", "range").agg(F.sum("size").alias("size"))

    def exclusive_prefix_sum(
        *, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        running_window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(running_window) - col("size")

    range_offsets = range_totals.select(
        "pool",
        "range",
        exclusive_prefix_sum(partition_by=["pool"], order_by=["range"]).alias(
            "range_start"
        ),
    )
    local_offset = exclusive_prefix_sum(
        partition_by=["pool", "range"], order_by=["key", "doc_id"]
    )
    return bucketed.join(range_offsets, ["pool", "range"]).withColumn(
        "size_before", col("range_start") + local_offset
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    segments = split(text, r"(?<=\S)(?=\s)", n_words + 1)
    return array_join(F.slice(segments, 1, n_words), "")
