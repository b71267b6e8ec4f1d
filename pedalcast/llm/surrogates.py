"""Pseudonymise PII with keyed surrogate values, using only DataFrame operations.

Each entity maps to the same surrogate across the corpus, regardless of formatting, which preserves references. Distinct
entities get distinct surrogates, and no surrogate matches a real value in the corpus, except that common given names
are permuted among themselves. Documents without PII are neither modified nor shuffled.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    zip_with,
)

from pedalcast.llm.documents import (
    deduplicate_by_id,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from pedalcast.llm.entities import (
    contains_pii,
    classify_mention,
    extract_prefix,
    build_mention_pattern,
    normalise_entity_value,
)
from pedalcast.llm.lookalikes import (
    build_given_name_mapping,
    with_surrogate_candidates,
    match_mention_format,
)
from pedalcast.llm.skew import salted_join
from pedalcast.llm.steps import leaving_only_result, store, store_with_metric

_ENTITY_KEYS = ["kind", "value"]
_SPANS_TYPE = "array<struct<kind: string, start: long, length: int>>"


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` with surrogates, and add `n_entities` (the number of mentions replaced) and their `spans`.

    Each span has a `kind`, a zero-based `start` and a `length`, in code points of the new text. The result contains no
    original values, and intermediate results that did are deleted. Anyone with the `key` can test guesses of the
    original values, so keep both the key and the query plans secret.

    Null and empty texts are unchanged. IDs are handled as in `deduplicate_by_id`. Other columns pass through, except
    that existing `n_entities` and `spans` columns are overwritten.
    """
    packed_df = pack_columns(deduplicate_by_id(documents))
    has_pii = contains_pii(text_or_empty())
    unchanged_df = packed_df.filter(~has_pii).withColumn(
        "spans", array().cast(_SPANS_TYPE)
    )
    result_df = unchanged_df.unionByName(
        _replace_mentions(packed_df.filter(has_pii), key)
    )
    return unpack_columns(
        result_df,
        documents.columns,
        n_entities=size("spans").cast("long"),
        spans=col("spans"),
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a `surrogate` column to distinct entities (`kind`, `value`).

    Each iteration generates a candidate for every unassigned entity. A candidate is rejected if it matches a real value
    or an already assigned surrogate. If several entities get the same candidate, it is assigned to the smallest value.
    """
    entities = store(entities)
    name_mapping = build_given_name_mapping(key)
    is_given_name = (col("kind") == "name") & col("value").isin(*name_mapping)
    mapped_name = map_from_arrays(
        lit(list(name_mapping)), lit(list(name_mapping.values()))
    )[col("value")]
    assigned_df = entities.filter(is_given_name).withColumn("surrogate", mapped_name)
    pending_df = entities.filter(~is_given_name)
    real_values_df = entities.select("kind", col("value").alias("surrogate"))
    collision_rank = row_number().over(
        Window.partitionBy("kind", "surrogate").orderBy("value")
    )

    for attempt in itertools.count():
        reserved_df = (
            real_values_df.union(assigned_df.select(real_values_df.columns))
            .distinct()
            .withColumn("is_taken", lit(True))
        )
        candidates_df = with_surrogate_candidates(pending_df, key, attempt).join(
            reserved_df, real_values_df.columns, "left"
        )
        validated_df = candidates_df.select(
            *assigned_df.columns,
            ((collision_rank == 1) & isnull("is_taken")).alias("accepted"),
        )
        validated_df, n_rejected = store_with_metric(
            validated_df, count_if(~col("accepted"))
        )
        assigned_df = assigned_df.union(
            validated_df.filter("accepted").drop("accepted")
        )
        if not n_rejected:
            return assigned_df
        pending_df = validated_df.filter("NOT accepted").select(entities.columns)


@leaving_only_result
def _replace_mentions(rows: DataFrame, key: str) -> DataFrame:
    """Split each text into mentions and the gaps between them, then reassemble it with surrogates for the mentions."""
    with_pattern_df = rows.withColumn("pattern", build_mention_pattern(col("text")))
    gaps = split("text", col("pattern"))
    matches = regexp_extract_all("text", col("pattern"), 0)
    segmented_df = store(
        with_pattern_df.select(
            "doc_id", "other", gaps.alias("gaps"), matches.alias("mentions")
        )
    )

    mentions_df = store(_extract_mentions(segmented_df))
    surrogates_df = assign_surrogates(
        mentions_df.groupBy(*_ENTITY_KEYS).agg(count("*").alias("n_mentions")), key
    )
    resolved_df = salted_join(
        mentions_df,
        surrogates_df,
        _ENTITY_KEYS,
        size="n_mentions",
        spread_by=["doc_id", "position"],
    )
    joined_df = segmented_df.drop("mentions").join(
        _collect_replacements(resolved_df).hint("shuffle_hash"), "doc_id"
    )
    segments = zip_with(
        "gaps",
        "replacements.text",
        lambda gap, replacement: concat_ws("", gap, replacement),
    )
    text = array_join(segments, "")
    spans = col("replacements.span")
    return joined_df.select("doc_id", "other", text.alias("text"), spans.alias("spans"))


def _extract_mentions(segmented_df: DataFrame) -> DataFrame:
    """Explode documents into one row per mention, with its entity key and the length of the preceding gap."""
    mention = col("found.mentions")
    kind = col("kind")
    gap_lengths = transform(
        F.slice("gaps", 1, size("mentions")), lambda gap: F.length(gap)
    ).alias("gap_length")
    return (
        segmented_df.select(
            "doc_id",
            posexplode(arrays_zip("mentions", gap_lengths)).alias("position", "found"),
        )
        .withColumn("kind", classify_mention(mention))
        .withColumn("label", extract_prefix(kind, mention))
        .withColumn("written", substr(mention, F.length("label") + 1))
        .withColumn("value", normalise_entity_value(kind, col("written")))
        .select(
            "doc_id", "position", "found.gap_length", "label", "written", *_ENTITY_KEYS
        )
    )


def _collect_replacements(resolved_df: DataFrame) -> DataFrame:
    """Aggregate each document's `replacements` into an array ordered by position, each with its `text` and `span`."""
    text = concat(
        "label", match_mention_format(col("kind"), col("written"), col("surrogate"))
    )
    length = F.length("text")
    end_offset = F.sum(col("gap_length") + length).over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    span = struct("kind", (end_offset - length).alias("start"), length.alias("length"))
    sorted_replacements = sort_array(collect_list(struct("position", "text", "span")))
    with_spans_df = resolved_df.withColumn("text", text).withColumn("span", span)
    return with_spans_df.groupBy("doc_id").agg(
        sorted_replacements.alias("replacements")
    )
