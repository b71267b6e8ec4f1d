"""Sampling a bounded training set of labelled texts for a classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, xxhash64

from pedalcast.llm.batches import valid_utf8_text


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, names: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct texts by a hash of the id, with the label columns in `names` cast to boolean.

    Rows of `labels` with a null in any of these columns are dropped. Conflicting labels for the same id or text are
    combined with a logical OR.
    """
    label_aggs = [bool_or(col(name).cast("boolean")).alias(name) for name in names]
    doc_labels = (
        labels.select("doc_id", *names).dropna().groupBy("doc_id").agg(*label_aggs)
    )
    matched = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return (
        texts.groupBy("doc_id")
        .agg(F.max("text").alias("text"), *label_aggs)
        .groupBy("text")
        .agg(*label_aggs)
    )
