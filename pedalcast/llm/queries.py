"""Queries that run the corpus operators with production parameters on the tables in a data directory.

The directory holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) for a subset of
them, and `embeddings` (vec_id, embedding, label). Where an operator produces text, its query reports digests of it.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from pedalcast.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    quality,
    substring_dedup,
    surrogates,
    toxicity,
)
from pedalcast.llm.batches import BATCH_BYTES
from pedalcast.llm.documents import deduplicate_by_id, text_or_empty

SOURCE_WEIGHTS = (3, 1, 2)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Spark config entry for the surrogate secret key. If unset, a public default is used, which is for trial runs only.
SURROGATE_KEY_SETTING = "spark.pedalcast.surrogates.secret"
_DEFAULT_SURROGATE_KEY = "pedalcast trial key"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at the operators' batch size, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, BATCH_BYTES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_default_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the total word count, with cyclic source weights and at most two epochs."""
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, total_share=1.5, max_epochs=2)


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> byte_bpe.ByteLevelBpe:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    rank_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return byte_bpe.ByteLevelBpe(spark, byte_bpe.read_ranks(rank_file))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which copy is retained."""
    documents = read_table(spark, data_dir, "documents")
    digest = sha2(exact_dedup.remove_white_space(text_or_empty()), 256)
    digests = deduplicate_by_id(documents).select("doc_id", digest.alias("text_sha256"))
    return exact_dedup.find_exact_duplicates(documents).join(digests, "doc_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches within its label at cosine similarity >= 0.93, and its resulting cluster."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document."""
    return plan_default_mix(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity >= 0.85 over four-word shingles."""
    return jaccard_join.similar_documents(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and type of toxicity."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(documents, labels).score(documents)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and return counts and a digest for each document."""
    return substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the ids are `held_out`, with their labels excluded from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scored = quality.fit_quality(documents, labels.filter(~held_out)).score(documents)
    predicted = (col("score") >= 0.7).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    tokens = load_default_tokenizer(spark).round_trip(
        read_table(spark, data_dir, "documents")
    )
    return tokens.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, and return line counts and a digest for each document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.apply_keep_bitmaps(
        documents, line_dedup.compute_keep_bitmaps(documents, min_documents=10)
    )
    counts = [col(name).cast("long").alias(name) for name in ("n_lines", "n_dropped")]
    return cleaned.select(
        "doc_id", *counts, sha2(text_or_empty(), 256).alias("kept_sha256")
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data replaced by surrogates, along with their positions."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(
        documents, spark.conf.get(SURROGATE_KEY_SETTING, _DEFAULT_SURROGATE_KEY)
    )
