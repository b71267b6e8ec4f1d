"""Corpus preprocessing pipeline: filter toxic text, deduplicate lines and documents, mix sources, and tokenize.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last preserve
the input columns, regardless of their names, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from pedalcast.llm import jaccard_join, line_dedup, mixing, toxicity
from pedalcast.llm.documents import (
    deduplicate_by_id,
    filter_by_doc_ids,
    apply_text_transform,
)
from pedalcast.llm.queries import (
    limit_arrow_batch_size,
    read_table,
    plan_default_mix,
    load_default_tokenizer,
)
from pedalcast.llm.steps import store
from pedalcast.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity model trained on the labelled documents. Null and empty texts are kept."""
    toxicity_model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity_model.without_toxic(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in ten or more documents, keeping the first occurrence, and drop documents left blank.

    Documents that were already blank are kept. The output has one row per id.
    """
    bitmaps = line_dedup.compute_keep_bitmaps(docs, min_documents=10, keep_first=True)
    should_keep = (col("n_dropped") == 0) | col("text").rlike(r"\S")
    return apply_text_transform(
        docs,
        lambda texts: line_dedup.apply_keep_bitmaps(texts, bitmaps).filter(should_keep),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words never match, so they are kept."""
    limit_arrow_batch_size(spark)
    clusters = jaccard_join.similar_documents(docs, shingle_words=5, threshold=0.8)
    return filter_by_doc_ids(deduplicate_by_id(docs), clusters.filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. Documents repeat once per epoch with the same id; blank ones are dropped."""
    plan = plan_default_mix(docs)
    return apply_text_transform(docs, lambda texts: mixing.apply_mix(texts, plan))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, `n_tokens` and the SHA-256 of the decoded text. Null text is treated as empty."""
    limit_arrow_batch_size(spark)
    tokens = load_default_tokenizer(spark).round_trip(docs)
    n_tokens = size("ids").cast("long")
    digest = sha2("decoded", 256)
    return tokens.select(
        "doc_id", "ids", n_tokens.alias("n_tokens"), digest.alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
