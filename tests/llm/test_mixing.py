from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from pedalcast.llm import queries
from pedalcast.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from tests.builders import make_df
from tests.compare import max_partition_size, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    make_dirty_documents,
    split_words,
)

SOURCES = ["web"] * 9 + ["books"] * 4 + ["Code", "é", None]
WEIGHTS = {"Code": 3, "books": 1, "web": 2, "é": 3, None: 1}


def compute_expected_targets(sizes, weights, total_share, max_epochs):
    capped = {}
    while uncapped := {
        source: weight for source, weight in weights.items() if source not in capped
    }:
        words_per_weight = (total_share * sizes.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = [
            source
            for source, weight in uncapped.items()
            if words_per_weight * weight > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: words_per_weight * weight for source, weight in uncapped.items()
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def assert_valid_mixing_plan(plan, texts, sources, weights, total_share, max_epochs):
    """Assert that `plan` takes each source's documents in hash order, epoch by epoch, up to its word budget."""
    sizes = [len(split_words(text)) for text in texts]
    source_sizes = Counter()
    for size, source in zip(sizes, sources, strict=True):
        source_sizes[source] += size
    targets = compute_expected_targets(source_sizes, weights, total_share, max_epochs)
    remaining = {source: math.floor(target + 0.5) for source, target in targets.items()}
    taken = Counter()
    for _, doc_id in rows_of(
        plan.select(xxhash64(lit(0), "doc_id"), "doc_id")
    ) * math.ceil(max_epochs):
        n_words = min(sizes[doc_id], remaining[sources[doc_id]])
        taken[doc_id] += n_words
        remaining[sources[doc_id]] -= n_words
    assert rows_of(plan, "doc_id", "size", "source_size", "target", "taken") == [
        (
            doc_id,
            sizes[doc_id],
            source_sizes[source],
            pytest.approx(targets[source]),
            taken[doc_id],
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(("total_share", "max_epochs"), [(1.5, 2), (0.3, 2.7), (9, 3)])
def test_each_source_is_sampled_to_exact_target(
    spark, without_broadcasts, total_share, max_epochs
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(rng, rng.randrange(40))
            for _ in range(480 - len(EDGE_CASE_TEXTS))
        ),
    ]
    documents = corpus(spark, texts, SOURCES).repartition(math.ceil(total_share))
    weights = assign_cyclic_weights(documents, [3, 1, 2])
    assert dict(weights.collect()) == WEIGHTS
    plan = plan_mix(documents, weights, total_share, max_epochs)
    assert_valid_mixing_plan(
        plan, texts, SOURCES * 30, WEIGHTS, total_share, max_epochs
    )


def test_mix_repeats_full_texts_and_truncates_last_at_word_boundary(spark):
    documents = make_dirty_documents(
        corpus(
            spark,
            [" a  b\nc d ", "no weight", None, "word " * 500_000],
            ["web", "other"],
        )
    )
    plan = plan_mix(
        documents,
        make_df(spark, "source string, weight int", [("web", 1)]),
        max_epochs=2.75,
    )
    assert rows_of(apply_mix(documents, plan), "doc_id", "epoch", "text", "size") == [
        (0, 0, " a  b\nc d ", "extra"),
        (0, 1, " a  b\nc d ", "extra"),
        (0, 2, " a  b\nc", "extra"),
    ]


def test_skewed_source_is_summed_across_partitions(spark, uncoalesced):
    documents = spark.range(40_000).selectExpr(
        "id AS doc_id", "'a b c' AS text", "string(id % 10 = 0) AS source"
    )
    plan = plan_mix(documents, assign_cyclic_weights(documents, [1]), total_share=0.5)
    assert max_partition_size(plan.filter("taken >= 0")) < 8_000
    assert rows_of(plan.groupBy("source").sum("taken")) == [
        ("false", 30_000),
        ("true", 30_000),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    documents = corpus(spark, texts)
    plan = queries.plan_default_mix(documents)
    assert rows_of(plan, "size", "source_size", "target", "taken") == [
        (0, 0, 0, 0)
    ] * len(texts)
    assert apply_mix(documents, plan).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    table = (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate(sorted(set(table["source"])))
    }
    assert_valid_mixing_plan(
        queries.source_mix(spark, corpus_dir),
        table["text"],
        table["source"],
        weights,
        1.5,
        2,
    )
