from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline
from pedalcast.llm.steps import store
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    random_text,
    make_dirty_documents,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)
FOOTER = (
    "All rights are reserved by the owners of this made-up page, and by their heirs."
)


def make_synthetic_texts():
    """Generate 120 texts (every sixth toxic), then duplicates. The last is a duplicate only after footer removal."""
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 100, 400)}{'' if doc_id % 6 else ' stupid idiot'}"
        for doc_id in range(120)
    ]
    texts[119] = random_text(rng, 12, 400)
    with_footers = [
        f"{text}\n{FOOTER}" if doc_id % 5 == 0 else text
        for doc_id, text in enumerate(texts)
    ]
    return [
        *with_footers,
        FOOTER,
        texts[1].upper(),
        apply_random_edits(rng, texts[2], 1),
        f"{texts[119]}\n{FOOTER}",
    ]


TEXTS = make_synthetic_texts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1, int(doc_id % 6 == 0)) for doc_id in range(100)]
    corpus(spark, TEXTS, ["web", "web", "web", "books", None]).write.parquet(
        f"{path}/documents.parquet"
    )
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for stage in STAGES.values():
        stage_dfs.append(store(stage(spark, stage_dfs[-1], folder)))
    assert all(
        df.dtypes == stage_dfs[0].dtypes
        and df.filter("n_chars <> length(text)").isEmpty()
        for df in stage_dfs[:-1]
    )

    non_toxic, without_footers, deduplicated, mixed = (
        rows_of(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )
    assert non_toxic == [
        (doc_id, text) for doc_id, text in enumerate(TEXTS) if "idiot" not in text
    ]
    bodies = {
        doc_id: text.removesuffix(f"\n{FOOTER}")
        for doc_id, text in non_toxic
        if text != FOOTER
    }
    assert without_footers == sorted((bodies | {5: TEXTS[5]}).items())
    assert deduplicated == without_footers[:-3]
    n_deduplicated_words, n_mixed_words = (
        sum(len(split_words(text)) for _, text in docs)
        for docs in (deduplicated, mixed)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_deduplicated_words, abs=2)
    assert all(dict(deduplicated)[doc_id].startswith(text) for doc_id, text in mixed)

    digests = sorted(
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    )
    assert rows_of(stage_dfs[-1], "doc_id", "decoded_sha256") == digests
    assert rows_of(corpus_pipeline.run(spark, folder)) == rows_of(stage_dfs[-1])


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("toxicity", {None, *range(9)}),
        ("line_dedup", set(range(9))),
        ("near_dedup", set(range(9)) - {5}),
        ("source_mix", {4, 5, 6, 7}),
        ("tokenize", {None, *range(9)}),
    ],
)
def test_each_stage_handles_dirty_and_empty_input(spark, folder, name, doc_ids):
    docs = make_dirty_documents(corpus(spark, EDGE_CASE_TEXTS, [None]))
    result, empty_result = (
        STAGES[name](spark, df, folder) for df in (docs, store(docs.limit(0)))
    )
    assert {
        doc_id for (doc_id,) in rows_of(result, "doc_id")
    } == doc_ids and empty_result.collect() == []
    assert empty_result.dtypes == result.dtypes
    if name != "tokenize":
        assert result.dtypes == docs.dtypes and {
            row[5:] for row in rows_of(result)
        } == {docs.first()[5:]}
