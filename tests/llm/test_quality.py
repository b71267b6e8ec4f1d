from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from pedalcast.llm import queries
from pedalcast.llm.quality import fit_quality, compute_term_weights
from tests.builders import make_df
from tests.compare import get_shuffled_or_sorted_columns, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, random_text, make_dirty_documents

LABELS_SCHEMA = "doc_id long, quality int"


def make_synthetic_texts(seed, count):
    """Generate random prose, deliberately degrading the odd-indexed texts by appending symbols."""
    rng = random.Random(seed)
    return [
        random_text(rng, 30, 200) + " $$$" * rng.randrange(1, 40) * (i % 2)
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, 1 - doc_id % 2) for doc_id in range(400)), (0, None), (None, 0)],
    )
    return fit_quality(
        make_dirty_documents(corpus(spark, make_synthetic_texts(1, 300))),
        labels.union(labels),
        max_examples=200,
    )


def test_scores_match_exact_weighted_knn(spark, model):
    texts, expected = make_synthetic_texts(2, 300), []
    for term_weights in compute_term_weights(pa.array(texts)):
        latent = term_weights @ model.projection
        similarities = model.vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(similarities)[-model.n_neighbours :]
        expected.append(
            pytest.approx(
                np.average(model.labels[nearest], weights=similarities[nearest]),
                abs=1e-8,
            )
        )
    scored_df = model.score(corpus(spark, texts))
    assert len(model.labels) == 200 and not get_shuffled_or_sorted_columns(scored_df)
    assert rows_of(scored_df) == list(enumerate(expected))


def test_scores_every_row_independently_on_full_text(spark, model):
    clean_text = random_text(random.Random(3), 2_000, 200)
    texts = [clean_text, clean_text + " $$$" * 300_000, *EDGE_CASE_TEXTS]
    scores = rows_of(model.score(make_dirty_documents(corpus(spark, texts))))
    assert len(scores) == 3 * len(texts) and all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores)[0] > 0.7 > dict(scores)[1] and dict(scores)[2] == dict(scores)[3]
    )


def test_score_includes_all_tied_neighbours(spark):
    documents = corpus(spark, ["a b", "b a", "a  b", "b\na"])
    tied_model = fit_quality(
        documents,
        make_df(spark, LABELS_SCHEMA, enumerate([1, 0, 0, 0])),
        n_neighbours=1,
    )
    assert set(rows_of(tied_model.score(documents), "score")) == {(0.25,)}


def test_score_defaults_to_half_without_training_examples(spark):
    documents = corpus(spark, ["a text", None])
    empty_model = fit_quality(documents, make_df(spark, LABELS_SCHEMA, []))
    assert (
        rows_of(empty_model.score(documents)) == [(0, 0.5), (1, 0.5)]
        and empty_model.score(documents.limit(0)).isEmpty()
    )


def test_predicts_held_out_labels_without_leakage(spark, tables_dir, tmp_path):
    data_dir = f"{tables_dir}/sf0.1"
    labels = queries.read_table(spark, data_dir, "labels")
    scored_df = queries.quality_scores(spark, data_dir).cache()
    labelled_df = scored_df.join(labels, "doc_id")
    y_pred, y_true = np.array(
        rows_of(labelled_df.filter("held_out"), "predicted", "quality")
    ).T
    assert y_pred[y_true == 1].mean() > 0.97 and y_pred[y_true == 0].mean() < 0.05

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_labels = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert rows_of(queries.quality_scores(spark, str(tmp_path))) == rows_of(scored_df)
    scored_df.unpersist()
