from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from pedalcast.llm import queries
from pedalcast.llm.chains import SparseMatrix, fit_chain, predict_chain
from pedalcast.llm.examples import sample_labelled_examples
from pedalcast.llm.toxicity import fit_categories, fit_toxicity
from tests.builders import make_df
from tests.compare import get_shuffled_or_sorted_columns, rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, random_text, make_dirty_documents

LABELS_SCHEMA = "doc_id long, toxic int"


def to_sparse_matrix(matrix):
    columns, rows = np.nonzero(matrix.T)
    return SparseMatrix(
        rows, columns, matrix[rows, columns].astype(float), matrix.shape
    )


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a classifier chain on synthetic texts, every fifth of which contains an abusive term."""
    rng = random.Random(1)
    abusive_terms = ["you idiot", "STUPID!", "worthless", "Трус,"]
    texts = [
        f"{random_text(rng, 30, 300)} {'' if doc_id % 5 else rng.choice(abusive_terms)}"
        for doc_id in range(600)
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [
            *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(700)),
            (1, None),
            (None, 1),
        ],
    )
    return fit_toxicity(
        make_dirty_documents(corpus(spark, texts)), labels.union(labels)
    )


def test_chain_learns_xor_from_upstream_probabilities():
    features = np.random.default_rng(0).integers(0, 2, (600, 2))
    and_labels = features.all(axis=1)
    xor_labels = features.sum(axis=1) == 1

    def compute_accuracy(*labels):
        models = fit_chain(
            to_sparse_matrix(features), np.column_stack(labels), np.arange(600) % 3
        )
        return (
            (predict_chain(models, to_sparse_matrix(features))[-1] > 0.5) == xor_labels
        ).mean()

    assert (
        compute_accuracy(and_labels, xor_labels) == 1
        and compute_accuracy(xor_labels) < 0.8
    )


def test_downstream_model_does_not_rely_on_overfitted_upstream_model():
    random_labels = np.random.default_rng(0).integers(0, 2, 150)
    first_model, second_model = fit_chain(
        to_sparse_matrix(4 * np.eye(150)),
        np.column_stack([random_labels, random_labels]),
        np.arange(150) % 3,
    )
    assert (
        (predict_chain([first_model], to_sparse_matrix(4 * np.eye(150)))[0] > 0.5)
        == random_labels
    ).all() and second_model[1] < 0.5


def test_detects_abuse_at_any_position_without_flagging_edge_cases(spark, chain):
    long_text = random_text(random.Random(2), 200_000, 300)
    texts = [
        f"{long_text} idiot",
        "How worthless.",
        "трус",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    scored_df = chain.score(corpus(spark, texts))
    assert not get_shuffled_or_sorted_columns(scored_df)
    assert rows_of(scored_df, "doc_id", "toxic") == [
        (doc_id, doc_id < 3) for doc_id in range(len(texts))
    ]
    assert rows_of(
        scored_df.filter("toxic").selectExpr(
            "doc_id", "insult_score > other_abuse_score"
        )
    ) == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_filter_keeps_non_toxic_rows_with_all_columns(spark, chain):
    documents = make_dirty_documents(corpus(spark, ["stupid", None, "fine"]))
    assert rows_of(chain.without_toxic(documents)) == rows_of(
        documents.filter("text IS DISTINCT FROM 'stupid'")
    )


def test_fits_custom_categories_on_bounded_sample(spark):
    texts = [
        f"{'spam ' * (doc_id % 2)}{'threat ' * (doc_id % 3 == 0)}{doc_id}"
        for doc_id in range(300)
    ]
    rows = [(doc_id, doc_id % 2, doc_id % 3 == 0) for doc_id in range(300)]
    labels = make_df(spark, "doc_id long, spam int, threat boolean", rows)
    categories = ["spam", "threat"]
    examples = sample_labelled_examples(
        corpus(spark, texts), labels, categories, max_rows=120
    )
    scored_df = fit_categories(examples, categories).score(corpus(spark, texts))
    assert (
        examples.count() == 120
        and rows_of(scored_df.selectExpr("doc_id", "int(spam_score > 0.5)", "toxic"))
        == rows
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_keeps_all_rows_without_toxic_training_examples(spark, labels):
    documents = corpus(spark, ["a text", None, "another"])
    model = fit_toxicity(documents, make_df(spark, LABELS_SCHEMA, labels))
    assert (
        model.without_toxic(documents).count() == 3
        and model.score(documents.limit(0)).collect() == []
    )


def test_held_out_precision_and_recall_meet_threshold(spark, tables_dir):
    documents, labels = (
        queries.read_table(spark, f"{tables_dir}/sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    scored_df = fit_toxicity(documents, labels.filter(~is_held_out)).score(documents)
    held_out_df = scored_df.join(
        labels.filter(is_held_out).selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id"
    )
    y_pred, y_true = np.array(rows_of(held_out_df, "toxic", "truth")).T
    assert y_pred[y_true].mean() >= 0.9 and y_true[y_pred].mean() >= 0.9
