from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from pedalcast.llm import queries
from pedalcast.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from pedalcast.llm.embedding_dedup import near_duplicate_vectors
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpora import CONFLICTING_COLUMNS, classes_of

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + (1 - cosine**2) ** 0.5 * normalize_vectors(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def brute_force_dedup(vectors, labels):
    vectors = normalize_vectors(np.array(vectors, np.float32).astype(float))
    adjacency = np.triu(
        (vectors @ vectors.T >= 0.93) & np.equal.outer(labels, labels), 1
    )
    components = classes_of(len(labels), np.argwhere(adjacency))
    return [
        (index, degree, root, root == index)
        for index, (degree, root) in enumerate(components)
    ]


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize("length", [5, 64, 300])
def test_multi_probe_finds_pairs_at_similarity_threshold(length):
    rng = np.random.default_rng(length)
    vectors = normalize_vectors(rng.normal(size=(1000, length)))
    left, right = map(
        CrossPolytopeHash().buckets,
        (vectors, make_vectors_at_cosine(rng, vectors, 0.93)),
    )
    single_probe_hits = (left[:, :, 0] == right[:, :, 0]).any(axis=1)
    multi_probe_hits = ((left == right[:, :, :1]) | (right == left[:, :, :1])).any(
        axis=(1, 2)
    )
    assert multi_probe_hits.mean() >= 0.99 > single_probe_hits.mean()


@pytest.mark.parametrize(
    ("n_vectors", "cosine", "rotations"), [(0, 1, 3), (10**4, 0.8, 3), (10**8, 0.93, 5)]
)
def test_tuning_preserves_recall_across_sizes_and_thresholds(
    n_vectors, cosine, rotations
):
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeHash.tuned(n_vectors, cosine)
    vectors = normalize_vectors(rng.normal(size=(1000, 100)))
    left, right = map(
        lsh.buckets, (vectors, make_vectors_at_cosine(rng, vectors, cosine))
    )
    assert lsh.rotations == rotations
    assert ((left == right[:, :, :1]) | (right == left[:, :, :1])).any(
        axis=(1, 2)
    ).mean() >= 0.995


def test_unrelated_vectors_rarely_collide():
    buckets = CrossPolytopeHash().buckets(
        normalize_vectors(np.random.default_rng(0).normal(size=(2000, 64)))
    )
    assert (buckets[1:] == buckets[:-1, :, :1]).any(axis=(1, 2)).mean() < 0.002


@pytest.mark.parametrize("slice_rows", [256, 16])
def test_pairs_in_skewed_bucket_are_counted_once_for_any_slice_size(
    spark, without_broadcasts, slice_rows
):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(100, 64)))
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.955))
    cluster = make_vectors_at_cosine(rng, base[[0] * 120], 0.99)
    vectors = np.vstack(
        [
            base,
            *chain,
            cluster,
            cluster[:10],
            make_vectors_at_cosine(rng, base[50:], 0.92),
            3 * base[40:45],
        ]
    )
    labels = [0 if index % 9 else 1 for index in range(len(vectors))]
    embeddings = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(labels)), vectors.tolist(), labels, strict=True),
    )
    assert rows_of(
        near_duplicate_vectors(embeddings, slice_rows=slice_rows)
    ) == brute_force_dedup(vectors, labels)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(index, vector, 0) for index, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [1e30, 2e30], 0),
        (None, [1.0, 2.0], 0),
    ]
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows).withColumns(
        {name: lit(1) for name in CONFLICTING_COLUMNS}
    )
    assert rows_of(near_duplicate_vectors(embeddings)) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    table = (
        pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    result = queries.near_duplicate_embeddings(spark, corpus_dir)
    assert rows_of(result) == brute_force_dedup(table["embedding"], table["label"])
