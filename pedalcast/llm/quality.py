"""Text quality scoring with k-nearest neighbours in a latent semantic space.

Texts are TF-IDF vectors of hashed words, word shapes, repetition and length. The top singular vectors of the training
examples span the latent space (Deerwester et al., "Indexing by Latent Semantic Analysis", 1990). The example vectors
are broadcast, and documents are scored in blocks by exact brute-force search, so scoring needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from pedalcast.llm.batches import (
    hash_strings,
    flatten_bytes,
    valid_utf8_text,
    split_words,
)
from pedalcast.llm.examples import sample_labelled_examples

# A word's shape is the set of character classes it contains. Non-ASCII characters form one additional class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)

_WORD_TERMS = 736
_SHAPE_TERMS = 256
_LENGTH_TERMS = 24
_REPEAT_DISTANCES = range(1, 9)
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + len(_REPEAT_DISTANCES)

_TEXTS_PER_BLOCK = 128
# Similarities within this tolerance are ties, so neighbour selection is independent of rounding and example order.
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityKnnModel:
    """A k-NN model holding the term-to-latent-space `projection` and the examples' unit `vectors` and `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the cosine-weighted fraction of its neighbours labelled good.

        Scores depend only on `text`, so ids may be null or duplicated. Ties with the k-th neighbour are included. A text
        similar to no example (possible if null or empty) gets the mean label. Without examples, every score is 0.5.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(astuple(self))

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                QualityKnnModel(*broadcast_model.value).vote(
                    compute_term_weights(texts)
                )
            )

        return documents.select("doc_id", score_texts(valid_utf8_text()).alias("score"))

    def vote(self, term_weights: np.ndarray) -> np.ndarray:
        """Score texts by weighted k-NN vote, given the output of `compute_term_weights`."""
        if not len(self.labels):
            return np.full(len(term_weights), 0.5)
        scores = np.full(len(term_weights), self.labels.mean())
        kth = -min(self.n_neighbours, len(self.labels))
        for block in _block_slices(len(term_weights)):
            similarities = (
                _normalise_rows(term_weights[block] @ self.projection) @ self.vectors.T
            )
            threshold = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth, None] - _EPSILON,
                _EPSILON,
            )
            rows, neighbours = np.nonzero(similarities >= threshold)
            weights = similarities[rows, neighbours]
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbours], len(similarities)
            )
            total_weight = np.bincount(rows, weights, len(similarities))
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores.round(9)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    n_dimensions: int = 48,
    n_neighbours: int = 9,
) -> QualityKnnModel:
    """Fit the model on at most `max_examples` documents whose `labels` have a `quality` of 0 or 1.

    `max_examples` also bounds the data collected to the driver (2 KB per example) and the broadcast size.
    """

    @arrow_udf("binary")
    def serialise_term_weights(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, compute_term_weights(texts).view(np.uint8)), pa.binary()
        )

    examples = sample_labelled_examples(documents, labels, ["quality"], max_examples)
    table = examples.select(
        xxhash64("text").alias("key"),
        "quality",
        serialise_term_weights("text").alias("terms"),
    ).toArrow()
    _, quality_labels, term_weights = (
        column.combine_chunks() for column in table.sort_by("key").columns
    )
    term_weights = flatten_bytes(term_weights)[0].view(np.float16).reshape(-1, N_TERMS)

    idf = 1 + np.log(
        (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
    )
    gram = np.zeros((N_TERMS, N_TERMS))
    vectors = np.zeros((len(term_weights), n_dimensions))
    for block in _block_slices(len(term_weights)):
        tfidf = _normalise_rows(term_weights[block] * idf)
        gram += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = (idf[:, None] * eigenvectors * (eigenvalues > _EPSILON))[
        :, -n_dimensions:
    ].copy()
    for block in _block_slices(len(term_weights)):
        vectors[block] = _normalise_rows(term_weights[block] @ projection)
    return QualityKnnModel(
        projection, vectors, quality_labels.to_numpy(False).astype(float), n_neighbours
    )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's frequency, counted over the full length of each text."""
    words, n_texts = split_words(texts), len(texts)

    def sqrt_counts(
        rows: np.ndarray, term_ids: np.ndarray | int, n_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            rows.astype(np.int64) * n_terms + term_ids, minlength=n_texts * n_terms
        )
        return (
            np.sqrt(counts, dtype=np.float32)
            .astype(np.float16)
            .reshape(n_texts, n_terms)
        )

    word_buckets = (hash_strings(pc.utf8_lower(words.vocabulary)) % _WORD_TERMS).astype(
        np.int16
    )
    length_buckets = np.log2(1 + np.bincount(words.rows, minlength=n_texts)).astype(int)
    features = [
        sqrt_counts(words.rows, word_buckets[words.codes], _WORD_TERMS),
        sqrt_counts(
            words.rows,
            _compute_word_shapes(words.vocabulary)[words.codes],
            _SHAPE_TERMS,
        ),
        sqrt_counts(
            np.arange(n_texts),
            np.minimum(length_buckets, _LENGTH_TERMS - 1),
            _LENGTH_TERMS,
        ),
    ]
    for lag in _REPEAT_DISTANCES:
        is_repeat = (words.codes[lag:] == words.codes[:-lag]) & (
            words.rows[lag:] == words.rows[:-lag]
        )
        features.append(sqrt_counts(words.rows[lag:][is_repeat], 0, 1))
    return np.hstack(features)


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    class_bits = np.where(
        np.arange(0x100) > 0x7F, 1 << len(CHARACTER_CLASSES), 0
    ).astype(np.uint8)
    for bit, characters in enumerate(CHARACTER_CLASSES):
        class_bits[list(characters.encode())] = 1 << bit
    data, offsets = flatten_bytes(vocabulary)
    return np.bitwise_or.reduceat(
        np.append(class_bits[data], np.uint8(0)), offsets[:-1]
    )


def _block_slices(n_texts: int) -> list[slice]:
    return [
        slice(start, start + _TEXTS_PER_BLOCK)
        for start in range(0, n_texts, _TEXTS_PER_BLOCK)
    ]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > _EPSILON)
