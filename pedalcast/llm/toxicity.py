"""Score toxicity with a classifier chain: each category's linear model also takes the preceding models' probabilities.

The features (*cues*) are whole words and their prefixes, so a stem covers its inflections in any language with word
separators. Feature counts ignore position, are capped at three and never lower a score, so padding a text cannot dilute
abuse. Spark counts all features in the training examples and selects the most informative; the chain is fitted on that
bounded matrix and broadcast. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    desc,
    log,
    when,
    xxhash64,
)

from pedalcast.llm.batches import (
    Batches,
    split_batches,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    valid_utf8_text,
    split_words,
)
from pedalcast.llm.chains import SparseMatrix, fit_chain, predict_chain
from pedalcast.llm.examples import sample_labelled_examples
from pedalcast.llm.steps import store_with_metric

# Common English insults. Used only to assign toxic training examples to categories, not to compute scores.
INSULTS = "bastard cretin dumb fool idiot imbecile jerk loser moron stupid"

_STEM_LENGTHS = range(3, 9)
_MAX_COUNT = 3
_LETTERS_ONLY = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(0x100)],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain whose last category is the overall toxicity label.

    Rows are scored independently using only `text`, so IDs may be null or duplicated. A null or empty text has no
    features and gets the same score as a harmless text.
    """

    categories: tuple[str, ...]
    cues: pa.Array
    links: list[np.ndarray]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, the overall `score`, a `toxic` flag (score above `threshold`) and each `<category>_score`."""
        scored_df = documents.select(
            "doc_id", self._probabilities(documents.sparkSession).alias("scores")
        )
        *category_scores, overall_score = (
            col("scores")[index] for index in range(len(self.categories))
        )
        score_columns = [
            column.alias(f"{category}_score")
            for category, column in zip(self.categories, category_scores, strict=False)
        ]
        return scored_df.select(
            "doc_id",
            overall_score.alias("score"),
            (overall_score > threshold).alias("toxic"),
            *score_columns,
        )

    def without_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out toxic rows, preserving all columns."""
        return documents.filter(
            self._probabilities(documents.sparkSession)[len(self.categories) - 1]
            <= threshold
        )

    def _probabilities(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast((self.cues, self.links))

        @arrow_udf("array<double>")
        def predict_probabilities(texts: pa.Array) -> pa.Array:
            vocabulary, classifiers = broadcast_model.value
            probabilities = np.column_stack(
                predict_chain(classifiers, extract_features(texts, vocabulary)[1])
            )
            return unflatten_lists(
                probabilities.ravel(), np.arange(len(texts) + 1) * len(classifiers)
            )

        return predict_probabilities(valid_utf8_text())


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityChain:
    """Fit a classifier chain on at most `max_examples` documents, given only binary `toxic` labels.

    Toxic examples are split into `insult` and `other_abuse`, which the chain predicts before the overall label.
    """
    examples_df = sample_labelled_examples(documents, labels, ["toxic"], max_examples)
    is_insult = col("toxic") & col("text").rlike(
        rf"(?i)\b(?:{'|'.join(INSULTS.split())})s?\b"
    )
    categorised_df = examples_df.withColumn("insult", is_insult).withColumn(
        "other_abuse", col("toxic") & ~col("insult")
    )
    return fit_categories(categorised_df, ["insult", "other_abuse", "toxic"])


def fit_categories(
    examples: DataFrame,
    categories: Sequence[str],
    n_features: int = 2048,
    n_folds: int = 3,
) -> ToxicityChain:
    """Fit a classifier chain over `categories`, in order, on the output of `sample_labelled_examples`.

    Collects three bits per example and feature to the driver. With no examples, every probability is 0.5, so no rows
    are filtered out.
    """
    label_array = array(*[col(category).cast("long") for category in categories])
    totals = array(
        F.count("*"), *[F.sum(col("marks")[index]) for index in range(len(categories))]
    )
    examples, totals = store_with_metric(
        examples.select("text", label_array.alias("marks")), totals
    )
    vocabulary = _select_top_features(examples, totals, n_features)

    @arrow_udf("binary")
    def pack_counts(texts: pa.Array) -> pa.Array:
        counts = extract_features(texts, vocabulary)[1]
        one_hot = np.zeros((*counts.shape, _MAX_COUNT), bool)
        one_hot[counts.rows, counts.columns, counts.values - 1] = True
        return pa.array(map(bytes, np.packbits(one_hot, axis=1)), pa.binary())

    table = examples.select(
        xxhash64("text").alias("key"), "marks", pack_counts("text").alias("bits")
    ).toArrow()
    text_hashes, label_array, packed = (
        column.combine_chunks() for column in table.sort_by("key").columns
    )
    features = _unpack_counts(
        flatten_bytes(packed)[0].reshape(
            len(text_hashes), (len(vocabulary) + 7) // 8, _MAX_COUNT
        ),
        len(vocabulary),
    )
    labels = label_array.flatten().to_numpy().reshape(len(text_hashes), len(categories))
    return ToxicityChain(
        tuple(categories),
        vocabulary,
        fit_chain(features, labels, text_hashes.to_numpy() % n_folds),
    )


def extract_features(
    texts: pa.Array, fixed_vocabulary: pa.Array | None = None
) -> tuple[pa.Array, SparseMatrix]:
    """Return the feature vocabulary and a sparse matrix of capped feature counts per text.

    Uses `fixed_vocabulary` if given, otherwise every feature in `texts`. Whole-word features end in a full stop.
    """
    data, offsets = flatten_bytes(texts)
    words = split_words(unflatten_bytes(_LETTERS_ONLY[data], offsets).view(pa.string()))
    normalised_words = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    )
    whole_words = pc.binary_join_element_wise(normalised_words, ".", "")
    terms = pa.concat_arrays(
        [
            *(
                pc.utf8_slice_codeunits(whole_words, 0, length)
                for length in _STEM_LENGTHS
            ),
            whole_words,
        ]
    )
    vocabulary = terms.unique() if fixed_vocabulary is None else fixed_vocabulary

    ids_by_word = (
        pc.index_in(terms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
        .T
    )
    # Deduplicate: the longer prefixes of a short word all equal the whole word.
    is_feature = (ids_by_word >= 0) & (np.diff(ids_by_word, axis=1, prepend=-1) != 0)
    n_per_word = is_feature.sum(axis=1)
    feature_ids = ids_by_word[is_feature][
        concat_ranges(
            lengths_to_offsets(n_per_word)[words.codes], n_per_word[words.codes]
        )
    ]
    flat_indices = feature_ids.astype(np.int64) * len(texts) + np.repeat(
        words.rows, n_per_word[words.codes]
    )
    unique_indices, counts = np.unique(flat_indices, return_counts=True)
    columns, rows = np.divmod(unique_indices, len(texts))
    return vocabulary, SparseMatrix(
        rows, columns, np.minimum(counts, _MAX_COUNT), (len(texts), len(vocabulary))
    )


def _unpack_counts(packed: np.ndarray, n_features: int) -> SparseMatrix:
    """Decode bits indexed by example, feature and count into a count matrix, one feature at a time to save memory."""
    rows = [np.empty(0, np.int32)]
    values = [np.empty(0, np.uint8)]
    for feature_id in range(n_features):
        row_indices, count_indices = np.nonzero(
            packed[:, feature_id // 8] & (0x80 >> feature_id % 8)
        )
        rows.append(row_indices.astype(np.int32))
        values.append(count_indices.astype(np.uint8) + 1)
    columns = np.repeat(np.arange(n_features, dtype=np.int32), [*map(len, rows[1:])])
    return SparseMatrix(
        np.concatenate(rows), columns, np.concatenate(values), (len(packed), n_features)
    )


def _select_top_features(
    examples: DataFrame, totals: Sequence[int], n_features: int
) -> pa.Array:
    """Select the features with the strongest positive association with any category, by log-likelihood ratio."""
    n_examples, *category_totals = totals
    count_columns = [f"n_{index}" for index in range(len(totals))]
    partial_counts_df = examples.mapInArrow(
        partial(_count_features, count_columns),
        f"cue string, {' long, '.join(count_columns)} long",
    )
    counts_df = partial_counts_df.groupBy("cue").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    doc_freq, *positive_counts = map(col, count_columns)

    def llr_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    base_rates = [(count or 0) / max(n_examples, 1) for count in category_totals]
    llr_scores = [
        when(
            n_positive > doc_freq * rate,
            llr_term(n_positive, doc_freq * rate)
            + llr_term(doc_freq - n_positive, doc_freq * (1 - rate)),
        )
        for n_positive, rate in zip(positive_counts, base_rates, strict=True)
    ]
    scored_df = (
        counts_df.filter(doc_freq > 1)
        .select("cue", array_max(array(*llr_scores)).alias("evidence"))
        .dropna()
    )
    return pa.array(
        [
            row.cue
            for row in scored_df.orderBy(desc("evidence"), "cue").take(n_features)
        ],
        pa.string(),
    )


def _count_features(names: Sequence[str], batches: Batches) -> Batches:
    """Yield each feature's document frequency per batch, both overall and within each category."""
    for batch in split_batches(batches, "text"):
        vocabulary, features = extract_features(batch["text"])
        labels = batch["marks"].flatten().to_numpy().reshape(len(batch), -1)
        counts = [
            np.bincount(features.columns, mask[features.rows], len(vocabulary))
            for mask in (np.ones(len(batch)), *labels.T)
        ]
        yield pa.record_batch(
            [vocabulary, *(count.astype(np.int64) for count in counts)],
            names=["cue", *names],
        )
