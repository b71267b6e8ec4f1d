from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pedalcast.llm import queries
from pedalcast.llm.group_matrix import GroupMatrix
from pedalcast.llm.jaccard_join import similar_documents
from pedalcast.llm.token_groups import TokenGroup, compute_shingle_sets
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    classes_of,
    corpus,
    apply_random_edits,
    random_text,
    make_dirty_documents,
)

COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def brute_force_jaccard_join(texts, n_words, threshold):
    shingle_sets = []
    exact_threshold = Fraction(str(threshold))
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + n_words])
                for i in range(max(len(words) - n_words + 1, bool(words)))
            }
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if min(len(a), len(b)) > max(len(a), len(b)) * (threshold - 0.01)
        and (overlap := len(a & b))
        and overlap >= exact_threshold * (len(a) + len(b) - overlap)
    ]
    return [
        (index, len(shingle_sets[index]), *degree_and_root)
        for index, degree_and_root in enumerate(classes_of(len(texts), edges))
    ]


def to_dedup_rows(rows):
    return [
        (doc_id, n_shingles, component, component == doc_id)
        for doc_id, n_shingles, _, component in rows
    ]


def make_near_duplicate_texts(seed):
    """Generate near-duplicates of varying similarity, edit chains, shared passages, exact duplicates and short texts."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    for n_words in (3, 8, 20, 60, 200):
        text = random_text(rng, n_words)
        texts += [apply_random_edits(rng, text, rng.randrange(5)) for _ in range(25)]
        texts += [f"{text} {random_text(rng, rng.randrange(12))}" for _ in range(15)]
        texts += [text := apply_random_edits(rng, text, 1) for _ in range(15)]
    texts += [random_text(rng, rng.randrange(4, 12), vocabulary=2) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("n_words", "threshold", "group_size"), [(4, 0.85, 256), (5, 0.8, 3), (1, 0.3, 16)]
)
def test_link_counts_and_components_match_brute_force(
    spark, without_broadcasts, n_words, threshold, group_size
):
    texts = make_near_duplicate_texts(n_words)
    result = similar_documents(
        corpus(spark, texts), n_words, threshold, group_size, count_links=True
    )
    assert rows_of(result, *COLUMNS) == brute_force_jaccard_join(
        texts, n_words, threshold
    )


@pytest.mark.parametrize(
    ("n_words", "threshold", "group_size"), [(4, 0.85, 4), (2, 0.6, 16)]
)
def test_merging_dense_clusters_first_preserves_components(
    spark, n_words, threshold, group_size
):
    texts = make_near_duplicate_texts(group_size)
    result = similar_documents(corpus(spark, texts), n_words, threshold, group_size)
    assert rows_of(result) == to_dedup_rows(
        brute_force_jaccard_join(texts, n_words, threshold)
    )


def test_large_cluster_avoids_quadratic_group_comparisons(spark, monkeypatch):
    def spy_qualifying_pairs(matrix, groups, original=GroupMatrix.qualifying_pairs):
        counts.extend([groups.count(), (pairs := original(matrix, groups)).count()])
        return pairs

    rng, counts = random.Random(5), []
    base = random_text(rng, 300)
    texts = [apply_random_edits(rng, base, 2) for _ in range(3_000)] + [
        apply_random_edits(rng, base, 10) for _ in range(200)
    ]
    monkeypatch.setattr(GroupMatrix, "qualifying_pairs", spy_qualifying_pairs)
    components = rows_of(
        similar_documents(corpus(spark, texts), 4, 0.85, group_size=16),
        "doc_id",
        "component_id",
    )
    n_groups, n_pairs = counts
    assert (
        {component for _, component in components[:3_000]} == {0}
        and n_pairs < 10 * n_groups
        and n_groups > 200
    )


def test_groups_of_dissimilar_texts_use_small_parquet_row_groups(spark, monkeypatch):
    def spy_links_within(matrix, groups, original=GroupMatrix.links_within):
        for metadata in map(pq.read_metadata, groups.inputFiles()):
            for row_group in metadata.to_dict()["row_groups"]:
                n_values.append(
                    sum(column["num_values"] for column in row_group["columns"])
                )
        return original(matrix, groups)

    # Prefix every text with the minimum-hash notice, so that otherwise unrelated texts end up in the same groups.
    rng = random.Random(6)
    n_values = []
    notices = [f"this is notice {index}" for index in range(100_000)]
    notice = notices[
        np.concatenate(compute_shingle_sets(pa.array(notices), 4)).argmin()
    ]
    bodies = [random_text(rng, 2_000) for _ in range(600)]
    texts = [f"{notice} {body}{suffix}" for body in bodies for suffix in ("", " again")]
    monkeypatch.setattr(GroupMatrix, "links_within", spy_links_within)
    components = rows_of(
        similar_documents(corpus(spark, texts), 4, 0.85), "doc_id", "component_id"
    )
    assert components == [(index, index - index % 2) for index in range(len(texts))]
    assert 2_000_000 < sum(n_values) < 5_000_000 and max(n_values) < 700_000


def test_threshold_is_inclusive_and_dirty_rows_are_handled(spark):
    words = [f"w{index}" for index in range(20)]
    long_text = random_text(random.Random(0), 200_000)
    texts = [
        " ".join(words),
        " ".join(words[:17]),
        " ".join(words[4:]),
        long_text,
        f"{long_text} more",
        None,
    ]
    result = similar_documents(
        make_dirty_documents(corpus(spark, texts)), shingle_words=1, threshold=0.85
    )
    assert rows_of(result, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
    ]


def test_empty_input_returns_no_rows(spark):
    assert similar_documents(corpus(spark, [])).collect() == []


def test_group_is_pruned_when_union_overlap_is_below_threshold():
    def make_group(first_id, *texts):
        ids = np.arange(len(texts)) + first_id
        return TokenGroup.of(
            ids, np.ones_like(ids), compute_shingle_sets(pa.array(texts), 1)
        )

    probe = make_group(0, "a b c d")
    target = make_group(1, "a b x y", "a c x z")
    target_without_index = TokenGroup(
        target.items, target.n_copies, target.sizes, target.union, holders=None
    )
    assert len(probe.links_to(target_without_index, Fraction(4, 5))) == 0
    assert probe.links_to(target, Fraction(1, 3)).tolist() == [
        [0, 0, 2],
        [1, 0, 1],
        [2, 0, 1],
    ]


def test_query_matches_brute_force(spark, tables_dir):
    texts = (
        pq.read_table(f"{tables_dir}/sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result = queries.near_duplicate_documents(spark, f"{tables_dir}/sf0.001")
    assert rows_of(result) == to_dedup_rows(brute_force_jaccard_join(texts, 4, 0.85))
