from __future__ import annotations

import random

import pytest

from pedalcast.llm import definitions, queries
from pedalcast.llm.exact_dedup import find_exact_duplicates
from tests.compare import assert_table_equal, max_partition_size, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    make_dirty_documents,
    split_words,
)


def brute_force_dedup(texts):
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault("".join(split_words(text)), []).append(
            (-len(text or ""), doc_id)
        )
    rows = [
        (doc_id, min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    ]
    return sorted((*row, row[0] == row[1]) for row in rows)


@pytest.mark.parametrize(
    ("block_bytes", "sort_buckets"), [(1024, 1 << 24), (1, 1), (3, 2)]
)
def test_hash_collisions_do_not_cause_false_duplicates(
    spark, block_bytes, sort_buckets
):
    rng = random.Random(block_bytes)
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        None,
        "o n e",
        "o\u00a0ne",
        "🚲 🚲",
        "🚲🚲\n\n",
        "é🚲",
        "é 🚲",
        *("a" * n for n in range(18)),
    ]
    texts += ["".join(rng.choices("ab \n", k=rng.randrange(12))) for _ in range(600)]
    assert rows_of(
        find_exact_duplicates(corpus(spark, texts), block_bytes, sort_buckets)
    ) == brute_force_dedup(texts)


def test_compares_long_texts_in_full_and_handles_dirty_rows(spark):
    long_text = random_text(random.Random(0), 100_000)
    texts = [
        long_text,
        long_text.replace(" ", "\r\n"),
        f"{long_text}.",
        long_text[:-1] + "!",
        None,
        "",
    ]
    assert rows_of(
        find_exact_duplicates(make_dirty_documents(corpus(spark, texts)))
    ) == brute_force_dedup(texts)


def test_heavily_duplicated_text_does_not_skew_partitions(spark, uncoalesced):
    result = find_exact_duplicates(
        spark.range(30_000).selectExpr(
            "id AS doc_id", "string(if(id % 3 = 1, 1, id)) AS text"
        )
    )
    assert rows_of(
        result.filter("group_size > 1").groupBy("keep_id", "group_size").count()
    ) == [(1, 10_000, 10_000)]
    assert max_partition_size(result) < 6_000


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir, corpus_duck):
    expected = corpus_duck.sql(definitions.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_table_equal(queries.exact_duplicates(spark, corpus_dir).toArrow(), expected)
