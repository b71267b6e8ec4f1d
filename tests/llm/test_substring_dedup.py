from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm import queries
from pedalcast.llm.batches import flatten_bytes
from pedalcast.llm.prefix_free import PrefixFreeParser
from pedalcast.llm.substring_dedup import remove_repeated_substrings
from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    random_text,
    make_dirty_documents,
)


def brute_force_dedup(texts, width):
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for doc_id, text in enumerate(texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=70), min_size=1, max_size=5), st.integers(3, 30)
)
def test_parser_order_matches_suffix_order_of_all_windows(texts, width):
    parser, (data, offsets) = PrefixFreeParser(width), flatten_bytes(pa.array(texts))
    _, starts, triggers, ends = parser.phrases(data, offsets)
    phrases = sorted(
        (bytes(data[t:e]), bytes(data[s:t]))
        for s, t, e in zip(starts, triggers, ends, strict=True)
    )
    expected = sorted(
        text[i : i + width].encode()
        for text in texts
        for i in range(len(text) - width + 1)
    )
    assert bool(phrases) == bool(expected)
    if phrases:
        tails, heads = map(pa.array, zip(*phrases, strict=True))
        order = parser.order(heads, tails)
        windows = [
            (phrases[row][1][-lead:] + phrases[row][0])[:width]
            for row, lead in zip(order.row, order.lead, strict=True)
        ]
        assert windows == expected
        assert order.equals_previous.tolist() == [
            a == b for a, b in zip([None, *expected], expected, strict=False)
        ]


def test_each_window_of_long_text_belongs_to_one_phrase():
    data = np.random.default_rng(0).integers(0, 256, 300_000, np.uint8)
    phrases = PrefixFreeParser(400).phrases(data, np.array([0, len(data)]))
    assert phrases.start.tolist() == [0, *phrases.trigger[:-1]]
    assert phrases.end[-1] == len(data)
    assert (phrases.trigger - phrases.start).max() <= 196 and len(phrases.start) < len(
        data
    ) / 90


@pytest.mark.parametrize("width", [12, 400])
def test_removed_bytes_match_brute_force(spark, uncoalesced, width):
    rng = random.Random(width)
    passage = random_text(rng, 120)
    base_text = random_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 199,
        "xy" * 201,
        "é" * 300,
        base_text,
        base_text,
        f"{random_text(rng, 70)} " * 2,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randrange(12)) for _ in range(20)]
    texts += [
        random_text(rng, 9, 30) + passage[rng.randrange(3) :] + random_text(rng, 9, 30)
        for _ in range(300)
    ]
    for length in (width - 1, width, width + 1):
        substring = random_text(rng, 200)[:length]
        texts += [
            f"<{substring}>",
            f"[{substring}]",
            substring[: length // 2],
            substring[length // 2 :],
        ]
    assert rows_of(remove_repeated_substrings(corpus(spark, texts), width)) == list(
        brute_force_dedup(texts, width)
    )


def test_matches_frequent_passage_across_slices(spark, uncoalesced):
    rng = random.Random(2)
    passage = "".join(rng.choices("ABCDEFGH", k=34))
    texts = [
        random_text(rng, 3, 500) + passage + random_text(rng, 3, 500)
        for _ in range(7_000)
    ]
    assert rows_of(remove_repeated_substrings(corpus(spark, texts), 40)) == list(
        brute_force_dedup(texts, 40)
    )


def test_duplicate_rows_do_not_self_match_and_long_texts_are_not_truncated(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 200_000)
    passage = "".join(rng.choices("ABCDEFGH", k=450))
    result_df = remove_repeated_substrings(
        make_dirty_documents(corpus(spark, [long_text + passage, passage, None]))
    )
    assert rows_of(result_df, "doc_id", "kept") == [
        (0, long_text.encode()),
        (1, b""),
        (2, b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tables_dir):
    texts = (
        pq.read_table(f"{tables_dir}/sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert rows_of(queries.repeated_substrings(spark, f"{tables_dir}/sf0.001")) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_dedup(texts, 400)
    ]
