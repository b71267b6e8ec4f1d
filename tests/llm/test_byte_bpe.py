from __future__ import annotations

import hashlib
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalcast.llm import queries
from pedalcast.llm.byte_bpe import (
    ByteLevelBpe,
    encode_texts,
    read_ranks,
    tokenizer_from_ranks,
)
from tests.builders import make_df
from tests.compare import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, random_text, make_dirty_documents

# Pre-tokenization regex that corresponds to the BPE rank files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encode(ranks):
    tokenizer = tokenizer_from_ranks(ranks)
    token_bytes = pa.array(sorted(ranks, key=ranks.get))
    return lambda texts: encode_texts(
        tokenizer, token_bytes, pa.array(texts, pa.string())
    ).to_pylist()


@pytest.fixture(scope="module")
def bpe(spark, ranks):
    return ByteLevelBpe(spark, ranks)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(), *map(st.text, [" \n\t\x85\xa0\x1c'sdl1é.", "ha", ".-!", "01"])
        ),
        max_size=8,
    )
)
def test_token_ids_match_tiktoken(encode, expected_ids, texts):
    assert encode(texts) == [expected_ids(text) for text in texts]


def test_merge_order_matches_tiktoken_for_repeated_characters(
    encode, expected_ids, ranks
):
    rng = random.Random(1)
    tokens = [token.decode() for token in ranks if token.isascii() and len(token) <= 3]
    texts = [
        "".join(rng.choices(token, k=rng.randrange(3, 14)))
        for token in tokens
        for _ in range(10)
    ]
    assert encode(texts) == [expected_ids(text) for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points(encode, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [f"{character}'s {character}" for character in map(chr, code_points)]
    assert [
        text
        for text, ids in zip(texts, encode(texts), strict=True)
        if ids != expected_ids(text)
    ] == []


def test_encode_decode_round_trip_is_lossless(spark, bpe, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        random_text(random.Random(0), 300_000),
        "漢字" * 20_000,
    ]
    encoded = bpe.encode(make_dirty_documents(corpus(spark, texts)))
    assert encoded.count() == 3 * len(texts)
    encoded = encoded.dropna().distinct()
    assert rows_of(encoded) == [
        (doc_id, expected_ids(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert rows_of(bpe.decode(encoded)) == [
        (doc_id, (text or "").encode(), text or "") for doc_id, text in enumerate(texts)
    ]


def test_offsets_match_tokenizer_including_multi_token_characters(spark, bpe, ranks):
    texts = ["a 🚲 é\n", "", "  𒀀漢 x"]
    actual = rows_of(bpe.encode(corpus(spark, texts), with_offsets=True))
    expected = [
        encoding.offsets for encoding in map(tokenizer_from_ranks(ranks).encode, texts)
    ]
    assert [
        list(zip(starts, ends, strict=True)) for *_, starts, ends in actual
    ] == expected
    assert len(set(expected[2])) < len(expected[2])


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(
    spark, bpe, ranks
):
    rows = [
        (0, [ranks[b"a"], ranks[b"\xf0"], ranks[b"\x9f"]]),
        (1, [-1, None, 10**9]),
        (2, None),
    ]
    assert rows_of(bpe.decode(make_df(spark, "doc_id long, ids array<int>", rows))) == [
        (0, b"a\xf0\x9f", "a\ufffd"),
        (1, "\ufffd".encode() * 3, "\ufffd" * 3),
        (2, b"", ""),
    ]


def test_empty_input_returns_no_rows(spark, bpe):
    assert bpe.round_trip(corpus(spark, [])).collect() == []


def test_query_matches_tiktoken(spark, corpus_dir, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert rows_of(queries.token_round_trip(spark, corpus_dir)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id, ids in enumerate(map(expected_ids, texts))
    ]
