"""Byte-level BPE encoding and decoding over Arrow batches, using the `tokenizers` library.

The library operates on characters, so each byte is mapped to one printable character, in both the vocabulary and the
texts. Decoding inverts that mapping and concatenates the bytes of all tokens before decoding them as UTF-8, which
restores characters that were split across tokens. There is no shuffle, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from pedalcast.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    chunk_by_size,
    valid_utf8_text,
    with_computed_columns,
)

# Bytes that map to their own code point. The rest are assigned consecutive code points starting at 256.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_BYTES_PER_CALL = 16 << 10


def build_byte_alphabet() -> list[str]:
    """Return the printable character for each byte value."""
    extra_code_points = itertools.count(0x100)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
        for byte in range(0x100)
    ]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a tokenizer that merges the adjacent pair forming the lowest-ranked token within each pre-token."""
    alphabet = build_byte_alphabet()
    vocabulary = {
        "".join(alphabet[byte] for byte in token): ranks[token]
        for token in sorted(ranks, key=ranks.get)
    }
    candidate_pairs = (
        (token[:i], token[i:]) for token in vocabulary for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in vocabulary and right in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer


class ByteLevelBpe:
    """A byte-level BPE tokenizer broadcast to the executors. It has no special tokens: all input is ordinary text.

    Each input row produces one output row with its `doc_id`, even if null or duplicated. Other columns are ignored.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(0x100)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        tokenizer = tokenizer_from_ranks(ranks)
        # A worker unpickles a broadcast once for all its tasks. Rebuilding the tokenizer would leak a cache each time.
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._token_bytes = spark.sparkContext.broadcast(_token_bytes(tokenizer))

    def encode(self, documents: DataFrame, with_offsets: bool = False) -> DataFrame:
        """Encode each `text` into token `ids` without truncation. Null or empty text yields an empty list.

        With offsets, token i spans the code points from `starts[i]` to `ends[i]` (exclusive). If a character is split
        across tokens, each of their spans includes the whole character.
        """
        tokenizer = self._tokenizer
        token_bytes = self._token_bytes

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encode_texts(tokenizer.value, token_bytes.value, texts)
            return (
                [ids, *token_offsets(token_bytes.value, texts, ids)]
                if with_offsets
                else [ids]
            )

        fields = (
            "ids array<int>" + ", starts array<int>, ends array<int>" * with_offsets
        )
        return with_computed_columns(documents, valid_utf8_text(), fields, encode_batch)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each list of `ids` into its exact `decoded` bytes and their `text`.

        If a list starts or ends mid-character, the bytes keep the partial character and the text shows U+FFFD. A null
        or unknown id yields U+FFFD in both, and a null list is treated as empty.
        """
        token_bytes = self._token_bytes

        def decode_batch(ids: pa.Array) -> list[pa.Array]:
            return [decode_ids(token_bytes.value, ids)]

        ids = coalesce(col("ids").cast("array<long>"), array().cast("array<long>"))
        decoded_df = with_computed_columns(
            encoded_df, ids, "decoded binary", decode_batch
        )
        return decoded_df.withColumn(
            "text", make_valid_utf8(col("decoded").cast("string"))
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning the token `ids` and the `decoded` bytes."""
        tokenizer = self._tokenizer
        token_bytes = self._token_bytes

        def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encode_texts(tokenizer.value, token_bytes.value, texts)
            return [ids, decode_ids(token_bytes.value, ids)]

        return with_computed_columns(
            documents,
            valid_utf8_text(),
            "ids array<int>, decoded binary",
            round_trip_batch,
        )


def encode_texts(
    tokenizer: Tokenizer, token_bytes: pa.Array, texts: pa.Array
) -> pa.Array:
    """Encode each text into token ids.

    A space adjacent to a visible ASCII character always starts a new pre-token. Texts are split at those spaces and the
    segments deduplicated, so each distinct segment is tokenized only once per batch.
    """
    data, text_offsets = flatten_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    segments = unflatten_bytes(data, boundaries).dictionary_encode()
    ids = _encode_segments(tokenizer, token_bytes, segments.dictionary).take(
        segments.indices
    )
    return unflatten_lists(
        ids.flatten(), list_offsets(ids)[np.searchsorted(boundaries, text_offsets)]
    )


def decode_ids(token_bytes: pa.Array, ids: pa.Array) -> pa.Array:
    """Decode each list of token ids into bytes."""
    unk_id = len(token_bytes) - 1
    flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
    data, offsets = flatten_bytes(
        token_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
    )
    return unflatten_bytes(data, offsets[list_offsets(ids)])


def token_offsets(
    token_bytes: pa.Array, texts: pa.Array, ids: pa.Array
) -> list[pa.Array]:
    """Return the start (inclusive) and end (exclusive) code point offsets of each text's tokens."""
    data, text_offsets = flatten_bytes(texts)
    cum_char_counts = lengths_to_offsets((data & 0xC0) != 0x80)
    byte_offsets = _token_byte_offsets(token_bytes, ids.flatten().to_numpy())
    id_offsets = list_offsets(ids)
    text_starts = np.repeat(cum_char_counts[text_offsets[:-1]], np.diff(id_offsets))
    starts = cum_char_counts[byte_offsets[:-1] + 1] - 1
    ends = cum_char_counts[byte_offsets[1:]]
    return [
        unflatten_lists((positions - text_starts).astype(np.int32), id_offsets)
        for positions in (starts, ends)
    ]


def _encode_segments(
    tokenizer: Tokenizer, token_bytes: pa.Array, segments: pa.Array
) -> pa.Array:
    lengths = pc.binary_length(segments).to_numpy()
    strings = segments.cast(pa.string()).to_numpy(False)
    id_chunks = [np.empty(0, np.int32)]
    for start, stop in chunk_by_size(lengths, _BYTES_PER_CALL):
        encoding = tokenizer.encode(
            strings[start:stop].tolist(), is_pretokenized=True, add_special_tokens=False
        )
        id_chunks.append(np.array(encoding.ids, np.int32))
    ids = np.concatenate(id_chunks)
    return unflatten_lists(
        ids,
        np.searchsorted(
            _token_byte_offsets(token_bytes, ids), lengths_to_offsets(lengths)
        ),
    )


def _token_byte_offsets(token_bytes: pa.Array, ids: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(token_bytes).to_numpy()[ids])


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build the lookup table from token id to bytes. The last entry holds the replacement bytes for unknown ids."""
    char_to_byte = {
        character: byte for byte, character in enumerate(build_byte_alphabet())
    }
    tokens = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(
        [
            tokens.get(token_id, _REPLACEMENT_BYTES)
            for token_id in range(max(tokens) + 2)
        ],
        pa.binary(),
    )
