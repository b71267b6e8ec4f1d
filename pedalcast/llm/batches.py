"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# A task processes about this much text at a time, or a single longer text, regardless of Spark's Arrow batch size.
BATCH_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in order, dictionary-encoded as `codes` into `vocabulary`, with their row indices."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def with_computed_columns(
    df: DataFrame,
    source: Column,
    fields: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Apply `compute` to size-limited batches of `source`, returning each row's `doc_id` and the computed `fields`."""
    input_df = df.select("doc_id", source.alias("source"))
    schema = StructType([input_df.schema[0], *StructType.fromDDL(fields)])
    names = schema.names

    def process_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "source"):
            yield pa.record_batch([batch[0], *compute(batch["source"])], names=names)

    return input_df.mapInArrow(process_batches, schema)


def valid_utf8_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def split_batches(batches: Batches, column: str, limit: int = BATCH_BYTES) -> Batches:
    """Split batches so that a non-null string or list column totals about `limit` bytes or elements per batch."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        for start, stop in chunk_by_size(lengths.to_numpy(), limit):
            yield batch.slice(start, stop - start)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the (start, stop) bounds of chunks whose total size, excluding their last element, is below `limit`."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)], strict=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_bytes(prefixes: pa.Array, suffixes: pa.Array) -> pa.Array:
    """Concatenate `prefixes` and `suffixes` element-wise."""
    return pc.binary_join_element_wise(
        prefixes, suffixes, pa.scalar(b"", prefixes.type)
    )


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of non-null lists into their flattened values."""
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Words are dictionary-encoded so per-word values are computed once per batch."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(list_offsets(word_lists))
    )
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return TokenizedTexts(encoded.dictionary, codes[is_nonempty], rows[is_nonempty])


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hash_fn = xxhash.xxh3_64_intdigest
    return np.array(
        [hash_fn(string, seed) for string in strings.cast(pa.binary()).to_numpy(False)],
        np.uint64,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
