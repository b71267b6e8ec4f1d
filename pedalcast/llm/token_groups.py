"""Shingle sets and token groups. Each group stores its sets as one token union and is a row of a token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pedalcast.llm.batches import (
    unflatten_lists,
    hash_strings,
    flatten_bytes,
    list_offsets,
    mix64,
    lengths_to_offsets,
    split_words,
)
from pedalcast.llm.components import summarise_edges

_TOKENS_PER_PRODUCT = 8192
_LIST_FIELDS = ("items", "n_copies", "sizes", "union")


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's tokens: the sorted, distinct 64-bit hashes of its `n_words`-word shingles, ASCII-lowercased.

    A text with fewer than `n_words` words yields a single token, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.rows, minlength=len(texts))
    # Zero-pad each text to complete a short text's only shingle and keep the next text's words out of it.
    offsets = lengths_to_offsets(word_counts + n_words)
    padded = np.zeros(offsets[-1] + n_words, np.uint64)
    padded[np.arange(len(words.rows)) + n_words * words.rows] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(n_words):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])

    shingle_sets = []
    for start, n_shingles in zip(
        offsets, np.maximum(word_counts - n_words + 1, word_counts > 0), strict=False
    ):
        tokens = np.sort(hashes[start : start + n_shingles].view(np.int64))
        shingle_sets.append(
            np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])
        )
    return shingle_sets


def max_missing_tokens(size: int, threshold: Fraction) -> int:
    """Return how many of a set's tokens a match can lack while still containing the `threshold` fraction of them."""
    return (
        int(size)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
    )


@dataclass(frozen=True)
class TokenGroup:
    """Token sets with the IDs in `items`. `holders` is a bitmap with one bit per set for each token in the sorted `union`."""

    items: np.ndarray
    n_copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, n_copies: np.ndarray, token_sets: Sequence[np.ndarray]
    ) -> TokenGroup:
        """Build a group from sorted token sets."""
        sizes = np.array([len(tokens) for tokens in token_sets], np.int64)
        union, token_indices = np.unique(
            np.concatenate(token_sets), return_inverse=True
        )
        bitmap = np.zeros((len(union), (len(token_sets) + 7) // 8), np.uint8)
        for member, member_token_indices in enumerate(
            np.split(token_indices, np.cumsum(sizes)[:-1])
        ):
            bitmap[member_token_indices, member // 8] |= 0x80 >> member % 8
        return cls(items, n_copies, sizes, union, bitmap.ravel())

    @classmethod
    def spark_type(cls) -> str:
        """Return the Spark type of a group column. The bitmap is binary because scans need many bytes per array element."""
        array_fields = (f"`{name}`: array<long>" for name in _LIST_FIELDS)
        return f"struct<{', '.join(array_fields)}, holders: binary>"

    @classmethod
    def to_arrow(cls, groups: Sequence[TokenGroup]) -> pa.Array:
        """Serialise one or more groups to an Arrow struct array."""
        field_values = (
            [getattr(group, name) for group in groups] for name in _LIST_FIELDS
        )
        list_arrays = [
            unflatten_lists(
                np.concatenate(arrays), lengths_to_offsets([*map(len, arrays)])
            )
            for arrays in field_values
        ]
        bitmaps = pa.array([group.holders.tobytes() for group in groups], pa.binary())
        return pa.StructArray.from_arrays(
            [*list_arrays, bitmaps], [*_LIST_FIELDS, "holders"]
        )

    @classmethod
    def from_arrow(cls, column: pa.Array) -> Iterator[TokenGroup]:
        """Deserialise groups from an Arrow struct array."""
        field_values = (
            np.split(lists.flatten().to_numpy(), list_offsets(lists)[1:-1])
            for lists in map(column.field, _LIST_FIELDS)
        )
        bitmaps, offsets = flatten_bytes(column.field("holders"))
        return map(cls, *field_values, np.split(bitmaps, offsets[1:-1]))

    def probes(
        self,
        token_indices: np.ndarray,
        n_groups: np.ndarray,
        columns: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        """Return the matrix columns to probe, each with the smallest probing member's size and the maximum match size.

        The array arguments describe the union's tokens that also occur in other groups. This is a prefix filter: all
        groups order tokens by ascending frequency, then by value. A match lacks all of a member's tokens before their
        first shared one, so that token must be among the rarest, and the later it occurs the smaller the match must be.
        """
        unique_columns, column_indices = np.unique(columns, return_inverse=True)
        frequencies = np.ones(len(self.union), np.int64)
        column_by_token = np.full(len(self.union), len(unique_columns))
        frequencies[token_indices], column_by_token[token_indices] = (
            n_groups,
            column_indices,
        )
        frequency_order = np.argsort(frequencies, kind="stable")
        bitmap = np.ascontiguousarray(self._bits()[frequency_order].T)

        min_member_sizes = np.full(len(unique_columns) + 1, self.sizes.max())
        max_match_sizes = np.zeros(len(unique_columns) + 1, np.int64)
        for member, size in enumerate(self.sizes):
            prefix = np.flatnonzero(bitmap[member // 8] & (0x80 >> member % 8))[
                : max_missing_tokens(size, threshold) + 1
            ]
            probed_columns = column_by_token[frequency_order[prefix]]
            max_overlaps = size - np.arange(len(prefix))
            np.minimum.at(min_member_sizes, probed_columns, size)
            np.maximum.at(
                max_match_sizes,
                probed_columns,
                max_overlaps * threshold.denominator // threshold.numerator
                + max_overlaps
                - size,
            )
        return np.stack(
            [unique_columns, min_member_sizes[:-1], max_match_sizes[:-1]], axis=1
        )[max_match_sizes[:-1] > 0]

    def links_to(self, target: TokenGroup, threshold: Fraction) -> np.ndarray:
        """Match each member against `target`, which may be this group, by Jaccard similarity. Return edge summary rows.

        A query's overlap with the target's union is an upper bound on its overlap with any target member. Exact
        overlaps are computed only for the queries that this bound does not prune.
        """
        _, self_indices, target_indices = np.intersect1d(
            self.union, target.union, assume_unique=True, return_indices=True
        )
        blocks = [
            slice(start, start + _TOKENS_PER_PRODUCT)
            for start in range(0, len(self_indices), _TOKENS_PER_PRODUCT)
        ]
        max_overlaps = sum(
            (
                self._members(self_indices[block]).sum(axis=0, dtype=np.int64)
                for block in blocks
            ),
            0 * self.sizes,
        )
        queries = np.flatnonzero(
            _meets_threshold(
                max_overlaps, np.maximum(self.sizes, target.sizes.min()), threshold
            )
        )
        if not len(queries):
            return np.empty((0, 3), np.int64)

        overlaps = np.zeros((len(queries), len(target.items)), np.int64)
        for block in blocks:
            query_bits = self._members(self_indices[block])[:, queries]
            target_bits = target._members(target_indices[block])
            overlaps += (
                query_bits.T.astype(np.float32) @ target_bits.astype(np.float32)
            ).astype(np.int64)
        is_match = _meets_threshold(
            overlaps, self.sizes[queries, None] + target.sizes - overlaps, threshold
        )
        if target is self:
            is_match &= queries[:, None] < np.arange(len(self.items))
        rows, columns = np.nonzero(is_match)
        items = np.concatenate([self.items, target.items])
        n_copies = np.concatenate([self.n_copies, target.n_copies])
        return summarise_edges(
            items, n_copies, queries[rows], len(self.items) + columns
        )

    def _bits(self) -> np.ndarray:
        return self.holders.reshape(len(self.union), -1)

    def _members(self, token_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits()[token_indices], axis=1, count=len(self.items))


def _meets_threshold(
    part: np.ndarray, total: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return part * threshold.denominator >= total * threshold.numerator
