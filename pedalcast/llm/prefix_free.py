"""Suffix sorting by prefix-free parsing (Boucher et al., "Prefix-Free Parsing for Building Big BWTs", 2019).

Selected fixed-width strings are *triggers*. A *phrase* runs from one trigger to the end of the next, so no phrase
suffix longer than a trigger is a prefix of another. Each suffix of the text is such a phrase suffix followed by a
suffix of the parse, so sorting by the ranks of these two parts sorts the text's suffixes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pedalcast.llm.batches import flatten_bytes, concat_bytes, concat_ranges

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_SCAN = 1 << 16


class Phrases(NamedTuple):
    """Parsed phrases, each with the `row` of its text and its offsets into the flattened byte buffer.

    A phrase owns the windows that begin between `start` and its closing `trigger`. Its last window stops at `end`.
    """

    row: np.ndarray
    start: np.ndarray
    trigger: np.ndarray
    end: np.ndarray


class SuffixOrder(NamedTuple):
    """Sorted suffixes. Each starts `lead` bytes before the trigger of its `row`, and may equal its predecessor."""

    row: np.ndarray
    lead: np.ndarray
    equals_previous: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses texts and sorts their suffixes by the first `window` bytes.

    A string is a trigger if the minimum rolling hash within it occurs at either end. Unlike a modulo test on the hash,
    this guarantees a complete trigger in every window, even in periodic text.
    """

    window: int

    def __post_init__(self) -> None:
        if self.window < 3:
            raise ValueError("the window must be at least 3 bytes long")

    @property
    def hashed_bytes(self) -> int:
        """The number of bytes covered by the rolling hash."""
        return min(8, self.window // 3)

    @property
    def reach(self) -> int:
        """The maximum distance between consecutive triggers."""
        return (self.window - self.hashed_bytes) // 2

    @property
    def trigger_bytes(self) -> int:
        """The length of a trigger in bytes."""
        return self.reach + self.hashed_bytes

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse the texts delimited by `offsets` into phrases that own a window. Each window has exactly one owner."""
        chunk_size = _BYTES_PER_SCAN + self.trigger_bytes - 1
        chunk_starts = range(0, len(data) - self.trigger_bytes + 1, _BYTES_PER_SCAN)
        chunk_triggers = (
            start + self._triggers(data[start : start + chunk_size])
            for start in chunk_starts
        )
        triggers = np.hstack([np.empty(0, int), *chunk_triggers])
        rows = np.searchsorted(offsets, triggers, "right") - 1
        starts = np.maximum(np.append(0, triggers)[:-1], offsets[rows])
        text_ends = offsets[rows + 1]
        has_window = (starts < triggers) & (starts + self.window <= text_ends)
        ends = np.minimum(triggers - 1 + self.window, text_ends)
        return Phrases(
            rows[has_window], starts[has_window], triggers[has_window], ends[has_window]
        )

    def order(self, heads: pa.Array, tails: pa.Array) -> SuffixOrder:
        """Sort the windows of the given phrases, which must already be in parse suffix order for each trigger.

        `heads` holds each phrase's bytes up to its trigger, and `tails` the parse suffix's bytes from the trigger on.
        """
        phrases = concat_bytes(
            heads, pc.binary_slice(tails, 0, self.trigger_bytes)
        ).dictionary_encode()
        dictionary, phrase_starts = flatten_bytes(phrases.dictionary)
        head_lengths = pc.binary_length(heads).to_numpy()
        tail_lengths = pc.binary_length(tails).to_numpy()

        n_windows = head_lengths + tail_lengths - self.window + 1
        rows = np.repeat(np.arange(len(heads)), n_windows)
        leads = concat_ranges(self.window - tail_lengths, n_windows)
        triggers = phrase_starts[phrases.indices.to_numpy()] + head_lengths
        ranks = compute_suffix_ranks(dictionary, phrase_starts)[triggers[rows] - leads]
        order = np.argsort(ranks * len(heads) + rows)
        rows = rows[order]
        leads = leads[order]
        ranks = ranks[order]

        equals_previous = np.zeros(len(rows), bool)
        ties = 1 + np.flatnonzero(ranks[1:] == ranks[:-1])
        equals_previous[ties] = (
            leads[ties]
            + _range_minima(_common_prefix_lengths(tails), rows[ties - 1], rows[ties])
            >= self.window
        )
        return SuffixOrder(rows, leads, equals_previous)

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        padded = np.append(data, np.zeros(8, np.uint8))
        # The rolling state is a shift register of recent bytes, so overlapping strided views provide it without a loop.
        uint64_view = np.ndarray(
            len(data) - self.hashed_bytes + 1, "<u8", padded, strides=(1,)
        )
        states = uint64_view << 8 * (8 - self.hashed_bytes)
        rolling_min = hashes = (states * _GOLDEN_RATIO >> 32).astype(np.uint32)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            (hashes[: -self.reach] == rolling_min)
            | (hashes[self.reach :] == rolling_min)
        )


def compute_suffix_ranks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rank every suffix of the strings delimited by `offsets`, using prefix doubling. Equal suffixes share a rank."""
    lengths = np.diff(offsets)
    suffix_lengths = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    ranks = data.astype(np.int64) + 1
    n_ranks = 257
    depth = 1
    while depth < lengths.max(initial=0):
        # Pack as many subsequent ranks as fit into a single int64 sort key.
        keys, width = ranks, 1
        while n_ranks ** (width + 1) < 2**63:
            keys = keys * n_ranks + np.roll(ranks, -width * depth) * (
                suffix_lengths > width * depth
            )
            width = width + 1
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        ranks = ranks + 1
        n_ranks = len(unique_keys) + 1
        depth = depth * width
    return ranks


def _common_prefix_lengths(strings: pa.Array) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each pair of adjacent strings."""
    data, offsets = flatten_bytes(strings)
    lengths = np.diff(offsets)
    mask = np.arange(lengths.max() + 1) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.uint8)
    matrix[mask] = data
    return np.argmin((matrix[1:] == matrix[:-1]) & mask[1:] & mask[:-1], axis=1)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries by covering each range with two power-of-two ranges, as in a sparse table."""
    minima = np.zeros(len(starts), values.dtype)
    width = 1
    while len(values):
        at_level = (stops - starts) // width == 1
        minima[at_level] = np.minimum(
            values[starts[at_level]], values[stops[at_level] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
