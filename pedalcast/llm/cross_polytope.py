"""Cross-polytope hashing with multiprobing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from pedalcast.llm.batches import mix64

# Use only this many rotated coordinates, so the collision probability is roughly independent of vector dimension.
_N_AXES = 64
_HADAMARD_ROUNDS = 3

_BUCKETS_PER_VECTOR = 64
_N_CALIBRATION_PAIRS = 4_000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column. The column length must be a power of two."""
    length, n_columns = columns.shape
    for stride in (1 << level for level in range(length.bit_length() - 1)):
        upper, lower = columns.reshape(-1, 2, stride * n_columns).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(length, n_columns) * length**-0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """An LSH family where each of the `tables` hashes a vector to its nearest signed axes under random `rotations`.

    Each extra rotation gives a table 128 times as many buckets and needs about twice the tables for the same recall.
    """

    tables: int = 10
    rotations: int = 3
    probes: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.tables, self.rotations, self.probes) < 1
            or self.rotations > 8
            or self.probes > _N_AXES
        ):
            raise ValueError(
                "it takes at least one table, 1 to 8 rotations and 1 to 64 probes"
            )

    @classmethod
    def tuned(
        cls, n_vectors: int, cosine: float, recall: float = 0.999
    ) -> CrossPolytopeHash:
        """Choose enough rotations that unrelated vectors rarely collide, and enough tables for `recall` at `cosine`.

        The per-table collision probability is estimated from random pairs with that cosine similarity.
        """
        rotations = max(
            math.ceil(math.log(max(n_vectors, 1) * _BUCKETS_PER_VECTOR, 2 * _N_AXES)),
            cls.rotations,
        )
        planes, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(_N_CALIBRATION_PAIRS, _N_AXES, 2))
        )
        hasher = cls(tables=1, rotations=rotations)
        left, right = (
            hasher.buckets(planes @ coords)[:, 0]
            for coords in ([1, 0], [cosine, math.sqrt(1 - cosine**2)])
        )
        n_hits = ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).sum()
        return replace(
            hasher,
            tables=math.ceil(
                math.log(1 - recall, 1 - (n_hits + 1) / (_N_CALIBRATION_PAIRS + 2))
            ),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ids of unit vectors, indexed by vector, table and probe.

        Probe 0 is the primary bucket. Each other probe swaps one axis for an alternative, smallest margin first.
        """
        padded_dim = max(_N_AXES, 1 << (unit_vectors.shape[1] - 1).bit_length())
        padded = np.zeros((padded_dim, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        shape = (self.tables, self.rotations, _HADAMARD_ROUNDS, padded_dim, 1)
        bits = (
            mix64(
                np.arange(np.prod(shape), dtype=np.uint64)
                + mix64(np.array([self.seed + 1], np.uint64))
            )
            & 1
        )
        signs = (1 - 2 * bits.astype(np.float32)).reshape(shape)
        codes = np.stack(
            [self._probe(padded, table_signs) for table_signs in signs], axis=1
        )
        return codes * self.tables + np.arange(self.tables)[:, None]

    def _probe(self, padded: np.ndarray, table_signs: np.ndarray) -> np.ndarray:
        rotated = np.stack(
            [_rotate(padded, signs)[:_N_AXES].T for signs in table_signs], axis=1
        )
        axes = np.argsort(-np.abs(rotated), axis=2, kind="stable")[:, :, : self.probes]
        projections = np.take_along_axis(rotated, axes, axis=2)
        digits = (2 * axes + (projections < 0)) * (2 * _N_AXES) ** np.arange(
            self.rotations
        )[:, None]

        margins = (
            np.abs(projections[:, :, :1]) - np.abs(projections[:, :, 1:])
        ).reshape(len(rotated), -1)
        deltas = (digits[:, :, 1:] - digits[:, :, :1]).reshape(len(rotated), -1)
        probe_order = np.argsort(margins, axis=1, kind="stable")[:, : self.probes - 1]
        primary_bucket = digits[:, :, 0].sum(axis=1, keepdims=True)
        return np.hstack(
            [
                primary_bucket,
                primary_bucket + np.take_along_axis(deltas, probe_order, axis=1),
            ]
        )


def _rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for sign_flips in signs:
        columns = hadamard_transform(columns * sign_flips)
    return columns
