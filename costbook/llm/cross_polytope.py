"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function rotates a unit vector and returns the nearest signed axis. Three rounds of random
sign flips and fast Hadamard transforms approximate a random rotation in O(d log d). Each table
concatenates several hashes into one bucket id. The last hash may use fewer axes, so the bucket
count can be any power of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_TRANSFORMS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column of power-of-two length."""
    length, num_columns = columns.shape
    for step in range(length.bit_length() - 1):
        halves = columns.reshape(length >> (step + 1), 2, num_columns << step)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(length, num_columns) / length**0.5


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables with `2 ** bits` buckets each. `dimensions` must be a power of two."""

    dimensions: int
    tables: int
    bits: int
    seed: int = 0

    def _unit_columns(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        return unit_vectors.T.astype(np.float32, order="C")

    def _nearness(self, columns: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield every vector's inner product with every signed axis, for each hash in a table."""
        rng = np.random.default_rng([self.seed, table])
        bits_per_hash = self.dimensions.bit_length()
        for remaining_bits in range(self.bits, 0, -bits_per_hash):
            rotated = columns
            for signs in rng.choice(
                np.float32([-1, 1]), (_NUM_TRANSFORMS, self.dimensions, 1)
            ):
                rotated = hadamard_transform(signs * rotated)
            projections = rotated[: 2 ** (min(remaining_bits, bits_per_hash) - 1)].T
            yield np.hstack([projections, -projections])

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the `probes` nearest buckets per vector and table, the vector's own bucket first.

        Bucket ids are unique across tables.
        """

        def get_top_indices(values: np.ndarray) -> np.ndarray:
            if probes == 1:
                return values.argmax(axis=1, keepdims=True)
            return np.argsort(-values, axis=1, kind="stable")[:, :probes]

        columns = self._unit_columns(vectors)
        rows = np.arange(len(vectors))[:, None]
        table_buckets = []
        for table in range(self.tables):
            bucket = np.full((len(vectors), 1), table)
            total = np.zeros((len(vectors), 1))
            for scores in self._nearness(columns, table):
                axes = get_top_indices(scores)
                sums = (total[:, :, None] + scores[rows, axes][:, None]).reshape(
                    len(vectors), -1
                )
                top_indices = get_top_indices(sums)
                prefix_index, axis_index = np.divmod(top_indices, axes.shape[1])
                bucket = (
                    bucket[rows, prefix_index] * scores.shape[1]
                    + axes[rows, axis_index]
                )
                total = sums[rows, top_indices]
            table_buckets.append(bucket)
        return np.stack(table_buckets, axis=1)
