"""Cross-polytope LSH with multiprobe queries (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from __future__ import annotations

import math

import numpy as np

# Three rounds of random sign flips and Hadamard transforms approximate a random rotation.
ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). Length must be a power of two."""
    dim, num_vectors = columns.shape
    for stage in range(dim.bit_length() - 1):
        upper, lower = columns.reshape(
            1 << stage, 2, (dim >> stage + 1) * num_vectors
        ).transpose(1, 0, 2)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(dim, num_vectors) / math.sqrt(dim)


class CrossPolytopeLSH:
    """LSH tables with at least ``buckets`` buckets each, for unit vectors with ``dimensions`` components.

    Each polytope hash rotates a vector and returns the nearest signed axis. A table concatenates enough hashes to
    reach its bucket count, with the last hash using fewer axes.
    """

    def __init__(
        self, dimensions: int, tables: int, buckets: float, seed: int = 0
    ) -> None:
        self._width = 1 << (dimensions - 1).bit_length()
        self._axes: list[int] = []
        self.buckets = 1
        while self.buckets < buckets:
            self._axes.append(min(self._width, math.ceil(buckets / self.buckets / 2)))
            self.buckets *= 2 * self._axes[-1]
        shape = tables, len(self._axes), ROTATION_ROUNDS, self._width, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def nearest_buckets(
        self, unit_vectors: np.ndarray, num_probes: int = 1
    ) -> np.ndarray:
        """Return each row's ``num_probes`` nearest buckets per table. Bucket ids are unique across tables."""
        padded = np.zeros((self._width, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        return np.hstack(
            [
                self._probe(padded, table_idx, num_probes)
                for table_idx in range(len(self._signs))
            ]
        )

    def _probe(
        self, columns: np.ndarray, table_idx: int, num_probes: int
    ) -> np.ndarray:
        """Find a table's top buckets. Scores sum across polytopes, so only the best prefixes need extending."""
        num_vectors = columns.shape[1]
        buckets = np.full((num_vectors, 1), table_idx)
        scores = np.zeros((num_vectors, 1), np.float32)
        for num_axes, rotation_signs in zip(self._axes, self._signs[table_idx]):
            rotated = columns
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            projections, vertices = _top_k(
                np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T, num_probes
            )
            # Prune by rank: for the pair ranked (i, j), there are i * j pairs that score at least as high.
            prefix_idx, vertex_idx = np.nonzero(
                np.outer(_column_positions(scores), _column_positions(projections))
                <= num_probes
            )
            scores, top_idx = _top_k(
                scores[:, prefix_idx] + projections[:, vertex_idx], num_probes
            )
            buckets = np.take_along_axis(
                buckets[:, prefix_idx] * 2 * num_axes + vertices[:, vertex_idx],
                top_idx,
                axis=1,
            )
        return buckets


def _column_positions(values: np.ndarray) -> np.ndarray:
    return np.arange(1, values.shape[1] + 1)


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :k]
    )
    return np.take_along_axis(values, indices, axis=1), indices
