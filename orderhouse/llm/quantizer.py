"""Inverted lists with product-quantised residuals for unit vectors (Jégou et al., 2011)."""

from __future__ import annotations

import math

import numpy as np

# Tolerance for float32 rounding error in a distance.
ROUNDING_TOLERANCE = 1e-2

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 8
_DIMENSIONS_PER_CODE = 8
_RECALL_TRIALS = 8000
# Approximate number of distances computed per chunk.
_CHUNK_CELLS = 1 << 21


class ProductQuantizer:
    """IVF-PQ quantizer that assigns vectors to their nearest centroid and encodes the residuals.

    A query probes every inverted list whose centroid's squared distance is within ``slack`` of the
    minimum. The slack is calibrated on the sample so that, for two vectors with similarity exactly
    ``cosine``, one probes the other's list with probability ``target_recall``.
    """

    def __init__(
        self, sample: np.ndarray, num_lists: int, cosine: float, target_recall: float
    ) -> None:
        rng = np.random.default_rng(0)
        self.centres = _prune_close_centroids(
            _fit_kmeans(sample, num_lists, rng), min(2 - 2 * cosine, 0.1)
        )
        residuals = sample - self.centres[_find_nearest_centroids(sample, self.centres)]
        self._codebooks = [
            _fit_kmeans(subspace, _CODEBOOK_SIZE, rng)
            for subspace in _split_subspaces(residuals)
        ]

        vectors = sample[rng.integers(len(sample), size=_RECALL_TRIALS)]
        # The centroids were fitted to these vectors, so perturb them before forming trial pairs.
        queries = _rotate_randomly(vectors, cosine, rng)
        neighbours = _rotate_randomly(queries, cosine, rng)
        required_slack = np.minimum(
            self._slack_to(queries, neighbours), self._slack_to(neighbours, queries)
        )
        self.slack = np.quantile(required_slack, target_recall, method="higher")

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ codes and reconstruction error."""
        list_ids = _find_nearest_centroids(vectors, self.centres)
        subspaces = _split_subspaces(vectors - self.centres[list_ids])
        codes = [
            _find_nearest_centroids(subspace, codebook)
            for subspace, codebook in zip(subspaces, self._codebooks)
        ]
        subspace_errors = [
            subspace - codebook[code]
            for subspace, codebook, code in zip(subspaces, self._codebooks, codes)
        ]
        errors = np.linalg.norm(np.hstack(subspace_errors), axis=1)
        return list_ids, np.column_stack(codes).astype(np.uint8), errors

    def probes(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the ids of the inverted lists to probe for each vector."""
        return [
            np.flatnonzero(
                distances <= distances.min() + self.slack + ROUNDING_TOLERANCE**2
            )
            for chunk in _chunk_slices(len(vectors), len(self.centres))
            for distances in _squared_distances(vectors[chunk], self.centres)
        ]

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from a list's codes (rows) to queries via lookup tables."""
        squared = np.zeros((len(codes), len(queries)), np.float32)
        subspaces = _split_subspaces(queries - self.centres[list_id])
        for subspace, codebook, code in zip(subspaces, self._codebooks, codes.T):
            squared += _squared_distances(codebook, subspace)[code]
        return np.sqrt(np.maximum(squared, 0))

    def _slack_to(self, vectors: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return the slack each vector needs to probe its paired neighbour's list."""
        own_centroids, target_centroids = (
            self.centres[_find_nearest_centroids(batch, self.centres)]
            for batch in (vectors, neighbours)
        )
        return np.sum(
            (vectors - target_centroids) ** 2 - (vectors - own_centroids) ** 2, axis=1
        )


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector in a random direction so its similarity to the original is ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape, np.float32)
    orthogonal -= vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _prune_close_centroids(
    centroids: np.ndarray, min_squared_distance: float
) -> np.ndarray:
    """Drop near-duplicate centroids, which would only split one cluster across several lists."""
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= (
                np.sum((centroids[i + 1 :] - centroid) ** 2, axis=1)
                > min_squared_distance
            )
    return centroids[keep_mask]


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors, math.ceil(vectors.shape[1] / _DIMENSIONS_PER_CODE), axis=1
    )


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    distances = rows @ (-2 * columns.T)
    distances += np.sum(rows**2, axis=1)[:, None]
    distances += np.sum(columns**2, axis=1)
    return distances


def _chunk_slices(num_rows: int, num_columns: int) -> list[slice]:
    chunk_size = max(_CHUNK_CELLS // num_columns, 1)
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = _chunk_slices(len(vectors), len(centroids))
    return np.hstack(
        [
            _squared_distances(vectors[chunk], centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _fit_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with random initialisation, sampling up to 40 vectors per cluster."""
    vectors = vectors[rng.permutation(len(vectors))[: 40 * num_clusters]]
    centroids = vectors[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(vectors, centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in vectors.T]
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
