"""Inverted file with product-quantized residuals (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.vectors import k_means, find_nearest_centroids, squared_norms

SUBSPACE_DIMENSIONS = 8
CODEWORDS = 256
MIN_PROBES = 4

_HOLDOUT_FRACTION = 0.25
_CALIBRATION_PAIRS = 4096


@dataclass(frozen=True)
class ProductQuantizer:
    """Assigns each vector to its nearest centroid's inverted list and encodes the residual as one byte per subspace.

    `probes` is the number of nearest inverted lists to search for a vector's neighbours.
    """

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, radius: float, recall: float
    ) -> ProductQuantizer:
        """Train on randomly ordered unit vectors, calibrating `probes` to reach `recall` for pairs within `radius`."""
        holdout, training = np.split(
            sample, [min(int(_HOLDOUT_FRACTION * len(sample)), _CALIBRATION_PAIRS)]
        )
        # Multiple centroids in a cluster of near-duplicates would spread it over more lists than a query probes.
        centroids = _prune_centroids(k_means(training, lists), radius)
        residuals = (
            training - centroids[find_nearest_centroids(training, centroids)[:, 0]]
        )
        codebooks = [
            k_means(subvector, CODEWORDS) for subvector in _split_subspaces(residuals)
        ]
        probe_counts = (
            _estimate_num_probes(centroids, *pairs, recall)
            for pairs in _build_calibration_pairs(holdout, radius)
        )
        return cls(
            centroids, codebooks, min(len(centroids), max([MIN_PROBES, *probe_counts]))
        )

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's lists to probe (its own first), its PQ code and its reconstruction error."""
        probe_lists = find_nearest_centroids(points, self.centroids, self.probes)
        subvectors = _split_subspaces(points - self.centroids[probe_lists[:, 0]])
        codes = np.empty((len(points), len(subvectors)), np.uint8)
        squared_errors = np.zeros(len(points), np.float32)
        for subspace, (subvector, codebook) in enumerate(
            zip(subvectors, self.codebooks, strict=True)
        ):
            codes[:, subspace] = find_nearest_centroids(subvector, codebook)[:, 0]
            squared_errors += squared_norms(subvector - codebook[codes[:, subspace]])
        return probe_lists, codes, np.sqrt(squared_errors)

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared asymmetric distances from a list's codes (rows) to raw queries (columns) by table lookup."""
        residuals = queries - self.centroids[list_id]
        distances = np.tile(squared_norms(residuals), (len(codes), 1))
        for subvector, codebook, subcodes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T, strict=True
        ):
            lookup_table = squared_norms(codebook)[:, None] - 2 * codebook @ subvector.T
            distances += lookup_table[subcodes]
        return distances


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        points, math.ceil(points.shape[1] / SUBSPACE_DIMENSIONS), axis=1
    )


def _prune_centroids(centroids: np.ndarray, min_distance: float) -> np.ndarray:
    keep_mask = np.ones(len(centroids), bool)
    sq_norms = squared_norms(centroids)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            rest = slice(i + 1, None)
            keep_mask[rest] &= (
                sq_norms[rest] + sq_norms[i] - 2 * (centroids[rest] @ centroid)
                > min_distance**2
            )
    return centroids[keep_mask]


def _build_calibration_pairs(
    points: np.ndarray, radius: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build two sets of pairs: brute-force neighbours among `points`, and synthetic pairs exactly `radius` apart."""
    if not len(points):
        return []
    rng = np.random.default_rng(0)
    cosine = 1 - radius**2 / 2
    real_pairs = rng.permutation(
        np.flatnonzero(np.triu(points @ points.T >= cosine, 1))
    )[:_CALIBRATION_PAIRS]
    anchors = points[np.arange(_CALIBRATION_PAIRS) % len(points)]
    orthogonal = rng.standard_normal(anchors.shape, np.float32)
    orthogonal -= anchors * np.einsum("ij,ij->i", anchors, orthogonal)[:, None]
    orthogonal /= np.sqrt(np.maximum(squared_norms(orthogonal), 1e-12))[:, None]
    rotated = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    return [
        (points[real_pairs // len(points)], points[real_pairs % len(points)]),
        (anchors, rotated),
    ]


def _estimate_num_probes(
    centroids: np.ndarray, left: np.ndarray, right: np.ndarray, recall: float
) -> int:
    """Estimate the probe count needed to reach `recall`. A pair is found if either vector probes the other's list."""
    centroid_terms = squared_norms(centroids) / 2
    probe_counts = [1]
    for pair in zip(left, right, strict=True):
        relative_distances = centroid_terms - np.stack(pair) @ centroids.T
        other_list_distances = relative_distances[
            [0, 1], relative_distances.argmin(axis=1)[::-1]
        ]
        probe_counts.append(
            (relative_distances <= other_list_distances[:, None]).sum(axis=1).min()
        )
    return int(np.quantile(probe_counts, recall, method="higher"))
