"""Scalable assignment of unit vectors to overlapping clusters, using residual quantization.

Each cluster centroid is a coarse centroid plus a residual centroid, so two codebooks of k rows
define k * k clusters. The model fitted and sent to tasks stays small without the clusters growing.
"""

from dataclasses import dataclass

import numpy as np

from spanline.llm.vector_graph import iter_row_blocks

MAX_CODEBOOK_ROWS = 4096
_K_MEANS_ITERATIONS = 8


def resize_vectors(vectors: np.ndarray, n_dims: int) -> np.ndarray:
    """Resize vectors to ``n_dims`` by zero-padding them and summing chunks of that length."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % n_dims)))
    return padded.reshape(len(vectors), -1, n_dims).sum(axis=1, dtype=np.float32)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = iter_row_blocks(len(points), len(centroids))
    return np.concatenate(
        [_distances(points[block], centroids).argmin(axis=1) for block in blocks]
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[counts > 0] = (sums / np.maximum(counts, 1)[:, None])[counts > 0]
    return centroids


@dataclass(frozen=True)
class Clusters:
    """A clustering model defined by a coarse codebook and a residual codebook."""

    coarse: np.ndarray
    residual: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_clusters: int) -> "Clusters":
        """Fit about ``n_clusters`` clusters with k-means on a sample, then on its residuals."""
        k = min(int(np.ceil(np.sqrt(n_clusters))), MAX_CODEBOOK_ROWS)
        coarse = _k_means(sample, k)
        return cls(
            coarse,
            _k_means(
                (sample - coarse[_find_nearest_centroids(sample, coarse)])[::-1], k
            ),
        )

    def nearest(self, vectors: np.ndarray, overlap: int) -> np.ndarray:
        """Return the ids of up to ``overlap`` nearest clusters per vector, nearest first."""
        points = resize_vectors(vectors, self.coarse.shape[1])
        k = len(self.residual)
        cluster_ids = []
        for block in iter_row_blocks(len(points), overlap * max(k, points.shape[1])):
            coarse_ids = np.argsort(_distances(points[block], self.coarse), axis=1)[
                :, :overlap
            ]
            residuals = points[block, None] - self.coarse[coarse_ids]
            distances = _distances(residuals, self.residual)
            distances += np.square(residuals).sum(axis=2, keepdims=True)
            nearest_idx = np.argsort(distances.reshape(len(coarse_ids), -1), axis=1)[
                :, :overlap
            ]
            cluster_ids.append(
                np.take_along_axis(coarse_ids, nearest_idx // k, axis=1) * k
                + nearest_idx % k
            )
        return np.concatenate(cluster_ids)
