"""Proximity graph construction (robust pruning) and range search for one shard of unit vectors.

Based on Vamana (Subramanya et al., 2019). Pruning is vectorized across nodes, and search is
vectorized across the queries in a batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spanline.llm.arrays import lengths_to_offsets, concat_ranges

_CELLS_PER_STEP = 1 << 21
_UNVISITED = np.float32(-2)


def iter_row_blocks(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Split rows into slices that limit temporary arrays to a few million elements."""
    block_size = max(_CELLS_PER_STEP // max(cells_per_row, 1), 1)
    return (
        slice(start, min(start + block_size, n_rows))
        for start in range(0, n_rows, block_size)
    )


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``left[left_idx[k]]`` and ``right[right_idx[k]]`` for every k."""
    dot_products = np.empty(len(left_idx), left.dtype)
    for block in iter_row_blocks(len(left_idx), 16 * left.shape[1]):
        dot_products[block] = np.einsum(
            "ij,ij->i", left.take(left_idx[block], 0), right.take(right_idx[block], 0)
        )
    return dot_products


def robust_prune(
    vectors: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most ``degree`` outgoing edges per node, sorted by source node.

    Each node's candidates are its nearest neighbours plus some long-range nodes. They are selected
    nearest first, skipping any that is ``alpha`` times closer to an already selected neighbour than
    to the node. An initial pass with a factor of 1 preserves edges out of dense clusters.
    """
    n = len(vectors)
    n_nearest = min(2 * degree, n - 1)
    if n_nearest == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    strides = np.unique(np.linspace(1, n - 1, degree // 2).astype(np.int64))
    sources, targets = [], []
    for block in iter_row_blocks(
        n, max(n, 2 * n_nearest * max(n_nearest, vectors.shape[1]))
    ):
        nodes = np.arange(n)[block]
        distances = 1 - vectors[block] @ vectors.T
        distances[np.arange(len(nodes)), nodes] = np.inf
        nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
        candidates = np.hstack([nearest, (nodes[:, None] + strides) % n])
        candidates = np.take_along_axis(
            candidates, np.take_along_axis(distances, candidates, 1).argsort(axis=1), 1
        )
        dist_to_node = np.take_along_axis(distances, candidates, 1)
        pairwise_dist = 1 - vectors[candidates] @ vectors[candidates].transpose(0, 2, 1)

        selected = np.zeros(candidates.shape, bool)
        remaining_degree = np.full(len(nodes), degree)
        dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
        for factor in (1, alpha**2):
            for k in range(candidates.shape[1]):
                eligible = ~selected[:, k] & (
                    factor * dist_to_selected[:, k] > dist_to_node[:, k]
                )
                rows = np.flatnonzero(eligible & (remaining_degree > 0))
                selected[rows, k] = True
                remaining_degree[rows] -= 1
                dist_to_selected[rows] = np.minimum(
                    dist_to_selected[rows], pairwise_dist[rows, k]
                )
        sources.append(nodes[np.nonzero(selected)[0]])
        targets.append(candidates[selected])
    return np.concatenate(sources), np.concatenate(targets)


def find_medoids(
    vectors: np.ndarray, labels: np.ndarray, max_medoids: int
) -> np.ndarray:
    """Return the medoid index of each of the ``max_medoids`` largest clusters in ``labels``."""
    unique_labels, counts = np.unique(labels, return_counts=True)
    clusters = (
        np.flatnonzero(labels == label)
        for label in unique_labels[np.argsort(-counts)[:max_medoids]]
    )
    return np.array(
        [
            rows[np.argmax(vectors[rows] @ vectors[rows].sum(axis=0))]
            for rows in clusters
        ]
    )


@dataclass(frozen=True)
class Graph:
    """A proximity graph over unit vectors, with adjacency lists in CSR layout."""

    units: np.ndarray
    neighbours: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, src: np.ndarray, dst: np.ndarray) -> "Graph":
        """Build an undirected graph from edges, so that every node with an edge is reachable."""
        n = len(vectors)
        sources, targets = np.divmod(
            np.unique(np.concatenate([src * n + dst, dst * n + src])), n
        )
        return cls(
            vectors, targets, lengths_to_offsets(np.bincount(sources, minlength=n))
        )

    def search(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        min_similarity: float,
        beam: int,
    ) -> np.ndarray:
        """Return each query's cosine similarity to every node, or -2 for unvisited nodes.

        Runs a greedy beam search from ``entry_points`` until the top ``beam`` nodes are all
        expanded. Any node that meets ``min_similarity`` is also expanded, so a cluster of matches
        is fully explored regardless of its size.
        """
        n = len(self.units)
        similarities = np.full((len(queries), n), _UNVISITED)
        expanded, discovered = np.zeros((2, len(queries), n), bool)
        np.put_along_axis(discovered, entry_points, True, axis=1)
        active = np.arange(len(queries))
        while len(active):
            unscored = discovered[active] & (similarities[active] == _UNVISITED)
            rows, nodes = np.divmod(np.flatnonzero(unscored), n)
            similarities[active[rows], nodes] = paired_dot_products(
                queries, active[rows], self.units, nodes
            )

            scores = similarities[active]
            beam_threshold = np.partition(scores, max(n - beam, 0), axis=1)[
                :, max(n - beam, 0)
            ]
            frontier = (
                scores >= np.clip(beam_threshold, -1.5, min_similarity)[:, None]
            ) & ~expanded[active]
            rows, nodes = np.divmod(np.flatnonzero(frontier), n)
            rows = active[rows]
            active = active[frontier.any(axis=1)]
            expanded[rows, nodes] = True
            degrees = np.diff(self.offsets)[nodes]
            for block in iter_row_blocks(
                len(nodes), int(degrees.sum()) // max(len(nodes), 1)
            ):
                neighbours = self.neighbours[
                    concat_ranges(self.offsets[nodes[block]], degrees[block])
                ]
                discovered.ravel()[
                    np.repeat(rows[block] * n, degrees[block]) + neighbours
                ] = True
        return similarities
