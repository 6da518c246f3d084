"""Parity sketches for bounding the Jaccard similarity of shingle sets.

Each shingle flips one bit in one block of its set's sketch. Shared shingles cancel out, so the
Hamming distance between two sketches is a lower bound on the size of the symmetric difference.
Similar sets differ by at most ``budget`` shingles. By the pigeonhole principle, at least one of any
``budget + 1`` blocks must then be identical in both sketches.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from spanline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    splitmix64,
)

_BITS_PER_BLOCK = 16
_MIN_BLOCKS = 256


class Signatures(NamedTuple):
    """Ragged array of block ``keys``, with each sketch's row, size band and difference budget."""

    rows: np.ndarray
    bands: np.ndarray
    budgets: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match sets of ``width``-word shingles with a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 50 and at most 100"
            )

    def allows(self, difference, size_a, size_b):
        """Check if a symmetric difference is within the threshold. Takes arrays or Spark columns."""
        return difference * (100 + self.percent) <= (size_a + size_b) * (
            100 - self.percent
        )

    def n_blocks(self, sizes: np.ndarray) -> np.ndarray:
        """Return block counts that let sets below ``sizes`` fill more blocks than their budget."""
        return np.maximum(
            sizes * (100 - self.percent) // (2 * self.percent - 100), _MIN_BLOCKS
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> Signatures:
        """Sketch each non-empty set in its size band, and the band below if it could match there.

        Band b covers sizes below 2**b. A block's key is the XOR of the full hashes assigned to it,
        which avoids chance collisions between blocks of only a few bits. Empty blocks would match
        across the corpus, so they only get keys when a sketch has too few non-empty blocks.
        """
        sizes = np.diff(offsets)
        size_bands = np.frexp(sizes)[1].astype(np.int64)
        lower_band_max = (1 << size_bands) // 2 - 1
        nonempty_rows = np.flatnonzero(sizes)
        cross_band_rows = np.flatnonzero(100 * lower_band_max >= self.percent * sizes)
        rows = np.concatenate([nonempty_rows, cross_band_rows])
        bands = np.concatenate(
            [size_bands[nonempty_rows], size_bands[cross_band_rows] - 1]
        )
        max_match_sizes = np.concatenate(
            [
                100 * sizes[nonempty_rows] // self.percent,
                lower_band_max[cross_band_rows],
            ]
        )
        budgets = (
            (sizes[rows] + max_match_sizes)
            * (100 - self.percent)
            // (100 + self.percent)
        )

        n_blocks = self.n_blocks(1 << bands)
        block_offsets = lengths_to_offsets(n_blocks)
        hashes = shingles[concat_ranges(offsets[rows], sizes[rows])]
        block_indices = _hash_to_bucket(hashes, np.repeat(n_blocks, sizes[rows]))
        blocks = np.zeros(block_offsets[-1], np.uint64)
        np.bitwise_xor.at(
            blocks, np.repeat(block_offsets[:-1], sizes[rows]) + block_indices, hashes
        )

        has_key = blocks != 0
        n_missing = budgets + 1 - np.diff(lengths_to_offsets(has_key)[block_offsets])
        for k in np.flatnonzero(n_missing > 0):
            empty_indices = np.flatnonzero(
                ~has_key[block_offsets[k] : block_offsets[k + 1]]
            )[: n_missing[k]]
            (
                blocks[block_offsets[k] + empty_indices],
                has_key[block_offsets[k] + empty_indices],
            ) = (empty_indices, True)
        key_offsets = lengths_to_offsets(budgets + 1 - np.minimum(n_missing, 0))
        salt = np.repeat(splitmix64(bands.astype(np.uint64)), np.diff(key_offsets))
        return Signatures(
            rows, bands, budgets, splitmix64(blocks[has_key] ^ salt), key_offsets
        )

    def sketches(
        self, shingles: np.ndarray, offsets: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the sets' sketches as rows of 64-bit words, wide enough for sets of ``size``."""
        n_words = int(self.n_blocks(np.int64(size))) * _BITS_PER_BLOCK // 64
        words = np.zeros((len(offsets) - 1) * n_words, np.uint64)
        word_indices = offsets_to_row_indices(offsets) * n_words + _hash_to_bucket(
            shingles, n_words
        )
        np.bitwise_xor.at(
            words, word_indices, np.uint64(1) << (shingles & np.uint64(63))
        )
        return words.reshape(-1, n_words)


def hamming_distances(sketches: np.ndarray, query_sketch: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``query_sketch`` to each row of ``sketches``."""
    return np.bitwise_count(sketches ^ query_sketch).sum(axis=1, dtype=np.int64)


def _hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    return ((hashes >> 33).view(np.int64) * n_buckets) >> 31
