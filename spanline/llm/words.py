"""Tokenize batches of text into 64-bit word and n-gram hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from spanline.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes and per-text offsets.

    Each distinct word is hashed only once.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().cast(pa.binary())
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return hashes.take(encoded.indices.to_numpy()[is_word]), offsets


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram extended by one word."""
    return ngram_hashes * _HASH_MULTIPLIER + word_hashes


def deduplicate_within_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row of a ragged array in place, and return the deduplicated values and offsets."""
    bounds = offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:-1])
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as a ragged array of sorted hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but
    fewer than ``shingle_size`` produces a single shingle.
    """
    word_hashes, offsets = hash_words(pc.ascii_lower(pc.fill_null(texts, "")))
    n_words = np.diff(offsets)

    padding = np.where(n_words > 0, np.maximum(shingle_size - n_words, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], padding), 0)
    n_words += padding
    ngram_hashes = word_hashes
    for shift in range(1, shingle_size):
        ngram_hashes = extend_ngram_hashes(ngram_hashes[:-1], word_hashes[shift:])
    n_shingles = np.maximum(n_words - shingle_size + 1, 0)
    shingles = splitmix64(
        ngram_hashes[concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)]
    )
    return deduplicate_within_rows(shingles, lengths_to_offsets(n_shingles))
