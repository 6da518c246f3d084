"""Vectorised byte-level BPE that encodes a batch of texts by applying merges in rank order."""

import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from spanline.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    ragged_to_binary,
    concat_ranges,
    arrow_to_ragged,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_LETTER, _DIGIT, _OTHER, _BLANK = range(4)
# Contraction suffixes (after the apostrophe) that byte-level BPE splits into separate pre-tokens.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE = np.iinfo(np.int32).max


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the tokenizers library, so results match its Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}

    def classify(character: str) -> int:
        return next(
            (k for k, s in samples.items() if len(split(s + character)) == 1), _BLANK
        )

    return np.array([classify(chr(code)) for code in code_points.tolist()], np.uint8)


def _byte_symbols() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


@dataclass(frozen=True)
class EncodedBatch:
    """A dictionary-encoded batch of texts: each pre-token indexes a distinct BPE-encoded word."""

    data: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray
    words: np.ndarray
    word_ids: np.ndarray
    word_offsets: np.ndarray

    def token_offsets(self) -> np.ndarray:
        """Return the token offset of each pre-token, followed by the total token count."""
        return lengths_to_offsets(np.diff(self.word_offsets)[self.words])

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        lengths = np.diff(self.word_offsets)[self.words]
        return self.word_ids[concat_ranges(self.word_offsets[self.words], lengths)]


class BytePairModel:
    """A byte-level BPE tokenizer whose merge table is stored as arrays."""

    def __init__(self, path: str | None = None) -> None:
        """Load the tokenizer at ``path``, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        spec = json.loads(Path(path).read_bytes())
        if not self._is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merge_ids = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        left, right, self.merged = np.array(merge_ids, np.int32).reshape(-1, 3).T.copy()
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.n_ids = max(*vocabulary.values(), *self.special.values()) + 1
        self.byte_ids = np.array(
            [vocabulary[symbol] for symbol in _byte_symbols()], np.int32
        )

        ranks = np.arange(len(merges))
        creation_ranks = np.full(self.n_ids, -1)
        np.maximum.at(creation_ranks, self.merged, ranks)
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError(f"{path} uses a symbol before the merge that makes it")
        self.pairs = SortedHashes(left.astype(np.int64) * self.n_ids + right)
        self.byte_pair_ranks = self._ranks(
            self.byte_ids.repeat(256), np.tile(self.byte_ids, 256)
        )
        self.ascii_classes = (
            _classify_code_points(np.arange(128)).tobytes().ljust(256, b"\0")
        )

    @staticmethod
    def _is_plain_byte_level(spec: dict) -> bool:
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        token_flags = ("single_word", "lstrip", "rstrip")
        return (
            (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or spec.get("normalizer"))
            and not any(map(model.get, options))
            and not any(
                token[flag] for token in spec["added_tokens"] for flag in token_flags
            )
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Tokenise texts, treating nulls as empty and each special token string as one token."""
        data, offsets = arrow_to_ragged(texts)
        byte_offsets = self._pre_tokenise(data, offsets)
        pre_tokens = ragged_to_binary(data, byte_offsets).dictionary_encode()
        word_ids, word_offsets = self._merge(pre_tokens.dictionary)
        text_offsets = np.searchsorted(byte_offsets, offsets)
        words = pre_tokens.indices.to_numpy()
        return EncodedBatch(
            data, byte_offsets, text_offsets, words, word_ids, word_offsets
        )

    def _byte_classes(self, raw: bytes) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        classes = np.frombuffer(bytearray(raw).translate(self.ascii_classes), np.uint8)
        data = np.frombuffer(raw, np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        characters = data[non_ascii].tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(characters.encode("utf-32-le", "replace"), "<u4")
        distinct, inverse = np.unique(code_points, return_inverse=True)
        widths = np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, side="right")
        classes[non_ascii] = np.repeat(_classify_code_points(distinct)[inverse], widths)
        return classes

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        tokens = sorted(
            (text for text in self.special if text in raw), key=len, reverse=True
        )
        search = re.compile(b"|".join(map(re.escape, tokens))).finditer
        text_spans = pairwise(offsets.tolist()) if tokens else ()
        return [
            match.span()
            for start, stop in text_spans
            for match in search(raw, start, stop)
        ]

    def _pre_tokenise(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pre-token boundaries, which merges cannot cross."""
        raw = data.tobytes()
        special_spans = self._special_spans(raw, offsets)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = True
        hard_boundaries[np.array(special_spans, np.int64).ravel()] = True

        classes = self._byte_classes(raw)
        is_start = hard_boundaries.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word. A space becomes the word's prefix.
        is_whitespace = classes == _BLANK
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
        )
        is_start[run_ends[data[run_ends] == ord(" ")] + 1] = False
        while (is_continuation_byte := (data[run_ends] & 0xC0) == 0x80).any():
            run_ends -= is_continuation_byte
        is_start[run_ends] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for step, byte in enumerate(suffix, 1):
                positions = positions[~hard_boundaries[positions + step]]
                positions = positions[data[positions + step] == byte]
            is_start[positions + 1] = False
            is_start[positions + 1 + len(suffix)] = True

        for start, stop in special_spans:
            is_start[start + 1 : stop] = False
        return np.flatnonzero(is_start)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks. Clearing the sign bit maps a missing pair's -1 to ``_NO_MERGE``."""
        return self.pairs.find(left.astype(np.int64) * self.n_ids + right) & _NO_MERGE

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return each word's token ids as a ragged array.

        Each iteration merges all occurrences of the lowest-ranked pair in each word. Words with
        no mergeable pairs are removed from the working arrays.
        """
        data, offsets = arrow_to_ragged(words)
        symbols = self.byte_ids[data]
        valid = np.ones(len(data), bool)
        ranks = np.empty(len(data), np.int32)
        ranks[:-1] = self.byte_pair_ranks[data[:-1].astype(np.int32) * 256 + data[1:]]
        ranks[offsets[1:] - 1] = _NO_MERGE
        for text, token in self.special.items():
            if (word_idx := words.index(text).as_py()) >= 0:
                start, stop = offsets[word_idx : word_idx + 2]
                symbols[start], valid[start + 1 : stop], ranks[start:stop] = (
                    token,
                    False,
                    _NO_MERGE,
                )

        symbol_idx = np.arange(len(data))
        lengths = np.diff(offsets)
        while len(symbol_idx):
            bounds = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            word_idx = np.repeat(np.arange(len(lengths)), lengths)
            target_ranks = min_ranks[word_idx]
            active = target_ranks != _NO_MERGE
            pos = _drop_overlapping_merges(
                np.flatnonzero((ranks == target_ranks) & active)
            )
            word_idx = word_idx[pos]
            merged = self.merged[ranks[pos]]
            consumed = symbol_idx[pos + 1]
            # Also write the new symbol to the consumed position, where an adjacent merge reads it.
            symbols[symbol_idx[pos]] = symbols[consumed] = merged
            valid[consumed] = active[pos + 1] = False

            right = symbols[symbol_idx.take(pos + 2, mode="clip")]
            is_last = pos + 2 == bounds[word_idx + 1]
            ranks[pos] = np.where(is_last, _NO_MERGE, self._ranks(merged, right))
            left = symbols[symbol_idx[pos - 1]]
            ranks[pos - 1] = np.where(
                pos == bounds[word_idx], _NO_MERGE, self._ranks(left, merged)
            )

            lengths = (lengths - np.bincount(word_idx, minlength=len(lengths)))[
                min_ranks != _NO_MERGE
            ]
            active_idx = np.flatnonzero(active)
            symbol_idx = symbol_idx[active_idx]
            ranks = ranks[active_idx]
        return symbols[valid], lengths_to_offsets(valid)[offsets]


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third and so on in each run of adjacent merge positions, as in ``aaaa``."""
    is_consecutive = np.diff(positions, prepend=-2) == 1
    if not is_consecutive.any():
        return positions
    run_start = np.maximum.accumulate(np.where(is_consecutive, 0, positions))
    return positions[(positions - run_start) % 2 == 0]
