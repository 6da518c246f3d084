"""Bloom filter for map-side pruning of rows before an exact join or aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.storage.scratch import stage

# Six keys per 64-bit word keep the false positive rate below 2%.
KEYS_PER_WORD = 6
# Caps the broadcast size. Additional keys only send more false positives to the exact step.
MAX_WORDS = 2_000_000

_HASH = "_filter_hash"
_WORD = "_filter_word"
_BITS = "_filter_bits"
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH}, {k}) & 63))" for k in (0, 6, 12, 18)
)


def _word_index(n_words: int) -> Column:
    return F.shiftrightunsigned(_HASH, 24) % n_words


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over key columns.

    It has a few false positives and no false negatives. Rows with the same key get the same result.
    """

    words: DataFrame
    n_words: int

    @classmethod
    def _of_hashes(cls, hashes: DataFrame) -> Self:
        n_words = min(hashes.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        bits = F.bit_or(F.expr(_MASK)).alias(_BITS)
        return cls(
            stage(
                hashes.groupBy(_word_index(n_words).alias(_WORD)).agg(bits), "filter"
            ),
            n_words,
        )

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> Self:
        """Build a filter from all keys in ``rows``. Scans ``rows`` twice."""
        return cls._of_hashes(rows.select(F.xxhash64(*key).alias(_HASH)))

    @classmethod
    def of_repeated(cls, rows: DataFrame, key: Sequence[str]) -> Self:
        """Build a filter from the duplicate keys in ``rows``, shuffling only key hashes."""
        counts = rows.groupBy(F.xxhash64(*key).alias(_HASH)).count()
        return cls._of_hashes(
            stage(counts.where("count > 1").select(_HASH), "repeated")
        )

    def _probe(self, rows: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        is_match = (_word_index(self.n_words) == F.col(_WORD)) & F.expr(
            f"(({_MASK}) & ~{_BITS}) = 0"
        )
        hashed = rows.withColumn(_HASH, F.xxhash64(*key))
        return hashed.join(F.broadcast(self.words), is_match, how).drop(_HASH)

    def passed(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._probe(rows, key, "left_semi")

    def ruled_out(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probe(rows, key, "left_anti")
