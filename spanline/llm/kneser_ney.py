"""Interpolated Kneser-Ney models of character 4-grams (Chen and Goodman, 1998).

Characters are encoded as 16-bit codes, so an n-gram packs into one 64-bit integer with its last
character in the lowest bits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    reduce_rows,
    arrow_to_ragged,
)
from spanline.operators.frames import union_all
from spanline.storage.scratch import stage

ORDER = 4
_BITS = 16
_SPACE = ord(" ")
UNIFORM_ENTROPY = float(_BITS)


def build_character_codes() -> np.ndarray:
    """Map the first 65,536 code points to codes: letters and marks lower-cased, the rest spaces."""
    characters = map(chr, range(1 << _BITS))
    codes = [
        ord(c.lower()[0]) if category(c)[0] in "LM" else _SPACE for c in characters
    ]
    return np.array(codes, np.uint16)


def ngrams(texts: pa.Array, code_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, as a ragged array.

    Runs of non-letters collapse to one space, and every text is padded with spaces. Texts without
    letters produce no n-grams.
    """
    data, byte_offsets = arrow_to_ragged(texts)
    data = np.insert(data, byte_offsets[1:], 0xFF)
    code_points = np.frombuffer(_decode_code_points(data), "<u4")
    ends = np.flatnonzero(code_points == 0xDCFF)
    offsets = np.append(0, ends + 1)

    codes = code_table.take(code_points, mode="clip")
    # Hash letters outside the BMP into the surrogate range, which valid text never uses.
    non_bmp = np.flatnonzero(code_points >> _BITS)
    non_bmp = non_bmp[np.char.isalpha(code_points[non_bmp].view("<U1"))]
    codes[non_bmp] = 0xD800 + code_points[non_bmp] % 0x800

    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    has_ascii_letter = reduce_rows(
        np.logical_or, (codes >= ord("a")) & (codes <= ord("z")), offsets
    )
    for row in np.flatnonzero(~has_ascii_letter):
        text_slice = slice(offsets[row], offsets[row + 1])
        keep_mask[text_slice] &= np.char.isalpha(
            code_points[text_slice].view("<U1")
        ).any()
    codes = codes[keep_mask]
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )

    grams = np.full((len(codes), ORDER), _SPACE, "<u2")
    for lag in range(ORDER):
        grams[lag:, lag] = codes[: max(len(codes) - lag, 0)]
    for position in range(ORDER - 1):
        pad_indices = offsets[:-1] + position
        grams[pad_indices[pad_indices < offsets[1:]], position + 1 :] = _SPACE
    return grams.view("<u8").ravel(), offsets


def _decode_code_points(data: np.ndarray) -> bytes:
    """Convert 0xFF-terminated texts to UTF-32. UTF-8 never uses that byte, so it becomes U+DCFF."""
    return (
        data.tobytes()
        .decode(errors="surrogateescape")
        .encode("utf-32-le", "surrogatepass")
    )


def _ngram_mask(n: int) -> int:
    return (1 << _BITS * n) - 1


@dataclass(frozen=True)
class _Level:
    """Discounted n-gram probabilities and per-context backoff weights for one order."""

    grams: SortedHashes
    shares: np.ndarray
    contexts: SortedHashes
    leftovers: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "_Level":
        grams = entries["gram"].to_numpy().view(np.uint64)
        probabilities = entries["share"].to_numpy()
        contexts, context_indices = np.unique(
            grams >> np.uint64(_BITS), return_inverse=True
        )
        # Append defaults for lookup misses, which return index -1.
        backoff_weights = np.append(
            1 - np.bincount(context_indices, probabilities), 1
        ).astype(np.float32)
        probabilities = np.append(probabilities, 0).astype(np.float32)
        return cls(
            SortedHashes(grams), probabilities, SortedHashes(contexts), backoff_weights
        )


class CharacterModel:
    """A language model that predicts each character from the previous three."""

    def __init__(self, entries: pa.Table) -> None:
        """Build the model from its rows of the ``estimate_ngram_model`` output."""
        by_order = (entries.filter(pc.field("order") == n) for n in range(1, ORDER + 1))
        self.levels = [_Level.of(level.sort_by("gram")) for level in by_order]

    def surprisal(self, grams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last character of each 4-gram."""
        probability = np.full(len(grams), 2.0**-UNIFORM_ENTROPY)
        for n, level in enumerate(self.levels, 1):
            gram = grams & np.uint64(_ngram_mask(n))
            probability *= level.leftovers[
                level.contexts.find(gram >> np.uint64(_BITS))
            ]
            probability += level.shares[level.grams.find(gram)]
        return -np.log2(probability)


def estimate_ngram_model(
    counts: DataFrame, model_cols: Sequence[str], max_per_order: int
) -> DataFrame:
    """Estimate one model per ``model_cols`` key from the count ``n`` of each 4-``gram``.

    Returns that key, ``order``, ``gram`` and its discounted conditional probability, ``share``.
    Lower orders use continuation counts: the number of distinct preceding characters.
    Probabilities are computed from all counts; each order is then pruned to its ``max_per_order``
    most frequent n-grams, and a context's remaining probability mass backs off to the order below.
    The cut-off comes from a histogram of log counts, which has at most 1,024 rows per model and
    order, so no task has to sort a whole model.
    """
    level_cols = [*model_cols, "order"]
    levels = [counts.withColumn("order", F.lit(ORDER))]
    for n in range(ORDER - 1, 0, -1):
        by_suffix = levels[-1].groupBy(
            *model_cols, F.col("gram").bitwiseAND(_ngram_mask(n)).alias("gram")
        )
        levels.append(by_suffix.agg(F.count("*").alias("n"), F.lit(n).alias("order")))
    binned = stage(
        union_all(levels).withColumn("grade", F.floor(16 * F.log2("n"))), "ngrams"
    )

    def count_ngrams_with_frequency(frequency: int) -> Column:
        matching = F.when(F.col("least") == frequency, F.col("n_grams"))
        return F.sum(matching).over(Window.partitionBy(*level_cols))

    histogram = binned.groupBy(*level_cols, "grade").agg(
        F.count("*").alias("n_grams"), F.min("n").alias("least")
    )
    bins = histogram.select(
        *level_cols,
        "grade",
        F.coalesce(
            count_ngrams_with_frequency(1)
            / (count_ngrams_with_frequency(1) + 2 * count_ngrams_with_frequency(2)),
            F.lit(0.75),
        ).alias("discount"),
        F.sum("n_grams")
        .over(Window.partitionBy(*level_cols).orderBy(F.desc("grade")))
        .alias("so_far"),
    )
    context_window = Window.partitionBy(
        *level_cols, F.shiftrightunsigned("gram", _BITS)
    )
    top_ngrams = binned.withColumn("total", F.sum("n").over(context_window)).join(
        F.broadcast(bins.where(F.col("so_far") <= max_per_order)),
        [*level_cols, "grade"],
    )
    return top_ngrams.select(
        *level_cols, "gram", F.expr("(n - discount) / total AS share")
    )
