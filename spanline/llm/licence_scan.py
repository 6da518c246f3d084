"""Detect licence notices with a trained classifier and confirm them by template matching."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanline.llm.arrays import chunks, ragged_to_binary, arrow_to_ragged
from spanline.llm.frames import column, limit_arrow_batch_size, select_texts
from spanline.llm.licence_model import LicenceModel, Words
from spanline.llm.licence_notices import NOTICES, NEGATIVE_EXAMPLES

_NOTICE_FIELDS = {
    "family": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "probability": pa.float64(),
    "template": pa.string(),
    "similarity": pa.float64(),
    "confirmed": pa.bool_(),
}
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "notices": pa.list_(pa.struct(_NOTICE_FIELDS))}
)
_SAMPLE_CHARACTERS = 1_000


def train_classifier(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    *,
    sample_size: int = 2_000,
    false_acceptance: float = 0.001,
    text_col: str = "text",
) -> LicenceModel:
    """Train a classifier to distinguish each family of ``notices`` from ordinary corpus text.

    Negative examples come from a hash-based sample of at most ``sample_size`` lines, truncated to
    1,000 characters, excluding any that resemble a notice. The sample is independent of partitioning.
    """
    text = column(text_col).cast("string")
    lines = F.split(text, "\n")
    sampled_line = F.get(lines, F.pmod(F.hash(text), F.size(lines)))
    sampled_docs = docs.where(
        F.pmod(F.xxhash64(text), F.lit(docs.count() // sample_size + 1)) == 0
    )
    distinct_lines = sampled_docs.select(
        F.left(sampled_line, F.lit(_SAMPLE_CHARACTERS)).alias("line")
    ).distinct()
    sample = (
        distinct_lines.dropna()
        .orderBy(F.xxhash64("line"))
        .limit(sample_size)
        .toArrow()["line"]
    )
    return LicenceModel(notices, NEGATIVE_EXAMPLES, sample, false_acceptance)


def _paragraph_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return paragraph offsets, splitting after blank or sentence-ending lines but not line wraps."""
    newlines = np.flatnonzero(data == ord("\n"))
    line_ends = newlines - 1 - (data[newlines - 1] == ord("\r"))
    text_starts = text_offsets[
        np.searchsorted(text_offsets, newlines, side="right") - 1
    ]
    is_boundary = (line_ends < text_starts) | np.isin(
        data.take(line_ends, mode="clip"), list(b".!?\n")
    )
    return np.union1d(newlines[is_boundary] + 1, text_offsets)


def _find_notices(
    texts: pa.Array, model: LicenceModel, min_similarity: float
) -> list[list[dict]]:
    data, text_offsets = arrow_to_ragged(texts)
    offsets = _paragraph_offsets(data, text_offsets)
    words = Words.of(ragged_to_binary(data, offsets))
    families, probabilities = model.classify(words)
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)

    notices = [[] for _ in range(len(texts))]
    for k in np.flatnonzero(families < len(model.families) - 1):
        family_mask = model.templates.families == families[k]
        similarities = np.where(
            family_mask, model.templates.contained_in(words[k]), -1
        ).round(4)
        row = np.searchsorted(text_offsets, offsets[k], side="right") - 1
        byte_offsets = np.array([text_offsets[row], offsets[k], offsets[k + 1]])
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        notices[row].append(
            {
                "family": model.families[families[k]],
                "start": start - text_start,
                "end": end - text_start,
                "probability": round(float(probabilities[k]), 4),
                "template": model.templates.texts[similarities.argmax()],
                "similarity": round(float(similarities.max()), 4),
                "confirmed": bool(similarities.max() >= min_similarity),
            }
        )
    return notices


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    *,
    min_similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``notices`` and the sorted confirmed ``families`` for every row.

    Paragraphs are classified in one pass without a shuffle. Each one not classified as unknown is
    reported as a notice with its ``family``, ``probability``, and ``start`` and exclusive ``end``
    in code points. ``similarity`` is the fraction of the family's best-matching ``template``
    contained in the paragraph, and the notice is ``confirmed`` if it is at least ``min_similarity``.
    Each paragraph is assigned one family; ties resolve to the first family and template listed.

    Null or empty texts have no notices, and long texts are not truncated. Null ids and duplicate
    rows are preserved, other columns are ignored, and empty input produces empty output.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunks(batch["text"]):
                notices = _find_notices(batch["text"][row_slice], model, min_similarity)
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], notices], _SCAN_RESULT_SCHEMA
                )

    texts = limit_arrow_batch_size(select_texts(docs, id_col, text_col))
    scan_results = texts.mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_RESULT_SCHEMA)
    )
    confirmed_families = F.filter("notices", lambda notice: notice["confirmed"])[
        "family"
    ]
    return scan_results.withColumn(
        "families", F.sort_array(F.array_distinct(confirmed_families))
    )
