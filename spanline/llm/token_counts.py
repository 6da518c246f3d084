"""Compute exact per-document token counts in one pass without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.llm.arrays import chunks
from spanline.llm.bpe import BytePairModel
from spanline.llm.frames import limit_arrow_batch_size, select_texts


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    limit: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row.

    Each task processes a few megabytes of text at a time. It stores the distinct pre-tokens as
    ragged arrays, applies vectorised BPE merges, lowest rank first, until none apply, and counts
    the resulting tokens. Counts match the tokenizers library without added special tokens. Only
    the merge table is shipped to executors.

    Null or empty texts have zero bytes and tokens, and long texts are not truncated. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    tokenizer = BytePairModel(tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunks(batch["text"]):
                encoded = tokenizer.encode(batch["text"][row_slice])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_bytes": np.diff(encoded.byte_offsets[encoded.text_offsets]),
                        "n_tokens": np.diff(
                            encoded.token_offsets()[encoded.text_offsets]
                        ),
                    }
                )

    texts = limit_arrow_batch_size(select_texts(docs, id_col, text_col))
    counts = texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
