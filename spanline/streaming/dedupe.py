"""Streaming deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Spark's stateful deduplication has no map-side step and would send every duplicate of a row to
    one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = keys.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )
