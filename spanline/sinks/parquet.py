"""Archive tables as zstd Parquet files, globally sorted by key when read in file name order."""

import math
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanline.functions.expressions import nulls_last_key
from spanline.functions.text import format_values
from spanline.sinks.chunks import (
    CHUNK,
    PART,
    RankedTable,
    OutputTarget,
    chunk_id_from_path,
    write_ranked,
)
from spanline.storage.streams import create_stream

# Rows per file depend only on the row count: aim for enough files to write in parallel, within limits.
_TARGET_FILE_COUNT = 64
_FEWEST_ROWS, _MOST_ROWS = 50_000, 1_000_000
ROW_GROUP_ROWS = 100_000
_FILE_NAME = f"{PART}.parquet"


def _encode_parquet(batches: Iterator[pa.RecordBatch], stream: BinaryIO) -> None:
    # Pages end at array boundaries, so combine each row group to make its bytes independent of batching.
    buffered = pa.Table.from_batches([next(batches)])
    with pq.ParquetWriter(
        stream, buffered.schema, compression="zstd", store_schema=False
    ) as writer:
        for batch in batches:
            buffered = pa.concat_tables([buffered, pa.Table.from_batches([batch])])
            while buffered.num_rows > ROW_GROUP_ROWS:
                writer.write_table(buffered[:ROW_GROUP_ROWS].combine_chunks())
                buffered = buffered[ROW_GROUP_ROWS:]
        writer.write_table(buffered.combine_chunks(), ROW_GROUP_ROWS)


def _write_schema_only(table: DataFrame, target: OutputTarget) -> None:
    empty_batch = pa.RecordBatch.from_pylist([], table.limit(0).toArrow().schema)
    output_uri, staging_uri = target.create(table.sparkSession)
    with create_stream(
        f"{output_uri}/{_FILE_NAME.format(chunk=0)}", staging_uri
    ) as stream:
        _encode_parquet(iter([empty_batch]), stream)


def write_ordered_parquet(
    table: RankedTable, target: OutputTarget, rows_per_file: int | None = None
) -> int:
    """Write ``table`` in rank order and return the number of rows written.

    An empty table is written as a single schema-only file.
    """
    if table.n_rows == 0:
        _write_schema_only(table.rows.select(*table.columns), target)
        return 0
    if rows_per_file is None:
        rows_per_file = min(
            max(math.ceil(table.n_rows / _TARGET_FILE_COUNT), _FEWEST_ROWS), _MOST_ROWS
        )
    return write_ranked(
        table, rows_per_file, table.columns, target, _FILE_NAME, _encode_parquet
    )


def _known_ascending_mask(keys: pa.StructArray) -> np.ndarray:
    """Return a mask over ``keys[1:]``, true where a key is known to exceed the previous one."""
    ascending = all_false = pa.repeat(False, len(keys) - 1)
    for field in reversed(keys.flatten()):
        if pa.types.is_nested(field.type):
            ascending = all_false
            continue
        # Treat null comparisons as ties; the null flag preceding each field determines their order.
        tied = pc.equal(field[1:], field[:-1]).fill_null(True)
        ascending = pc.if_else(tied, ascending, pc.greater(field[1:], field[:-1]))
    return np.asarray(ascending)


def _summarise_ascending_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each ascending run in a file to its position, row count, first key and last key."""
    for batch in filter(len, batches):
        file_names, row_indices, keys = batch.columns
        adjacent = np.asarray(pc.equal(file_names[1:], file_names[:-1])) & (
            np.diff(row_indices) == 1
        )
        boundaries = np.flatnonzero(~(adjacent & _known_ascending_mask(keys))) + 1
        starts = np.r_[0, boundaries]
        stops = np.r_[boundaries, batch.num_rows]
        run_metadata = {
            "file": file_names.take(starts),
            "row": row_indices.take(starts),
            "n_rows": stops - starts,
        }
        yield pa.record_batch(
            run_metadata | {"first": keys.take(starts), "last": keys.take(stops - 1)}
        )


def measure_sort_order(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Compute sort order statistics for a table's files. ``df`` must be a direct file scan.

    Returns one row: ``n_rows``, the ``first_key`` and ``last_key`` as text, and
    ``order_breaks``, the number of rows whose key is not greater than the previous row's.
    Keys are compared map-side, and only the endpoints of ascending runs are shuffled.
    """
    rows = df.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        nulls_last_key(key_columns).alias("key"),
    )
    key_type = rows.schema["key"].dataType
    run_schema = rows.drop("key").schema
    runs = rows.mapInArrow(
        _summarise_ascending_runs,
        run_schema.add("n_rows", "long").add("first", key_type).add("last", key_type),
    ).withColumn(CHUNK, chunk_id_from_path("file"))
    file_window = Window.partitionBy(CHUNK).orderBy("row")
    file_stats = (
        runs.withColumn("broken", F.col("first") <= F.lag("last").over(file_window))
        .groupBy(CHUNK)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_if("broken").alias("breaks"),
            F.min_by("first", "row").alias("first"),
            F.max_by("last", "row").alias("last"),
        )
    )
    # The unpartitioned window is safe because only one small row per file remains.
    previous_last_key = F.lag("last").over(Window.orderBy(CHUNK))
    boundary_checks = file_stats.withColumn(
        "broken", F.col("first") <= previous_last_key
    )
    first_key, last_key = (
        format_values(*(F.col(bound)[name] for name in key_columns))
        for bound in ("first", "last")
    )
    return boundary_checks.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.min_by(first_key, CHUNK).alias("first_key"),
        F.max_by(last_key, CHUNK).alias("last_key"),
        (F.coalesce(F.sum("breaks"), F.lit(0)) + F.count_if("broken")).alias(
            "order_breaks"
        ),
    )
