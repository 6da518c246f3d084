"""Write a table as numbered files with deterministic names and contents.

Spark's built-in writers generate random file names and split files at partition boundaries.
Here each row is assigned to a chunk by its rank, and one task streams each chunk to storage,
so identical data produces identical digests regardless of parallelism.
"""

import gzip
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanline.errors import DuplicateKeyError
from spanline.functions.ids import pack_ids, unpack_ids, find_uuid_columns
from spanline.operators.indexing import filter_and_rerank, with_rank_and_copies
from spanline.sources.stored_files import list_files
from spanline.storage import files
from spanline.storage.streams import create_stream

CHUNK = "chunk"
WEB_CHUNK_ROWS = 10_000
# File name stem for a chunk, zero-padded so that names sort in chunk order.
PART = "part-{chunk:08d}"
ROWS_RANKED_IN_ONE_TASK = 50_000
_RANK, _COPIES = "_rank", "_copies"
_GZIP_LEVEL = 6
_GZIP_BLOCK_BYTES = 1 << 20

Encoder = Callable[[Iterator[pa.RecordBatch], BinaryIO], None]


@dataclass(frozen=True)
class OutputTarget:
    """An output folder and a staging folder outside it for in-progress files."""

    folder: str
    pending: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Self:
        """Return the output target for ``folder``."""
        uri = files.qualify_path(spark, folder)
        return cls(uri, f"{uri}.pending")

    def __truediv__(self, name: str) -> Self:
        return type(self)(f"{self.folder}/{name}", self.pending)

    def create(self, spark: SparkSession) -> tuple[str, str]:
        """Create both folders and return the URIs that tasks use to access them."""
        return files.make_folder(spark, self.folder), files.make_folder(
            spark, self.pending
        )


def chunk_id_from_path(path: Column | str) -> Column:
    """Extract the chunk ID from a file path."""
    return F.regexp_extract(path, r"part-([0-9]+)[^/]*$", 1).cast("int").alias(CHUNK)


def chunk_id_from_rank(rank_col: str, rows_per_chunk: int) -> Column:
    """Return the chunk ID for a zero-based rank."""
    return F.expr(f"CAST({rank_col} DIV {rows_per_chunk} AS int)").alias(CHUNK)


@dataclass(frozen=True)
class RankedTable:
    """A table with a zero-based ``rank`` column in key order, shared by all of its writers.

    ``in_runs`` is true if the rows are stored in long runs of consecutive ranks.
    """

    rows: DataFrame
    columns: Sequence[str]
    rank: str
    n_rows: int
    key: Sequence[str]
    in_runs: bool = False

    @classmethod
    def by(cls, df: DataFrame, key: Sequence[str]) -> Self:
        """Rank by ``key`` ascending, nulls last. Raise on duplicates, which have no total order."""
        n_rows = df.count()
        in_runs = n_rows > ROWS_RANKED_IN_ONE_TASK
        if not in_runs:
            rank_window = Window.partitionBy(CHUNK).orderBy(*map(F.asc_nulls_last, key))
            same_key_window = rank_window.rangeBetween(
                Window.currentRow, Window.currentRow
            )
            ranked = df.coalesce(1).withColumn(CHUNK, F.spark_partition_id())
            ranked = ranked.withColumns(
                {
                    _RANK: F.row_number().over(rank_window) - 1,
                    _COPIES: F.count("*").over(same_key_window),
                }
            )
        else:
            uuid_columns = find_uuid_columns(df)
            ranked = with_rank_and_copies(
                pack_ids(df, *uuid_columns), key, _RANK, _COPIES
            )
            ranked = unpack_ids(ranked, *uuid_columns)
        if duplicate_key := ranked.where(F.col(_COPIES) > 1).select(*key).first():
            raise DuplicateKeyError(
                f"several rows have the key {duplicate_key.asDict()}"
            )
        return cls(
            ranked.select(*df.columns, _RANK), df.columns, _RANK, n_rows, key, in_runs
        )

    @classmethod
    def as_numbered(cls, df: DataFrame, index_col: str) -> Self:
        """Wrap a DataFrame whose ``index_col`` already holds zero-based row numbers."""
        return cls(df, df.columns, index_col, df.count(), [index_col])

    def where(self, keep: Column) -> Self:
        """Filter and re-rank the rows. A table stored in runs is not sorted again."""
        if not self.in_runs:
            return self.by(self.rows.where(keep).select(*self.columns), self.key)
        filtered = filter_and_rerank(self.rows, self.rank, keep)
        return replace(self, rows=filtered, n_rows=filtered.count())

    def in_chunks(self, rows_per_chunk: int) -> DataFrame:
        """Return the ranked rows with a ``chunk`` column added."""
        return self.rows.withColumn(
            CHUNK, chunk_id_from_rank(self.rank, rows_per_chunk)
        )


def split_batches_by_chunk(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at chunk boundaries. The input must be sorted by ``chunk``."""
    for batch in batches:
        chunk_ids, starts, sizes = np.unique(
            batch[CHUNK], return_index=True, return_counts=True
        )
        for chunk_id, start, size in zip(chunk_ids, starts, sizes, strict=True):
            yield int(chunk_id), batch.slice(start, size).drop_columns([CHUNK])


def write_chunks(
    rows: DataFrame,
    order: Sequence[str],
    columns: Sequence[Column | str],
    target: OutputTarget,
    file_name: str,
    encode: Encoder,
    unpack: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: [
        batch
    ],
) -> int:
    """Write one file per ``chunk`` using the ``file_name`` template and return the row count.

    ``encode`` receives a chunk's ``columns`` as a stream of batches, sorted by ``order`` and
    passed through ``unpack``.
    """
    output_uri, staging_uri = target.create(rows.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_counts = []

        def unpack_and_count(
            chunk_batches: Iterator[tuple[int, pa.RecordBatch]],
        ) -> Iterator[pa.RecordBatch]:
            for _, chunk_batch in chunk_batches:
                for batch in unpack(chunk_batch):
                    row_counts.append(batch.num_rows)
                    yield batch

        for chunk_id, chunk_batches in groupby(
            split_batches_by_chunk(batches), itemgetter(0)
        ):
            with create_stream(
                f"{output_uri}/{file_name.format(chunk=chunk_id)}", staging_uri
            ) as stream:
                encode(unpack_and_count(chunk_batches), stream)
        yield pa.record_batch({"n_rows": pa.array([sum(row_counts)], pa.int64())})

    sorted_rows = rows.repartition(CHUNK).sortWithinPartitions(
        CHUNK, *map(F.asc_nulls_last, order)
    )
    partition_counts = sorted_rows.select(CHUNK, *columns).mapInArrow(
        write_partition, "n_rows bigint"
    )
    return sum(row.n_rows for row in partition_counts.collect())


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each run of consecutive ranks in a chunk into one row, keyed by its first rank."""
    for chunk_id, batch in split_batches_by_chunk(_split_batches_at_rank_gaps(batches)):
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.table(batch.drop_columns([_RANK])), buffer, compression="zstd"
        )
        run_key = {CHUNK: pa.array([chunk_id], pa.int32()), _RANK: batch[_RANK][:1]}
        yield pa.record_batch(run_key | {"bytes": [buffer.getvalue().to_pybytes()]})


def _split_batches_at_rank_gaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gaps = np.flatnonzero(np.diff(batch[_RANK].to_numpy()) != 1) + 1
        for start, stop in pairwise([0, *gaps.tolist(), batch.num_rows]):
            yield batch[start:stop]


def _unpack_runs(runs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for run in runs["bytes"]:
        parquet_file = pq.ParquetFile(pa.BufferReader(run.as_buffer()))
        yield from parquet_file.read(use_threads=False).to_batches()


def write_ranked(
    table: RankedTable,
    rows_per_chunk: int,
    columns: Sequence[Column | str],
    target: OutputTarget,
    file_name: str,
    encode: Encoder,
) -> int:
    """Write a table in rank order with :func:`write_chunks` and return the row count.

    Rows already stored in runs are shuffled to the writer tasks as compressed blocks.
    """
    rows = table.in_chunks(rows_per_chunk)
    if not table.in_runs:
        return write_chunks(rows, [table.rank], columns, target, file_name, encode)
    runs = rows.select(CHUNK, F.col(table.rank).alias(_RANK), *columns).mapInArrow(
        _pack_runs, f"{CHUNK} int, {_RANK} bigint, bytes binary"
    )
    return write_chunks(
        runs, [_RANK], ["bytes"], target, file_name, encode, _unpack_runs
    )


def _write_raw_bytes(batches: Iterator[pa.RecordBatch], stream: BinaryIO) -> None:
    for batch in batches:
        stream.write(b"".join(batch["bytes"].to_numpy(zero_copy_only=False)))


def gzipped_bytes(batches: Iterable[pa.RecordBatch], stream: BinaryIO) -> None:
    """Concatenate the ``bytes`` column and write it as a single gzip stream."""
    # For deterministic output, omit the file name and timestamp from the header and compress
    # fixed-size blocks so that batch boundaries cannot affect the result.
    with gzip.GzipFile("", "wb", _GZIP_LEVEL, stream, mtime=0) as gzip_file:
        buffer = bytearray()
        for batch in batches:
            buffer += b"".join(batch["bytes"].to_numpy(zero_copy_only=False))
            while len(buffer) >= _GZIP_BLOCK_BYTES:
                gzip_file.write(buffer[:_GZIP_BLOCK_BYTES])
                del buffer[:_GZIP_BLOCK_BYTES]
        gzip_file.write(buffer)


def write_pieces(
    fragments: DataFrame, order: Sequence[str], target: OutputTarget, file_name: str
) -> int:
    """Write each chunk's ``bytes`` sorted by ``order``, gzipped if ``file_name`` ends in ``.gz``.

    Spark sorts the fragments and spills as needed, so a file need not fit in memory.
    """
    encode = gzipped_bytes if file_name.endswith(".gz") else _write_raw_bytes
    return write_chunks(fragments, order, ["bytes"], target, file_name, encode)


def list_chunks(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the ``chunk`` and ``path`` of each file written by :func:`write_chunks`."""
    return list_files(spark, folder, suffix).select(
        chunk_id_from_path("file_path"), "path"
    )
