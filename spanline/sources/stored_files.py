"""Helpers for file tables: DataFrames with one row per file.

A file table holds either each file's ``content`` or its ``path``. With paths, the bytes are
streamed inside tasks, which also supports files above the 2 GiB limit of a binary column.
"""

import gzip
import hashlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spanline.storage import files
from spanline.storage.streams import list_folder, open_file, open_stream

BLOCK_BYTES = 4 << 20


def _n_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _expand_folders(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder in a listing with its entries."""
    for batch in batches:
        yield batch.drop_null()
        for folder in batch.filter(batch["n_bytes"].is_null())["path"].to_pylist():
            entries = list_folder(folder, recursive=recursive)
            rows = [{"path": path, "n_bytes": size} for path, size in entries]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Recursively list files as ``path``, ``file_path`` (relative to ``folder``) and ``n_bytes``.

    Includes every file whose name ends in ``suffix``, even empty or hidden files that Spark's
    readers skip. The listing runs on the executors each time the result is evaluated, and the
    files are distributed across all shuffle partitions.
    """
    root = files.resolve_path(spark, folder)
    schema = "path string, n_bytes bigint"
    root_entry = spark.range(1, numPartitions=1).select(
        F.lit(root).alias("path"), F.lit(None).cast("bigint").alias("n_bytes")
    )
    children = root_entry.mapInArrow(
        partial(_expand_folders, False), schema
    ).repartition("path")
    all_files = children.mapInArrow(partial(_expand_folders, True), schema).dropna()
    relative_path = F.substr("path", F.lit(len(root) + 2)).alias("file_path")
    matched = all_files.where(F.col("path").endswith(suffix)).repartition(
        _n_tasks(spark), "path"
    )
    return matched.select("path", relative_path, "n_bytes")


def repartition_files(file_table: DataFrame) -> DataFrame:
    """Repartition files across all tasks before work that is expensive for their stored size."""
    n_tasks = _n_tasks(file_table.sparkSession)
    if "content" in file_table.columns:
        return file_table.repartition(n_tasks)
    # Paths are cheap to sample, and range partitioning gives each of a few huge files its own task.
    return file_table.repartitionByRange(n_tasks, "path")


def iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield the rows of a file table, copying only one file's content at a time."""
    return (
        batch[i : i + 1].to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


@contextmanager
def open_unpacked(path: str) -> Iterator[BinaryIO]:
    """Open a file in a task, decompressing it on the fly if its name ends in ``.gz``."""
    with open_file(path) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb") if path.endswith(".gz") else stream
        )


def digest_stream(stream: BinaryIO, prefix: bytes = b"") -> tuple[int, str]:
    """Return the length and hex SHA-256 of ``prefix`` plus the remaining stream, read in blocks."""
    hasher = hashlib.sha256(prefix)
    n_bytes = len(prefix)
    while block := stream.read(BLOCK_BYTES):
        hasher.update(block)
        n_bytes += len(block)
    return n_bytes, hasher.hexdigest()


def map_paths(
    func: Callable[[str], Any], return_type: str, path: Column | str = "path"
) -> Column:
    """Apply ``func`` to each non-null path in an Arrow UDF. ``return_type`` is a DDL string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(paths: pa.Array) -> pa.Array:
        return pa.array([uri and func(uri) for uri in paths.to_pylist()], arrow_type)

    return F.arrow_udf(apply, spark_type)(path)


def _file_digest(path: str) -> str:
    with open_stream(path) as stream:
        return digest_stream(stream)[1]


def _read_decompressed(path: str) -> bytes:
    with open_unpacked(path) as stream:
        return stream.read()


def sha256_of(file_table: DataFrame) -> Column:
    """Return the lowercase hex SHA-256 of each file in a file table."""
    if "content" in file_table.columns:
        return F.sha2("content", 256)
    return map_paths(_file_digest, "string")


def read_document(path: Column | str) -> Column:
    """Return the uncompressed bytes of a file that must be parsed as a single value."""
    return map_paths(_read_decompressed, "binary", path)
