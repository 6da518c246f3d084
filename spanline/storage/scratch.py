"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spanline.storage import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Hex ids make up most of every table. Snappy does not compress them, while zstd halves their size.
COMPRESSION = "zstd"

_local_folder_lock = threading.Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="spanline-", ignore_cleanup_errors=True)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder.

    It must be configured except in local mode, which falls back to a temporary folder that exists
    for the lifetime of the process.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    with _local_folder_lock:
        return f"file:{Path(_local_folder().name).as_posix()}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch folder path."""
    return f"{scratch_root(spark)}/spanline/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables staged within this scope. Also usable as a decorator.

    Jobs that write their results to storage run in this scope to clean up their intermediate data.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def stage(table: DataFrame, label: str) -> DataFrame:
    """Materialize ``table`` to shared storage and return a DataFrame over the written files.

    This truncates the lineage and tolerates executor loss. Using Parquet also enables column
    pruning for each consumer and gives the planner accurate size statistics.
    """
    spark = table.sparkSession
    folder = new_folder(spark, label)
    table.write.parquet(folder, mode="errorifexists", compression=COMPRESSION)
    if (cleanup_stack := _scope.get()) is not None:
        file_system, staged_path = files.get_hadoop_fs_and_path(spark, folder)
        cleanup_stack.callback(file_system.delete, staged_path, True)
    return spark.read.schema(table.schema).parquet(folder)
