"""Folder listing and small-file I/O through the same Hadoop file systems that Spark uses."""

from typing import Any

from pyspark.sql import SparkSession


def get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the JVM's Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, rather than a folder or a glob pattern."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the URI of an existing ``path`` with mount points resolved, as required by tasks."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.resolvePath(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and its parents, and return its resolved URI."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return resolve_path(spark, folder)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. The file must not already exist."""
    file_system, target_path = get_hadoop_fs_and_path(spark, path)
    _, temp_path = get_hadoop_fs_and_path(spark, f"{path}.partial")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)
