"""Byte streams on shared storage that Python tasks can open without a JVM."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs


def get_arrow_fs_and_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified URI."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def list_folder(uri: str, *, recursive: bool) -> Iterator[tuple[str, int | None]]:
    """Yield each entry's URI and size (``None`` for folders), including hidden and empty entries."""
    file_system, path = get_arrow_fs_and_path(uri)
    selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    for entry in file_system.get_file_info(selector):
        is_folder = entry.type == fs.FileType.Directory
        yield uri + entry.path.removeprefix(path), None if is_folder else entry.size


def open_stream(uri: str) -> BinaryIO:
    """Open the file at a qualified URI for sequential reads, without decompression."""
    file_system, path = get_arrow_fs_and_path(uri)
    return file_system.open_input_stream(path, compression=None)


def open_file(uri: str) -> BinaryIO:
    """Open the file at a qualified URI for random-access reads."""
    file_system, path = get_arrow_fs_and_path(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_stream(uri: str, pending_uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and move it to ``uri`` once the write completes.

    The temporary file has a unique name in the ``pending_uri`` folder, so a failed task leaves no
    partial output at ``uri`` and two attempts of the same task never write to the same file.
    """
    file_system, path = get_arrow_fs_and_path(uri)
    _, pending_folder = get_arrow_fs_and_path(pending_uri)
    file_system.create_dir(pending_folder)
    file_system.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(pending_folder, uuid.uuid4().hex)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)
