"""Versioned output directories. Readers use the latest committed version."""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

from spanline.storage import files

_VERSION_NAME = re.compile(r"v([0-9]+)")


def version_name(number: int) -> str:
    """Return the directory name for a version number."""
    return f"v{number:06d}"


def version_numbers(names: Iterable[str]) -> list[int]:
    """Parse and sort the version numbers in ``names``, ignoring non-version names."""
    return sorted(
        int(match[1]) for match in map(_VERSION_NAME.fullmatch, names) if match
    )


class Versions:
    """Manage the version directories ``v000001``, ``v000002``, ... under ``root``.

    A version is committed once it contains the ``marker`` file, which the job writes last. Each
    attempt gets a new directory, so a rerun supersedes the output without overwriting or deleting
    anything, and partial output from a failed attempt is never read. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, root: str, marker: str) -> None:
        self._spark = spark
        self._root = files.qualify_path(spark, root)
        self._marker = marker

    def _numbers(self) -> list[int]:
        return version_numbers(files.list_names(self._spark, self._root))

    def _folder(self, number: int) -> str:
        return f"{self._root}/{version_name(number)}"

    def begin(self) -> str:
        """Create the next version directory and return its path."""
        version_dir = self._folder(max(self._numbers(), default=0) + 1)
        files.make_folder(self._spark, version_dir)
        return version_dir

    def finished(self) -> Iterator[str]:
        """Yield the paths of committed versions, newest first."""
        for version_dir in map(self._folder, reversed(self._numbers())):
            if files.exists(self._spark, f"{version_dir}/{self._marker}"):
                yield version_dir

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or ``None`` if there is none."""
        return next(self.finished(), None)
