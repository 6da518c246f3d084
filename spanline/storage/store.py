"""A versioned store of Parquet tables with atomic multi-table commits.

Each version's commit file lists the folders that make up every table. A job can therefore
overwrite a table, append to it or patch it (upsert or delete by key) while writing only the new
rows. Readers keep seeing the previous version until the commit file is created.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanline.operators.changes import REMOVED, get_latest_per_key
from spanline.operators.frames import union_all
from spanline.session import run_in_parallel
from spanline.storage import files
from spanline.storage.keyed import KEY_HASH, LookupKeys, indexed_writer
from spanline.storage.scratch import COMPRESSION
from spanline.storage.versions import Versions

COMMIT_FILE = "commit.json"
# Above this limit, a table's patches are compacted into one to bound read amplification.
MAX_PATCHES = 16
# Compacted patches are merged into the base table once they exceed this fraction of its rows.
COMPACTION_SHARE = 0.25
_PATCH_NUMBER = "patch_number"


@dataclass(frozen=True)
class _Table:
    schema: dict[str, Any]
    parts: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    indexed_by: str | None = None


class Snapshot:
    """The tables of one version, with its commit metadata in ``note``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: dict[str, _Table],
        note: dict[str, Any],
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.note = note
        self._root, self._version = folder.rsplit("/", 1)
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table_folders(self) -> list[str]:
        """Return the data folders referenced by this version, relative to the store root."""
        return [
            folder for t in self._tables.values() for folder in (*t.parts, *t.patches)
        ]

    def _scan(
        self, schema: StructType, folders: Sequence[str], keys: LookupKeys | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType([*schema]).add(KEY_HASH, "integer"))
        rows = reader.parquet(*(f"{self._root}/{folder}" for folder in folders))
        return (rows if keys is None else rows.where(keys.might_match)).drop(KEY_HASH)

    def _scan_patches(
        self, table: _Table, folders: Sequence[str], keys: LookupKeys | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema).add(REMOVED, "boolean")
        rows = self._scan(schema.add(_PATCH_NUMBER, "integer"), folders, keys)
        if len(folders) > 1:
            rows = get_latest_per_key(rows, table.key, [_PATCH_NUMBER])
        return rows.drop(_PATCH_NUMBER)

    def read_with_removals(
        self, name: str, keys: LookupKeys | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include each deleted key's last row as a ``removed`` tombstone."""
        table = self._tables[name]
        layers = (
            [self._scan_patches(table, table.patches, keys)] if table.patches else []
        )
        if table.parts:
            base = self._scan(StructType.fromJson(table.schema), table.parts, keys)
            base = base if keys is None else keys.narrow(base, table.indexed_by)
            unpatched = (
                base.join(layers[0], list(table.key), "left_anti") if layers else base
            )
            layers.append(unpatched.withColumn(REMOVED, F.lit(False)))
        rows = union_all(layers)
        return rows if keys is None else keys.select_from(rows, table.indexed_by)

    def read(self, name: str, keys: LookupKeys | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered by ``keys`` on its indexed column."""
        return self.read_with_removals(name, keys).where(~F.col(REMOVED)).drop(REMOVED)


class Draft(Snapshot):
    """The next, uncommitted version. Each table can be modified at most once per draft."""

    def _write(self, name: str, rows: DataFrame, indexed_by: str | None) -> str:
        writer = rows.write if indexed_by is None else indexed_writer(rows, indexed_by)
        writer.parquet(f"{self.folder}/{name}", compression=COMPRESSION)
        return f"{self._version}/{name}"

    def so_far(self) -> Snapshot:
        """Return a snapshot of the draft's current tables, isolated from later changes."""
        return Snapshot(self.spark, self.folder, dict(self._tables), self.note)

    def replace(
        self, name: str, rows: DataFrame, indexed_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and return a DataFrame over the written files.

        Set ``indexed_by`` to one of the table's key columns to enable lookups on that column.
        """
        parts = [self._write(name, rows, indexed_by)]
        self._tables[name] = _Table(
            rows.schema.jsonValue(), parts, indexed_by=indexed_by
        )
        return self.read(name)

    def replace_all(
        self, indexed_by: str | None = None, **tables: DataFrame
    ) -> list[DataFrame]:
        """Overwrite several tables in parallel and return DataFrames over the written files."""
        writes = (partial(self.replace, *table, indexed_by) for table in tables.items())
        return run_in_parallel(self.spark, *writes)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table and return a DataFrame over the newly written files."""
        table = self._tables.get(name) or _Table(rows.schema.jsonValue())
        part = self._write(name, rows, table.indexed_by)
        self._tables[name] = replace(table, parts=[*table.parts, part])
        return self._scan(rows.schema, [part])

    def _compacted(self, name: str) -> _Table:
        """Compact a table's patches. Tombstones stay in a patch so deleted keys cannot reappear."""
        table = self._tables[name]
        merged_patches = self._scan_patches(table, table.patches)
        parts = table.parts
        n_base_rows = (
            self._scan(StructType.fromJson(table.schema), parts).count() if parts else 0
        )
        if (
            merged_patches.where(~F.col(REMOVED)).count()
            > COMPACTION_SHARE * n_base_rows
        ):
            parts = [
                self._write(f"{name}.compacted", self.read(name), table.indexed_by)
            ]
            merged_patches = merged_patches.where(REMOVED)
        merged_patches = merged_patches.withColumn(_PATCH_NUMBER, F.lit(0))
        patch = self._write(f"{name}.folded", merged_patches, table.indexed_by)
        return replace(table, parts=parts, patches=[patch])

    def patch(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert or delete one row per key and return a DataFrame over the written patch.

        ``rows`` must have the table's columns plus the boolean ``removed`` column.
        """
        table = self._tables.get(name) or _Table(rows.drop(REMOVED).schema.jsonValue())
        if len(table.patches) >= MAX_PATCHES:
            table = self._compacted(name)
        patch_rows = rows.withColumn(_PATCH_NUMBER, F.lit(len(table.patches)))
        patch = self._write(f"{name}.patch", patch_rows, table.indexed_by)
        self._tables[name] = replace(
            table, patches=[*table.patches, patch], key=list(key)
        )
        return self._scan_patches(table, [patch])

    def commit(self, **note: Any) -> Snapshot:
        """Make this version visible to readers, merging ``note`` into its commit metadata."""
        note = {**self.note, **note}
        tables = {name: asdict(table) for name, table in sorted(self._tables.items())}
        commit_json = json.dumps({"note": note, "tables": tables})
        files.create_text(self.spark, f"{self.folder}/{COMMIT_FILE}", commit_json)
        return Snapshot(self.spark, self.folder, self._tables, note)


class TableStore:
    """A versioned set of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._versions = Versions(spark, root, COMMIT_FILE)

    def _load(self, folder: str) -> tuple[dict[str, _Table], dict[str, Any]]:
        commit_data = json.loads(files.read_text(self.spark, f"{folder}/{COMMIT_FILE}"))
        tables = {
            name: _Table(**table) for name, table in commit_data["tables"].items()
        }
        return tables, commit_data["note"]

    def history(self) -> Iterator[Snapshot]:
        """Yield the committed versions, newest first."""
        for folder in self._versions.finished():
            yield Snapshot(self.spark, folder, *self._load(folder))

    def latest(self) -> Snapshot | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.history(), None)

    def current(self) -> Snapshot:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return snapshot

    def begin(self) -> Draft:
        """Start a draft that inherits the latest version's tables and commit metadata."""
        previous = self._versions.latest()
        tables, note = self._load(previous) if previous else ({}, {})
        return Draft(self.spark, self._versions.begin(), tables, note)

    def begin_empty(self) -> Draft:
        """Start an empty draft that inherits nothing from the latest version."""
        return Draft(self.spark, self._versions.begin(), {}, {})
