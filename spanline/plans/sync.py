"""Sync web deliveries from other producers to each site's serving directory.

A site serves the latest version under ``<root>/<site_id>`` that has a manifest. Each promotion
writes a new version with the manifest last, so the switch is atomic and the served directory holds
exactly the promoted files. A ``<version>.dump`` sidecar file records the source dump.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanline.operators.frames import union_all
from spanline.quality.deliveries import audit_deliveries
from spanline.sinks.manifest import MANIFEST_FILE
from spanline.sources.stored_files import digest_stream, iter_files
from spanline.sources.web_blobs import (
    BLOB_FILES,
    DELIVERY_KEY,
    decode_links,
    fill_missing_paths,
)
from spanline.storage import files
from spanline.storage.scratch import scratch_scope
from spanline.storage.store import Snapshot, TableStore
from spanline.storage.streams import create_stream, list_folder, open_stream
from spanline.storage.versions import version_name, version_numbers

REQUIRED_FILES = (*BLOB_FILES, "web/genres.json.gz", "web/density.json.gz")
SYNCED = "synced"
# Rejection reasons in priority order. Only the first that applies is reported.
_REJECTION_REASONS = ["no_manifest", "incomplete", "altered", "unreadable"]
_SYNC_RESULT_SCHEMA = pa.schema(
    {
        "site_id": pa.int64(),
        "dump": pa.string(),
        "status": pa.string(),
        "n_changed": pa.int32(),
        "live_dump": pa.string(),
        "live_bytes": pa.int64(),
    }
)


@dataclass(frozen=True)
class _ServedFolder:
    """Metadata for a served version, read back from storage."""

    dump: str | None
    digests: dict[str, str]
    n_bytes: int | None


class _Site:
    """Task-local version state for one site, used to promote its deliveries."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        names = (
            uri.rsplit("/", 1)[1] for uri, _ in list_folder(folder, recursive=False)
        )
        self.numbers = version_numbers(names)
        committed_versions = filter(None, map(self._read, reversed(self.numbers)))
        self.live = next(committed_versions, _ServedFolder(None, {}, None))

    def _read(self, version: int) -> _ServedFolder | None:
        version_path = f"{self.folder}/{version_name(version)}"
        digests = {}
        n_bytes = 0
        for uri, size in list_folder(version_path, recursive=True):
            if size is not None:
                with open_stream(uri) as stream:
                    _, digests[uri.removeprefix(f"{version_path}/")] = digest_stream(
                        stream
                    )
                n_bytes += size
        if MANIFEST_FILE not in digests:
            return None
        with open_stream(f"{version_path}.dump") as stream:
            return _ServedFolder(stream.read().decode(), digests, n_bytes)

    def promote(self, dump: str, contents: dict[str, bytes]) -> int:
        """Publish the delivery unless it is already live. Return the changed data file count."""
        digests = {
            name: hashlib.sha256(content).hexdigest()
            for name, content in contents.items()
        }
        changed_files = {
            name for name in digests if digests[name] != self.live.digests.get(name)
        }
        if (dump, digests) != (self.live.dump, self.live.digests):
            self.numbers.append(max(self.numbers, default=0) + 1)
            version_path = f"{self.folder}/{version_name(self.numbers[-1])}"
            write_order = sorted(contents, key=MANIFEST_FILE.__eq__)
            writes = {
                ".dump": dump.encode(),
                **{f"/{n}": contents[n] for n in write_order},
            }
            for suffix, content in writes.items():
                with create_stream(
                    version_path + suffix, f"{version_path}.pending"
                ) as stream:
                    stream.write(content)
            self.live = self._read(self.numbers[-1])
        return len(changed_files - {MANIFEST_FILE})


def _find_delivery_errors(web_files: DataFrame) -> DataFrame:
    """Return each delivery's validation errors as ``refusal``, ``file_path`` and ``detail``."""
    all_files = fill_missing_paths(
        web_files, web_files, [*REQUIRED_FILES, MANIFEST_FILE]
    )
    audited = audit_deliveries(all_files.withColumn("folder", F.struct(*DELIVERY_KEY)))
    file_errors = audited.where(F.col("file_path").isin(*REQUIRED_FILES)).where(
        "status != 'ok'"
    )
    file_errors = file_errors.selectExpr(
        "folder.*",
        "if(status IN ('missing', 'stale'), 'incomplete', status) AS refusal",
        "file_path",
        "status AS detail",
    )
    _, rejected = decode_links(web_files)
    link_errors = rejected.selectExpr(
        *DELIVERY_KEY, "'unreadable' AS refusal", "reason AS detail"
    )
    return union_all([file_errors, link_errors])


@scratch_scope()
def sync_sites(web_files: DataFrame, root: str, report_folder: str) -> Snapshot:
    """Process each site's deliveries in dump order and promote the valid ones.

    All deliveries are validated in parallel before anything is written. A delivery is rejected if
    it has no valid manifest, if a required file is missing, unlisted or fails its checksum, or if
    its links cannot be decoded. Each site's deliveries are then processed sequentially in one task.

    The report contains two tables: ``faults`` with the validation errors, and ``offers`` with each
    delivery's ``status``, its number of changed data files (``n_changed``), and the ``live_dump``
    and ``live_bytes`` served afterwards.
    """
    spark = web_files.sparkSession
    root = files.make_folder(spark, root)

    def sync_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for site_id, site_rows in groupby(iter_files(batches), itemgetter("site_id")):
            site = _Site(f"{root}/{site_id}")
            for (dump, status), rows in groupby(
                site_rows, itemgetter("dump", "status")
            ):
                result = {"site_id": site_id, "dump": dump, "status": status}
                if status == SYNCED:
                    contents = {
                        r["file_path"].removeprefix("web/"): r["content"] for r in rows
                    }
                    result["n_changed"] = site.promote(dump, contents)
                result |= {"live_dump": site.live.dump, "live_bytes": site.live.n_bytes}
                yield pa.RecordBatch.from_pylist([result], _SYNC_RESULT_SCHEMA)

    report = TableStore(spark, report_folder).begin_empty()
    errors = report.replace("faults", _find_delivery_errors(web_files))
    reason = F.min_by(
        "refusal", F.array_position(F.lit(_REJECTION_REASONS), F.col("refusal"))
    )
    rejected = errors.groupBy(DELIVERY_KEY).agg(reason.alias("status"))
    required = web_files.where(F.col("file_path").isin(*REQUIRED_FILES, MANIFEST_FILE))
    valid = required.join(rejected, DELIVERY_KEY, "left_anti").withColumn(
        "status", F.lit(SYNCED)
    )
    ordered = (
        union_all([valid, rejected])
        .repartition("site_id")
        .sortWithinPartitions(DELIVERY_KEY)
    )
    report.replace(
        "offers",
        ordered.mapInArrow(sync_partition, from_arrow_schema(_SYNC_RESULT_SCHEMA)),
    )
    return report.commit()
