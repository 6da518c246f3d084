"""Extraction job: verify a dump's archives and extract the raw artist and release tables."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.errors import ChecksumError
from spanline.params import ARTIST, RELEASE
from spanline.plans.progress import (
    ARCHIVES_READ,
    ARTISTS_EXTRACTED,
    CHECKSUMS_VERIFIED,
    log_step,
)
from spanline.quality.counts import build_single_count_record
from spanline.session import run_in_parallel
from spanline.sources.archives import record_lines
from spanline.sources.checksums import verify_checksums
from spanline.sources.records import (
    DROPPED,
    KEPT,
    MALFORMED,
    NO_COUNT,
    extract_artists,
    extract_releases,
    parse_records,
    require_vote_counts,
    prune_records,
)
from spanline.storage import files
from spanline.storage.scratch import scratch_scope, stage
from spanline.storage.store import Snapshot, TableStore

COUNT_RECORD_FILE = "extraction.json"
_RECORD_PREFIXES = {ARTIST: "artists", RELEASE: "release_groups"}


@dataclass(frozen=True)
class Extraction:
    """A completed extraction. ``counts`` breaks down all input lines by entity and status."""

    folder: str
    artists: DataFrame
    releases: DataFrame
    malformed_lines: DataFrame
    counts: Mapping[str, Mapping[str, int]]

    @classmethod
    def of(cls, snapshot: Snapshot) -> Self:
        """Load an extraction from a snapshot written by :func:`extract_dump`."""
        tables = map(snapshot.read, ("artists", "releases", "malformed_lines"))
        return cls(snapshot.folder, *tables, snapshot.note["counts"])

    @classmethod
    def latest(cls, spark: SparkSession, folder: str, dump: str) -> Self | None:
        """Return the latest completed extraction of ``dump``, or None."""
        snapshot = TableStore(spark, f"{folder}/{dump}").latest()
        return None if snapshot is None else cls.of(snapshot)

    def _count_record(self) -> str:
        return files.read_text(
            self.artists.sparkSession, f"{self.folder}/{COUNT_RECORD_FILE}"
        )

    def recorded_counts(self) -> dict[str, int]:
        """Read each entity's kept and dropped row counts from the count record."""
        return json.loads(self._count_record())

    def count_records(self) -> DataFrame:
        """Return the count record as a single-row ``extraction_records`` table."""
        return build_single_count_record(
            self.artists.sparkSession, self._count_record()
        )


def require_valid_checksums(archives: DataFrame, sums: DataFrame) -> None:
    """Raise ``ChecksumError`` unless the archive names and digests exactly match ``sums``."""
    failures = verify_checksums(archives, sums).where("status != 'ok'")
    counts = sorted(
        failures.groupBy("status").agg(F.count("*"), F.min("file_name")).collect()
    )
    if counts:
        details = (
            f"{n} {status} (first {name}: {status})" for status, n, name in counts
        )
        total = sum(n for _, n, _ in counts)
        raise ChecksumError(f"{total} archive(s) refused: {', '.join(details)}")


def parse_and_stage_archives(
    archives: DataFrame,
) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Unpack and parse archives once. Return the staged records and counts by entity and status.

    Fails if any band has a genre with a missing vote count.
    """
    parsed = parse_records(record_lines(archives))
    records = stage(prune_records(parsed, MALFORMED), "records")
    counts = {
        entity: dict.fromkeys((KEPT, DROPPED, MALFORMED), 0)
        for entity in (ARTIST, RELEASE)
    }
    for entity, status, n_lines in (
        records.groupBy("entity", "status").count().collect()
    ):
        if status == NO_COUNT:
            require_vote_counts(records)
        counts[entity][status] = n_lines
    return records, counts


@scratch_scope()
def extract_dump(
    archives: DataFrame,
    sums: DataFrame,
    dump: str,
    folder: str,
    on_step: Callable[[str], None] = log_step,
) -> Extraction:
    """Verify, parse and filter the archives of ``dump`` into a new version of ``folder/dump``.

    Nothing is written unless all checksums match. Both tables, the malformed lines and the count
    record are committed atomically, so an interrupted run never exposes a partial extraction.
    """
    spark = archives.sparkSession
    archives, sums = (df.where(F.col("dump") == dump) for df in (archives, sums))
    require_valid_checksums(archives, sums)
    on_step(CHECKSUMS_VERIFIED)
    records, counts = parse_and_stage_archives(archives)
    on_step(ARCHIVES_READ)

    draft = TableStore(spark, f"{folder}/{dump}").begin_empty()
    malformed = records.where(F.col("status") == MALFORMED)
    run_in_parallel(
        spark,
        lambda: draft.replace("artists", extract_artists(records)),
        lambda: draft.replace(
            "malformed_lines",
            malformed.select("entity", "file_name", "member", "line_no", "line"),
        ),
    )
    on_step(ARTISTS_EXTRACTED)
    draft.replace("releases", extract_releases(records))
    count_record = {
        f"{prefix}_{status}": counts[entity][status]
        for entity, prefix in _RECORD_PREFIXES.items()
        for status in (KEPT, DROPPED)
    }
    files.create_text(
        spark, f"{draft.folder}/{COUNT_RECORD_FILE}", json.dumps(count_record, indent=1)
    )
    return Extraction.of(draft.commit(counts=counts))
