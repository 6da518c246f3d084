"""Directory layout, writers and readers for a delivery.

::

    <root>/v000001/
        bands/ albums/ genres/ density/ members/ frieze/ lineage/    ordered Parquet
        web/genres/ web/density/ web/bands_timeline/ web/bands_rest/    columnar JSON
        web/frieze/ web/lineage/ web/frieze_ids/    binary chunks
        manifest.json
"""

import zlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from gzip import BadGzipFile
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.operators.frames import sum_by, union_all
from spanline.operators.timeline import encode_genres
from spanline.plans.catalogue import TABLE_KEYS
from spanline.quality.deliveries import audit_deliveries
from spanline.quality.timeline import check_export_alignment
from spanline.session import run_in_parallel
from spanline.sinks.blobs import (
    HEADER_BYTES,
    IDS,
    LINKS,
    TIMELINE,
    parse_record_count,
    write_id_blobs,
    write_link_blobs,
    write_timeline_blobs,
)
from spanline.sinks.chunks import RankedTable, OutputTarget
from spanline.sinks.columnar import (
    count_columnar_rows,
    read_columnar_json,
    write_columnar_json,
)
from spanline.sinks.manifest import MANIFEST_FILE
from spanline.sinks.parquet import write_ordered_parquet
from spanline.sources.blobs import read_ids, read_links, read_timeline
from spanline.sources.stored_files import map_paths, list_files, open_unpacked
from spanline.storage.scratch import stage
from spanline.storage.versions import Versions

WEB_DIR = "web"
# Sort keys for each columnar JSON export.
JSON_EXPORT_KEYS = {
    "genres": TABLE_KEYS["genres"],
    "density": TABLE_KEYS["density"],
    "bands_timeline": TABLE_KEYS["bands"],
    "bands_rest": TABLE_KEYS["bands"],
}
BINARY_EXPORTS = {"frieze": TIMELINE, "lineage": LINKS, "frieze_ids": IDS}
DATA_SETS = (
    *TABLE_KEYS,
    *(f"{WEB_DIR}/{name}" for name in (*JSON_EXPORT_KEYS, *BINARY_EXPORTS)),
)


def begin_delivery(spark: SparkSession, root: str) -> OutputTarget:
    """Create an empty version under ``root``. Readers ignore it until it has a manifest."""
    return OutputTarget.at(spark, Versions(spark, root, MANIFEST_FILE).begin())


def write_archive_tables(
    tables: Mapping[str, DataFrame],
    target: OutputTarget,
    also_as_json: Collection[str] = (),
) -> dict[str, int]:
    """Write the seven archive tables as ordered Parquet and return their row counts.

    Each table is ranked once. Tables and band splits listed in ``also_as_json`` reuse that
    ranking and are also written to the web folder as columnar JSON.
    """
    spark = tables["bands"].sparkSession

    def write_band_split(bands: RankedTable, split: str) -> None:
        write_columnar_json(
            bands.where(_band_split_filters()[split]), target / WEB_DIR / split
        )

    def write_table(name: str) -> int:
        df, key_cols = tables[name], TABLE_KEYS[name]
        ranked = (
            RankedTable.as_numbered(df, *key_cols)
            if name == "frieze"
            else RankedTable.by(df, key_cols)
        )
        writers = [partial(write_ordered_parquet, ranked, target / name)]
        if name in also_as_json:
            writers.append(
                partial(write_columnar_json, ranked, target / WEB_DIR / name)
            )
        if name == "bands":
            writers += [
                partial(write_band_split, ranked, s)
                for s in _band_split_filters()
                if s in also_as_json
            ]
        return run_in_parallel(spark, *writers)[0]

    row_counts = run_in_parallel(
        spark, *(partial(write_table, name) for name in TABLE_KEYS)
    )
    return dict(zip(TABLE_KEYS, row_counts, strict=True))


def _band_split_filters() -> dict[str, Column]:
    return {"bands_timeline": F.isnotnull("y0"), "bands_rest": F.isnull("y0")}


def split_bands(bands: DataFrame) -> dict[str, DataFrame]:
    """Split bands by whether they have a start year, so timeline clients can skip undated ones."""
    return {
        name: bands.where(condition)
        for name, condition in _band_split_filters().items()
    }


def write_json_exports(
    spark: SparkSession, exports: Mapping[str, DataFrame], target: OutputTarget
) -> None:
    """Write each given export as columnar JSON to a subfolder named after it."""

    def write_export(name: str) -> None:
        write_columnar_json(
            RankedTable.by(exports[name], JSON_EXPORT_KEYS[name]), target / name
        )

    run_in_parallel(spark, *(partial(write_export, name) for name in exports))


def write_data_sets(
    tables: Mapping[str, DataFrame], target: OutputTarget
) -> dict[str, int]:
    """Write all delivery files except the manifest and return the archive tables' row counts."""
    bands = tables["bands"]
    genres = tables["genres"]
    timeline = tables["frieze"]
    spark = bands.sparkSession
    web_target = target / WEB_DIR
    rows_written, *_ = run_in_parallel(
        spark,
        lambda: write_archive_tables(tables, target, also_as_json=JSON_EXPORT_KEYS),
        lambda: write_timeline_blobs(
            timeline, encode_genres(timeline, bands, genres), web_target / "frieze"
        ),
        lambda: write_link_blobs(timeline, tables["lineage"], web_target / "lineage"),
        lambda: write_id_blobs(timeline, web_target / "frieze_ids"),
    )
    return rows_written


def _count_records(path: str) -> int | None:
    """Return a web export file's record count, or None if it is corrupt (the audit reports it)."""
    try:
        if layout := BINARY_EXPORTS.get(path.split("/")[-2]):
            with open_unpacked(path) as stream:
                return parse_record_count(stream.read(HEADER_BYTES), layout)
        return count_columnar_rows(path)
    except (ValueError, EOFError, BadGzipFile, zlib.error):
        return None


@dataclass(frozen=True)
class Delivery:
    """Read-only view of a published delivery."""

    spark: SparkSession
    folder: str

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Self | None:
        """Return the latest version under ``root`` that has a manifest, or None."""
        folder = Versions(spark, root, MANIFEST_FILE).latest()
        return None if folder is None else cls(spark, folder)

    def table(self, name: str) -> DataFrame:
        """Read one archive table."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def tables(self) -> dict[str, DataFrame]:
        """Read all archive tables."""
        dfs = run_in_parallel(
            self.spark, *(partial(self.table, name) for name in TABLE_KEYS)
        )
        return dict(zip(TABLE_KEYS, dfs, strict=True))

    def audit(self) -> DataFrame:
        """Reconcile stored files with manifest entries, tagging each row with its ``data_set``."""
        stored_files = list_files(self.spark, self.folder).withColumn(
            "folder", F.lit(self.folder)
        )
        data_set = F.regexp_replace("file_path", "/[^/]*$", "")
        return (
            audit_deliveries(stored_files)
            .withColumn("data_set", data_set)
            .drop("folder")
        )

    def misalignments(self) -> DataFrame:
        """Decode the exports that are joined by row position and report alignment errors."""
        web_folder = f"{self.folder}/{WEB_DIR}"
        timeline = stage(read_timeline(self.spark, f"{web_folder}/frieze"), "timeline")
        links = read_links(self.spark, f"{web_folder}/lineage")
        return check_export_alignment(
            years=timeline,
            ids=read_ids(self.spark, f"{web_folder}/frieze_ids"),
            codes=timeline.select("i", F.explode("genre_codes").alias("genre_code")),
            link_ends=links.selectExpr("explode(array(src, dst)) AS i"),
            vocabulary=read_columnar_json(
                self.spark, f"{web_folder}/genres", self.table("genres").schema
            ),
        )

    def row_counts(self) -> DataFrame:
        """Count the records in the files of each ``data_set``."""
        web_files = list_files(self.spark, f"{self.folder}/{WEB_DIR}")
        export_counts = web_files.where(
            F.col("file_path").rlike("/part-[^/]*$")
        ).select(
            F.concat(
                F.lit(f"{WEB_DIR}/"), F.substring_index("file_path", "/", 1)
            ).alias("data_set"),
            map_paths(_count_records, "bigint").alias("n_rows"),
        )
        table_rows = [
            df.select(F.lit(name).alias("data_set"), F.lit(1).alias("n_rows"))
            for name, df in self.tables().items()
        ]
        return sum_by(union_all([export_counts, *table_rows]), "data_set", DATA_SETS)

    def summary(self) -> DataFrame:
        """Return each data set's ``n_rows`` and whether its files match the manifest."""
        audit_failures = (
            self.audit().where("status != 'ok'").groupBy("data_set").count()
        )
        joined = self.row_counts().join(audit_failures, "data_set", "left")
        return joined.select(
            "data_set", "n_rows", F.isnull("count").alias("digests_match")
        )


def compare_deliveries(first: Delivery, second: Delivery) -> DataFrame:
    """Report, per data set, whether two deliveries have identical file paths and contents.

    Two files are identical if both their computed digests and their manifest digests match.
    ``n_rows`` and ``n_files`` describe the second delivery.
    """

    def get_file_digests(delivery: Delivery, alias: str) -> DataFrame:
        files = delivery.audit().where("actual IS NOT NULL")
        return files.select(
            "data_set", "file_path", F.struct("actual", "expected").alias(alias)
        )

    first_digests, second_digests, row_counts = run_in_parallel(
        first.spark,
        lambda: get_file_digests(first, "a"),
        lambda: get_file_digests(second, "b"),
        second.row_counts,
    )
    file_diffs = first_digests.join(
        second_digests, ["data_set", "file_path"], "full"
    ).selectExpr(
        "data_set",
        "int(a IS NULL OR b IS NULL) AS n_unpaired",
        "int(a != b) AS n_differing",
        "int(b IS NOT NULL) AS n_files",
    )
    return sum_by(
        union_all([row_counts, file_diffs]), "data_set", DATA_SETS
    ).selectExpr(
        "data_set",
        "n_rows",
        "n_unpaired = 0 AS same_paths",
        "n_differing = 0 AS same_bytes",
        "n_files",
    )
