"""Auxiliary jobs for ingesting external files and subsetting an extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.operators.frames import union_all
from spanline.operators.subset import subset_extraction
from spanline.plans.inputs import Inputs
from spanline.quality.counts import recorded_counts
from spanline.session import run_in_parallel
from spanline.sources.band_exports import (
    FILE_KEY,
    filter_band_export_files,
    decode_band_exports,
)
from spanline.sources.corrections import (
    misshapen_records,
    parse_valid_corrections,
    split_records,
)
from spanline.sources.feed import filter_quarantined_updates, classify_feed_batch
from spanline.sources.jsonl import read_extraction, write_extraction
from spanline.sources.web_blobs import decode_links
from spanline.storage.scratch import scratch_scope, stage
from spanline.storage.store import Snapshot, TableStore


@scratch_scope()
def load_extraction(spark: SparkSession, jsonl_folder: str, folder: str) -> Snapshot:
    """Load an extraction from JSON Lines, validate its records and store the results.

    The new version contains ``raw_artists`` and ``raw_releases`` as loaded, the accepted
    ``artists`` and ``releases``, and ``rejected_artists`` and ``rejected_releases``.
    """
    draft = TableStore(spark, folder).begin_empty()
    raw_artists, raw_releases = read_extraction(spark, jsonl_folder)
    raw_tables = draft.replace_all(raw_artists=raw_artists, raw_releases=raw_releases)
    inputs = Inputs.of(*raw_tables).staged()
    draft.replace_all(
        artists=inputs.artists, releases=inputs.releases, **inputs.quarantine()
    )
    return draft.commit()


def load_corrections(correction_files: DataFrame, folder: str) -> Snapshot:
    """Load CSV files into ``corrections``, routing malformed rows to ``misshapen_records``."""
    records = split_records(correction_files)
    draft = TableStore(correction_files.sparkSession, folder).begin_empty()
    draft.replace_all(
        corrections=parse_valid_corrections(records),
        misshapen_records=misshapen_records(records),
    )
    return draft.commit()


def load_updates(updates: DataFrame, folder: str) -> Snapshot:
    """Store parsed feed ``updates`` with their status and copy invalid rows to ``quarantine``."""
    draft = TableStore(updates.sparkSession, folder).begin_empty()
    classified_updates = draft.replace("updates", classify_feed_batch(updates))
    draft.replace("quarantine", filter_quarantined_updates(classified_updates))
    return draft.commit()


@scratch_scope()
def import_band_exports(delivery_files: DataFrame, folder: str) -> Snapshot:
    """Append the bands from previous web exports to the ``history`` table.

    ``files`` tracks the exports already imported, which makes the import idempotent.
    ``quarantine`` lists the files that could not be read in this run, with the ``reason``; they
    are retried on the next import.
    """
    spark = delivery_files.sparkSession
    draft = TableStore(spark, folder).begin()
    pending_files = filter_band_export_files(delivery_files)
    if "files" in draft:
        pending_files = pending_files.join(draft.read("files"), FILE_KEY, "left_anti")
    decoded = stage(decode_band_exports(pending_files), "exports")
    valid = decoded.where("reason IS NULL").drop("reason")
    run_in_parallel(
        spark,
        lambda: draft.append("history", valid.where("position IS NOT NULL")),
        lambda: draft.append(
            "files", valid.where("coalesce(position, 0) = 0").select(*FILE_KEY)
        ),
        lambda: draft.replace(
            "quarantine",
            decoded.where("reason IS NOT NULL").select(*FILE_KEY, "reason"),
        ),
    )
    return draft.commit()


@scratch_scope()
def import_link_blobs(web_files: DataFrame, folder: str) -> Snapshot:
    """Store the ``links`` from valid web deliveries and list invalid ones in ``quarantine``."""
    links, rejected = decode_links(web_files)
    draft = TableStore(web_files.sparkSession, folder).begin_empty()
    draft.replace_all(links=links, quarantine=rejected)
    return draft.commit()


@scratch_scope()
def record_inputs(
    inputs: Inputs, correction_files: DataFrame, folder: str
) -> DataFrame:
    """Write a run's input metadata to a new ``folder`` as JSON Lines and read it back.

    Entries vary by ``kind``: ``corrections`` has a file's ``sha256``, ``shard`` has the ``state``
    and counts of one shard's count record, and ``total`` has the totals reported in the manifest.
    """
    shards, total = recorded_counts(
        inputs.raw_artists, inputs.raw_releases, inputs.count_records
    )
    entries = union_all(
        [
            correction_files.selectExpr(
                "'corrections' AS kind",
                "file_id AS input_id",
                "sha2(content, 256) AS sha256",
            ),
            shards.withColumnRenamed("shard_id", "input_id").withColumn(
                "kind", F.lit("shard")
            ),
            total.withColumn("kind", F.lit("total")),
        ]
    )
    entries.write.json(folder)
    return inputs.spark.read.json(folder, entries.schema, mode="FAILFAST")


def write_subset(
    raw_artists: DataFrame,
    raw_releases: DataFrame,
    requested_ids: DataFrame,
    folder: str,
) -> DataFrame:
    """Write the requested artists and their releases as an extraction in a new ``folder``.

    Returns one row per record read back from the output and per requested ID with no matching
    artist. The columns are ``kind`` (artist, release or missing), ``mbid`` and ``label``.
    """
    spark = raw_artists.sparkSession
    subset = subset_extraction(raw_artists, raw_releases, requested_ids)
    write_extraction(subset.artists, subset.releases, folder)
    artists, releases = read_extraction(spark, folder)
    return (
        artists.selectExpr("'artist' AS kind", "mbid", "name AS label")
        .union(releases.selectExpr("'release'", "mbid", "title"))
        .union(subset.missing.select(F.lit("missing"), "mbid", F.lit(None)))
    )
