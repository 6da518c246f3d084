"""Verify delivered files against their manifests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.expressions import evaluate_once
from spanline.functions.strict_json import json_type_in, parse_object
from spanline.operators.skew import skew_join
from spanline.sinks.manifest import MANIFEST_FILE
from spanline.sources.stored_files import read_document, sha256_of
from spanline.storage.scratch import stage

_FILE_KEY = ["folder", "file_path"]


def audit_deliveries(delivery_files: DataFrame) -> DataFrame:
    """Return a ``status`` for every stored or listed file in each ``folder``. Modifies no files.

    The first matching status applies: ``no_manifest`` (the folder has no valid manifest),
    ``missing``, ``stale`` (stored but not in the manifest), ``ok``, ``altered``. Files are supplied
    through a ``content`` or ``path`` column and are hashed in the task that reads them.
    """
    is_manifest = F.col("file_path") == MANIFEST_FILE
    has_content = "content" in delivery_files.columns
    content = (
        F.col("content")
        if has_content
        else read_document(F.when(is_manifest, F.col("path")))
    )
    manifest_text = F.when(is_manifest, F.try_validate_utf8(content.cast("string")))
    digest_map = parse_object(manifest_text, "output_sha256 map<string, variant>")[
        "output_sha256"
    ]
    all_strings = F.forall(
        F.map_values("listing"), lambda digest: json_type_in(digest, "STRING")
    )
    file_digests = delivery_files.select(
        *_FILE_KEY,
        sha256_of(delivery_files).alias("actual"),
        evaluate_once(digest_map).alias("listing")
    ).withColumn("listing", F.when(all_strings, F.map_entries("listing")))
    entries = F.col("listing").cast("array<struct<path: string, digest: string>>")
    file_digests = stage(file_digests.withColumn("listing", entries), "digests")

    manifests = file_digests.where("listing IS NOT NULL")
    expected = (
        manifests.select("folder", F.posexplode("listing").alias("position", "entry"))
        .groupBy("folder", F.col("entry.path").alias("file_path"))
        .agg(F.max_by("entry.digest", "position").alias("expected"))
    )
    joined = expected.join(file_digests.drop("listing"), _FILE_KEY, "full").where(
        ~is_manifest
    )
    manifest_folders = manifests.selectExpr("folder", "true AS has_manifest")
    status = (
        F.when(F.isnull("has_manifest"), "no_manifest")
        .when(F.isnull("actual"), "missing")
        .when(F.isnull("expected"), "stale")
        .when(F.col("expected") == F.col("actual"), "ok")
        .otherwise("altered")
    )
    return skew_join(joined, manifest_folders, "folder", "left").select(
        *_FILE_KEY, "expected", "actual", status.alias("status")
    )
