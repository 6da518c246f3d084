"""The delivery manifest, which is written last and acts as the commit marker."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanline.operators.frames import create_literal_df, union_all
from spanline.sinks.chunks import CHUNK, OutputTarget, write_pieces
from spanline.sources.stored_files import list_files, sha256_of

MANIFEST_FILE = "manifest.json"
# Maps each numeric section of the manifest to its JSON path.
_NUMERIC_SECTIONS = {
    "counts": "counts",
    "parameters": "parameters",
    "rows_loaded": "inputs.rows_loaded",
    "r2_anomalies": "r2_anomalies",
    "neutralised_inferences": "neutralised_inferences",
    "density_exclusions": "density_exclusions",
}
_NUMERIC_SCHEMA = """
    counts map<string, double>, parameters map<string, double>,
    inputs struct<rows_loaded: map<string, double>>, r2_anomalies map<string, double>,
    neutralised_inferences map<string, double>, density_exclusions map<string, double>
"""


def hash_output_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path`` and raw-byte ``sha256`` for each non-manifest file under ``folder``."""
    output_files = list_files(spark, folder).where(F.col("file_path") != MANIFEST_FILE)
    return output_files.select("file_path", sha256_of(output_files).alias("sha256"))


def _listing_to_json_fragments(listing: DataFrame, section: int) -> DataFrame:
    json_object = F.to_json(F.create_map("name", "digest"))
    json_member = F.substr(json_object, F.lit(2), F.length(json_object) - 2)
    return listing.toDF("name", "digest").select(
        F.lit(section).alias("section"), "name", json_member.alias("text")
    )


def write_manifest(
    spark: SparkSession, target: OutputTarget, entries: Mapping[str, Any]
) -> None:
    """Write a manifest containing ``entries`` and the digests of all files in ``target``.

    An entry that is a DataFrame of names and digests becomes a JSON object. Such listings have
    one row per file; they are computed in parallel and streamed into the document in name order.
    """
    static_parts, listings = ["{"], []
    entries = {**entries, "output_sha256": hash_output_files(spark, target.folder)}
    for i, (name, value) in enumerate(entries.items()):
        static_parts[-1] += f"{',' if i else ''}\n {json.dumps(name)}: "
        if isinstance(value, DataFrame):
            static_parts[-1] += "{"
            listings.append(
                _listing_to_json_fragments(value, section=len(static_parts) - 1)
            )
            static_parts.append("\n }")
        else:
            static_parts[-1] += json.dumps(value)
    static_parts[-1] += "\n}\n"

    # Each section starts with its static text (null name), followed by one listing's members.
    static_rows = ({"section": i, "text": text} for i, text in enumerate(static_parts))
    fragments = union_all(
        [create_literal_df(spark, static_rows, "section int, text string"), *listings]
    )
    position = F.row_number().over(
        Window.partitionBy("section").orderBy(F.asc_nulls_first("name"))
    )
    delimited_fragments = fragments.withColumn("place", position).selectExpr(
        f"0 AS {CHUNK}",
        "section",
        "place",
        r"binary(CASE place WHEN 1 THEN '' WHEN 2 THEN '\n  ' ELSE ',\n  ' END || text) AS bytes",
    )
    write_pieces(delimited_fragments, ["section", "place"], target, MANIFEST_FILE)


def read_manifest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics in a folder's manifest as ``section``, ``entry`` and ``value``."""
    manifest = spark.read.json(
        f"{folder}/{MANIFEST_FILE}", _NUMERIC_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    sections = manifest.select(
        *(F.col(path).alias(name) for name, path in _NUMERIC_SECTIONS.items())
    )
    return sections.unpivot([], list(_NUMERIC_SECTIONS), "section", "entries").select(
        "section", F.explode("entries").alias("entry", "value")
    )
