"""Queries that round-trip each export format or read previous deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.functions.binary import read_unsigned
from spanline.functions.text import format_list
from spanline.operators.frames import union_all
from spanline.operators.genres import top_genre_id
from spanline.operators.timeline import encode_genres
from spanline.plans import intake
from spanline.plans.build import Build
from spanline.plans.catalogue import TABLE_KEYS, build_catalogue
from spanline.plans.delivery import (
    begin_delivery,
    split_bands,
    write_archive_tables,
    write_json_exports,
)
from spanline.plans.inputs import Inputs
from spanline.quality import deliveries
from spanline.queries.shared_sql import with_build_ctes
from spanline.session import run_in_parallel
from spanline.sinks import blobs
from spanline.sinks.chunks import OutputTarget
from spanline.sinks.columnar import read_columnar_json
from spanline.sinks.parquet import measure_sort_order
from spanline.sources.blobs import describe_blobs, read_ids, read_timeline
from spanline.sources.tables import read_table
from spanline.storage.scratch import new_folder, stage


def _create_export_target(spark: SparkSession) -> OutputTarget:
    return begin_delivery(spark, new_folder(spark, "export"))


def write_ordered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven tables to Parquet sorted by key, and report the files' sort order."""
    tables = build_catalogue(
        Inputs.read(spark, data_dir), new_folder(spark, "catalogue")
    ).tables
    target = _create_export_target(spark)
    write_archive_tables(tables, target)

    def report_sort_order(name: str) -> DataFrame:
        df = spark.read.schema(tables[name].schema).parquet((target / name).folder)
        return measure_sort_order(df, TABLE_KEYS[name]).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(map(report_sort_order, TABLE_KEYS))


def _key_range_sql(name: str, key_columns: tuple[str, ...]) -> str:
    key_expr = " || '|' || ".join(
        f"ifnull({column}::TEXT, '~')" for column in key_columns
    )
    ordered_key_expr = f"{key_expr} ORDER BY {', '.join(key_columns)}"
    return f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows, first({ordered_key_expr}) AS first_key,
           last({ordered_key_expr}) AS last_key, 0::BIGINT AS order_breaks
    FROM {"timeline" if name == "frieze" else name}"""


WRITE_ORDERED_TABLES_SQL = with_build_ctes(
    " UNION ALL ".join(_key_range_sql(name, key) for name, key in TABLE_KEYS.items())
)


def _json_round_trip(
    spark: SparkSession, exports: Mapping[str, DataFrame]
) -> DataFrame:
    target = _create_export_target(spark)
    write_json_exports(spark, exports, target)
    return union_all(
        read_columnar_json(spark, (target / name).folder, table.schema).withColumn(
            "export", F.lit(name)
        )
        for name, table in exports.items()
    )


def export_columnar_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the genre vocabulary and density tables as columnar JSON, and decode the files."""
    build = Build.read(spark, data_dir)
    genres = build.genres
    density = stage(build.density, "density")
    return _json_round_trip(spark, {"genres": genres, "density": density}).select(
        "export",
        "chunk",
        "position",
        "genre_mbid",
        "name",
        "n_bands",
        "density_eligible",
        "n_candidate_credits",
        "multi_artist_drop_pct",
        "year",
        "present",
    )


_PLACE_SQL = (
    "((k - 1) // 10000)::INTEGER AS chunk, ((k - 1) % 10000)::INTEGER AS position"
)

EXPORT_COLUMNAR_JSON_SQL = with_build_ctes(
    f"""
SELECT "export", {_PLACE_SQL}, genre_mbid, name, n_bands, density_eligible, n_candidate_credits,
       multi_artist_drop_pct, year, present
FROM (
    SELECT 'genres' AS "export", rank() OVER (ORDER BY genre_mbid) AS k, * FROM genres
    UNION ALL BY NAME
    SELECT 'density' AS "export", rank() OVER (ORDER BY genre_mbid, year) AS k, * FROM density)"""
)


def export_bands_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export dated and undated bands separately as columnar JSON, and decode the files."""
    return _json_round_trip(
        spark, split_bands(Build.read(spark, data_dir).bands)
    ).select(
        "export",
        "chunk",
        "position",
        "mbid",
        "name",
        "y0",
        "y_end",
        F.size("genres").alias("n_genres"),
        top_genre_id().alias("top_genre_mbid"),
    )


EXPORT_BANDS_SPLIT_SQL = with_build_ctes(f"""
SELECT if(y0 IS NULL, 'bands_rest', 'bands_timeline') AS "export", {_PLACE_SQL}, mbid, name, y0,
       y_end, ifnull(n, 0)::INTEGER AS n_genres, top_genre_mbid
FROM (SELECT *, rank() OVER (PARTITION BY y0 IS NULL ORDER BY mbid) AS k FROM bands)
LEFT JOIN (
    SELECT mbid, count(*) AS n, arg_min(genre_mbid, position) AS top_genre_mbid
    FROM band_genres GROUP BY 1
) USING (mbid)""")


def export_timeline_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the timeline's binary chunks, and read back each file's metadata."""
    build = Build.read(spark, data_dir)
    target = _create_export_target(spark)
    genre_codes = encode_genres(build.timeline, build.bands, build.genres)
    blobs.write_timeline_blobs(build.timeline, genre_codes, target)
    return (
        describe_blobs(spark, target.folder, blobs.TIMELINE)
        .withColumn("n_pairs", read_unsigned(F.col("head"), blobs.HEADER_BYTES, 4))
        .selectExpr("chunk", "n_records AS n_bands", "n_pairs", "n_bytes", "sha256")
    )


def export_link_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write link and ID blobs aligned with the timeline chunks, and return each file's metadata."""
    build = Build.read(spark, data_dir)
    target = _create_export_target(spark)
    timeline = build.timeline
    run_in_parallel(
        spark,
        lambda: blobs.write_link_blobs(
            timeline, stage(build.lineage, "lineage"), target / "lineage"
        ),
        lambda: blobs.write_id_blobs(timeline, target / "frieze_ids"),
    )
    return union_all(
        describe_blobs(spark, (target / name).folder, layout).selectExpr(
            f"'{name}' AS export", "chunk", "n_records", "n_bytes", "sha256"
        )
        for name, layout in {"lineage": blobs.LINKS, "frieze_ids": blobs.IDS}.items()
    )


def decode_timeline_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the timeline and ID blobs, then rebuild the timeline from them as a client would."""
    build = Build.read(spark, data_dir)
    target = _create_export_target(spark)
    genre_codes = encode_genres(build.timeline, build.bands, build.genres)
    run_in_parallel(
        spark,
        lambda: blobs.write_timeline_blobs(
            build.timeline, genre_codes, target / "frieze"
        ),
        lambda: blobs.write_id_blobs(build.timeline, target / "frieze_ids"),
    )
    ids = read_ids(spark, (target / "frieze_ids").folder)
    decoded = ids.join(read_timeline(spark, (target / "frieze").folder), "i", "full")
    return decoded.withColumn(
        "genre_codes", format_list(F.col("genre_codes").cast("array<string>"))
    )


DECODE_TIMELINE_BLOBS_SQL = with_build_ctes("""
SELECT t.* REPLACE (ifnull(t.name, '') AS name), (
    SELECT string_agg(code, ';' ORDER BY position) FROM band_genres g
    JOIN (SELECT genre_mbid, rank() OVER (ORDER BY genre_mbid) - 1 AS code FROM genres)
        USING (genre_mbid)
    WHERE g.mbid = t.mbid) AS genre_codes
FROM timeline t""")


def audit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each mirrored file's checksum against its delivery manifest."""
    return deliveries.audit_deliveries(read_table(spark, data_dir, "delivery_files"))


AUDIT_DELIVERIES_SQL = """
WITH manifests AS (
    SELECT folder, try_cast(try(decode(content)) AS JSON) -> 'output_sha256' AS listing
    FROM delivery_files WHERE file_path = 'manifest.json'
), usable AS (
    SELECT folder, listing::MAP(TEXT, TEXT) AS digests FROM manifests
    WHERE json_type(listing) = 'OBJECT'
), listed AS (
    SELECT folder, unnest(map_keys(digests)) AS file_path, unnest(map_values(digests)) AS expected
    FROM usable
)
SELECT folder, file_path, expected, sha256(content) AS actual,
       CASE WHEN folder NOT IN (SELECT folder FROM usable) THEN 'no_manifest'
            WHEN content IS NULL THEN 'missing' WHEN expected IS NULL THEN 'stale'
            WHEN expected = sha256(content) THEN 'ok' ELSE 'altered' END AS status
FROM listed FULL JOIN delivery_files USING (folder, file_path) WHERE file_path <> 'manifest.json'"""


def import_band_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the bands from all mirrored web exports into a history table, and return it."""
    delivery_files = read_table(spark, data_dir, "delivery_files")
    return intake.import_band_exports(
        delivery_files, new_folder(spark, "history")
    ).read("history")
