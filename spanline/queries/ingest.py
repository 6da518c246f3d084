"""Ingestion queries over archives, count records and correction files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.functions.text import format_list, format_values
from spanline.operators.frames import create_literal_df
from spanline.params import ARTIST, MEMBER_RELATION, RELEASE
from spanline.plans import extract, intake
from spanline.plans.inputs import Inputs
from spanline.quality import counts
from spanline.sources import archives, checksums, records
from spanline.sources.tables import read_table
from spanline.storage.scratch import new_folder, stage

# Dump to read when the caller does not specify one.
DEFAULT_DUMP = "20260819"


def _load_archives(
    spark: SparkSession, data_dir: str, dump: str, entity: str = ""
) -> DataFrame:
    dump_archives = read_table(spark, data_dir, "dump_archives")
    return dump_archives.where(
        (F.col("dump") == dump) & F.col("file_name").startswith(entity)
    )


def verify_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the archives of all dumps against their checksum lists."""
    return checksums.verify_checksums(
        read_table(spark, data_dir, "dump_archives"),
        read_table(spark, data_dir, "archive_sums"),
    )


VERIFY_CHECKSUMS_SQL = r"""
WITH entries AS (
    SELECT dump, line_id, regexp_extract(line, '^\s*(\S+)\s+(.*?)\s*$', ['digest', 'name']) AS e
    FROM archive_sums
), listed AS (
    SELECT dump, ltrim(e.name, '*') AS file_name, arg_max(e.digest, line_id) AS expected
    FROM entries WHERE file_name <> '' GROUP BY ALL
)
SELECT dump, file_name, expected, sha256(content) AS actual,
       CASE WHEN content IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unlisted'
            WHEN expected = actual THEN 'ok' ELSE 'mismatch' END AS status
FROM listed FULL JOIN dump_archives USING (dump, file_name)"""


def scan_archives(
    spark: SparkSession, data_dir: str, dump: str = DEFAULT_DUMP
) -> DataFrame:
    """List a dump's record lines with their source archive, member and line number."""
    return archives.scan_archives(_load_archives(spark, data_dir, dump)).drop("dump")


def project_artists(
    spark: SparkSession, data_dir: str, dump: str = DEFAULT_DUMP
) -> DataFrame:
    """Extract and stage a dump's bands, and return them with arrays formatted as strings."""
    parsed, _ = extract.parse_and_stage_archives(
        _load_archives(spark, data_dir, dump, ARTIST)
    )
    genres = F.transform(
        "genres", lambda g: format_values(g["mbid"], g["name"], g["votes"])
    )
    members = F.transform(
        "members", lambda m: format_values(m["mbid"], m["begin_date"], m["end_date"])
    )
    artists = stage(records.extract_artists(parsed), "artists")
    return artists.withColumns(
        {"genres": format_list(genres), "members": format_list(members)}
    )


def project_releases(
    spark: SparkSession, data_dir: str, dump: str = DEFAULT_DUMP
) -> DataFrame:
    """Extract and stage a dump's albums, and return them with arrays formatted as strings."""
    parsed, _ = extract.parse_and_stage_archives(
        _load_archives(spark, data_dir, dump, RELEASE)
    )
    releases = stage(records.extract_releases(parsed), "releases")
    return releases.withColumns(
        {name: format_list(name) for name in ("secondary", "artists")}
    )


def relation_type_counts(
    spark: SparkSession, data_dir: str, dump: str = DEFAULT_DUMP
) -> DataFrame:
    """Count a dump's band relations by type, to show which types the extraction drops."""
    parsed = records.parse_records(
        archives.record_lines(_load_archives(spark, data_dir, dump, ARTIST))
    )
    bands = parsed.where(F.col("status").isin(records.KEPT, records.NO_COUNT))
    return (
        bands.select("mbid", F.explode("relations").alias("relation"))
        .groupBy(F.col("relation.type").alias("relation_type"))
        .agg(
            F.count("*").alias("n_relations"),
            F.count("relation.artist.id").alias("n_with_artist"),
            F.count_distinct("mbid").alias("n_bands"),
        )
        .withColumn("extracted", F.col("relation_type").eqNullSafe(MEMBER_RELATION))
    )


def extract_dump(
    spark: SparkSession, data_dir: str, dump: str = DEFAULT_DUMP
) -> DataFrame:
    """Run the extraction job and return kept, dropped and malformed line counts per entity."""
    extraction = extract.extract_dump(
        read_table(spark, data_dir, "dump_archives"),
        read_table(spark, data_dir, "archive_sums"),
        dump,
        new_folder(spark, "extraction"),
    )
    rows = (
        {"entity": entity, **status_counts}
        for entity, status_counts in extraction.counts.items()
    )
    return create_literal_df(
        spark, rows, "entity string, kept bigint, dropped bigint, malformed bigint"
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shard's loaded row counts with the counts recorded at extraction."""
    table_names = ("raw_artists", "raw_release_groups", "extraction_records")
    return counts.reconcile_counts(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


RECONCILE_COUNTS_SQL = """
SELECT shard_id, ifnull(a.n, 0) AS artists_loaded, ifnull(r.n, 0) AS releases_loaded,
       try_cast(regexp_extract(doc -> 'artists_kept', '^-?[0-9]+$') AS BIGINT) AS artists_recorded,
       try_cast(regexp_extract(doc -> 'release_groups_kept', '^-?[0-9]+$') AS BIGINT)
           AS releases_recorded,
       abs(artists_recorded - artists_loaded) + abs(releases_recorded - releases_loaded) = 0
           AS counts_match
FROM (SELECT shard_id, count(*) AS n FROM raw_artists GROUP BY 1) a
FULL JOIN (SELECT shard_id, count(*) AS n FROM raw_release_groups GROUP BY 1) r USING (shard_id)
FULL JOIN (SELECT shard_id, try_cast(content AS JSON) AS doc FROM extraction_records)
    USING (shard_id)"""


def manifest_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each correction file's checksum and the state of each shard's count record."""
    inputs = Inputs.read(spark, data_dir, count_records=True)
    correction_files = read_table(spark, data_dir, "correction_files")
    return intake.record_inputs(inputs, correction_files, new_folder(spark, "inputs"))


def _count_columns_sql(template: str) -> str:
    return ", ".join(f"{template.format(key)} AS {key}" for key in counts.COUNT_KEYS)


MANIFEST_INPUTS_SQL = f"""
WITH shards AS (
    SELECT shard_id AS input_id,
           CASE WHEN recorded IS NULL THEN 'absent' WHEN json_type(doc) = 'OBJECT' THEN 'readable'
                ELSE 'unreadable' END AS state,
           {_count_columns_sql("try_cast(regexp_extract(doc -> '{}', '^-?[0-9]+$') AS BIGINT)")}
    FROM (SELECT shard_id FROM raw_artists UNION SELECT shard_id FROM raw_release_groups)
    FULL JOIN (
        SELECT shard_id, true AS recorded, try_cast(content AS JSON) AS doc FROM extraction_records
    ) USING (shard_id)
)
SELECT 'corrections' AS kind, file_id AS input_id, sha256(content) AS sha256 FROM correction_files
UNION ALL BY NAME SELECT 'shard' AS kind, * FROM shards
UNION ALL BY NAME
SELECT 'total' AS kind,
       if(max(state) = 'unreadable', 'unreadable', ifnull(min(state), 'absent')) AS state,
       {_count_columns_sql("if(count({0}) = count(*), sum({0}), NULL)::BIGINT")}
FROM shards"""


def read_correction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all correction CSV files into one table, quarantining malformed records."""
    correction_files = read_table(spark, data_dir, "correction_files")
    return intake.load_corrections(
        correction_files, new_folder(spark, "corrections")
    ).read("corrections")


def subset_by_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the watched artists and their releases as a subset extraction, and list its records."""
    table_names = ("raw_artists", "raw_release_groups", "watch_list")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return intake.write_subset(*tables, new_folder(spark, "subset"))


SUBSET_BY_WATCH_LIST_SQL = """
SELECT 'artist' AS kind, mbid, name AS label FROM raw_artists SEMI JOIN watch_list USING (mbid)
UNION ALL
SELECT 'release', mbid, title FROM raw_release_groups
WHERE list_has_any(artists, (SELECT list(mbid) FROM watch_list))
UNION ALL
SELECT DISTINCT 'missing', mbid, NULL FROM watch_list ANTI JOIN raw_artists USING (mbid)
WHERE mbid IS NOT NULL"""
