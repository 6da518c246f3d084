"""Queries that run the data quality checks.

They find invalid rows in the raw tables, violations in builds with non-default parameters, and
rows in the current tables that the change feed has made stale.
"""

from collections.abc import Callable
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spanline.operators.changes import apply_patch
from spanline.operators.genres import build_genre_vocabulary, sort_genres
from spanline.operators.lineage import find_linked_bands, explode_members
from spanline.operators.timeline import encode_genres
from spanline.params import DEFAULT_PARAMS
from spanline.plans.build import Build
from spanline.plans.inputs import Inputs, load_accepted_artists, load_accepted_releases
from spanline.plans.refresh import rebuild
from spanline.quality import bands, corrections, genres, lineage, timeline
from spanline.queries.shared_sql import (
    ACCEPTED_CTES,
    BEFORE_AND_AFTER_CTES,
    BUILD_CTES,
    render_build_ctes,
    with_build_ctes,
    compose_sql,
    year,
)
from spanline.session import run_in_parallel
from spanline.sources.corrections import parse_valid_corrections, split_records
from spanline.sources.feed import artist_patch, classify_feed_batch
from spanline.sources.tables import read_table
from spanline.storage.scratch import stage

WIDE_WINDOW_PARAMS = replace(DEFAULT_PARAMS, min_year=1700, dump_year=2100)
ALTERNATE_GATE_PARAMS = replace(
    DEFAULT_PARAMS, multi_artist_drop_limit=80.0, min_candidate_credits=5
)


def _get_tables_before_and_after_feed(
    spark: SparkSession,
    data_dir: str,
    select_before: Callable[[Build], Any],
    select_after: Callable[[Build], Any],
) -> list[Any]:
    """Select tables from the builds before and after the feed is applied, in parallel."""
    inputs = Inputs.read(spark, data_dir).staged()
    updates = read_table(spark, data_dir, "dump_updates")
    return run_in_parallel(
        spark,
        lambda: select_before(Build.of(inputs)),
        lambda: select_after(rebuild(inputs, updates)),
    )


def check_band_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate IDs and unexpected types in the raw artists."""
    return bands.check_band_keys(read_table(spark, data_dir, "raw_artists"))


CHECK_BAND_KEYS_SQL = """
SELECT DISTINCT 'duplicate_band' AS check_name, mbid, NULL AS type,
       count(*) OVER (PARTITION BY mbid) AS n_rows
FROM raw_artists QUALIFY n_rows > if(mbid IS NULL, 0, 1)
UNION ALL
SELECT 'band_unexpected_type', mbid, type, 1 FROM raw_artists
WHERE (type IN ('Group', 'Orchestra', 'Choir')) IS NOT TRUE"""


def check_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw memberships that are duplicated or lack an accepted band or a musician ID."""
    memberships = explode_members(read_table(spark, data_dir, "raw_artists"))
    return lineage.check_members(memberships, load_accepted_artists(spark, data_dir))


CHECK_MEMBERS_SQL = compose_sql(
    ACCEPTED_CTES,
    f"""entries AS (
    SELECT mbid AS band_mbid, m.mbid AS person_mbid,
           {year("m.begin_date")} AS y_begin, {year("m.end_date")} AS y_end
    FROM (SELECT mbid, unnest(members) AS m FROM raw_artists))""",
    select="""
SELECT 'duplicate_member' AS check_name, *, count(*) AS n_rows FROM entries
GROUP BY ALL HAVING n_rows > 1
UNION ALL SELECT 'member_without_band', *, 1 FROM entries ANTI JOIN artists ON mbid = band_mbid
UNION ALL SELECT 'member_without_person', *, 1 FROM entries WHERE person_mbid IS NULL""",
)


def check_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find correction files with too many rows, unknown IDs or duplicate (mbid, field) keys."""
    valid_corrections = parse_valid_corrections(
        split_records(read_table(spark, data_dir, "correction_files"))
    )
    correction_keys = stage(
        valid_corrections.select("file_id", "mbid", "field"), "corrections"
    )
    return corrections.check_corrections(
        correction_keys, read_table(spark, data_dir, "raw_artists")
    )


def check_year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years outside the default range in a build configured for 1700 to 2100."""
    build = Build.of(Inputs.read(spark, data_dir).staged(), WIDE_WINDOW_PARAMS)
    return bands.check_year_bounds(build.bands, build.albums, build.density)


def year_violations_sql(prefix: str) -> str:
    """Return SQL that finds out-of-range years in the build CTEs named with ``prefix``."""
    return f"""
SELECT 'density_out_of_range' AS check_name, genre_mbid AS mbid, year FROM {prefix}density
WHERE year NOT BETWEEN 1850 AND 2026
UNION ALL
SELECT 'album_out_of_window', rg_mbid, NULL FROM {prefix}albums WHERE y NOT BETWEEN 1850 AND 2026
UNION ALL
SELECT check_name, mbid, NULL FROM (UNPIVOT (
    SELECT mbid, y0 NOT BETWEEN 1850 AND 2026 AS band_out_of_window,
           y_end_declared > 2026 AS end_after_dump_year,
           least(y_end, y_end_declared) < 1850 AS end_before_min_year,
           y_presence_end > 2026 AS presence_out_of_range
    FROM {prefix}bands
) ON COLUMNS(* EXCLUDE mbid) INTO NAME check_name VALUE offends) WHERE offends"""


CHECK_YEAR_BOUNDS_SQL = compose_sql(
    ACCEPTED_CTES,
    render_build_ctes("wide_", WIDE_WINDOW_PARAMS),
    select=year_violations_sql("wide_"),
)


def unreliable_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genres made unreliable by the single-credit rule, directly from the releases."""
    artists = load_accepted_artists(spark, data_dir)
    releases = load_accepted_releases(spark, data_dir)
    return genres.find_unreliable_genres(artists, releases).where(
        "genre_mbid IS NOT NULL"
    )


UNRELIABLE_GENRES_SQL = with_build_ctes("""
SELECT genre_mbid, n AS n_credits, n_multi AS n_shared, multi_artist_drop_pct AS drop_pct
FROM genres JOIN genre_credits USING (genre_mbid) WHERE NOT density_eligible""")


def check_genre_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unexpected or missing density cells with an 80% drop limit and a 5-credit minimum."""
    build = Build.of(Inputs.read(spark, data_dir).staged(), ALTERNATE_GATE_PARAMS)
    return genres.check_genre_gate(build.density, build.bands, build.releases)


def gate_violations_sql(prefix: str) -> str:
    """Return SQL that checks ``{prefix}density`` against the default genre eligibility rule."""
    return f"""
SELECT 'density_missing_cell' AS check_name, * FROM (
    SELECT genre_mbid, year FROM {prefix}group_years JOIN genres USING (genre_mbid)
    WHERE density_eligible AND year BETWEEN 1850 AND 2026
    EXCEPT SELECT genre_mbid, year FROM {prefix}density)
UNION ALL
SELECT 'density_excluded_genre_present', genre_mbid, NULL
FROM genres SEMI JOIN {prefix}density USING (genre_mbid) WHERE NOT density_eligible"""


CHECK_GENRE_GATE_SQL = compose_sql(
    BUILD_CTES,
    render_build_ctes("other_", ALTERNATE_GATE_PARAMS),
    select=gate_violations_sql("other_"),
)


def check_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current albums that are inconsistent with the post-feed bands and releases."""
    albums, refreshed = _get_tables_before_and_after_feed(
        spark,
        data_dir,
        lambda old: stage(old.albums, "albums"),
        lambda new: (new.bands, new.releases),
    )
    return bands.check_albums(albums, *refreshed)


CHECK_ALBUMS_SQL = compose_sql(
    BEFORE_AND_AFTER_CTES,
    select="""
SELECT check_name, mbid FROM (UNPIVOT (
    SELECT mbid, b.y_first_album IS DISTINCT FROM a.y_first_album AS first_album_mismatch,
           b.y_last_album IS DISTINCT FROM a.y_last_album AS last_album_mismatch
    FROM new_bands b LEFT JOIN album_years a USING (mbid)
) ON COLUMNS(* EXCLUDE mbid) INTO NAME check_name VALUE offends) WHERE offends
UNION ALL SELECT 'album_without_band', rg_mbid FROM albums ANTI JOIN new_bands ON mbid = band_mbid
UNION ALL SELECT 'album_extra_secondary_type', rg_mbid
FROM albums JOIN new_described USING (rg_mbid) WHERE NOT plain""",
)


def check_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the uncleaned post-feed genre lists against the current vocabulary."""
    updates = read_table(spark, data_dir, "dump_updates")
    genre_lists, patch = run_in_parallel(
        spark,
        lambda: stage(
            load_accepted_artists(spark, data_dir).select("mbid", "genres"),
            "genre-lists",
        ),
        lambda: stage(artist_patch(classify_feed_batch(updates)), "patch"),
    )
    vocabulary = stage(build_genre_vocabulary(sort_genres(genre_lists)), "vocabulary")
    return genres.check_genres(apply_patch(genre_lists, patch, ["mbid"]), vocabulary)


CHECK_GENRES_SQL = compose_sql(
    BEFORE_AND_AFTER_CTES,
    """entries AS (
    SELECT mbid, unnest(genres) AS g, generate_subscripts(genres, 1) AS k FROM new_artists)""",
    select="""
SELECT DISTINCT 'band_genres_out_of_order' AS check_name, a.mbid
FROM entries a JOIN entries b ON a.mbid = b.mbid AND b.k = a.k + 1
WHERE if(a.g.votes = b.g.votes, a.g.name > b.g.name, a.g.votes < b.g.votes)
UNION ALL SELECT 'unknown_genre', g.mbid FROM entries ANTI JOIN genres ON g.mbid = genre_mbid
UNION ALL SELECT 'genre_n_bands_mismatch', genre_mbid
FROM genres LEFT JOIN entries ON g.mbid = genre_mbid
GROUP BY genre_mbid, n_bands HAVING count(k) <> n_bands""",
)


def check_density_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current density cells that are inconsistent with the post-feed band counts."""
    density, refreshed = _get_tables_before_and_after_feed(
        spark, data_dir, lambda old: old.density, lambda new: (new.bands, new.genres)
    )
    return genres.check_density_cells(density, *refreshed)


CHECK_DENSITY_CELLS_SQL = compose_sql(
    BEFORE_AND_AFTER_CTES,
    select="""
SELECT 'density_above_band_count' AS check_name, genre_mbid, year, present, n_bands AS compared_with
FROM density LEFT JOIN new_genres USING (genre_mbid) WHERE present > ifnull(n_bands, 0)
UNION ALL
SELECT 'density_population_mismatch', genre_mbid, year, present, count(mbid) AS n
FROM density LEFT JOIN new_group_years USING (genre_mbid, year) GROUP BY ALL HAVING n <> present""",
)


def check_timeline_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bands that should be added to or removed from the current timeline after the feed."""
    timeline_bands, refreshed = _get_tables_before_and_after_feed(
        spark,
        data_dir,
        lambda old: old.timeline_bands,
        lambda new: (new.bands, new.genres),
    )
    return timeline.check_timeline_population(timeline_bands, *refreshed)


CHECK_TIMELINE_POPULATION_SQL = compose_sql(
    BEFORE_AND_AFTER_CTES,
    select="""
SELECT 'frieze_population_mismatch' AS check_name, mbid FROM (
    SELECT mbid FROM timeline EXCEPT
    SELECT mbid FROM new_band_genres JOIN new_genres USING (genre_mbid) WHERE density_eligible)
UNION ALL SELECT 'frieze_missing_band', mbid FROM new_timeline ANTI JOIN timeline USING (mbid)""",
)


def check_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the current lineage links with the post-feed bands and members."""
    current, refreshed = _get_tables_before_and_after_feed(
        spark,
        data_dir,
        lambda old: (old.lineage, old.timeline),
        lambda new: (new.bands, new.members),
    )
    return lineage.check_lineage(*current, *refreshed).drop("check_name")


CHECK_LINEAGE_SQL = compose_sql(
    BEFORE_AND_AFTER_CTES,
    """careers AS (
    SELECT DISTINCT i, b.y0, person_mbid
    FROM timeline JOIN new_bands b USING (mbid) JOIN new_members ON band_mbid = mbid)""",
    select="""
SELECT src, dst, shared AS "stored", expected FROM lineage FULL JOIN (
    SELECT a.i AS src, b.i AS dst, least(count(*), 255)::SMALLINT AS expected
    FROM careers a JOIN careers b ON a.person_mbid = b.person_mbid AND a.y0 < b.y0 GROUP BY ALL
) USING (src, dst) WHERE ifnull(shared, 0) <> ifnull(expected, 0)""",
)


def check_export_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alignment errors when cached years and genres are paired with post-feed exports."""

    def build_refreshed_exports(new: Build) -> tuple[DataFrame, ...]:
        genre_codes = encode_genres(new.timeline, new.bands, new.genres)
        return new.timeline, genre_codes, find_linked_bands(new.seats).toDF("i")

    (years, vocabulary), (ids, genre_codes, link_endpoints) = (
        _get_tables_before_and_after_feed(
            spark,
            data_dir,
            lambda old: (old.timeline, old.genres),
            build_refreshed_exports,
        )
    )
    return timeline.check_export_alignment(
        years, ids, genre_codes, link_endpoints, vocabulary
    )


CHECK_EXPORT_ALIGNMENT_SQL = compose_sql(
    BEFORE_AND_AFTER_CTES,
    "zipped AS (SELECT i, t.y0, n.mbid FROM timeline t FULL JOIN new_timeline n USING (i))",
    select="""
SELECT 'unpaired' AS check_name, i FROM zipped WHERE y0 IS NULL OR mbid IS NULL
UNION
SELECT 'out_of_order', b.i FROM zipped a JOIN zipped b ON b.i = a.i + 1
WHERE b.y0 IS NOT NULL AND b.mbid IS NOT NULL AND (b.y0, b.mbid) <= (a.y0, a.mbid)
UNION
SELECT 'genre_code_out_of_range', i FROM new_timeline JOIN new_band_genres USING (mbid)
JOIN (SELECT genre_mbid, rank() OVER (ORDER BY genre_mbid) AS k FROM new_genres) USING (genre_mbid)
WHERE k > (SELECT count(*) FROM genres)
UNION
SELECT 'link_end_out_of_range', i FROM (SELECT unnest([src, dst]) AS i FROM new_lineage)
WHERE i >= (SELECT count(*) FROM timeline)""",
)
