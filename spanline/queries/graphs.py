"""Graph queries on bands linked by shared musicians and genres linked by shared bands."""

from pyspark.sql import DataFrame, SparkSession

from spanline.analytics import genealogy, genre_graph, lineups
from spanline.operators.genres import sort_genres
from spanline.operators.lineage import (
    find_incident_links,
    explode_lineups,
    with_musicians,
)
from spanline.operators.skew import skew_join
from spanline.plans.build import Build
from spanline.plans.inputs import load_accepted_artists
from spanline.queries.shared_sql import with_build_ctes
from spanline.sources.tables import read_table
from spanline.storage.scratch import stage


def _load_timeline_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timeline bands with their musicians, for queries that need no timeline index."""
    build = Build.read(spark, data_dir)
    timeline_bands = build.timeline_bands.select("mbid", "name", "y0")
    return stage(with_musicians(timeline_bands, build.profiles), "lineups")


def lineage_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched band's incoming and outgoing neighbours in the lineage graph."""
    bands = _load_timeline_lineups(spark, data_dir)
    watched_bands = (
        read_table(spark, data_dir, "watch_list").selectExpr("mbid AS band").distinct()
    )
    band_details = bands.selectExpr("mbid AS other", "name", "y0")
    return skew_join(
        find_incident_links(explode_lineups(bands, "mbid"), watched_bands),
        band_details,
        "other",
    ).selectExpr(
        "band AS mbid",
        "if(outgoing, 'outgoing', 'incoming') AS direction",
        "other AS other_mbid",
        "name AS other_name",
        "y0 AS other_y0",
        "shared",
    )


LINEAGE_NEIGHBOURS_SQL = with_build_ctes("""
SELECT a.mbid, direction, b.mbid AS other_mbid, b.name AS other_name, b.y0 AS other_y0, shared
FROM (
    SELECT src AS near, dst AS far, 'outgoing' AS direction, shared FROM lineage
    UNION ALL SELECT dst, src, 'incoming', shared FROM lineage)
JOIN timeline a ON a.i = near JOIN timeline b ON b.i = far
WHERE a.mbid IN (SELECT mbid FROM watch_list)""")


def lineage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directed and undirected shared-musician links and the timeline bands they cover."""
    return lineups.compute_lineage_coverage(
        explode_lineups(_load_timeline_lineups(spark, data_dir), "mbid")
    )


LINEAGE_COVERAGE_SQL = with_build_ctes("""
SELECT count(*) // 2 AS n_pairs, count(*) FILTER (oriented) // 2 AS n_oriented,
       n_pairs - n_oriented AS n_same_year,
       count(*) FILTER (oriented AND n_shared > 1) // 2 AS n_strong,
       count(DISTINCT i) AS n_bands_paired, count(DISTINCT i) FILTER (oriented) AS n_bands_oriented
FROM (SELECT unnest([src, dst]) AS i, oriented, n_shared FROM band_pairs)""")


def musician_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List musicians in multiple timeline bands, with the number of links each contributes."""
    return lineups.summarize_musician_careers(
        explode_lineups(_load_timeline_lineups(spark, data_dir), "mbid")
    )


MUSICIAN_CAREERS_SQL = with_build_ctes("""
SELECT person_mbid, count(DISTINCT a.i) AS n_bands, min(a.y0) AS first_y0, max(a.y0) AS last_y0,
       count(*) FILTER (a.y0 < b.y0) AS n_links
FROM seats a JOIN seats b USING (person_mbid) GROUP BY ALL HAVING n_bands > 1""")


def lineage_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group timeline bands into families, the connected components of the lineage graph."""
    build = Build.read(spark, data_dir)
    return genealogy.families(build.timeline, build.seats)


LINEAGE_FAMILIES_SQL = with_build_ctes("""
, arcs AS (SELECT src AS a, dst AS b FROM lineage UNION ALL SELECT dst, src FROM lineage
), reach(origin, i) AS (
    SELECT i, i FROM timeline ANTI JOIN lineage ON dst = i
    UNION SELECT origin, b FROM reach JOIN arcs ON a = i WHERE b > origin
)
SELECT i, mbid, min(origin) AS family_i, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM timeline JOIN reach USING (i) GROUP BY i, mbid""")


def lineage_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each band's longest-path depth in the lineage graph and the root of that path."""
    build = Build.read(spark, data_dir)
    return genealogy.compute_generations(build.timeline, build.seats)


LINEAGE_GENERATIONS_SQL = with_build_ctes("""
, chains(i, n_links, origin) AS (
    SELECT i, 0, i FROM timeline
    UNION SELECT dst, n_links + 1, min(origin) FROM chains JOIN lineage ON src = i GROUP BY ALL
)
SELECT i, mbid, max(n_links) AS generation, arg_max(origin, n_links) AS founder_i
FROM timeline JOIN chains USING (i) GROUP BY ALL""")


def watched_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every band that descends from a watched band, and its nearest watched ancestor."""
    build = Build.read(spark, data_dir)
    watched_bands = read_table(spark, data_dir, "watch_list")
    return genealogy.find_descendants(build.timeline, build.seats, watched_bands)


WATCHED_DESCENDANTS_SQL = with_build_ctes("""
, chains(i, n_links, origin) AS (
    SELECT i, 0, i FROM timeline SEMI JOIN watch_list USING (mbid)
    UNION SELECT dst, n_links + 1, min(origin) FROM chains JOIN lineage ON src = i GROUP BY ALL
)
SELECT t.mbid, min(n_links) AS hops, arg_min(a.mbid, n_links) AS ancestor_mbid
FROM chains JOIN timeline t USING (i) JOIN timeline a ON a.i = origin GROUP BY ALL""")


def lineage_ancestry_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bands by PageRank, following lineage links from descendants to ancestors."""
    build = Build.read(spark, data_dir)
    return genealogy.compute_ancestry_pagerank(build.timeline, build.seats)


def similar_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely renames, side projects or duplicates by Jaccard similarity of band lineups."""
    return lineups.find_similar_lineups(load_accepted_artists(spark, data_dir))


SIMILAR_LINEUPS_SQL = with_build_ctes("""
, lineups AS (
    SELECT *, count(*) OVER (PARTITION BY band_mbid) AS size
    FROM (SELECT DISTINCT band_mbid, person_mbid FROM members) QUALIFY size >= 3
)
SELECT a.band_mbid AS mbid_a, b.band_mbid AS mbid_b, count(*)::INTEGER AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM lineups a JOIN lineups b USING (person_mbid) WHERE a.band_mbid < b.band_mbid
GROUP BY mbid_a, mbid_b, a.size, b.size HAVING jaccard >= 0.6""")


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bands tagged with each genre pair, keeping pairs with at least five bands."""
    return genre_graph.count_genre_cooccurrences(load_accepted_artists(spark, data_dir))


GENRE_COOCCURRENCE_SQL = with_build_ctes("""
SELECT a.genre_mbid AS genre_a, b.genre_mbid AS genre_b, count(*) AS n_bands
FROM band_genres a JOIN band_genres b USING (mbid) WHERE genre_a < genre_b
GROUP BY ALL HAVING n_bands >= 5""")


def genre_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster genres by co-occurrence."""
    return genre_graph.cluster_genres(genre_cooccurrence(spark, data_dir))


def genre_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the full vocabulary so that frequently co-occurring genres are adjacent."""
    return genre_graph.compute_genre_display_order(
        sort_genres(load_accepted_artists(spark, data_dir))
    )
