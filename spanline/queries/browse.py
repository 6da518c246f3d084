"""Queries that serve the timeline view."""

from pyspark.sql import DataFrame, SparkSession

from spanline.analytics import browse, lanes
from spanline.operators.timeline import with_top_genre, with_top_genre_id
from spanline.plans.build import Build
from spanline.queries.shared_sql import with_build_ctes
from spanline.sources.tables import read_table
from spanline.storage.scratch import stage

_TOP_GENRES_SQL = """(
    SELECT mbid, genre_mbid, genres.name AS top_genre
    FROM band_genres JOIN genres USING (genre_mbid) WHERE position = 0)"""


def top_bands_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300 bands by album count per 30-year window, with the number omitted."""
    build = Build.read(spark, data_dir)
    return browse.rank_top_bands_by_window(build.timeline, build.params)


TOP_BANDS_IN_WINDOW_SQL = with_build_ctes("""
SELECT y_from::INTEGER AS y_from,
       (rank() OVER (PARTITION BY y_from ORDER BY n_albums DESC, i))::INTEGER AS rank,
       i, mbid, n_albums, greatest(count(*) OVER (PARTITION BY y_from) - 300, 0) AS n_hidden
FROM timeline JOIN generate_series(1850, 1997) AS windows(y_from)
    ON y0 <= y_from + 29 AND y1 >= y_from
QUALIFY rank <= 300""")


def search_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each search term against timeline band names, ignoring case and accents."""
    build = Build.read(spark, data_dir)
    matches = browse.search_names(
        build.timeline, read_table(spark, data_dir, "search_terms")
    )
    enriched = with_top_genre(stage(matches, "matches"), build.bands, build.genres)
    return enriched.select("term_id", "i", "name", "y0", "top_genre")


SEARCH_NAMES_SQL = with_build_ctes(
    f"""
SELECT term_id, i, name, y0, top_genre FROM timeline JOIN {_TOP_GENRES_SQL} USING (mbid)
JOIN (SELECT term_id, trim(lower(strip_accents(term)), ' ') AS needle FROM search_terms)
    ON needle <> ''
    AND contains(replace(lower(strip_accents(name)), 'ς', 'σ'), replace(needle, 'ς', 'σ'))"""
)


def timeline_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign timeline intervals to the minimum number of lanes, overall and per genre filter."""
    build = Build.read(spark, data_dir)
    return lanes.build_timeline_lanes(build.timeline, build.bands, build.genres)


def homonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List timeline bands that share a name, with start year and top genre for disambiguation."""
    build = Build.read(spark, data_dir)
    enriched = with_top_genre(
        browse.find_duplicate_names(build.timeline), build.bands, build.genres
    )
    return enriched.select("i", "mbid", "name", "y0", "top_genre", "n_same_name")


HOMONYMS_SQL = with_build_ctes(f"""
SELECT i, mbid, name, y0, top_genre, count(name) OVER (PARTITION BY name) AS n_same_name
FROM timeline JOIN {_TOP_GENRES_SQL} USING (mbid) QUALIFY n_same_name > 1""")


def band_contemporaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bands whose active years precede, overlap or follow each timeline band's."""
    build = Build.read(spark, data_dir)
    return browse.count_contemporaries(with_top_genre_id(build.timeline, build.bands))


BAND_CONTEMPORARIES_SQL = with_build_ctes(f"""
, tagged AS (SELECT i, y0, y1, genre_mbid FROM timeline JOIN {_TOP_GENRES_SQL} USING (mbid))
SELECT a.i, count(*) FILTER (b.y1 < a.y0) AS n_before,
       count(*) FILTER (b.y1 >= a.y0 AND b.y0 <= a.y1) - 1 AS n_alongside,
       count(*) FILTER (b.y0 > a.y1) AS n_after,
       count(*) FILTER (b.y1 >= a.y0 AND b.y0 <= a.y1 AND a.genre_mbid = b.genre_mbid) - 1
           AS n_alongside_same_genre
FROM tagged a, tagged b GROUP BY a.i""")
