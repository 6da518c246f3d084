"""One query per derived table, computed directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.functions.text import format_list
from spanline.operators import (
    corrections,
    genres,
    lifespan,
    lineage,
    releases,
    timeline,
)
from spanline.operators.bands import BAND_COLUMNS
from spanline.params import DEFAULT_PARAMS
from spanline.plans.build import Build
from spanline.plans.inputs import load_accepted_artists, load_accepted_releases
from spanline.queries.shared_sql import with_build_ctes
from spanline.sources.tables import read_table


def _load_corrected_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    corrections_df = read_table(spark, data_dir, "corrections")
    return corrections.apply_corrections(
        load_accepted_artists(spark, data_dir), corrections_df
    )


def _create_uncorrected_build(spark: SparkSession, data_dir: str) -> Build:
    """Return a build without corrections, for tables that do not depend on declared band dates."""
    return Build(
        load_accepted_artists(spark, data_dir), load_accepted_releases(spark, data_dir)
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each band's raw dates with manual corrections applied."""
    return _load_corrected_artists(spark, data_dir).select(
        "mbid", "begin_date", "end_date", "begin_corrected", "end_corrected"
    )


APPLY_CORRECTIONS_SQL = with_build_ctes(
    "SELECT mbid, begin_date, end_date, begin_corrected, end_corrected FROM corrected"
)


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each band's declared years, with anomaly flags for those set to null."""
    return lifespan.clean_dates(
        _load_corrected_artists(spark, data_dir), DEFAULT_PARAMS
    ).select("mbid", "y0_declared", "y_end_declared", *lifespan.DATE_ANOMALIES)


CLEAN_DATES_SQL = with_build_ctes("SELECT * FROM cleaned")


def candidate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the releases that count as evidence of activity, with their distinct credits."""
    return releases.filter_candidate_releases(
        load_accepted_releases(spark, data_dir), DEFAULT_PARAMS
    ).select(
        "rg_mbid",
        "y",
        F.size("credits").alias("n_credits"),
        format_list(F.sort_array("credits")).alias("credited"),
        "multi",
    )


CANDIDATE_RELEASES_SQL = with_build_ctes("""
SELECT rg_mbid, y, len(credits)::INTEGER AS n_credits,
       ifnull(array_to_string(credits, ';'), '') AS credited, len(credits) > 1 AS multi
FROM candidates""")


def build_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each qualifying release with its single credited band."""
    return _create_uncorrected_build(spark, data_dir).albums


BUILD_ALBUMS_SQL = with_build_ctes("SELECT * FROM albums")


def build_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every band with its lifespan and the source of its start and end years."""
    return Build.read(spark, data_dir).lazy_profiles.select(*BAND_COLUMNS)


BUILD_BANDS_SQL = with_build_ctes("SELECT * FROM bands")


def band_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inclusive range of active years for each band with a start year."""
    return lifespan.presence(Build.read(spark, data_dir).lazy_profiles)


BAND_PRESENCE_SQL = with_build_ctes(
    "SELECT mbid, y0, y_presence_end FROM bands WHERE y0 IS NOT NULL"
)


def sort_band_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each band's genres by votes; position 0 is its top genre."""
    sorted_df = genres.sort_genres(load_accepted_artists(spark, data_dir))
    exploded_df = sorted_df.selectExpr(
        "mbid", "posexplode_outer(genres) AS (position, g)"
    ).dropna()
    return exploded_df.selectExpr(
        "mbid", "position", "g.mbid AS genre_mbid", "g.name", "g.votes"
    )


SORT_BAND_GENRES_SQL = with_build_ctes("SELECT * FROM band_genres")


def build_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each genre with the percentage of its credits dropped by the single-credit rule."""
    build = _create_uncorrected_build(spark, data_dir)
    return genres.build_genres(build.lazy_profiles, build.params)


BUILD_GENRES_SQL = with_build_ctes("SELECT * FROM genres")


def genre_exclusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the genres and band-genre pairs excluded from the density table."""
    return genres.count_exclusions(build_genres(spark, data_dir))


GENRE_EXCLUSION_COUNTS_SQL = with_build_ctes("""
SELECT count(DISTINCT genre_mbid) AS genres, count(*) AS band_genre_pairs
FROM band_genres JOIN genres USING (genre_mbid) WHERE NOT density_eligible""")


def genre_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active groups per eligible genre and year."""
    build = Build.read(spark, data_dir)
    return genres.compute_genre_density(
        genres.aggregate_genre_spans(build.lazy_profiles), build.params
    )


GENRE_DENSITY_SQL = with_build_ctes("SELECT * FROM density")


def build_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bands eligible for the timeline, with a contiguous index in display order."""
    return Build.read(spark, data_dir).timeline


BUILD_TIMELINE_SQL = with_build_ctes("SELECT * FROM timeline")


def build_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List band memberships with their start and end years."""
    return lineage.build_members(load_accepted_artists(spark, data_dir))


BUILD_MEMBERS_SQL = with_build_ctes("SELECT * FROM members")


def band_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges from older to newer timeline bands that share musicians."""
    return Build.read(spark, data_dir).lineage


BAND_LINEAGE_SQL = with_build_ctes("SELECT * FROM lineage")


def encode_timeline_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each timeline band's genres as indices into the sorted genre vocabulary."""
    build = Build.read(spark, data_dir)
    return timeline.encode_genres(build.timeline, build.bands, build.genres)


ENCODE_TIMELINE_GENRES_SQL = with_build_ctes("""
SELECT i, position, genre_code FROM timeline JOIN band_genres USING (mbid) JOIN (
    SELECT genre_mbid, (rank() OVER (ORDER BY genre_mbid) - 1)::INTEGER AS genre_code FROM genres
) USING (genre_mbid)""")


def timeline_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each timeline band's name and genre code offsets in the concatenated export."""
    build = Build.read(spark, data_dir)
    return timeline.timeline_offsets(build.timeline, build.bands)


TIMELINE_OFFSETS_SQL = with_build_ctes("""
SELECT i, (sum(n_bytes) OVER w - n_bytes)::BIGINT AS name_start,
       (sum(n_bytes) OVER w)::BIGINT AS name_stop,
       (sum(n_slots) OVER w - n_slots)::BIGINT AS genre_start,
       (sum(n_slots) OVER w)::BIGINT AS genre_stop
FROM (
    SELECT i, strlen(ifnull(t.name, '')) + 1 AS n_bytes, count(*) AS n_slots
    FROM timeline t JOIN band_genres USING (mbid) GROUP BY ALL)
WINDOW w AS (ORDER BY i)""")
