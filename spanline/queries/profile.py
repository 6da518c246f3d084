"""Data profiling queries for catalogue coverage, excluded data and density reliability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.analytics import coverage, evidence, summaries
from spanline.operators.lifespan import count_date_issues
from spanline.operators.releases import explode_candidate_credits
from spanline.params import DEFAULT_PARAMS
from spanline.plans.build import Build
from spanline.plans.inputs import load_accepted_artists, load_accepted_releases
from spanline.queries.shared_sql import (
    BUILD_CTES,
    UNCORRECTED_BUILD_CTES,
    with_build_ctes,
    compose_sql,
)
from spanline.queries.tables import genre_density


def _load_accepted_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_accepted_artists(spark, data_dir), load_accepted_releases(
        spark, data_dir
    )


def neutralisation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid dates set to null and rejected album-based date inferences."""
    return count_date_issues(Build.read(spark, data_dir).lazy_profiles)


LOSS_COUNTERS_SELECT = """
UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM (
    SELECT c.* EXCLUDE (mbid, y0_declared, y_end_declared),
           (y0 IS NULL AND y_first_album > y_end) IS TRUE AS first_album_after_declared_end,
           y_end IS NULL AND y_last_album IS NOT NULL AS last_album_before_declared_begin,
           y_first_album IS NOT NULL AND begin_below_min_year
               AS first_album_with_begin_below_min_year
    FROM bands JOIN cleaned c USING (mbid)
)) ON COLUMNS(*) INTO NAME counter VALUE n_bands"""

NEUTRALISATION_COUNTS_SQL = with_build_ctes(LOSS_COUNTERS_SELECT)


def provenance_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bands by the source of their start and end years."""
    return evidence.count_bands_by_date_source(
        Build.read(spark, data_dir).lazy_profiles
    )


PROVENANCE_BREAKDOWN_SQL = with_build_ctes("""
SELECT edge, source, count(*) AS n_bands, count(*) / (SELECT count(*) FROM bands) AS share
FROM (
    SELECT unnest(['y0', 'y_end']) AS edge, unnest([y0_source, y_end_source]) AS source FROM bands)
GROUP BY edge, source""")


def unknown_end_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count groups with a one-year lifespan, separating known end years from missing ones."""
    return evidence.profile_unknown_end_dates(Build.read(spark, data_dir).lazy_profiles)


UNKNOWN_END_PROFILE_SQL = with_build_ctes("""
SELECT y_end_source, ended IS TRUE AS ended, count(*) AS n_groups,
       count(*) FILTER (y_presence_end = y0) AS n_one_year
FROM bands SEMI JOIN group_years USING (mbid) GROUP BY 1, 2""")


def demo_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how many years a first demo precedes a first studio album."""
    return evidence.demo_lead_time(
        *_load_accepted_inputs(spark, data_dir), DEFAULT_PARAMS
    )


DEMO_LEAD_TIME_SQL = with_build_ctes(
    """
SELECT count(years) AS n_both, count(*) FILTER (years > 0) AS n_demo_first,
       median(years::DOUBLE) FILTER (years > 0) AS median_years
FROM (
    SELECT min(y) FILTER (len(secondary) = 0) - min(y) FILTER ('Demo' IN secondary) AS years
    FROM described JOIN artists ON credits = [mbid] WHERE y BETWEEN 1850 AND 2026 GROUP BY mbid)"""
)


def late_live_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bands with a live release more than twenty years after their last album."""
    return evidence.late_live_bands(
        *_load_accepted_inputs(spark, data_dir), DEFAULT_PARAMS
    )


LATE_LIVE_BANDS_SQL = with_build_ctes("""
SELECT mbid, y_last_album, max(y) AS y_last_live, count(*) AS n_late
FROM described JOIN album_years ON credits = [mbid]
WHERE 'Live' IN secondary AND y BETWEEN y_last_album + 21 AND 2026 GROUP BY ALL""")


def bands_without_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bands for which no release passes the album rules."""
    return evidence.bands_without_album(
        *_load_accepted_inputs(spark, data_dir), DEFAULT_PARAMS
    )


BANDS_WITHOUT_ALBUM_SQL = with_build_ctes("""
SELECT ifnull(type, 'all') AS type, count(*) AS n_bands,
       count(*) - count(y_first_album) AS n_without_album, count(*) - count(credit) AS n_uncredited
FROM bands LEFT JOIN (SELECT DISTINCT unnest(credits) AS credit FROM described) ON credit = mbid
GROUP BY ROLLUP (bands.type)""")


def album_rule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all releases by decade and by the album rule, if any, that excluded them."""
    return evidence.album_rule_losses(
        *_load_accepted_inputs(spark, data_dir), DEFAULT_PARAMS
    )


ALBUM_RULE_LOSSES_SQL = with_build_ctes("""
SELECT if(y BETWEEN 1850 AND 2026, y // 10 * 10, NULL) AS decade, outcome, count(*) AS n_releases
FROM (
    SELECT y, CASE WHEN rg_mbid IN (SELECT rg_mbid FROM albums) THEN 'album'
                   WHEN y IS NULL THEN 'no_year'
                   WHEN y NOT BETWEEN 1850 AND 2026 THEN 'out_of_window'
                   WHEN NOT plain THEN 'secondary_type'
                   WHEN len(credits) = 0 THEN 'no_credit'
                   WHEN len(credits) = 1 THEN 'not_a_band'
                   ELSE 'several_credits' END AS outcome
    FROM described)
GROUP BY ALL""")


def isolated_last_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups whose end year is inferred from an outlier album released long after the rest."""
    build = Build.read(spark, data_dir)
    credits_df = explode_candidate_credits(build.candidates)
    outliers_df = evidence.find_outlier_last_albums(build.lazy_profiles, credits_df)
    return outliers_df.withColumn("over_25", F.col("gap") > 25)


ISOLATED_LAST_ALBUM_SQL = with_build_ctes(
    """
SELECT mbid, len(years) AS n_albums, years[-2] AS y_previous, years[-1] AS y_last,
       y_last - y_previous AS gap, gap > 25 AS over_25
FROM (SELECT band_mbid AS mbid, list(y ORDER BY y) AS years FROM albums GROUP BY 1)
JOIN bands USING (mbid) WHERE type = 'Group' AND y_end_source = 'last_album' AND gap > 15"""
)


def correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each corrected band before and after correction, to find obsolete corrections."""
    build = Build.read(spark, data_dir)
    credits_df = explode_candidate_credits(build.candidates)
    return evidence.compute_correction_effects(
        build.artists, credits_df, build.corrections, build.params
    )


CORRECTION_EFFECTS_SQL = compose_sql(
    BUILD_CTES,
    UNCORRECTED_BUILD_CTES,
    select="""
SELECT mbid, p.y0 AS y0_before, b.y0 AS y0_after, p.y_end AS y_end_before, b.y_end AS y_end_after,
       CASE WHEN [p.y0, p.y_end] IS DISTINCT FROM [b.y0, b.y_end] THEN 'years'
            WHEN p IS DISTINCT FROM b THEN 'source' ELSE 'none' END AS effect
FROM plain_bands p JOIN bands b USING (mbid) SEMI JOIN corrections USING (mbid)""",
)


def untagged_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of groups without any genre by formation era."""
    build = Build.read(spark, data_dir)
    return coverage.compute_untagged_share_by_era(build.lazy_profiles, build.params)


UNTAGGED_BY_ERA_SQL = with_build_ctes("""
SELECT ifnull(label, 'unknown') AS era, count(*) AS n_groups,
       count(*) - count(genre_mbid) AS n_untagged, 100 * n_untagged / n_groups AS untagged_pct
FROM bands LEFT JOIN (SELECT * FROM band_genres WHERE position = 0) USING (mbid)
LEFT JOIN unnest(['1850-1966', '1967-1979', '1980-1999', '2000-2014', '2015-2022', '2023-2026'])
    AS eras(label) ON y0 BETWEEN label[:4]::INTEGER AND label[6:]::INTEGER
WHERE type = 'Group' GROUP BY label""")


def exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the groups that keep all, some or none of their genres after eligibility filtering."""
    build = Build.read(spark, data_dir)
    return coverage.compute_exclusion_impact(build.bands, build.genres)


EXCLUSION_IMPACT_SQL = with_build_ctes("""
SELECT kept, count(mbid) AS n_groups, count(y0) AS n_dated,
       ifnull(sum(lost), 0)::BIGINT AS n_pairs_lost
FROM unnest(['all', 'some', 'none']) AS outcomes(kept) LEFT JOIN (
    SELECT mbid, y0, count(*) FILTER (NOT density_eligible) AS lost,
           CASE lost WHEN 0 THEN 'all' WHEN count(*) THEN 'none' ELSE 'some' END AS kept
    FROM bands JOIN band_genres USING (mbid) JOIN genres USING (genre_mbid)
    WHERE type = 'Group' GROUP BY mbid, y0
) USING (kept) GROUP BY kept""")


def gate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count genre exclusions over a grid of drop-rate limits and minimum sample sizes."""
    build = Build.read(spark, data_dir)
    return coverage.sweep_eligibility_thresholds(build.bands, build.genres)


GATE_THRESHOLD_SWEEP_SQL = with_build_ctes("""
, judged AS (
    SELECT drop_limit, min_credits, genre_mbid, n_bands,
           (multi_artist_drop_pct >= drop_limit AND n_candidate_credits >= min_credits) IS TRUE
               AS cut
    FROM unnest([30, 40, 50, 60, 70, 80, 90]) AS a(drop_limit)
    CROSS JOIN unnest([1, 50, 200, 1000, 10000]) AS b(min_credits) LEFT JOIN genres ON true
), lost AS (
    SELECT drop_limit, min_credits, mbid
    FROM judged JOIN (SELECT DISTINCT mbid, genre_mbid FROM group_years) USING (genre_mbid)
    GROUP BY ALL HAVING bool_and(cut)
)
SELECT drop_limit, min_credits, count(*) FILTER (cut) AS n_genres,
       sum(if(cut, n_bands, 0))::BIGINT AS band_genre_pairs,
       (SELECT count(*) FROM lost
        WHERE lost.drop_limit = j.drop_limit AND lost.min_credits = j.min_credits) AS n_groups_lost
FROM judged j GROUP BY drop_limit, min_credits""")


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's summed genre density with its number of distinct active bands."""
    build = Build.read(spark, data_dir)
    return coverage.compute_yearly_totals(build.timeline_bands, build.density)


YEARLY_TOTALS_SQL = with_build_ctes("""
SELECT year, count(DISTINCT mbid) AS active_bands, count(*) AS density_total,
       count(DISTINCT genre_mbid) AS n_genres, count(DISTINCT mbid) FILTER (y0 = year) AS n_formed
FROM counted JOIN bands USING (mbid) GROUP BY year""")


def genre_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of active groups per genre, and the median peak across genres."""
    return coverage.find_genre_peaks(genre_density(spark, data_dir))


GENRE_PEAKS_SQL = with_build_ctes("""
SELECT genre_mbid, max(present) AS peak, first(year ORDER BY present DESC, year) AS peak_year,
       count(*) AS n_years, median(max(present)::DOUBLE) OVER () AS median_peak
FROM density GROUP BY genre_mbid""")


def density_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how complete each year's total density is, relative to the peak year."""
    build = Build.read(spark, data_dir)
    return coverage.estimate_density_completeness(
        build.bands, build.density, build.params
    )


DENSITY_COMPLETENESS_SQL = with_build_ctes("""
, years AS (
    SELECT year, (SELECT count(*) FROM counted WHERE counted.year = alive.year) AS density_total,
           count(*) AS groups_alive
    FROM (
        SELECT unnest(generate_series(
            y0, y_presence_end + if(y_end_source = 'declared' OR ended, 0, 10))) AS year
        FROM bands WHERE type = 'Group') alive
    WHERE year <= 2026 GROUP BY year
), peak AS (SELECT * FROM years ORDER BY density_total DESC, year DESC LIMIT 1)
SELECT years.*, peak.year AS peak_year,
       (years.density_total / years.groups_alive) / (peak.density_total / peak.groups_alive)
           AS completeness
FROM years, peak""")


def density_cutoff_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year after which the total density is too incomplete to compare."""
    return coverage.find_density_cutoff_year(density_completeness(spark, data_dir))


def approx_musicians_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct musician count per genre and formation decade, with totals."""
    return summaries.approx_musicians_per_genre(
        Build.read(spark, data_dir).lazy_profiles
    )


def approx_lifespan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group lifespan quantiles by genre and end year source (declared or inferred)."""
    build = Build.read(spark, data_dir)
    return summaries.compute_lifespan_quantiles(build.bands, build.genres)


APPROX_LIFESPAN_QUANTILES_SQL = with_build_ctes("""
SELECT genre_mbid, y_end_source, count(*) AS n_bands, quantile_disc(y_end - y0 + 1, 0.25) AS p25,
       quantile_disc(y_end - y0 + 1, 0.5) AS p50, quantile_disc(y_end - y0 + 1, 0.9) AS p90
FROM counted JOIN bands USING (mbid) WHERE year = y_end GROUP BY ALL""")
