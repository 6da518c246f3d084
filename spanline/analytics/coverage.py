"""Coverage gaps in the density table: untagged groups, excluded genres, incomplete recent years."""

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.operators.frames import create_literal_df, sum_by, union_all
from spanline.operators.genres import band_genres
from spanline.operators.lifespan import is_dated_group
from spanline.operators.skew import skew_join
from spanline.params import GROUP, BuildParams
from spanline.storage.scratch import stage

# Start years of the eras used to bucket bands by formation year.
ERA_STARTS = (1967, 1980, 2000, 2015, 2023)


def _explode_years(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    counts = intervals.groupBy(*intervals.columns).count()
    return counts.withColumn(
        "year", F.explode(F.sequence(F.col(start_col).cast("bigint"), end_col))
    )


def _count_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def compute_untagged_share_by_era(
    bands: DataFrame, params: BuildParams, era_starts: Sequence[int] = ERA_STARTS
) -> DataFrame:
    """Return the share of groups without any genre, by formation era."""
    era = F.when(F.isnull("y0"), "unknown")
    for start, next_start in pairwise(
        [params.min_year, *era_starts, params.dump_year + 1]
    ):
        era = era.when(F.col("y0") < next_start, f"{start}-{next_start - 1}")
    counts = (
        bands.where(F.col("type") == GROUP)
        .groupBy(era.alias("era"))
        .agg(
            F.count("*").alias("n_groups"),
            F.count_if(F.size("genres") == 0).alias("n_untagged"),
        )
    )
    return counts.withColumn(
        "untagged_pct", F.col("n_untagged") * 100.0 / F.col("n_groups")
    )


def compute_exclusion_impact(bands: DataFrame, genres: DataFrame) -> DataFrame:
    """Count tagged groups by whether ``all``, ``some`` or ``none`` of their genres are eligible."""
    group_genres = band_genres(bands.where(F.col("type") == GROUP), "mbid", "y0")
    per_group = (
        skew_join(
            group_genres, genres.select("genre_mbid", "density_eligible"), "genre_mbid"
        )
        .groupBy("mbid", "y0")
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if("density_eligible").alias("n_kept"),
        )
    )
    counts = per_group.selectExpr(
        "CASE n_kept WHEN n_listed THEN 'all' WHEN 0 THEN 'none' ELSE 'some' END AS kept",
        "1 AS n_groups",
        "int(y0 IS NOT NULL) AS n_dated",
        "n_listed - n_kept AS n_pairs_lost",
    )
    return sum_by(counts, "kept", ["all", "some", "none"])


def sweep_eligibility_thresholds(
    bands: DataFrame,
    genres: DataFrame,
    drop_limits: Sequence[int] = (30, 40, 50, 60, 70, 80, 90),
    min_credits: Sequence[int] = (1, 50, 200, 1000, 10000),
) -> DataFrame:
    """Report what the genre eligibility filter would exclude for each pair of thresholds.

    A group loses all its genres exactly when its minimum drop rate and minimum sample size both
    reach the thresholds. Aggregating to those two values lets one pass evaluate the whole grid.
    """
    genre_stats = genres.selectExpr(
        "genre_mbid",
        "coalesce(multi_artist_drop_pct, double('-inf')) AS rate",
        "n_candidate_credits AS sample",
        "n_bands",
    )
    group_counts = (
        skew_join(
            band_genres(bands.where(is_dated_group()), "mbid"),
            genre_stats,
            "genre_mbid",
        )
        .groupBy("mbid")
        .agg(F.min("rate").alias("rate"), F.min("sample").alias("sample"))
        .groupBy("rate", "sample")
        .agg(F.count("*").alias("n_groups_lost"))
    )
    genre_counts = genre_stats.selectExpr(
        "rate", "sample", "1 AS n_genres", "n_bands AS band_genre_pairs"
    )
    candidates = union_all([genre_counts, group_counts])
    excluded = (
        candidates.withColumn("drop_limit", F.explode(F.lit(list(drop_limits))))
        .withColumn("min_credits", F.explode(F.lit(list(min_credits))))
        .where("rate >= drop_limit AND sample >= min_credits")
    )
    threshold_grid = create_literal_df(
        bands.sparkSession,
        (
            {"drop_limit": limit, "min_credits": n}
            for limit, n in product(drop_limits, min_credits)
        ),
        "drop_limit int, min_credits int",
    )
    metric_cols = ("n_genres", "band_genre_pairs", "n_groups_lost")
    return (
        union_all([excluded, threshold_grid])
        .groupBy(*threshold_grid.columns)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols))
    )


def compute_yearly_totals(timeline: DataFrame, density: DataFrame) -> DataFrame:
    """Compare each year's distinct active bands with its total density (band-genre pairs)."""
    active_counts = (
        _explode_years(timeline.select("y0", "y1"), "y0", "y1")
        .groupBy("year")
        .agg(
            F.sum("count").alias("active_bands"),
            _count_where(F.col("year") == F.col("y0")).alias("n_formed"),
        )
    )
    density_totals = density.groupBy("year").agg(
        F.sum("present").alias("density_total"), F.count("*").alias("n_genres")
    )
    return active_counts.join(density_totals, "year").select(
        "year", "active_bands", "density_total", "n_genres", "n_formed"
    )


def find_genre_peaks(density: DataFrame) -> DataFrame:
    """Return each genre's peak, the first year it is reached, and the median of all peaks."""
    peaks = density.groupBy("genre_mbid").agg(
        F.max("present").alias("peak"),
        F.max_by("year", F.struct("present", -F.col("year"))).alias("peak_year"),
        F.count("*").alias("n_years"),
    )
    peaks = stage(peaks, "peaks")
    return peaks.withColumn("median_peak", peaks.agg(F.median("peak")).scalar())


def estimate_density_completeness(
    bands: DataFrame, density: DataFrame, params: BuildParams, grace_years: int = 10
) -> DataFrame:
    """Estimate how complete each year's total density is, relative to the peak year.

    Recent years are undercounted for two reasons: new groups are not tagged yet, and an active
    group's presence stops at its latest album. Density is therefore divided by the estimated
    number of active groups, tagged or not. A group not known to have ended is assumed active for
    ``grace_years`` after its last recorded activity. ``completeness`` is that ratio divided by
    the ratio in the peak year.
    """
    is_open_ended = F.expr("y_end_declared IS NULL AND ended IS NOT TRUE")
    estimated_end = F.col("y_presence_end") + F.when(
        is_open_ended, grace_years
    ).otherwise(0)
    intervals = bands.where(is_dated_group()).select(
        "y0", F.least(estimated_end, F.lit(params.dump_year)).alias("believed_end")
    )
    active_counts = _explode_years(intervals, "y0", "believed_end").select(
        "year", "count"
    )
    yearly_totals = (
        union_all([active_counts, density.select("year", "present")])
        .groupBy("year")
        .agg(
            F.coalesce(F.sum("present"), F.lit(0)).alias("density_total"),
            F.sum("count").alias("groups_alive"),
        )
    )
    ratio = F.col("density_total") / F.col("groups_alive")
    # An unpartitioned window is safe here because there is only one row per year.
    peak_window = Window.orderBy(F.desc("density_total"), F.desc("year"))
    return yearly_totals.withColumns(
        {
            "peak_year": F.first("year").over(peak_window),
            "completeness": F.try_divide(ratio, F.first(ratio).over(peak_window)),
        }
    )


def find_density_cutoff_year(
    completeness: DataFrame, min_completeness: float = 0.9
) -> DataFrame:
    """Return the last year up to which every year since the peak meets ``min_completeness``.

    A real decline in active groups does not lower completeness, so those years are kept.
    """
    is_past_cutoff = F.bool_or(F.col("completeness") < min_completeness).over(
        Window.partitionBy("peak_year").orderBy("year")
    )
    since_peak = completeness.where("year >= peak_year AND completeness IS NOT NULL")
    return (
        since_peak.withColumn("comparable_year", F.when(~is_past_cutoff, F.col("year")))
        .groupBy("peak_year")
        .agg(
            F.max("comparable_year").alias("cutoff_year"),
            F.max("density_total").alias("density_at_peak"),
            F.max_by("density_total", "comparable_year").alias("density_at_cutoff"),
            F.max_by("completeness", "comparable_year").alias("completeness_at_cutoff"),
            F.count_if(F.isnull("comparable_year")).alias("n_years_cut"),
        )
        .select("cutoff_year", "peak_year", F.expr("* EXCEPT (cutoff_year, peak_year)"))
    )
