"""Data quality reports on lifespan date sources and on releases excluded by the album rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanline.operators.bands import build_band_profiles
from spanline.operators.frames import sum_by
from spanline.operators.lifespan import is_dated_group
from spanline.operators.releases import enrich_releases
from spanline.operators.skew import skew_join
from spanline.params import GROUP, BuildParams
from spanline.storage.scratch import stage


def _get_single_artist_credits(releases: DataFrame, params: BuildParams) -> DataFrame:
    single_artist = enrich_releases(releases, params).where(
        "in_window AND size(credits) = 1"
    )
    return single_artist.select(
        F.get("credits", 0).alias("mbid"), "y", "secondary", "extra_type"
    )


def count_bands_by_date_source(bands: DataFrame) -> DataFrame:
    """Count bands by the ``source`` of each lifespan endpoint (``edge``); null means unknown."""
    endpoints = bands.selectExpr(
        "stack(2, 'y0', y0_source, 'y_end', y_end_source) AS (edge, source)"
    )
    counts = endpoints.groupBy("edge", "source").agg(F.count("*").alias("n_bands"))
    n_total = F.sum("n_bands").over(Window.partitionBy("edge"))
    return counts.withColumn("share", F.col("n_bands") / n_total)


def profile_unknown_end_dates(bands: DataFrame) -> DataFrame:
    """Count tagged, dated groups and those present for only one year, by end source and status."""
    tagged_groups = bands.where(is_dated_group() & (F.size("genres") > 0))
    return tagged_groups.groupBy(
        "y_end_source", F.coalesce("ended", F.lit(False)).alias("ended")
    ).agg(
        F.count("*").alias("n_groups"),
        F.count_if(F.col("y_presence_end") == F.col("y0")).alias("n_one_year"),
    )


def demo_lead_time(
    artists: DataFrame, releases: DataFrame, params: BuildParams
) -> DataFrame:
    """Summarise in one row how often and by how long a first demo precedes a first studio album."""
    is_studio = F.coalesce(F.array_size("secondary"), F.lit(0)) == 0
    first_demo_year = F.min(F.when(F.array_contains("secondary", "Demo"), F.col("y")))
    first_studio_year = F.min(F.when(is_studio, F.col("y")))
    lead_years = (first_studio_year - first_demo_year).alias("lead")
    lead_times = (
        _get_single_artist_credits(releases, params).groupBy("mbid").agg(lead_years)
    )
    # An exact median is cheap here: it keeps one counter per distinct year difference.
    return lead_times.join(artists, "mbid", "left_semi").selectExpr(
        "count(lead) AS n_both",
        "count_if(lead > 0) AS n_demo_first",
        "median(if(lead > 0, lead, NULL)) AS median_years",
    )


def late_live_bands(
    artists: DataFrame, releases: DataFrame, params: BuildParams, gap: int = 20
) -> DataFrame:
    """List the bands with a live release more than ``gap`` years after their last album."""
    per_year = (
        _get_single_artist_credits(releases, params)
        .groupBy("mbid", "y")
        .agg(
            F.bool_or(~F.col("extra_type")).alias("has_album"),
            F.count_if(F.array_contains("secondary", "Live")).alias("n_live"),
        )
    )
    last_album_year = F.max(F.when(F.col("has_album"), F.col("y"))).over(
        Window.partitionBy("mbid")
    )
    return (
        per_year.withColumn("y_last_album", last_album_year)
        .where((F.col("n_live") > 0) & (F.col("y") - F.col("y_last_album") > gap))
        .groupBy("mbid", "y_last_album")
        .agg(F.max("y").alias("y_last_live"), F.sum("n_live").alias("n_late"))
        .join(artists, "mbid", "left_semi")
    )


def bands_without_album(
    artists: DataFrame, releases: DataFrame, params: BuildParams
) -> DataFrame:
    """Count bands with no album and bands with no credits, by type and overall (``all``)."""
    credits = enrich_releases(releases, params).selectExpr(
        "explode(credits) AS mbid",
        "in_window AND NOT extra_type AND size(credits) = 1 AS is_album",
    )
    credited_artists = credits.groupBy("mbid").agg(
        F.bool_or("is_album").alias("has_album")
    )
    counts = artists.join(credited_artists, "mbid", "left").selectExpr(
        "explode(array(type, 'all')) AS type",
        "1 AS n_bands",
        "int(has_album IS NOT TRUE) AS n_without_album",
        "int(has_album IS NULL) AS n_uncredited",
    )
    return sum_by(counts, "type", ["all"])


def album_rule_losses(
    artists: DataFrame, releases: DataFrame, params: BuildParams
) -> DataFrame:
    """Count releases by decade and by the first album rule they fail, if any."""
    classified = enrich_releases(releases, params).selectExpr(
        "if(in_window, y - y % 10, NULL) AS decade",
        """CASE WHEN y IS NULL THEN 'no_year'
                WHEN NOT in_window THEN 'out_of_window'
                WHEN extra_type THEN 'secondary_type'
                WHEN size(credits) = 0 THEN 'no_credit'
                WHEN size(credits) > 1 THEN 'several_credits' END AS loss""",
        "credits",
    )
    artist_id = F.when(F.isnull("loss"), F.get("credits", 0)).alias("mbid")
    counts = classified.groupBy("decade", "loss", artist_id).count()
    outcome = F.expr("coalesce(loss, if(is_band, 'album', 'not_a_band'))").alias(
        "outcome"
    )
    return (
        counts.join(artists.selectExpr("mbid", "true AS is_band"), "mbid", "left")
        .groupBy("decade", outcome)
        .agg(F.sum("count").alias("n_releases"))
    )


def find_outlier_last_albums(
    bands: DataFrame, credits: DataFrame, gap: int = 15
) -> DataFrame:
    """List groups whose end is inferred from a single album over ``gap`` years after all others.

    Such an album is probably a reissue. ``credits`` holds the credits of the album candidates.
    """
    per_year = credits.where("NOT multi").groupBy("mbid", "y").count()
    # The collected list is bounded at one entry per year, regardless of a band's album count.
    years = F.sort_array(F.collect_list(F.struct("y", "count")), asc=False)
    album_history = per_year.groupBy("mbid").agg(
        F.sum("count").alias("n_albums"), years.alias("years")
    )
    gaps = album_history.selectExpr(
        "mbid",
        "n_albums",
        "get(years, if(years[0].count > 1, 0, 1)).y AS y_previous",
        "years[0].y AS y_last",
    ).withColumn("gap", F.col("y_last") - F.col("y_previous"))
    inferred_ends = bands.where(
        (F.col("type") == GROUP) & (F.col("y_end_source") == "last_album")
    )
    return gaps.where(F.col("gap") > gap).join(inferred_ends, "mbid", "left_semi")


def compute_correction_effects(
    artists: DataFrame, credits: DataFrame, corrections: DataFrame, params: BuildParams
) -> DataFrame:
    """Compare each corrected band's start and end years before and after its corrections.

    Corrections with no ``effect`` should be removed to keep the list short: either the source
    data has since been fixed, or the corrected value is itself discarded.
    """
    corrected_ids = corrections.select("mbid").distinct()
    artists = stage(artists.join(corrected_ids, "mbid", "left_semi"), "corrected")
    credits = skew_join(credits, corrected_ids, "mbid", "left_semi")
    before, after = (
        build_band_profiles(artists, credits, applied_corrections, params).selectExpr(
            "mbid", f"struct(y0, y0_source, y_end, y_end_source) AS {alias}"
        )
        for alias, applied_corrections in {"before": None, "after": corrections}.items()
    )
    return before.join(after, "mbid").selectExpr(
        "mbid",
        "before.y0 AS y0_before",
        "after.y0 AS y0_after",
        "before.y_end AS y_end_before",
        "after.y_end AS y_end_after",
        """CASE WHEN before = after THEN 'none'
                WHEN before.y0 <=> after.y0 AND before.y_end <=> after.y_end THEN 'source'
                ELSE 'years' END AS effect""",
    )
