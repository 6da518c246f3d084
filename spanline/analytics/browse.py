"""Queries for the timeline view: top-N rankings, name search and lifespan overlap counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanline.functions.expressions import evaluate_once
from spanline.functions.text import fold_case_and_accents
from spanline.operators.skew import skew_join
from spanline.params import BuildParams
from spanline.storage.scratch import stage

_ANCHOR_BYTES = 4


def rank_top_bands_by_window(
    timeline: DataFrame, params: BuildParams, width: int = 30, n_shown: int = 300
) -> DataFrame:
    """Return the top ``n_shown`` active bands by album count in each ``width``-year window.

    Bands active in the same range of windows have the same relative order in all of them, so
    each range is pruned to its top N. Ranges are first split at multiples of ``width``, which
    leaves few distinct ones. This bounds the rows exploded into windows at any input size.
    """
    ranges = timeline.select(
        "i",
        "mbid",
        "n_albums",
        F.greatest(F.col("y0") - (width - 1), F.lit(params.min_year)).alias("first"),
        F.least(F.col("y1"), F.lit(params.dump_year - (width - 1))).alias("last"),
    ).where("first <= last")
    split_ranges = ranges.selectExpr(
        "*", f"explode(sequence(first - first % {width}, last, {width})) AS block"
    ).withColumns(
        {
            "first": F.greatest("first", "block"),
            "last": F.least("last", F.col("block") + width - 1),
        }
    )
    window_start = F.explode(F.sequence("first", "last"))

    def keep_top_n(bands: DataFrame, *keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("n_albums"), "i")
        )
        return bands.withColumn("rank", rank).where(F.col("rank") <= n_shown)

    top_bands = keep_top_n(
        keep_top_n(split_ranges, "first", "last").withColumn("y_from", window_start),
        "y_from",
    )
    hidden_counts = (
        ranges.groupBy("first", "last")
        .count()
        .withColumn("y_from", window_start)
        .groupBy("y_from")
        .agg(F.greatest(F.sum("count") - n_shown, F.lit(0)).alias("n_hidden"))
    )
    return top_bands.select("y_from", "rank", "i", "mbid", "n_albums").join(
        hidden_counts, "y_from"
    )


def search_names(timeline: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``term_id`` and the timeline row of each band whose name contains a search term.

    Matching is case- and accent-insensitive, with no wildcards. Candidates come from an equi-join
    of each term's prefix (four bytes, or one byte for shorter terms) with the byte n-grams of
    each name. Each candidate is then verified against the full term.
    """
    normalised_terms = terms.select(
        "term_id",
        evaluate_once(F.trim(fold_case_and_accents("term")).cast("binary")).alias(
            "needle"
        ),
    )
    join_key = F.expr(
        f"substr(needle, 1, if(length(needle) < {_ANCHOR_BYTES}, 1, {_ANCHOR_BYTES}))"
    )
    keyed_terms = normalised_terms.where("length(needle) > 0").withColumn(
        "anchor", join_key
    )
    name_ngrams = (
        timeline.select(
            "*",
            evaluate_once(fold_case_and_accents("name").cast("binary")).alias(
                "haystack"
            ),
        )
        .where("length(haystack) > 0")
        .selectExpr("*", "explode(sequence(1, length(haystack))) AS start")
        .selectExpr("*", f"explode(array(1, {_ANCHOR_BYTES})) AS n_bytes")
        .selectExpr("*", "substr(haystack, start, n_bytes) AS anchor")
    )
    candidates = skew_join(name_ngrams, stage(keyed_terms, "terms"), "anchor")
    matches = candidates.where("substr(haystack, start, length(needle)) = needle")
    return matches.select("term_id", *timeline.columns).distinct()


def find_duplicate_names(timeline: DataFrame) -> DataFrame:
    """Return the bands that share their exact name with another, adding ``n_same_name``."""
    name_counts = timeline.groupBy("name").agg(F.count("*").alias("n_same_name"))
    return skew_join(
        timeline, name_counts.where("name IS NOT NULL AND n_same_name > 1"), "name"
    )


def _count_overlaps(bands: DataFrame, partition_col: str) -> DataFrame:
    intervals = bands.groupBy(partition_col, "y0", "y1").count()
    endpoints = intervals.selectExpr(
        "*", "stack(2, y0, true, y1, false) AS (year, is_start)"
    )
    year_window = Window.partitionBy(partition_col).orderBy("year")
    preceding_window = year_window.rangeBetween(Window.unboundedPreceding, -1)
    cumulative_window = year_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_starts = F.expr("if(is_start, count, 0)")
    n_ends = F.expr("if(is_start, 0, count)")
    running_totals = endpoints.withColumn(
        "year", F.col("year").cast("int")
    ).withColumns(
        {
            "ended_earlier": F.coalesce(F.sum(n_ends).over(preceding_window), F.lit(0)),
            "started_by_now": F.sum(n_starts).over(cumulative_window),
            "n_bands": F.sum(n_starts).over(full_window),
        }
    )
    n_before = F.min("ended_earlier")
    n_started_by_end = F.max("started_by_now")
    return running_totals.groupBy(partition_col, "y0", "y1").agg(
        n_before.alias("n_before"),
        (n_started_by_end - n_before - 1).alias("n_alongside"),
        (F.max("n_bands") - n_started_by_end).alias("n_after"),
    )


def count_contemporaries(timeline: DataFrame) -> DataFrame:
    """Count the bands whose lifespans precede, overlap and follow each band's.

    ``timeline`` must include each band's top ``genre_mbid``. To avoid pairwise comparisons, counts
    are computed once per distinct interval from running totals of starts and ends by year.
    """
    bands = stage(timeline.select("i", "y0", "y1", "genre_mbid"), "spans")
    overall_counts = _count_overlaps(bands.withColumn("all", F.lit(True)), "all").drop(
        "all"
    )
    genre_counts = _count_overlaps(bands, "genre_mbid").selectExpr(
        "genre_mbid", "y0", "y1", "n_alongside AS n_alongside_same_genre"
    )
    joined = skew_join(
        skew_join(bands, overall_counts, ["y0", "y1"]),
        genre_counts,
        ["genre_mbid", "y0", "y1"],
    )
    return joined.select(
        "i", "n_before", "n_alongside", "n_after", "n_alongside_same_genre"
    )
