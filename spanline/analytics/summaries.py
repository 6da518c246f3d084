"""Non-additive per-genre aggregates: distinct counts and quantiles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanline.operators.genres import band_genres
from spanline.operators.lifespan import is_dated_group
from spanline.operators.lineage import musician_ids

# 2^14 registers give a standard error of about 0.8 percent, and small sets are nearly exact.
_LOG2_REGISTERS = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9}


def approx_musicians_per_genre(profiles: DataFrame) -> DataFrame:
    """Estimate distinct musicians per genre and formation decade; null keys mark rollup totals.

    One HyperLogLog sketch is built per genre and decade, then merged to compute the totals.
    """
    dated_profiles = profiles.where("y0 IS NOT NULL").select(
        "genres", F.expr("y0 - y0 % 10 AS decade"), musician_ids().alias("musicians")
    )
    sketches = (
        band_genres(dated_profiles, "decade", "musicians")
        .select("genre_mbid", "decade", F.explode("musicians").alias("person"))
        .groupBy("genre_mbid", "decade")
        .agg(F.hll_sketch_agg(F.xxhash64("person"), _LOG2_REGISTERS).alias("sketch"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_musicians")
    return sketches.cube("genre_mbid", "decade").agg(estimate)


def compute_lifespan_quantiles(
    bands: DataFrame, genres: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return quantiles of group lifespan in years, by eligible genre and end-year source.

    Lifespans are small integers, so a histogram is smaller than a quantile sketch,
    equally mergeable, and exact.
    """
    group_keys = ["genre_mbid", "y_end_source"]
    ended_bands = bands.where(is_dated_group() & F.isnotnull("y_end"))
    histogram = (
        band_genres(ended_bands, "y_end_source", "y_end - y0 + 1 AS lifespan")
        .groupBy(*group_keys, "lifespan")
        .count()
        .join(genres.where("density_eligible"), "genre_mbid", "left_semi")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("lifespan")
    )
    n_bands = F.sum("count").over(Window.partitionBy(*group_keys))
    cumulative = histogram.withColumn("share", running_count / n_bands)
    quantile_columns = [
        F.min(F.when(F.col("share") >= q, F.col("lifespan"))).alias(name)
        for name, q in quantiles.items()
    ]
    return cumulative.groupBy(*group_keys).agg(
        F.sum("count").alias("n_bands"), *quantile_columns
    )
