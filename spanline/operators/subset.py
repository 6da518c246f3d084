"""Select a consistent subset of a raw extraction."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.operators.skew import skew_join
from spanline.storage.scratch import stage


class Subset(NamedTuple):
    """Complete, unscreened raw rows, plus the requested ids with no matching artist."""

    artists: DataFrame
    releases: DataFrame
    missing: DataFrame


def subset_extraction(
    raw_artists: DataFrame, raw_releases: DataFrame, requested_ids: DataFrame
) -> Subset:
    """Select the artists with a requested ``mbid`` and every release row crediting a requested id.

    Raw rows have no reliable key and duplicates must be preserved, so releases are joined on their
    credit list. Each row is returned once, regardless of how many requested ids it credits.
    """
    ids = stage(requested_ids.select("mbid").dropna().distinct(), "wanted")
    credits = raw_releases.select("artists", F.explode("artists").alias("mbid"))
    credit_lists = (
        skew_join(credits, ids, "mbid", "left_semi").select("artists").distinct()
    )
    releases = skew_join(
        raw_releases, stage(credit_lists, "credit-lists"), "artists", "left_semi"
    )
    return Subset(
        artists=skew_join(raw_artists, ids, "mbid", "left_semi"),
        releases=releases.select(raw_releases.columns),
        missing=ids.join(raw_artists.select("mbid").distinct(), "mbid", "left_anti"),
    )
