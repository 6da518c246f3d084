"""Build denormalized band profiles, with one row per band."""

from pyspark.sql import DataFrame

from spanline.functions.ids import pack_ids, unpack_ids
from spanline.operators.corrections import apply_corrections
from spanline.operators.genres import sort_genres
from spanline.operators.lifespan import (
    DATE_ANOMALIES,
    REJECTED_INFERENCES,
    clean_dates,
    resolve_lifespan,
)
from spanline.operators.releases import aggregate_artist_activity
from spanline.params import BuildParams

# Scalar columns of the output bands table, which also has the array column ``genres``.
BAND_COLUMNS = (
    "mbid",
    "name",
    "type",
    "y0_declared",
    "y_end_declared",
    "ended",
    "country",
    "begin_area",
    "y_first_album",
    "y_last_album",
    "y0",
    "y0_source",
    "y_end",
    "y_end_source",
    "y_presence_end",
)


def build_band_profiles(
    artists: DataFrame,
    credits: DataFrame,
    corrections: DataFrame | None,
    params: BuildParams,
) -> DataFrame:
    """Build one profile per accepted artist, with or without dates, using candidate ``credits``.

    In addition to the output columns, a profile includes the band's member list, credit counts and
    data quality flags, so downstream tables can be derived from it without rereading the releases.
    All three inputs are hash-partitioned on the band id for the joins.
    """
    if corrections is not None:
        artists = apply_corrections(artists, corrections)
    with_activity = sort_genres(artists).join(
        aggregate_artist_activity(credits), "mbid", "left"
    )
    return resolve_lifespan(clean_dates(with_activity, params), params).selectExpr(
        *BAND_COLUMNS,
        "genres",
        "members",
        "coalesce(n_albums, 0) AS n_albums",
        "coalesce(n_albums + n_shared_credits, 0) AS n_credits",
        "coalesce(n_shared_credits, 0) AS n_shared_credits",
        *DATE_ANOMALIES,
        *REJECTED_INFERENCES,
    )


def build_band_profiles_from_stored(
    artists: DataFrame,
    credits: DataFrame,
    corrections: DataFrame | None,
    params: BuildParams,
) -> DataFrame:
    """Run :func:`build_band_profiles` on stored tables.

    They have no partitioning to preserve, so the packed id is used as the join key.
    """
    if corrections is not None:
        corrections = pack_ids(corrections, "mbid")
    artists = pack_ids(artists, "mbid")
    credits = pack_ids(credits, "mbid").hint("merge")
    return unpack_ids(
        build_band_profiles(artists, credits, corrections, params), "mbid"
    )
