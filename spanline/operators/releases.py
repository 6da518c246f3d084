"""Filter releases to album candidates and aggregate them into per-artist activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.dates import parse_year
from spanline.functions.expressions import sql_list
from spanline.functions.ids import pack_ids, unpack_ids
from spanline.operators.skew import fits_broadcast, skew_join
from spanline.params import ALBUM_SECONDARY_TYPES, BuildParams
from spanline.storage.key_filter import KeyBloomFilter
from spanline.storage.scratch import stage


def enrich_releases(releases: DataFrame, params: BuildParams) -> DataFrame:
    """Add the derived columns used by the album rules.

    Adds the year ``y``, an ``in_window`` flag for that year, an ``extra_type`` flag for disallowed
    secondary types such as Live, and the distinct non-null ``credits``.
    """
    # Most releases have no secondary type and one credit; those skip the set operations.
    other_types = f"array_except(secondary, array{sql_list(ALBUM_SECONDARY_TYPES)})"
    distinct_ids = "coalesce(array_except(artists, array(NULL)), array())"
    return releases.withColumn("y", parse_year("release_date")).selectExpr(
        "*",
        f"(y >= {params.min_year} AND y <= {params.dump_year}) IS TRUE AS in_window",
        f"if(size(secondary) > 0, array_max({other_types}) IS NOT NULL, false) AS extra_type",
        f"if(size(artists) = 1 AND get(artists, 0) IS NOT NULL, artists, {distinct_ids}) AS credits",
    )


def filter_candidate_releases(releases: DataFrame, params: BuildParams) -> DataFrame:
    """Keep releases within the year range that have no secondary type except Soundtrack or Demo.

    ``multi`` flags candidates with multiple credited artists, whether or not they are bands.
    """
    candidates = enrich_releases(releases, params).where("in_window AND NOT extra_type")
    return candidates.selectExpr(
        "mbid AS rg_mbid",
        "title",
        "y",
        "array_contains(secondary, 'Soundtrack') IS TRUE AS soundtrack",
        "credits",
        "size(credits) > 1 AS multi",
    )


def explode_candidate_credits(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate and credited artist: ``mbid``, ``y``, ``multi``, ``n`` = 1."""
    return candidates.selectExpr("explode(credits) AS mbid", "y", "multi", "1L AS n")


def aggregate_credits(credits: DataFrame) -> DataFrame:
    """Sum the signed count ``n`` per credit key, leaving at most two rows per artist and year."""
    return (
        credits.groupBy("mbid", "y", "multi").agg(F.sum("n").alias("n")).where("n != 0")
    )


def aggregate_artist_activity(credits: DataFrame) -> DataFrame:
    """Compute each artist's first and last album years, album count and shared credit count.

    Aggregating before any join avoids skew: even an artist credited on most releases has one row.
    """
    return credits.groupBy("mbid").agg(
        F.expr("min(y) FILTER (WHERE NOT multi) AS y_first_album"),
        F.expr("max(y) FILTER (WHERE NOT multi) AS y_last_album"),
        F.expr("sum(if(multi, 0, n)) AS n_albums"),
        F.expr("sum(if(multi, n, 0)) AS n_shared_credits"),
    )


def _filter_to_known_bands(releases: DataFrame, band_ids: DataFrame) -> DataFrame:
    """Keep releases credited to ``band_ids``, shuffling only those that may have an unknown id."""
    key = ["band_mbid"]
    id_cols = ["band_mbid", "rg_mbid"]
    credited_ids = pack_ids(releases.select(key), *key).distinct()
    unknown_ids = stage(
        credited_ids.join(pack_ids(band_ids, *key).hint("merge"), key, "left_anti"),
        "unknown",
    )
    unknown_filter = KeyBloomFilter.of(unpack_ids(unknown_ids, *key), key)
    bloom_matches = pack_ids(unknown_filter.passed(releases, key), *id_cols)
    false_positives = skew_join(
        bloom_matches,
        unknown_ids,
        key,
        "left_anti",
        strategy="merge",
        may_broadcast=False,
    )
    return unknown_filter.ruled_out(releases, key).unionByName(
        unpack_ids(false_positives, *id_cols)
    )


def build_albums(
    candidates: DataFrame, bands: DataFrame, *, stored: bool = False
) -> DataFrame:
    """Match each single-credit candidate to its band, regardless of the band's own dates.

    Set ``stored`` if the candidates are already materialized and cheap to scan repeatedly.
    """
    single_credit = candidates.where("size(credits) = 1").selectExpr(
        "get(credits, 0) AS band_mbid", "rg_mbid", "title", "y", "soundtrack"
    )
    band_ids = bands.selectExpr("mbid AS band_mbid")
    # Check the full table's size, since Spark greatly underestimates the id-only projection.
    if fits_broadcast(bands):
        return skew_join(single_credit, band_ids, "band_mbid", "left_semi")
    if not stored:
        # Stage to avoid recomputing the final screening step on every scan.
        single_credit = stage(single_credit, "candidates")
    return _filter_to_known_bands(single_credit, band_ids)
