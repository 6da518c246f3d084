"""Data quality checks for the timeline and the exports aligned with it by row index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.ids import pack_ids, unpack_ids
from spanline.operators.frames import union_all
from spanline.operators.skew import skew_join
from spanline.quality.expectations import DEFAULT_EXPECTATIONS, Expectations, offences
from spanline.quality.genres import explode_distinct_genres

# A canonical lower-case UUID.
_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def check_timeline_population(
    timeline: DataFrame, bands: DataFrame, genres: DataFrame
) -> DataFrame:
    """Find timeline rows with no eligible genre, and eligible dated groups with no timeline row."""
    band_genres = explode_distinct_genres(
        bands, "mbid", F.expr("type = 'Group' AND y0 IS NOT NULL AS due")
    )
    eligible = skew_join(
        band_genres, genres.where("density_eligible"), "genre_mbid", "left_semi"
    )
    combined = union_all(
        [
            eligible.selectExpr("mbid", "due", "true AS tagged", "false AS drawn"),
            timeline.selectExpr(
                "mbid", "false AS due", "false AS tagged", "true AS drawn"
            ),
        ]
    )
    flag_aggs = (F.bool_or(name).alias(name) for name in combined.columns[1:])
    band_flags = pack_ids(combined, "mbid").groupBy("mbid").agg(*flag_aggs)
    rules = {
        "frieze_population_mismatch": F.expr("drawn AND NOT tagged"),
        "frieze_missing_band": F.expr("due AND NOT drawn"),
    }
    return unpack_ids(offences(band_flags, rules, "mbid"), "mbid")


def check_timeline_encoding(
    timeline: DataFrame, expected: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Find index gaps and duplicates, and years or IDs that the binary export cannot encode.

    Violations that apply to the index as a whole are reported with ``i`` set to 1.
    """
    index_counts = timeline.groupBy("i").count()
    totals = index_counts.selectExpr(
        "sum(count) AS n_rows", "count(i) AS n_distinct", "max(i) AS last"
    )
    implied_counts = totals.selectExpr(
        "n_rows", "explode(array(n_distinct, last + 1)) AS implied"
    )
    invalid_indices = union_all(
        [
            index_counts.where("count > 1").select("i"),
            implied_counts.where("implied != n_rows").selectExpr("1L AS i"),
        ]
    )
    years_in_range = F.expr(
        f"0 <= y0 AND y0 <= y1 AND y1 <= {expected.max_encodable_year}"
    )
    rules = {
        "frieze_year_unencodable": ~F.coalesce(years_in_range, F.lit(False)),
        "frieze_mbid_unencodable": ~F.coalesce(
            F.col("mbid").rlike(_UUID_PATTERN), F.lit(False)
        ),
    }
    index_violations = invalid_indices.selectExpr(
        "'frieze_index_broken' AS check_name", "i"
    )
    return union_all([index_violations, offences(timeline, rules, "i")])


def check_export_alignment(
    years: DataFrame,
    ids: DataFrame,
    codes: DataFrame,
    link_ends: DataFrame,
    vocabulary: DataFrame,
) -> DataFrame:
    """Find exports that are misaligned by row index, for example because one is stale.

    ``years``, ``ids`` and ``codes`` map the timeline index ``i`` to ``y0``, ``mbid`` and
    ``genre_code`` respectively. ``link_ends`` holds the ``i`` of every link endpoint, and
    ``vocabulary`` holds the genres that the codes index.
    """
    joined = years.selectExpr("i", "y0", "true AS has_year").join(
        ids.selectExpr("i", "mbid", "true AS has_id"), "i", "full"
    )
    keys = joined.selectExpr(
        "i", "if(has_year AND has_id, struct(y0, mbid), NULL) AS key"
    )
    with_previous_key = keys.join(
        keys.selectExpr("i + 1 AS i", "key AS key_before"), "i", "left"
    )
    rules = {"unpaired": F.isnull("key"), "out_of_order": F.expr("key <= key_before")}

    n_genres, n_bands = (df.agg(F.count("*")).scalar() for df in (vocabulary, years))
    invalid_codes = codes.where(F.col("genre_code") >= n_genres)
    invalid_endpoints = link_ends.where(F.col("i") >= n_bands)
    return union_all(
        [
            offences(with_previous_key, rules, "i"),
            invalid_codes.selectExpr("'genre_code_out_of_range' AS check_name", "i"),
            invalid_endpoints.selectExpr("'link_end_out_of_range' AS check_name", "i"),
        ]
    ).distinct()
