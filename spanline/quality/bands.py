"""Data quality checks for bands, their year columns and their albums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.functions.ids import join_by_id, pack_ids, unpack_ids
from spanline.operators.frames import union_all
from spanline.operators.skew import fits_broadcast, skew_join
from spanline.quality.expectations import DEFAULT_EXPECTATIONS, Expectations, offences
from spanline.storage.key_filter import KeyBloomFilter
from spanline.storage.scratch import stage


def check_band_keys(
    bands: DataFrame, expected: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Find null or duplicate band IDs and unexpected band types."""
    id_counts = (
        pack_ids(bands, "mbid").groupBy("mbid").agg(F.count("*").alias("n_rows"))
    )
    key_rules = {"duplicate_band": F.expr("mbid IS NULL OR n_rows > 1")}
    is_band = F.coalesce(F.col("type").isin(*expected.band_types), F.lit(False))
    return union_all(
        [
            offences(
                bands,
                {"band_unexpected_type": ~is_band},
                "mbid",
                "type",
                F.lit(1).alias("n_rows"),
            ),
            unpack_ids(offences(id_counts, key_rules, "mbid", "n_rows"), "mbid"),
        ]
    )


def check_year_bounds(
    bands: DataFrame,
    albums: DataFrame,
    density: DataFrame,
    expected: Expectations = DEFAULT_EXPECTATIONS,
) -> DataFrame:
    """Find years outside the expected range, regardless of the range the build used."""
    last_year = F.lit(expected.last_year)
    end_year = F.when(F.isnull("y_end"), F.col("y0")).otherwise(F.col("y_end"))
    expected_end = F.when(end_year > last_year, last_year).otherwise(end_year)
    presence_end = F.col("y_presence_end")
    band_rules = {
        "band_out_of_window": expected.outside_window("y0"),
        "end_after_dump_year": F.col("y_end_declared") > last_year,
        "end_before_min_year": F.least("y_end_declared", "y_end") < expected.first_year,
        "presence_out_of_range": F.isnotnull("y0")
        & ((presence_end < F.col("y0")) | (presence_end != expected_end)),
    }
    album_rules = {"album_out_of_window": expected.outside_window("y")}
    density_rules = {"density_out_of_range": expected.outside_window("year")}
    return union_all(
        [
            offences(bands, band_rules, "mbid"),
            offences(albums, album_rules, F.col("rg_mbid").alias("mbid")),
            offences(density, density_rules, F.col("genre_mbid").alias("mbid"), "year"),
        ]
    )


def _is_mislabelled(year_column: str, source_columns: dict[str, str]) -> Column:
    value = F.col(year_column)
    source = F.col(f"{year_column}_source")
    matches_source = value.isNull() & source.isNull()
    for label, column in source_columns.items():
        matches_source |= (source == label) & (value == F.col(column))
    return ~F.coalesce(matches_source, F.lit(False))


def check_lifespans(bands: DataFrame, presence: DataFrame) -> DataFrame:
    """Find bands whose years contradict each other, their source labels or the presence table."""
    rules = {
        "end_before_begin": F.expr("y_end < y0"),
        "y0_source_mismatch": _is_mislabelled(
            "y0", {"declared": "y0_declared", "first_album": "y_first_album"}
        ),
        "y_end_source_mismatch": _is_mislabelled(
            "y_end", {"declared": "y_end_declared", "last_album": "y_last_album"}
        ),
    }
    flagged = bands.withColumns(rules).select("mbid", "y_presence_end", *rules)
    violation_flags = {name: F.col(name) for name in rules}
    violation_flags["presence_end_mismatch"] = F.expr(
        "listed AND NOT y_presence_end <=> listed_end"
    )
    presence_ends = presence.selectExpr(
        "mbid", "true AS listed", "y_presence_end AS listed_end"
    )
    return offences(
        join_by_id(flagged, presence_ends, "mbid", "left"), violation_flags, "mbid"
    )


def check_albums(
    albums: DataFrame,
    bands: DataFrame,
    releases: DataFrame,
    expected: Expectations = DEFAULT_EXPECTATIONS,
) -> DataFrame:
    """Find first/last album year mismatches, orphaned albums and disallowed secondary types."""
    band_albums = albums.selectExpr("band_mbid AS mbid", "rg_mbid", "y")
    expected_bounds = (
        pack_ids(band_albums, "mbid")
        .groupBy("mbid")
        .agg(F.min("y").alias("first"), F.max("y").alias("last"))
    )
    bound_rules = {
        "first_album_mismatch": F.expr("NOT y_first_album <=> first"),
        "last_album_mismatch": F.expr("NOT y_last_album <=> last"),
    }
    actual_bounds = bands.selectExpr(
        "mbid", "y_first_album", "y_last_album", "true AS is_band"
    )
    joined = pack_ids(actual_bounds, "mbid").join(expected_bounds, "mbid", "full")
    is_mismatch = F.isnull("is_band") | F.greatest(*bound_rules.values())
    mismatches = stage(unpack_ids(joined.where(is_mismatch), "mbid"), "faulty")
    unmatched = skew_join(
        band_albums, mismatches.where("is_band IS NULL"), "mbid", "left_semi"
    )
    orphans = unmatched.unionByName(band_albums.where("mbid IS NULL"))
    excluded_ids = releases.where(expected.has_other_secondary_type()).selectExpr(
        "mbid AS rg_mbid"
    )
    if not fits_broadcast(albums):
        albums = KeyBloomFilter.of(excluded_ids, ["rg_mbid"]).passed(
            albums, ["rg_mbid"]
        )
    disallowed = join_by_id(albums, excluded_ids, "rg_mbid", "left_semi")
    return union_all(
        [
            offences(mismatches.where("is_band"), bound_rules, "mbid"),
            orphans.selectExpr("'album_without_band' AS check_name", "rg_mbid AS mbid"),
            disallowed.selectExpr(
                "'album_extra_secondary_type' AS check_name", "rg_mbid AS mbid"
            ),
        ]
    )
