"""Data quality checks for memberships and the lineage links derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.ids import pack_ids, unpack_ids
from spanline.operators.frames import union_all
from spanline.operators.skew import fits_broadcast, skew_join, tiled_join
from spanline.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from spanline.storage.key_filter import KeyBloomFilter
from spanline.storage.scratch import stage

_MEMBER_KEY = ("band_mbid", "person_mbid", "y_begin", "y_end")


def check_members(members: DataFrame, bands: DataFrame) -> DataFrame:
    """Find duplicate memberships and those with no matching band or a null person ID."""
    ref_ids = pack_ids(members.select("band_mbid"), "band_mbid").distinct()
    band_ids = pack_ids(bands.selectExpr("mbid AS band_mbid"), "band_mbid").hint(
        "merge"
    )
    unknown_ids = stage(
        unpack_ids(ref_ids.join(band_ids, "band_mbid", "left_anti"), "band_mbid"),
        "unknown",
    )
    unmatched = skew_join(members, unknown_ids, "band_mbid", "left_semi")
    orphans = unmatched.unionByName(members.where("band_mbid IS NULL"))
    missing_person = members.where("person_mbid IS NULL")
    if not fits_broadcast(members):
        members = KeyBloomFilter.of_repeated(members, _MEMBER_KEY).passed(
            members, _MEMBER_KEY
        )
    duplicates = members.groupBy(*_MEMBER_KEY).count().where("count > 1")
    return union_all(
        [
            orphans.selectExpr(
                "'member_without_band' AS check_name", *_MEMBER_KEY, "1L AS n_rows"
            ),
            missing_person.selectExpr(
                "'member_without_person' AS check_name", *_MEMBER_KEY, "1L AS n_rows"
            ),
            duplicates.selectExpr(
                "'duplicate_member' AS check_name", *_MEMBER_KEY, "count AS n_rows"
            ),
        ]
    )


def check_lineage(
    lineage: DataFrame,
    timeline: DataFrame,
    bands: DataFrame,
    members: DataFrame,
    expected: Expectations = DEFAULT_EXPECTATIONS,
) -> DataFrame:
    """Recompute the links and report any that are unexpected, missing or incorrectly weighted.

    Musicians come from ``members`` and years from ``bands``, both joined on band ID, so an
    incorrect index or year in the timeline is never validated against itself.
    """
    if not fits_broadcast(members):
        id_filter = KeyBloomFilter.of(timeline, ["mbid"])
        members = id_filter.passed(members, ["band_mbid"])
        bands = id_filter.passed(bands, ["mbid"])
    memberships = members.selectExpr("band_mbid AS mbid", "person_mbid").dropna()
    deduplicated = (
        pack_ids(memberships, "mbid", "person_mbid").repartition("mbid").distinct()
    )
    years = pack_ids(bands.select("mbid", "y0"), "mbid")
    indexed = pack_ids(timeline.select("mbid", "i"), "mbid").join(
        years.hint("merge"), "mbid"
    )
    person_bands = stage(
        deduplicated.hint("merge").join(indexed, "mbid").drop("mbid"), "careers"
    )
    expected_links = (
        tiled_join(person_bands, person_bands, "person_mbid")
        .where("a.y0 < b.y0")
        .groupBy(F.col("a.i").alias("src"), F.col("b.i").alias("dst"))
        .agg(F.least(F.count("*"), F.lit(expected.max_link_weight)).alias("due"))
    )
    mismatches = lineage.join(expected_links, ["src", "dst"], "full").where(
        "NOT shared <=> due"
    )
    return mismatches.selectExpr(
        "'lineage_mismatch' AS check_name",
        "src",
        "dst",
        "shared AS stored",
        "CAST(due AS smallint) AS expected",
    )
