"""Band memberships and lineage links from older to newer bands that share musicians."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.functions.dates import parse_year
from spanline.functions.expressions import evaluate_once
from spanline.functions.ids import join_by_id, pack_id
from spanline.operators.skew import skew_join, tiled_join
from spanline.params import MAX_BYTE


def musician_ids() -> Column:
    """Return the sorted, distinct, non-null ids in a band's ``members``."""
    distinct_ids = F.array_except(F.col("members.mbid"), F.array(F.lit(None)))
    return F.sort_array(F.coalesce(distinct_ids, F.array()))


def _parse_membership(member: Column) -> Column:
    return F.struct(
        member["mbid"].alias("person_mbid"),
        parse_year(member["begin_date"]).alias("y_begin"),
        parse_year(member["end_date"]).alias("y_end"),
    )


def explode_members(artists: DataFrame) -> DataFrame:
    """Explode member lists without filtering. Years are parsed without range or order checks."""
    exploded = artists.selectExpr("mbid AS band_mbid", "explode(members) AS member")
    return exploded.withColumn("stint", _parse_membership(F.col("member"))).select(
        "band_mbid", "stint.*"
    )


def build_members(artists: DataFrame) -> DataFrame:
    """Return accepted artists' distinct membership periods in years, excluding null musician ids.

    All of a band's memberships are in one row, so they are deduplicated without a shuffle.
    """

    def should_keep(member: Column, index: Column) -> Column:
        return member["person_mbid"].isNotNull() & ~member.eqNullSafe(
            F.get("stints", index - 1)
        )

    periods = evaluate_once(
        F.sort_array(F.transform("members", _parse_membership))
    ).alias("stints")
    band_periods = artists.select(F.col("mbid").alias("band_mbid"), periods)
    return band_periods.select("band_mbid", F.inline(F.filter("stints", should_keep)))


def with_musicians(
    timeline: DataFrame, profiles: DataFrame, *, packed: bool = False
) -> DataFrame:
    """Add each band's line-up as the ``musicians`` array, packing the ids if ``packed`` is set."""
    musicians = F.transform(musician_ids(), pack_id) if packed else musician_ids()
    return join_by_id(
        timeline, profiles.select("mbid", musicians.alias("musicians")), "mbid"
    )


def explode_lineups(lineups: DataFrame, band_col: str) -> DataFrame:
    """Return one row per band and musician: ``band`` (from ``band_col``), ``y0`` and ``person``."""
    return lineups.select(
        F.col(band_col).alias("band"), "y0", F.explode("musicians").alias("person")
    )


def _count_shared_musicians() -> Column:
    return F.least(F.count("*"), F.lit(MAX_BYTE)).cast("smallint").alias("shared")


def link_bands(memberships: DataFrame) -> DataFrame:
    """Link each band to the later-formed bands it shares musicians with.

    Returns ``src``, ``dst`` and the number of ``shared`` musicians, capped at 255. Bands formed in
    the same year are not linked, so the graph is acyclic. The output is inherently quadratic in
    the number of bands per musician; musicians with many bands are distributed across tasks.
    """
    pairs = tiled_join(memberships, memberships, "person").where("a.y0 < b.y0")
    return pairs.groupBy(
        F.col("a.band").alias("src"), F.col("b.band").alias("dst")
    ).agg(_count_shared_musicians())


def find_linked_bands(memberships: DataFrame) -> DataFrame:
    """Return each ``band`` that shares a musician with a band formed in a different year."""
    musicians = memberships.groupBy("person").agg(
        (F.min("y0") < F.max("y0")).alias("links")
    )
    return (
        skew_join(memberships, musicians.where("links"), "person", "left_semi")
        .select("band")
        .distinct()
    )


def find_incident_links(memberships: DataFrame, selected_bands: DataFrame) -> DataFrame:
    """Return the links incident to ``selected_bands`` without computing the full graph.

    Returns one row per selected ``band`` and linked ``other`` band, with the ``shared`` count and
    an ``outgoing`` flag. A link between two selected bands appears once for each endpoint.
    """
    pairs = tiled_join(
        memberships.join(selected_bands, "band", "left_semi"), memberships, "person"
    )
    return (
        pairs.where("a.y0 != b.y0")
        .selectExpr("a.band AS band", "b.band AS other", "a.y0 < b.y0 AS outgoing")
        .groupBy("band", "other", "outgoing")
        .agg(_count_shared_musicians())
    )
