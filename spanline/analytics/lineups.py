"""Line-up overlap analysis that avoids enumerating every pair of a musician's bands."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.operators.frames import union_all
from spanline.operators.lineage import musician_ids
from spanline.operators.skew import skew_join, tiled_join
from spanline.storage.scratch import stage

_ROUNDING_TOLERANCE = 1e-9


def lineup_id(*columns: str) -> Column:
    """Return a compact ``lineup`` key by hashing the given columns."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)).alias("lineup")


def _pair_count_sql(n: str) -> str:
    return f"({n} * ({n} - 1) DIV 2)"


def find_overlapping_lineups(
    lineups: DataFrame, min_overlap_smaller: Column, min_overlap_larger: Column
) -> DataFrame:
    """Find pairs of distinct line-ups that share a minimum number of musicians.

    ``lineups`` has a ``lineup`` key and a ``musicians`` array. A line-up's overlap threshold is
    ``min_overlap_smaller`` if it is the smaller of the pair, otherwise ``min_overlap_larger``.
    The result contains both rows as the structs ``a`` and ``b``, plus ``n_shared``.

    Uses exact prefix filtering (Bayardo, Ma and Srikant, 2007): if k musicians must be shared,
    the rarest shared one cannot be among a line-up's k - 1 most prolific, so those are excluded
    from the join. This keeps the most frequent musicians from generating candidate pairs.
    """
    members = lineups.select(
        "lineup",
        F.size("musicians").alias("size"),
        min_overlap_smaller.alias("of_smaller"),
        min_overlap_larger.alias("of_larger"),
        F.explode("musicians").alias("person"),
    )
    frequency_window = Window.partitionBy("lineup").orderBy(F.desc("count"), "person")
    prefix_members = (
        skew_join(
            members, members.groupBy("person").count().where("count > 1"), "person"
        )
        .withColumn("rank", F.row_number().over(frequency_window))
        .where("rank >= least(of_smaller, of_larger)")
    )
    probes = stage(prefix_members.drop("count"), "probes")
    candidates = (
        tiled_join(
            probes.where("rank >= of_smaller"),
            probes.where("rank >= of_larger"),
            "person",
        )
        .where("(a.size, a.lineup) < (b.size, b.lineup)")
        .withColumn("needed", F.greatest("a.of_smaller", "b.of_larger"))
        .where("least(a.rank, b.rank) >= needed")
        .selectExpr("a.lineup AS id_a", "b.lineup AS id_b", "needed")
    )
    pairs = stage(candidates.distinct(), "candidates")
    for side in "ab":
        side_lineups = lineups.select(
            F.col("lineup").alias(f"id_{side}"), F.struct("*").alias(side)
        )
        pairs = skew_join(pairs, side_lineups, f"id_{side}")
    overlaps = pairs.withColumn(
        "n_shared", F.size(F.array_intersect("a.musicians", "b.musicians"))
    )
    return overlaps.where("n_shared >= needed").select("a", "b", "n_shared")


def find_similar_lineups(
    artists: DataFrame, min_jaccard: float = 0.6, min_size: int = 3
) -> DataFrame:
    """Find all pairs of bands whose sets of musicians have at least the given Jaccard similarity.

    Identical line-ups are deduplicated for the comparison, then joined back to their bands.
    """
    artist_lineups = artists.select("mbid", musician_ids().alias("musicians"))
    bands = artist_lineups.where(F.size("musicians") >= min_size).select(
        "*", lineup_id("musicians")
    )
    bands = stage(bands, "bands")
    lineups = stage(bands.select("lineup", "musicians").distinct(), "lineups")

    min_overlap_smaller, min_overlap_larger = (
        F.ceil(F.size("musicians") * fraction - _ROUNDING_TOLERANCE)
        for fraction in (2 * min_jaccard / (1 + min_jaccard), min_jaccard)
    )
    scored_pairs = find_overlapping_lineups(
        lineups, min_overlap_smaller, min_overlap_larger
    ).selectExpr(
        "a.lineup AS lineup",
        "b.lineup AS other",
        "n_shared",
        "n_shared / (size(a.musicians) + size(b.musicians) - n_shared) AS jaccard",
    )
    lineup_counts = bands.groupBy(
        "lineup", F.size("musicians").alias("n_shared")
    ).count()
    exact_matches = lineup_counts.where("count > 1").selectExpr(
        "lineup", "lineup AS other", "n_shared", "1D AS jaccard"
    )
    matches = stage(
        union_all([scored_pairs.where(F.col("jaccard") >= min_jaccard), exact_matches]),
        "matches",
    )

    lineup_bands = bands.select("lineup", "mbid")
    left_matches = tiled_join(matches, lineup_bands, "lineup").selectExpr(
        "a.other AS lineup",
        "b.mbid",
        "a.n_shared",
        "a.jaccard",
        "a.other = lineup AS same_lineup",
    )
    pairs = tiled_join(left_matches, lineup_bands, "lineup").where(
        "NOT a.same_lineup OR a.mbid < b.mbid"
    )
    return pairs.selectExpr(
        "least(a.mbid, b.mbid) AS mbid_a",
        "greatest(a.mbid, b.mbid) AS mbid_b",
        "a.n_shared",
        "a.jaccard",
    )


def summarize_musician_careers(memberships: DataFrame) -> DataFrame:
    """Summarize each musician with multiple bands, including their lineage link count ``n_links``.

    Links are counted without being materialized, so this can size a lineage before it is built.
    """
    yearly_counts = memberships.groupBy("person", "y0").agg(F.count("*").alias("n"))
    careers = yearly_counts.groupBy(F.col("person").alias("person_mbid")).agg(
        F.sum("n").alias("n_bands"),
        F.min("y0").alias("first_y0"),
        F.max("y0").alias("last_y0"),
        F.expr(f"{_pair_count_sql('sum(n)')} - sum({_pair_count_sql('n')}) AS n_links"),
    )
    return careers.where("n_bands > 1")


def _compute_overcount_correction(pairs: DataFrame) -> DataFrame:
    """Correct for ``n`` pairs sharing ``n_shared`` musicians, ``n_known`` already accounted for."""
    overcount = "n * (greatest(n_shared, 1) - greatest(n_known, 1))"
    return pairs.selectExpr(
        f"if(one_year, 0, -2 * {overcount}) AS oriented_ends",
        f"if(one_year, -{overcount}, 0) AS same_year",
        "if(NOT one_year AND n_shared > 1 AND n_known < 2, n, 0) AS strong",
    )


def _count_pairs_within_groups(groups: DataFrame, n_known_sql: str) -> DataFrame:
    return groups.selectExpr(
        f"{_pair_count_sql('n')} AS n",
        "true AS one_year",
        "size(musicians) AS n_shared",
        f"{n_known_sql} AS n_known",
    )


def _count_prolific_musician_pairs(lineups: DataFrame) -> DataFrame:
    """Count band pairs sharing multiple prolific musicians, grouping bands by year and core."""
    core_groups = lineups.where("size(core) > 1").groupBy(
        "y0", F.col("core").alias("musicians")
    )
    cores = core_groups.agg(F.sum("n").alias("n")).select(
        "*", lineup_id("y0", "musicians")
    )
    cores = stage(cores, "cores")
    cross_group_pairs = find_overlapping_lineups(cores, F.lit(2), F.lit(2)).selectExpr(
        "a.n * b.n AS n", "a.y0 = b.y0 AS one_year", "n_shared", "0 AS n_known"
    )
    return union_all([_count_pairs_within_groups(cores, "0"), cross_group_pairs])


def _find_rare_musician_pairs(lineups: DataFrame) -> DataFrame:
    """Enumerate line-up pairs sharing a non-prolific musician, for which join fan-out is small."""
    lineup = F.struct("lineup", "y0", "n", "core")
    rare_musician = F.explode(F.array_except("musicians", "core")).alias("person")
    left, right = (
        lineups.where("size(musicians) > 1").select(lineup.alias(side), rare_musician)
        for side in "ab"
    )
    cross_group_pairs = (
        left.join(right, "person")
        .where("a.lineup < b.lineup")
        .groupBy("a", "b")
        .count()
    )
    cross_group_pairs = cross_group_pairs.withColumn(
        "n_known", F.size(F.array_intersect("a.core", "b.core"))
    ).selectExpr(
        "a.n * b.n AS n",
        "a.y0 = b.y0 AS one_year",
        "n_known + count AS n_shared",
        "n_known",
    )
    return union_all(
        [_count_pairs_within_groups(lineups, "size(core)"), cross_group_pairs]
    )


def compute_lineage_coverage(
    memberships: DataFrame, prolific_from: int = 64
) -> DataFrame:
    """Return one row counting the band pairs that share a musician and those orderable by year.

    Pair counts are derived from each musician's band count. This counts a pair once per shared
    musician, so the overcount is then subtracted. A band's core is its musicians with at least
    ``prolific_from`` bands. Bands with the same year and core are counted as a group, and only
    pairs sharing a non-core musician are enumerated. ``prolific_from`` does not affect the result.
    """
    person_window = Window.partitionBy("person")
    yearly_counts = memberships.groupBy("person", "y0").agg(
        F.count("*").alias("in_year")
    )
    careers = yearly_counts.withColumns(
        {
            "in_career": F.sum("in_year").over(person_window),
            "n_years": F.count("*").over(person_window),
        }
    )
    careers = stage(careers.where("in_career > 1"), "careers")
    prolific_musician = F.when(F.col("in_career") >= prolific_from, F.col("person"))
    bands = (
        skew_join(memberships, careers, ["person", "y0"])
        .groupBy("band", "y0")
        .agg(
            F.sort_array(F.collect_list("person")).alias("musicians"),
            F.sort_array(F.collect_list(prolific_musician)).alias("core"),
            (F.max("n_years") > 1).alias("oriented"),
        )
    )
    lineup_counts = bands.groupBy("y0", "musicians", "core", "oriented").agg(
        F.count("*").alias("n")
    )
    lineups = stage(lineup_counts.select("*", lineup_id("y0", "musicians")), "lineups")

    musician_terms = careers.selectExpr(
        "in_year * (in_career - in_year) AS oriented_ends",
        f"{_pair_count_sql('in_year')} AS same_year",
    )
    lineup_terms = lineups.selectExpr("n AS paired", "if(oriented, n, 0) AS oriented")
    overlaps = union_all(
        [_count_prolific_musician_pairs(lineups), _find_rare_musician_pairs(lineups)]
    )
    terms = union_all(
        [musician_terms, lineup_terms, _compute_overcount_correction(overlaps)]
    )
    totals = terms.agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in terms.columns)
    )
    return totals.selectExpr(
        "oriented_ends DIV 2 + same_year AS n_pairs",
        "oriented_ends DIV 2 AS n_oriented",
        "same_year AS n_same_year",
        "strong AS n_strong",
        "paired AS n_bands_paired",
        "oriented AS n_bands_oriented",
    )
