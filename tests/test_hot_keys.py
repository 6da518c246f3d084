"""Data skew tests with one musician in 60,000 bands.

Enumerating all 1.8 billion band pairs would be too slow for these tests to finish.
"""

import random
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F

from spanline.analytics import genealogy, lineups
from spanline.operators.lineage import find_incident_links
from tests.support import row_multiset, collect_by_key, create_df

N_YEARS, PER_YEAR = 3, 20_000
N_BANDS = N_YEARS * PER_YEAR


@pytest.fixture(scope="module")
def timeline(spark):
    return spark.range(N_BANDS).selectExpr("id AS i", "string(id) AS mbid")


@pytest.fixture(scope="module")
def seats(timeline):
    return timeline.selectExpr(
        "i AS band", f"1990 + i DIV {PER_YEAR} AS y0", "'hot' AS person"
    )


def test_families_and_generations_handle_hot_key(timeline, seats):
    families = genealogy.families(timeline, seats)
    assert row_multiset(families.groupBy("family_i", "family_size").count()) == {
        (0, N_BANDS, N_BANDS): 1
    }
    sizes = genealogy.compute_generations(timeline, seats).groupBy("generation").count()
    assert collect_by_key(sizes, "generation", "count") == dict.fromkeys(
        range(N_YEARS), PER_YEAR
    )


def test_ancestry_pagerank_handles_hot_key(timeline, seats):
    scores = genealogy.compute_ancestry_pagerank(timeline, seats)
    assert scores.agg(F.sum("score")).first()[0] == pytest.approx(N_BANDS)


def test_coverage_and_incident_links_handle_hot_key(spark, seats):
    row = lineups.compute_lineage_coverage(seats).first()
    assert (row.n_pairs, row.n_same_year) == (
        comb(N_BANDS, 2),
        N_YEARS * comb(PER_YEAR, 2),
    )
    assert (
        find_incident_links(seats, spark.range(1).toDF("band")).count()
        == N_BANDS - PER_YEAR
    )


def test_similarity_join_skips_trios_sharing_only_two_hot_keys(timeline):
    ids_sql = "array('hot', 'also hot', string(i DIV 2))"
    artists = timeline.selectExpr(
        "mbid", f"transform({ids_sql}, p -> struct(p AS mbid)) AS members"
    )
    jaccard_counts = lineups.find_similar_lineups(artists).groupBy("jaccard").count()
    assert row_multiset(jaccard_counts) == {(1.0, N_BANDS // 2): 1}


def test_coverage_handles_distinct_lineups_sharing_two_hot_keys(seats):
    # Each band also shares one musician with the band before it and one with the band after it.
    ids_sql = "array('hot', 'also hot', string(band), string(band + 1))"
    memberships = seats.withColumn("person", F.explode(F.expr(ids_sql)))
    n_pairs = comb(N_BANDS, 2)
    n_same_year = N_YEARS * comb(PER_YEAR, 2)
    n_directed = n_pairs - n_same_year
    coverage = lineups.compute_lineage_coverage(memberships).first()
    assert coverage == (n_pairs, n_directed, n_same_year, n_directed, N_BANDS, N_BANDS)


def test_coverage_is_exact_for_mixed_hot_and_rare_keys(spark):
    rng = random.Random(3)
    weights = [1 / (1 + k) for k in range(40)]
    bands = [
        (rng.randrange(3), set(rng.choices(range(40), weights, k=5))) for _ in range(80)
    ]
    bands += bands[:10]
    pairs = [
        (a[0] != b[0], len(a[1] & b[1]))
        for a, b in combinations(bands, 2)
        if a[1] & b[1]
    ]
    directed = [n_shared for years_differ, n_shared in pairs if years_differ]
    rows = [
        (band, y0, person)
        for band, (y0, members) in enumerate(bands)
        for person in members
    ]
    memberships = create_df(spark, "band long, y0 int, person int", rows)
    coverage = lineups.compute_lineage_coverage(memberships, prolific_from=12).first()
    n_strong = sum(n_shared > 1 for n_shared in directed)
    assert coverage[:4] == (
        len(pairs),
        len(directed),
        len(pairs) - len(directed),
        n_strong,
    )
