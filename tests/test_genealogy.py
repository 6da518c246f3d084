"""Test implicit-edge graph traversals and line-up searches against all-pairs brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest

from spanline.analytics import genealogy, lineups
from spanline.operators.lineage import link_bands, find_incident_links
from tests.support import artist, row_multiset, collect_by_key, create_df

N_BANDS = 70


def generate_bands():
    """Return (year, musicians) for each band, in index order.

    The data includes a musician in many bands, duplicate line-ups and a very large line-up.
    """
    rng = random.Random(7)
    years = sorted(rng.randrange(1990, 2016) for _ in range(N_BANDS))
    members = [
        {f"p{rng.randrange(90)}" for _ in range(rng.randrange(5))} for _ in years
    ]
    for i in range(0, N_BANDS, 3):
        members[i].add("prolific")
    for i in (4, 5, 6, 7, 41):
        members[i] = {"t1", "t2", "t3"}
    members[50] = {"t1", "t2", "t3", "t4", "prolific"}
    for i in (10, 32, 65):
        members[i] |= {f"crowd{k}" for k in range(270)}
    members[33], years[33] = members[32], years[32]
    return list(zip(years, members, strict=True))


BANDS = generate_bands()
SHARED_MEMBER_COUNTS = {
    (a, b): len(BANDS[a][1] & BANDS[b][1])
    for a, b in combinations(range(N_BANDS), 2)
    if BANDS[a][1] & BANDS[b][1]
}
LINKS = {
    (a, b): min(n, 255)
    for (a, b), n in SHARED_MEMBER_COUNTS.items()
    if BANDS[a][0] < BANDS[b][0]
}


@pytest.fixture(scope="module")
def timeline(spark):
    return create_df(
        spark, "i long, mbid string", [(i, f"b{i}") for i in range(N_BANDS)]
    )


@pytest.fixture(scope="module")
def seats(spark):
    rows = [
        (i, year, person)
        for i, (year, members) in enumerate(BANDS)
        for person in members
    ]
    return create_df(spark, "band long, y0 short, person string", rows)


def test_links_match_brute_force(spark, seats):
    assert row_multiset(link_bands(seats)) == Counter(
        (*link, n) for link, n in LINKS.items()
    )
    incident_links = find_incident_links(seats, create_df(spark, "band long", [(32,)]))
    expected = [
        (32, a + b - 32, a == 32, n) for (a, b), n in LINKS.items() if 32 in (a, b)
    ]
    assert row_multiset(incident_links) == Counter(expected)


def test_families_match_connected_components(timeline, seats):
    labels = list(range(N_BANDS))
    for _ in range(N_BANDS):
        for a, b in LINKS:
            labels[a] = labels[b] = min(labels[a], labels[b])
    expected = {i: (label, labels.count(label)) for i, label in enumerate(labels)}
    assert (
        collect_by_key(
            genealogy.families(timeline, seats), "i", "family_i", "family_size"
        )
        == expected
    )


def test_generations_match_brute_force_with_salting(
    timeline, seats, monkeypatch, as_if_large
):
    monkeypatch.setattr(genealogy, "ROWS_PER_SLICE", 1)
    best = {i: (0, i) for i in range(N_BANDS)}
    for a, b in sorted(LINKS):
        best[b] = min(best[b], (best[a][0] - 1, best[a][1]))
    expected = {i: (-cost, founder) for i, (cost, founder) in best.items()}
    actual = genealogy.compute_generations(timeline, seats)
    assert collect_by_key(actual, "i", "generation", "founder_i") == expected


def test_descendants_match_brute_force(spark, timeline, seats):
    best = {i: (0, i) for i in (4, 5, 20)}
    for a, b in sorted(LINKS):
        if a in best:
            best[b] = min(best.get(b, (N_BANDS, 0)), (best[a][0] + 1, best[a][1]))
    seeds = create_df(
        spark, "watch_list", [("b4",), ("b5",), ("b5",), ("b20",), ("B9",), (None,)]
    )
    actual = collect_by_key(
        genealogy.find_descendants(timeline, seats, seeds),
        "mbid",
        "hops",
        "ancestor_mbid",
    )
    assert actual == {
        f"b{i}": (hops, f"b{origin}") for i, (hops, origin) in best.items()
    }


def test_find_descendants_traverses_chain_longer_than_one_pass(spark, timeline):
    length = 2 * genealogy.STEPS_PER_PASS + 1
    rows = [(i, 1900 + i, f"p{i + k}") for i in range(length + 1) for k in (0, 1)]
    chain = create_df(spark, "band long, y0 short, person string", rows)
    actual = genealogy.find_descendants(
        timeline, chain, create_df(spark, "watch_list", [("b0",)])
    )
    assert collect_by_key(actual, "mbid", "hops") == {
        f"b{i}": i for i in range(length + 1)
    }


@pytest.mark.parametrize("n_iterations", [3, 20])
def test_ancestry_pagerank_matches_power_iteration(timeline, seats, n_iterations):
    in_weight = Counter()
    for (_, dst), weight in LINKS.items():
        in_weight[dst] += weight
    scores = [1.0] * N_BANDS
    for _ in range(n_iterations):
        contribs = [
            sum(s for i, s in enumerate(scores) if not in_weight[i]) / N_BANDS
        ] * N_BANDS
        for (src, dst), weight in LINKS.items():
            contribs[src] += scores[dst] * weight / in_weight[dst]
        scores = [0.15 + 0.85 * contrib for contrib in contribs]
    actual = collect_by_key(
        genealogy.compute_ancestry_pagerank(timeline, seats, n_iterations), "i", "score"
    )
    assert actual == pytest.approx(dict(enumerate(scores)), rel=1e-11)


def test_lineage_coverage_matches_brute_force(seats):
    assert tuple(lineups.compute_lineage_coverage(seats).first()) == (
        len(SHARED_MEMBER_COUNTS),
        len(LINKS),
        len(SHARED_MEMBER_COUNTS) - len(LINKS),
        sum(n > 1 for n in LINKS.values()),
        len({i for pair in SHARED_MEMBER_COUNTS for i in pair}),
        len({i for pair in LINKS for i in pair}),
    )


@pytest.mark.parametrize("threshold", [0.2, 0.6])
def test_similar_lineups_match_brute_force(spark, threshold):
    artists = [
        artist(f"b{i:02}", members=[*members, None])
        for i, (_, members) in enumerate(BANDS)
    ]
    expected = Counter(
        (f"b{a:02}", f"b{b:02}", n, jaccard)
        for (a, b), n in SHARED_MEMBER_COUNTS.items()
        if min(len(BANDS[a][1]), len(BANDS[b][1])) >= 3
        and (jaccard := n / len(BANDS[a][1] | BANDS[b][1])) >= threshold
    )
    assert (
        row_multiset(
            lineups.find_similar_lineups(
                create_df(spark, "raw_artists", artists), threshold
            )
        )
        == expected
    )
