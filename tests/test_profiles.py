"""Tests for the evidence and coverage profiles, using hand-computed results and boundary cases."""

from collections import Counter

import pytest

from spanline.analytics import coverage, evidence, genre_graph, lineups, summaries
from spanline.operators.releases import explode_candidate_credits
from spanline.params import DEFAULT_PARAMS
from tests.support import artist, row_multiset, make_build, create_df, release

ARTISTS = [
    artist("a", "1966", "1967", ["rock", "jazz"], ended=True),
    artist("b", "1967", None, ["rock", "duet"]),
    artist("c", None, None, ["duet"]),
    artist("d", "2023", "2023", ["duet"]),
    artist("e", "2022"),
    artist("f", type="Choir", genres=["rock"]),
]
GENRES = [
    ("rock", 3, 50, 30.0, True),
    ("jazz", 1, 0, None, True),
    ("duet", 3, 200, 50.0, False),
]


@pytest.fixture(scope="module")
def bands(spark):
    return make_build(spark, ARTISTS, [release("r", "1990", "f")]).bands


@pytest.fixture(scope="module")
def genres(spark):
    metrics_schema = (
        "n_bands long, n_candidate_credits long, multi_artist_drop_pct double"
    )
    return create_df(
        spark, f"genre_mbid string, {metrics_schema}, density_eligible boolean", GENRES
    )


def make_releases(releases):
    return [
        release(str(i), year and str(year), *credits, secondary=secondary)
        for i, (credits, year, secondary) in enumerate(releases)
    ]


def run_profile(spark, profile_fn, releases):
    artists = create_df(spark, "raw_artists", ARTISTS)
    return row_multiset(
        profile_fn(
            artists,
            create_df(spark, "raw_release_groups", make_releases(releases)),
            DEFAULT_PARAMS,
        )
    )


def test_band_counts_by_date_source(bands):
    starts = [("y0", "declared", 4), ("y0", "first_album", 1), ("y0", None, 1)]
    ends = [("y_end", "declared", 2), ("y_end", "last_album", 1), ("y_end", None, 3)]
    expected = Counter((*row, row[2] / 6) for row in starts + ends)
    assert row_multiset(evidence.count_bands_by_date_source(bands)) == expected


def test_unknown_end_profile(bands):
    expected = [
        ("declared", True, 1, 0),
        ("declared", False, 1, 1),
        (None, False, 1, 1),
    ]
    assert row_multiset(evidence.profile_unknown_end_dates(bands)) == Counter(expected)


def test_demo_lead_time_interpolates_median_and_excludes_null_type_albums(spark):
    demos = [(band, 1980, ["Live", "Demo"]) for band in "abcdz"]
    albums = [("a", 1981, None), ("b", 1982, [None]), ("b", 1984, []), ("c", 1980, [])]
    albums += [("d", 1990, [None]), ("z", 1990, [])]
    assert run_profile(spark, evidence.demo_lead_time, demos + albums) == {
        (3, 2, 2.5): 1
    }
    assert run_profile(spark, evidence.demo_lead_time, demos) == {(0, 0, None): 1}


def test_live_release_after_exactly_twenty_years_is_not_late(spark):
    live_releases = [
        ("a", 2000),
        ("b", 2000),
        ("b", 2001),
        ("b", 2005),
        ("c", 2020),
        ("ab", 2020),
    ]
    releases = [
        ("a", 1980, []),
        ("b", 1980, [None]),
        *((*row, ["Live"]) for row in live_releases),
    ]
    assert run_profile(spark, evidence.late_live_bands, releases) == {
        ("b", 1980, 2005, 2): 1
    }


def test_bands_without_album(spark):
    releases = [
        ("aa", 1990, [None]),
        ("bc", 1990, []),
        ("d", 1849, []),
        ("f", 1990, ["Live"]),
    ]
    expected = [("Group", 5, 4, 1), ("Choir", 1, 1, 0), ("all", 6, 5, 1)]
    assert run_profile(spark, evidence.bands_without_album, releases) == Counter(
        expected
    )


def test_dropped_release_is_attributed_to_first_matching_rule(spark):
    cases = [
        (("", None, ["Live"]), (None, "no_year")),
        (("", 2027, ["Live"]), (None, "out_of_window")),
        (("", 1850, ["Demo", "demo"]), (1850, "secondary_type")),
        (([None], 1999, []), (1990, "no_credit")),
        (("az", 2000, []), (2000, "several_credits")),
        (("z", 2026, []), (2020, "not_a_band")),
        ((["a", None, "a"], 2026, [None]), (2020, "album")),
    ]
    actual = run_profile(
        spark, evidence.album_rule_losses, [release_spec for release_spec, _ in cases]
    )
    assert actual == Counter((*outcome, 1) for _, outcome in cases)


def test_last_album_is_not_outlier_with_fifteen_year_gap_or_tied_year(spark):
    album_years = {
        "a": [1966, 2000],
        "b": [1970, 1985],
        "c": [1970, 1970, 1986],
        "f": [1970, 2000],
    }
    album_years["g"] = [1970, 2000, 2000]
    releases = make_releases(
        (band, year, []) for band in album_years for year in album_years[band]
    )
    build = make_build(spark, [*ARTISTS, artist("g")], releases)
    outliers = evidence.find_outlier_last_albums(
        build.lazy_profiles, explode_candidate_credits(build.candidates)
    )
    assert row_multiset(outliers) == {("c", 3, 1970, 1986, 16): 1}


def test_correction_effects(spark):
    corrections = [
        ("a", "end", None),
        ("b", "begin", "1967-05"),
        ("f", "begin", "1990"),
    ]
    build = make_build(spark, ARTISTS, [release("r", "1990", "f")], corrections)
    credits = explode_candidate_credits(build.candidates)
    effects = evidence.compute_correction_effects(
        build.artists, credits, build.corrections, DEFAULT_PARAMS
    )
    assert row_multiset(effects) == {
        ("a", 1966, 1966, 1967, None, "years"): 1,
        ("b", 1967, 1967, None, None, "none"): 1,
        ("f", 1990, 1990, 1990, 1990, "source"): 1,
    }


def test_era_bounds_are_inclusive(spark):
    bounds = [
        (1850, 1966),
        (1967, 1979),
        (1980, 1999),
        (2000, 2014),
        (2015, 2022),
        (2023, 2026),
    ]
    rows = [("Group", start, ["g"]) for start, _ in bounds] + [
        ("Group", end, []) for _, end in bounds
    ]
    rows += [("Group", None, []), ("Choir", 1990, [])]
    groups = create_df(spark, "type string, y0 int, genres array<string>", rows)
    expected = [
        ("unknown", 1, 1, 100),
        *((f"{start}-{end}", 2, 1, 50) for start, end in bounds),
    ]
    assert row_multiset(
        coverage.compute_untagged_share_by_era(groups, DEFAULT_PARAMS)
    ) == Counter(expected)


def test_exclusion_impact(bands, genres):
    expected = [("all", 1, 1, 0), ("some", 1, 1, 1), ("none", 2, 1, 2)]
    assert row_multiset(coverage.compute_exclusion_impact(bands, genres)) == Counter(
        expected
    )


def test_sweep_thresholds_are_inclusive_and_null_rates_are_never_excluded(
    bands, genres
):
    sweep = coverage.sweep_eligibility_thresholds(
        bands, genres, [0, 30, 50, 51], [0, 200, 201]
    )
    actual = {row[:2]: row[2:] for row in sweep.collect()}
    both_excluded = (2, 6, 2)
    duet_excluded = (1, 3, 1)
    assert len(actual) == 12
    assert {
        thresholds: counts for thresholds, counts in actual.items() if any(counts)
    } == {
        **dict.fromkeys([(0, 0), (30, 0)], both_excluded),
        **dict.fromkeys([(50, 0), (0, 200), (30, 200), (50, 200)], duet_excluded),
    }


def test_yearly_totals(spark):
    build = make_build(spark, ARTISTS)
    expected = [(1966, 1, 2, 2, 1), (1967, 2, 4, 3, 1), (2023, 1, 1, 1, 1)]
    assert row_multiset(
        coverage.compute_yearly_totals(build.timeline_bands, build.density)
    ) == Counter(expected)


def test_genre_peaks_use_earliest_year_and_interpolated_median(spark):
    cells = [("g", 1992, 4), ("g", 1991, 4), ("g", 1990, 3), ("h", 2000, 1)]
    density = create_df(spark, "genre_mbid string, year long, present long", cells)
    expected = [("g", 4, 1991, 3, 2.5), ("h", 1, 2000, 1, 2.5)]
    assert row_multiset(coverage.find_genre_peaks(density)) == Counter(expected)


def test_lifespan_quantiles_are_grouped_by_end_source(spark, genres):
    ended = [
        artist(str(n), "1991", str(1990 + n), ["rock", "duet"]) for n in range(1, 11)
    ]
    no_declared_end = [
        artist("inferred", "1990", None, ["rock"]),
        artist("open", "1990", None, ["rock"]),
    ]
    bands = make_build(
        spark, ended + no_declared_end, [release("r", "1996", "inferred")]
    ).bands
    expected = [("rock", "declared", 10, 3, 5, 9), ("rock", "last_album", 1, 7, 7, 7)]
    assert row_multiset(summaries.compute_lifespan_quantiles(bands, genres)) == Counter(
        expected
    )


def test_musician_careers_exclude_same_year_links(spark):
    years = {"ann": [1980, 1980, 1990, 2000], "bob": [1980, 1980], "cy": [1980]}
    memberships = create_df(
        spark, "person string, y0 int", [(p, y) for p in years for y in years[p]]
    )
    careers = lineups.summarize_musician_careers(memberships)
    assert row_multiset(careers) == {
        ("ann", 4, 1980, 2000, 5): 1,
        ("bob", 2, 1980, 1980, 0): 1,
    }


def test_genre_cooccurrences_require_five_distinct_bands(spark):
    genre_lists = [["a", "B", "c", "c", (None, "nameless", 1)]] * 4 + [["B", "a"]]
    artists = create_df(
        spark,
        "raw_artists",
        [artist(str(i), genres=g) for i, g in enumerate(genre_lists)],
    )
    assert row_multiset(genre_graph.count_genre_cooccurrences(artists)) == {
        ("B", "a", 5): 1
    }
