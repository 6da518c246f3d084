"""Tests for genre lists, eligibility thresholds, density and the timeline."""

from collections import Counter

import pytest

from spanline.operators.genres import count_exclusions, sort_genres
from spanline.operators.timeline import encode_genres, timeline_offsets
from tests.support import (
    artist,
    row_multiset,
    make_build,
    collect_by_key,
    create_df,
    release,
)

# genre -> (multi-artist release count, single-artist release count)
CREDITS = {
    "excluded": (200, 0),
    "few": (199, 0),
    "just reaches": (999, 1001),
    "just misses": (998, 1002),
    "silent": (0, 0),
}


@pytest.fixture(scope="module")
def build(spark):
    artists = [artist(genre, "2000", "2001", genres=[genre]) for genre in CREDITS]
    artists += [
        artist(
            "both",
            "1999",
            genres=[("silent", "a name", 1), ("excluded", None, 5)],
            name="Žü",
        ),
        artist("choir", "2000", genres=["silent", "sung"], type="Choir"),
        artist("undated", genres=["silent"]),
        artist("untagged", "2000"),
    ]
    releases = [
        release(f"{genre}{k}", "2000", genre, "guest" if k < n_multi_artist else None)
        for genre, (n_multi_artist, n_single_artist) in CREDITS.items()
        for k in range(n_multi_artist + n_single_artist)
    ]
    return make_build(spark, artists, releases)


def test_genres_sort_by_votes_then_name_then_id_with_nulls_last(spark):
    expected = [
        ("f", "z", 9),
        ("c", "Z", 2),
        ("a", "m", 2),
        ("b", "m", 2),
        ("0", None, 2),
        ("g", "a", -(2**31)),
        ("d", "a", None),
    ]
    dropped = [("a", "m", 1), ("f", None, 9), (None, "top", 99), None]
    artists = [
        artist("mixed", genres=dropped + expected[::-1]),
        artist("none") | {"genres": None},
    ]
    actual = sort_genres(create_df(spark, "raw_artists", artists))
    assert collect_by_key(actual, "mbid", "genres") == {"mixed": expected, "none": []}


def test_genre_exclusion_requires_both_drop_rate_and_sample_size_thresholds(build):
    columns = (
        "n_bands",
        "n_candidate_credits",
        "multi_artist_drop_pct",
        "density_eligible",
    )
    assert collect_by_key(build.genres, "genre_mbid", *columns) == {
        "excluded": (2, 200, 100.0, False),
        "few": (1, 199, 100.0, True),
        "just reaches": (1, 2000, 50.0, False),
        "just misses": (1, 2000, 49.9, True),
        "silent": (4, 0, None, True),
        "sung": (1, 0, None, True),
    }
    assert tuple(count_exclusions(build.genres).first()) == (2, 3)


def test_genre_uses_lexicographically_smallest_name(build):
    names = collect_by_key(build.genres, "genre_mbid", "name")
    assert (names["silent"], names["excluded"]) == ("a name", "excluded")


def test_density_counts_only_dated_groups_in_eligible_genres(build):
    rows = [
        (genre, y, 1)
        for genre in ("few", "just misses", "silent")
        for y in (2000, 2001)
    ]
    assert row_multiset(build.density) == Counter([*rows, ("silent", 1999, 1)])


def test_timeline_contains_density_bands_in_display_order(build):
    columns = ("mbid", "y0", "y1", "ended", "y_end_is_declared", "n_albums")
    assert collect_by_key(build.timeline, "i", *columns) == {
        0: ("both", 1999, 1999, False, False, 0),
        1: ("few", 2000, 2001, False, True, 0),
        2: ("just misses", 2000, 2001, False, True, 255),
        3: ("silent", 2000, 2001, False, True, 0),
    }


def test_codes_and_offsets_include_ineligible_genres(build):
    codes = encode_genres(build.timeline, build.bands, build.genres)
    assert row_multiset(codes) == Counter(
        [(0, 0, 0), (0, 1, 4), (1, 0, 1), (2, 0, 2), (3, 0, 4)]
    )
    assert row_multiset(timeline_offsets(build.timeline, build.bands)) == Counter(
        [(0, 0, 5, 0, 2), (1, 5, 14, 2, 3), (2, 14, 31, 3, 4), (3, 31, 43, 4, 5)]
    )
