"""Tests for band memberships and lineage links between bands."""

from collections import Counter

from tests.support import artist, row_multiset, make_build


def test_memberships_are_deduplicated_at_year_granularity(spark):
    memberships = [
        ("p", "1990-01", "1995"),
        ("p", "1990-07-01", "1995-02"),
        ("p", "1999", "0742"),
        ("q", "????-01", None),
        ("q", None, None),
        (None, "1990", "1991"),
        None,
    ]
    artists = [
        artist("a", members=memberships, type="Choir"),
        artist("b") | {"members": None},
    ]
    assert row_multiset(make_build(spark, artists).members) == Counter(
        [("a", "p", 1990, 1995), ("a", "p", 1999, 742), ("a", "q", None, None)]
    )


def test_links_are_directed_from_older_to_newer_timeline_bands(spark):
    shared_members = [f"m{i}" for i in range(300)]
    artists = [
        artist("a", "1980", genres=["g"], members=["p", ("p", "1981", None), "q"]),
        artist("b", "1990", genres=["g"], members=["p", "q"]),
        artist("c", "1990", genres=["g"], members=["q", *shared_members]),
        artist("d", "2000", genres=["g"], members=shared_members),
        artist("untagged", "1970", members=["p"]),
    ]
    assert row_multiset(make_build(spark, artists).lineage) == Counter(
        [(0, 1, 2), (0, 2, 1), (2, 3, 255)]
    )
