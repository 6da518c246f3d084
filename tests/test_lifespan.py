"""Tests for album selection and band lifespans derived from declared years and albums."""

import pytest

from spanline.operators.lifespan import count_date_issues
from spanline.params import BuildParams
from tests.support import artist, make_build, collect_by_key, release

# begin, end, album years -> y0, y0_source, y_end, y_end_source, y_presence_end
LIFESPANS = {
    "declared wins": (
        "1990",
        "1999",
        [1980, 2010],
        (1990, "declared", 1999, "declared", 1999),
    ),
    "albums only": (
        None,
        None,
        [1992, 1998],
        (1992, "first_album", 1998, "last_album", 1998),
    ),
    "nothing known": (None, None, [], (None, None, None, None, None)),
    "unknown end": ("1996-05", None, [], (1996, "declared", None, None, 1996)),
    "album after the end": (None, "1969", [2022], (None, None, 1969, "declared", None)),
    "album in the last year": (
        None,
        "1969",
        [1969],
        (1969, "first_album", 1969, "declared", 1969),
    ),
    "album before the begin": (
        "2005",
        None,
        [1959],
        (2005, "declared", None, None, 2005),
    ),
    "album in the first year": (
        "2005",
        None,
        [2005],
        (2005, "declared", 2005, "last_album", 2005),
    ),
    "ancient begin": ("0742", None, [2016], (None, None, 2016, "last_album", None)),
    "illegible begin": (
        "????-01",
        None,
        [2016],
        (2016, "first_album", 2016, "last_album", 2016),
    ),
    "future begin voids the end": ("2090", "2000", [], (None, None, None, None, None)),
    "inverted": ("2010", "2005", [], (2010, "declared", None, None, 2010)),
    "edges of the window": (
        "1850",
        "2026",
        [],
        (1850, "declared", 2026, "declared", 2026),
    ),
    "just outside": ("1849", "2027", [], (None, None, None, None, None)),
}


@pytest.fixture(scope="module")
def lifespans(spark):
    artists = [
        artist(case, begin, end) for case, (begin, end, _, _) in LIFESPANS.items()
    ]
    albums = [
        release(f"{case}{year}", str(year), case)
        for case, (_, _, years, _) in LIFESPANS.items()
        for year in years
    ]
    bands = make_build(spark, artists, albums).bands
    return collect_by_key(
        bands, "mbid", "y0", "y0_source", "y_end", "y_end_source", "y_presence_end"
    )


@pytest.mark.parametrize("case", LIFESPANS)
def test_lifespan(lifespans, case):
    assert lifespans[case] == LIFESPANS[case][-1]


def test_each_date_issue_is_counted_separately(spark):
    cases = {
        "begin_illegible": (2, "", None, None),
        "end_illegible": (3, "2000", "????-06", None),
        "begin_future": (4, "2090", None, None),
        "end_future": (5, "2000", "2090", None),
        "end_before_begin": (6, "2010", "2005", None),
        "begin_below_min_year": (7, "0742", None, None),
        "end_below_min_year": (9, None, "1700", None),
        "first_album_after_declared_end": (10, None, "1969", "2022"),
        "last_album_before_declared_begin": (11, "2005", None, "1959"),
        "first_album_with_begin_below_min_year": (1, "0742", None, "2016"),
    }
    bands = [
        (f"{name}{i}", *dates) for name, (n, *dates) in cases.items() for i in range(n)
    ]
    build = make_build(
        spark,
        [artist(mbid, begin, end) for mbid, begin, end, _ in bands],
        [release(mbid, album_year, mbid) for mbid, _, _, album_year in bands],
    )
    expected = {name: n for name, (n, *_) in cases.items()} | {
        "begin_below_min_year": 7 + 1
    }
    assert (
        collect_by_key(count_date_issues(build.lazy_profiles), "counter", "n_bands")
        == expected
    )


def test_corrected_dates_are_validated_against_configured_year_range(spark):
    build = make_build(
        spark,
        [artist("a", "1998"), artist("b", "1998"), artist("c", "1750")],
        corrections=[("a", "end", "2007"), ("b", "end", "1500")],
        params=BuildParams(min_year=1700),
    )
    assert collect_by_key(build.lazy_profiles, "mbid", "y0", "y_end") == {
        "a": (1998, 2007),
        "b": (1998, None),
        "c": (1750, None),
    }


def test_albums_require_allowed_type_valid_year_and_single_band(spark, as_if_large):
    releases = [
        release("plain", "2000", "a"),
        release("no list", "2000", "a", secondary=None),
        release("null type", "2000", "a", secondary=[None]),
        release("soundtrack", "2000", "a", secondary=["Demo", "Soundtrack"]),
        release("credited twice", "2000", "a", "a", None),
        release("of a choir", "1850", "choir"),
        release("compilation", "2000", "a", secondary=["Demo", "Compilation"]),
        release("miswritten", "2000", "a", secondary=["demo"]),
        release("with a guest", "2000", "a", "guest"),
        release("of a stranger", "2000", "guest"),
        release("uncredited", "2000", artists=None),
        release("future", "2027", "a"),
        release("undated", None, "a"),
    ]
    albums = make_build(
        spark, [artist("a", "2010"), artist("choir", type="Choir")], releases
    ).albums
    assert collect_by_key(albums, "rg_mbid", "soundtrack") == {
        "plain": False,
        "no list": False,
        "null type": False,
        "soundtrack": True,
        "credited twice": False,
        "of a choir": False,
    }


def test_rejects_inverted_year_range():
    with pytest.raises(ValueError, match="min_year"):
        BuildParams(min_year=2030)
