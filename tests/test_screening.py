"""Tests for raw row validation, corrections and subset extraction."""

from collections import Counter

from spanline.operators.corrections import apply_corrections
from spanline.operators.screening import build_screening_report
from spanline.operators.subset import subset_extraction
from spanline.params import BAND_TYPES
from tests.support import (
    artist,
    row_multiset,
    collect_by_key,
    create_df,
    make_inputs,
    release,
)

RAW_ARTISTS = [
    artist("single"),
    *[artist("copied", genres=[("g", None, None), None])] * 3,
    artist("renamed"),
    artist("renamed", name=None),
    artist("resharded"),
    artist("resharded", shard_id=2),
    artist("reordered", genres=["g", "h"]),
    artist("reordered", genres=["h", "g"]),
    artist("emptied"),
    artist("emptied") | {"genres": None},
    artist("person", type="Person"),
    artist("untyped", type=None),
    artist(None),
    artist(None, name="other"),
]


def test_each_id_is_assigned_first_matching_status(spark):
    report = build_screening_report(
        create_df(spark, "raw_artists", RAW_ARTISTS), BAND_TYPES
    )
    assert collect_by_key(report, "mbid", "status", "n_rows", "n_versions") == {
        "single": ("accepted", 1, 1),
        "copied": ("accepted", 3, 1),
        "renamed": ("conflict", 2, 2),
        "resharded": ("conflict", 2, 2),
        "reordered": ("conflict", 2, 2),
        "emptied": ("conflict", 2, 2),
        "person": ("bad_type", 1, 1),
        "untyped": ("bad_type", 1, 1),
        None: ("no_id", 2, 2),
    }


def test_every_raw_row_is_accepted_or_quarantined(spark):
    inputs = make_inputs(spark, RAW_ARTISTS)
    assert row_multiset(inputs.artists, "mbid") == Counter([("single",), ("copied",)])
    assert row_multiset(inputs.quarantine()["rejected_artists"], "status") == {
        ("conflict",): 8,
        ("bad_type",): 2,
        ("no_id",): 2,
    }


def test_corrections_overwrite_or_nullify_only_targeted_fields(spark):
    artists = create_df(
        spark, "raw_artists", [artist(mbid, "1990", "2000") for mbid in "abcde"]
    )
    corrections = [
        ("a", "begin", "1985"),
        ("b", "end", None),
        ("c", "end", "2003"),
        ("c", "end", None),
        ("c", "end", "2001"),
        ("d", "Begin", "1970"),
        ("d", None, "1970"),
        (None, "begin", "1970"),
        ("unknown", "begin", "1970"),
    ]
    corrected = apply_corrections(artists, create_df(spark, "corrections", corrections))
    columns = ("begin_date", "end_date", "begin_corrected", "end_corrected")
    assert collect_by_key(corrected, "mbid", *columns) == {
        "a": ("1985", "2000", True, False),
        "b": ("1990", None, False, True),
        "c": ("1990", "2003", False, True),
        "d": ("1990", "2000", False, False),
        "e": ("1990", "2000", False, False),
    }


def test_subset_preserves_duplicates_without_join_fanout(spark, as_if_large):
    releases = [
        *[release("copied", "2000", "a", "b", "a")] * 2,
        release(None, "2000", None, "gone"),
        release("other", "2000", "c"),
        release("uncredited", "2000", artists=None),
    ]
    subset = subset_extraction(
        create_df(spark, "raw_artists", map(artist, ["a", "a", "b", "c", None])),
        create_df(spark, "raw_release_groups", releases),
        create_df(
            spark, "watch_list", [("a",), ("a",), ("b",), ("C",), ("gone",), (None,)]
        ),
    )
    assert row_multiset(subset.artists, "mbid") == {("a",): 2, ("b",): 1}
    assert row_multiset(subset.releases, "mbid") == {("copied",): 2, (None,): 1}
    assert row_multiset(subset.missing) == {("C",): 1, ("gone",): 1}
