"""Test that the album-to-band join is exact and avoids shuffling most albums."""

import pytest

from spanline.operators.releases import build_albums
from spanline.storage import key_filter
from tests.support import row_multiset, create_df, settings, uuid
from tests.test_data_volume import exchanges

SCHEMA = (
    "rg_mbid string, title string, y int, soundtrack boolean, credits array<string>"
)
BANDS = [*map(uuid, range(475)), "no uuid"]
NON_BAND_IDS = [*map(uuid, range(475, 500)), "no band"]


def albums_and_expected(spark, stored):
    credited_artists = enumerate((BANDS + NON_BAND_IDS) * 2)
    rows = [
        (uuid(1_000 + k), f"title {k}", 1990, False, [mbid])
        for k, mbid in credited_artists
    ]
    multi_artist_row = ("shared", "split", 1990, False, BANDS[:2])
    bands_df = create_df(spark, "mbid string", zip([*BANDS, BANDS[0], None]))
    albums_df = build_albums(
        create_df(spark, SCHEMA, [*rows, multi_artist_row]), bands_df, stored=stored
    )
    return albums_df, {
        (credits[0], *row): 1 for *row, credits in rows if credits[0] in BANDS
    }


@pytest.mark.parametrize("stored", [False, True])
def test_shuffles_only_potentially_unmatched_releases(spark, as_if_large, stored):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        albums_df, expected = albums_and_expected(spark, stored)
        assert sorted(map(tuple, albums_df.collect())) == sorted(expected)
    release_exchanges = [
        node
        for node in exchanges(albums_df)
        if "title" in node.schema().catalogString()
    ]
    assert (
        sum(
            node.metrics().apply("shuffleRecordsWritten").value()
            for node in release_exchanges
        )
        < 150
    )


def test_saturated_key_filter_does_not_drop_albums(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    albums_df, expected = albums_and_expected(spark, stored=True)
    assert row_multiset(albums_df) == expected
