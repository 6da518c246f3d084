"""Tests that incrementally merging the update feed gives the same result as a full rebuild."""

import pytest
from pyspark.sql import functions as F

from spanline.params import ARTIST, RELEASE
from spanline.plans.inputs import Inputs
from spanline.plans.refresh import rebuild, refresh, start_live_catalogue
from spanline.plans.upsert import merge_feed, initialise_extraction, upsert
from spanline.storage import store as table_store
from spanline.storage.store import TableStore
from tests.small_catalogue import DUO, MIDDLE, NEW, OLD, UNDATED
from tests.support import (
    artist,
    artist_line,
    row_multiset,
    collect_by_key,
    deletion,
    read_folder_bytes,
    create_df,
    release,
    release_line,
    update,
)

EDITS = [
    update(1, ARTIST, artist_line(OLD, name="late and older"), hour=1),
    update(2, ARTIST, artist_line(NEW, name="cannot revive"), hour=1),
    update(3, ARTIST, artist_line(OLD, name="loses the tie"), hour=2),
    update(4, ARTIST, artist_line(OLD, name="wins"), hour=2),
    deletion(5, ARTIST, NEW, hour=2),
    update(6, ARTIST, artist_line(DUO, type="Person"), hour=1),
    update(7, ARTIST, artist_line("added"), hour=1),
    update(8, ARTIST, artist_line(OLD, name="cut off")[:-1], hour=9),
]


@pytest.mark.parametrize(
    "pieces",
    [[EDITS * 2], [EDITS[3:], EDITS[:3], EDITS]],
    ids=["at once", "newest first"],
)
def test_upsert_keeps_latest_update_regardless_of_arrival_order(
    spark, small_inputs, tmp_path, pieces
):
    store = TableStore(spark, str(tmp_path))
    initial = initialise_extraction(store, artists=small_inputs.artists)
    expected = collect_by_key(initial.read("artists"), "mbid", "name", "update_id")
    merge_feed(
        store.begin(), create_df(spark, "dump_updates", [deletion(99, ARTIST, MIDDLE)])
    )
    assert (
        collect_by_key(store.current().read("artists"), "mbid", "name", "update_id")
        == expected
    )

    for batch in pieces:
        merged = upsert(store, create_df(spark, "dump_updates", batch))
    del expected[NEW], expected[DUO]
    expected |= {OLD: ("wins", 4), "added": ("band added", 7)}
    assert (
        collect_by_key(merged.read("artists"), "mbid", "name", "update_id") == expected
    )
    assert row_multiset(merged.read("quarantine"), "update_id", "status") == {
        (8, "malformed"): 1
    }


def assert_equals_rebuild(live, inputs, updates):
    rebuilt = rebuild(inputs, create_df(inputs.spark, "dump_updates", updates))
    assert sorted(live.read("bands").collect()) == sorted(rebuilt.profiles.collect())
    assert row_multiset(live.read("density")) == row_multiset(rebuilt.density)
    mbid_by_index = collect_by_key(rebuilt.timeline, "i", "mbid")
    links = {
        (mbid_by_index[src], mbid_by_index[dst], shared): 1
        for src, dst, shared in rebuilt.lineage.collect()
    }
    assert row_multiset(live.read("links")) == links


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, small_inputs, tmp_path):
    store = TableStore(spark, str(tmp_path))
    start_live_catalogue(store, small_inputs, density=True, lineage=True)

    # Removing one credit makes the "duet" genre eligible, and an earlier album reverses a link.
    first_batch = [
        deletion(1, RELEASE, "duet0"),
        update(2, RELEASE, release_line("demo", "1970", MIDDLE)),
    ]
    live = refresh(store, create_df(spark, "dump_updates", first_batch))
    assert_equals_rebuild(live, small_inputs, first_batch)
    assert row_multiset(live.read("band_changes")) == {
        (MIDDLE, "changed", "y0;y_first_album", 1983, 1970, 1986, 1986): 1
    }
    assert row_multiset(live.read("link_changes")) == {
        (OLD, MIDDLE, "removed", 2, None): 1,
        (MIDDLE, OLD, "added", None, 2): 1,
        (OLD, DUO, "added", None, 1): 1,
        (MIDDLE, DUO, "added", None, 1): 1,
    }

    # Another band's release makes the genre ineligible again, affecting a band with no updates.
    second_batch = [
        update(3, RELEASE, release_line("duet again", "2000", NEW, "guest"), hour=1),
        update(4, RELEASE, release_line("demo", "1970", UNDATED), hour=1),
        update(5, ARTIST, artist_line(OLD, "1980", "1984", ["jazz"], ["ann"]), hour=1),
    ]
    live = refresh(store, create_df(spark, "dump_updates", second_batch))
    assert_equals_rebuild(live, small_inputs, first_batch + second_batch)
    assert (OLD, MIDDLE, "added", None, 1) in row_multiset(live.read("link_changes"))

    replayed = refresh(
        store, create_df(spark, "dump_updates", first_batch + second_batch)
    )
    assert (
        replayed.read("band_changes").isEmpty()
        and replayed.read("link_changes").isEmpty()
    )
    assert row_multiset(replayed.read("links")) == row_multiset(live.read("links"))
    assert row_multiset(replayed.read("density")) == row_multiset(live.read("density"))


def test_stale_updates_do_not_overwrite_or_restore_rows_after_compaction(
    spark, small_inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_store, "MAX_PATCHES", 1)
    store = TableStore(spark, str(tmp_path))
    initialise_extraction(store, artists=small_inputs.artists)
    expected = row_multiset(
        upsert(store, create_df(spark, "dump_updates", EDITS[3:])).read("artists"),
        "name",
    )
    compacted = upsert(store, create_df(spark, "dump_updates", []))
    assert {folder.split("/")[0] for folder in compacted.table_folders()} == {"v000003"}
    merged = upsert(store, create_df(spark, "dump_updates", EDITS[:3]))
    assert row_multiset(merged.read("artists"), "name") == expected


def test_single_update_reads_small_fraction_of_store(spark, tmp_path):
    def hash_expr(expr):
        return F.expr(f"sha2(string({expr}), 256)")

    def generate_rows(table_name, template_row, n_rows, **overrides):
        df = create_df(spark, table_name, [template_row]).selectExpr(
            "*", f"explode(sequence(1, {n_rows})) AS k"
        )
        return df.withColumns(overrides).drop("k")

    def get_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return max(statistics.get(i).getBytesRead() for i in range(statistics.size()))

    band = artist("", genres=["rock"], members=[""])
    members = F.transform(
        "members", lambda member: member.withField("mbid", hash_expr("k DIV 2"))
    )
    album = release("", "1990")
    credit = F.array(hash_expr("k"))
    inputs = Inputs.of(
        generate_rows(
            "raw_artists",
            band,
            60_000,
            mbid=hash_expr("k"),
            name=hash_expr("-k"),
            members=members,
        ),
        generate_rows(
            "raw_release_groups", album, 60_000, mbid=hash_expr("-k"), artists=credit
        ),
    )
    store = TableStore(spark, str(tmp_path))
    initial = start_live_catalogue(store, inputs, density=True, lineage=True)
    stored_bytes = sum(map(len, read_folder_bytes(initial.folder).values()))
    updated_mbid, linked_mbid = (
        spark.range(1).select(hash_expr(10), hash_expr(11)).first()
    )

    bytes_before = get_bytes_read()
    earlier_album = update(1, RELEASE, release_line("new", "1980", updated_mbid))
    live = refresh(store, create_df(spark, "dump_updates", [earlier_album]))
    assert 0 < get_bytes_read() - bytes_before < stored_bytes / 5
    assert row_multiset(live.read("link_changes")) == {
        (updated_mbid, linked_mbid, "added", None, 1): 1
    }
