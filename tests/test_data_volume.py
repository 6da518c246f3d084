"""Tests for shuffle, broadcast and storage volume, which drive job cost on large catalogues."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from spanline.operators.timeline import encode_genres
from spanline.plans.catalogue import build_catalogue
from spanline.plans.delivery import begin_delivery, write_archive_tables
from spanline.plans.refresh import start_live_catalogue
from spanline.plans.validate import build_check_suites
from spanline.sinks import blobs, chunks
from spanline.storage import keyed
from spanline.storage.scratch import stage
from spanline.storage.store import TableStore
from tests.support import (
    artist,
    row_multiset,
    read_folder_bytes,
    create_df,
    make_inputs,
    to_local_path,
    release,
    settings,
    update,
    uuid,
)


def exchanges(df, node_name="Exchange"):
    """Return physical plan nodes with the given name. AQE hides them, so it must be disabled."""

    def find_nodes(node):
        children = (node.children().apply(k) for k in range(node.children().size()))
        return [node] * (node.nodeName() == node_name) + [
            n for c in children for n in find_nodes(c)
        ]

    return find_nodes(df._jdf.queryExecution().executedPlan())


def exchanged_columns(df, node_name="Exchange"):
    return "".join(node.schema().catalogString() for node in exchanges(df, node_name))


@pytest.fixture
def fixed_plans(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def shuffled_for(monkeypatch, fixed_plans):
    """Record the shuffled columns of each table written during the test, keyed by table name."""
    columns_by_table = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        columns_by_table[path.split("/")[-1].split("-")[0]] = exchanged_columns(
            writer._df
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return columns_by_table


def test_build_does_not_shuffle_member_lists_or_string_ids(
    small_inputs, small_catalogue, tmp_path, shuffled_for, as_if_large
):
    catalogue = build_catalogue(small_inputs, str(tmp_path))
    for name, df in catalogue.tables.items():
        expected_df = small_catalogue.tables[name]
        assert sorted(map(str, df.collect())) == sorted(map(str, expected_df.collect()))
    assert not shuffled_for["members"] and "members" not in shuffled_for["profiles"]
    assert "mbid:string" not in shuffled_for["albums"] + shuffled_for["seats"]


@pytest.mark.parametrize("suite", ["band_keys", "lifespans", "albums", "lineage"])
def test_checks_shuffle_packed_ids(small_inputs, small_catalogue, shuffled_for, suite):
    violations = build_check_suites(small_catalogue, small_inputs)[suite]()
    shuffled = exchanged_columns(violations) + "".join(shuffled_for.values())
    assert "mbid:binary" in shuffled and "mbid:string" not in shuffled


def test_timeline_blob_bytes_are_not_shuffled(
    spark, small_catalogue, monkeypatch, fixed_plans
):
    written = []
    monkeypatch.setattr(
        blobs, "write_pieces", lambda pieces, *_: written.append(pieces)
    )
    codes = create_df(
        spark, "i long, position int, genre_code int", [(0, 0, 1), (0, 1, 0)]
    )
    blobs.write_timeline_blobs(small_catalogue.tables["frieze"], codes, None)
    assert "bytes" not in exchanged_columns(written[0].repartition(chunks.CHUNK))


def test_bulk_key_lookup_shuffles_few_unmatched_rows(
    spark, tmp_path, fixed_plans, as_if_large
):
    df = spark.range(20_000).selectExpr("string(id) AS key", "id AS value")
    txn = TableStore(spark, str(tmp_path)).begin()
    txn.replace("t", df, "key")
    changes = [("0", None, True), ("50", -1, False), ("51", -1, False)]
    txn.patch(
        "t",
        create_df(spark, "key string, value long, removed boolean", changes),
        ["key"],
    )
    result = txn.read(
        "t", keyed.LookupKeys.of(df.where("value % 50 = 0").select("key"))
    )
    assert dict(result.collect()) == {str(k): k for k in range(50, 20_000, 50)} | {
        "50": -1
    }
    counts = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in exchanges(result)
    ]
    assert 0 < max(counts) < 1_500


def test_staged_and_stored_tables_are_compressed_with_zstd(spark, small_catalogue):
    for df in (
        stage(spark.range(1, numPartitions=1), "probe"),
        small_catalogue.tables["bands"],
    ):
        footers = [pq.read_metadata(to_local_path(path)) for path in df.inputFiles()]
        assert {
            f.row_group(0).column(0).compression for f in footers if f.num_rows
        } == {"ZSTD"}


def test_encode_genres_broadcasts_only_the_genre_lookup(small_catalogue, fixed_plans):
    codes = encode_genres(
        *(small_catalogue.tables[name] for name in ("frieze", "bands", "genres"))
    )
    broadcast_schema = exchanged_columns(codes, "BroadcastExchange")
    assert broadcast_schema == "struct<genre_code:bigint,genre_mbid:string>"


def test_live_catalogue_stores_extraction_without_shuffle(
    spark, tmp_path, shuffled_for, as_if_large
):
    inputs = make_inputs(spark, map(artist, "aab"), [release("r", "1990", "a")] * 2)
    snapshot = start_live_catalogue(TableStore(spark, str(tmp_path)), inputs)
    assert row_multiset(snapshot.read("bands"), "mbid", "n_albums") == {
        ("a", 1): 1,
        ("b", 0): 1,
    }
    assert shuffled_for["artists"] == shuffled_for["releases"] == ""


def test_uuid_sort_uses_packed_ids_and_preserves_string_order(
    spark, monkeypatch, shuffled_for
):
    monkeypatch.setattr(chunks, "ROWS_RANKED_IN_ONE_TASK", 0)
    expected = [*(uuid(k << 28) for k in range(16)), None]
    ranked = chunks.RankedTable.by(
        create_df(spark, "mbid string", zip(expected[::-1])), ["mbid"]
    )
    assert [row.mbid for row in ranked.rows.orderBy(ranked.rank).collect()] == expected
    assert "mbid:binary" in shuffled_for["sorted"]


def test_archive_tables_written_from_sorted_runs_are_byte_identical(
    spark, small_catalogue, tmp_path, monkeypatch
):
    def write_archive():
        target = begin_delivery(spark, str(tmp_path))
        return write_archive_tables(small_catalogue.tables, target), read_folder_bytes(
            target.folder
        )

    expected = write_archive()
    monkeypatch.setattr(chunks, "ROWS_RANKED_IN_ONE_TASK", 0)
    assert chunks.RankedTable.by(small_catalogue.tables["bands"], ["mbid"]).in_runs
    assert write_archive() == expected
