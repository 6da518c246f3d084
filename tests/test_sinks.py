"""Byte-level tests for the output formats."""

import gzip
import hashlib
import json
import uuid as uuids
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from spanline.errors import DuplicateKeyError
from spanline.queries import exports, tables
from spanline.sinks import blobs
from spanline.sinks.chunks import RankedTable, OutputTarget
from spanline.sinks.columnar import read_columnar_json, write_columnar_json
from spanline.sinks.parquet import measure_sort_order, write_ordered_parquet
from spanline.sources.blobs import describe_blobs, read_ids, read_links, read_timeline
from tests.support import (
    row_multiset,
    collect_by_key,
    read_folder_bytes,
    create_df,
    run_sql,
    settings,
    uuid,
)

SCHEMA = "id string, year int, tags array<struct<name: string>>"
KEY = ["id", "year"]
SORTED_ROWS = [
    ("B", 1, []),
    ("a", 1, [{"name": None}]),
    ("a", 2, None),
    ("a", None, [{"name": '"\n'}]),
    ("\uffff", 1, []),
    ("🎸", 1, []),
    (None, 1, []),
]
TIMELINE_SCHEMA = """
    i long, mbid string, name string, y0 short, y1 short, ended boolean,
    y_end_is_declared boolean, n_albums short
"""
TIMELINE = [
    (0, uuid(0), "Žü\n🎸", 1850, 1900, True, False, 255),
    (1, uuid(1), None, 1990, 1990, False, True, 0),
    (2, uuid(2), "", 2000, 32767, True, True, 3),
    (3, uuid(3), "d", 2001, 2002, False, False, 1),
    (4, uuid(4), "e", 2002, 2002, False, False, 1),
]
GENRE_CODES = {0: [300, 2], 1: [0], 2: [65535], 3: [1, 0, 2], 4: [7]}
LINKS = [(0, 1, 255), (0, 4, 1), (1, 2, 2), (3, 4, 1)]


@pytest.fixture
def target(spark, tmp_path):
    return OutputTarget.at(spark, str(tmp_path / "out"))


def numbers(byte_width, values):
    return b"".join(int(value).to_bytes(byte_width, "little") for value in values)


def timeline_bytes(bands, genre_codes):
    names = [(band[2] or "").encode() + b"\n" for band in bands]
    code_lists = [genre_codes[band[0]] for band in bands]
    counts = [len(bands), sum(map(len, code_lists))]
    offsets = [
        *accumulate(map(len, names), initial=0),
        *accumulate(map(len, code_lists), initial=0),
    ]
    years = [band[3 + k] + 32768 * band[5 + k] for band in bands for k in (0, 1)]
    arrays = numbers(4, counts + offsets) + numbers(
        2, years + [c for codes in code_lists for c in codes]
    )
    return b"MFZ1\1\0\0\0" + arrays + bytes(band[7] for band in bands) + b"".join(names)


def link_bytes(links):
    src, dst, shared = ([link[k] for link in links] for k in range(3))
    return b"MLN1\1\0\0\0" + numbers(4, [len(links), *src, *dst]) + bytes(shared)


def id_bytes(bands):
    packed = b"".join(uuids.UUID(band[1]).bytes for band in bands)
    return b"MID1\1\0\0\0" + numbers(4, [len(bands), 0]) + packed


def read_decompressed_blobs(folder):
    files = sorted(read_folder_bytes(folder).items())
    return [
        gzip.decompress(data) if name.endswith(".gz") else data for name, data in files
    ]


@pytest.fixture(params=[100, 0], ids=["in one task", "in ranges"])
def either_ranking(request, monkeypatch, as_if_large):
    monkeypatch.setattr("spanline.sinks.chunks.ROWS_RANKED_IN_ONE_TASK", request.param)


def test_parquet_rows_are_sorted_by_key_across_files(
    spark, tmp_path, target, either_ranking
):
    ranked = RankedTable.by(create_df(spark, SCHEMA, SORTED_ROWS[::-1]), KEY)
    assert write_ordered_parquet(ranked, target, 3) == 7
    files = [pq.ParquetFile(path) for path in sorted((tmp_path / "out").iterdir())]
    assert [file.metadata.num_rows for file in files] == [3, 3, 1]
    assert files[0].metadata.row_group(0).column(0).compression == "ZSTD"
    assert [
        tuple(row.values()) for file in files for row in file.read().to_pylist()
    ] == SORTED_ROWS
    assert row_multiset(measure_sort_order(spark.read.parquet(target.folder), KEY)) == {
        (7, "B|1", "~|1", 0): 1
    }

    pq.write_table(
        files[0].read().take([2, 2, 0]), tmp_path / "out/part-00000003.parquet"
    )
    assert (
        measure_sort_order(spark.read.parquet(target.folder), KEY).first().order_breaks
        == 3
    )


def test_empty_table_preserves_schema_and_has_no_chunks(spark, target):
    empty_df = create_df(spark, SCHEMA, [])
    write_ordered_parquet(RankedTable.by(empty_df, KEY), target / "table")
    stored_df = spark.read.parquet((target / "table").folder)
    assert stored_df.dtypes == empty_df.dtypes
    assert tuple(measure_sort_order(stored_df, KEY).first()) == (0, None, None, 0)
    write_columnar_json(RankedTable.by(empty_df, KEY), target / "json")
    assert (
        read_columnar_json(spark, (target / "json").folder, empty_df.schema).count()
        == 0
    )


def test_rejects_duplicate_key(spark, either_ranking):
    with pytest.raises(DuplicateKeyError, match="'id': 'a', 'year': None"):
        RankedTable.by(create_df(spark, SCHEMA, [*SORTED_ROWS, ("a", None, [])]), KEY)


def test_columnar_json_preserves_null_positions(spark, target):
    df = create_df(spark, SCHEMA, SORTED_ROWS[::-1])
    write_columnar_json(RankedTable.by(df, KEY), target, 4)
    assert [
        json.loads(document) for document in read_decompressed_blobs(target.folder)
    ] == [
        dict(zip(df.columns, map(list, zip(*rows, strict=True)), strict=True))
        for rows in (SORTED_ROWS[:4], SORTED_ROWS[4:])
    ]
    decoded_df = read_columnar_json(spark, target.folder, df.schema)
    assert row_multiset(decoded_df, "chunk", "position", *KEY) == Counter(
        (*divmod(k, 4), *row[:2]) for k, row in enumerate(SORTED_ROWS)
    )


def test_output_bytes_are_independent_of_row_order_partitioning_and_batch_size(
    spark, target, monkeypatch
):
    monkeypatch.setattr("spanline.sinks.parquet.ROW_GROUP_ROWS", 4_000)
    source_df = spark.range(30_000).selectExpr(
        "sha2(string(id), 256) AS id", "int(id % 7) AS year"
    )

    def write_and_read_bytes(df, name):
        write_ordered_parquet(RankedTable.by(df, KEY), target / name / "table", 25_000)
        write_columnar_json(RankedTable.by(df, KEY), target / name / "json", 25_000)
        return read_folder_bytes((target / name).folder)

    baseline = write_and_read_bytes(source_df, "first")
    conf_overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "333",
    }
    monkeypatch.setattr("spanline.sinks.chunks.ROWS_RANKED_IN_ONE_TASK", 0)
    with settings(spark, conf_overrides):
        assert write_and_read_bytes(source_df.repartition(5), "second") == baseline
    assert len(baseline) == 4
    assert baseline["json/part-00000000.json.gz"][3:8] == bytes(5)


def test_blobs_match_client_layout_and_round_trip(spark, target):
    timeline_df = create_df(spark, TIMELINE_SCHEMA, TIMELINE[::-1])
    genre_rows = [
        (i, position, code)
        for i in GENRE_CODES
        for position, code in enumerate(GENRE_CODES[i])
    ]
    genre_codes_df = create_df(
        spark, "i long, position int, genre_code int", genre_rows[::-1]
    )
    links = create_df(spark, "src long, dst long, shared short", LINKS[::-1])
    blobs.write_timeline_blobs(timeline_df, genre_codes_df, target / "bands", 2)
    blobs.write_link_blobs(timeline_df, links, target / "links", 2)
    blobs.write_id_blobs(timeline_df, target / "ids", 2)

    bands, links, ids = ((target / name).folder for name in ("bands", "links", "ids"))
    chunks = [TIMELINE[:2], TIMELINE[2:4], TIMELINE[4:]]
    assert read_decompressed_blobs(bands) == [
        timeline_bytes(chunk, GENRE_CODES) for chunk in chunks
    ]
    assert read_decompressed_blobs(links) == [
        link_bytes(part) for part in (LINKS[:3], LINKS[3:], [])
    ]
    assert read_decompressed_blobs(ids) == [id_bytes(chunk) for chunk in chunks]

    decoded_rows = sorted(map(tuple, read_timeline(spark, bands, 2).collect()))
    assert decoded_rows == [
        (i, name or "", *rest, GENRE_CODES[i]) for i, _, name, *rest in TIMELINE
    ]
    assert row_multiset(read_links(spark, links)) == Counter(LINKS)
    assert collect_by_key(read_ids(spark, ids, 2), "i", "mbid") == {
        i: uuid(i) for i in range(5)
    }
    with pytest.raises(PySparkException, match="is no MLN1 file"):
        read_links(spark, bands).collect()


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "part-00000000.bin").write_bytes(id_bytes(TIMELINE)[:-1])
    with pytest.raises(PySparkException, match="buffer is smaller"):
        read_ids(spark, str(tmp_path)).collect()


def test_links_encoded_by_multiple_tasks_form_one_sorted_file_per_chunk(
    spark, target, as_if_large, monkeypatch
):
    links = [(src, dst, 1 + dst % 255) for src in range(3) for dst in range(3, 400)]
    lineage_df = create_df(spark, "src long, dst long, shared short", links[::-1])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        blobs.write_link_blobs(spark.range(3).toDF("i"), lineage_df, target, 2)
    assert read_decompressed_blobs(target.folder) == [
        link_bytes(links[:794]),
        link_bytes(links[794:]),
    ]

    monkeypatch.setattr("spanline.sources.blobs.LINKS_PER_BATCH", 100)
    monkeypatch.setattr("spanline.sources.stored_files.BLOCK_BYTES", 100)
    assert row_multiset(read_links(spark, target.folder)) == Counter(links)
    metadata_df = describe_blobs(spark, target.folder, blobs.LINKS)
    assert row_multiset(metadata_df, "n_bytes", "sha256") == Counter(
        (len(data), hashlib.sha256(data).hexdigest())
        for data in read_decompressed_blobs(target.folder)
    )


def test_rejects_out_of_range_link(spark, target):
    lineage_df = create_df(spark, "src long, dst long, shared short", [(0, 2**32, 1)])
    with pytest.raises(PySparkException, match="not in range"):
        blobs.write_link_blobs(spark.range(1).toDF("i"), lineage_df, target)


@pytest.mark.parametrize("mbid", [uuid(1).upper(), uuid(1)[:-2], uuid(1) + "\n", None])
def test_rejects_non_canonical_uuid(spark, target, mbid):
    with pytest.raises(PySparkException, match="no canonical UUID"):
        blobs.write_id_blobs(
            create_df(spark, "i long, mbid string", [(0, mbid)]), target
        )


def test_exported_blobs_match_reference_sql(spark, data_dir):
    def fetch_sorted_rows(sql):
        return sorted(tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())

    def fingerprint(data):
        return len(data), hashlib.sha256(data).hexdigest()

    timeline = fetch_sorted_rows(tables.BUILD_TIMELINE_SQL)
    links = fetch_sorted_rows(tables.BAND_LINEAGE_SQL)
    genre_rows = fetch_sorted_rows(tables.ENCODE_TIMELINE_GENRES_SQL)
    genre_codes = {}
    for i, _, code in genre_rows:
        genre_codes.setdefault(i, []).append(code)
    assert row_multiset(exports.export_timeline_blobs(spark, data_dir)) == {
        (
            0,
            len(timeline),
            len(genre_rows),
            *fingerprint(timeline_bytes(timeline, genre_codes)),
        ): 1
    }
    assert row_multiset(exports.export_link_blobs(spark, data_dir)) == {
        ("lineage", 0, len(links), *fingerprint(link_bytes(links))): 1,
        ("frieze_ids", 0, len(timeline), *fingerprint(id_bytes(timeline))): 1,
    }
