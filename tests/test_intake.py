"""Tests for ingesting correction CSVs, JSON Lines, count records and legacy exports.

All malformed input is synthetic.
"""

import csv
import gzip
import hashlib
import io
import json
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spanline.errors import DataError
from spanline.plans import intake
from spanline.quality.counts import (
    COUNT_KEYS,
    reconcile_counts,
    build_single_count_record,
    summarise_counts,
)
from spanline.quality.deliveries import audit_deliveries
from spanline.queries import checks, exports, ingest
from spanline.schemas import CORRECTION_COLUMNS
from spanline.sources.band_exports import BAND_EXPORT_PATHS
from spanline.sources.corrections import read_corrections
from spanline.sources.jsonl import read_releases, write_extraction
from tests.support import (
    artist,
    row_multiset,
    collect_by_key,
    create_df,
    release,
    read_input_rows,
)

HEADER = ",".join(CORRECTION_COLUMNS)


def test_csv_parsing_handles_quotes_newlines_and_malformed_records(spark, tmp_path):
    long_text = '""\n,' * 20_000
    files = [
        (1, f'\n\r\n{HEADER}\r\na, b ,"","x,""y""\r\nz",c\\\r\n\r\n#,,,,\n#,,,,'),
        (2, f'{HEADER}\na,b,c\na,b,c,d,e,f\n""\nit"s,cr\rhere,3,"{long_text}",5\n'),
        (3, HEADER),
        (4, ""),
    ]
    loaded = intake.load_corrections(
        create_df(spark, "correction_files", files), str(tmp_path)
    )
    assert row_multiset(loaded.read("corrections")) == {
        (1, "a", " b ", None, 'x,"y"\r\nz', "c\\"): 1,
        (1, "#", None, None, None, None): 2,
        (2, 'it"s', "cr\rhere", "3", long_text.replace('""', '"'), "5"): 1,
    }
    malformed = collect_by_key(loaded.read("misshapen_records"), "text", "n_fields")
    assert malformed == {"a,b,c": 3, "a,b,c,d,e,f": 6, '""': 1}


def test_corrections_file_is_optional_but_must_be_well_formed(spark, tmp_path):
    empty_df = read_corrections(spark, None)
    assert (tuple(empty_df.columns), empty_df.count()) == (CORRECTION_COLUMNS, 0)
    (tmp_path / "list.csv").write_text(f"{HEADER}\na,begin,1990\n")
    with pytest.raises(DataError, match="record 1 has 3 fields"):
        read_corrections(spark, str(tmp_path / "list.csv"))


def test_stored_correction_files_are_parsed_and_validated(spark, data_dir):
    rows = [
        (file["file_id"], *(field or None for field in record))
        for file in read_input_rows(data_dir, "correction_files")
        for record in list(
            filter(None, csv.reader(io.StringIO(file["content"], newline="")))
        )[1:]
        if len(record) == 5
    ]
    assert row_multiset(ingest.read_correction_files(spark, data_dir)) == Counter(rows)

    known_mbids = {row["mbid"] for row in read_input_rows(data_dir, "raw_artists")} - {
        None
    }
    expected = Counter(
        (file, "corrections_invalid", mbid, field, 1)
        for file, mbid, field, *_ in rows
        if mbid not in known_mbids or field not in ("begin", "end", None)
    )
    for (file, mbid, field), n in Counter(row[:3] for row in rows).items():
        expected[file, "corrections_duplicate", mbid, field, n] += n > 1
    for file, n in Counter(row[0] for row in rows).items():
        expected[file, "corrections_file_too_large", None, None, n] += n > 50
    assert row_multiset(checks.check_corrections(spark, data_dir)) == +expected


def test_jsonl_round_trips_values_and_raises_on_schema_mismatch(spark, tmp_path):
    artists = [
        artist("a", "", name=' "q"\t\r\n\u2028🎸 ', genres=[(None, None, None), None]),
        artist("b", name=None) | {"members": None},
        artist("p", type="Person"),
    ]
    raw_artists = create_df(spark, "raw_artists", artists)
    raw_releases = create_df(
        spark, "raw_release_groups", [release("r", None, None, "a")] * 2
    )
    write_extraction(raw_artists, raw_releases, f"{tmp_path}/jsonl")
    loaded = intake.load_extraction(spark, f"{tmp_path}/jsonl", f"{tmp_path}/store")
    assert sorted(loaded.read("raw_artists").collect()) == raw_artists.collect()
    assert collect_by_key(loaded.read("releases"), "mbid", "artists") == {
        "r": [None, "a"]
    }
    assert row_multiset(loaded.read("rejected_artists"), "mbid", "status") == {
        ("p", "bad_type"): 1
    }

    (tmp_path / "jsonl/raw_artists/extra.json").write_text(
        '{"mbid": "c", "genres": "rock"}\n'
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="extra.json does not fit"
    ):
        intake.load_extraction(spark, f"{tmp_path}/jsonl", f"{tmp_path}/store")


@pytest.mark.parametrize(
    "line",
    [
        '{"mbid":"a"}{"mbid":"b"}',
        '{"mbid":"a"},{"mbid":"b"}',
        '{"mbid":"a"} junk',
        '[{"mbid":"a"},{"mbid":"b"}]',
        '{"mbid":{"x":1},"title":["t"]}',
        '{"mbid":"a","artists":[{"id":"z"}]}',
        "null",
    ],
)
def test_jsonl_requires_exactly_one_valid_record_per_line(spark, tmp_path, line):
    (tmp_path / "raw_artists").write_text('{"mbid":"a"}\n')
    (tmp_path / "raw_release_groups").write_text(f'{{"mbid":"r"}}\n{line}\n')
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="does not fit its schema"
    ):
        intake.load_extraction(spark, str(tmp_path), f"{tmp_path}/store")


def test_jsonl_accepts_json_like_strings_and_blank_lines(spark, tmp_path):
    line = json.dumps({"mbid": "r", "title": '{"x":1}', "artists": ["[unknown]"]})
    (tmp_path / "releases").write_text(f"\n{line}\r\n \n")
    (row,) = read_releases(spark, f"{tmp_path}/releases").collect()
    assert (row.title, row.artists) == ('{"x":1}', ["[unknown]"])


def test_single_count_record_covers_all_shards_and_partial_totals_are_not_reported(
    spark,
):
    artists = create_df(spark, "raw_artists", [artist("a"), artist("b", shard_id=2)])
    releases = create_df(spark, "raw_release_groups", [release("r", None)])
    record = '{"artists_kept": 2, "release_groups_kept": 1}'
    assert (
        summarise_counts(
            artists, releases, build_single_count_record(spark, record)
        ).match
        is True
    )

    def get_totals(*extra_records):
        records = create_df(spark, "extraction_records", [(1, record), *extra_records])
        return summarise_counts(artists, releases, records).recorded

    assert get_totals() is None
    assert get_totals((2, record[:-1])) == {"unreadable": True}
    assert get_totals((2, '{"artists_kept": 1}')) == dict.fromkeys(COUNT_KEYS) | {
        "artists_kept": 3
    }


def test_counts_match_is_null_for_missing_or_invalid_count_record(spark):
    cases = {
        '{"artists_kept": 1, "release_groups_kept": 0, "artists_dropped": "many"}': True,
        '{"artists_kept": 2, "release_groups_kept": 0}': False,
        '{"artists_kept": 2}': None,
        '{"artists_kept": "1", "release_groups_kept": 0}': None,
        '{"artists_kept": 1.0, "release_groups_kept": 0}': None,
        '{"artists_kept": 1, "release_groups_kept": 0, "rel': None,
        "[1, 0]": None,
        None: None,
    }
    artist_rows = [artist("a", shard_id=k) for k in range(len(cases) + 1)]
    artists = create_df(spark, "raw_artists", artist_rows)
    releases = create_df(spark, "raw_release_groups", [])
    records = create_df(spark, "extraction_records", enumerate(cases))
    reconciled = collect_by_key(
        reconcile_counts(artists, releases, records), "shard_id", "counts_match"
    )
    assert reconciled == dict(enumerate([*cases.values(), None]))

    def counts_match(*shard_ids):
        predicate = f"shard_id IN ({', '.join(map(str, shard_ids))})"
        return summarise_counts(
            artists.where(predicate), releases, records.where(predicate)
        ).match

    assert (counts_match(0), counts_match(0, 2), counts_match(0, 1, 2)) == (
        True,
        None,
        False,
    )


def test_delivery_audit_classifies_each_failure_type(spark):
    digest = hashlib.sha256(b"x").hexdigest()
    manifest = json.dumps(
        {"output_sha256": dict.fromkeys(["same", "changed", "gone"], digest)}
    )
    bad_manifests = [manifest[:-1], manifest + "}"]
    bad_manifests += ['{"output_sha256": {"same": 1}}', '{"output_sha256": []}']
    files = [("d", "manifest.json", manifest.encode())]
    files += [("d", "changed", b"y"), ("d", "a/manifest.json", b"")]
    files += [
        (f"bad{k}", "manifest.json", text.encode())
        for k, text in enumerate(bad_manifests)
    ]
    files += [("bad4", "manifest.json", manifest.encode().replace(b"gone", b"\xff"))]
    files += [
        (folder, "same", b"x") for folder in ("d", *(f"bad{k}" for k in range(6)))
    ]
    audited = audit_deliveries(create_df(spark, "delivery_files", files))
    assert row_multiset(audited, "file_path", "status") == {
        ("same", "ok"): 1,
        ("changed", "altered"): 1,
        ("gone", "missing"): 1,
        ("a/manifest.json", "stale"): 1,
        ("same", "no_manifest"): 6,
    }


def export_file(folder, **overrides):
    columns = {
        "mbid": ["a", None],
        "name": ["", "🎸"],
        "type": [None] * 2,
        "y0": [1990, None],
    }
    document = json.dumps(columns | {"country": ["XA"] * 2} | overrides)
    return (folder, BAND_EXPORT_PATHS[0], gzip.compress(document.encode()))


def test_import_is_idempotent_and_quarantines_invalid_exports(spark, tmp_path):
    files = [
        export_file("sound"),
        export_file("ragged", y0=[1]),
        export_file("text year", y0=["1990", 1]),
        export_file("huge year", y0=[2**40, 1]),
        export_file("number name", name=[1, "x"]),
        export_file("no column", country=None),
        ("cut", BAND_EXPORT_PATHS[0], export_file("cut")[2][:-5]),
        ("sound", "web/bands.json.gz", export_file("other")[2]),
    ]
    intake.import_band_exports(create_df(spark, "delivery_files", files), str(tmp_path))
    second_batch = create_df(spark, "delivery_files", [*files, export_file("later")])
    imported = intake.import_band_exports(second_batch, str(tmp_path))
    bands = [(0, "a", "", None, 1990, "XA"), (1, None, "🎸", None, None, "XA")]
    assert row_multiset(imported.read("history").drop("file_path")) == Counter(
        (folder, *band) for folder in ("sound", "later") for band in bands
    )
    assert collect_by_key(imported.read("quarantine"), "folder", "reason") == {
        "ragged": "ragged",
        "text year": "wrong_type",
        "huge year": "wrong_type",
        "number name": "wrong_type",
        "no column": "malformed",
        "cut": "unreadable",
    }


def test_stored_exports_are_imported(spark, data_dir):
    expected = []
    for file in read_input_rows(data_dir, "delivery_files"):
        if file["file_path"] in BAND_EXPORT_PATHS:
            try:
                columns = json.loads(gzip.decompress(file["content"]))
                rows = list(zip(*columns.values(), strict=True))
            except (EOFError, ValueError):
                continue
            expected += [
                (file["folder"], file["file_path"], k, *row)
                for k, row in enumerate(rows)
            ]
    assert row_multiset(exports.import_band_exports(spark, data_dir)) == Counter(
        expected
    )
