"""Tests for web deliveries from external producers, using synthetic valid and corrupt files."""

import gzip
import hashlib
import json

import pyarrow.parquet as pq

from spanline.cli import main
from spanline.plans.sync import sync_sites
from spanline.queries import web
from spanline.sources.web_blobs import BLOB_FILES, decode_links, validate_blobs
from tests.support import (
    arrow_table,
    row_multiset,
    collect_by_key,
    read_folder_bytes,
    create_df,
    uuid,
)
from tests.test_sinks import GENRE_CODES, TIMELINE, id_bytes, link_bytes, timeline_bytes

BANDS, IDS, LINKS = BLOB_FILES
STORED_LINKS = [(4, 0, 255), (0, 1, 1), (0, 1, 1)]
VALID_BLOBS = {
    BANDS: timeline_bytes(TIMELINE, GENRE_CODES),
    IDS: gzip.compress(id_bytes(TIMELINE)),
    LINKS: gzip.compress(link_bytes(STORED_LINKS)),
    "web/genres.json.gz": b"genres",
    "web/density.json.gz": b"",
}


def listed(files):
    digests = {
        path: hashlib.sha256(content).hexdigest() for path, content in files.items()
    }
    return files | {"manifest.json": json.dumps({"output_sha256": digests}).encode()}


def delivery_rows(deliveries):
    return [
        (*key, path, content)
        for key, files in deliveries.items()
        for path, content in files.items()
        if content is not None
    ]


def web_files(spark, deliveries):
    return create_df(spark, "web_files", delivery_rows(deliveries))


def test_validate_blobs_reports_status_for_each_error_type(spark):
    valid_blob = VALID_BLOBS[BANDS]
    cases = [
        (BANDS, None, "missing"),
        (BANDS, gzip.compress(valid_blob)[:-1], "bad_gzip"),
        (BANDS, valid_blob[:15], "short_header"),
        (BANDS, gzip.compress(gzip.compress(valid_blob)), "bad_magic"),
        (BANDS, valid_blob[:4] + b"\2" + valid_blob[5:], "bad_version"),
        (BANDS, valid_blob[:8] + b"\xff" * 4 + valid_blob[12:], "bad_size"),
        (BANDS, valid_blob + b"\n", "bad_offsets"),
        (BANDS, valid_blob[:20] + b"\xff" + valid_blob[21:], "bad_offsets"),
        (BANDS, valid_blob[:6] + b"\7" + valid_blob[7:], 5),
        (IDS, id_bytes(TIMELINE) + b"\0", "bad_size"),
        (LINKS, b"", "short_header"),
        (LINKS, link_bytes([]), 0),
    ]
    deliveries = {
        (k, "d"): VALID_BLOBS | {path: content}
        for k, (path, content, _) in enumerate(cases)
    }
    validation_rows = validate_blobs(web_files(spark, deliveries)).collect()
    actual = {(row.site_id, row.file_path): row[3:] for row in validation_rows}
    assert len(actual) == 3 * len(cases)
    for k, (path, _, expected) in enumerate(cases):
        assert actual[k, path] == (
            ("ok", expected) if isinstance(expected, int) else (expected, None)
        )


def test_decode_links_returns_all_links_or_rejection_reason(spark):
    overrides = [
        {},
        {BANDS: timeline_bytes([], {}), IDS: id_bytes([]), LINKS: link_bytes([])},
        {IDS: None},
        {IDS: id_bytes(TIMELINE[1:])},
        {
            BANDS: timeline_bytes([TIMELINE[1]] * 5, GENRE_CODES),
            IDS: id_bytes(TIMELINE[::-1]),
        },
        {LINKS: link_bytes([(0, 1, 1), (0, 5, 1)])},
    ]
    deliveries = {
        (k, "d"): VALID_BLOBS | override for k, override in enumerate(overrides)
    }
    links_df, rejected_df = decode_links(web_files(spark, deliveries))
    assert row_multiset(links_df) == {
        (0, "d", k, src, dst, uuid(src), uuid(dst), shared): 1
        for k, (src, dst, shared) in enumerate(STORED_LINKS)
    }
    assert collect_by_key(rejected_df, "site_id", "reason") == {
        2: f"{IDS}: missing",
        3: "timeline and ids differ in length",
        4: "timeline and ids are out of order",
        5: "a link leads to no band",
    }


def served(files):
    return {path.removeprefix("web/"): content for path, content in files.items()}


def test_sync_serves_only_valid_deliveries_and_is_idempotent(spark, tmp_path):
    original = listed(VALID_BLOBS)
    updated = listed(VALID_BLOBS | {"web/genres.json.gz": b"more genres"})
    deliveries = {
        (1, "a"): original | {"web/stray": b"x"},
        (1, "b"): updated | {"web/density.json.gz": b"x"},
        (1, "c"): updated,
        (2, "a"): original | {"manifest.json": b"{", IDS: None},
        (2, "b"): original | {IDS: None, LINKS: b"x"},
        (2, "c"): listed(VALID_BLOBS | {LINKS: b"x"}),
    }
    size_by_dump = {
        dump: sum(map(len, files.values()))
        for dump, files in [("a", original), ("c", updated)]
    }
    report = sync_sites(
        web_files(spark, deliveries), f"{tmp_path}/served", f"{tmp_path}/work"
    )
    assert sorted(report.read("offers").collect()) == [
        (1, "a", "synced", 5, "a", size_by_dump["a"]),
        (1, "b", "altered", None, "a", size_by_dump["a"]),
        (1, "c", "synced", 1, "c", size_by_dump["c"]),
        (2, "a", "no_manifest", None, None, None),
        (2, "b", "incomplete", None, None, None),
        (2, "c", "unreadable", None, None, None),
    ]
    assert (1, "b", "altered", "web/density.json.gz", "altered") in row_multiset(
        report.read("faults")
    )
    assert read_folder_bytes(tmp_path / "served/1/v000002") == served(updated)

    repeated_delivery = arrow_table("web_files", delivery_rows({(1, "c"): updated}))
    pq.write_table(repeated_delivery, tmp_path / "web_files.parquet")
    sync_args = [
        "sync",
        f"--data={tmp_path}",
        f"--served={tmp_path}/served",
        f"--work={tmp_path}/work",
    ]
    files_before = read_folder_bytes(tmp_path / "served")
    assert (
        main(sync_args) == 0 and read_folder_bytes(tmp_path / "served") == files_before
    )
    (tmp_path / "served/1/v000002/.stray").touch()
    assert main(sync_args) == 0 and read_folder_bytes(
        tmp_path / "served/1/v000003"
    ) == served(updated)


def test_triage_decode_and_sync_are_consistent_on_stored_deliveries(spark, data_dir):
    validation_rows = web.triage_blob_files(spark, data_dir).collect()
    link_counts = {
        (r.site_id, r.dump): r.n_records
        for r in validation_rows
        if r.file_path == LINKS
    }
    decoded_counts = row_multiset(
        web.decode_link_blobs(spark, data_dir), "site_id", "dump"
    )
    assert decoded_counts and all(
        n == link_counts[delivery] for delivery, n in decoded_counts.items()
    )
    sync_statuses = {
        row[:2]: row.status for row in web.sync_web_delivery(spark, data_dir).collect()
    }
    assert (
        sync_statuses.keys() == link_counts.keys()
        and "synced" in sync_statuses.values()
    )
    assert all(
        decoded_counts[d] == link_counts[d]
        for d, status in sync_statuses.items()
        if status == "synced"
    )
