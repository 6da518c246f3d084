"""Test that WARC archives round-trip exactly, regardless of byte-range split boundaries."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from spanline.llm.warc import (
    ArchiveReader,
    list_archives,
    read_archives,
    write_archives,
)
from tests.llm.corpus import row_multiset, with_conflicting_columns

LARGE, SMALL = "é" * 500, "x" * 999
HUGE_TEXT = random.Random(21).randbytes(400_000).hex()
PAGES = [
    (1, "http://a.test/1", LARGE),
    (9, "http://a.test/9", LARGE),
    (9, "http://a.test/9", LARGE),
    (None, "http://a.test/none", LARGE),
    (2, "http://a.test/2", SMALL),
    (3, "http://a.test/3", SMALL),
    (4, None, None),
    (5, "http://a.test/a b\r\nWARC-Type: forged", ""),
    (6, "http://a.test/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (7, "http://a.test/7", HUGE_TEXT),
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def member(block, level=6):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_in_ranges(data, step):
    reader = ArchiveReader(io.BytesIO(data), len(data))
    starts = range(0, len(data), step)
    records = (
        x for start in starts for x in reader.read(start, min(start + step, len(data)))
    )
    return [(offset, end, record and record.block) for offset, end, record in records]


@pytest.mark.parametrize("large", [False, True])
def test_pages_round_trip_with_revisits(spark, request, tmp_path, large):
    if large:
        request.getfixturevalue("as_if_large")
    archives_df = write_archives(pages(spark, PAGES), str(tmp_path))
    assert row_multiset(list_archives(spark, str(tmp_path)).collect()) == row_multiset(
        archives_df.collect()
    )
    records = read_archives(
        archives_df, split_bytes=997 if large else 1 << 20
    ).collect()

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        stored_record = (
            ("revisit", b"") if page_id in (1, None) else ("response", payload)
        )
        digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
        expected.append((page_id and str(page_id), *stored_record, digest))
    assert row_multiset(expected) == row_multiset(
        (
            r.headers.get("warc-page-id"),
            r.record_type,
            r.payload,
            r.headers["warc-payload-digest"],
        )
        for r in records
    )
    headers = {r.headers.get("warc-page-id"): r.headers for r in records}
    assert headers["1"]["warc-refers-to"] == headers["9"]["warc-record-id"]
    assert headers["4"]["warc-target-uri"] == "about:blank"
    assert (
        headers["5"]["warc-target-uri"]
        == "http://a.test/a%20b%0D%0AWARC-Type:%20forged"
    )
    for r in records:
        stored_record = Path(r.path.removeprefix("file:")).read_bytes()[
            r.offset : r.offset + r.length
        ]
        assert gzip.decompress(stored_record).endswith(r.payload + b"\r\n\r\n")


@pytest.mark.parametrize("step", [1, 2, 53, 1_000, 70_000])
def test_embedded_magic_bytes_and_archives_are_not_parsed_as_records(step):
    rng = random.Random(22)
    nested_archive = b"".join(
        member(rng.randbytes(9_000)) for _ in range(10 if step > 50 else 1)
    )
    blocks = [
        b"first",
        b"\x1f\x8b\x08" * 9,
        nested_archive,
        gzip.compress(b"no record"),
        b"",
        member(b"x"),
    ]
    data = b"".join(member(block, level=0) for block in blocks)
    assert [block for _, _, block in read_in_ranges(data, step)] == blocks


@pytest.mark.parametrize("step", [7, 100, 30_000, 10**6])
def test_corruption_is_reported_once_without_losing_valid_records(step):
    """The invalid bytes and truncated gzip members are synthetic."""
    large_block = random.Random(23).randbytes(70_000)
    parts = [
        b"junk",
        member(b"a"),
        member(b"b"),
        member(b"c")[:-3],
        member(large_block),
        member(b"d")[:20],
    ]
    records = read_in_ranges(b"".join(parts), step)
    assert [block for _, _, block in records] == [
        None,
        b"a",
        b"b",
        None,
        large_block,
        None,
    ]
    assert [end - offset for offset, end, _ in records] == list(map(len, parts))


def test_corruption_fails_the_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        member(b"whole") + member(b"cut on purpose")[:-1]
    )
    (tmp_path / "empty.warc.gz").touch()
    archives_df = list_archives(spark, str(tmp_path))
    with pytest.raises(Exception, match="are no WARC record"):
        read_archives(archives_df).collect()
    permissive_df = read_archives(archives_df, strict=False).select(
        "record_type", "payload"
    )
    assert permissive_df.collect() == [("resource", b"whole"), ("damaged", None)]


def test_writer_accepts_empty_input_and_rejects_nonempty_output_dir(spark, tmp_path):
    assert (
        read_archives(write_archives(pages(spark, []), str(tmp_path / "new"))).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, PAGES), str(tmp_path))
