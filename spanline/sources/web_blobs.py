"""Validate and decode untrusted, unchunked binary exports from other producers.

The layouts are defined in ``sinks.blobs``. A web files table has one row per ``site_id``,
``dump`` and ``file_path``, with the file's ``content``. Invalid files never fail the job.
"""

import gzip
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanline.sinks.blobs import (
    HEADER_BYTES,
    IDS,
    LINKS,
    TIMELINE,
    YEAR_BITS,
    BlobLayout,
)
from spanline.sources.blobs import LINKS_PER_BATCH, format_uuid
from spanline.sources.stored_files import iter_files
from spanline.storage.scratch import stage

DELIVERY_KEY = ["site_id", "dump"]
BLOB_FILES = {
    "web/frieze.bin.gz": TIMELINE,
    "web/frieze_ids.bin": IDS,
    "web/lineage.bin.gz": LINKS,
}
OK = "ok"

_DECODED = pa.schema(
    {
        "site_id": pa.int64(),
        "dump": pa.string(),
        "reason": pa.string(),
        "position": pa.int64(),
        "src": pa.int64(),
        "dst": pa.int64(),
        "src_mbid": pa.binary(),
        "dst_mbid": pa.binary(),
        "shared": pa.int16(),
    }
)


class _ParsedBlob(NamedTuple):
    status: str
    n_records: int | None = None
    body: memoryview | None = None


def _timeline_status(body: memoryview, n_bands: int, n_codes: int) -> str:
    n_name_bytes = len(body) - (8 * (n_bands + 1) + 5 * n_bands + 2 * n_codes)
    if n_name_bytes < 0:
        return "bad_size"
    offsets = np.frombuffer(body, "<u4", 2 * (n_bands + 1)).reshape(2, -1)
    bounds_match = offsets[:, [0, -1]].tolist() == [[0, n_name_bytes], [0, n_codes]]
    return (
        OK
        if bounds_match and (offsets[:, 1:] >= offsets[:, :-1]).all()
        else "bad_offsets"
    )


def _parse_blob(content: bytes | None, layout: BlobLayout) -> _ParsedBlob:
    if content is None:
        return _ParsedBlob("missing")
    if content.startswith(b"\x1f\x8b"):
        try:
            content = gzip.decompress(content)
        except (OSError, EOFError, zlib.error):
            return _ParsedBlob("bad_gzip")
    header_bytes = HEADER_BYTES if layout == LINKS else HEADER_BYTES + 4
    if len(content) < header_bytes:
        return _ParsedBlob("short_header")
    if not content.startswith(layout.magic):
        return _ParsedBlob("bad_magic")
    if int.from_bytes(content[4:6], "little") != 1:
        return _ParsedBlob("bad_version")
    _, _, n_records, *extra_fields = np.frombuffer(
        content, "<u4", header_bytes // 4
    ).tolist()
    body = memoryview(content)[header_bytes:]
    if layout == TIMELINE:
        status = _timeline_status(body, n_records, *extra_fields)
    else:
        status = (
            OK
            if len(body) == n_records * (9 if layout == LINKS else 16)
            else "bad_size"
        )
    return _ParsedBlob(OK, n_records, body) if status == OK else _ParsedBlob(status)


def fill_missing_paths(
    results: DataFrame, web_files: DataFrame, paths: Iterable[str]
) -> DataFrame:
    """Return one row per delivery and path, with nulls where ``results`` has no match."""
    deliveries = web_files.select(DELIVERY_KEY).distinct()
    expected_files = deliveries.withColumn("file_path", F.explode(F.lit(list(paths))))
    return expected_files.join(results, [*DELIVERY_KEY, "file_path"], "left")


def validate_blobs(web_files: DataFrame) -> DataFrame:
    """Return a ``status`` for each delivery's three binary files, plus ``n_records`` if valid.

    The status is the first error found: ``missing``, ``bad_gzip``, ``short_header``, ``bad_magic``,
    ``bad_version``, ``bad_size`` or ``bad_offsets``; otherwise ``ok``. Gzip is detected from the
    magic bytes, not the file name.
    """

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = iter_files([batch])
            blobs = (
                _parse_blob(row["content"], BLOB_FILES[row["file_path"]])
                for row in rows
            )
            results = [(blob.status, blob.n_records) for blob in blobs]
            result_type = pa.struct({"status": pa.string(), "n_records": pa.int64()})
            yield batch.drop_columns("content").append_column(
                "verdict", pa.array(results, result_type)
            )

    blobs = web_files.where(F.col("file_path").isin(*BLOB_FILES))
    validated = blobs.select(*DELIVERY_KEY, "file_path", "content").mapInArrow(
        validate_batches,
        "site_id bigint, dump string, file_path string,"
        " verdict struct<status: string, n_records: bigint>",
    )
    all_results = fill_missing_paths(validated, web_files, BLOB_FILES)
    return all_results.select(*DELIVERY_KEY, "file_path", "verdict.*").fillna(
        "missing", "status"
    )


def _decode_delivery(contents: list[bytes | None]) -> Iterator[dict]:
    """Yield a delivery's links in columnar batches, or a single rejection reason if invalid."""
    timeline, ids, links = blobs = list(map(_parse_blob, contents, BLOB_FILES.values()))
    errors = [
        f"{path}: {b.status}" for path, b in zip(BLOB_FILES, blobs) if b.status != OK
    ]
    if errors or timeline.n_records != ids.n_records:
        yield {"reason": [", ".join(errors) or "timeline and ids differ in length"]}
        return
    n_bands, n_links = ids.n_records, links.n_records
    years = np.frombuffer(timeline.body, "<u2", 2 * n_bands, 8 * (n_bands + 1))[::2]
    id_bytes = np.frombuffer(ids.body, "u1").reshape(n_bands, 16)
    # Encode the year as big-endian so that (year, id) can be compared as a single byte string.
    year_bytes = (years % (1 << YEAR_BITS)).astype(">u2").view("u1").reshape(n_bands, 2)
    sort_keys = np.hstack([year_bytes, id_bytes]).view("S18")
    src, dst = endpoints = np.frombuffer(links.body, "<u4", 2 * n_links).reshape(
        2, n_links
    )
    if (sort_keys[1:] <= sort_keys[:-1]).any():
        yield {"reason": ["timeline and ids are out of order"]}
    elif (endpoints >= n_bands).any():
        yield {"reason": ["a link leads to no band"]}
    else:
        mbids = pa.Array.from_buffers(
            pa.binary(16), n_bands, [None, pa.py_buffer(ids.body)]
        )
        shared = np.frombuffer(links.body, "u1", n_links, 8 * n_links)
        for start in range(0, n_links, LINKS_PER_BATCH):
            idx = np.arange(start, min(start + LINKS_PER_BATCH, n_links))
            id_cols = {
                "src_mbid": mbids.take(src[idx]),
                "dst_mbid": mbids.take(dst[idx]),
            }
            yield {
                "position": idx,
                "src": src[idx],
                "dst": dst[idx],
                **id_cols,
                "shared": shared[idx],
            }


def decode_links(web_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the decoded links with their band ids, and each rejected delivery's ``reason``.

    Decoding is all-or-nothing per delivery. All three files must be valid, the ids must align with
    the timeline in ascending (year, id) order, and every link endpoint must reference a band. Only
    the raw files are shuffled; each delivery's links are resolved in the task that decompresses them.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for delivery in iter_files(batches):
            for table in map(pa.table, _decode_delivery(delivery["contents"])):
                for field in _DECODED:
                    if field.name not in table.column_names:
                        value = pa.scalar(delivery.get(field.name), field.type)
                        table = table.append_column(
                            field, pa.repeat(value, table.num_rows)
                        )
                yield from table.select(_DECODED.names).cast(_DECODED).to_batches()

    contents = (
        F.max(F.when(F.col("file_path") == path, F.col("content")))
        for path in BLOB_FILES
    )
    deliveries = web_files.groupBy(DELIVERY_KEY).agg(
        F.array(*contents).alias("contents")
    )
    decoded = stage(
        deliveries.mapInArrow(decode_batches, from_arrow_schema(_DECODED)), "links"
    )
    links = decoded.where("reason IS NULL").drop("reason")
    rejected = decoded.where("reason IS NOT NULL").select(*DELIVERY_KEY, "reason")
    return (
        links.withColumns({col: format_uuid(col) for col in ("src_mbid", "dst_mbid")}),
        rejected,
    )
