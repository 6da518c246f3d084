"""Write pages as gzipped WARC archives, and read archives of any size in parallel.

Each record is a separate gzip member. A read task is assigned a split (a byte range), locates its
first member by scanning for the gzip magic bytes, and reads the records that start in that split.
"""

import io
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanline.errors import DataError
from spanline.llm.frames import join_staged_table, column, get_shuffle_partitions
from spanline.sources.stored_files import list_files
from spanline.storage import files
from spanline.storage.scratch import stage
from spanline.storage.streams import create_stream, open_file

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
# The profile that WARC 1.1 defines for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maximum size in bytes of a stored (uncompressed) DEFLATE block.
_MAX_STORED_BLOCK = 65_535
_READ_BYTES = 16 << 10
_BUFFER_BYTES = 256 << 10
_BATCH_BYTES = 8 << 20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(id_col: str, url_col: str) -> Column:
    """Derive a version 8 UUID from record content, so a revisit can reference its response."""
    hash_input = F.concat_ws(
        " ", F.col(id_col).cast("string"), url_col, F.hex("identity")
    )
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(hash_input, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _serialize_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """Serialize each page as one binary WARC record."""
    is_revisit = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("response_id")
    )
    http_headers = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    pages = pages.withColumn(
        "block",
        F.when(is_revisit, http_headers).otherwise(F.concat(http_headers, "payload")),
    )
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("response_id", "response_url"),
        "WARC-Refers-To-Target-URI": F.col("response_url"),
        "WARC-Refers-To-Date": F.lit(captured_at),
        "WARC-Refers-To-Page-ID": F.col("response_id"),
    }
    warc_headers = _format_header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id", "url"),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": F.col("url"),
            "WARC-Page-ID": F.col("page_id"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
            **{
                name: F.when(is_revisit, value)
                for name, value in revisit_fields.items()
            },
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length("block"),
        },
    )
    return pages.select(
        F.concat(warc_headers, "block", F.lit(_BLANK_LINE)).alias("record")
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the id and URL of the page that stores each duplicate payload."""
    large_pages = pages.where(F.octet_length("payload") >= min_revisit_bytes)
    digests = stage(large_pages.select("identity", "page_id", "url"), "payloads")
    digest_groups = digests.groupBy("identity").agg(
        F.count("*").alias("n"), F.max(F.struct("page_id", "url")).alias("last")
    )
    responses = digest_groups.where("n > 1").selectExpr(
        "identity", "last.page_id AS response_id", "last.url AS response_url"
    )
    return join_staged_table(pages, stage(responses, "responses"), ["identity"], "left")


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    compression_level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row into a new ``folder``; return each archive's ``path`` and ``size``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response record and the rest as revisit records. Only digests are shuffled to find
    duplicates. Each task writes one archive and renames it into place on completion, so a retry
    replaces the entire file.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null or empty URL is
    written as ``about:blank``; line breaks, tabs and spaces in URLs are percent-encoded. A page
    with a null id can be a revisit but never a revisit target, and rows that tie for the largest
    id are all responses. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(folder)
    output_dir = files.make_folder(spark, folder)
    url = F.coalesce(
        F.nullif(column(url_col).cast("string"), F.lit("")), F.lit("about:blank")
    )
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    normalized = pages.select(
        column(id_col).cast("bigint").alias("page_id"),
        url.alias("url"),
        F.coalesce(column(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("identity", F.unhex(F.sha2("payload", 256)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record.as_buffer() for batch in batches for record in batch["record"]
        )
        if (first_record := next(records, None)) is None:
            return
        path = f"{output_dir}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
        size = 0
        with create_stream(path, f"{output_dir}/_pending") as stream:
            writer = io.BufferedWriter(stream, _BUFFER_BYTES)
            for record in chain([first_record], records):
                size += writer.write(
                    zlib.compress(record, compression_level, _GZIP_WINDOW)
                )
            writer.detach()
        yield pa.record_batch({"path": [path], "size": [size]})

    records = _serialize_records(
        _with_revisit_targets(normalized, min_revisit_bytes), captured_at
    )
    return stage(
        records.mapInArrow(write_partition, "path string, size bigint"), "archives"
    )


class _GzipMember(NamedTuple):
    end: int
    headers: dict[str, str]
    block: bytes


class ArchiveReader:
    """Locates and decodes the records of one archive, starting from any byte offset."""

    def __init__(self, stream: BinaryIO, size: int) -> None:
        self.stream, self.size = stream, size

    def member_at(self, offset: int) -> _GzipMember | None:
        """Decode the gzip member at ``offset``.

        Returns None unless a complete member starts there and contains exactly one WARC record.
        """
        self.stream.seek(offset)
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        record = bytearray()
        while not decompressor.eof:
            chunk = self.stream.read(_READ_BYTES)
            offset += len(chunk)
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                record[: len(_VERSION_PREFIX)]
            ):
                return None
        raw_headers, _, body = bytes(record).partition(_BLANK_LINE)
        unfolded = (
            raw_headers.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
            return None
        return _GzipMember(
            offset - len(decompressor.unused_data), headers, body[: int(length)]
        )

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for offset in range(start, stop, _READ_BYTES):
            self.stream.seek(offset)
            chunk = self.stream.read(
                min(_READ_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1
            )
            pos = -1
            while (pos := chunk.find(_GZIP_MAGIC, pos + 1)) >= 0:
                yield offset + pos

    def _is_boundary(self, offset: int) -> bool:
        """Return whether ``offset`` is a record boundary where a task can start reading.

        An archive nested in a payload also decodes, but its consecutive members cannot span more
        than one stored block or reach the end of the file.
        """
        pos = offset
        while 0 < pos < self.size and pos - offset <= _MAX_STORED_BLOCK:
            if (member := self.member_at(pos)) is None:
                return False
            pos = member.end
        return True

    def read(
        self, start: int, stop: int
    ) -> Iterator[tuple[int, int, _GzipMember | None]]:
        """Yield ``(offset, end, member)`` from this split's first boundary to the next split's.

        Corrupt byte ranges are yielded with ``member`` set to None. Every byte is covered exactly
        once, regardless of how the file is split.
        """
        candidates = self._candidates(start, stop) if start else [0]
        pos = next(filter(self._is_boundary, candidates), self.size)
        while pos < self.size and (pos < stop or not self._is_boundary(pos)):
            if member := self.member_at(pos):
                end = member.end
            else:
                end = next(
                    filter(self.member_at, self._candidates(pos + 1, self.size)),
                    self.size,
                )
            yield pos, end, member
            pos = end


def _read_record_rows(
    path: str, size: int, start: int, stop: int, strict: bool
) -> Iterator[dict]:
    with io.BufferedReader(open_file(path), _BUFFER_BYTES) as stream:
        for offset, end, member in ArchiveReader(stream, size).read(start, stop):
            row = {
                "path": path,
                "offset": offset,
                "length": end - offset,
                "record_type": "damaged",
            }
            if member:
                record_type, payload = member.headers.get("warc-type"), member.block
                if member.headers.get("content-type", "").startswith(
                    "application/http"
                ):
                    http_headers, _, payload = payload.partition(_BLANK_LINE)
                    row["http_headers"] = http_headers.decode("latin-1")
                row |= {
                    "record_type": record_type,
                    "headers": member.headers,
                    "payload": payload,
                }
            elif strict:
                raise DataError(f"bytes {offset} to {end} of {path} are no WARC record")
            yield row


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``size`` of each ``.warc.gz`` file under ``folder``."""
    archive_files = list_files(spark, folder, ".warc.gz")
    return stage(archive_files.selectExpr("path", "n_bytes AS size"), "archives")


def read_archives(
    archives: DataFrame, *, split_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read the files listed in ``archives`` (``path``, ``size``) in splits of ``split_bytes``.

    Returns one row per record, following ``RECORD_SCHEMA``: its location, its WARC ``headers``
    with lowercase names, and its content block, separated into ``http_headers`` and ``payload``
    for HTTP records. A corrupt byte range fails the job if ``strict`` is set, and otherwise
    produces a row of type ``damaged``. The result does not depend on ``split_bytes``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _read_record_rows(**split, strict=strict):
                rows.append(row)
                if (
                    n_bytes := n_bytes + 2048 + len(row.get("payload", b""))
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    ).alias("start")
    splits = archives.where("size > 0").select("path", "size", split_starts)
    splits = splits.withColumn("stop", F.least(F.col("start") + split_bytes, "size"))
    total_bytes = archives.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(get_shuffle_partitions(archives), total_bytes // (128 << 20))
    return splits.repartition(n_partitions, "path", "start").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
