"""Read the web client's binary files back into DataFrames.

The files are decoded as typed arrays, just as in the client. The decoders share only constants
with the writer, so a round-trip test verifies the layout independently.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.sinks.blobs import (
    HEADER_BYTES,
    IDS,
    LINKS,
    TIMELINE,
    YEAR_BITS,
    BlobLayout,
    parse_record_count,
)
from spanline.sinks.chunks import CHUNK, WEB_CHUNK_ROWS, list_chunks
from spanline.sources.stored_files import digest_stream, map_paths, open_unpacked

LINKS_PER_BATCH = 500_000
_UUID_GROUPS_PATTERN = "(.{8})(.{4})(.{4})(.{4})(.{12})"


class _SectionReader:
    """Sequential reader for the typed arrays that follow a file's header."""

    def __init__(self, blob: bytes) -> None:
        self._blob, self._offset = blob, HEADER_BYTES

    def take(self, dtype: str, count: int) -> np.ndarray:
        section = np.frombuffer(self._blob, dtype, count, self._offset)
        self._offset += section.nbytes
        return section


def _decode_timeline_columns(
    sections: _SectionReader, n_bands: int
) -> dict[str, pa.Array]:
    (n_codes,) = sections.take("<u4", 1)
    name_offsets, code_offsets = (
        sections.take("<u4", 2 * (n_bands + 1)).astype("i4").reshape(2, -1)
    )
    flags, years = np.divmod(
        sections.take("<u2", 2 * n_bands).reshape(-1, 2).T, 1 << YEAR_BITS
    )
    codes = sections.take("<u2", n_codes).astype("i4")
    n_albums = sections.take("u1", n_bands)
    name_bytes = sections.take("u1", name_offsets[-1])
    names = pa.StringArray.from_buffers(
        n_bands, pa.py_buffer(name_offsets), pa.py_buffer(name_bytes)
    )
    names.validate(full=True)
    return {
        "name": pc.utf8_slice_codeunits(names, 0, -1),
        "y0": pa.array(years[0], pa.int16()),
        "y1": pa.array(years[1], pa.int16()),
        "ended": pa.array(flags[0] == 1),
        "y_end_is_declared": pa.array(flags[1] == 1),
        "n_albums": pa.array(n_albums, pa.int16()),
        "genre_codes": pa.ListArray.from_arrays(code_offsets, codes),
    }


def _decode_id_columns(sections: _SectionReader, n_bands: int) -> dict[str, pa.Array]:
    sections.take("<u4", 1)
    id_buffer = pa.py_buffer(sections.take("u1", 16 * n_bands))
    ids = pa.Array.from_buffers(pa.binary(16), n_bands, [None, id_buffer])
    return {"packed": ids.cast(pa.binary())}


def _decode_blobs(
    spark: SparkSession,
    folder: str,
    layout: BlobLayout,
    decode_columns: Callable[[_SectionReader, int], dict[str, pa.Array]],
    schema: str,
    rows_per_chunk: int,
) -> DataFrame:
    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with open_unpacked(file["path"]) as stream:
                blob = stream.read()
            n_records = parse_record_count(blob, layout)
            columns = decode_columns(_SectionReader(blob), n_records)
            index = np.arange(n_records, dtype="i8") + file["chunk"] * rows_per_chunk
            yield pa.record_batch({"i": index, **columns})

    return list_chunks(spark, folder, layout.suffix).mapInArrow(
        decode_files, f"i bigint, {schema}"
    )


def read_timeline(
    spark: SparkSession, folder: str, rows_per_chunk: int = WEB_CHUNK_ROWS
) -> DataFrame:
    """Decode timeline files, indexing bands by position. Missing names become empty strings."""
    schema = """
        name string, y0 smallint, y1 smallint, ended boolean, y_end_is_declared boolean,
        n_albums smallint, genre_codes array<int>
    """
    return _decode_blobs(
        spark, folder, TIMELINE, _decode_timeline_columns, schema, rows_per_chunk
    )


def _read_link_batches(path: str) -> Iterator[pa.RecordBatch]:
    """Read a link file in bounded batches, using one stream for each of its three sections."""
    with open_unpacked(path) as src, open_unpacked(path) as dst, open_unpacked(
        path
    ) as shared:
        n_links = parse_record_count(src.read(HEADER_BYTES), LINKS)
        dst.seek(HEADER_BYTES + 4 * n_links)
        shared.seek(HEADER_BYTES + 8 * n_links)
        for offset in range(0, n_links, LINKS_PER_BATCH):
            batch_size = min(LINKS_PER_BATCH, n_links - offset)
            yield pa.record_batch(
                {
                    "src": np.frombuffer(
                        src.read(4 * batch_size), "<u4", batch_size
                    ).astype("i8"),
                    "dst": np.frombuffer(
                        dst.read(4 * batch_size), "<u4", batch_size
                    ).astype("i8"),
                    "shared": np.frombuffer(
                        shared.read(batch_size), "u1", batch_size
                    ).astype("i2"),
                }
            )


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    """Decode link files into ``src``, ``dst`` and ``shared``."""

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            yield from _read_link_batches(path)

    link_files = list_chunks(spark, folder, LINKS.suffix)
    return link_files.mapInArrow(
        decode_files, "src bigint, dst bigint, shared smallint"
    )


def format_uuid(uuid_bytes: Column | str) -> Column:
    """Format 16 bytes as a lowercase, hyphenated UUID."""
    return F.regexp_replace(
        F.lower(F.hex(uuid_bytes)), _UUID_GROUPS_PATTERN, "$1-$2-$3-$4-$5"
    )


def read_ids(
    spark: SparkSession, folder: str, rows_per_chunk: int = WEB_CHUNK_ROWS
) -> DataFrame:
    """Decode ID files into ``i`` and ``mbid``."""
    ids = _decode_blobs(
        spark, folder, IDS, _decode_id_columns, "packed binary", rows_per_chunk
    )
    return ids.select("i", format_uuid("packed").alias("mbid"))


def describe_blobs(spark: SparkSession, folder: str, layout: BlobLayout) -> DataFrame:
    """Stream each ``chunk`` to get its ``n_records``, first 16 bytes, ``n_bytes`` and ``sha256``."""

    def read_metadata(path: str) -> tuple[int, bytes, int, str]:
        with open_unpacked(path) as stream:
            header = stream.read(HEADER_BYTES + 4)
            return (
                parse_record_count(header, layout),
                header,
                *digest_stream(stream, header),
            )

    metadata = map_paths(
        read_metadata, "n_records bigint, head binary, n_bytes bigint, sha256 string"
    )
    chunks_with_metadata = list_chunks(spark, folder, layout.suffix).withColumn(
        "facts", metadata
    )
    return chunks_with_metadata.select(CHUNK, "facts.*")
