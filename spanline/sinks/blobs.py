"""Binary file formats that the web client maps directly onto typed arrays.

The timeline is split into chunks by index, and each chunk has three files aligned by position.
All numbers are unsigned and little-endian. Every file starts with four magic bytes, the version
(1) and a zero as u16, and the record count as u32. The remaining sections depend on the layout:

timeline
    the number of genre codes (u32); name offsets and genre offsets (u32, one more than there
    are bands); two u16 per band, the first and last year with ``ended`` and
    ``y_end_is_declared`` in their high bits; the genre codes (u16); album counts (u8); the names.
links
    every ``src`` (u32); every ``dst`` (u32); every ``shared`` (u8). Indices are global.
ids
    four zero bytes; each band's UUID as 16 bytes.

Rows are encoded as byte fragments for each section, which are sorted to assemble the file.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.errors import DataError
from spanline.functions.binary import require_bits, unsigned
from spanline.operators.frames import union_all
from spanline.operators.timeline import encode_name_line
from spanline.sinks.chunks import (
    CHUNK,
    PART,
    WEB_CHUNK_ROWS,
    OutputTarget,
    chunk_id_from_rank,
    split_batches_by_chunk,
    write_pieces,
)


class BlobLayout(NamedTuple):
    """The magic bytes and file suffix that identify a binary layout."""

    magic: bytes
    suffix: str


TIMELINE = BlobLayout(b"MFZ1", ".bin.gz")
LINKS = BlobLayout(b"MLN1", ".bin.gz")
IDS = BlobLayout(b"MID1", ".bin")

HEADER_BYTES = 12
YEAR_BITS = 15

_VERSION = (1).to_bytes(2, "little") + bytes(2)
_COUNT_OFFSET = 8
_LINK_SECTIONS = {"src": "<u4", "dst": "<u4", "shared": "u1"}
_ZERO_U32 = bytes(4)
_UUID = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def _encode_header(layout: BlobLayout, n_records: Column) -> Column:
    return F.concat(F.lit(layout.magic + _VERSION), unsigned(n_records, 4))


def _is_first_band() -> Column:
    return F.row_number().over(Window.partitionBy(CHUNK).orderBy("i")) == 1


def _prefix_if_first_band(prefix: Column) -> Column:
    return F.when(F.col("is_first"), prefix).otherwise(F.lit(b""))


def _encode_year_with_flag(year_col: str, flag_col: str) -> Column:
    flag_bit = F.shiftleft(F.col(flag_col).cast("int"), YEAR_BITS)
    return unsigned(require_bits(F.col(year_col).cast("int"), YEAR_BITS) + flag_bit, 2)


def write_timeline_blobs(
    timeline: DataFrame,
    codes: DataFrame,
    target: OutputTarget,
    rows_per_chunk: int = WEB_CHUNK_ROWS,
) -> None:
    """Write the timeline with its genre ``codes``. Fail the job if a value overflows its field."""
    chunk_window = Window.partitionBy(CHUNK).orderBy("i")
    full_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chunk_id = chunk_id_from_rank("i", rows_per_chunk)
    code_entry = F.struct(
        "position", F.hex(unsigned(F.col("genre_code"), 2)).alias("digits")
    )
    packed_codes = F.unhex(
        F.array_join(F.sort_array(F.collect_list(code_entry))["digits"], "")
    )
    codes_per_band = codes.groupBy("i").agg(
        F.count("*").alias("count"), packed_codes.alias("codes")
    )
    bands = (
        timeline.join(codes_per_band.hint("merge"), "i", "left")
        .fillna({"count": 0})
        .withColumns({CHUNK: chunk_id, "name": encode_name_line()})
        .withColumns(
            {
                "is_first": _is_first_band(),
                "n_bands": F.count("*").over(full_window),
                "n_codes": F.sum("count").over(full_window),
                "name_stop": F.sum(F.octet_length("name")).over(running_window),
                "code_stop": F.sum("count").over(running_window),
            }
        )
    )
    header = F.concat(
        _encode_header(TIMELINE, F.col("n_bands")), unsigned(F.col("n_codes"), 4)
    )
    first_offset = _prefix_if_first_band(F.lit(_ZERO_U32))
    sections = {
        "name_offsets": F.concat(
            _prefix_if_first_band(header), first_offset, unsigned(F.col("name_stop"), 4)
        ),
        "code_offsets": F.concat(first_offset, unsigned(F.col("code_stop"), 4)),
        "years": F.concat(
            _encode_year_with_flag("y0", "ended"),
            _encode_year_with_flag("y1", "y_end_is_declared"),
        ),
        "codes": F.col("codes"),
        "albums": unsigned(F.col("n_albums"), 1),
        "names": F.col("name"),
    }
    fragments = bands.select(
        CHUNK, "i", F.posexplode(F.array(*sections.values())).alias("section", "bytes")
    ).where("bytes IS NOT NULL")
    write_pieces(fragments, ["section", "i"], target, PART + TIMELINE.suffix)


def _pack_link_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each run of sorted links as one fragment per section, keyed by its first link."""
    for chunk_id, run in split_batches_by_chunk(batches):
        packed_sections = [
            run[name].cast(pa.from_numpy_dtype(dtype)).to_numpy().tobytes()
            for name, dtype in _LINK_SECTIONS.items()
        ]
        run_key = {
            CHUNK: pa.scalar(chunk_id, pa.int32()),
            "src": run["src"][0],
            "dst": run["dst"][0],
        }
        key_columns = {
            name: pa.repeat(value, len(packed_sections))
            for name, value in run_key.items()
        }
        section_ids = np.arange(len(packed_sections), dtype=np.int32)
        yield pa.record_batch(
            key_columns | {"section": section_ids, "bytes": packed_sections}
        )


def write_link_blobs(
    timeline: DataFrame,
    lineage: DataFrame,
    target: OutputTarget,
    rows_per_chunk: int = WEB_CHUNK_ROWS,
) -> None:
    """Write one file of outgoing links per timeline chunk, including chunks with no links.

    The number of links per chunk is unbounded, so sorting and encoding are distributed across
    all tasks. The task that writes a file only concatenates the encoded runs.
    """
    links = lineage.withColumn(CHUNK, chunk_id_from_rank("src", rows_per_chunk))
    headers = (
        union_all(
            [
                timeline.select(chunk_id_from_rank("i", rows_per_chunk)),
                links.select(CHUNK, "src"),
            ]
        )
        .groupBy(CHUNK)
        .agg(
            F.lit(-1).alias("section"),
            _encode_header(LINKS, F.count("src")).alias("bytes"),
        )
    )
    body = links.orderBy("src", "dst").mapInArrow(
        _pack_link_runs,
        f"{CHUNK} int, src bigint, dst bigint, section int, bytes binary",
    )
    write_pieces(
        union_all([headers, body]),
        ["section", "src", "dst"],
        target,
        PART + LINKS.suffix,
    )


def write_id_blobs(
    timeline: DataFrame, target: OutputTarget, rows_per_chunk: int = WEB_CHUNK_ROWS
) -> None:
    """Write the timeline's ids. One that is no canonical UUID would shift the rest, so it fails."""
    uuid_error = F.raise_error(
        F.format_string("band %s has no canonical UUID: %s", "i", "mbid")
    )
    packed_uuid = F.when(
        F.col("mbid").rlike(_UUID), F.unhex(F.translate("mbid", "-", ""))
    )
    bands = timeline.withColumn(
        CHUNK, chunk_id_from_rank("i", rows_per_chunk)
    ).withColumns(
        {
            "is_first": _is_first_band(),
            "n_bands": F.count("*").over(Window.partitionBy(CHUNK)),
        }
    )
    header = _prefix_if_first_band(
        F.concat(_encode_header(IDS, F.col("n_bands")), F.lit(_ZERO_U32))
    )
    fragments = bands.select(
        CHUNK, "i", F.concat(header, packed_uuid.otherwise(uuid_error)).alias("bytes")
    )
    n_written = write_pieces(fragments, ["i"], target, PART + IDS.suffix)
    n_rows = timeline.count()
    if n_written != n_rows:
        raise DataError(f"{n_written} ids were written for {n_rows} timeline rows")


def parse_record_count(header: bytes, layout: BlobLayout) -> int:
    """Return the record count from a file header. Raise if the header does not match ``layout``."""
    if not header.startswith(layout.magic + _VERSION) or len(header) < HEADER_BYTES:
        raise ValueError(f"this is no {layout.magic.decode()} file")
    return int.from_bytes(header[_COUNT_OFFSET:HEADER_BYTES], "little")
