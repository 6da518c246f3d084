"""Binary column helpers for unsigned little-endian integers and gzip."""

import gzip
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def require_bits(value: Column, n_bits: int) -> Column:
    """Return ``value`` unchanged, failing the job unless it fits in ``n_bits`` unsigned bits."""
    message = F.format_string(f"%s does not fit in {n_bits} unsigned bits", value)
    in_range = F.shiftright(value.cast("bigint"), n_bits) == 0
    return F.when(in_range, value).otherwise(F.raise_error(message))


def unsigned(value: Column, n_bytes: int) -> Column:
    """Encode ``value`` in ``n_bytes``, little-endian. An out-of-range value fails the job."""
    big_endian = F.unhex(
        F.lpad(F.hex(require_bits(value, 8 * n_bytes)), 2 * n_bytes, "0")
    )
    return F.concat(*(F.substring(big_endian, k, 1) for k in range(n_bytes, 0, -1)))


def read_unsigned(data: Column, offset: Column | int, n_bytes: int) -> Column:
    """Decode the little-endian integer of ``n_bytes`` at a zero-based ``offset``."""
    big_endian = F.concat(
        *(F.substring(data, offset + k, 1) for k in range(n_bytes, 0, -1))
    )
    return F.conv(F.hex(big_endian), 16, 10).cast("bigint")


def _gunzip(contents: pa.Array) -> pa.Array:
    def try_decompress(content: bytes | None) -> bytes | None:
        try:
            return gzip.decompress(content) if content else None
        except (OSError, EOFError, zlib.error):
            return None

    return pa.array(
        [try_decompress(content.as_py()) for content in contents], contents.type
    )


def gunzip(content: Column | str) -> Column:
    """Decompress gzip content, or return null if it is truncated or corrupt."""
    return F.arrow_udf(_gunzip, "binary")(content)
