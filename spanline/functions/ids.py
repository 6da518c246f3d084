"""Compact binary encoding of ids for shuffles, where UUID strings compress poorly.

A canonical UUID is encoded as 16 bytes. Any other string is stored in full after a 17-byte prefix,
so two ids are equal if and only if their packed forms are. Nulls are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
# One-based start position and length, in bytes, of each UUID group.
_UUID_BYTE_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
_TEXT_PREFIX = bytes(_UUID_BYTES + 1)


def pack_id(text: Column) -> Column:
    """Encode a string id in its packed binary form."""
    uuid = F.unhex(F.replace(text, F.lit("-"), F.lit("")))
    fallback = F.concat(F.lit(_TEXT_PREFIX), text.cast("binary"))
    return F.when(text.rlike(_UUID), uuid).otherwise(fallback)


def unpack_id(packed: Column) -> Column:
    """Decode a packed id to its original string; the inverse of :func:`pack_id`."""
    uuid = F.lower(
        F.concat_ws(
            "-", *(F.hex(F.substring(packed, *group)) for group in _UUID_BYTE_GROUPS)
        )
    )
    fallback = F.substr(packed, F.lit(len(_TEXT_PREFIX) + 1)).cast("string")
    return F.when(F.length(packed) == _UUID_BYTES, uuid).otherwise(fallback)


def pack_ids(table: DataFrame, *names: str) -> DataFrame:
    """Replace the named columns with their packed values."""
    return table.withColumns({name: pack_id(F.col(name)) for name in names})


def unpack_ids(table: DataFrame, *names: str) -> DataFrame:
    """Replace the named columns with their unpacked values."""
    return table.withColumns({name: unpack_id(F.col(name)) for name in names})


def find_uuid_columns(table: DataFrame) -> list[str]:
    """Find columns containing only canonical UUIDs and nulls. Packing preserves their sort order."""
    string_columns = [name for name, dtype in table.dtypes if dtype == "string"]
    if not string_columns:
        return []
    uuid_flags = table.agg(
        *(F.bool_and(F.col(name).rlike(_UUID)) for name in string_columns)
    ).first()
    return [
        name
        for name, is_uuid in zip(string_columns, uuid_flags, strict=True)
        if is_uuid
    ]


def join_by_id(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two catalogue-scale tables, packing the join ``key`` to reduce shuffle size.

    Uses a sort-merge join because Spark underestimates the size of narrow projections of
    compressed tables, and would otherwise collect one side on the driver to broadcast it.
    """
    joined = pack_ids(left, key).join(pack_ids(right, key).hint("merge"), key, how)
    return unpack_ids(joined, key)
