"""Tests for lossless packing of string IDs into binary."""

import pytest

from spanline.functions.ids import join_by_id, pack_ids, unpack_ids, find_uuid_columns
from tests.support import row_multiset, create_df, uuid

ASCII_A_UUID = "61616161-6161-6161-6161-616161616161"
# Includes synthetic non-canonical UUIDs and a string with the same 16 bytes as a packed UUID.
IDS = [
    ASCII_A_UUID,
    "a" * 16,
    uuid(1),
    uuid(1).upper(),
    uuid(1) + "\n",
    "61" * 16,
    "",
    "\0",
    "🎸",
    None,
]


def test_packed_ids_round_trip_without_collisions(spark):
    ids = create_df(spark, "id string", zip(IDS))
    packed = pack_ids(ids, "id")
    assert len({row.id and bytes(row.id) for row in packed.collect()}) == len(IDS)
    assert packed.where("length(id) = 16").count() == 2
    assert row_multiset(unpack_ids(packed, "id")) == row_multiset(ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_on_packed_ids_matches_join_on_strings(spark, how):
    left = create_df(spark, "a int, id string", enumerate(IDS * 2))
    right = create_df(spark, "b int, id string", enumerate(IDS[1:] + IDS[2:4]))
    assert row_multiset(join_by_id(left, right, "id", how)) == row_multiset(
        left.join(right, "id", how)
    )


def test_find_uuid_columns_requires_canonical_uuids(spark):
    rows = [(uuid(1), uuid(1), 1), (None, uuid(2).upper(), 2)]
    assert find_uuid_columns(
        create_df(spark, "pure string, mixed string, n int", rows)
    ) == ["pure"]
