"""Test skew joins, global row indexing and graph algorithms against naive implementations."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from spanline.operators.graphs import find_roots, connected_components
from spanline.operators.indexing import with_offsets, with_row_index
from spanline.operators.skew import fits_broadcast, skew_join, tiled_join
from tests.support import row_multiset, collect_by_key, create_df, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def facts(spark):
    keys = ["hot"] * 300 + [None] * 30 + ["absent"] * 30 + ["cold", "lone"]
    return create_df(
        spark, "key string, n int", [(key, n % 290) for n, key in enumerate(keys)]
    )


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_fits_broadcast_respects_broadcast_threshold(spark, facts):
    assert not fits_broadcast(facts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert fits_broadcast(facts)
        assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, how):
    lookup_df = create_df(
        spark, "key string, label string", [("hot", "h"), ("cold", "c"), (None, "n")]
    )
    salted_df = skew_join(facts, lookup_df, "key", how, rows_per_slice=10)
    assert row_multiset(salted_df) == row_multiset(facts.join(lookup_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(320, numPartitions=32).selectExpr(
        "if(id < 0, 'cold', 'hot') AS key"
    )
    lookup_df = create_df(spark, "key string", [("hot",)])
    assert largest_partition_fraction(duplicates_df.join(lookup_df, "key")) == 1
    assert (
        largest_partition_fraction(
            skew_join(duplicates_df, lookup_df, "key", rows_per_slice=10)
        )
        < 0.5
    )


def test_tiled_join_matches_plain_join_and_limits_partition_skew(facts):
    tiled_df = tiled_join(facts.where("n < 100"), facts, "key", rows_per_side=40)
    expected_df = facts.where("n < 100").join(facts.toDF("key", "m"), "key")
    assert row_multiset(tiled_df, "key", "a.n", "b.n") == row_multiset(expected_df)
    assert largest_partition_fraction(tiled_df) < 0.5


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_row_index_is_contiguous_with_nulls_last(spark, n_rows):
    sorted_rows = [(1990 if k < 400 else None, f"id{k:03}") for k in range(n_rows)]
    df = create_df(
        spark, "year int, id string", random.Random(1).sample(sorted_rows, n_rows)
    )
    indexed_df = with_row_index(df.repartition(7), ["year", "id"], "i")
    assert collect_by_key(indexed_df, "i", "year", "id") == dict(enumerate(sorted_rows))


def test_offsets_accumulate_across_partitions(spark):
    sizes = [k * 7 % 11 for k in range(200)]
    df = create_df(spark, "i int, size int", list(enumerate(sizes))[::-1])
    offsets_df = with_offsets(df, ["i"], {"text": "size"})
    expected = dict(enumerate(pairwise(accumulate(sizes, initial=0))))
    assert collect_by_key(offsets_df, "i", "text_start", "text_stop") == expected


@pytest.mark.parametrize("block_size", [10, 1_000])
def test_connected_components_of_long_path_star_and_pair(spark, block_size):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((100, leaf) for leaf in range(101, 130)),
        (200, 201),
        (201, 200),
    ]
    components_df = connected_components(
        create_df(spark, "a long, b long", edges), block_size=block_size
    )
    components = collect_by_key(components_df, "node", "component")
    assert sorted(Counter(components.values()).values()) == [2, 30, 40]
    assert all(
        node // 100 == component // 100 for node, component in components.items()
    )


def test_find_roots_returns_roots_and_full_paths(spark):
    chain = [(k, k - 1 if k else None, [k]) for k in range(7)]
    forest_df = create_df(
        spark, "node int, parent int, path array<int>", [*chain, (9, None, [9])]
    )
    expected = {k: (0, list(range(k + 1))) for k in range(7)} | {9: (9, [9])}
    assert collect_by_key(find_roots(forest_df), "node", "root", "path") == expected
