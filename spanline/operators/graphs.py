"""Two iterative graph algorithms whose iteration count is logarithmic in the graph size.

Each iteration is staged, which truncates the query plan and limits recomputation after an
executor failure to one iteration.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.operators.skew import skew_join
from spanline.storage.scratch import stage

EDGES_PER_BLOCK = 1_000_000


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    mapping = merges.selectExpr(f"node AS {column}", "component AS merged_into")
    joined = skew_join(df, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        df.columns
    )


def union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find within a task. ``root`` maps each node to its component's lowest index."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + batch.num_rows) >= block_size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_to_stars(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract each edge block to stars, linking every node to its lowest-ranked reachable node."""
    for edges in _iter_blocks(batches, block_size):
        endpoints = np.concatenate([edges["a"], edges["b"]])
        nodes, first_index, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])[first_index]
        rank_order = np.argsort(ranks, kind="stable")
        a, b = np.argsort(rank_order)[inverse].reshape(2, -1)
        root = union_components(np.arange(len(nodes)), a, b)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        yield pa.record_batch({"a": nodes, "b": nodes[root], "rank_b": ranks[root]})


def connected_components(
    edges: DataFrame, *, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` of the bigint edges ``a``-``b`` with its ``component`` representative.

    Each iteration ranks the nodes by hash and merges every node into the lowest-ranked node
    reachable within a block of edges. This always considers all direct neighbours, so a constant
    fraction of the nodes is eliminated regardless of graph diameter (randomised contraction;
    Bögeholz, Brand and Todor, 2020). Iteration stops once the edges fit in a single block.
    """
    merge_history = []
    edges = stage(edges.select("a", "b"), "edges")
    for salt in count():
        n_blocks = edges.count() // block_size + 1
        partitioned = (
            edges.coalesce(1) if n_blocks == 1 else edges.hint("rebalance", "a")
        )
        ranked = partitioned.selectExpr(
            "a", "b", f"xxhash64(a, {salt}) AS rank_a", f"xxhash64(b, {salt}) AS rank_b"
        )
        stars = ranked.mapInArrow(
            partial(_contract_to_stars, block_size), "a bigint, b bigint, rank_b bigint"
        )
        stars = stage(stars, "stars")
        if n_blocks == 1:
            break
        representative = F.min_by("b", "rank_b").alias("component")
        merges = stage(
            stars.groupBy(F.col("a").alias("node")).agg(representative), "merges"
        )
        merge_history.append(merges)
        relabelled = _relabel(
            _relabel(stars.select("a", "b"), "a", merges), "b", merges
        )
        canonical = relabelled.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = stage(canonical.distinct(), "edges")

    components = stars.selectExpr("a AS node", "b AS component")
    for merges in reversed(merge_history):
        components = stage(_relabel(merges, "component", components), "components")
    return components


def find_roots(forest: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``node`` in a forest. Roots have a null ``parent``.

    An array column ``path``, if present, is concatenated from the root down to the node. Uses
    pointer jumping, so each iteration doubles the distance covered.
    """
    has_path = "path" in forest.columns
    state = stage(forest.withColumn("root", F.col("node")), "forest")
    while not state.where("parent IS NOT NULL").isEmpty():
        parents = state.select(
            F.col("node").alias("parent"), F.struct(*state.columns).alias("above")
        )
        updates = {
            "parent": F.col("above.parent"),
            "root": F.coalesce("above.root", "root"),
        }
        if has_path:
            updates["path"] = F.coalesce(F.concat("above.path", "path"), "path")
        joined = skew_join(state, parents, "parent", "left")
        state = stage(joined.withColumns(updates).select(state.columns), "forest")
    return state.drop("parent")
