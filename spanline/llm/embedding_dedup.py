"""Find near-duplicate embeddings by range search in a graph index built on overlapping shards.

1. Deduplicate identical vectors into one weighted node.
2. Assign each node to its nearest clusters, and split oversized clusters into slices.
3. Build a robust-pruned graph per slice. Replicate each edge to every cluster that contains both
   endpoints, and merge each node's adjacency lists there.
4. Query the graphs of each node's clusters and verify the candidates in double precision. A pair
   is counted only in its lowest-numbered shared cluster, so tasks can emit counts and
   node-to-root edges instead of all pairs.
5. Measure recall against brute-force counts for a set of audit queries. If it is too low,
   repeat steps 2 to 4 with more overlap and a wider beam.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from spanline.errors import DataError
from spanline.llm.arrays import (
    SortedHashes,
    ragged_to_lists,
    lengths_to_offsets,
    ragged_to_binary,
    arrow_to_ragged,
)
from spanline.llm.frames import join_staged_table, column, get_shuffle_partitions
from spanline.llm.linking import group_by_tile, label_components_by_min_node
from spanline.llm.vector_graph import (
    Graph,
    find_medoids,
    paired_dot_products,
    robust_prune,
    iter_row_blocks,
)
from spanline.llm.vector_shards import Clusters, resize_vectors
from spanline.operators.graphs import union_components
from spanline.operators.skew import explode_salts, skew_join, assign_salt
from spanline.storage.scratch import stage

_ATTEMPTS = 3
_MEDOIDS = 8
_MIN_CLUSTER_SIZE = 64
# The search runs in single precision and also traverses nodes up to this far below the threshold.
_MARGIN = 0.02
_ROUTING_DIMS = 256
_AUDIT_BLOCK_CELLS = 2_000_000
_SHARD = ["n_dims", "cluster"]


@dataclass(frozen=True)
class GraphSearchConfig:
    """Cosine similarity threshold and index parameters for near-duplicate search.

    Clusters are fitted on at most ``sample_size`` vectors; all vectors are indexed and searched.
    The recall audit compares vectors whose id is divisible by ``audit_every`` with all others.
    These queries are downsampled to about ``audit_size`` if needed, to keep the audit cost linear.
    """

    threshold: float = 0.95
    overlap: int = 3
    cluster_size: int = 1024
    degree: int = 16
    alpha: float = 1.2
    beam: int = 12
    sample_size: int = 32_768
    audit_every: int = 50
    audit_size: int = 10_000
    min_recall: float = 0.9


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _normalize_vectors(matrix: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return (matrix / norms[:, None]).astype(np.float32)


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["n_dims"].to_numpy()
        yield from (
            batch.filter(dimensions == n_dims) for n_dims in np.unique(dimensions)
        )


def _deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-``node`` mapping and the distinct valid vectors with their ``weight``."""
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    digest = F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")
    )
    rows = rows.withColumn("digest", F.when(is_valid, digest))
    digests = stage(rows.select("vec_id", "digest"), "digests")
    groups = digests.dropna().groupBy("digest").agg(F.min("vec_id"), F.count("*"))
    groups = stage(groups.toDF("digest", "node", "weight"), "groups")
    candidates = rows.selectExpr("vec_id AS node", "digest AS own", "vector").join(
        groups, "node"
    )
    min_vector = F.min(
        F.when(F.expr("own = digest"), F.struct("vector", "weight"))
    ).alias("first")
    nodes = candidates.groupBy("node").agg(min_vector).select("node", "first.*")
    nodes = nodes.withColumn("n_dims", F.size("vector"))
    members = skew_join(digests, groups.drop("weight"), "digest", "left").select(
        "vec_id", "node"
    )
    return stage(members, "members"), stage(nodes, "nodes")


def _sample_nodes(nodes: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` nodes or fewer by hashing their ids."""
    return nodes.where(F.pmod(F.hash("node"), F.lit(nodes.count() // size + 1)) == 0)


def _target_cluster_size(nodes: DataFrame, config: GraphSearchConfig) -> int:
    """Return a cluster size that targets at most one shuffle partition's rows, for parallelism."""
    rows_per_partition = nodes.count() * config.overlap // get_shuffle_partitions(nodes)
    return min(max(rows_per_partition, _MIN_CLUSTER_SIZE), config.cluster_size)


def _fit_clusters(nodes: DataFrame, config: GraphSearchConfig) -> Clusters:
    n_nodes, max_dims = nodes.agg(F.count("*"), F.max("n_dims")).first()
    n_dims = min(max_dims or 1, _ROUTING_DIMS)

    def resize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            points = resize_vectors(
                _normalize_vectors(*_to_scaled_matrix(batch["vector"])), n_dims
            )
            point_array = ragged_to_lists(
                points.ravel(), np.arange(len(points) + 1) * n_dims
            )
            yield pa.record_batch({"node": batch["node"], "point": point_array})

    sampled_nodes = _sample_nodes(nodes, config.sample_size)
    points = sampled_nodes.mapInArrow(resize_batches, "node bigint, point array<float>")
    points = (
        points.orderBy(F.xxhash64("node")).limit(config.sample_size).toArrow()["point"]
    )
    sample = points.combine_chunks().flatten().to_numpy().reshape(-1, n_dims)
    n_clusters = max(n_nodes * config.overlap // _target_cluster_size(nodes, config), 1)
    return Clusters.fit(
        sample if len(sample) else np.zeros((1, n_dims), np.float32), n_clusters
    )


def _assign_clusters(nodes: DataFrame, clusters: Clusters, overlap: int) -> DataFrame:
    """Add each node's nearest ``clusters`` and its half-precision unit vector, ``direction``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            unit_vectors = _normalize_vectors(*_to_scaled_matrix(batch["vector"]))
            offsets = np.arange(len(batch) + 1)
            nearest = clusters.nearest(unit_vectors, overlap)
            assignments = ragged_to_lists(nearest.ravel(), offsets * nearest.shape[1])
            directions = ragged_to_binary(
                unit_vectors.astype("<f2").ravel(), offsets * unit_vectors.shape[1]
            )
            yield batch.append_column("clusters", assignments).append_column(
                "direction", directions
            )

    schema = StructType(list(nodes.schema)).add("clusters", ArrayType(LongType()))
    return stage(
        nodes.mapInArrow(assign_batches, schema.add("direction", "binary")), "routed"
    )


def _assign_slices(rows: DataFrame, oversized: DataFrame) -> DataFrame:
    """Add the ``n_slices`` of each row's cluster and assign its ``slice`` by salting on node id."""
    rows = join_staged_table(rows, oversized, _SHARD, "left").fillna(1, "n_slices")
    return rows.withColumn("slice", assign_salt(["node"], "n_slices"))


def _get_cluster_assignments(rows: pa.Table) -> np.ndarray:
    return rows["clusters"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _build_adjacency_lists(
    sliced_nodes: DataFrame, config: GraphSearchConfig
) -> DataFrame:
    """Build a graph per slice and return each node's ``neighbours`` in each shared cluster."""

    def build_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        ids = shard["node"].to_numpy()
        assignments = _get_cluster_assignments(shard)
        directions = (
            arrow_to_ragged(shard["direction"], "<f2")[0]
            .astype(np.float32)
            .reshape(len(ids), -1)
        )
        unit_vectors = _normalize_vectors(
            directions, np.linalg.norm(directions, axis=1)
        )
        src, dst = robust_prune(unit_vectors, config.degree, config.alpha)
        tables = []
        for cluster_ids in assignments.T:
            in_cluster = (assignments[dst] == cluster_ids[src, None]).any(axis=1)
            degrees = np.bincount(src[in_cluster], minlength=len(ids))
            key_columns = {
                "n_dims": shard["n_dims"],
                "cluster": cluster_ids,
                "node": ids,
            }
            neighbours = ragged_to_binary(
                ids[dst[in_cluster]], lengths_to_offsets(degrees)
            )
            tables.append(
                pa.table({**key_columns, "neighbours": neighbours}).filter(degrees > 0)
            )
        return pa.concat_tables(tables)

    projected = sliced_nodes.select(*_SHARD, "slice", "node", "clusters", "direction")
    schema = "n_dims int, cluster bigint, node bigint, neighbours binary"
    return stage(
        group_by_tile(projected, *_SHARD, "slice").applyInArrow(build_graph, schema),
        "adjacency",
    )


def _search_tile(tile: pa.Table, config: GraphSearchConfig) -> pa.Table:
    """Search the graph of the tile's ``low`` slice with the vectors of its ``high`` slice."""
    adjacency = tile.select(["node", "neighbours"]).drop_null()
    tile = tile.filter(tile["neighbours"].is_null())
    tile = tile.sort_by([("slice", "ascending"), ("node", "ascending")])
    ids, weights, slices = (
        tile[name].to_numpy() for name in ("node", "weight", "slice")
    )
    cluster, low, high = (tile[name][0].as_py() for name in ("cluster", "low", "high"))
    assignments = _get_cluster_assignments(tile)
    matrix, norms = _to_scaled_matrix(tile["vector"])
    unit_vectors = _normalize_vectors(matrix, norms)
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))

    if n_indexed := int(np.sum(slices == low)):
        index = SortedHashes(ids[:n_indexed])
        neighbours, offsets = arrow_to_ragged(adjacency["neighbours"], "<i8")
        sources = np.repeat(
            index.find(adjacency["node"].to_numpy()).astype(np.int64), np.diff(offsets)
        )
        targets = index.find(neighbours).astype(np.int64)
        graph = Graph.of(
            unit_vectors[:n_indexed], sources[targets >= 0], targets[targets >= 0]
        )
        medoids = find_medoids(graph.units, assignments[:n_indexed, 0], _MEDOIDS)
        query_indices = np.flatnonzero(slices == high)
        for block in iter_row_blocks(len(query_indices), 8 * n_indexed):
            queries = query_indices[block]
            # A query that is in the graph also uses its own node as an entry point.
            starts = np.column_stack(
                [np.tile(medoids, (len(queries), 1)), queries % n_indexed]
            )
            cosines = graph.search(
                unit_vectors[queries], starts, config.threshold - _MARGIN, config.beam
            )
            a, b = np.nonzero(cosines >= config.threshold - _MARGIN)
            a, b = queries[a][queries[a] > b], b[queries[a] > b]
            lower_clusters = np.where(assignments[a] < cluster, assignments[a], -1)
            is_lowest_shared = ~(
                lower_clusters[:, :, None] == assignments[b][:, None, :]
            ).any(axis=(1, 2))
            a, b = a[is_lowest_shared], b[is_lowest_shared]
            is_match = (
                paired_dot_products(matrix, a, matrix, b) / (norms[a] * norms[b])
                >= config.threshold
            )
            a, b = a[is_match], b[is_match]
            np.add.at(n_links, np.concatenate([a, b]), weights[np.concatenate([b, a])])
            roots = union_components(roots, a, b)
    return pa.table({"a": ids, "b": ids[roots], "n_links": n_links}).filter(n_links > 0)


def _find_links(
    nodes: DataFrame, clusters: Clusters, config: GraphSearchConfig
) -> DataFrame:
    """Return each linked node ``a`` with its per-tile ``n_links`` and component root ``b``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, config)

    assignments = _assign_clusters(nodes, clusters, config.overlap).withColumn(
        "cluster", F.explode("clusters")
    )
    n_slices = F.ceil(F.count("*") / (2 * _target_cluster_size(nodes, config))).alias(
        "n_slices"
    )
    oversized = stage(
        assignments.groupBy(*_SHARD).agg(n_slices).where("n_slices > 1"), "clusters"
    )
    sliced_nodes = _assign_slices(assignments, oversized)
    adjacency = _assign_slices(_build_adjacency_lists(sliced_nodes, config), oversized)
    indexed = sliced_nodes.drop("direction").unionByName(
        adjacency, allowMissingColumns=True
    )
    tiles = indexed.withColumn("other", explode_salts("n_slices")).withColumns(
        {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    )
    tiles = tiles.where("neighbours IS NULL OR slice = low").drop("other", "n_slices")
    grouped = group_by_tile(tiles, *_SHARD, "low", "high")
    return stage(
        grouped.applyInArrow(search_tile, "a bigint, b bigint, n_links bigint"), "links"
    )


def _count_links(
    queries: pa.Table, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries_by_dims = {
        batch["n_dims"][0].as_py(): (
            batch["node"].to_numpy(),
            *_to_scaled_matrix(batch["vector"]),
        )
        for batch in _split_by_dimension(queries.combine_chunks().to_batches())
    }
    total = 0
    for batch in _split_by_dimension(batches):
        if (n_dims := batch["n_dims"][0].as_py()) not in queries_by_dims:
            continue
        query_ids, query_matrix, query_norms = queries_by_dims[n_dims]
        ids = batch["node"].to_numpy()
        weights = batch["weight"].to_numpy()
        matrix, norms = _to_scaled_matrix(batch["vector"])
        for rows in iter_row_blocks(len(ids), len(query_ids)):
            cosines = matrix[rows] @ query_matrix.T / np.outer(norms[rows], query_norms)
            is_match = (cosines >= threshold) & (ids[rows, None] != query_ids)
            total += int(is_match.sum(axis=1) @ weights[rows])
    yield pa.record_batch({"total": [total]})


def _count_exact_links(queries: DataFrame, nodes: DataFrame, threshold: float) -> int:
    """Count the links from the query nodes to all other nodes by brute force.

    Queries are sent to the tasks in blocks of about ``_AUDIT_BLOCK_CELLS`` values, so ``nodes``
    is not shuffled.
    """
    queries = stage(queries, "queries")
    n_blocks = (queries.agg(F.sum("n_dims")).first()[0] or 0) // _AUDIT_BLOCK_CELLS + 1
    total = 0
    for block_id in range(n_blocks):
        block = queries.where(
            F.pmod(F.xxhash64("node"), F.lit(n_blocks)) == block_id
        ).toArrow()
        counts = nodes.mapInArrow(
            partial(_count_links, block, threshold), "total bigint"
        )
        total += counts.agg(F.sum("total")).first()[0] or 0
    return total


def group_near_duplicates(
    vectors: DataFrame,
    config: GraphSearchConfig = GraphSearchConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``recall`` for every row.

    ``n_links`` counts the other rows found at or above the similarity threshold; rows below it are
    never linked. ``component_id`` is the minimum id in the connected component, and that row is
    marked ``kept``. ``recall`` is the fraction of the audit queries' links to non-identical vectors
    that was found, or 1 if there are none. Raises ``DataError`` if recall is still below
    ``min_recall`` after two retries with a wider search.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null id are
    never linked. Vectors are compared without truncation, and only with those of the same
    dimension. Duplicate rows link to each other. Different vectors with the same id share one node,
    which uses the minimum vector. Other columns are ignored, and empty input produces no rows.
    """
    ids = column(id_col).cast("bigint").alias("vec_id")
    members, nodes = _deduplicate_vectors(
        vectors.select(ids, column(vector_col).alias("vector"))
    )
    audit_nodes = members.where(F.col("vec_id") % config.audit_every == 0).select(
        "node"
    )
    audit_nodes = stage(
        _sample_nodes(audit_nodes.dropna().distinct(), config.audit_size), "audited"
    )
    n_expected = _count_exact_links(
        join_staged_table(nodes, audit_nodes, ["node"]), nodes, config.threshold
    )

    clusters = _fit_clusters(nodes, config)
    for _ in range(_ATTEMPTS):
        links = _find_links(nodes, clusters, config)
        counts = links.groupBy(F.col("a").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        n_found = (
            join_staged_table(counts, audit_nodes, ["node"])
            .agg(F.sum("n_links"))
            .first()[0]
            or 0
        )
        if (recall := n_found / n_expected if n_expected else 1.0) >= config.min_recall:
            break
        config = replace(config, overlap=2 * config.overlap, beam=4 * config.beam)
    else:
        raise DataError(f"the graph search reaches a recall of only {recall:.3f}")

    labels = label_components_by_min_node(links).join(counts, "node")
    summary = (
        nodes.where("weight > 1").select("node", "weight").join(labels, "node", "full")
    )
    return skew_join(members, stage(summary, "summary"), "node", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(weight, 1) - 1 AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "vec_id <=> coalesce(component, node, vec_id) AS kept",
        f"double({recall}) AS recall",
    )
