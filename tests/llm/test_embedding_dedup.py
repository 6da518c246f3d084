"""Test graph-based near-duplicate search against the full cosine similarity matrix."""

import numpy as np
import pytest

from spanline.errors import DataError
from spanline.llm import embedding_dedup
from spanline.llm.embedding_dedup import GraphSearchConfig, group_near_duplicates
from spanline.llm.vector_graph import Graph, find_medoids, robust_prune
from tests.llm.corpus import (
    row_multiset,
    connected_components,
    with_conflicting_columns,
)


def embeddings(spark, rows, element_type="float"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_embeddings():
    """Generate random vectors, near-threshold neighbours, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(8)
    base_vectors = rng.normal(size=(1_200, 48))
    neighbours = base_vectors[:600] + rng.uniform(0.2, 0.4, (600, 1)) * rng.normal(
        size=(600, 48)
    )
    dense_cluster = base_vectors[700] + rng.uniform(0.02, 0.3, (900, 1)) * rng.normal(
        size=(900, 48)
    )
    matrix = np.vstack(
        [
            base_vectors,
            3 * neighbours,
            dense_cluster,
            dense_cluster[:5].repeat(20, axis=0),
        ]
    )
    return rng.permutation(matrix).astype("f4").astype("f8")


@pytest.mark.parametrize("cluster_size", [1024, 128])
def test_search_has_high_recall_and_no_false_positives(spark, cluster_size):
    matrix = make_embeddings()
    adjacency = (units(matrix) @ units(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    component_ids = np.array(list(components.values()))

    df = embeddings(spark, enumerate(matrix.tolist()))
    result = group_near_duplicates(df, GraphSearchConfig(cluster_size=cluster_size))
    result = result.orderBy("vec_id").toPandas()
    degrees = adjacency.sum(axis=1)
    assert (result.n_links <= degrees).all() and (
        component_ids[result.component_id] == component_ids
    ).all()
    assert result.n_links.sum() >= 0.99 * degrees.sum()
    assert result.n_links[degrees == 1].mean() >= 0.95
    assert (result.component_id == component_ids).mean() >= 0.99
    assert (result.kept == (result.vec_id == result.component_id)).all()
    assert 0.99 <= result.recall[0] <= 1


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 0.0])]
    rows += [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1e-300, 0.0]),
        (23, [0.0, 1.0]),
    ]
    rows += [
        (30, [1.0, 0.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
        (40, [1.0] * 5_000),
        (41, [2.0] * 5_000),
    ]
    expected = [(k, 0, k, True) for k in [*range(12), None, 23]]
    expected += [(k, 2, 20, k == 20) for k in (20, 21, 22)]
    expected += [(30, 1, 30, True)] * 2 + [(40, 1, 40, True), (41, 1, 40, False)]
    result = group_near_duplicates(embeddings(spark, rows, "double"))
    assert row_multiset(result.drop("recall").collect()) == row_multiset(expected)


def test_failed_recall_audit_widens_search_or_raises(spark):
    rng = np.random.default_rng(9)
    base_vectors = rng.normal(size=(400, 48))
    matrix = np.vstack(
        [base_vectors, base_vectors + 0.28 * rng.normal(size=base_vectors.shape)]
    )
    df = embeddings(spark, enumerate(matrix.tolist()))
    low_recall_options = {"overlap": 1, "cluster_size": 32, "audit_every": 1}
    assert (
        group_near_duplicates(df, GraphSearchConfig(**low_recall_options, min_recall=0))
        .first()
        .recall
        < 0.9
    )
    assert (
        group_near_duplicates(df, GraphSearchConfig(**low_recall_options))
        .first()
        .recall
        >= 0.9
    )
    with pytest.raises(DataError, match="recall"):
        group_near_duplicates(df.limit(5), GraphSearchConfig(min_recall=2))


def test_multi_block_audit_reports_exact_recall(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_AUDIT_BLOCK_CELLS", 8_000)
    rng = np.random.default_rng(11)
    base_vectors = rng.normal(size=(200, 48))
    matrix = np.vstack(
        [base_vectors, base_vectors + 0.28 * rng.normal(size=base_vectors.shape)]
    )
    n_true_links = (units(matrix) @ units(matrix).T >= 0.95).sum() - len(matrix)
    config = GraphSearchConfig(overlap=1, cluster_size=32, audit_every=1, min_recall=0)
    df = embeddings(spark, enumerate(matrix.tolist()), "double")
    result = group_near_duplicates(df, config).toPandas()
    assert result.recall[0] == result.n_links.sum() / n_true_links < 1


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(embeddings(spark, [])).collect() == []


def test_beam_search_from_medoids_finds_target_without_visiting_most_nodes():
    rng = np.random.default_rng(10)
    nodes = units(rng.normal(size=(2_000, 32))).astype("f4")
    src, dst = robust_prune(nodes, degree=16, alpha=1.2)
    assert np.bincount(src).max() <= 16 and (src != dst).all()
    queries = units(nodes[:200] + 0.04 * rng.normal(size=(200, 32))).astype("f4")
    entry_points = np.tile(find_medoids(nodes, np.arange(2_000) % 4, 4), (200, 1))
    similarities = Graph.of(nodes, src, dst).search(
        queries, entry_points, 0.95, beam=12
    )
    assert (similarities.diagonal() > 0.9).mean() >= 0.97 and (
        similarities > -2
    ).mean() < 0.35
