"""Tests for genre clustering and display order."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from spanline.analytics.genre_graph import compute_genre_display_order, cluster_genres
from spanline.queries import graphs
from spanline.queries.tables import BUILD_GENRES_SQL
from tests.support import artist, collect_by_key, create_df, run_sql


@pytest.fixture(scope="module")
def neighbours(data_dir):
    weights = defaultdict(dict)
    for pair in run_sql(data_dir, graphs.GENRE_COOCCURRENCE_SQL).to_pylist():
        a, b, n_bands = pair.values()
        weights[a][b] = weights[b][a] = n_bands
    return dict(weights)


def pieces(nodes, edges):
    component = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


def modularity(neighbours, labels):
    edges = [(a, b, n) for a, adj in neighbours.items() for b, n in adj.items()]
    total_weight = sum(n for _, _, n in edges)
    strength = Counter()
    for a, _, n in edges:
        strength[labels[a]] += n / total_weight
    intra_cluster_share = (
        sum(n for a, b, n in edges if labels[a] == labels[b]) / total_weight
    )
    return intra_cluster_share - sum(share**2 for share in strength.values())


def test_clusters_are_connected_and_meet_heaviest_edge_modularity(
    spark, data_dir, neighbours
):
    clusters = graphs.genre_groups(spark, data_dir)
    rows = collect_by_key(
        clusters, "genre_mbid", "strength", "group_mbid", "group_size"
    )
    labels = {genre: row[1] for genre, row in rows.items()}
    sizes = Counter(labels.values())
    assert rows == {
        g: (sum(n.values()), labels[g], sizes[labels[g]]) for g, n in neighbours.items()
    }
    internal_edges = [
        (a, b) for a in neighbours for b in neighbours[a] if labels[a] == labels[b]
    ]
    assert pieces(neighbours, internal_edges) == labels
    heaviest = [
        (a, min((-n, b) for b, n in adj.items())[1]) for a, adj in neighbours.items()
    ]
    assert modularity(neighbours, labels) >= modularity(
        neighbours, pieces(neighbours, heaviest)
    )


def test_hub_genre_does_not_merge_distinct_clusters(spark):
    pair_edges = [(f"{k}a", f"{k}b", 9) for k in range(4)]
    hub_edges = [(genre, "hub", 10) for a, b, _ in pair_edges for genre in (a, b)]
    edges = create_df(
        spark, "genre_a string, genre_b string, n_bands long", pair_edges + hub_edges
    )
    labels = collect_by_key(cluster_genres(edges), "genre_mbid", "group_mbid")
    assert [labels[b] for _, b, _ in pair_edges] == [a for a, _, _ in pair_edges]


def test_display_order_puts_hub_between_neighbours_and_isolated_genres_last(spark):
    genre_lists = ["az"] * 5 + ["ay"] * 3 + ["zq"] * 1 + ["bx"] * 4 + ["b", "m"]
    bands = create_df(
        spark, "raw_artists", [artist("any", genres=list(ids)) for ids in genre_lists]
    )
    order = collect_by_key(compute_genre_display_order(bands), "position", "genre_mbid")
    assert "".join(order[position] for position in range(7)) == "yazqbxm"


def test_display_order_is_total_and_has_better_locality_than_id_order(
    spark, data_dir, neighbours
):
    position = collect_by_key(
        graphs.genre_display_order(spark, data_dir), "genre_mbid", "position"
    )
    id_order = sorted(run_sql(data_dir, BUILD_GENRES_SQL)["genre_mbid"].to_pylist())
    assert sorted(position) == id_order
    assert sorted(position.values()) == list(range(len(id_order)))

    def sum_weighted_distances(order):
        index = {genre: k for k, genre in enumerate(order)}
        edges = ((a, b, n) for a in neighbours for b, n in neighbours[a].items())
        return sum(n * abs(index[a] - index[b]) for a, b, n in edges)

    def sum_adjacent_weights(order):
        return sum(neighbours.get(a, {}).get(b, 0) for a, b in pairwise(order))

    display_order = sorted(position, key=position.get)
    assert sum_weighted_distances(display_order) < sum_weighted_distances(id_order) / 2
    assert sum_adjacent_weights(display_order) > 10 * sum_adjacent_weights(id_order)
