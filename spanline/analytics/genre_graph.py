"""Genre similarity based on co-occurrence across bands. The genre vocabulary has no hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanline.operators.genres import build_genre_vocabulary
from spanline.operators.graphs import find_roots
from spanline.operators.indexing import with_row_index
from spanline.operators.skew import skew_join
from spanline.storage.scratch import stage


def count_genre_cooccurrences(bands: DataFrame, min_bands: int = 5) -> DataFrame:
    """Count the bands tagged with each pair of genres, where ``genre_a`` is the smaller id.

    Pairs are generated within each row and aggregated map-side, so only counts are shuffled.
    """
    genre_ids = F.sort_array(F.array_except(F.col("genres.mbid"), F.array(F.lit(None))))
    return (
        bands.select(genre_ids.alias("ids"))
        .selectExpr("ids", "posexplode(ids) AS (k, genre_a)")
        .selectExpr("genre_a", "explode(slice(ids, k + 2, size(ids))) AS genre_b")
        .groupBy("genre_a", "genre_b")
        .agg(F.count("*").alias("n_bands"))
        .where(F.col("n_bands") >= min_bands)
    )


def _symmetrize_pairs(pairs: DataFrame, genre_sizes: DataFrame) -> DataFrame:
    """Expand each pair into two directed edges and join the sizes of both endpoints."""
    edges = pairs.selectExpr(
        "stack(2, genre_a, genre_b, genre_b, genre_a) AS (genre, other)",
        "n_bands AS weight",
    )
    edges = skew_join(edges, genre_sizes.toDF("genre", "size"), "genre")
    return skew_join(edges, genre_sizes.toDF("other", "other_size"), "other")


def cluster_genres(
    pairs: DataFrame, discounts: Sequence[float] = (0.0, 1.0, 2.0)
) -> DataFrame:
    """Group the genres of :func:`count_genre_cooccurrences` into high-modularity clusters.

    Each genre is linked to its nearest neighbour, and the connected components form the clusters.
    Similarity is the co-occurrence count minus a discount times the count expected from popularity
    alone. All ``discounts`` are evaluated together and the highest-modularity result is returned.
    """
    pairs = stage(pairs, "pairs")
    endpoints = pairs.selectExpr("explode(array(genre_a, genre_b)) AS genre", "n_bands")
    edges = stage(
        _symmetrize_pairs(pairs, endpoints.groupBy("genre").sum("n_bands")), "arcs"
    )
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)
    trial_edges = edges.withColumn(
        "discount", F.explode(F.lit([float(d) for d in discounts]))
    )

    expected_weight = F.col("size").cast("double") * F.col("other_size") / total_weight
    distance = F.struct(F.col("discount") * expected_weight - F.col("weight"), "other")
    nearest_neighbour = F.min_by("other", distance).alias("other")
    links = trial_edges.groupBy("discount", "genre", "size").agg(nearest_neighbour)
    # Similarity is symmetric, so every cycle has length two. Breaking them yields a forest.
    reverse_links = links.selectExpr(
        "discount", "other AS genre", "genre AS other", "true AS mutual"
    )
    forest = links.join(
        reverse_links, ["discount", "genre", "other"], "left"
    ).selectExpr(
        "struct(discount, genre) AS node",
        "if(mutual AND genre < other, NULL, struct(discount, other AS genre)) AS parent",
        "size",
    )
    assignments = find_roots(forest).selectExpr("node.*", "size", "root.genre AS root")

    roots = assignments.drop("size")
    labelled_edges = skew_join(trial_edges, roots, ["discount", "genre"])
    labelled_edges = skew_join(
        labelled_edges,
        roots.toDF("discount", "other", "other_root"),
        ["discount", "other"],
    )
    intra_cluster_fraction = (
        F.sum(F.expr("if(root = other_root, weight, 0)")) / total_weight
    )
    cluster_modularity = labelled_edges.groupBy("discount", "root").agg(
        (intra_cluster_fraction - F.pow(F.sum("weight") / total_weight, 2))
        .cast("decimal(20, 12)")
        .alias("modularity")
    )
    scores = cluster_modularity.groupBy("discount").agg(
        F.sum("modularity").alias("modularity")
    )
    best_trial = scores.orderBy(F.desc("modularity"), "discount").first()

    best_assignments = assignments.where(
        F.col("discount") == (best_trial.discount if best_trial else 0)
    )
    clusters = best_assignments.groupBy("root").agg(
        F.min("genre").alias("group_mbid"), F.count("*").alias("group_size")
    )
    return skew_join(best_assignments, clusters, "root").selectExpr(
        "genre AS genre_mbid", "size AS strength", "group_mbid", "group_size"
    )


def _assign_genre_anchors(bands: DataFrame) -> DataFrame:
    """Assign each genre an ``anchor_mbid``: the more popular genre it co-occurs with most."""
    bands = stage(bands.select("genres"), "genre-lists")
    vocabulary = stage(build_genre_vocabulary(bands), "vocabulary")
    edges = _symmetrize_pairs(
        count_genre_cooccurrences(bands, min_bands=1), vocabulary.drop("name")
    )
    anchors = (
        edges.where("other_size > size OR other_size = size AND other < genre")
        .groupBy(F.col("genre").alias("genre_mbid"))
        .agg(
            F.expr("min_by(other, struct(-weight, other_size, other))").alias(
                "anchor_mbid"
            ),
            F.max("weight").alias("n_shared"),
        )
    )
    return stage(
        vocabulary.join(anchors, "genre_mbid", "left").fillna(0, "n_shared"), "anchors"
    )


def compute_genre_display_order(bands: DataFrame) -> DataFrame:
    """Assign each genre a ``position`` so that frequently co-occurring genres are adjacent.

    Each genre is a child of its anchor, and the forest is ordered depth-first, most similar child
    first. A hub is a genre more similar to its second child than to its own parent; its children
    are placed on both sides of it. Ties are broken by id, so the order is total and deterministic.
    """
    genres = _assign_genre_anchors(bands)
    sibling_window = Window.partitionBy("anchor_mbid")
    similarity_order = (F.desc("n_shared"), F.desc("n_bands"), "genre_mbid")
    second_children = (
        genres.withColumn(
            "rank", F.row_number().over(sibling_window.orderBy(*similarity_order))
        )
        .where("rank = 2")
        .selectExpr("anchor_mbid AS genre_mbid", "n_shared AS second_tie")
    )
    hubs = genres.join(second_children, "genre_mbid").where("second_tie > n_shared")
    forest = (
        genres.join(
            hubs.selectExpr("genre_mbid", "true AS is_hub"), "genre_mbid", "left"
        )
        .join(
            hubs.selectExpr("genre_mbid AS anchor_mbid", "true AS at_hub"),
            "anchor_mbid",
            "left",
        )
        .withColumn(
            "stands_apart", F.expr("is_hub IS TRUE AND anchor_mbid IS NOT NULL")
        )
        .withColumn(
            "rank",
            F.row_number().over(
                sibling_window.orderBy("stands_apart", *similarity_order)
            ),
        )
        .selectExpr(
            *genres.columns,
            "genre_mbid AS node",
            "anchor_mbid AS parent",
            "array(if(at_hub AND rank % 2 = 0, -rank, rank)) AS path",
        )
    )
    # Each negative (left) step negates all later steps. The trailing 0 positions the genre itself.
    is_mirrored = "size(filter(slice(path, 1, k), earlier -> earlier < 0)) % 2 = 1"
    sort_key = F.expr(
        f"transform(path || array(0), (step, k) -> if({is_mirrored}, -step, step))"
    )
    ordered = with_row_index(
        find_roots(forest).withColumn("place", sort_key), ["place"], "position"
    )
    return ordered.select("position", *genres.columns)
