"""Shared near-duplicate detection helpers: bounded comparison tiles and connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from spanline.llm.frames import get_shuffle_partitions
from spanline.operators.graphs import connected_components
from spanline.operators.skew import skew_join
from spanline.storage.scratch import stage


def group_by_tile(df: DataFrame, *tile_cols: str) -> GroupedData:
    """Repartition by tile across all shuffle partitions, then group by tile.

    AQE would otherwise coalesce partitions by size, which is a poor proxy for a tile's compute cost.
    """
    return df.repartition(get_shuffle_partitions(df), *tile_cols).groupBy(*tile_cols)


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``a``-``b`` edges with the minimum node id of its ``component``."""
    labels = connected_components(edges.select("a", "b"))
    min_nodes = stage(
        labels.groupBy("component").agg(F.min("node").alias("lowest")), "lowest"
    )
    components = skew_join(labels, min_nodes, "component").selectExpr(
        "node", "lowest AS component"
    )
    return stage(components, "components")
