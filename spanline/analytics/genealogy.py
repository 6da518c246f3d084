"""Graph algorithms over the band lineage that avoid materialising its edges.

A musician in d bands creates up to d^2/2 edges, one from each earlier band to each later band.
Instead of listing them, each musician's bands are grouped into levels, one per distinct year, and
messages are passed band -> level -> band with an aggregation at each hop. A membership sends at
most one message per year, regardless of how many bands the musician is in.

All functions take ``memberships``: one row per timeline ``band`` (index), ``y0`` and ``person``.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.analytics.lineups import lineup_id, find_overlapping_lineups
from spanline.operators.frames import union_all
from spanline.operators.graphs import connected_components
from spanline.operators.skew import (
    ROWS_PER_SLICE,
    explode_salts,
    skew_join,
    assign_salt,
)
from spanline.params import MAX_BYTE
from spanline.storage.scratch import stage

# Number of supersteps that run as one query plan before their results are staged.
STEPS_PER_PASS = 4
# Labels pack the cost in the high bits and the band index in the low bits, so a numeric min works.
_INDEX_BITS = 48
_LATER = "if(level < n_levels, sequence(level + 1, n_levels), NULL)"
_EARLIER = "if(level > 1, sequence(1, level - 1), NULL)"


def assign_career_levels(memberships: DataFrame) -> DataFrame:
    """Add ``level``, the rank of a membership's ``y0`` among its musician's ``n_levels`` years.

    Musicians with one level create no edges and are dropped. Skewed levels are salted once here,
    and all downstream joins reuse the salt.
    """
    career_window = Window.partitionBy("person").orderBy("y0")
    full_window = career_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    levels = (
        memberships.groupBy("person", "y0")
        .agg(F.count("*").alias("n_bands"), F.min("band").alias("first_band"))
        .select(
            "person",
            "y0",
            F.row_number().over(career_window).alias("level"),
            F.count("*").over(full_window).cast("int").alias("n_levels"),
            F.min("first_band").over(full_window).alias("first_band"),
            F.ceil(F.max("n_bands").over(full_window) / ROWS_PER_SLICE).alias(
                "n_slices"
            ),
        )
    )
    membership_levels = skew_join(
        memberships, levels.where("n_levels > 1"), ["person", "y0"]
    )
    return membership_levels.withColumn("slice", assign_salt(["band"], "n_slices"))


def _aggregate_messages(
    values: DataFrame,
    levels: DataFrame,
    target_levels_sql: str,
    message: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Propagate each band's ``value`` one hop and aggregate the messages each band receives."""
    sent = values.join(levels, "band").withColumn(
        "to_level", F.explode(F.expr(target_levels_sql))
    )
    level_messages = sent.groupBy("person", "to_level", "n_slices").agg(
        agg_func(message).alias("value")
    )
    salted_messages = level_messages.select(
        "person",
        F.col("to_level").alias("level"),
        explode_salts("n_slices").alias("slice"),
        "value",
    )
    # The next step's join implies this filter. Making it explicit lets consumers reuse one shuffle.
    received = salted_messages.join(levels, ["person", "level", "slice"]).where(
        "band IS NOT NULL"
    )
    return received.groupBy("band").agg(agg_func("value").alias("value"))


def _run_supersteps(
    start: DataFrame, step_func: Callable[[DataFrame], DataFrame], steps: range
) -> DataFrame:
    """Apply ``step_func`` iteratively and union the result of every ``step`` in one query plan."""
    results = []
    for step in steps:
        start = step_func(start)
        results.append(start.withColumn("step", F.lit(step)))
    return union_all(results)


def _find_min_cost_origins(
    memberships: DataFrame, origins: DataFrame, cost: Column
) -> DataFrame:
    """Return each band's minimum path ``cost`` from ``origins``, and its lowest such ``origin``."""
    levels = stage(assign_career_levels(memberships), "levels")
    message = F.col("value") + F.shiftleft(cost.cast("bigint"), _INDEX_BITS)
    best_labels = frontier = origins.selectExpr("band", "band AS value")
    while not frontier.isEmpty():
        propagated = _run_supersteps(
            frontier,
            lambda labels: _aggregate_messages(labels, levels, _LATER, message, F.min),
            range(1, STEPS_PER_PASS + 1),
        )
        candidates = union_all([best_labels.withColumn("step", F.lit(0)), propagated])
        min_labels = candidates.groupBy("band").agg(
            F.min(F.struct("value", "step")).alias("winner")
        )
        best_labels = stage(min_labels.select("band", "winner.*"), "labels")
        # Labels updated before the last step have already been propagated in this pass.
        frontier = best_labels.where(F.col("step") == STEPS_PER_PASS).drop("step")
    return best_labels.select(
        F.col("band").alias("i"),
        F.shiftright("value", _INDEX_BITS).cast("int").alias("cost"),
        F.col("value").bitwiseAND(2**_INDEX_BITS - 1).alias("origin"),
    )


def compute_generations(timeline: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the length and root (founder) of the longest path ending at each band.

    A jump of k career levels represents a path of k edges through the intermediate levels, so one
    superstep can span a whole career and far fewer passes than generations are needed.
    """
    all_bands = timeline.selectExpr("i AS band")
    longest_paths = _find_min_cost_origins(
        memberships, all_bands, F.col("level") - F.col("to_level")
    )
    return timeline.join(longest_paths, "i").selectExpr(
        "i", "mbid", "-cost AS generation", "origin AS founder_i"
    )


def find_descendants(
    timeline: DataFrame, memberships: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return the bands in ``seeds`` and their descendants, each with its nearest seed ancestor."""
    ancestors = timeline.join(seeds.select("mbid").distinct(), "mbid", "left_semi")
    ancestors = stage(
        ancestors.selectExpr("i AS origin", "mbid AS ancestor_mbid"), "ancestors"
    )
    shortest_paths = _find_min_cost_origins(
        memberships, ancestors.selectExpr("origin AS band"), F.lit(1)
    )
    descendants = skew_join(shortest_paths, ancestors, "origin").join(timeline, "i")
    return descendants.selectExpr("mbid", "cost AS hops", "ancestor_mbid")


def families(timeline: DataFrame, memberships: DataFrame) -> DataFrame:
    """Group bands into connected components (families), each identified by its lowest band index.

    A career with two or more levels connects all its bands, so one edge per membership is enough.
    """
    edges = (
        assign_career_levels(memberships)
        .selectExpr("first_band AS a", "band AS b")
        .where("a != b")
    )
    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("family_i"), F.count("*").alias("family_size")
    )
    connected_bands = skew_join(
        components, component_stats, "component"
    ).withColumnRenamed("node", "i")
    return timeline.join(connected_bands, "i", "left").selectExpr(
        "i",
        "mbid",
        "coalesce(family_i, i) AS family_i",
        "coalesce(family_size, 1) AS family_size",
    )


def _build_weight_cap_adjustments(levels: DataFrame) -> DataFrame:
    """Build synthetic two-level careers whose negative ``weight`` cancels weight above the cap."""
    large_bands = levels.groupBy("band").count().where(F.col("count") > MAX_BYTE)
    bands = (
        levels.join(large_bands, "band", "left_semi")
        .groupBy("band", "y0")
        .agg(F.sort_array(F.collect_list("person")).alias("musicians"))
    )
    bands = stage(bands.select("*", lineup_id("y0", "musicians")), "large-bands")
    lineups = bands.groupBy("lineup", "y0", "musicians").count()
    min_overlap = F.lit(MAX_BYTE + 1)
    endpoints = (
        find_overlapping_lineups(lineups, min_overlap, min_overlap)
        .where("a.y0 != b.y0")
        .selectExpr(
            "'excess ' || hex(a.lineup) || hex(b.lineup) AS person",
            "stack(2, a.lineup, a.y0 > b.y0, b.lineup, b.y0 > a.y0) AS (lineup, is_later)",
            f"ceil(greatest(a.count, b.count) / {ROWS_PER_SLICE}) AS n_slices",
            f"{MAX_BYTE} - n_shared AS weight",
        )
    )
    adjustments = skew_join(
        bands.select("lineup", "band"), stage(endpoints, "excess"), "lineup"
    ).selectExpr(
        "person",
        "band",
        "if(is_later, 2, 1) AS level",
        "2 AS n_levels",
        "n_slices",
        "weight",
    )
    return adjustments.withColumn("slice", assign_salt(["band"], "n_slices"))


def _build_weighted_levels(memberships: DataFrame) -> DataFrame:
    """Return career levels whose ``weight`` sums to the capped weight of each edge."""
    levels = stage(assign_career_levels(memberships).drop("first_band"), "levels")
    musicians = levels.withColumns(
        {"person": F.expr("'person ' || person"), "weight": F.lit(1)}
    )
    return musicians.drop("y0").unionByName(_build_weight_cap_adjustments(levels))


def compute_ancestry_pagerank(
    timeline: DataFrame,
    memberships: DataFrame,
    n_iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score bands by weighted PageRank over the reversed edges. Scores sum to the number of bands.

    Each iteration adds uniform rank mass to every band and propagates the rest along the edges.
    Scores are therefore a weighted sum of the distributions after 0, 1, 2, ... steps, starting
    from one unit per band. These flows need no global aggregation between steps, they shrink as
    they reach the oldest bands (dangling nodes), and their totals then determine the weights.
    """
    levels = _build_weighted_levels(memberships)
    initial_mass = timeline.selectExpr("i AS band", "1D AS value")
    in_weights = _aggregate_messages(
        initial_mass, levels, _LATER, F.col("weight"), F.sum
    ).toDF("band", "incoming")
    levels = stage(levels.join(in_weights, "band", "left"), "levels")

    def propagate(flow: DataFrame) -> DataFrame:
        return _aggregate_messages(
            flow, levels, _EARLIER, F.expr("value * weight / incoming"), F.sum
        )

    flows, flow = [initial_mass.withColumn("step", F.lit(0))], initial_mass
    for first_step in range(1, n_iterations + 1, STEPS_PER_PASS):
        steps = range(first_step, min(first_step + STEPS_PER_PASS, n_iterations + 1))
        flows.append(stage(_run_supersteps(flow, propagate, steps), "flows"))
        flow = flows[-1].where(F.col("step") == steps[-1]).drop("step")
        if flow.isEmpty():
            break

    all_flows = union_all(flows)
    totals = dict(all_flows.groupBy("step").sum("value").collect())
    mass_by_step = np.array([totals.get(step, 0.0) for step in range(n_iterations + 1)])
    dangling_share = -np.diff(mass_by_step) / max(mass_by_step[0], 1)
    weights = np.ones(1)
    for _ in range(n_iterations):
        uniform_share = 1 - damping + damping * weights @ dangling_share[: len(weights)]
        weights = np.concatenate([[uniform_share], damping * weights])

    score = F.sum(F.lit(weights.tolist())[F.col("step")] * F.col("value")).alias(
        "score"
    )
    scores = all_flows.groupBy(F.col("band").alias("i")).agg(score)
    return timeline.select("i", "mbid").join(scores, "i")
