"""Interval partitioning of timeline bars into the minimum number of lanes."""

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.operators.frames import union_all
from spanline.operators.genres import band_genres
from spanline.operators.indexing import with_row_index
from spanline.operators.skew import skew_join

_SPAN = ["genre_mbid", "y0", "y1"]
_BARS_PER_RUN = 10_000


def _allocate_lanes(spans: pa.Table) -> pa.Table:
    """Allocate contiguous lane ranges to the spans of one view, reusing the earliest freed first."""
    lane_heap, runs, n_lanes = [], [], 0
    for span in spans.sort_by("first_bar").to_pylist():
        next_bar = span["first_bar"]
        end_bar = span["first_bar"] + span["n_bars"]
        while next_bar < end_bar:
            length = min(end_bar - next_bar, _BARS_PER_RUN)
            if lane_heap and lane_heap[0][0] < span["y0"]:
                end_year, lane, n_free = heapq.heappop(lane_heap)
                if n_free > length:
                    heapq.heappush(
                        lane_heap, (end_year, lane + length, n_free - length)
                    )
                length = min(length, n_free)
            else:
                lane, n_lanes = n_lanes, n_lanes + length
            heapq.heappush(lane_heap, (span["y1"], lane, length))
            runs.append({"first_bar": next_bar, "first_lane": lane, "length": length})
            next_bar += length
    return pa.Table.from_pylist(runs).append_column(
        "n_lanes", pa.repeat(n_lanes, len(runs))
    )


def assign_lanes(bars: DataFrame) -> DataFrame:
    """Assign each bar ``i`` a ``lane`` that is free from ``y0`` to ``y1``, per ``genre_mbid``.

    A lane is added only when all others are occupied, so ``n_lanes`` is the maximum number of bars
    overlapping in any year. Lane ranges are allocated to groups of identical spans, so each view
    has at most one group per (``y0``, ``y1``) pair. Individual bars are only sorted and joined.
    """
    indexed_bars = with_row_index(bars, [*_SPAN, "i"], "bar")
    spans = indexed_bars.groupBy(_SPAN).agg(
        F.min("bar").alias("first_bar"), F.count("*").alias("n_bars")
    )
    runs = spans.groupBy("genre_mbid").applyInArrow(
        _allocate_lanes,
        "first_bar bigint, first_lane bigint, length bigint, n_lanes bigint",
    )
    n_partitions = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded_runs = runs.repartition(n_partitions, "first_bar").selectExpr(
        "*", "explode(sequence(0L, length - 1)) AS step"
    )
    lanes = exploded_runs.selectExpr(
        "first_bar + step AS bar", "first_lane + step AS lane", "n_lanes"
    )
    return indexed_bars.join(lanes, "bar").select(
        "genre_mbid", "i", "y0", "y1", "lane", "n_lanes"
    )


def build_timeline_lanes(
    timeline: DataFrame, bands: DataFrame, genres: DataFrame
) -> DataFrame:
    """Assign lanes for the full timeline (null ``genre_mbid``) and for each eligible genre."""
    bars = timeline.select("i", "y0", "y1", "mbid")
    genre_bars = band_genres(
        bars.join(bands.select("mbid", "genres"), "mbid"), "i", "y0", "y1"
    )
    eligible_bars = skew_join(
        genre_bars, genres.where("density_eligible"), "genre_mbid", "left_semi"
    )
    return assign_lanes(union_all([eligible_bars, bars.drop("mbid")]))
