"""Global row numbers and running totals without a single-partition window.

The table is range-partitioned on the full sort key, which keeps partitions balanced even if the
leading column is skewed, and staged to fix the partition boundaries. Each partition then only
needs the total of the preceding partitions: one offset per shuffle partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.operators.frames import create_literal_df
from spanline.storage.scratch import stage

_RANGE, _ROW = "_range", "_row"
_SPLIT, _SHIFT = "_split", "_shift"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1


def _sort_into_ranges(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return _stage_ranges(df.orderBy(*map(F.asc_nulls_last, order_by)))


def _stage_ranges(sorted_df: DataFrame) -> DataFrame:
    position_cols = {
        _RANGE: F.spark_partition_id(),
        _ROW: F.monotonically_increasing_id().bitwiseAND(_ROW_MASK),
    }
    return stage(sorted_df.withColumns(position_cols), "sorted")


def _totals_before_range(ranges: DataFrame, measures: Sequence[Column]) -> list[Column]:
    sums = ranges.groupBy(_RANGE).agg(F.array(*map(F.sum, measures))).collect()
    sums_by_range = dict(sums)
    n_ranges = max(sums_by_range, default=0) + 1
    offset_cols = []
    for k in range(len(measures)):
        totals = (
            sums_by_range[r][k] if r in sums_by_range else 0 for r in range(n_ranges)
        )
        offsets_sql = ", ".join(f"{start}L" for start in accumulate(totals, initial=0))
        offset_cols.append(F.expr(f"array({offsets_sql})[{_RANGE}]"))
    return offset_cols


def with_row_index(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a contiguous 0-based index by ``order_by``, which must be unique. Nulls sort last."""
    ranges = _sort_into_ranges(df, order_by)
    (range_offset,) = _totals_before_range(ranges, [F.lit(1)])
    return ranges.select((range_offset + F.col(_ROW)).alias(name), *df.columns)


def with_rank_and_copies(
    df: DataFrame, key: Sequence[str], rank_col: str, count_col: str
) -> DataFrame:
    """Add a row index like :func:`with_row_index`, plus the row count for each key.

    Rows with equal keys are adjacent in one partition, so counting needs no extra shuffle or sort.
    """
    null_flags = {f"_{name}_is_null": F.isnull(name) for name in key}
    order_by = [name for pair in zip(null_flags, key, strict=True) for name in pair]
    sorted_df = df.withColumns(null_flags).orderBy(order_by)
    counted = sorted_df.withColumn(
        count_col, F.count("*").over(Window.partitionBy(order_by))
    )
    ranges = _stage_ranges(counted.drop(*null_flags))
    (range_offset,) = _totals_before_range(ranges, [F.lit(1)])
    return ranges.select(
        *df.columns, (range_offset + F.col(_ROW)).alias(rank_col), count_col
    )


def filter_and_rerank(ranked: DataFrame, rank_col: str, keep: Column) -> DataFrame:
    """Filter :func:`with_rank_and_copies` output and renumber ``rank_col`` without a shuffle.

    Each split of the staged files holds consecutive ranks in order, so making the ranks contiguous
    only requires the number of rows retained in the preceding splits.
    """
    position_cols = {
        _SPLIT: F.concat_ws("@", F.input_file_name(), F.input_file_block_start()),
        _ROW: F.monotonically_increasing_id(),
    }
    filtered = stage(ranked.where(keep).withColumns(position_cols), "subset")
    split_stats = (
        filtered.groupBy(_SPLIT)
        .agg(F.min(rank_col), F.min(_ROW), F.count("*"))
        .collect()
    )
    offsets, n_preceding = [], 0
    for split, _, first_row_id, n_rows in sorted(split_stats, key=lambda row: row[1]):
        offsets.append({_SPLIT: split, _SHIFT: n_preceding - first_row_id})
        n_preceding += n_rows
    offsets_df = create_literal_df(
        ranked.sparkSession, offsets, f"{_SPLIT} string, {_SHIFT} bigint"
    )
    joined = filtered.join(F.broadcast(offsets_df), _SPLIT)
    return joined.withColumn(rank_col, F.col(_ROW) + F.col(_SHIFT)).select(
        ranked.columns
    )


def with_offsets(
    df: DataFrame, order_by: Sequence[str], size_cols: Mapping[str, str]
) -> DataFrame:
    """Add cumulative start and stop offsets to rows sorted by ``order_by``.

    ``size_cols`` maps each name to a non-null size column. The offsets are added as
    ``<name>_start`` and ``<name>_stop``.
    """
    ranges = _sort_into_ranges(df, order_by)
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_offsets = _totals_before_range(
        ranges, [F.col(size) for size in size_cols.values()]
    )
    offsets = []
    for (name, size), range_offset in zip(
        size_cols.items(), range_offsets, strict=True
    ):
        stop = range_offset + F.sum(size).over(window)
        offsets += [
            (stop - F.col(size)).alias(f"{name}_start"),
            stop.alias(f"{name}_stop"),
        ]
    return ranges.select(*df.columns, *offsets)
