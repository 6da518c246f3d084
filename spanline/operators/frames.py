"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, without starting a Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def sum_by(df: DataFrame, group_col: str, required_groups: Iterable[str]) -> DataFrame:
    """Sum all other columns by ``group_col``, zero-filling any missing ``required_groups``."""
    default_rows = create_literal_df(
        df.sparkSession,
        ({group_col: v} for v in required_groups),
        f"{group_col} string",
    )
    sums = [
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in df.columns if c != group_col
    ]
    return union_all([df, default_rows]).groupBy(group_col).agg(*sums)
