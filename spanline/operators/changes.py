"""Change data capture helpers: deduplicate by key, apply patches and diff snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tombstone column: marks a patch row that deletes its key.
REMOVED = "removed"


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_cols``.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    latest = df.groupBy(*key_cols).agg(
        F.max_by(values, F.struct(*order_cols)).alias("latest")
    )
    return latest.select(*key_cols, "latest.*").select(df.columns)


def apply_patch(
    target: DataFrame, patch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to ``target``. ``patch`` must have at most one row per key."""
    unchanged = target.join(patch, list(key_cols), "left_anti").select(target.columns)
    return unchanged.unionByName(patch.where(~F.col(REMOVED)).select(target.columns))


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compare two snapshots of a table by key.

    Returns the key of each differing row, its other columns as the structs ``old`` and ``new``
    (null where the row is missing) and ``change``: ``added``, ``removed`` or ``changed``.
    """
    values = F.struct(*(name for name in old.columns if name not in key_cols))
    joined = old.select(*key_cols, values.alias("old")).join(
        new.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined.where("NOT old <=> new").withColumn("change", change_type)


def diff_to_patch(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Convert the output of :func:`diff_snapshots` into a patch that updates old to new."""
    return changes.select(*key_cols, "new.*", F.isnull("new").alias(REMOVED))
