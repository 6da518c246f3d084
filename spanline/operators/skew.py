"""Exact joins that use salting to distribute skewed keys across the cluster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of rows per task for a single join key.
ROWS_PER_SLICE = 1_000_000
# Rows from each side of the join per tile, giving about a million pairs per tile.
ROWS_PER_TILE_SIDE = 1_000
# Salt only the most frequent keys to bound the broadcast size (two numbers per key). Any other
# key has under 1/100,000 of the rows and is joined unsalted, with the same result.
MAX_SPLIT_KEYS = 100_000

_KEY_HASH = "_key_hash"
_N_SLICES = "_n_slices"
_SLICE = "_slice"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _find_skewed_keys(
    df: DataFrame, key: Sequence[str], rows_per_slice: int, n_slices_col: str
) -> DataFrame:
    """Return the hash of each key needing multiple slices, with the count in ``n_slices_col``."""
    key_counts = df.groupBy(F.xxhash64(*key).alias(_KEY_HASH)).count()
    skewed_keys = key_counts.where(f"count > {rows_per_slice}")
    top_keys = skewed_keys.orderBy(F.desc("count"), _KEY_HASH).limit(MAX_SPLIT_KEYS)
    return top_keys.selectExpr(
        _KEY_HASH, f"ceil(count / {rows_per_slice}) AS {n_slices_col}"
    )


def _with_slice_counts(
    df: DataFrame, key: Sequence[str], *skewed_key_dfs: DataFrame
) -> DataFrame:
    df = df.withColumn(_KEY_HASH, F.xxhash64(*key))
    for skewed_keys in skewed_key_dfs:
        df = df.join(F.broadcast(skewed_keys), _KEY_HASH, "left").fillna(
            1, skewed_keys.columns[-1]
        )
    return df


def assign_salt(hash_cols: Sequence[str], n_slices_col: str) -> Column:
    """Compute a row's salt by hashing its values, so it is deterministic across task retries."""
    return F.pmod(F.xxhash64(*hash_cols), F.col(n_slices_col))


def explode_salts(n_slices_col: str) -> Column:
    """Replicate a row once per salt value."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n_slices_col) - 1))


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    rows_per_slice: int = ROWS_PER_SLICE,
    strategy: str | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed, to a ``lookup`` with few rows per key.

    A lookup within the broadcast threshold is joined directly, without shuffling the facts.
    Otherwise, each skewed key's facts are salted into slices and only those keys' lookup rows are
    replicated; this scans ``facts`` twice. The salt is based on the input partition id, which
    distributes even identical rows and is stable across task retries. ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``, and ``strategy`` is a join hint for the salted join.
    If ``may_broadcast`` is false, the join is salted regardless of the lookup's estimated size.
    """
    key = [key] if isinstance(key, str) else list(key)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*key)
    if may_broadcast and fits_broadcast(lookup):
        return facts.join(lookup, key, how)
    skewed_keys = _find_skewed_keys(facts, key, rows_per_slice, _N_SLICES)
    salt = F.pmod(F.spark_partition_id(), F.col(_N_SLICES)).alias(_SLICE)
    salted = _with_slice_counts(facts, key, skewed_keys).select(*facts.columns, salt)
    replicated = _with_slice_counts(lookup, key, skewed_keys).select(
        *lookup.columns, explode_salts(_N_SLICES).alias(_SLICE)
    )
    if strategy:
        replicated = replicated.hint(strategy)
    return salted.join(replicated, [*key, _SLICE], how).drop(_SLICE)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    rows_per_side: int = ROWS_PER_TILE_SIDE,
) -> DataFrame:
    """Run a many-to-many join for cases where every matching pair is needed.

    Returns ``key`` and each side's other columns as the structs ``a`` and ``b``. Both sides of a
    skewed key are salted into slices, and each pair of slices forms a tile that is hash-partitioned
    independently. This distributes the key's pairs across tasks, with row replication proportional
    to the output size.
    """
    skewed_keys_a = _find_skewed_keys(left, [key], rows_per_side, "_n_a")
    skewed_keys_b = _find_skewed_keys(right, [key], rows_per_side, "_n_b")
    # Fix the partition count, since AQE would otherwise coalesce partitions by input size.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = [key, "slice_a", "slice_b"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        value_cols = [name for name in df.columns if name != key]
        salted = _with_slice_counts(df, [key], skewed_keys_a, skewed_keys_b).select(
            key,
            F.struct(*value_cols).alias(side),
            assign_salt(value_cols, f"_n_{side}").alias(f"slice_{side}"),
            explode_salts(f"_n_{other_side}").alias(f"slice_{other_side}"),
        )
        return salted.repartition(n_partitions, *tile_key)

    pairs = partition_by_tile(left, "a", "b").join(
        partition_by_tile(right, "b", "a").hint("merge"), tile_key
    )
    return pairs.select(key, "a", "b")
