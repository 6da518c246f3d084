"""Point lookups on a large Parquet table without a full scan.

Each file is sorted by the hash of a key column and written with small pages. Parquet's page index
then lets a filter on that hash read just one page per file and key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from spanline.operators.skew import skew_join
from spanline.storage.key_filter import KeyBloomFilter
from spanline.storage.scratch import stage

KEY_HASH = "key_hash"
ROWS_PER_PAGE = 1_000
# More keys than this would touch a large fraction of all pages, so the lookup falls back to a scan.
MAX_PUSHED_KEYS = 200


def indexed_writer(df: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer that indexes ``df`` for lookups by ``column``, without a shuffle."""
    sorted_df = df.withColumn(KEY_HASH, F.hash(column)).sortWithinPartitions(KEY_HASH)
    return sorted_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    # The page index treats a long IN list as a range, but evaluates each OR branch separately.
    if len(hashes) <= 1:
        return f"{KEY_HASH} = {hashes[0]}" if hashes else "false"
    return f"({_build_hash_predicate(hashes[::2])} OR {_build_hash_predicate(hashes[1::2])})"


@dataclass(frozen=True)
class LookupKeys:
    """Distinct key ``values`` and a SQL predicate on ``KEY_HASH`` that all matching rows satisfy.

    When there are too many keys for predicate pushdown, a Bloom ``scan_filter`` is used instead.
    """

    values: DataFrame
    might_match: str
    scan_filter: KeyBloomFilter | None = None

    @classmethod
    def of(cls, keys_df: DataFrame) -> Self:
        """Build lookup keys from the distinct non-null values of a single-column DataFrame."""
        values = stage(keys_df.toDF("value").dropna().distinct(), "keys")
        hashes = [
            row[0] for row in values.select(F.hash("value")).take(MAX_PUSHED_KEYS + 1)
        ]
        if len(hashes) <= MAX_PUSHED_KEYS:
            return cls(values, _build_hash_predicate(hashes))
        return cls(values, "true", KeyBloomFilter.of(values, ["value"]))

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Apply the Bloom filter, if any, to drop most non-matching rows before a join shuffle."""
        return df if self.scan_filter is None else self.scan_filter.passed(df, [column])

    def select_from(self, df: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows whose ``column`` matches one of the keys."""
        return skew_join(df, self.values.toDF(column), column, "left_semi").select(
            df.columns
        )
