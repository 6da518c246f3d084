"""Row keys and size-aware joins shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from spanline.llm.arrays import CHUNK_BYTES
from spanline.operators.skew import skew_join

MAX_BROADCAST_BYTES = 32 << 20
# Non-null composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ["_row_id", "_row_hash"]


def column(name: str) -> Column:
    """Return a top-level column, quoting its name so that it can contain special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select a bigint ``doc_id``, ``text`` with nulls as empty strings, and ``extra_cols``."""
    return docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(column(text_col).cast("string"), F.lit("")).alias("text"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``CHUNK_BYTES``. This does not affect results.

    Default-sized batches are costly because several copies are held outside the executor's heap.
    """
    spark = df.sparkSession
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > CHUNK_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(CHUNK_BYTES))
    return df


def row_key(id_col: str = "doc_id", text_col: str = "text") -> dict[str, Column]:
    """Return the ``ROW_KEY`` columns. Rows with the same id and text have the same key."""
    row_id = column(id_col).cast("bigint")
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    return dict(
        zip(
            ROW_KEY,
            [F.coalesce(row_id, F.lit(0)), F.xxhash64(row_id, text)],
            strict=True,
        )
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")
    if isinstance(field.dataType, ArrayType):
        string_bytes = F.octet_length(value.cast("string")).cast("bigint")
        return 16 + F.coalesce(4 * string_bytes, F.lit(0))
    return F.lit(8).cast("bigint")


def join_staged_table(
    df: DataFrame, staged_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide or skewed ``df`` to ``staged_df``, avoiding a shuffle if ``staged_df`` is small.

    ``staged_df`` is broadcast if its estimated uncompressed size is at most ``MAX_BROADCAST_BYTES``
    and the session allows broadcast joins. Otherwise both sides are shuffled, with hot keys salted.
    """
    if not df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        size_bytes = (
            staged_df.agg(
                F.sum(sum(map(_estimate_field_bytes, staged_df.schema)))
            ).first()[0]
            or 0
        )
        if size_bytes <= MAX_BROADCAST_BYTES:
            return df.join(F.broadcast(staged_df), list(join_keys), how)
    return skew_join(df, staged_df, join_keys, how)


def join_findings(
    docs: DataFrame, findings: DataFrame, id_col: str, text_col: str, how: str
) -> DataFrame:
    """Join staged ``findings`` to ``docs`` on ``ROW_KEY``.

    The document columns are nested in the ``row`` struct to avoid column name collisions.
    """
    keys = [value.alias(name) for name, value in row_key(id_col, text_col).items()]
    return join_staged_table(
        docs.select(F.struct("*").alias("row"), *keys), findings, ROW_KEY, how
    )
