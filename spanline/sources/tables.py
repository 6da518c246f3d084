"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from spanline.schemas import INPUT_TABLES

BYTES_PER_BATCH = 8 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files.

    A backlog is processed in size-limited micro-batches, each containing at least one file.
    """
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(
        maxBytesPerTrigger=bytes_per_batch
    )
    # The file source requires a plain path to be a folder. A glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
