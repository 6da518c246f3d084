"""From raw documents to packed training sequences.

Each stage takes all the documents that the stage before it kept. All but the last return the
columns that they were given, extra ones included, and an empty table passes through every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spanline.llm.decontamination import drop_contaminated
from spanline.llm.jaccard_join import drop_near_duplicates
from spanline.llm.language_id import train_identifier
from spanline.llm.packing import pack_documents
from spanline.llm.queries import read_table, with_checksums
from spanline.llm.secret_scan import redact_secrets
from spanline.session import get_session
from spanline.storage.scratch import new_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labels and drop documents that match no known language.

    Texts with no letters, including null and empty ones, are dropped. Unlabelled documents are
    classified the same way as labelled ones.
    """
    return train_identifier(docs).drop_rejected(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row for the lowest id in each cluster.

    Documents with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except example values shared by many sources, and update ``n_chars``.

    No rows are dropped, and rows without secrets are unchanged. Null sources count as one source.
    """
    return redact_secrets(docs, length_col="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their ids.

    Every row is packed. A null or empty text contributes only its end token.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_copy),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir`` and return the packed segments.

    Each stage's result is written to shared storage, and its intermediate tables are then removed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        output_dir = new_folder(spark, stage_name)
        with scratch_scope():
            transform(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(get_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
