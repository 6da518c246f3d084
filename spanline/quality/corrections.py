"""Data quality checks for correction files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.operators.frames import union_all
from spanline.operators.skew import skew_join
from spanline.quality.expectations import DEFAULT_EXPECTATIONS, Expectations, offences
from spanline.storage.scratch import stage


def check_corrections(
    corrections: DataFrame,
    raw_artists: DataFrame,
    expected: Expectations = DEFAULT_EXPECTATIONS,
) -> DataFrame:
    """Find oversized files, unknown artists, unsupported fields and duplicate corrections.

    Each ``file_id`` is validated independently. Too many corrections indicate a missing rule,
    and a no-op correction would otherwise go unnoticed.
    """
    key_columns = ("file_id", "mbid", "field")
    target_ids = corrections.select("mbid").distinct()
    known_ids = skew_join(
        raw_artists.selectExpr("mbid", "true AS known"), target_ids, "mbid", "left_semi"
    )
    known_ids = stage(known_ids.distinct(), "known")
    joined = skew_join(corrections.select(*key_columns), known_ids, "mbid", "left")
    is_invalid = F.isnull("known") | ~F.col("field").isin(*expected.correctable_fields)
    key_counts = corrections.groupBy(*key_columns).agg(F.count("*").alias("n_rows"))
    file_counts = corrections.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    exceeds_limit = F.col("n_rows") > expected.max_corrections
    violations = [
        offences(
            joined,
            {"corrections_invalid": is_invalid},
            *key_columns,
            F.expr("1L AS n_rows")
        ),
        offences(key_counts, {"corrections_duplicate": F.col("n_rows") > 1}, "*"),
        offences(file_counts, {"corrections_file_too_large": exceeds_limit}, "*"),
    ]
    return union_all(violations).select(
        "file_id", "check_name", "mbid", "field", "n_rows"
    )
