"""Read manually maintained CSV correction files.

Spark's CSV reader pads or truncates records with the wrong number of fields and cannot parse a
whole file stored in a column, so records and fields are split with two regexes instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.errors import DataError
from spanline.functions.expressions import evaluate_once
from spanline.operators.frames import create_literal_df
from spanline.schemas import CORRECTION_COLUMNS, INPUT_TABLES
from spanline.sources.stored_files import sha256_of
from spanline.storage import files

# Quoted content may contain commas, line breaks and doubled quotes. Only LF or CRLF ends a record.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_QUOTED_FIELD_PATTERN = rf'^"{_QUOTED_CONTENT_PATTERN}"\z'


def read_correction_files(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a CSV file or folder as ``correction_files``. Return no rows if ``path`` is None."""
    if path is None:
        return create_literal_df(spark, [], INPUT_TABLES["correction_files"])
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("value").alias("content"),
    )


def hash_corrections_file(spark: SparkSession, path: str | None) -> str | None:
    """Return the SHA-256 of a corrections file, or None if ``path`` is not a single file."""
    if path is None or not files.is_file(spark, path):
        return None
    path_df = create_literal_df(
        spark, [{"path": files.resolve_path(spark, path)}], "path string"
    )
    return path_df.select(sha256_of(path_df)).first()[0]


def _parse_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'),
        F.when(field.rlike(_QUOTED_FIELD_PATTERN), unquoted).otherwise(field),
    )


def split_records(correction_files: DataFrame) -> DataFrame:
    """Return each record after the header: ``file_id``, ``record_no``, ``text`` and ``fields``.

    Empty lines are skipped, empty fields become null, and whitespace is preserved.
    """
    records = F.array_remove(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN)), ""
    )
    numbered = correction_files.select(
        "file_id", F.posexplode(records).alias("record_no", "text")
    )
    fields = F.regexp_extract_all(
        F.concat("text", F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    rebalanced = numbered.where("record_no > 0").hint(
        "rebalance", "file_id", "record_no"
    )
    return rebalanced.withColumn(
        "fields", evaluate_once(F.transform(fields, _parse_field))
    )


def parse_valid_corrections(records: DataFrame) -> DataFrame:
    """Return the records with the expected number of fields as typed corrections."""
    columns = [
        F.get("fields", i).alias(name) for i, name in enumerate(CORRECTION_COLUMNS)
    ]
    return records.where(F.size("fields") == len(columns)).select("file_id", *columns)


def misshapen_records(records: DataFrame) -> DataFrame:
    """Return the records with too few or too many fields, including their raw text."""
    with_field_counts = records.withColumn("n_fields", F.size("fields")).drop("fields")
    return with_field_counts.where(F.col("n_fields") != len(CORRECTION_COLUMNS))


def read_corrections(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the corrections for a build. Raise on a malformed record instead of skipping it."""
    records = split_records(read_correction_files(spark, path))
    if malformed := misshapen_records(records).first():
        raise DataError(
            f"{path}: record {malformed.record_no} has {malformed.n_fields} fields"
        )
    return parse_valid_corrections(records).drop("file_id")
