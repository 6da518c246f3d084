"""Read and write extractions in their JSON Lines interchange format.

Reads use explicit schemas. A missing key is loaded as null, and a line that does not match
its schema fails the job.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from spanline.functions.expressions import evaluate_once
from spanline.functions.strict_json import parse_object
from spanline.schemas import INPUT_TABLES
from spanline.session import run_in_parallel

RAW_TABLES = ("raw_artists", "raw_release_groups")
_DATE_KEYS = ("begin", "end")


def write_extraction(
    raw_artists: DataFrame, raw_releases: DataFrame, folder: str
) -> None:
    """Write both raw tables as JSON Lines to new subfolders of ``folder``."""
    artists_path, releases_path = (f"{folder}/{name}" for name in RAW_TABLES)
    run_in_parallel(
        raw_artists.sparkSession,
        lambda: raw_artists.write.json(artists_path),
        lambda: raw_releases.write.json(releases_path),
    )


def _any_string_field(
    value: Column, data_type: DataType, predicate: Callable[[Column], Column]
) -> Column:
    """Check whether any string-typed field, at any nesting depth, satisfies ``predicate``."""
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (
                _any_string_field(value[f.name], f.dataType, predicate)
                for f in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return F.exists(
            value,
            lambda item: _any_string_field(item, data_type.elementType, predicate),
        )
    return predicate(value) if isinstance(data_type, StringType) else F.lit(False)


def _is_nested(variant: Column) -> Column:
    return F.schema_of_variant(variant).rlike("^(OBJECT|ARRAY)")


def _read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse each non-blank line as exactly one JSON object.

    Spark's built-in reader ignores anything after a line's first value, and loads an object or
    array into a string field as raw JSON. To detect this, the few lines with a string starting
    with ``{`` or ``[`` are parsed again using variants, which preserve the JSON type.
    """
    struct_type = StructType.fromDDL(schema)
    line = F.col("value")
    maybe_nested = _any_string_field(
        F.col("row"), struct_type, lambda s: s.substr(1, 1).isin("{", "[")
    )
    has_nested = F.exists(
        F.array(parse_object(line, schema.replace("string", "variant"))),
        lambda variant_row: _any_string_field(variant_row, struct_type, _is_nested),
    )
    is_valid = F.col("row").isNotNull() & ~F.when(maybe_nested, has_nested).eqNullSafe(
        True
    )
    error_message = F.format_string(
        "a line of %s does not fit its schema: %.200s", "file", line
    )
    lines = spark.read.text(path).withColumn("file", F.col("_metadata.file_path"))
    parsed = lines.where(line.rlike(r"\S")).withColumn(
        "row", evaluate_once(parse_object(line, schema))
    )
    validated_row = F.when(is_valid, F.col("row")).otherwise(
        F.raise_error(error_message)
    )
    return parsed.select(evaluate_once(validated_row).alias("row")).select("row.*")


def read_artists(spark: SparkSession, path: str) -> DataFrame:
    """Read ``raw_artists``, accepting ``begin`` and ``end`` as aliases for the date keys."""
    schema = INPUT_TABLES["raw_artists"].replace(
        "end_date: string", "end_date: string, `begin`: string, `end`: string"
    )
    lines = _read_json_lines(spark, path, f"{schema}, `begin` string, `end` string")

    def resolve_dates(get_field: Callable[[str], Column]) -> dict[str, Column]:
        return {
            f"{key}_date": F.coalesce(get_field(f"{key}_date"), get_field(key))
            for key in _DATE_KEYS
        }

    def normalize_member(member: Column) -> Column:
        date_columns = (
            date.alias(name) for name, date in resolve_dates(member.getField).items()
        )
        return F.when(
            member.isNotNull(), F.struct(member["mbid"].alias("mbid"), *date_columns)
        )

    return lines.withColumns(
        resolve_dates(F.col) | {"members": F.transform("members", normalize_member)}
    ).drop(*_DATE_KEYS)


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """Read ``raw_release_groups``, accepting ``date`` as an alias for ``release_date``."""
    lines = _read_json_lines(
        spark, path, f"{INPUT_TABLES['raw_release_groups']}, `date` string"
    )
    return lines.withColumn("release_date", F.coalesce("release_date", "date")).drop(
        "date"
    )


def read_extraction(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the two raw tables written by :func:`write_extraction`."""
    artists_path, releases_path = (f"{folder}/{name}" for name in RAW_TABLES)
    return read_artists(spark, artists_path), read_releases(spark, releases_path)
