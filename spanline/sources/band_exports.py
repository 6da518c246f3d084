"""Read and validate band lists from legacy single-file web exports, which may be corrupt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.functions.binary import gunzip
from spanline.functions.expressions import evaluate_once
from spanline.functions.strict_json import json_type_in, parse_object
from spanline.sources.stored_files import repartition_files

FILE_KEY = ["folder", "file_path"]
BAND_EXPORT_PATHS = ("web/bands_timeline.json.gz", "web/bands_rest.json.gz")
# Maps each exported column to its JSON type and SQL type.
_COLUMNS = {
    "mbid": ("STRING", "string"),
    "name": ("STRING", "string"),
    "type": ("STRING", "string"),
    "y0": ("BIGINT", "int"),
    "country": ("STRING", "string"),
}


def filter_band_export_files(delivery_files: DataFrame) -> DataFrame:
    """Filter delivery files to the known band export paths."""
    return delivery_files.where(F.col("file_path").isin(*BAND_EXPORT_PATHS))


def _all_values_match_type(values: Column, json_type: str, sql_type: str) -> Column:
    def is_valid_or_null(value: Column) -> Column:
        matches_type = (
            json_type_in(value, json_type) & value.try_cast(sql_type).isNotNull()
        )
        return matches_type | json_type_in(value, "VOID")

    return F.forall(values, is_valid_or_null)


def decode_band_exports(export_files: DataFrame) -> DataFrame:
    """Return one row per band in each valid file, with its ``position`` in the file.

    An empty or invalid file produces one row with a null position. For invalid files,
    ``reason`` is ``unreadable``, ``malformed``, ``ragged`` or ``wrong_type``.
    """
    export_schema = ", ".join(f"{name} array<variant>" for name in _COLUMNS)
    text = F.try_validate_utf8(gunzip("content").cast("string"))
    decompressed = repartition_files(export_files).select(
        *FILE_KEY, evaluate_once(text).alias("text")
    )
    parsed = decompressed.select(
        *FILE_KEY,
        F.isnull("text").alias("unreadable"),
        evaluate_once(parse_object(F.col("text"), export_schema)).alias("export"),
    )
    arrays = {name: F.col("export")[name] for name in _COLUMNS}
    sizes = F.array(*map(F.array_size, arrays.values()))
    type_checks = F.array(
        *(
            _all_values_match_type(arrays[name], *types)
            for name, types in _COLUMNS.items()
        )
    )
    reason = (
        F.when(F.col("unreadable"), "unreadable")
        .when(F.exists(sizes, lambda size: size.isNull()), "malformed")
        .when(F.array_min(sizes) != F.array_max(sizes), "ragged")
        .when(F.array_contains(type_checks, False), "wrong_type")
    )
    typed_arrays = [
        arrays[name].try_cast(f"array<{sql_type}>").alias(name)
        for name, (_, sql_type) in _COLUMNS.items()
    ]
    validated = parsed.select(*FILE_KEY, reason.alias("reason"), *typed_arrays)
    bands = F.posexplode_outer(F.when(F.isnull("reason"), F.arrays_zip(*_COLUMNS)))
    return validated.select(
        *FILE_KEY, "reason", bands.alias("position", "band")
    ).select(*FILE_KEY, "position", "band.*", "reason")
