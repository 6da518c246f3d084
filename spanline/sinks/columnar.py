"""Web exports as gzipped JSON objects with one array per column, in bounded chunks."""

import io
import json
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from spanline.functions.expressions import evaluate_once
from spanline.sinks.chunks import (
    CHUNK,
    PART,
    WEB_CHUNK_ROWS,
    RankedTable,
    OutputTarget,
    gzipped_bytes,
    list_chunks,
    write_ranked,
)
from spanline.sources.stored_files import read_document, open_unpacked

JSON_SUFFIX = ".json.gz"


def _encode_columnar_json(batches: Iterator[pa.RecordBatch], stream: BinaryIO) -> None:
    """Merge each column's single-element JSON arrays into one array and write the document."""
    arrow_table = pa.Table.from_batches(batches)

    def serialize_column(name: str) -> str:
        values = ",".join(
            json_array[1:-1] for json_array in arrow_table[name].to_numpy()
        )
        return f"{json.dumps(name, ensure_ascii=False)}:[{values}]"

    document = "{" + ",".join(map(serialize_column, arrow_table.column_names)) + "}"
    gzipped_bytes([pa.record_batch({"bytes": [document.encode()]})], stream)


def write_columnar_json(
    table: RankedTable, target: OutputTarget, rows_per_chunk: int = WEB_CHUNK_ROWS
) -> None:
    """Write ``table`` in rank order, one document per chunk. Nulls keep their position."""
    json_columns = [
        F.to_json(F.array(name), {"ignoreNullFields": "false"}).alias(name)
        for name in table.columns
    ]
    write_ranked(
        table,
        rows_per_chunk,
        json_columns,
        target,
        PART + JSON_SUFFIX,
        _encode_columnar_json,
    )


def count_columnar_rows(path: str) -> int:
    """Count a file's rows on an executor, stopping once the first column has been read."""
    with open_unpacked(path) as stream:
        reader, text = io.TextIOWrapper(stream, "utf-8"), ""
        while block := reader.read(len(text) + io.DEFAULT_BUFFER_SIZE):
            text += block
            with suppress(ValueError):
                return len(json.JSONDecoder().raw_decode(text, text.index("["))[0])
    raise ValueError(f"{path} holds no column")


def read_columnar_json(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Decode an export into ``chunk``, ``position`` and the columns in ``schema``."""
    document_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in schema]
    )
    parsed = F.from_json(
        read_document("path").cast("string"), document_schema, {"mode": "FAILFAST"}
    )
    return (
        list_chunks(spark, folder, JSON_SUFFIX)
        .select(CHUNK, evaluate_once(parsed).alias("document"))
        .select(CHUNK, "document.*")
        .select(
            CHUNK, F.posexplode(F.arrays_zip(*schema.names)).alias("position", "row")
        )
        .select(CHUNK, "position", "row.*")
    )
