"""Tests that a large table is sorted once and produces the same files as single-task ranking."""

from pyspark.sql import functions as F

from spanline.sinks import chunks
from spanline.sinks.chunks import RankedTable, OutputTarget
from spanline.sinks.columnar import write_columnar_json
from spanline.sinks.parquet import write_ordered_parquet
from tests.support import read_folder_bytes, create_df, settings, uuid

SCHEMA = "id string, year int, share double, tags array<struct<name: string>>"
ROWS = [
    (uuid(i * 2654435761 % 2**32), i % 3 or None, i / 7, [('"🎸',), None])
    for i in range(900)
]


def write_all(df, output_dir):
    ranked = RankedTable.by(df, ["id"])
    target = OutputTarget.at(df.sparkSession, str(output_dir))
    assert write_ordered_parquet(ranked, target / "table", 400) == len(ROWS)
    write_columnar_json(ranked.where(F.isnotnull("year")), target / "dated", 250)
    write_columnar_json(ranked.where(F.isnull("id")), target / "none", 250)
    return read_folder_bytes(output_dir)


def test_sorted_runs_produce_identical_files_and_shuffle_few_rows(
    spark, tmp_path, monkeypatch, as_if_large
):
    input_df = create_df(spark, SCHEMA, ROWS)
    expected = write_all(input_df, tmp_path / "one task")
    shuffled_row_counts = []
    original_write_chunks = chunks.write_chunks

    def spy_write_chunks(df, *args):
        shuffled_row_counts.append(df.count())
        return original_write_chunks(df, *args)

    monkeypatch.setattr(chunks, "write_chunks", spy_write_chunks)
    monkeypatch.setattr(chunks, "ROWS_RANKED_IN_ONE_TASK", 0)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "170"}):
        assert write_all(input_df, tmp_path / "runs") == expected
    assert len(expected) == 6 and max(shuffled_row_counts) < 20
