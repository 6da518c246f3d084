"""Tests that Parquet sort order is measured exactly, without shuffling the sort keys."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from spanline.sinks.parquet import measure_sort_order
from tests.support import settings
from tests.test_data_volume import exchanges


def run_order_report(spark, folder, *rows_per_file):
    for file_index, rows in enumerate(rows_per_file):
        table = pa.table(list(map(list, zip(*rows, strict=True))), names=["a", "b"])
        pq.write_table(
            table, folder / f"part-{file_index:08d}.parquet", row_group_size=50
        )
    return measure_sort_order(spark.read.parquet(str(folder)), ["a", "b"])


def test_sort_order_is_measured_with_minimal_shuffle(spark, tmp_path):
    rows = [("x", i) for i in range(5_000)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        report = run_order_report(spark, tmp_path, rows[:3_000], rows[3_000:])
        assert list(map(tuple, report.collect())) == [(5_000, "x|0", "x|4999", 0)]
    shuffled_row_counts = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in exchanges(report)
    ]
    assert 0 < max(shuffled_row_counts) < 10


def test_order_breaks_are_counted_across_batches_splits_and_files(spark, tmp_path):
    choice = Random(7).choice
    strings = ["", "B", "a", "\uffee", "🎸", None]
    rows = [
        ("a", 1),
        *((choice(strings), choice([-1, 2, 10, None])) for _ in range(598)),
        (None, 2),
    ]
    sort_keys = [(a is None, a or "", b is None, b or 0) for a, b in rows]
    n_breaks = sum(current <= previous for previous, current in pairwise(sort_keys))
    small_splits_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxPartitionBytes": "700",
    }
    with settings(spark, small_splits_conf):
        report = run_order_report(spark, tmp_path, rows[:1], rows[1:300], rows[300:])
        assert tuple(report.first()) == (600, "a|1", "~|2", n_breaks)


def test_arrays_and_nan_follow_spark_sort_order(spark, tmp_path):
    nan = float("nan")
    rows = [
        (1.0, [1]),
        (1.0, [2]),
        (1.0, [0]),
        (nan, [0]),
        (nan, [1]),
        (nan, [1]),
        (2.0, [5]),
    ]
    assert run_order_report(spark, tmp_path, rows).first().order_breaks == 3
