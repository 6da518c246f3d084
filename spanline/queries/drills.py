"""End-to-end scenarios that verify three publishing guarantees on real data and storage.

A rejected build never replaces the live delivery, an interrupted run exposes no partial output,
and files listed as expired are safe to delete.
"""

from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spanline.operators.frames import create_literal_df, union_all
from spanline.params import ARTIST
from spanline.plans import progress
from spanline.plans.catalogue import build_catalogue
from spanline.plans.delivery import Delivery
from spanline.plans.inputs import Inputs
from spanline.plans.publish import publish
from spanline.plans.run import run_dump
from spanline.plans.upsert import initialise_extraction, upsert
from spanline.queries.checks import WIDE_WINDOW_PARAMS
from spanline.queries.ingest import DEFAULT_DUMP
from spanline.session import run_in_parallel
from spanline.sources.tables import read_table
from spanline.storage import files
from spanline.storage.expiry import expired_files
from spanline.storage.scratch import new_folder, stage
from spanline.storage.store import TableStore
from spanline.storage.streams import get_arrow_fs_and_path

_SECOND_BATCH_START = "TIMESTAMP '2026-09-24 00:00:00Z'"


def publish_gate_refusal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to one root with defaults, with too wide a year range, and with count records.

    Each row reports the quality gate result and which attempt's delivery is live afterwards.
    """
    folder = new_folder(spark, "gate")
    root = f"{folder}/deliveries"
    inputs = Inputs.read(spark, data_dir).staged()
    inputs_with_counts = replace(
        inputs, count_records=read_table(spark, data_dir, "extraction_records")
    )
    standard, wide = run_in_parallel(
        spark,
        lambda: build_catalogue(inputs, f"{folder}/standard"),
        lambda: build_catalogue(inputs, f"{folder}/wide", WIDE_WINDOW_PARAMS),
    )

    rows, attempt_by_folder = [], {}
    for attempt, publish_args in enumerate(
        [(standard, inputs), (wide, inputs), (standard, inputs_with_counts)], 1
    ):
        result = publish(*publish_args, root, f"{folder}/checks")
        if result.delivery is not None:
            attempt_by_folder[result.delivery.folder] = attempt
        row = {
            "attempt": attempt,
            "failed_checks": len(result.verdict.failed),
            "counts_match": result.counts.match,
            "published": result.delivery is not None,
        }
        if live_delivery := Delivery.latest(spark, root):
            row["live_attempt"] = attempt_by_folder[live_delivery.folder]
            row["live_dated_bands"] = (
                live_delivery.table("bands").where("y0 IS NOT NULL").count()
            )
        rows.append(row)
    return create_literal_df(
        spark,
        rows,
        "attempt int, failed_checks int, counts_match boolean, published boolean,"
        " live_attempt int, live_dated_bands bigint",
    )


class _SimulatedFailure(Exception):
    """Raised at a chosen step to simulate a cluster failure."""


def _record_step_or_fail(stop_at: str | None, steps: list[str], step: str) -> None:
    steps.append(step)
    if step == stop_at:
        raise _SimulatedFailure(step)


def resume_stopped_run(
    spark: SparkSession, data_dir: str, dump: str = DEFAULT_DUMP
) -> DataFrame:
    """Fail the main job mid-extraction, then before the manifest write, then run it to completion.

    Each row reports whether the attempt read the archives and what output is visible afterwards.
    """
    folder = new_folder(spark, "resume")
    table_names = ("dump_archives", "archive_sums", "corrections")
    tables = [read_table(spark, data_dir, name) for name in table_names]

    rows = []
    failure_points = (progress.ARTISTS_EXTRACTED, progress.FILES_WRITTEN, None)
    for attempt, stop_at in enumerate(failure_points, 1):
        steps: list[str] = []
        with suppress(_SimulatedFailure):
            on_step = partial(_record_step_or_fail, stop_at, steps)
            run_dump(
                *tables, dump, f"{folder}/work", f"{folder}/deliveries", on_step=on_step
            )
        live_delivery = Delivery.latest(spark, f"{folder}/deliveries/{dump}")
        row = {
            "attempt": attempt,
            "read_archives": progress.ARCHIVES_READ in steps,
            "visible": live_delivery is not None,
        }
        if live_delivery is not None:
            row["n_bands"] = live_delivery.table("bands").count()
            row["n_albums"] = live_delivery.table("albums").count()
            row["density_sum"] = (
                live_delivery.table("density").agg(F.sum("present")).first()[0] or 0
            )
        rows.append(row)
    return create_literal_df(
        spark,
        rows,
        "attempt int, read_archives boolean, visible boolean,"
        " n_bands bigint, n_albums bigint, density_sum bigint",
    )


def _compute_fingerprints(tables: Mapping[str, DataFrame]) -> list[Row]:
    digest_expr = "CAST(xxhash64(to_json(struct(*))) AS decimal(28)) AS digest"
    row_hashes = union_all(
        df.selectExpr(f"'{name}' AS name", digest_expr) for name, df in tables.items()
    )
    return sorted(
        row_hashes.groupBy("name").agg(F.count("*"), F.sum("digest")).collect()
    )


def _publish_three_times(corrected_inputs: Inputs, folder: str) -> None:
    uncorrected_inputs = replace(corrected_inputs, corrections=None)
    uncorrected_args, corrected_args = run_in_parallel(
        corrected_inputs.spark,
        lambda: (
            build_catalogue(uncorrected_inputs, f"{folder}/uncorrected"),
            uncorrected_inputs,
        ),
        lambda: (
            build_catalogue(corrected_inputs, f"{folder}/corrected"),
            corrected_inputs,
        ),
    )
    for publish_args, stop_at in [
        (uncorrected_args, None),
        (corrected_args, None),
        (uncorrected_args, progress.FILES_WRITTEN),
    ]:
        with suppress(_SimulatedFailure):
            on_step = partial(_record_step_or_fail, stop_at, [])
            publish(
                *publish_args, f"{folder}/delivery", f"{folder}/checks", on_step=on_step
            )


def _upsert_in_two_batches(
    store: TableStore, artists: DataFrame, updates: DataFrame
) -> None:
    initialise_extraction(store, artists=artists)
    for comparison in ("<", ">="):
        upsert(store, updates.where(f"received_at {comparison} {_SECOND_BATCH_START}"))


def expire_old_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and upsert repeatedly, delete the expired files, and read both outputs back.

    Only files that this scenario wrote to its own newly created scratch folder are deleted.
    """
    folder = new_folder(spark, "expiry")
    inputs = Inputs.read(spark, data_dir).staged()
    store = TableStore(spark, f"{folder}/artists")
    updates = read_table(spark, data_dir, "dump_updates").where(
        F.col("entity") == ARTIST
    )
    run_in_parallel(
        spark,
        lambda: _publish_three_times(inputs, folder),
        lambda: _upsert_in_two_batches(store, inputs.artists, updates),
    )

    def delete_scratch_files(scratch_files: Iterable[Row]) -> None:
        for file in scratch_files:
            file_system, path = get_arrow_fs_and_path(file.path)
            file_system.delete_file(path)

    def expire_and_verify(
        target: str, read_tables: Callable[[], dict[str, DataFrame]], count_column: str
    ) -> dict:
        root = files.make_folder(spark, f"{folder}/{target}")
        tables_before = read_tables()
        fingerprints = tables_before and _compute_fingerprints(tables_before)
        expired = stage(expired_files(spark, root), "expired")
        expired.foreachPartition(delete_scratch_files)
        row = {
            "target": target,
            "same_rows": not tables_before,
            "n_removed": expired.count(),
        }
        if tables_after := read_tables():
            counts = (
                next(iter(tables_after.values()))
                .agg(F.count("*"), F.count(count_column))
                .first()
            )
            row |= dict(zip(["n_rows", "n_marked"], counts, strict=True))
            row["same_rows"] = _compute_fingerprints(tables_after) == fingerprints
        return row | {"n_left": expired_files(spark, root).count()}

    def read_delivery_tables() -> dict[str, DataFrame]:
        live_delivery = Delivery.latest(spark, f"{folder}/delivery")
        return (
            {}
            if live_delivery is None
            else {**live_delivery.tables(), "audit": live_delivery.audit()}
        )

    def read_store_tables() -> dict[str, DataFrame]:
        return {name: store.current().read(name) for name in ("artists", "quarantine")}

    rows = run_in_parallel(
        spark,
        lambda: expire_and_verify("delivery", read_delivery_tables, "y0"),
        lambda: expire_and_verify("artists", read_store_tables, "update_id"),
    )
    return create_literal_df(
        spark,
        rows,
        "target string, n_rows bigint, n_marked bigint, same_rows boolean,"
        " n_removed bigint, n_left bigint",
    )
