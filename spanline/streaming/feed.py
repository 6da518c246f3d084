"""Streaming jobs that consume the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spanline.functions.dates import to_utc_date
from spanline.operators.changes import REMOVED
from spanline.operators.lifespan import DATE_ANOMALIES, clean_dates
from spanline.params import ARTIST, DEFAULT_PARAMS, BuildParams
from spanline.plans.refresh import apply_updates
from spanline.session import run_in_parallel
from spanline.sources.feed import (
    UPDATE_ORDER_COLUMNS,
    NOISE,
    QUARANTINE_STATUSES,
    filter_quarantined_updates,
    classify_updates,
    filter_usable_updates,
)
from spanline.sources.records import extract_artists
from spanline.storage.scratch import stage
from spanline.storage.store import Draft, TableStore
from spanline.streaming.dedupe import deduplicate_stream
from spanline.streaming.sink import into_store


def _deduplicate_and_classify(updates: DataFrame) -> DataFrame:
    return classify_updates(deduplicate_stream(updates, ["update_id"]))


def maintain_latest_records(updates: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``records``: each changed record's latest usable update (projected) and update count.

    Deleted records remain as tombstones so that an older, late-arriving update cannot restore them.
    Invalid lines go to ``quarantine``. Each micro-batch upserts only the records it changed.
    """
    # Each invalid line gets its own group, so one query feeds both tables and parses each line once.
    quarantine_key = F.when(
        F.col("status").isin(*QUARANTINE_STATUSES), F.col("update_id")
    )
    update_struct = F.struct(
        *UPDATE_ORDER_COLUMNS, "status", "artist", "release", "line"
    )
    latest_updates = (
        _deduplicate_and_classify(updates)
        .where(F.col("status") != NOISE)
        .groupBy("entity", "mbid", quarantine_key)
        .agg(F.max(update_struct).alias("latest"), F.count("*").alias("n_updates"))
        .select("entity", "mbid", "latest.*", "n_updates")
    )

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        changes = stage(batch_df, "records")
        records = (
            filter_usable_updates(changes)
            .drop("line")
            .withColumn(REMOVED, F.lit(False))
        )
        quarantined = filter_quarantined_updates(changes).withColumn(
            REMOVED, F.lit(False)
        )
        run_in_parallel(
            draft.spark,
            lambda: draft.patch("records", records, ["entity", "mbid"]),
            lambda: draft.patch("quarantine", quarantined, ["update_id"]),
        )

    return into_store(latest_updates, store, upsert_batch, "update")


def maintain_daily_date_anomalies(
    updates: DataFrame, store: TableStore, params: BuildParams = DEFAULT_PARAMS
) -> DataStreamWriter:
    """Maintain ``daily_anomalies``: counts of band updates and date anomalies by UTC update date."""
    classified_updates = _deduplicate_and_classify(
        updates.where(F.col("entity") == ARTIST)
    )
    daily_counts = (
        clean_dates(extract_artists(classified_updates, "changed_at"), params)
        .groupBy(to_utc_date("changed_at").alias("day"))
        .agg(
            F.count("*").alias("n_updates"),
            *(F.count_if(flag).alias(flag) for flag in DATE_ANOMALIES)
        )
    )
    return into_store(
        daily_counts,
        store,
        lambda draft, batch_df: draft.replace("daily_anomalies", batch_df),
        "complete",
    )


def maintain_live_catalogue(updates: DataFrame, store: TableStore) -> DataStreamWriter:
    """Apply each micro-batch of updates to all tables of an initialised live catalogue."""
    return into_store(updates, store, apply_updates)
