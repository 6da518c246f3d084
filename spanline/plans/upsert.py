"""Upsert change feed records into a stored extraction.

A merge writes only the changed records, as a patch alongside the base table. Deletes are retained
in the patches as timestamped tombstones, so a late-arriving older update cannot overwrite or
restore a record. Merges are idempotent, and feed batches can be applied in any order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.operators.changes import REMOVED
from spanline.session import run_in_parallel
from spanline.sources.feed import (
    UPDATE_ORDER_COLUMNS,
    artist_patch,
    filter_quarantined_updates,
    release_patch,
    classify_feed_batch,
)
from spanline.storage.keyed import LookupKeys
from spanline.storage.scratch import scratch_scope, stage
from spanline.storage.store import Draft, Snapshot, TableStore

_PATCH_BUILDERS = {"artists": artist_patch, "releases": release_patch}


def write_initial_tables(draft: Draft, **tables: DataFrame) -> list[DataFrame]:
    """Write validated ``artists``, ``releases`` or both with null change-tracking columns."""
    null_metadata = (
        "CAST(NULL AS timestamp) AS changed_at",
        "CAST(NULL AS bigint) AS update_id",
    )
    initial_tables = {
        name: df.selectExpr("*", *null_metadata) for name, df in tables.items()
    }
    return draft.replace_all(indexed_by="mbid", **initial_tables)


def _merge(
    draft: Draft, table: str, triaged: DataFrame, named: LookupKeys
) -> DataFrame:
    patch = _PATCH_BUILDERS[table](triaged)
    row_version = F.struct(*UPDATE_ORDER_COLUMNS)
    existing = draft.read_with_removals(table, named).where("update_id IS NOT NULL")
    joined = patch.join(
        existing.select("mbid", row_version.alias("stored")), "mbid", "left"
    )
    newer_rows = joined.where(
        F.isnull("stored") | (row_version > F.col("stored"))
    ).drop("stored")
    return draft.patch(table, newer_rows, ["mbid"])


def merge_feed(draft: Draft, updates: DataFrame) -> dict[str, DataFrame]:
    """Merge ``updates`` into the draft's extraction and return the applied patches.

    Invalid feed records are written to the ``quarantine`` table.
    """
    classified = stage(classify_feed_batch(updates), "updates")
    quarantined = filter_quarantined_updates(classified).withColumn(
        REMOVED, F.lit(False)
    )
    tables = [name for name in _PATCH_BUILDERS if name in draft]
    lookup_keys = LookupKeys.of(classified.select("mbid"))
    _, *patches = run_in_parallel(
        draft.spark,
        lambda: draft.patch("quarantine", quarantined, ["update_id"]),
        *(partial(_merge, draft, name, classified, lookup_keys) for name in tables),
    )
    return dict(zip(tables, patches, strict=True))


def initialise_extraction(store: TableStore, **tables: DataFrame) -> Snapshot:
    """Commit validated ``artists``, ``releases`` or both as an extraction's initial snapshot."""
    draft = store.begin_empty()
    write_initial_tables(draft, **tables)
    return draft.commit()


@scratch_scope()
def upsert(store: TableStore, updates: DataFrame) -> Snapshot:
    """Merge ``updates`` into a stored extraction. An interrupted merge leaves it unchanged."""
    draft = store.begin()
    merge_feed(draft, updates)
    return draft.commit()
