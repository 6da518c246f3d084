"""Process the change feed of record updates made after a dump."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.text import trim_ascii
from spanline.operators.changes import REMOVED, get_latest_per_key
from spanline.params import ARTIST
from spanline.sources.records import (
    DROPPED,
    KEPT,
    MALFORMED,
    NO_COUNT,
    parse_records,
    prune_records,
)

NOISE = "noise"
NO_ID = "no_id"
DELETED = "deleted"
USABLE_STATUSES = (KEPT, DROPPED, DELETED)
QUARANTINE_STATUSES = (MALFORMED, NO_ID, NO_COUNT)
# Updates are ordered by event time, never by arrival time.
UPDATE_ORDER_COLUMNS = ("changed_at", "update_id")


def classify_updates(updates: DataFrame) -> DataFrame:
    """Parse each update and assign the first matching ``status``.

    The precedence is ``noise`` (not a record), ``malformed``, ``no_id``, ``deleted``, ``dropped``,
    ``no_count``, ``kept``. Classification is stateless, so it also works on streaming DataFrames.
    """
    # Trimming scans the whole string, so apply it only to the few lines that may need it.
    line = F.col("line")
    trimmed = F.when(line.startswith("{") & line.endswith("}"), line).otherwise(
        trim_ascii(line)
    )
    parsed = parse_records(updates.withColumn("line", trimmed))
    status = (
        F.when(~F.coalesce(line.startswith("{"), F.lit(False)), NOISE)
        .when(F.col("status") == MALFORMED, MALFORMED)
        .when(F.isnull("mbid"), NO_ID)
        .when(F.col("deleted"), DELETED)
        .otherwise(F.col("status"))
    )
    payload_columns = {
        name: F.when(F.col("status") == KEPT, F.col(name))
        for name in ("artist", "release")
    }
    return prune_records(
        parsed.withColumn("status", status).withColumns(payload_columns),
        *QUARANTINE_STATUSES,
    )


def classify_feed_batch(updates: DataFrame) -> DataFrame:
    """Deduplicate a batch of updates by ``update_id`` and classify them."""
    return classify_updates(updates.dropDuplicates(["update_id"]))


def filter_usable_updates(triaged: DataFrame) -> DataFrame:
    """Return the updates that can be applied as upserts or deletes."""
    return triaged.where(F.col("status").isin(*USABLE_STATUSES))


def filter_quarantined_updates(triaged: DataFrame) -> DataFrame:
    """Return the updates that look like records but fail validation, with text and status."""
    quarantined = triaged.where(F.col("status").isin(*QUARANTINE_STATUSES))
    return quarantined.select("update_id", "entity", "status", "line")


def _latest_changes(updates: DataFrame, record_col: str) -> DataFrame:
    changes = filter_usable_updates(updates).select(
        "mbid", *UPDATE_ORDER_COLUMNS, record_col
    )
    fields = [
        f"{record_col}.{name}"
        for name in changes.schema[record_col].dataType.names
        if name != "mbid"
    ]
    latest = get_latest_per_key(changes, ["mbid"], UPDATE_ORDER_COLUMNS)
    return latest.select(
        "mbid", *fields, *UPDATE_ORDER_COLUMNS, F.isnull(record_col).alias(REMOVED)
    )


def artist_patch(triaged: DataFrame) -> DataFrame:
    """Return each artist's latest update as a patch, marked removed if no longer a band."""
    return _latest_changes(triaged.where(F.col("entity") == ARTIST), "artist")


def release_patch(triaged: DataFrame) -> DataFrame:
    """Return each release's latest update as a patch, marked removed if no longer an album."""
    return _latest_changes(triaged.where(F.col("entity") != ARTIST), "release")
