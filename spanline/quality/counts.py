"""Reconcile loaded and extracted row counts, the only way to detect a truncated extraction file."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.functions.expressions import evaluate_once
from spanline.functions.strict_json import json_type_in, parse_object
from spanline.operators.frames import create_literal_df, union_all
from spanline.schemas import INPUT_TABLES
from spanline.storage.scratch import stage

# Keys of the count record written by an extraction.
COUNT_KEYS = (
    "artists_kept",
    "artists_dropped",
    "release_groups_kept",
    "release_groups_dropped",
)
# Default shard for rows without a ``shard_id``, and for all rows if the count record is unsharded.
_SINGLE_SHARD_ID = 0
READABLE = "readable"
ABSENT = "absent"
UNREADABLE = "unreadable"


@dataclass(frozen=True)
class CountSummary:
    """Totals across all shards. ``match`` is None if nothing mismatches but a count is unknown.

    ``recorded`` is None if a shard has no record, and ``{"unreadable": True}`` if one is malformed.
    """

    rows_loaded: dict[str, int]
    recorded: dict[str, int | None] | None
    match: bool | None


def build_single_count_record(spark: SparkSession, content: str) -> DataFrame:
    """Return a count record for an entire extraction, regardless of how its rows are sharded."""
    return create_literal_df(spark, [{"content": content}], "content string")


def _compare_shard_counts(
    raw_artists: DataFrame, raw_releases: DataFrame, records: DataFrame
) -> DataFrame:
    def get_shard_id(df: DataFrame) -> Column:
        is_sharded = "shard_id" in df.columns and "shard_id" in records.columns
        shard_id = F.col("shard_id") if is_sharded else F.lit(None)
        return (
            F.coalesce(shard_id, F.lit(_SINGLE_SHARD_ID))
            .cast("bigint")
            .alias("shard_id")
        )

    def extract_count(key: str) -> Column:
        value = F.col("record")[key]
        return F.when(json_type_in(value, "BIGINT"), value.try_cast("bigint")).alias(
            key
        )

    parsed = parse_object(
        F.col("content"), ", ".join(f"{key} variant" for key in COUNT_KEYS)
    )
    parsed_records = records.select(
        get_shard_id(records), evaluate_once(parsed).alias("record")
    )
    is_readable = F.isnotnull("record").alias("readable")
    dfs = [
        raw_artists.select(get_shard_id(raw_artists), F.lit(1).alias("artist")),
        raw_releases.select(get_shard_id(raw_releases), F.lit(1).alias("release")),
        parsed_records.select("shard_id", is_readable, *map(extract_count, COUNT_KEYS)),
    ]
    shards = (
        union_all(dfs)
        .groupBy("shard_id")
        .agg(
            F.count("artist").alias("artists_loaded"),
            F.count("release").alias("releases_loaded"),
            *(F.max(key).alias(key) for key in ("readable", *COUNT_KEYS)),
        )
    )
    has_counts = F.expr("artists_kept IS NOT NULL AND release_groups_kept IS NOT NULL")
    counts_match = F.expr(
        "artists_kept = artists_loaded AND release_groups_kept = releases_loaded"
    )
    state = F.when(F.isnull("readable"), ABSENT).when(F.col("readable"), READABLE)
    return shards.withColumns(
        {
            "counts_match": F.when(has_counts, counts_match),
            "state": state.otherwise(UNREADABLE),
        }
    )


def _recorded_total_exprs() -> list[str]:
    """Return SQL aggregates for the worst ``state`` and each total (null if any shard lacks it)."""
    state = f"""
        CASE WHEN bool_or(state = '{UNREADABLE}') THEN '{UNREADABLE}'
             WHEN bool_and(state = '{READABLE}') THEN '{READABLE}' ELSE '{ABSENT}' END AS state"""
    return [
        state,
        *(f"if(count({k}) = count(*), try_sum({k}), NULL) AS {k}" for k in COUNT_KEYS),
    ]


def recorded_counts(
    raw_artists: DataFrame, raw_releases: DataFrame, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``state`` and recorded counts per shard, and a single-row DataFrame of totals."""
    shards = stage(_compare_shard_counts(raw_artists, raw_releases, records), "shards")
    return shards.select("shard_id", "state", *COUNT_KEYS), shards.selectExpr(
        _recorded_total_exprs()
    )


def reconcile_counts(
    raw_artists: DataFrame, raw_releases: DataFrame, records: DataFrame
) -> DataFrame:
    """Compare each shard's raw row counts with its count record.

    ``counts_match`` is null when the record is missing, malformed or lacks a count, even if the
    other count mismatches, because an incomplete record is inconclusive.
    """
    return _compare_shard_counts(raw_artists, raw_releases, records).selectExpr(
        "shard_id",
        "artists_loaded",
        "releases_loaded",
        "artists_kept AS artists_recorded",
        "release_groups_kept AS releases_recorded",
        "counts_match",
    )


def summarise_counts(
    raw_artists: DataFrame, raw_releases: DataFrame, records: DataFrame | None
) -> CountSummary:
    """Reconcile all shards. ``match`` is False if any mismatches and True only if all match."""
    spark = raw_artists.sparkSession
    empty_records = create_literal_df(spark, [], INPUT_TABLES["extraction_records"])
    count_records = empty_records if records is None else records
    totals = _compare_shard_counts(raw_artists, raw_releases, count_records).selectExpr(
        "coalesce(sum(artists_loaded), 0) AS raw_artists",
        "coalesce(sum(releases_loaded), 0) AS raw_release_groups",
        "CASE WHEN bool_or(NOT counts_match) THEN false"
        " WHEN bool_and(counts_match IS TRUE) THEN true END AS match",
        *_recorded_total_exprs(),
    )
    row = totals.first()
    by_state = {
        READABLE: {key: row[key] for key in COUNT_KEYS},
        UNREADABLE: {UNREADABLE: True},
    }
    return CountSummary(
        rows_loaded={name: row[name] for name in ("raw_artists", "raw_release_groups")},
        recorded=by_state.get(row["state"]),
        match=row["match"],
    )
