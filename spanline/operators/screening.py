"""Admitting raw extraction rows: one row per id, and a reason for every other row.

An id's status is the first that applies: ``no_id``; ``conflict`` if its rows differ in any
column, in which case none is chosen; ``bad_type`` for an artist that is no band; ``accepted``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.functions.expressions import sql_list
from spanline.operators.skew import fits_broadcast, skew_join
from spanline.storage.key_filter import KeyBloomFilter
from spanline.storage.scratch import stage

ACCEPTED = "accepted"
_SCAN_STEP = re.compile(r"[ +-]*(Project .*|Filter .*|Relation .* parquet)")


def _status_sql(conflicting: str, types: Sequence[str] | None) -> str:
    wanted = "true" if types is None else f"type IN {sql_list(types)}"
    return f"""
        CASE WHEN mbid IS NULL THEN 'no_id' WHEN {conflicting} THEN 'conflict'
             WHEN {wanted} THEN '{ACCEPTED}' ELSE 'bad_type' END AS status"""


def _version() -> Column:
    """Return 128 bits of a row's SHA-256. As JSON, a null differs from an empty list or text."""
    return F.expr("unhex(left(sha2(to_json(struct(* EXCEPT (mbid))), 256), 32))")


def screen_records(raw: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Return one row per non-null id, with its ``status``. ``types`` restricts column ``type``.

    Each row is reduced to a digest where it is read. An id's rows are all equal exactly when its
    least and its greatest digest are, and any one of them then gives the columns. So only the
    columns that a query uses are shuffled, once per task however many copies an id has.
    """
    columns = [F.first(name).alias(name) for name in raw.columns if name != "mbid"]
    per_id = (
        raw.where("mbid IS NOT NULL")
        .withColumn("version", _version())
        .groupBy("mbid")
        .agg(*columns, F.expr("min(version) != max(version) AS conflicting"))
    )
    return per_id.selectExpr(
        "* EXCEPT (conflicting)", _status_sql("conflicting", types)
    )


def _is_parquet_scan(table: DataFrame) -> bool:
    steps = table._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return all(map(_SCAN_STEP.fullmatch, steps))


def screen_and_materialize(
    raw: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Do the work of :func:`screen` at once, and return a result that is cheap to read often.

    Of a large table, only the rows whose id may repeat are shuffled, compared and staged. All
    others have no rival and are read from where they lie, after staging if that is not Parquet.
    """
    if fits_broadcast(raw):
        return stage(screen_records(raw, types), "screened")
    rows = (raw if _is_parquet_scan(raw) else stage(raw, "raw")).where(
        "mbid IS NOT NULL"
    )
    repeated = KeyBloomFilter.of_repeated(rows, ["mbid"])
    compared = stage(screen_records(repeated.passed(rows, ["mbid"]), types), "screened")
    alone = repeated.ruled_out(rows, ["mbid"]).selectExpr(
        "*", _status_sql("false", types)
    )
    return compared.unionByName(alone)


def get_accepted_rows(screened: DataFrame) -> DataFrame:
    """Return the rows that :func:`screen` accepted."""
    return screened.where(F.col("status") == ACCEPTED).drop("status")


def get_rejected_rows(raw: DataFrame, screened: DataFrame) -> DataFrame:
    """Return every raw row that was not accepted, whole and with its ``status``."""
    # Staged, the few refused ids are known to be few, and the raw rows need no shuffle.
    refused = stage(
        screened.where(F.col("status") != ACCEPTED).select("mbid", "status"), "refused"
    )
    without_id = raw.where("mbid IS NULL").withColumn("status", F.lit("no_id"))
    if not fits_broadcast(refused):
        raw = KeyBloomFilter.of(refused, ["mbid"]).passed(raw, ["mbid"])
    return without_id.unionByName(skew_join(raw, refused, "mbid"))


def build_screening_report(
    raw: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Return each id's status, rows and distinct rows. All null ids count as one id."""
    key = ["mbid", "version"] if types is None else ["mbid", "version", "type"]
    versions = raw.withColumn("version", _version()).groupBy(key).count()
    measures = [F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")]
    if types is not None:
        measures.append(F.min("type").alias("type"))
    per_id = versions.groupBy("mbid").agg(*measures)
    return per_id.selectExpr(
        "mbid", _status_sql("n_versions > 1", types), "n_rows", "n_versions"
    )
