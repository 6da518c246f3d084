"""Resolve band lifespans from declared years, falling back to album years and then to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.functions.dates import parse_year
from spanline.params import GROUP, BuildParams

DATE_ANOMALIES = (
    "begin_illegible",
    "end_illegible",
    "begin_future",
    "end_future",
    "begin_below_min_year",
    "end_below_min_year",
    "end_before_begin",
)
# Reasons for rejecting an album year as the fallback for a missing begin or end year.
REJECTED_INFERENCES = {
    "first_album_after_declared_end": "y0_declared IS NULL AND y_first_album > y_end_declared",
    "last_album_before_declared_begin": "y_end_declared IS NULL AND y_last_album < y0_declared",
    "first_album_with_begin_below_min_year": (
        "y0_declared IS NULL AND y_first_album IS NOT NULL AND begin_below_min_year"
    ),
}


def is_dated_group() -> Column:
    """Return a predicate for Groups with a known start, which can be drawn and counted by year."""
    return (F.col("type") == GROUP) & F.isnotnull("y0")


def clean_dates(artists: DataFrame, params: BuildParams) -> DataFrame:
    """Parse ``begin_date`` and ``end_date`` into ``y0_declared`` and ``y_end_declared``.

    Unparseable years, out-of-range years and end years before the begin year become null. No rows
    are dropped; the ``DATE_ANOMALIES`` flags record each issue. The end year is compared with the
    original begin year, even if that begin year is out of range.
    """
    lower, upper = params.min_year, params.dump_year
    anomaly_rules = {
        "begin_illegible": "begin_date IS NOT NULL AND begin_year IS NULL",
        "end_illegible": "end_date IS NOT NULL AND end_year IS NULL",
        "begin_future": f"begin_year > {upper}",
        "end_future": f"end_year > {upper}",
        "begin_below_min_year": f"begin_year < {lower}",
        "end_below_min_year": f"end_year < {lower}",
        "end_before_begin": f"end_year <= {upper} AND end_year < begin_year",
    }
    year_cols = {
        "begin_year": parse_year("begin_date"),
        "end_year": parse_year("end_date"),
    }
    return artists.withColumns(year_cols).selectExpr(
        *artists.columns,
        f"if(begin_year >= {lower} AND begin_year <= {upper}, begin_year, NULL) AS y0_declared",
        f"if(end_year >= greatest({lower}, begin_year) AND end_year <= {upper}, end_year, NULL)"
        " AS y_end_declared",
        *(f"({anomaly_rules[flag]}) IS TRUE AS {flag}" for flag in DATE_ANOMALIES),
    )


def resolve_lifespan(bands: DataFrame, params: BuildParams) -> DataFrame:
    """Add ``y0`` and ``y_end``, their source columns, and ``y_presence_end``.

    ``bands`` must have the :func:`clean_dates` columns and the first and last album years. A
    missing declared year falls back to the album year unless a ``REJECTED_INFERENCES`` rule
    applies; those flags are also added. A band with an unknown end is present in its first year
    only.
    """

    def build_boundary_exprs(
        name: str, fallback: str, reject_condition: str
    ) -> list[str]:
        inferred = f"if({reject_condition}, NULL, y_{fallback})"
        return [
            f"coalesce({name}_declared, {inferred}) AS {name}",
            f"CASE WHEN {name}_declared IS NOT NULL THEN 'declared'"
            f" WHEN {inferred} IS NOT NULL THEN '{fallback}' END AS {name}_source",
        ]

    flags = (
        f"({rule}) IS TRUE AS {flag}" for flag, rule in REJECTED_INFERENCES.items()
    )
    start_rejected = (
        "first_album_after_declared_end OR first_album_with_begin_below_min_year"
    )
    resolved = bands.selectExpr("*", *flags).selectExpr(
        "*",
        *build_boundary_exprs("y0", "first_album", start_rejected),
        *build_boundary_exprs(
            "y_end", "last_album", "last_album_before_declared_begin"
        ),
    )
    presence_end = f"least(coalesce(y_end, y0), {params.dump_year})"
    return resolved.selectExpr(
        "*", f"if(y0 IS NULL, NULL, {presence_end}) AS y_presence_end"
    )


def presence(bands: DataFrame) -> DataFrame:
    """Return the inclusive range of active years for each band with a known start."""
    return bands.where("y0 IS NOT NULL").select("mbid", "y0", "y_presence_end")


def count_date_issues(bands: DataFrame) -> DataFrame:
    """Count bands per date anomaly and rejected inference, with one row per ``counter``."""
    flags = (*DATE_ANOMALIES, *REJECTED_INFERENCES)
    counts = bands.agg(*(F.count_if(flag).alias(flag) for flag in flags))
    return counts.unpivot([], list(flags), "counter", "n_bands")
