"""Per-band genre lists, the genre vocabulary with its eligibility check, and yearly genre density.

The single-credit rule drops releases credited to multiple artists. Genres where these are common
lose most of their activity data, so they stay in the vocabulary but are excluded from the density.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.functions.expressions import let
from spanline.operators.frames import union_all
from spanline.operators.lifespan import is_dated_group
from spanline.params import BuildParams

SPAN_KEY = ("genre_mbid", "y_from", "y_to")
SPAN_MEASURES = ("n_bands", "n_credits", "n_shared_credits")


def sort_genres(artists: DataFrame) -> DataFrame:
    """Sort each ``genres`` array by votes descending, then name, then id, with nulls last.

    Drops entries with a null id and deduplicates by id, keeping the highest-ranked entry.
    """
    sort_key = (
        "struct(g.votes IS NULL, -bigint(g.votes), g.name IS NULL, g.name, g AS genre)"
    )
    sorted_by_id = (
        f"sort_array(transform(genres, g -> struct(g.mbid AS id, {sort_key} AS rank)))"
    )
    deduplicated = "filter(by_id, (e, k) -> e.id IS NOT NULL AND NOT e.id <=> get(by_id, k - 1).id)"
    sorted_genres = let("by_id", sorted_by_id, f"sort_array({deduplicated}.rank).genre")
    return artists.withColumn(
        "genres", F.expr(f"if(size(genres) > 0, {sorted_genres}, array())")
    )


def top_genre_id() -> Column:
    """Return the id of the first entry in a band's sorted ``genres``, or null if there is none."""
    return F.get("genres", 0)["mbid"]


def band_genres(bands: DataFrame, *select_exprs: str) -> DataFrame:
    """Explode to one row per band and genre, selecting ``select_exprs`` and ``genre_mbid``."""
    # With an inner explode, Catalyst would infer a filter that sorts every array a second time.
    exploded = bands.selectExpr(
        *select_exprs, "explode_outer(genres.mbid) AS genre_mbid"
    )
    return exploded.where("genre_mbid IS NOT NULL")


def _with_eligibility(totals: DataFrame, params: BuildParams) -> DataFrame:
    """Add drop rate and eligibility from genre totals of ``n_credits`` and ``n_shared_credits``."""
    drop_pct = "round(try_divide(100D * n_shared_credits, n_credits), 1)"
    is_unreliable = (
        f"{drop_pct} >= {params.multi_artist_drop_limit}D"
        f" AND n_credits >= {params.min_candidate_credits}"
    )
    return totals.selectExpr(
        "*",
        f"{drop_pct} AS multi_artist_drop_pct",
        f"({is_unreliable}) IS NOT TRUE AS density_eligible",
    )


def build_genre_vocabulary(bands: DataFrame, *measure_cols: str) -> DataFrame:
    """Return each genre's minimum ``name``, its ``n_bands`` and the sums of ``measure_cols``."""
    exploded = bands.selectExpr(*measure_cols, "1 AS n_bands", "inline_outer(genres)")
    sums = [F.expr(f"sum({name}) AS {name}") for name in ("n_bands", *measure_cols)]
    name_variants = (
        exploded.where("mbid IS NOT NULL").groupBy("mbid", "name").agg(*sums)
    )
    # Merge name variants in a second step so that the large aggregation stays a hash aggregate.
    merged = name_variants.groupBy("mbid").agg(F.min("name").alias("name"), *sums)
    return merged.withColumnRenamed("mbid", "genre_mbid")


def build_genres(profiles: DataFrame, params: BuildParams) -> DataFrame:
    """Build the genre vocabulary across all bands, with each genre's drop rate and eligibility."""
    vocabulary = build_genre_vocabulary(profiles, "n_credits", "n_shared_credits")
    flagged = _with_eligibility(vocabulary, params).drop("n_shared_credits")
    return flagged.withColumnRenamed("n_credits", "n_candidate_credits")


def count_exclusions(genres: DataFrame) -> DataFrame:
    """Return one row counting the genres and band-genre pairs excluded from the density."""
    return genres.where("NOT density_eligible").agg(
        F.count("*").alias("genres"),
        F.coalesce(F.sum("n_bands"), F.lit(0)).alias("band_genre_pairs"),
    )


def _sum_span_measures(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*SPAN_KEY).agg(
        *(F.expr(f"sum({m}) AS {m}") for m in SPAN_MEASURES)
    )


def aggregate_genre_spans(profiles: DataFrame) -> DataFrame:
    """Aggregate band and credit counts by genre and year span.

    Bands excluded from the density have a null span; their credits still count towards the
    eligibility check. The measures are additive, and a genre has at most one row per span
    regardless of its number of bands.
    """
    exploded = band_genres(
        profiles.withColumn("counted", is_dated_group()),
        "if(counted, y0, NULL) AS y_from",
        "if(counted, y_presence_end, NULL) AS y_to",
        "1 AS n_bands",
        "n_credits",
        "n_shared_credits",
    )
    return _sum_span_measures(exploded)


def update_genre_spans(
    spans: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update :func:`aggregate_genre_spans` output for removed and added profiles."""
    retractions = aggregate_genre_spans(removed).withColumns(
        {m: -F.col(m) for m in SPAN_MEASURES}
    )
    return _sum_span_measures(
        union_all([spans, retractions, aggregate_genre_spans(added)])
    ).where("n_bands > 0")


def get_eligible_genres(spans: DataFrame, params: BuildParams) -> DataFrame:
    """Return the ``density_eligible`` genres in the output of :func:`aggregate_genre_spans`."""
    totals = spans.groupBy("genre_mbid").agg(
        *(F.sum(m).alias(m) for m in SPAN_MEASURES)
    )
    flagged = _with_eligibility(totals, params)
    return flagged.where("density_eligible").select("genre_mbid", "density_eligible")


def compute_genre_density(spans: DataFrame, params: BuildParams) -> DataFrame:
    """Count active groups per eligible genre and year from :func:`aggregate_genre_spans` output.

    Explodes aggregated spans into years, rather than individual bands. Eligibility is computed
    from the same aggregates, so the bands are read once and no join is needed.
    """
    with_totals = spans.selectExpr(
        *SPAN_KEY,
        "n_bands",
        "sum(n_credits) OVER (PARTITION BY genre_mbid) AS n_credits",
        "sum(n_shared_credits) OVER (PARTITION BY genre_mbid) AS n_shared_credits",
    )
    return (
        _with_eligibility(with_totals, params)
        .where("density_eligible AND y_from <= y_to")
        .selectExpr(
            "genre_mbid", "explode(sequence(bigint(y_from), y_to)) AS year", "n_bands"
        )
        .groupBy("genre_mbid", "year")
        .agg(F.sum("n_bands").alias("present"))
    )
