"""Data quality checks for genre lists, the vocabulary, the reliability filter and density."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanline.functions.ids import pack_id, pack_ids, unpack_ids
from spanline.operators.frames import union_all
from spanline.operators.skew import skew_join
from spanline.quality.expectations import DEFAULT_EXPECTATIONS, Expectations, offences


def explode_distinct_genres(bands: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` and ``genre_mbid``, with one row per band and distinct genre."""
    return bands.select(
        *columns, F.explode(F.array_distinct("genres.mbid")).alias("genre_mbid")
    )


def check_genres(bands: DataFrame, genres: DataFrame) -> DataFrame:
    """Find unsorted genre lists, genres missing from the vocabulary and incorrect band counts."""

    def is_out_of_order(genre: Column, index: Column) -> Column:
        next_genre = F.get("genres", index + 1)
        is_tied = next_genre["votes"] == genre["votes"]
        earlier_name = next_genre["name"] < genre["name"]
        more_votes = next_genre["votes"] > genre["votes"]
        return F.when(is_tied, earlier_name).otherwise(more_votes)

    is_unsorted = F.array_contains(F.transform("genres", is_out_of_order), True)
    band_genres = bands.select(F.explode("genres.mbid").alias("mbid"))
    vocabulary = genres.selectExpr("genre_mbid AS mbid", "n_bands")
    unknown_genres = skew_join(band_genres, vocabulary, "mbid", "left_anti")
    genre_counts = vocabulary.join(band_genres.groupBy("mbid").count(), "mbid", "left")
    count_mismatch = F.expr("n_bands != coalesce(count, 0)")
    return union_all(
        [
            offences(bands, {"band_genres_out_of_order": is_unsorted}, "mbid"),
            unknown_genres.selectExpr("'unknown_genre' AS check_name", "mbid"),
            offences(genre_counts, {"genre_n_bands_mismatch": count_mismatch}, "mbid"),
        ]
    )


def _get_group_genre_spans(bands: DataFrame) -> DataFrame:
    groups = bands.where("type = 'Group' AND y0 <= y_presence_end")
    return explode_distinct_genres(groups, "y0", "y_presence_end")


def check_density_cells(
    density: DataFrame, bands: DataFrame, genres: DataFrame
) -> DataFrame:
    """Recompute existing density cells and report mismatches or counts above the genre's total.

    The build explodes spans into years. This check uses a cumulative sum of start and end
    deltas per genre instead, so the two implementations cannot share a bug.
    """
    deltas = _get_group_genre_spans(bands).selectExpr(
        "genre_mbid", "stack(2, y0, 1, y_presence_end + 1, -1) AS (year, move)"
    )
    yearly_deltas = deltas.groupBy("genre_mbid", "year").agg(
        F.sum("move").alias("move")
    )
    running_total = F.sum("move").over(Window.partitionBy("genre_mbid").orderBy("year"))
    cells = (
        union_all([density.withColumn("is_cell", F.lit(True)), yearly_deltas])
        .withColumn("recount", F.coalesce(running_total, F.lit(0)))
        .where("is_cell")
        .join(genres.select("genre_mbid", "n_bands"), "genre_mbid", "left")
    )
    rules = {
        "density_above_band_count": F.expr("n_bands IS NULL OR present > n_bands"),
        "density_population_mismatch": F.expr("NOT present <=> recount"),
    }
    return offences(cells, rules, "*").selectExpr(
        "check_name",
        "genre_mbid",
        "year",
        "present",
        "if(check_name = 'density_above_band_count', n_bands, recount) AS compared_with",
    )


def find_unreliable_genres(
    bands: DataFrame, releases: DataFrame, expected: Expectations = DEFAULT_EXPECTATIONS
) -> DataFrame:
    """Recompute which genres to exclude using release credits, independently of the vocabulary."""
    eligible_releases = releases.where(
        F.col("release_date").rlike(r"^\d{4}")
        & F.left("release_date", F.lit(4)).between(
            f"{expected.first_year:04d}", f"{expected.last_year:04d}"
        )
        & ~expected.has_other_secondary_type()
    )
    credits = eligible_releases.selectExpr(
        "array_distinct(array_compact(artists)) AS ids"
    ).selectExpr("explode(ids) AS mbid", "size(ids) > 1 AS shared")
    artist_counts = (
        pack_ids(credits, "mbid")
        .groupBy("mbid")
        .agg(F.count("*").alias("n_credits"), F.count_if("shared").alias("n_shared"))
    )
    genre_ids = F.transform(F.array_distinct("genres.mbid"), pack_id).alias("carried")
    band_genres = pack_ids(
        bands.where("size(genres) > 0").select("mbid", genre_ids), "mbid"
    )
    genre_counts = (
        band_genres.join(artist_counts.hint("merge"), "mbid")
        .withColumn("genre_mbid", F.explode("carried"))
        .groupBy("genre_mbid")
        .agg(F.sum("n_credits").alias("n_credits"), F.sum("n_shared").alias("n_shared"))
        .transform(unpack_ids, "genre_mbid")
    )
    # Round half up to a tenth of a percent using integer arithmetic.
    drop_pct = F.expr("(2000 * n_shared + n_credits) DIV (2 * n_credits) / 10")
    return genre_counts.withColumn("drop_pct", drop_pct).where(
        (F.col("n_credits") >= expected.unreliable_credits)
        & (F.col("drop_pct") >= expected.unreliable_pct)
    )


def check_genre_gate(
    density: DataFrame,
    bands: DataFrame,
    releases: DataFrame,
    expected: Expectations = DEFAULT_EXPECTATIONS,
) -> DataFrame:
    """Find unreliable genres present in the density table and missing cells for reliable genres."""
    spans = _get_group_genre_spans(bands).select(
        "genre_mbid",
        F.greatest("y0", F.lit(expected.first_year)).alias("first"),
        F.least("y_presence_end", F.lit(expected.last_year)).alias("last"),
    )
    expected_cells = (
        spans.where("first <= last")
        .distinct()
        .selectExpr(
            "genre_mbid", "explode(sequence(first, last)) AS year", "false AS stored"
        )
    )
    excluded_genres = find_unreliable_genres(bands, releases, expected)
    cells = (
        union_all(
            [density.selectExpr("genre_mbid", "year", "true AS stored"), expected_cells]
        )
        .groupBy("genre_mbid", "year")
        .agg(F.bool_or("stored").alias("stored"))
        .join(
            excluded_genres.selectExpr("genre_mbid", "true AS withheld"),
            "genre_mbid",
            "left",
        )
    )
    violations = cells.where("stored = (withheld IS NOT NULL)").selectExpr(
        "if(stored, 'density_excluded_genre_present', 'density_missing_cell') AS check_name",
        "genre_mbid",
        "if(stored, NULL, year) AS year",
    )
    return violations.distinct()
