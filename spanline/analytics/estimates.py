"""Models that predict genres and formation years missing from the catalogue.

Predictions are separate tables and never feed back into voted genres or lifespans. Each model is
evaluated against a simple baseline on held-out bands, whose labels are excluded from training.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.functions.dates import parse_year
from spanline.operators.frames import union_all
from spanline.operators.genres import top_genre_id
from spanline.operators.lineage import musician_ids
from spanline.operators.releases import enrich_releases
from spanline.operators.skew import skew_join
from spanline.params import GROUP, BuildParams
from spanline.storage.scratch import stage

TRAIN, TEST = "train", "test"
# Labelled bands whose id ends in one of these form the test set (about a fifth of them).
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def _assign_split(label: Column, unlabelled_split: Column) -> Column:
    is_holdout = F.right("mbid", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    return (
        F.when(label.isNull(), unlabelled_split)
        .when(is_holdout, TEST)
        .otherwise(TRAIN)
        .alias("role")
    )


def _extract_genre_features(
    bands: DataFrame, releases: DataFrame, params: BuildParams
) -> DataFrame:
    attributes = {
        "any": F.lit(""),
        "type": F.col("type"),
        "country": F.col("country"),
        "area": F.col("begin_area"),
        "decade": F.expr("string(y0 DIV 10)"),
    }
    band_cols = ("mbid", "role", "actual_genre")
    attribute_map = F.create_map(
        *(col for kind, value in attributes.items() for col in (F.lit(kind), value))
    )
    musicians = bands.select(*band_cols, F.explode(musician_ids()).alias("clue"))
    shared_releases = (
        enrich_releases(releases, params)
        .where("size(credits) > 1")
        .selectExpr("'release' AS kind", "mbid AS clue", "explode(credits) AS mbid")
    )
    return union_all(
        [
            bands.select(
                *band_cols, F.explode(attribute_map).alias("kind", "clue")
            ).where("clue IS NOT NULL"),
            musicians.withColumn("kind", F.lit("musician")),
            skew_join(shared_releases, bands.select(*band_cols), "mbid"),
        ]
    )


def predict_top_genre(
    profiles: DataFrame, releases: DataFrame, params: BuildParams
) -> DataFrame:
    """Predict the top genre of untagged and held-out bands, with a ``confidence`` score.

    The model is a decision list. Each feature value (an area, a musician, a shared release, ...)
    yields a rule predicting its most frequent training label, and each band uses its most reliable
    matching rule. Reliability is that label's share, smoothed by the pairwise label agreement for
    the feature type, so less informative types need more support to reach the same score.
    """
    label = top_genre_id()
    bands = profiles.select(
        "*", label.alias("actual_genre"), _assign_split(label, F.lit("untagged"))
    )
    features = stage(_extract_genre_features(bands, releases, params), "clues")
    rules = (
        features.where(F.col("role") == TRAIN)
        .groupBy("kind", "clue", "actual_genre")
        .count()
        .groupBy("kind", "clue")
        .agg(
            F.min_by("actual_genre", F.struct(-F.col("count"), "actual_genre")).alias(
                "genre"
            ),
            F.max("count").alias("n_for"),
            F.sum("count").alias("n_bands"),
            F.sum(F.expr("double(count) * (count - 1)")).alias("n_agreeing"),
        )
    )
    rules = stage(rules, "rules")
    agreement = F.expr("(sum(n_agreeing / (n_bands - 1)) + 1) / (sum(n_bands) + 2)")
    agreement_by_kind = (
        rules.where("n_bands > 1").groupBy("kind").agg(agreement.alias("agreement"))
    )
    reliability = F.expr(
        "n_for / (n_bands - 1 + 1 / coalesce(agreement, 0.5D)) AS reliability"
    )
    weighted_rules = skew_join(rules, stage(agreement_by_kind, "kinds"), "kind", "left")
    model = stage(weighted_rules.select("kind", "clue", "genre", reliability), "model")
    genre_scores = (
        skew_join(
            features.where(F.col("role") != TRAIN), model, ["kind", "clue"], "left"
        )
        .groupBy("mbid", "role", "actual_genre", "genre")
        .agg(F.max("reliability").alias("reliability"), F.count("*").alias("n_clues"))
    )
    return genre_scores.groupBy("mbid", "role", "actual_genre").agg(
        F.max_by("genre", F.struct("reliability", "n_clues", "genre")).alias(
            "suggested_genre"
        ),
        F.max("reliability").alias("confidence"),
    )


def evaluate_genre_predictions(
    predictions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row with the test accuracy of the model and of a majority-class baseline."""
    label = top_genre_id()
    train_df = profiles.where(_assign_split(label, F.lit(None)) == TRAIN)
    label_counts = train_df.groupBy(label.alias("genre")).count()
    majority_label = label_counts.agg(
        F.min_by("genre", F.struct(-F.col("count"), "genre"))
    ).scalar()
    test_df = predictions.where(F.col("role") == TEST).withColumn(
        "commonest", majority_label
    )
    return test_df.selectExpr(
        "count(*) AS n_test",
        "avg(int(actual_genre <=> suggested_genre)) AS accuracy",
        "avg(int(actual_genre <=> commonest)) AS baseline_accuracy",
    )


def _build_lead_time_features(params: BuildParams) -> dict[str, Column]:
    first_album_year = F.col("y_first_album")
    member_start_years = F.filter(
        F.transform("members", lambda member: parse_year(member["begin_date"])),
        lambda year: year.between(params.min_year, params.dump_year),
    )
    member_lead = first_album_year - F.array_min(member_start_years)
    release_lead = first_album_year - F.col("y_first_release")
    return {
        "has_member_year": member_lead.isNotNull(),
        "members_came_before": F.greatest(member_lead, F.lit(0)),
        "members_came_after": F.least(member_lead, F.lit(0)),
        "release_lead": F.when(member_lead.isNull(), F.log1p(release_lead)),
        "ensemble": member_lead.isNull() & (F.col("type") != GROUP),
        "album_span": F.log1p(F.col("y_last_album") - first_album_year),
        "album_count": F.log1p("n_albums"),
        "age": F.log1p(params.dump_year - first_album_year),
    }


def estimate_formation_year(
    profiles: DataFrame, releases: DataFrame, params: BuildParams
) -> DataFrame:
    """Estimate the formation year of bands whose start is inferred from their first album.

    A ridge regression predicts the years between formation and the first album from member start
    dates, earlier releases of any type and discography statistics. Declared start years provide
    the label; a band's declared dates are never used as features.
    """
    first_releases = (
        enrich_releases(releases, params)
        .where("in_window")
        .select(F.explode("credits").alias("mbid"), "y")
        .groupBy("mbid")
        .agg(F.min("y").alias("y_first_release"))
    )
    features = _build_lead_time_features(params)
    split = _assign_split(
        F.col("y0_declared"), F.when(F.col("y0_source") == "first_album", "inferred")
    )
    bands = (
        profiles.where("y_first_album IS NOT NULL")
        .join(first_releases, "mbid", "left")
        .select(
            "mbid",
            split,
            "y0_declared",
            "y_first_album",
            F.expr("double(y_first_album - y0_declared) AS label"),
            *(
                F.coalesce(v.cast("double"), F.lit(0.0)).alias(name)
                for name, v in features.items()
            ),
        )
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    bands = assembler.transform(stage(bands, "features"))
    train_df = bands.where(F.col("role") == TRAIN)
    scoring_df = bands.where(F.col("role") != TRAIN)
    if train_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=0.1)
            .fit(train_df)
            .transform(scoring_df)
        )
    estimate = F.col("y_first_album") - F.col("prediction")
    clamped_estimate = F.least(
        F.greatest(estimate, F.lit(params.min_year)), F.lit(params.dump_year)
    )
    band_cols = ("mbid", "role", "y0_declared", "y_first_album")
    return predictions.select(*band_cols, clamped_estimate.alias("y0_estimate"))


def evaluate_formation_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the test RMSE, in years, of the model and a first-album-year baseline."""
    return estimates.where(F.col("role") == TEST).selectExpr(
        "count(*) AS n_test",
        "sqrt(avg(pow(y0_estimate - y0_declared, 2))) AS rmse",
        "sqrt(avg(pow(y_first_album - y0_declared, 2))) AS baseline_rmse",
    )
