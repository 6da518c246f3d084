"""Queries that train models on the catalogue and evaluate them on a holdout set.

Holdout metrics are logged at warning level, which is visible by default, so that predictions are
not mistaken for observed values.
"""

from pyspark.sql import DataFrame, SparkSession

from spanline.analytics import estimates
from spanline.plans.build import Build
from spanline.plans.inputs import Inputs
from spanline.plans.progress import logger
from spanline.storage.scratch import stage


def _suggest_and_evaluate_genres(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    build = Build.of(Inputs.read(spark, data_dir).staged())
    predictions_df = estimates.predict_top_genre(
        build.profiles, build.releases, build.params
    )
    predictions_df = stage(predictions_df, "suggestions")
    return predictions_df, estimates.evaluate_genre_predictions(
        predictions_df, build.profiles
    )


def suggest_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top genre for untagged and holdout bands, and log the holdout accuracy."""
    predictions_df, accuracy_df = _suggest_and_evaluate_genres(spark, data_dir)
    logger.warning(
        "genre suggestions on held-out bands: %s", accuracy_df.first().asDict()
    )
    return predictions_df


def genre_suggestion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout accuracy of the genre predictions with the baseline."""
    _, accuracy_df = _suggest_and_evaluate_genres(spark, data_dir)
    return accuracy_df


def _estimate_formation_years(spark: SparkSession, data_dir: str) -> DataFrame:
    build = Build.read(spark, data_dir)
    return estimates.estimate_formation_year(
        build.lazy_profiles, build.releases, build.params
    )


def estimate_formation_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the formation year of bands with no declared start, and log the holdout error."""
    estimates_df = _estimate_formation_years(spark, data_dir)
    error_metrics = (
        estimates.evaluate_formation_estimates(estimates_df).first().asDict()
    )
    logger.warning("formation years of held-out bands: %s", error_metrics)
    return estimates_df


def formation_year_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout error of the formation year estimates with the baseline."""
    return estimates.evaluate_formation_estimates(
        _estimate_formation_years(spark, data_dir)
    )
