"""Hyperparameter tuning: running grid searches and reading results saved by other markets."""

from pyspark.sql import DataFrame, SparkSession

from staylens.ml.features import FeatureBuilder
from staylens.plans.model_choices import MODELS_REQUIRING_SCALING
from staylens.plans.training import (
    search_and_save,
    build_training_matrix,
    tune_and_stack,
)
from staylens.queries.inputs import split_subscribers, subscribers_as_csv
from staylens.sources.models import load_features
from staylens.sources.tables import load
from staylens.storage import scratch_folder


def tune_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-fold AUC for 12 regularisation settings of logistic regression."""
    return _run_grid_search(spark, sf_dir, "logistic")


def tune_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-fold AUC for 36 k-NN configurations."""
    return _run_grid_search(spark, sf_dir, "neighbours").select(
        "neighbours", "weights", "fold", "auc", "is_best"
    )


def tune_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-fold AUC for 16 random forest configurations."""
    return _run_grid_search(spark, sf_dir, "forest")


def tune_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-fold AUC for 1,152 depth-wise gradient boosting configurations."""
    return _run_grid_search(spark, sf_dir, "boosted")


def tune_leafwise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the per-fold AUC for 504 leaf-wise gradient boosting configurations."""
    return _run_grid_search(spark, sf_dir, "leafwise")


def tune_and_stack_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout AUC, confusion counts, gain and lift for the five tuned models and their stacking ensemble."""
    return tune_and_stack(
        spark, subscribers_as_csv(spark, sf_dir), scratch_folder(spark)
    )


def _run_grid_search(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    train, _ = split_subscribers(spark, sf_dir)
    feature_model = (
        load_features(spark, sf_dir)
        if name in MODELS_REQUIRING_SCALING
        else FeatureBuilder(scale=False).fit(train)
    )
    return search_and_save(
        name,
        feature_model,
        build_training_matrix(train, feature_model),
        scratch_folder(spark),
    ).results
