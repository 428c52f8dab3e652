"""Classifier training and holdout scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from staylens.ml.features import FeatureBuilder
from staylens.ml.logistic import LogisticClassifier
from staylens.ml.neighbours import APPROXIMATE_REACH, knn_join
from staylens.operators.columns import drop_missing
from staylens.plans import training
from staylens.plans.model_choices import build_classifiers
from staylens.queries.inputs import split_subscribers, subscribers, subscribers_as_csv
from staylens.schema import KEY, LABEL
from staylens.session import ensure_min_partitions
from staylens.sources.models import load_features, load_model, save_model
from staylens.sources.tables import load, table_path
from staylens.storage import scratch_folder


def logistic_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout probabilities from class-balanced elastic-net logistic regression."""
    return _holdout_scores(spark, sf_dir, "logistic")


def forest_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout probabilities from the class-balanced random forest."""
    return _holdout_scores(spark, sf_dir, "forest")


def boosted_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout probabilities from depth-wise gradient-boosted trees."""
    return _holdout_scores(spark, sf_dir, "boosted")


def leafwise_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout probabilities from leaf-wise gradient-boosted trees."""
    return _holdout_scores(spark, sf_dir, "leafwise")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each holdout customer's ten nearest neighbours in the training set."""
    train, holdout = _load_featurised_splits(spark, sf_dir)
    return knn_join(holdout, train, 10, KEY, LABEL)


def approx_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ten approximate nearest training neighbours per holdout customer, probing only the nearest cells."""
    train, holdout = _load_featurised_splits(spark, sf_dir)
    return knn_join(holdout, train, 10, KEY, LABEL, reach=APPROXIMATE_REACH).drop(
        f"neighbour_{LABEL}"
    )


def neighbour_vote_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout probabilities from k-NN (k=60), with both uniform and distance weighting."""
    train, holdout = _load_featurised_splits(spark, sf_dir)
    model = build_classifiers()["neighbours"].fit(train)
    return model.with_votes(
        holdout, uniform_probability="uniform", distance_probability="distance"
    ).drop("features")


def model_save_and_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout probabilities from a ridge model before and after a save/load round trip."""
    train, holdout = split_subscribers(spark, sf_dir)
    model = training.fit_ridge_model(train)
    model_dir = scratch_folder(spark)
    save_model(model, model_dir)
    scored = (
        model.transform(holdout)
        .withColumnRenamed("probability", "probability_fitted")
        .drop("features")
    )
    rescored = load_model(spark, model_dir).transform(scored)
    return rescored.selectExpr(
        KEY, LABEL, "probability_fitted", "probability AS probability_reloaded"
    )


def refresh_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the holdout AUC of the saved model and one retrained on the latest data, flagging the one published."""
    customers_path, export_path = (
        table_path(sf_dir, name) for name in ("subscribers", "subscriber_exports")
    )
    return training.refresh_model(
        spark, customers_path, export_path, sf_dir, scratch_folder(spark)
    )


def train_stack_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout probabilities from the five classifiers and their stacking ensemble, saved and reloaded."""
    return training.train_stack(
        spark, subscribers_as_csv(spark, sf_dir), scratch_folder(spark)
    )


def export_to_lift_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout probabilities and risk deciles from a model trained end to end from the raw export."""
    return training.train_from_export(
        spark, table_path(sf_dir, "subscriber_exports"), scratch_folder(spark)
    )


def _load_featurised_splits(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Return the training and holdout sets transformed by the saved feature model."""
    feature_model = load_features(spark, sf_dir)
    splits = split_subscribers(spark, sf_dir)
    return [
        feature_model.transform(ensure_min_partitions(split)).select(
            KEY, LABEL, "features"
        )
        for split in splits
    ]


def _holdout_scores(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    train, holdout = _load_featurised_splits(spark, sf_dir)
    return build_classifiers()[name].fit(train).transform(holdout).drop("features")
