import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from staylens.functions.vectors import as_mllib_vector
from staylens.ml.logistic import LogisticClassifier
from staylens.operators.sampling import with_class_weights
from staylens.schema import LABEL
from tests.support import (
    collect_column_by_key,
    make_synthetic_points,
    apply_saved_features,
    load_train_holdout,
    make_training_df,
)


def assert_optimal(points, labels, weights, intercept, c=1.0, l1_ratio=0.0) -> None:
    """Assert that the weights satisfy the first-order optimality conditions of the class-balanced objective."""
    points = np.asarray(points, float)
    labels = np.asarray(labels, bool)
    weights = np.asarray(weights)
    sample_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    residuals = (
        c
        * sample_weights
        * (1 / (1 + np.exp(-(points @ weights + intercept))) - labels)
    )
    gradient = residuals @ points + (1 - l1_ratio) * weights
    violations = np.where(
        weights == 0,
        np.abs(gradient) - l1_ratio,
        np.abs(gradient + l1_ratio * np.sign(weights)),
    )
    assert abs(residuals.sum()) < 1e-6
    assert (violations / np.abs(points).max(axis=0)).max() < 1e-6


@pytest.mark.parametrize(
    ("c", "l1_ratio"), [(1.0, 0.0), (1.0, 0.4), (0.05, 1.0), (10.0, 1.0)]
)
def test_weights_are_optimal_on_collinear_and_unscaled_features(spark, c, l1_ratio):
    points, labels = make_synthetic_points(600)
    points[:, 1] = 2_000 * points[:, 1] + 5_000
    model = LogisticClassifier(c=c, l1_ratio=l1_ratio).fit(
        make_training_df(spark, points, labels)
    )
    assert_optimal(points, labels, model["weights"], model["intercept"], c, l1_ratio)


def test_weights_match_mllib(spark):
    points, labels = make_synthetic_points(400)
    df = make_training_df(spark, points[:, :5], labels, partitions=1)
    weighted_df = with_class_weights(as_mllib_vector(df), LABEL).selectExpr(
        "*", f"double({LABEL}) AS label"
    )
    mllib_model = LogisticRegression(
        regParam=1 / 400,
        elasticNetParam=0.4,
        standardization=False,
        weightCol="balanced_weight",
        tol=1e-10,
    ).fit(weighted_df)
    np.testing.assert_allclose(
        LogisticClassifier(l1_ratio=0.4).fit(df)["weights"],
        mllib_model.coefficients,
        atol=1e-4,
    )


def test_probabilities_are_finite_for_separable_and_single_class_data(spark):
    points = np.arange(20.0)[:, None]
    for labels in (points[:, 0] > 9, np.zeros(20, bool)):
        df = make_training_df(spark, points, labels, partitions=1)
        probabilities = collect_column_by_key(
            LogisticClassifier(c=10.0).fit(df).transform(df), "probability"
        )
        assert (
            np.isfinite(probabilities).all() and ((probabilities > 0.5) == labels).all()
        )


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no rows"):
        LogisticClassifier().fit(
            make_training_df(spark, *make_synthetic_points(5)).limit(0)
        )
