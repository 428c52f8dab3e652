import numpy as np
import pandas as pd
import pytest
from staylens.ml.boosting import BoostedTreesClassifier, LeafwiseTreesClassifier
from staylens.ml.forest import ForestClassifier
from staylens.ml.logistic import LogisticClassifier
from staylens.ml.neighbours import NeighboursClassifier
from staylens.plans.model_choices import PARAM_GRIDS, build_classifiers
from staylens.queries.tuning import tune_neighbours
from staylens.schema import LABEL
from tests import support
from tests.support import (
    auc,
    collect_column_by_key,
    make_synthetic_points,
    make_training_df,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Build low-cardinality training data so every fold contains all values and produces the same bins."""
    features, labels = make_synthetic_points(600)
    return make_training_df(spark, features.clip(-1.5, 1.5).round(), labels)


@pytest.mark.parametrize(
    ("classifier", "candidates"),
    [
        (LogisticClassifier(), [{"c": 1.0}, {"c": 0.1, "l1_ratio": 1.0}]),
        (
            NeighboursClassifier(),
            [{"neighbours": 9}, {"neighbours": 4, "weights": "distance"}],
        ),
        (
            ForestClassifier(),
            [
                {"trees": 6, "min_split": 3},
                {"trees": 2, "split_features": 1},
                {"trees": 4, "min_split": 12},
            ],
        ),
        (
            BoostedTreesClassifier(row_share=0.9),
            [{"rounds": 6}, {"max_depth": 1}, {"rounds": 2}],
        ),
        (LeafwiseTreesClassifier(), [{"rounds": 5}, {"rounds": 3, "row_share": 0.9}]),
    ],
    ids=lambda value: type(value).__name__,
)
def test_out_of_fold_scores_match_model_fitted_on_other_folds(
    rows, classifier, candidates
):
    oof_scores = collect_column_by_key(
        classifier.score_out_of_fold(rows, candidates, 3).where("fold = 1"), "scores"
    )
    expected_df = (
        classifier.using(**candidates[-1])
        .fit(rows.where("fold != 1"))
        .transform(rows.where("fold = 1"))
    )
    np.testing.assert_allclose(
        oof_scores[:, -1], collect_column_by_key(expected_df, "probability"), atol=1e-8
    )


def test_param_grids_have_expected_sizes_and_include_defaults():
    assert [len(grid) for grid in PARAM_GRIDS.values()] == [12, 36, 16, 1_152, 504]
    for name, classifier in build_classifiers().items():
        assert {
            param: classifier[param] for param in PARAM_GRIDS[name][0]
        } in PARAM_GRIDS[name]


def test_tune_neighbours_matches_brute_force_knn(spark, awkward_data):
    train, _ = support.load_train_holdout(awkward_data)
    features = support.apply_saved_features(train, awkward_data)
    labels = train[LABEL].to_numpy()
    folds = train.fold.to_numpy()
    distances = np.where(
        folds[:, None] == folds, np.inf, support.distances(features, features).round(6)
    )
    results = tune_neighbours(spark, awkward_data).toPandas()
    for k, weights, fold, actual_auc, _ in results.itertuples(index=False):
        knn_indices = distances[folds == fold].argsort(kind="stable")[:, :k]
        knn_distances = np.take_along_axis(distances[folds == fold], knn_indices, 1)
        vote_weights = (
            np.where(
                knn_distances[:, :1] == 0,
                knn_distances == 0,
                1 / np.maximum(knn_distances, 1e-9),
            )
            if weights == "distance"
            else None
        )
        assert actual_auc == pytest.approx(
            auc(
                np.average(labels[knn_indices], 1, vote_weights).round(9),
                labels[folds == fold],
            )
        )
    cv_summary = results.groupby(["neighbours", "weights"]).agg(
        {"auc": "mean", "is_best": pd.Series.all}
    )
    assert len(results) == 180
    assert cv_summary[cv_summary.is_best].auc.tolist() == [
        pytest.approx(cv_summary.auc.max())
    ]
