"""Test the predictive performance of trained models on held-out customers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from staylens.ml.logistic import LogisticModel
from staylens.operators.sampling import in_holdout
from staylens.plans import training
from staylens.plans.cleaning import clean_export
from staylens.plans.model_choices import PARAM_GRIDS, build_classifiers
from staylens.queries import models, tuning
from staylens.queries.inputs import subscribers, subscribers_as_csv
from staylens.schema import KEY, LABEL
from staylens.sources.models import load_model, save_model
from staylens.sources.tables import read_table, table_path
from staylens.storage import resolve_current_version
from tests.support import auc, load_train_holdout, collect_tuples


def assert_beats_tenure_baseline(
    scores: pd.DataFrame, customers: pd.DataFrame, score_col: str = "probability"
) -> float:
    scores = scores.set_index(KEY).sort_index()
    assert list(scores.index) == list(customers.index)
    assert scores[LABEL].tolist() == customers[LABEL].tolist()
    assert scores[score_col].between(0, 1).all()
    model_auc = auc(scores[score_col], scores[LABEL])
    assert model_auc > auc(-customers.tenure, customers[LABEL]) + 0.05
    return model_auc


@pytest.mark.parametrize(
    "query",
    [
        models.logistic_scores,
        models.forest_scores,
        models.boosted_scores,
        models.leafwise_scores,
    ],
)
def test_classifier_beats_tenure_baseline(spark, data, query):
    assert_beats_tenure_baseline(
        query(spark, data).toPandas(), load_train_holdout(data)[1]
    )


def test_stack_auc_is_within_tolerance_of_best_model(spark, data, job_folder):
    scores = models.train_stack_job(spark, data).toPandas()
    auc_by_model = {
        name: assert_beats_tenure_baseline(group, load_train_holdout(data)[1])
        for name, group in scores.groupby("model_name")
    }
    assert set(auc_by_model) == {*PARAM_GRIDS, "stack"}
    assert auc_by_model["stack"] > max(auc_by_model.values()) - 0.02
    metrics = read_table(spark, f"{job_folder}/evaluation/headline")
    assert dict(collect_tuples(metrics.select("model_name", "auc"))) == pytest.approx(
        auc_by_model
    )


def test_tune_and_stack_saves_all_searches_and_reports_all_models(
    spark, small_data, job_folder, monkeypatch
):
    for name, grid in PARAM_GRIDS.items():
        monkeypatch.setitem(PARAM_GRIDS, name, [grid[0], grid[-1]])
    metrics = tuning.tune_and_stack_job(spark, small_data).toPandas()
    assert set(metrics.model_name) == {*PARAM_GRIDS, "stack"}
    assert (metrics.auc > 0.6).all() and set(metrics.scored) == {
        len(load_train_holdout(small_data)[1])
    }
    holdout_df = training.split_train_holdout(subscribers(spark, small_data))[1]
    best_models = {
        name: load_model(spark, f"{job_folder}/searches/{name}/model")
        for name in PARAM_GRIDS
    }
    for name, model in best_models.items():
        assert (
            read_table(spark, f"{job_folder}/searches/{name}/results")
            .where("is_best")
            .count()
            == 5
        )
        scores = model.transform(holdout_df).select("probability", LABEL).toPandas()
        assert metrics.set_index("model_name").auc[name] == pytest.approx(
            auc(scores.probability, scores[LABEL])
        )
    importances = read_table(spark, f"{job_folder}/importances")
    assert importances.count() == 30
    gains = pd.DataFrame(best_models["boosted"].stages[1].splits()).groupby(0)[1].mean()
    assert (
        importances.where("measure = 'gain' AND rank_no = 1").first().feature
        == gains.idxmax()
    )


def test_tune_and_stack_cross_validates_each_classifier_once(
    spark, small_data, tmp_path, monkeypatch
):
    calls = []

    def make_spy(name, score_folds):
        return lambda *args: calls.append(name) or score_folds(*args)

    for name, cls, score_folds in [
        (name, type(clf), type(clf)._score_folds)
        for name, clf in build_classifiers().items()
    ]:
        monkeypatch.setattr(cls, "_score_folds", make_spy(name, score_folds))
    grids = {
        "logistic": [{"c": 1.0}],
        "neighbours": [{"neighbours": 10}],
        "forest": [{"trees": 2}],
    }
    grids |= dict.fromkeys(("boosted", "leafwise"), [{"rounds": 1}])
    metrics = training.tune_and_stack(
        spark, subscribers_as_csv(spark, small_data), str(tmp_path), grids
    )
    assert sorted(calls) == sorted(PARAM_GRIDS)
    assert {row.model_name for row in metrics.collect()} == {*PARAM_GRIDS, "stack"}


def test_tuned_logistic_model_beats_tenure_baseline(spark, data, tmp_path):
    results = training.tune_classifier(
        spark, subscribers_as_csv(spark, data), "logistic", str(tmp_path)
    ).toPandas()
    train, _ = load_train_holdout(data)
    assert len(results) == 60
    assert results[results.is_best].auc.mean() > auc(-train.tenure, train[LABEL]) + 0.05
    assert (
        read_table(spark, f"{tmp_path}/bands")
        .where("scores = 5 AND band_low < band_high")
        .count()
        == 12
    )


@pytest.mark.parametrize("name", ["logistic", "forest", "boosted", "leafwise"])
def test_search_covers_full_grid_and_best_candidate_beats_tenure_baseline(
    spark, small_data, name
):
    spark.sparkContext.setJobGroup(name, "a whole search")
    results = (
        getattr(tuning, f"tune_{name}")(spark, small_data)
        .toPandas()
        .sort_values(["candidate_no", "fold"])
    )
    if name == "boosted":
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)) < 900
    assert results[list(PARAM_GRIDS[name][0])].to_dict("records") == [
        params for params in PARAM_GRIDS[name] for _ in range(5)
    ]
    mean_aucs = results.groupby("candidate_no").auc.mean().round(12)
    assert results[results.is_best].candidate_no.tolist() == [mean_aucs.idxmax()] * 5
    train, _ = load_train_holdout(small_data)
    assert mean_aucs.max() > auc(-train.tenure, train[LABEL]) + 0.05


def test_reloaded_model_produces_identical_scores(spark, data):
    scores = models.model_save_and_reload(spark, data).toPandas()
    assert_beats_tenure_baseline(
        scores, load_train_holdout(data)[1], "probability_reloaded"
    )
    assert scores.probability_fitted.equals(scores.probability_reloaded)


def test_save_replaces_model_and_load_raises_if_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    for intercept in (1.0, 2.0):
        save_model(LogisticModel(intercept=intercept), str(tmp_path))
    assert load_model(spark, str(tmp_path)).stages[0]["intercept"] == 2.0
    assert (
        PipelineModel.load(resolve_current_version(spark, str(tmp_path))).stages[0][
            "intercept"
        ]
        == 2.0
    )


def test_holdout_data_does_not_leak_into_training(spark, small_data):
    customers_df = subscribers(spark, small_data)
    is_holdout = in_holdout(KEY)
    overrides = {LABEL: ~col(LABEL), "tenure": lit(999), "contract": lit("Lifetime")}
    modified_df = customers_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    ).repartition(3)
    original_model, modified_model = (
        training.fit_ridge_model(training.split_train_holdout(df)[0])
        for df in (customers_df, modified_df)
    )
    np.testing.assert_allclose(
        original_model.stages[1]["weights"],
        modified_model.stages[1]["weights"],
        atol=1e-8,
    )


def test_export_to_lift_job_computes_deciles_and_lift(spark, data, job_folder):
    scores = models.export_to_lift_job(spark, data).toPandas()
    holdout_df = read_table(spark, f"{job_folder}/clean").where(in_holdout(KEY))
    clean_holdout = holdout_df.toPandas().dropna().set_index(KEY).sort_index()
    assert_beats_tenure_baseline(scores, clean_holdout)
    ranks = scores.probability.rank(method="max")
    assert (
        scores.decile.tolist()
        == np.maximum(1, 10 - 10 * (ranks - 1) // (len(scores) - 1)).tolist()
    )
    assert (
        read_table(spark, f"{job_folder}/gain_and_lift")
        .where("decile = 1")
        .first()
        .lift
        > 2
    )


def test_refitted_model_is_published_only_if_auc_improves(
    spark, data, job_folder, tmp_path
):
    first_run = models.refresh_model_job(spark, data).toPandas().set_index("model_name")
    assert (
        first_run.is_published["refitted"]
        == (first_run.auc["refitted"] > first_run.auc["saved"])
        != first_run.is_published["saved"]
    )
    assert (
        first_run.auc["refitted"] > 0.75
        and not read_table(spark, f"{job_folder}/quarantine").isEmpty()
    )
    input_paths = (
        table_path(data, name) for name in ("subscribers", "subscriber_exports")
    )
    second_run = (
        training.refresh_model(
            spark, *input_paths, f"{job_folder}/model", str(tmp_path)
        )
        .where("is_published")
        .first()
    )
    assert (second_run.model_name, second_run.auc) == ("saved", first_run.auc.max())
