import pandas as pd
import pytest

from staylens.operators.evaluation import RankedScores, confusion_matrices, with_decile
from staylens.queries.evaluation import approx_auc, approx_gain
from staylens.sources.tables import create_small_table
from tests.support import auc, collect_tuples

SCORES = [0.9, 0.8, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]
LABELS = [True, True, False, True, False, True, False, False, False, False]


@pytest.fixture(scope="module")
def scored(spark):
    return create_small_table(
        spark, [*zip(SCORES, LABELS), (None, True)], "score double, gone boolean"
    )


def test_tied_scores_share_a_decile(scored):
    deciles = sorted(
        collect_tuples(with_decile(scored, "score").select("score", "decile")),
        reverse=True,
    )
    assert deciles == list(zip(SCORES, [1, 2, 2, 2, 5, 6, 7, 8, 9, 10]))
    assert collect_tuples(with_decile(scored.where("score = 0.1"), "score")) == [
        (0.1, False, 1)
    ]


def test_single_model_metrics(scored):
    ranked = RankedScores(scored, "score", "gone").materialised()
    gains = [
        (row.decile, row.gain, row.lift)
        for row in ranked.gain_and_lift().orderBy("decile").take(4)
    ]
    assert gains == [(1, 0.25, 2.5), (2, 0.75, 3.75), (5, 0.75, 1.5), (6, 1.0, 10 / 6)]
    assert collect_tuples(ranked.summary().select("auc", "tp", "fp", "fn", "tn")) == [
        (0.875, 3, 2, 1, 4)
    ]
    curve = sorted(collect_tuples(ranked.roc_curve()))
    assert (curve[0], curve[2], curve[-1]) == (
        (0, None, 0, 0),
        (2, 0.8, 1 / 6, 0.75),
        (8, 0.1, 1, 1),
    )


def test_score_equal_to_threshold_predicts_no_churn(scored):
    confusion_df = confusion_matrices(scored, "score", "gone", [0.9, 0.5])
    assert sorted(collect_tuples(confusion_df)) == [
        (0.5, 3, 2, 1, 4),
        (0.9, 0, 0, 4, 6),
    ]


@pytest.fixture(params=["data", "awkward_data"])
def log(request):
    folder = request.getfixturevalue(request.param)
    scores = pd.read_parquet(f"{folder}/past_scores.parquet").dropna(
        subset=["probability", "churn"]
    )
    return folder, dict(list(scores.astype({"churn": bool}).groupby("model_name")))


def test_approx_auc_is_within_error_bound(spark, log):
    folder, scores_by_model = log
    estimates = collect_tuples(approx_auc(spark, folder))
    assert len(estimates) == len(scores_by_model)
    for name, positives, negatives, estimate in estimates:
        scores = scores_by_model[name]
        assert (positives, negatives) == (scores.churn.sum(), (~scores.churn).sum())
        assert estimate == (
            pytest.approx(auc(scores.probability, scores.churn), abs=0.001)
            if positives and negatives
            else None
        )


def test_gain_is_exact_at_approximate_cutoffs(spark, log):
    folder, scores_by_model = log
    gains = collect_tuples(approx_gain(spark, folder))
    assert len(gains) == 10 * len(scores_by_model)
    for name, decile, total_count, cutoff, cumulative_count, gain in gains:
        scores = scores_by_model[name].probability
        labels = scores_by_model[name].churn
        quantile = 1 - decile / 10
        assert (
            scores.quantile(max(quantile - 0.001, 0), "lower")
            <= cutoff
            <= scores.quantile(quantile + 0.001, "higher")
        )
        assert (total_count, cumulative_count) == (
            len(scores),
            (scores >= cutoff).sum(),
        )
        assert gain == (
            labels[scores >= cutoff].sum() / labels.sum() if labels.any() else None
        )
        assert decile < 10 or cumulative_count == total_count
