"""Evaluation of logged model scores against churn labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staylens.operators import evaluation
from staylens.operators.cleaning import ParsedLines
from staylens.operators.columns import drop_missing
from staylens.operators.evaluation import RankedScores
from staylens.operators.joins import skew_aware_join
from staylens.operators.ranking import rank_by_score
from staylens.queries.inputs import subscribers
from staylens.schema import KEY, LABEL
from staylens.sources.tables import load, table_path
from staylens.storage import materialise, scratch_folder

_BY_MODEL = ("model_name",)


def roc_curves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's ROC curve, with one point per distinct score."""
    return _load_ranked_scores(spark, sf_dir).roc_curve()


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's exact AUC over all its logged scores."""
    return _load_ranked_scores(spark, sf_dir).auc()


def confusion_by_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at 5% threshold steps, for choosing a decision threshold."""
    thresholds = [percent / 100 for percent in range(5, 100, 5)]
    counts = evaluation.confusion_matrices(
        _scores(spark, sf_dir), "probability", LABEL, thresholds, _BY_MODEL
    )
    return counts.selectExpr(
        "model_name",
        "int(round(threshold * 100)) AS threshold_pct",
        "tp",
        "fp",
        "fn",
        "tn",
    )


def precision_recall_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and average precision, which true negatives do not inflate."""
    summary = _load_ranked_scores(spark, sf_dir).summary()
    return summary.select(
        "model_name", "precision_score", "recall_score", "f1_score", "average_precision"
    )


def score_deciles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each logged score a risk decile within its model."""
    scores = _scores(spark, sf_dir).select("score_id", "model_name", "probability")
    return evaluation.with_decile(scores, "probability", _BY_MODEL)


def gain_and_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's cumulative gain and lift by decile."""
    return _load_ranked_scores(spark, sf_dir).gain_and_lift()


def approx_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.001 in a single scan."""
    return evaluation.approx_auc(
        _scores(spark, sf_dir), "probability", LABEL, _BY_MODEL
    )


def approx_gain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's approximate decile thresholds and the exact cumulative gain at each."""
    return evaluation.approx_gain(
        _scores(spark, sf_dir), "probability", LABEL, _BY_MODEL
    )


def auc_by_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute AUC by model and contract type, to measure predictive power beyond the contract type itself."""
    scores = drop_missing(_scores(spark, sf_dir), ["probability", LABEL]).drop(
        "scored_at"
    )
    joined = skew_aware_join(
        scores, subscribers(spark, sf_dir).select(KEY, "contract"), [KEY]
    )
    with_contract = materialise(joined.drop(KEY, "score_id"))
    return RankedScores(
        with_contract, "probability", LABEL, ["model_name", "contract"]
    ).auc()


def scores_with_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join the logged scores to each customer's contract, tenure and monthly charges."""
    score_cols = ["score_id", KEY, "model_name", "probability"]
    profile_cols = ["contract", "tenure", "monthly_charges"]
    profiles = subscribers(spark, sf_dir).select(
        KEY, lit(True).alias("is_known"), *profile_cols
    )
    joined = skew_aware_join(
        _scores(spark, sf_dir).select(*score_cols), profiles, [KEY]
    )
    return joined.selectExpr(
        *score_cols, "is_known IS NOT NULL AS is_known", *profile_cols
    )


def tenure_baseline_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute gain and lift for customers ranked by shortest tenure, as a baseline for the models."""
    customers = ParsedLines(load(spark, sf_dir, "subscriber_exports")).latest(
        ["tenure", LABEL]
    )
    baseline_scores = materialise(
        customers.selectExpr("-double(tenure) AS score", LABEL)
    )
    return RankedScores(baseline_scores, "score", LABEL).gain_and_lift()


def _scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "past_scores")


def _load_ranked_scores(spark: SparkSession, sf_dir: str) -> RankedScores:
    return RankedScores(_scores(spark, sf_dir), "probability", LABEL, _BY_MODEL)
