"""Jobs that train churn models and evaluate them on a holdout set excluded from all fitting."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylens.functions.customer import is_complete
from staylens.ml.features import FeatureBuilder, FeatureModel
from staylens.ml.importance import importance_report, split_table, weight_table
from staylens.ml.logistic import LogisticClassifier
from staylens.ml.stacking import StackingClassifier
from staylens.ml.tuning import Search, grid_search
from staylens.operators.cleaning import ParsedLines
from staylens.operators.evaluation import RankedScores, with_decile
from staylens.operators.sampling import in_holdout, with_folds
from staylens.operators.selection import score_bands
from staylens.plans.cleaning import merge_export
from staylens.plans.evaluation import write_evaluation
from staylens.plans.model_choices import (
    BAND_SETTINGS,
    PARAM_GRIDS,
    MODELS_REQUIRING_SCALING,
    build_classifiers,
)
from staylens.plans.reports import write_report
from staylens.schema import CUSTOMER_COLUMNS, KEY, LABEL
from staylens.session import map_concurrently, ensure_min_partitions
from staylens.sources.customers import read_customers
from staylens.sources.models import load_model, save_model
from staylens.sources.tables import read_table, create_small_table, write_table
from staylens.storage import materialise, stage, temporary_tables, working_tables


def filter_complete_labelled(customers: DataFrame) -> DataFrame:
    """Return the customers usable for training and evaluation: complete records with a non-null label."""
    return customers.select(*CUSTOMER_COLUMNS).filter(
        is_complete() & col(LABEL).isNotNull()
    )


def split_train_holdout(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    labelled = filter_complete_labelled(customers)
    return labelled.filter(~in_holdout(KEY)), labelled.filter(in_holdout(KEY))


def build_training_matrix(train: DataFrame, *feature_models: FeatureModel) -> DataFrame:
    """Materialise each training row's key, label, ``fold`` and one vector per feature model, for reuse across fits."""
    featurised = PipelineModel(list(feature_models)).transform(
        ensure_min_partitions(with_folds(train, KEY, LABEL))
    )
    return stage(
        featurised.select(
            KEY, LABEL, "fold", *(model["output_col"] for model in feature_models)
        )
    )


def fit_ridge_model(train: DataFrame) -> PipelineModel:
    """Fit class-balanced ridge logistic regression on engineered features, a fast default that performs well."""
    return Pipeline(stages=[FeatureBuilder(), LogisticClassifier()]).fit(train)


def search_and_save(
    name: str,
    feature_model: FeatureModel,
    matrix: DataFrame,
    output: str,
    grid: Sequence[dict] | None = None,
) -> Search:
    """Run a grid search on a ``build_training_matrix`` result and write the outputs listed in ``tune_classifier``."""
    search = grid_search(
        build_classifiers()[name].using(features_col=feature_model["output_col"]),
        grid or PARAM_GRIDS[name],
        matrix,
    )
    save_model(PipelineModel([feature_model, search.model]), f"{output}/model")
    band_params = [
        param for param in BAND_SETTINGS[name] if param in search.results.columns
    ]
    tables = {
        "results": lambda: search.results,
        "bands": lambda: score_bands(search.results, band_params),
    }
    return search._replace(
        results=write_report(matrix.sparkSession, output, tables)["results"]
    )


def tune_classifier(
    spark: SparkSession,
    clean_csv: str,
    classifier: str,
    output: str,
    grid: list | None = None,
    one_line_records: bool = False,
) -> DataFrame:
    """Tune the hyperparameters of one classifier: logistic, neighbours, forest, boosted or leafwise.

    Writes the AUC per candidate and fold (``results``), its mean and 95% band by the two main hyperparameters
    (``bands``), and the feature model with the refitted best classifier (``model``). Returns the results.
    """
    train, _ = split_train_holdout(read_customers(spark, clean_csv, one_line_records))
    feature_model = FeatureBuilder(scale=classifier in MODELS_REQUIRING_SCALING).fit(
        train
    )
    return search_and_save(
        classifier,
        feature_model,
        build_training_matrix(train, feature_model),
        output,
        grid,
    ).results


def fit_stack(
    train: DataFrame, settings: Mapping[str, Mapping] | None = None
) -> PipelineModel:
    """Fit the feature model, the five base classifiers and the meta-learner, and return them as one pipeline."""
    feature_model = FeatureBuilder().fit(train)
    ensemble = StackingClassifier(build_classifiers(settings)).fit(
        build_training_matrix(train, feature_model)
    )
    return PipelineModel([feature_model, *ensemble.stages])


def train_stack(
    spark: SparkSession,
    clean_csv: str,
    output: str,
    settings: dict | None = None,
    one_line_records: bool = False,
) -> DataFrame:
    """Train the five base classifiers and their stacking ensemble with the given hyperparameters.

    Writes ``model``, ``holdout_scores`` and ``evaluation``, and returns each model's holdout scores.
    """
    train, holdout = split_train_holdout(
        read_customers(spark, clean_csv, one_line_records)
    )
    scores = _save_and_score(fit_stack(train, settings), holdout, output)
    write_evaluation(scores, f"{output}/evaluation")
    return scores


def tune_and_stack(
    spark: SparkSession,
    clean_csv: str,
    output: str,
    grids: dict | None = None,
    one_line_records: bool = False,
) -> DataFrame:
    """Tune all five classifiers, stack the best models and evaluate them on the holdout set.

    The saved pipeline has scaled and unscaled feature models, and each base classifier uses the one it was tuned on.
    ``grids`` overrides individual default grids with lists of parameter maps. Writes ``searches``, ``model``,
    ``importances``, ``holdout_scores`` and ``evaluation``, and returns each model's summary metrics.
    """
    train, holdout = split_train_holdout(
        read_customers(spark, clean_csv, one_line_records)
    )
    builders = [
        FeatureBuilder(),
        FeatureBuilder(scale=False, output_col="unscaled_features"),
    ]
    scaled, unscaled = map_concurrently(
        spark, lambda builder: builder.fit(train), builders
    )
    feature_models = {
        name: scaled if name in MODELS_REQUIRING_SCALING else unscaled
        for name in PARAM_GRIDS
    }
    matrix = build_training_matrix(train, scaled, unscaled)

    def run_search(name: str) -> Search:
        return search_and_save(
            name,
            feature_models[name],
            matrix,
            f"{output}/searches/{name}",
            (grids or {}).get(name),
        )

    searches = dict(zip(PARAM_GRIDS, map_concurrently(spark, run_search, PARAM_GRIDS)))
    best_models = {name: search.model for name, search in searches.items()}
    splits, gains = (
        split_table(spark, best_models[name]) for name in ("leafwise", "boosted")
    )
    write_table(
        importance_report(weight_table(spark, best_models["logistic"]), splits, gains),
        f"{output}/importances",
    )

    best_params = {
        name: search.best | {"features_col": feature_models[name]["output_col"]}
        for name, search in searches.items()
    }
    out_of_fold = {name: search.out_of_fold for name, search in searches.items()}
    ensemble = StackingClassifier(
        build_classifiers(best_params), fitted=best_models, out_of_fold=out_of_fold
    ).fit(matrix)
    scores = _save_and_score(
        PipelineModel([scaled, unscaled, *ensemble.stages]), holdout, output
    )
    return write_evaluation(scores, f"{output}/evaluation")


def refresh_model(
    spark: SparkSession, customers: str, export: str, model: str, output: str
) -> DataFrame:
    """Retrain on the customers merged with the latest export, and publish the better of the saved and new models.

    The new model reuses the saved feature model and fits ridge logistic regression. It is published only if its
    holdout AUC is strictly higher. Writes ``quarantine``, ``comparison`` and ``model``; returns the comparison.
    """
    saved_model = load_model(spark, model)
    feature_model = saved_model.stages[0]
    with temporary_tables(spark) as write_temp_table:
        train, holdout = split_train_holdout(
            write_temp_table(
                merge_export(spark, export, customers, f"{output}/quarantine")
            )
        )
        ridge = LogisticClassifier(features_col=feature_model["output_col"]).fit(
            feature_model.transform(ensure_min_partitions(train))
        )
        candidates = {
            "saved": saved_model,
            "refitted": PipelineModel([feature_model, ridge]),
        }

        def evaluate(name: str) -> tuple:
            scores = write_temp_table(
                candidates[name].transform(holdout).select("probability", LABEL)
            )
            scored_count, churned_count, auc = (
                RankedScores(scores, "probability", LABEL).auc().first()
            )
            return scored_count or 0, churned_count or 0, auc

        metrics = dict(zip(candidates, map_concurrently(spark, evaluate, candidates)))
    best_name = max(candidates, key=lambda name: metrics[name][-1] or 0.0)
    save_model(candidates[best_name], f"{output}/model")
    rows = [(name, *metrics[name], name == best_name) for name in candidates]
    schema = "model_name string, scored bigint, leavers bigint, auc double, is_published boolean"
    return write_table(create_small_table(spark, rows, schema), f"{output}/comparison")


def train_from_export(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Clean the raw billing export, train and save a ridge model, and compute its holdout gain and lift.

    Writes ``quarantine``, ``clean``, ``model``, ``holdout_scores`` and ``gain_and_lift``, and returns the
    holdout customers with their churn probability and risk decile.
    """
    parsed = ParsedLines(read_table(spark, export))
    cleaning_tables = {"quarantine": parsed.rejected, "clean": parsed.latest}
    train, holdout = split_train_holdout(
        write_report(spark, output, cleaning_tables)["clean"]
    )
    model = fit_ridge_model(train)
    save_model(model, f"{output}/model")
    scored = materialise(model.transform(holdout).select(KEY, LABEL, "probability"))
    tables = {
        "holdout_scores": lambda: with_decile(scored, "probability"),
        "gain_and_lift": lambda: RankedScores(
            scored, "probability", LABEL
        ).gain_and_lift(),
    }
    return write_report(spark, output, tables)["holdout_scores"]


def _save_and_score(
    ensemble: PipelineModel, holdout: DataFrame, output: str
) -> DataFrame:
    """Save and reload the model before scoring the holdout set, so the metrics reflect the model to be served."""
    save_model(ensemble, f"{output}/model")
    reloaded = load_model(holdout.sparkSession, f"{output}/model")
    with working_tables(holdout.sparkSession):
        scored = reloaded.transform(holdout).withColumnRenamed("probability", "stack")
        scores = scored.unpivot(
            [KEY, LABEL], [*PARAM_GRIDS, "stack"], "model_name", "probability"
        )
        return write_table(
            scores.select(KEY, "model_name", LABEL, "probability"),
            f"{output}/holdout_scores",
        )
