"""Model persistence: Spark ML folders, and the flat tables used to exchange models with other markets."""

from functools import partial
from operator import call

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, Row, SparkSession

from staylens.ml.base import save_metadata
from staylens.ml.boosting import BoostedTreesModel
from staylens.ml.features import Feature, FeatureModel
from staylens.ml.logistic import INTERCEPT, LogisticModel
from staylens.schema import (
    ADDON_COLUMNS,
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
)
from staylens.session import map_concurrently
from staylens.sources.tables import load, table_path
from staylens.storage import resolve_current_version, exists, publish

# Model tables are collected and sent to tasks as constants. This limit far exceeds any real model
# and guards against an incorrect path.
MAX_MODEL_ROWS = 1_000_000


def save_model(model: Transformer, folder: str) -> None:
    """Publish a fitted model as a new version without affecting streams that serve the previous one.

    Each version is a folder compatible with ``PipelineModel.load``. Stages are saved concurrently.
    """
    spark = SparkSession.active()
    pipeline = model if isinstance(model, PipelineModel) else PipelineModel([model])

    def write_pipeline(path: str) -> None:
        param_map = {
            "stageUids": [stage.uid for stage in pipeline.stages],
            "language": "Python",
        }
        stages_with_paths = zip(pipeline.stages, _stage_paths(path, param_map))
        map_concurrently(
            spark,
            call,
            [
                partial(stage.save, stage_path)
                for stage, stage_path in stages_with_paths
            ],
        )
        save_metadata(spark, pipeline, path, param_map)

    publish(spark, folder, write_pipeline)


def load_model(spark: SparkSession, location: str) -> PipelineModel:
    """Load a feature transformer and its classifier from ``save_model`` output or a folder of model tables."""
    path = resolve_current_version(spark, location)
    if exists(spark, f"{path}/metadata"):
        stages = _stage_paths(
            path, DefaultParamsReader.loadMetadata(path, spark)["paramMap"]
        )
        return PipelineModel(
            map_concurrently(
                spark, partial(DefaultParamsReader.loadParamsInstance, sc=spark), stages
            )
        )
    feature_model = load_features(spark, location)
    return PipelineModel(
        [feature_model, read_weight_table(spark, path, feature_model.names)]
    )


def load_features(spark: SparkSession, location: str) -> FeatureModel:
    """Return the feature transformer of a saved model."""
    path = resolve_current_version(spark, location)
    if exists(spark, f"{path}/metadata"):
        return load_model(spark, path).stages[0]
    if not exists(spark, table_path(path, "model_inputs")):
        raise FileNotFoundError(f"There is no saved model at {location}.")
    return read_feature_table(spark, path)


def read_feature_table(spark: SparkSession, folder: str) -> FeatureModel:
    """Load the transformer from ``model_inputs``: each feature's mean, standard deviation and centroid coordinates."""
    inputs_df = load(spark, folder, "model_inputs")
    column_order = [*NUMERIC_COLUMNS, *FLAG_COLUMNS, *CATEGORICAL_COLUMNS]
    entries = sorted(
        ((_feature_from_row(row), row) for row in _collect_model_rows(inputs_df)),
        key=lambda entry: (column_order.index(entry[0].column), entry[0].name),
    )
    centroid_columns = [
        f"centre_{i}"
        for i in range(sum(name.startswith("centre_") for name in inputs_df.columns))
    ]
    return FeatureModel(
        base=[feature for feature, _ in entries],
        counted=list(ADDON_COLUMNS),
        centres=[[row[column] for _, row in entries] for column in centroid_columns],
    )


def read_weight_table(
    spark: SparkSession, folder: str, names: list[str]
) -> LogisticModel:
    """Load the logistic regression model from ``model_weights``. ``names`` gives the feature vector order."""
    weights = dict(
        _collect_model_rows(
            load(spark, folder, "model_weights").select("feature", "weight")
        )
    )
    if unmatched := set(weights) ^ {*names, INTERCEPT}:
        raise ValueError(
            f"The weights and the feature transform disagree on {sorted(unmatched)}."
        )
    return LogisticModel(
        names=names,
        weights=[weights[name] for name in names],
        intercept=weights[INTERCEPT],
    )


def read_tree_table(
    spark: SparkSession, folder: str, names: list[str]
) -> BoostedTreesModel:
    """Load the boosted trees model from ``model_trees``. ``names`` gives the feature vector order."""
    nodes = {
        row.node_id: row
        for row in _collect_model_rows(load(spark, folder, "model_trees"))
    }
    trees = []
    for root in sorted(
        (node for node in nodes.values() if node.is_root), key=lambda node: node.tree_no
    ):
        queue, tree = [root], []
        for node in queue:
            if node.is_leaf:
                tree.append((0, 0.0, 0, node.leaf_value, 0.0))
            else:
                tree.append(
                    (
                        names.index(node.feature),
                        node.threshold,
                        len(queue),
                        0.0,
                        node.gain,
                    )
                )
                queue += [nodes.pop(node.left_id), nodes.pop(node.right_id)]
        trees.append(tree)
    return BoostedTreesModel(names=names, trees=trees)


def _stage_paths(path: str, param_map: dict) -> list[str]:
    uids = param_map["stageUids"]
    get_stage_path = partial(
        PipelineSharedReadWrite.getStagePath,
        numStages=len(uids),
        stagesDir=f"{path}/stages",
    )
    return [get_stage_path(uid, index) for index, uid in enumerate(uids)]


def _feature_from_row(row: Row) -> Feature:
    if row.feature in ATTRIBUTES:
        return Feature(row.feature, None, row.mean, row.deviation)
    for column in CATEGORICAL_COLUMNS:
        if row.feature.startswith(f"{column}_"):
            return Feature(
                column, row.feature.removeprefix(f"{column}_"), row.mean, row.deviation
            )
    raise ValueError(
        f"The saved feature {row.feature!r} belongs to no customer attribute."
    )


def _collect_model_rows(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_MODEL_ROWS + 1)
    if not 0 < len(rows) <= MAX_MODEL_ROWS:
        raise ValueError(
            f"A model table must have between 1 and {MAX_MODEL_ROWS} rows."
        )
    return rows
