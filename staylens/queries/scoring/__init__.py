"""Inference with the saved models on customers and scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.probability import predict_churn
from staylens.operators.columns import melt
from staylens.queries.inputs import subscribers
from staylens.schema import CATEGORICAL_COLUMNS, KEY
from staylens.session import ensure_min_partitions
from staylens.sources.models import load_features, load_model, read_tree_table
from staylens.sources.tables import load, table_path, write_table
from staylens.storage import scratch_folder


def score_saved_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's log odds, churn probability and prediction from the saved boosted trees."""
    feature_model = load_features(spark, sf_dir)
    tree_model = read_tree_table(spark, sf_dir, feature_model.names).using(
        margin_col="margin"
    )
    scored = tree_model.transform(
        feature_model.transform(ensure_min_partitions(subscribers(spark, sf_dir)))
    )
    predictions = scored.select(
        KEY, "margin", "probability", predict_churn("probability").alias("churn_result")
    )
    return predictions.withColumnRenamed("probability", "churn_probability")
