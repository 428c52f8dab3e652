"""Customer segmentation using newly fitted or saved k-means centroids."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staylens.functions.customer import is_complete
from staylens.ml.kmeans import KMeans, fit_clusterings, refine_centres
from staylens.plans import segmentation
from staylens.queries.inputs import subscribers, subscribers_as_csv
from staylens.schema import KEY, LABEL, NUMERIC_COLUMNS
from staylens.sources.models import load_features
from staylens.storage import materialise, scratch_folder


def segment_subscribers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each complete customer record to a segment, with k selected by the elbow method."""
    return segmentation.segment_customers(
        spark, subscribers_as_csv(spark, sf_dir), scratch_folder(spark)
    )


def kmeans_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit k-means (k=8) and return each complete customer record's segment and distance to its centroid."""
    customers = segmentation.with_clustering_features(subscribers(spark, sf_dir))
    return (
        KMeans().fit(customers).transform(customers).select(KEY, "segment", "distance")
    )


def segment_count_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the k-means loss for k from 4 to 26, with the elbow flagged."""
    customers = segmentation.with_clustering_features(subscribers(spark, sf_dir))
    return segmentation.loss_curve(
        spark, fit_clusterings(customers, segmentation.SEGMENT_COUNTS)
    )


def centre_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each complete customer record's nearest saved centroid and its distance to every centroid."""
    feature_model = load_features(spark, sf_dir)
    distance_exprs = (
        f"distances[{i}] AS distance_{i}" for i in range(len(feature_model["centres"]))
    )
    assignments = feature_model.with_segments(
        subscribers(spark, sf_dir).filter(is_complete())
    )
    return assignments.selectExpr(KEY, "segment", *distance_exprs)


def refine_saved_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine the saved centroids with up to 20 Lloyd iterations on the current customers, preserving segment IDs."""
    feature_model = load_features(spark, sf_dir)
    base_feature_model = feature_model.without_engineering()
    refined = refine_centres(
        base_feature_model.transform(subscribers(spark, sf_dir)),
        np.array(feature_model["centres"]),
        passes=20,
    )
    return segmentation.build_centroid_table(
        spark, base_feature_model.names, refined.means, refined.members
    )


def segment_churn_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count churned and retained customers in each saved segment."""
    return segmentation.segment_churn_counts(_assign_saved_segments(spark, sf_dir))


def segment_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return value counts for each categorical and flag column by saved segment."""
    return segmentation.segment_value_counts(_assign_saved_segments(spark, sf_dir))


def segment_violins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the density and quartiles of each numeric column by saved segment and churn label."""
    assignments = _assign_saved_segments(spark, sf_dir).select(
        "segment", LABEL, *NUMERIC_COLUMNS
    )
    return segmentation.segment_violins(materialise(assignments))


def _assign_saved_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_features(spark, sf_dir).with_segments(
        subscribers(spark, sf_dir).filter(is_complete())
    )
