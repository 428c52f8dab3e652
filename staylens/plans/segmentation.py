"""Customer segmentation with k-means, and segment profiling."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staylens.functions.customer import is_complete
from staylens.ml.features import FeatureBuilder
from staylens.ml.kmeans import Clustering, KMeansModel, fit_clusterings
from staylens.operators.columns import melt
from staylens.operators.counts import cross_counts, value_counts
from staylens.operators.density import violin_stats
from staylens.operators.selection import mark_elbows
from staylens.plans.reports import write_report
from staylens.schema import (
    CATEGORICAL_COLUMNS,
    CUSTOMER_COLUMNS,
    FLAG_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
)
from staylens.session import ensure_min_partitions
from staylens.sources.customers import read_customers
from staylens.sources.tables import create_small_table, write_table
from staylens.storage import temporary_tables

SEGMENT_COUNTS = range(4, 27)


def with_clustering_features(customers: DataFrame) -> DataFrame:
    """Filter to complete records and add ``features``: standardised numeric columns, flags and one-hot categories."""
    complete = customers.filter(is_complete())
    return (
        FeatureBuilder(engineer=False)
        .fit(complete)
        .transform(ensure_min_partitions(complete))
    )


def loss_curve(spark: SparkSession, clusterings: Sequence[Clustering]) -> DataFrame:
    """Return the k-means loss for each k, with the elbow flagged."""
    losses = [
        (len(result.centres), int(result.members.sum()), result.loss)
        for result in clusterings
    ]
    curve = mark_elbows(
        create_small_table(spark, losses, "k int, customers bigint, loss double"),
        by=["customers"],
    )
    return curve.select("k", "customers", "loss", "curvature", "is_elbow")


def build_centroid_table(
    spark: SparkSession,
    feature_names: Sequence[str],
    centroids: np.ndarray,
    cluster_sizes: np.ndarray,
) -> DataFrame:
    """Return one row per segment and feature, with the centroid coordinate and the segment size."""
    rows = [
        (segment, name, coordinate, int(cluster_sizes[segment]))
        for segment, centroid in enumerate(centroids.tolist())
        for name, coordinate in zip(feature_names, centroid)
    ]
    return create_small_table(
        spark, rows, "segment int, feature string, centre double, members bigint"
    )


def segment_churn_counts(assignments: DataFrame) -> DataFrame:
    return cross_counts(assignments, ["segment", LABEL])


def segment_value_counts(assignments: DataFrame) -> DataFrame:
    return value_counts(
        assignments, [*CATEGORICAL_COLUMNS, *FLAG_COLUMNS], by=["segment"]
    )


def segment_violins(assignments: DataFrame) -> DataFrame:
    melted = melt(assignments, NUMERIC_COLUMNS, "DOUBLE", keep=["segment", LABEL])
    return violin_stats(melted, "value", ["column_name", "segment", LABEL])


def segment_customers(
    spark: SparkSession, clean_csv: str, output: str, one_line_records: bool = False
) -> DataFrame:
    """Select k by the elbow method, assign each complete customer record to a segment and profile the segments.

    Writes ``loss_curve``, ``assignments``, ``churn_counts``, ``value_counts`` and ``violins``.
    """
    customers = with_clustering_features(
        read_customers(spark, clean_csv, one_line_records)
    )
    clusterings = fit_clusterings(customers, SEGMENT_COUNTS)
    k = (
        write_table(loss_curve(spark, clusterings), f"{output}/loss_curve")
        .filter("is_elbow")
        .first()
        .k
    )
    best_model = KMeansModel(
        centres=clusterings[SEGMENT_COUNTS.index(k)].means.tolist()
    )
    with temporary_tables(spark) as write_temp_table:
        assignments = write_temp_table(
            best_model.transform(customers).select(*CUSTOMER_COLUMNS, "segment")
        )
        tables = {
            "assignments": lambda: assignments.selectExpr(
                KEY, LABEL, f"{k} AS k", "segment"
            ),
            "churn_counts": lambda: segment_churn_counts(assignments),
            "value_counts": lambda: segment_value_counts(assignments),
            "violins": lambda: segment_violins(assignments),
        }
        return write_report(spark, output, tables)["assignments"]
