"""Mini-batch k-means (Sculley, 2010) on a stream of customers."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.customer import is_complete
from staylens.plans.segmentation import build_centroid_table
from staylens.schema import CUSTOMER_SCHEMA
from staylens.sources.models import load_features
from staylens.storage import find_version, write_version
from staylens.streaming.runner import Pace, read_stream, start


def track_segments(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    progress: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Update a saved model's segment centroids from a customer stream, publishing them after each batch.

    Rows are assigned to their nearest centroid, and each centroid is the running mean of all rows ever assigned to it.
    """
    feature_model = load_features(spark, model)
    feature_names = feature_model.without_engineering().names

    def load_previous_state(batch_id: int) -> tuple[np.ndarray, np.ndarray]:
        centroids = np.array(feature_model["centres"])
        counts = np.zeros(len(feature_model["centres"]), np.int64)
        if batch_id:
            for row in spark.read.parquet(
                find_version(spark, output, batch_id - 1)
            ).collect():
                centroids[row.segment, feature_names.index(row.feature)] = row.centre
                counts[row.segment] = row.members
        return centroids, counts

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        centroids, counts = load_previous_state(batch_id)
        current_model = feature_model.using(
            centres=centroids.tolist(), output_col="point"
        )
        assigned_df = current_model.with_segments(batch_df.filter(is_complete()))
        sums = expr(
            f"array({', '.join(f'sum(point[{index}])' for index in range(len(feature_names)))})"
        )
        for segment, num_assigned, total in (
            assigned_df.groupBy("segment").agg(count("*"), sums).collect()
        ):
            centroids[segment] = (centroids[segment] * counts[segment] + total) / (
                counts[segment] + num_assigned
            )
            counts[segment] += num_assigned
        write_version(
            spark,
            output,
            batch_id,
            build_centroid_table(spark, feature_names, centroids, counts).write.parquet,
        )

    return start(
        read_stream(spark, source, CUSTOMER_SCHEMA, pace), write_batch, progress, pace
    )
