"""Assertion helpers, synthetic training data and brute-force reference implementations."""

import hashlib
import math
import os
from contextlib import suppress
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staylens.functions.vectors import with_feature_names, to_vectors
from staylens.schema import (
    ADDON_COLUMNS,
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
)
from staylens.storage import materialise


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: list[tuple] | DataFrame, expected: list[tuple] | DataFrame
) -> None:
    """Assert that the rows match in any order, comparing floats to about nine significant digits."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-13)
        return left == right

    actual, expected = (
        collect_tuples(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"


def auc(scores, labels) -> float:
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)


def load_complete_subscribers(folder: str) -> pd.DataFrame:
    pdf = (
        pd.read_parquet(f"{folder}/subscribers.parquet")
        .dropna(subset=list(ATTRIBUTES))
        .set_index(KEY)
        .sort_index()
    )
    hash_buckets = [
        int(hashlib.md5(f"{key}:1337".encode()).hexdigest()[:8], 16) % 100
        for key in pdf.index
    ]
    return pdf.assign(is_holdout=np.array(hash_buckets) < 20)


def load_train_holdout(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = load_complete_subscribers(folder).dropna(subset=[LABEL]).astype({LABEL: bool})
    train_pdf = pdf[~pdf.is_holdout]
    return (
        train_pdf.assign(fold=train_pdf.groupby(LABEL).cumcount() % 5),
        pdf[pdf.is_holdout],
    )


def reference_encode_features(
    pdf: pd.DataFrame, train_pdf: pd.DataFrame, scale: bool = True
) -> pd.DataFrame:
    numeric = pdf[list(NUMERIC_COLUMNS)].astype(float)
    train_numeric = train_pdf[list(NUMERIC_COLUMNS)].astype(float)
    one_hot = {
        f"{name}_{level}": pdf[name] == level
        for name in CATEGORICAL_COLUMNS
        for level in sorted(set(train_pdf[name]))
    }
    if scale:
        numeric = (numeric - train_numeric.mean()) / train_numeric.std(ddof=0)
    parts = [numeric, pdf[list(FLAG_COLUMNS)], pd.DataFrame(one_hot)]
    return pd.concat(parts, axis=1).astype(float)


def load_saved_centroids(folder: str) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{folder}/model_inputs.parquet")
        .set_index("feature")
        .filter(like="centre_")
        .T
    )


def apply_saved_features(pdf: pd.DataFrame, folder: str) -> pd.DataFrame:
    model_inputs = pd.read_parquet(f"{folder}/model_inputs.parquet").set_index(
        "feature"
    )
    unscaled = reference_encode_features(pdf, pdf, scale=False).reindex(
        columns=model_inputs.index, fill_value=0.0
    )
    scaled = (unscaled - model_inputs["mean"]) / model_inputs.deviation
    centroid_distances = {
        f"distance_{i}": distance
        for i, distance in enumerate(distances(scaled, load_saved_centroids(folder)).T)
    }
    return scaled.assign(
        addon_count=pdf[list(ADDON_COLUMNS)].sum(axis=1), **centroid_distances
    ).astype(float)


def distances(points, other_points) -> np.ndarray:
    other_points = np.asarray(other_points)
    return np.array(
        [
            np.sqrt(np.square(other_points - point).sum(axis=1))
            for point in np.asarray(points)
        ]
    )


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray, num_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    centroids = centroids.copy()
    for _ in range(num_iterations):
        assignments = distances(centroids, points).argmin(axis=0)
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids, assignments


def best_kmeans_loss(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares from several randomly initialised k-means runs."""
    initialisations = (
        np.random.default_rng(seed).choice(np.unique(points, axis=0), k, replace=False)
        for seed in range(4)
    )
    return min(
        np.square(
            distances(run_lloyd(points, centroids, 60)[0], points).min(axis=0)
        ).sum()
        for centroids in initialisations
    )


def make_synthetic_points(
    num_rows: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate numeric, binary, constant and collinear features, with labels that depend on a subset of them."""
    rng = np.random.default_rng(seed)
    numeric = rng.normal(size=(num_rows, 3)).round(1)
    flags = (rng.random((num_rows, 7)) < 0.4).astype(float)
    points = np.column_stack([numeric, flags, np.ones(num_rows), 1 - flags[:, 0]])
    log_odds = (
        1.5 * numeric[:, 0] - numeric[:, 1] + 1.5 * flags[:, 0] * flags[:, 6] - 1.5
    )
    return points, rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))


def make_training_df(
    spark: SparkSession, points: np.ndarray, labels: np.ndarray, partitions: int = 3
) -> DataFrame:
    """Build a training DataFrame keyed by row index and split into three folds."""
    row_ids = np.arange(len(points))
    folds = (row_ids % 3).astype(np.int32)
    table = pa.table(
        {KEY: row_ids, LABEL: labels, "fold": folds, "features": to_vectors(points)}
    )
    df = spark.createDataFrame(table).repartition(partitions)
    names = [f"f{i}" for i in range(points.shape[1])]
    return materialise(
        df.withColumn("features", with_feature_names(df.features, "features", names))
    )


def collect_column_by_key(df: DataFrame, column: str) -> np.ndarray:
    return np.array(
        [value for _, value in sorted(collect_tuples(df.select(KEY, column)))]
    )


def folder_size_bytes(folder: str) -> int:
    """Return the total size of the files under a local folder, skipping any deleted during the walk."""
    total = 0
    for parent, _, names in os.walk(folder.removeprefix("file:")):
        for name in names:
            with suppress(FileNotFoundError):
                total += os.path.getsize(os.path.join(parent, name))
    return total
