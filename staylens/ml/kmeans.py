"""K-means clustering using Lloyd's algorithm.

One scan updates any number of clusterings, so a sweep over k costs about as many scans as a single fit.
Unlike MLlib's k-means, it supports warm starts from given centres, which keeps segment IDs stable.
"""

import warnings
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, expr, lit, xxhash64

from staylens.functions.vectors import centre_distances, drop_null_vectors
from staylens.ml.base import ConvergenceWarning, StageParam, Stage
from staylens.ml.blocks import Blocks
from staylens.ml.draws import uniform
from staylens.ml.outline import summarise_training_data
from staylens.schema import KEY, SEED

SEGMENTS = 8
# A fit has converged when updating the centres would reduce the loss by less than this fraction.
TOLERANCE = 1e-4
MAX_PASSES = 100

_TYPICAL_ROWS = 256
_SEEDING_ROWS = 2048
_SEEDING_RESTARTS = 3
_SEEDING_STEPS = 10
_MAX_SQUARABLE_VALUE = 1e150


class Clustering(NamedTuple):
    """Result of assigning rows to ``centres``: the sum of squared distances and each cluster's size and mean."""

    centres: np.ndarray
    loss: float
    members: np.ndarray
    means: np.ndarray

    @classmethod
    def from_sums(cls, centres: np.ndarray, sums: np.ndarray) -> "Clustering":
        sizes = sums[:, 0]
        means = np.divide(
            sums[:, 2:], sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        return cls(centres, float(sums[:, 1].sum()), sizes.astype(np.int64), means)

    def is_settled(self, tolerance: float) -> bool:
        return (
            self.members @ np.square(self.means - self.centres).sum(axis=1)
            <= tolerance * self.loss
        )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, subtracting the centres' mean for precision."""
    origin = centres.mean(axis=0)
    points = points - origin
    centres = centres - origin
    sq_distances = points @ (-2 * centres.T)
    sq_distances += np.square(centres).sum(axis=1)
    sq_distances += np.einsum("ij,ij->i", points, points)[:, None]
    return np.maximum(sq_distances, 0, out=sq_distances)


def _cluster_sums(
    points: np.ndarray, centre_sets: list[np.ndarray], weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Sum the weights, losses and coordinates of the points assigned to each centre in each set."""
    origin = points.mean(axis=0)
    centred = points - origin
    sq_norms = np.einsum("ij,ij->i", centred, centred)
    row_indices, results = np.arange(len(points)), []
    for centres in centre_sets:
        partial_sq_distances = centred @ (-2 * (centres - origin).T)
        partial_sq_distances += np.square(centres - origin).sum(axis=1)
        nearest = partial_sq_distances.argmin(axis=1)
        losses = np.maximum(partial_sq_distances[row_indices, nearest] + sq_norms, 0)
        membership = np.zeros((len(centres), len(points)))
        membership[nearest, row_indices] = weights
        results.append(
            np.column_stack(
                [membership.sum(axis=1), membership @ losses, membership @ points]
            )
        )
    return np.vstack(results)


def initialise_centres(
    sample: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    restarts: int = _SEEDING_RESTARTS,
) -> np.ndarray:
    """Choose initial centres from a small weighted sample, which avoids most full-table scans.

    Uses greedy k-means++ (Arthur and Vassilvitskii, 2007), followed by a few Lloyd iterations.
    """
    rng = np.random.default_rng([seed, k])
    centred = sample - sample.mean(axis=0)
    sq_norms = np.square(centred).sum(axis=1)

    def initialise_once() -> Clustering:
        centre_indices = []
        min_sq_dists = np.inf
        cum_weights = np.cumsum(weights)
        for _ in range(k):
            trials = np.searchsorted(
                cum_weights, rng.random(2 + int(np.log(k))) * cum_weights[-1]
            )
            sq_dists = np.clip(
                sq_norms[trials, None] + sq_norms - 2 * centred[trials] @ centred.T,
                0,
                min_sq_dists,
            )
            best = (sq_dists @ weights).argmin()
            centre_indices.append(trials[best])
            min_sq_dists = sq_dists[best]
            cum_weights = np.cumsum(weights * min_sq_dists)
        centres = sample[centre_indices]
        for _ in range(_SEEDING_STEPS):
            clustering = Clustering.from_sums(
                centres, _cluster_sums(sample, [centres], weights)
            )
            centres = clustering.means
        return clustering

    return min(
        (initialise_once() for _ in range(restarts)),
        key=lambda clustering: clustering.loss,
    ).means


def _build_coreset(blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
    """Build a weighted sample that approximates the dataset (Bachem, Lucic and Krause, Lightweight Coresets, 2018).

    Rows far from the mean are oversampled. Uniform sampling would miss rare outliers that can dominate the loss.
    """
    pilot_sample = summarise_training_data(blocks, _TYPICAL_ROWS).sample
    mean = pilot_sample.mean(axis=0)
    total_variance = pilot_sample.var(axis=0).sum() or 1.0

    def importance(points: np.ndarray) -> np.ndarray:
        return 1 + np.square(points - mean).sum(axis=1) / total_variance

    summary = summarise_training_data(
        blocks,
        _SEEDING_ROWS,
        lots=lambda block: uniform(block["lot"], 0) / importance(block["points"]),
    )
    sampling_threshold = summary.lots[-1] if summary.rows > _SEEDING_ROWS else np.inf
    return summary.sample, np.maximum(
        1, 1 / (sampling_threshold * importance(summary.sample))
    )


def run_lloyd(
    blocks: Blocks, initial_centres: Sequence[np.ndarray], passes: int, tolerance: float
) -> list[Clustering]:
    """Run Lloyd's algorithm on all sets of initial centres at once and return the final clustering for each."""
    results, active = {}, dict(enumerate(initial_centres))
    for _ in range(passes):
        if not active:
            break
        centre_sets = list(active.values())
        sums = blocks.reduce(lambda block: _cluster_sums(block["points"], centre_sets))
        sums_by_set = np.split(
            sums, np.cumsum([len(centres) for centres in centre_sets])[:-1]
        )
        results.update(zip(active, map(Clustering.from_sums, centre_sets, sums_by_set)))
        active = {
            index: results[index].means
            for index in active
            if not results[index].is_settled(tolerance)
        }
    return list(results.values())


def fit_clusterings(
    df: DataFrame,
    k_values: Sequence[int],
    features_col: str = "features",
    key_col: str = KEY,
    seed: int = SEED,
    max_passes: int = MAX_PASSES,
) -> list[Clustering]:
    """Cluster the non-null vectors for each k. Warn if any fit does not converge within ``max_passes``."""
    points_df = df.select(
        col(features_col).alias("points"), xxhash64(key_col, lit(seed)).alias("lot")
    )
    with Blocks.of(drop_null_vectors(points_df, "points")) as blocks:
        sample, weights = _build_coreset(blocks)
        if not (max_abs := np.abs(sample).max()) < _MAX_SQUARABLE_VALUE:
            raise ValueError(
                f"A feature value of {max_abs:g} is too large to cluster; standardise the numbers first."
            )
        fitted = run_lloyd(
            blocks,
            [initialise_centres(sample, weights, k, seed) for k in k_values],
            max_passes,
            TOLERANCE,
        )
    if unconverged := [
        k
        for k, clustering in zip(k_values, fitted)
        if not clustering.is_settled(TOLERANCE)
    ]:
        warnings.warn(
            f"K-means has not converged in {max_passes} passes for k in {unconverged}.",
            ConvergenceWarning,
            2,
        )
    return fitted


def refine_centres(
    df: DataFrame, centres: np.ndarray, passes: int, features_col: str = "features"
) -> Clustering:
    """Run Lloyd's algorithm from the given centres. Centres of empty clusters are left unchanged."""
    with Blocks.of(
        drop_null_vectors(df, features_col).select(col(features_col).alias("points"))
    ) as blocks:
        if not blocks.frame.count():
            return Clustering(centres, 0.0, np.zeros(len(centres), np.int64), centres)
        return run_lloyd(blocks, [centres], passes, tolerance=0)[0]


class KMeansModel(Stage, Model):
    """Adds each row's ``distances`` to all centres, its nearest ``segment`` and the ``distance`` to that centre."""

    features_col = StageParam("features", "column of feature vectors")
    centres = StageParam([], "coordinates of each centre")

    def _transform(self, df: DataFrame) -> DataFrame:
        distances = centre_distances(self["features_col"], np.array(self["centres"]))
        return df.withColumn("distances", distances).withColumns(
            {
                "segment": expr(
                    "int(array_position(distances, array_min(distances)) - 1)"
                ),
                "distance": array_min("distances"),
            }
        )


class KMeans(Stage, Estimator):
    """Estimator that clusters rows into ``k`` segments."""

    features_col = StageParam("features", "column of feature vectors")
    key_col = StageParam(KEY, "unique column from which the seeding sample is drawn")
    k = StageParam(SEGMENTS, "number of centres")
    seed = StageParam(SEED, "seed of the first centres")
    most_passes = StageParam(
        MAX_PASSES, "scans after which an unsettled fit ends with a warning"
    )

    def _fit(self, df: DataFrame) -> KMeansModel:
        params = (
            self[name] for name in ("features_col", "key_col", "seed", "most_passes")
        )
        (fitted,) = fit_clusterings(df, [self["k"]], *params)
        return KMeansModel(
            features_col=self["features_col"], centres=fitted.means.tolist()
        )
