"""Elastic-net logistic regression using the proximal Newton method (Lee, Sun and Saunders, 2014).

Customer features are low-dimensional and strongly collinear. Gradient methods such as MLlib's need hundreds of
scans per fit on this data; Newton's method needs about six, and each scan is shared by all candidates and folds.
The Hessian is quadratic in the feature count, so very wide vectors fall back to MLlib in sparse form.
"""

import itertools
import warnings
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from staylens.functions.probability import sigmoid
from staylens.functions.sql import double, quoted
from staylens.functions.vectors import as_mllib_vector, feature_names, make_vector_udf
from staylens.ml.base import (
    NO_FOLD,
    Classifier,
    ClassifierModel,
    ConvergenceWarning,
    FoldScores,
    StageParam,
)
from staylens.ml.blocks import Block, Blocks
from staylens.ml.outline import TrainingSummary, summarise_training_data
from staylens.storage import materialise

INTERCEPT = "intercept"

_MAX_DENSE_FEATURES = 400
# A fit has converged when a step's predicted decrease is less than this fraction of the objective.
_TOLERANCE = 1e-10
_SPARSE_TOLERANCE = 1e-6


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class _Problem(NamedTuple):
    """Objective to minimise: weighted log loss excluding the held-out fold, plus ``l1`` |w| + ``l2`` w^2 / 2."""

    left_out: int
    class_weights: np.ndarray
    l1: float
    l2: float


def _compute_derivatives(
    block: Block, trials: list[tuple[_Problem, np.ndarray]]
) -> np.ndarray:
    """Return the block's loss, gradient and Hessian as one row per (problem, weights) pair. The intercept is last."""
    results = []
    for held_out_fold, fold_trials in itertools.groupby(
        trials, key=lambda trial: trial[0].left_out
    ):
        train_mask = block["fold"] != held_out_fold
        label = block["label"][train_mask]
        points = np.vstack([block["points"][train_mask].T, np.ones(len(label))]).copy()
        for problem, weights in fold_trials:
            row_weights = problem.class_weights.take(label)
            margin = weights @ points
            probability = logistic(margin)
            loss = row_weights @ np.logaddexp(0, np.where(label, -margin, margin))
            gradient = points @ (row_weights * (probability - label))
            scaled = points * np.sqrt(row_weights * probability * (1 - probability))
            results.append(
                np.concatenate([[loss], gradient, (scaled @ scaled.T).ravel()])
            )
    return np.array(results)


def _minimise_quadratic(
    hessian: np.ndarray, linear: np.ndarray, l1: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise w'Hw / 2 + linear'w + l1'|w| by feature-sign search (Lee et al., 2007). Return (w, converged)."""
    weights = initial_weights.copy()
    signs = np.sign(initial_weights)
    penalised = l1 > 0
    for _ in range(20 * len(initial_weights)):
        active = (signs != 0) | ~penalised
        target = np.zeros_like(weights)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], -(linear + l1 * signs)[active]
        )
        crossings = np.flatnonzero(penalised & (target * signs < 0))
        if crossings.size:
            step_sizes = weights[crossings] / (weights[crossings] - target[crossings])
            first_crossing = crossings[step_sizes.argmin()]
            weights += step_sizes.min() * (target - weights)
            weights[first_crossing] = signs[first_crossing] = 0
            continue
        weights = target
        gradient = hessian @ target + linear
        kkt_violation = np.where(active, 0, np.abs(gradient) - l1 * (1 + 1e-7))
        if kkt_violation.max() <= 0:
            return weights, True
        signs[kkt_violation.argmax()] = -np.sign(gradient[kkt_violation.argmax()])
    return weights, False


class _NewtonState:
    """Solver state for one problem. ``trial`` holds the next weights to evaluate, or the solution once converged."""

    def __init__(self, problem: _Problem, n_features: int):
        self.problem, self.is_done = problem, False
        penalised = np.append(np.ones(n_features), 0)
        self._l1 = problem.l1 * penalised
        self._l2 = problem.l2 * penalised
        self.trial = self._best = np.zeros(n_features + 1)
        self._objective = np.inf

    def advance(self, derivatives: np.ndarray) -> None:
        weights, size = self.trial, len(self.trial)
        objective = (
            derivatives[0] + self._l1 @ np.abs(weights) + self._l2 @ weights**2 / 2
        )
        if objective > self._objective:
            self.trial = (weights + self._best) / 2
            return
        self._best, self._objective = weights, objective
        gradient = derivatives[1 : size + 1] + self._l2 * weights
        hessian = derivatives[size + 1 :].reshape(size, size)
        # One-hot columns sum to one, so the Hessian is singular without L2. Damping does not change the solution.
        hessian = hessian + np.diag(self._l2 + 1e-11 * hessian.diagonal() + 1e-9)
        self.trial, is_minimum = _minimise_quadratic(
            hessian, gradient - hessian @ weights, self._l1, weights
        )
        predicted_decrease = gradient @ (weights - self.trial) + self._l1 @ (
            np.abs(weights) - np.abs(self.trial)
        )
        self.is_done = is_minimum and predicted_decrease <= _TOLERANCE * max(
            objective, 1
        )


def _solve(
    blocks: Blocks, problems: list[_Problem], n_features: int, max_passes: int
) -> list[tuple[np.ndarray, bool]]:
    """Solve all problems using shared scans and return (weights, converged) for each."""
    solvers = [_NewtonState(problem, n_features) for problem in problems]
    for _ in range(max_passes):
        active = [solver for solver in solvers if not solver.is_done]
        if not active:
            break
        trials = [(solver.problem, solver.trial) for solver in active]
        sums = blocks.reduce(
            lambda block: _compute_derivatives(block, trials),
            summary_bytes=8 * len(active) * n_features**2,
        )
        for solver, derivatives in zip(active, sums):
            solver.advance(derivatives)
    return [(solver.trial, solver.is_done) for solver in solvers]


def _solve_with_mllib(
    df: DataFrame, problems: list[_Problem], max_passes: int
) -> list[tuple[np.ndarray, bool]]:
    """Like ``_solve``, but use MLlib's quasi-Newton method, whose memory use is linear in the feature count."""
    assembler = VectorAssembler(inputCols=["points"], outputCol="features")
    sparse_df = materialise(
        assembler.transform(as_mllib_vector(df, "points")).select(
            "features", "label", "fold"
        )
    )

    def solve(problem: _Problem) -> tuple[np.ndarray, bool]:
        negative_weight, positive_weight = map(double, problem.class_weights)
        train_df = sparse_df.filter(col("fold") != problem.left_out).selectExpr(
            "features",
            "double(label) AS label",
            f"IF(label, {positive_weight}, {negative_weight}) AS weight",
        )
        model = LogisticRegression(
            regParam=1 / train_df.agg(F.sum("weight")).first()[0],
            elasticNetParam=problem.l1,
            standardization=False,
            weightCol="weight",
            maxIter=max_passes,
            tol=_SPARSE_TOLERANCE,
        ).fit(train_df)
        return (
            np.append(model.coefficients.toArray(), model.intercept),
            model.summary.totalIterations < max_passes,
        )

    return list(map(solve, problems))


class LogisticModel(ClassifierModel):
    names = StageParam([], "names of the features")
    weights = StageParam([], "log odds per unit of each feature")
    intercept = StageParam(0.0, "log odds when all features are zero")
    training_rows = StageParam(0, "number of rows that the model was fitted on")

    def terms(self) -> list[tuple[str, float]]:
        """Return a (name, weight) pair for each feature, followed by the intercept."""
        return [
            *zip(self["names"], self["weights"], strict=True),
            (INTERCEPT, self["intercept"]),
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        vector = quoted(self["features_col"])
        products = [
            f"{double(weight)} * {vector}[{index}]"
            for index, weight in enumerate(self["weights"])
        ]
        if len(products) > _MAX_DENSE_FEATURES:
            terms = f"zip_with(array({', '.join(map(double, self['weights']))}), {vector}, (_w, _x) -> _w * _x)"
            products = [f"aggregate({terms}, 0D, (_sum, _term) -> _sum + _term)"]
        log_odds = expr(" + ".join([double(self["intercept"]), *products]))
        return df.withColumn(self["probability_col"], sigmoid(log_odds))


class LogisticClassifier(Classifier):
    """Minimises ``c`` times the summed, class-weighted log loss plus an elastic-net penalty on the raw weights."""

    c = StageParam(1.0, "weight of the loss against the penalty")
    l1_ratio = StageParam(
        0.0, "share of the penalty on absolute weights: 0 is ridge and 1 is lasso"
    )
    weighting = StageParam("balanced", "class weights: balanced, ratio or none")
    most_passes = StageParam(
        500, "steps after which an unsettled fit ends with a warning"
    )

    def _fit_all(self, df: DataFrame) -> LogisticModel:
        fitted_weights, row_count = self._fit_many(df, [self], [NO_FOLD])
        *weights, intercept = fitted_weights[0, 0].tolist()
        names = feature_names(df, self["features_col"])
        return LogisticModel(
            names=names, weights=weights, intercept=intercept, training_rows=row_count
        )

    def _score_folds(
        self,
        df: DataFrame,
        held_out_df: DataFrame,
        candidates: list[Self],
        folds: list[int],
    ) -> FoldScores:
        fitted_weights, _ = self._fit_many(df, candidates, folds)

        def logistic_scores(points: np.ndarray, row_folds: np.ndarray) -> np.ndarray:
            margins = np.empty((len(points), fitted_weights.shape[1]))
            for fold, weights in zip(folds, fitted_weights):
                # Unlike a matrix product, einsum scores identical rows identically regardless of batch position.
                products = np.einsum(
                    "rf,cf->rc", points[row_folds == fold], weights[:, :-1]
                )
                margins[row_folds == fold] = products + weights[:, -1]
            return logistic(margins)

        score_udf = make_vector_udf(logistic_scores, returns_vector=True)
        return FoldScores.within(
            held_out_df.withColumn("scores", score_udf(self["features_col"], "fold"))
        )

    def _fit_many(
        self, df: DataFrame, candidates: list[Self], held_out_folds: list[int]
    ) -> tuple[np.ndarray, int]:
        """Return the fitted weights, indexed by (held-out fold, candidate, feature), and the row count."""
        train_df = df.select(*self._training_columns())
        is_wide = len(feature_names(df, self["features_col"])) > _MAX_DENSE_FEATURES
        with Blocks.of(
            train_df.withColumn("points", lit([0.0])) if is_wide else train_df
        ) as blocks:
            summary = summarise_training_data(blocks, 1, held_out_folds)
            problems = [
                candidate._problem(summary, fold)
                for fold in held_out_folds
                for candidate in candidates
            ]
            if is_wide:
                solutions = _solve_with_mllib(train_df, problems, self["most_passes"])
            else:
                solutions = _solve(
                    blocks, problems, summary.sample.shape[1], self["most_passes"]
                )
        weights, converged = zip(*solutions)
        if unconverged_count := converged.count(False):
            message = f"{unconverged_count} logistic fits have not converged in {self['most_passes']} passes."
            warnings.warn(message, ConvergenceWarning, 2)
        return (
            np.reshape(weights, (len(held_out_folds), len(candidates), -1)),
            summary.rows,
        )

    def _problem(self, summary: TrainingSummary, held_out_fold: int) -> _Problem:
        class_weights = self["c"] * summary.class_weights(
            held_out_fold, self["weighting"]
        )
        return _Problem(
            held_out_fold, class_weights, l1=self["l1_ratio"], l2=1 - self["l1_ratio"]
        )
