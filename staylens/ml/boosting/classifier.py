"""Gradient-boosted trees with logistic loss, limited by depth or by leaf count.

MLlib's boosting is first-order and supports neither a leaf limit nor a minimum Hessian sum, so it cannot fit these
models. Rows are binned once to one byte per feature, and trees are grown from histograms of those bins.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import Self

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, transform

from staylens.functions.probability import sigmoid
from staylens.functions.vectors import feature_names, make_vector_udf
from staylens.ml.base import (
    NO_FOLD,
    Classifier,
    ClassifierModel,
    FoldScores,
    StageParam,
)
from staylens.ml.bins import learn_bins
from staylens.ml.blocks import Blocks
from staylens.ml.boosting.histograms import BoostingFit, HistogramLayout, RowBitsets
from staylens.ml.boosting.scans import Ensemble, fit_ensembles
from staylens.ml.logistic import logistic
from staylens.ml.outline import summarise_training_data
from staylens.ml.trees import take_unchecked
from staylens.session import ensure_min_partitions
from staylens.storage import materialise

# During a hyperparameter search, ensembles are broadcast in batches of roughly this size.
_LOT_BYTES = 128 << 20


def _staged_margins(ensemble: Ensemble, bitsets: RowBitsets) -> Iterator[np.ndarray]:
    """Yield the rows' log odds before the first tree and after each tree."""
    margin = np.zeros(bitsets.count)
    yield margin
    for tree in ensemble:
        feature, threshold, left, value, _ = tree.T
        split_nodes = left.nonzero()[0]
        fields = (
            split_nodes,
            feature[split_nodes].astype(int),
            threshold[split_nodes],
            left[split_nodes].astype(int),
        )
        leaves = bitsets.parted(zip(*(field.tolist() for field in fields)))
        margin = margin + take_unchecked(
            value.take(list(leaves)), bitsets.places([*leaves.values()])
        )
        yield margin


def _staged_scores(
    broadcast_ensembles: Broadcast, stages: list[tuple[int, int]]
) -> Callable[..., Column]:
    """Build a UDF of features and fold that returns one score per (ensemble index, tree count) in ``stages``."""
    columns_by_stage = {}
    for column, stage in enumerate(stages):
        columns_by_stage.setdefault(stage, []).append(column)

    def score_fold(fold_id: int, features: np.ndarray) -> np.ndarray:
        bitsets = RowBitsets(features.T.copy())
        scores = np.empty((len(stages), len(features)))
        for ensemble_index, ensemble in broadcast_ensembles.value[fold_id].items():
            for num_trees, margin in enumerate(_staged_margins(ensemble, bitsets)):
                if (ensemble_index, num_trees) in columns_by_stage:
                    scores[columns_by_stage[ensemble_index, num_trees]] = logistic(
                        margin
                    )
        return scores.T

    def boosted_scores(features: np.ndarray, fold: np.ndarray) -> np.ndarray:
        scores = np.empty((len(features), len(stages)))
        for fold_id in np.unique(fold):
            scores[fold == fold_id] = score_fold(fold_id, features[fold == fold_id])
        return scores

    return make_vector_udf(boosted_scores, returns_vector=True)


class BoostedTreesModel(ClassifierModel):
    names = StageParam([], "names of the features")
    trees = StageParam(
        [],
        "each tree's nodes as feature, threshold, left child (0 for a leaf), value and gain",
    )
    margin_col = StageParam(None, "column for the summed log odds, if they are wanted")

    def splits(self) -> list[tuple[str, float]]:
        """Return the feature name and gain of every split."""
        nodes = itertools.chain(*self["trees"])
        return [
            (self["names"][int(feature)], gain)
            for feature, _, left, _, gain in nodes
            if left
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        ensemble = [np.array(tree, float) for tree in self["trees"]]

        def tree_margin(features: np.ndarray) -> np.ndarray:
            *_, margin = _staged_margins(ensemble, RowBitsets(features.T.copy()))
            return margin

        margin_col = self["margin_col"] or "_margin"
        margin_df = df.withColumn(
            margin_col,
            make_vector_udf(tree_margin, returns_vector=False)(self["features_col"]),
        )
        return margin_df.withColumn(
            self["probability_col"], sigmoid(col(margin_col))
        ).drop("_margin")


class BoostedTreesClassifier(Classifier):
    """Depth-limited gradient-boosted trees with row and column subsampling."""

    rounds = StageParam(20, "number of trees")
    learning_rate = StageParam(0.3, "share of its best value that each leaf gets")
    max_depth = StageParam(3, "most splits on a path, or None")
    leaves = StageParam(None, "most leaves of a tree, or None")
    min_child_weight = StageParam(1.0, "least summed loss curvature in a leaf")
    min_leaf_rows = StageParam(0, "fewest training rows in a leaf")
    l2 = StageParam(1.0, "ridge penalty on the leaf values")
    row_share = StageParam(
        1.0, "share of the rows drawn for each tree when bagging is on"
    )
    bagging = StageParam(True, "whether rows are drawn at all")
    tree_columns = StageParam(1.0, "share of the features drawn for each tree")
    level_columns = StageParam(1.0, "share of a tree's features drawn for each level")
    weighted = StageParam(False, "whether the classes are weighted")
    weighting = StageParam("ratio", "the class weights if so: balanced or ratio")
    bins = StageParam(64, "most bins of a feature")

    def _fit_all(self, df: DataFrame) -> BoostedTreesModel:
        ((ensemble,),), _ = self._fit_many(df, [self], [NO_FOLD])
        names = feature_names(df, self["features_col"])
        return BoostedTreesModel(
            names=names, trees=[nodes.tolist() for nodes in ensemble]
        )

    def _score_folds(
        self,
        df: DataFrame,
        held_out_df: DataFrame,
        estimators: list[Self],
        folds: list[int],
    ) -> FoldScores:
        ensembles, ensemble_indices = self._fit_many(df, estimators, folds)

        def score_candidates(candidate_indices: Iterable[int]) -> Column:
            stages = [
                (ensemble_indices[index], estimators[index]["rounds"])
                for index in candidate_indices
            ]
            selected = {
                fold: {index: fitted[index] for index, _ in stages}
                for fold, fitted in zip(folds, ensembles)
            }
            return _staged_scores(
                df.sparkSession.sparkContext.broadcast(selected), stages
            )(self["features_col"], "fold")

        ensemble_bytes = [
            sum(tree.nbytes for tree in itertools.chain(*by_fold))
            for by_fold in zip(*ensembles)
        ]
        batch_ids = (np.cumsum(ensemble_bytes) // _LOT_BYTES)[ensemble_indices]
        first_batch, *remaining_batches = (
            np.flatnonzero(batch_ids == batch_id) for batch_id in np.unique(batch_ids)
        )
        # Sort by fold: an Arrow batch traverses the trees of every fold it contains, so it should contain only one.
        scored_df = held_out_df.sortWithinPartitions("fold").withColumn(
            "scores", score_candidates(first_batch)
        )
        for batch in remaining_batches:
            scored_df = materialise(scored_df).withColumn(
                "scores", concat("scores", score_candidates(batch))
            )
        if remaining_batches:
            positions = lit(batch_ids.argsort(kind="stable").argsort().tolist())
            scored_df = materialise(scored_df).withColumn(
                "scores", transform(positions, lambda i: col("scores")[i])
            )
        return FoldScores(
            scored_df,
            lambda index: held_out_df.withColumn("scores", score_candidates([index])),
        )

    def _fit_many(
        self, df: DataFrame, estimators: list[Self], held_out_folds: list[int]
    ) -> tuple[list[list], list[int]]:
        """Fit the distinct ensembles for each held-out fold and return them with each estimator's ensemble index.

        Estimators that differ only in ``rounds`` share the ensemble with the most rounds.
        """
        if any(estimator["bins"] != self["bins"] for estimator in estimators):
            raise ValueError(
                "All candidates of a search share one binning, so bins cannot be searched."
            )
        configs = [estimator._recipe() for estimator in estimators]
        max_rounds = {}
        for config, estimator in zip(configs, estimators):
            max_rounds[config] = max(max_rounds.get(config, 0), estimator["rounds"])
        with Blocks.of(
            ensure_min_partitions(df.select(*self._training_columns()))
        ) as blocks:
            stats = summarise_training_data(blocks, 1, held_out_folds)
            layout = HistogramLayout(learn_bins(blocks, self["bins"]), self["bins"])
            fits_by_fold = [
                [
                    fit._replace(
                        left_out=fold,
                        class_weights=tuple(stats.class_weights(fold, weighting)),
                        rounds=rounds,
                    )
                    for (fit, weighting), rounds in max_rounds.items()
                ]
                for fold in held_out_folds
            ]
            ensembles = fit_ensembles(blocks, stats.rows, layout, sum(fits_by_fold, []))
        index_by_config = {config: index for index, config in enumerate(max_rounds)}
        return [[ensembles[fit] for fit in fits] for fits in fits_by_fold], [
            index_by_config[config] for config in configs
        ]

    def _recipe(self) -> tuple[BoostingFit, str]:
        """Return the per-tree hyperparameters and the name of the class weighting scheme."""
        if not (self["max_depth"] or self["leaves"]):
            raise ValueError("Limit the trees by max_depth or by leaves.")
        overrides = {"left_out": NO_FOLD, "class_weights": (1.0, 1.0), "rounds": 0}
        overrides["row_share"] = self["row_share"] if self["bagging"] else 1.0
        fit = BoostingFit(
            **overrides,
            **{
                name: self[name]
                for name in BoostingFit._fields
                if name not in overrides
            }
        )
        return fit, self["weighting"] if self["weighted"] else "none"


class LeafwiseTreesClassifier(BoostedTreesClassifier):
    """Class-balanced boosted trees grown leaf-wise: the highest-gain leaf is split first, with no depth limit."""

    def __init__(self, **settings):
        super().__init__(**settings)
        self._setDefault(
            rounds=30,
            learning_rate=0.1,
            max_depth=None,
            leaves=8,
            min_child_weight=0.001,
            min_leaf_rows=20,
            l2=0.0,
            bagging=False,
            weighted=True,
            weighting="balanced",
        )
