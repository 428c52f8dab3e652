"""K-nearest-neighbours classification."""

from collections.abc import Callable
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from staylens.functions.vectors import to_vectors
from staylens.ml.base import (
    NO_FOLD,
    Classifier,
    ClassifierModel,
    FoldScores,
    StageParam,
)
from staylens.ml.neighbours.index import NeighbourIndex, to_index_points
from staylens.storage import set_aside, temporary_tables, working_tables

# Round votes so that floating-point error does not break ties when ranking fold scores.
_VOTE_DECIMALS = 9


def votes(
    configs: list[tuple[int, str]], decimals: int | None = None
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that computes the churn rate among the k nearest neighbours for each (k, weights) config.

    Weights are ``uniform`` or ``distance`` (inverse distance; if any neighbours are at distance 0, only they vote).
    """
    if unknown := {weights for _, weights in configs} - {"uniform", "distance"}:
        raise ValueError(f"Unknown neighbour weights: {sorted(unknown)}.")
    max_k = max(k for k, _ in configs)

    def neighbour_votes(neighbour_lists: pa.Array) -> pa.Array:
        neighbours = neighbour_lists.flatten()
        lengths = neighbour_lists.value_lengths().to_numpy()
        valid_mask = np.arange(max(max_k, lengths.max(initial=0))) < lengths[:, None]
        distance = np.full(valid_mask.shape, np.inf)
        labels = np.zeros(valid_mask.shape)
        distance[valid_mask] = neighbours.field("distance")
        labels[valid_mask] = neighbours.field("label").to_numpy(False)
        inverse_distance = np.divide(
            1, distance, out=(distance == 0).astype(float), where=distance[:, :1] > 0
        )
        churn_rates = {
            name: (weight * labels).cumsum(axis=1) / weight.cumsum(axis=1)
            for name, weight in (
                ("uniform", valid_mask),
                ("distance", inverse_distance),
            )
        }
        scores = np.column_stack(
            [churn_rates[weights][:, k - 1] for k, weights in configs]
        )
        return to_vectors(scores if decimals is None else scores.round(decimals))

    return neighbour_votes


class NeighboursModel(ClassifierModel):
    """Holds the indexed training rows. Scoring joins against them, so streams must apply it per micro-batch."""

    neighbours = StageParam(
        60, "number of voting neighbours; at most the number that was fitted"
    )
    weights = StageParam("uniform", "uniform or distance")
    reach = StageParam(
        1.0, "nearest share of the neighbours that is surely found; 1 is exact"
    )
    tiers = StageParam(1, "depth of the index")

    def with_votes(self, rows: DataFrame, **weights: str) -> DataFrame:
        """Add a score column for each ``name=weights`` argument, using a single neighbour search."""
        index = NeighbourIndex(
            self.tables["members"],
            self.tables["cells"],
            self["tiers"],
            self["neighbours"],
        )
        rows = set_aside(rows.withColumn("_row", monotonically_increasing_id()))
        queries = to_index_points(rows, "_row", self["features_col"], lit(NO_FOLD))
        score_fn = votes(
            [(self["neighbours"], weighting) for weighting in weights.values()]
        )
        with temporary_tables(rows.sparkSession) as store:
            scores_df = index.search(queries, self["reach"], store, score_fn)
            votes_df = set_aside(
                scores_df.select(col("id").alias("_row"), col("scores").alias("_votes"))
            )
        columns = {
            name: col("_votes")[position] for position, name in enumerate(weights)
        }
        return (
            rows.join(votes_df, "_row", "left")
            .withColumns(columns)
            .drop("_row", "_votes")
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.with_votes(rows, **{self["probability_col"]: self["weights"]})


class NeighboursClassifier(Classifier):
    """Scores each row by the churn rate among its nearest training rows."""

    neighbours = StageParam(60, "number of voting neighbours")
    weights = StageParam(
        "uniform",
        "uniform, or distance to weigh each neighbour by one over its distance",
    )
    reach = StageParam(
        1.0, "nearest share of the neighbours that is surely found; 1 is exact"
    )

    shuffles_rows = True

    def _fit_all(self, rows: DataFrame) -> NeighboursModel:
        with working_tables(rows.sparkSession) as store:
            index = NeighbourIndex.build(
                self._points(rows), self["neighbours"]
            ).stored_by_cell(store)
        tables = {"members": index.members, "cells": index.cells}
        params = {name: self[name] for name in ("neighbours", "weights", "reach")}
        return NeighboursModel(tables, tiers=index.tiers, **params)

    def _score_folds(
        self,
        rows: DataFrame,
        held_out_df: DataFrame,
        candidates: list[Self],
        folds: list[int],
    ) -> FoldScores:
        # All candidates and folds share one search at the largest k, in which each row excludes its own fold.
        configs = [
            (candidate["neighbours"], candidate["weights"]) for candidate in candidates
        ]
        if any(candidate["reach"] != self["reach"] for candidate in candidates):
            raise ValueError(
                "All candidates share one search, so reach cannot be searched."
            )
        with working_tables(rows.sparkSession) as store:
            index = NeighbourIndex.build(self._points(rows), max(k for k, _ in configs))
            results_df = index.search(
                self._points(held_out_df),
                self["reach"],
                score=votes(configs, _VOTE_DECIMALS),
            )
            scores_df = store(results_df).withColumnRenamed("id", self["key_col"])
        return FoldScores.within(held_out_df.join(scores_df, self["key_col"], "left"))

    def _points(self, rows: DataFrame) -> DataFrame:
        return to_index_points(
            rows, self["key_col"], self["features_col"], col("fold"), self["label_col"]
        )
