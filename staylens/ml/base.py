"""Base classes and persistence helpers for Spark ML stages."""

import json
from abc import abstractmethod
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader, MLReadable, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from staylens.functions.vectors import drop_null_vectors
from staylens.operators.sampling import with_folds
from staylens.schema import KEY, LABEL, SEED
from staylens.storage import materialise, write_file

# Sentinel for the held-out fold when training on all rows.
NO_FOLD = -1


class ConvergenceWarning(UserWarning):
    """Issued when a fit reaches its iteration limit before converging."""


class StageParam(Param):
    """A Spark ML parameter that takes its name from its class attribute and declares its own default."""

    def __init__(self, default: Any, doc: str):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLReadable, MLWritable):
    """A stage whose params are set by keyword, read as ``stage["name"]``, and saved in Spark ML format.

    Fitted state that grows with the data is stored in ``tables`` instead of params, and is saved as Parquet.
    """

    def __init__(self, tables: dict[str, DataFrame] | None = None, **settings: Any):
        super().__init__()
        self.tables = tables or {}
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**settings)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def using(self, **settings: Any) -> Self:
        """Return a copy with the given params overridden."""
        return self.copy(
            {self.getParam(name): value for name, value in settings.items()}
        )

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


def save_metadata(
    spark: SparkSession, stage: Params, path: str, settings: dict, **extra_metadata: Any
) -> None:
    """Write a stage's metadata file directly. Spark ML's writer would run a Python job for this single line."""
    metadata = {
        "class": f"{type(stage).__module__}.{type(stage).__name__}",
        "sparkVersion": spark.version,
        "uid": stage.uid,
        "paramMap": settings,
        "defaultParamMap": {},
    }
    write_file(
        spark, f"{path}/metadata/part-00000", json.dumps(metadata | extra_metadata)
    )


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        for name, table in self.stage.tables.items():
            table.write.parquet(f"{path}/{name}")
        settings = {
            param.name: value for param, value in self.stage.extractParamMap().items()
        }
        save_metadata(
            self.sparkSession,
            self.stage,
            path,
            settings,
            tables=list(self.stage.tables),
        )


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        metadata = self.loadMetadata(path, self.sparkSession)
        tables = {
            name: self.sparkSession.read.parquet(f"{path}/{name}")
            for name in metadata["tables"]
        }
        return self.cls(tables, **metadata["paramMap"])._resetUid(metadata["uid"])


class FoldScores(NamedTuple):
    """Held-out rows with ``scores`` for all candidates (``of_all``) or for one candidate by index (``of_one``)."""

    of_all: DataFrame
    of_one: Callable[[int], DataFrame]

    @classmethod
    def within(cls, scored_df: DataFrame) -> Self:
        """Derive per-candidate scores by slicing the full array. Use when scores are stored or cheap to compute."""
        return cls(
            scored_df,
            lambda index: scored_df.withColumn(
                "scores", F.slice("scores", index + 1, 1)
            ),
        )


class ClassifierModel(Stage, Model):
    """Base model that adds the predicted probability of leaving, or null if the feature vector is null."""

    features_col = StageParam("features", "column of feature vectors")
    probability_col = StageParam("probability", "column to add")


class Classifier(Stage, Estimator):
    """Base estimator for binary classification with a boolean label.

    In addition to ``fit``, it can cross-validate many hyperparameter candidates at once. Candidates share scans
    and fitted models, so a grid search with thousands of fits costs little more than a few individual fits.
    """

    features_col = StageParam("features", "column of feature vectors")
    label_col = StageParam(LABEL, "boolean column to predict")
    key_col = StageParam(
        KEY, "unique column, from which every random choice about a row is derived"
    )
    probability_col = StageParam("probability", "column that the fitted model adds")
    seed = StageParam(SEED, "seed of the random choices")

    # Whether fitting shuffles replicated rows, which needs several times the input size in disk space.
    shuffles_rows = False

    def in_folds(self, df: DataFrame, num_folds: int) -> DataFrame:
        """Assign stratified folds and materialise. Return ``df`` unchanged if it already has a ``fold`` column."""
        if "fold" in df.columns:
            return df
        return materialise(
            with_folds(df, self["key_col"], self["label_col"], num_folds)
        )

    def score_out_of_fold(
        self, df: DataFrame, candidates: Sequence[dict], folds: int | list[int]
    ) -> DataFrame:
        """Score each row with models trained without its ``fold``. ``folds`` is a count or a list of fold IDs.

        Returns the key, the label, ``fold`` and ``scores``, an array with one probability per candidate.
        ``df`` is scanned several times and should be materialised.
        """
        return self.cross_validate(df, candidates, folds).of_all

    def cross_validate(
        self, df: DataFrame, candidates: Sequence[dict], folds: int | list[int]
    ) -> FoldScores:
        """Like ``score_out_of_fold``, but the fitted models can also be reused to score a single candidate."""
        estimators = [self.using(**candidate) for candidate in candidates]
        df = self._usable(df)
        held_out_folds = list(range(folds)) if isinstance(folds, int) else folds
        scores = self._score_folds(
            df, df.filter(col("fold").isin(held_out_folds)), estimators, held_out_folds
        )
        columns = [self["key_col"], self["label_col"], "fold", "scores"]
        return FoldScores(
            scores.of_all.select(columns),
            lambda index: scores.of_one(index).select(columns),
        )

    def _fit(self, df: DataFrame) -> ClassifierModel:
        model = self._fit_all(self._usable(df).withColumn("fold", lit(0)))
        return model.using(
            features_col=self["features_col"], probability_col=self["probability_col"]
        )

    @abstractmethod
    def _fit_all(self, df: DataFrame) -> ClassifierModel:
        """Fit a model on all rows."""

    @abstractmethod
    def _score_folds(
        self,
        df: DataFrame,
        held_out_df: DataFrame,
        estimators: list[Self],
        folds: list[int],
    ) -> FoldScores:
        """Fit on ``df`` with each fold held out in turn, and add ``scores`` to those folds' rows in ``held_out_df``."""

    def _usable(self, df: DataFrame) -> DataFrame:
        return drop_null_vectors(
            df.filter(col(self["label_col"]).isNotNull()), self["features_col"]
        )

    def _training_columns(self) -> list[Column]:
        return [
            col(self["features_col"]).alias("points"),
            col(self["label_col"]).cast("boolean").alias("label"),
            col("fold"),
            xxhash64(self["key_col"], lit(self["seed"])).alias("lot"),
        ]
