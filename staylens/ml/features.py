"""Build named feature vectors from typed columns."""

import itertools
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, expr

from staylens.functions.customer import count_true_flags
from staylens.functions.sql import all_not_null, double, quoted, text
from staylens.functions.vectors import (
    centre_distances,
    feature_names,
    with_feature_names,
)
from staylens.ml.base import StageParam, Stage
from staylens.ml.kmeans import SEGMENTS, KMeans, KMeansModel
from staylens.operators.columns import (
    BINARY,
    CATEGORICAL,
    NUMERIC,
    columns_with_role,
    melt,
    require_columns,
)
from staylens.schema import ADDON_COLUMNS, KEY, LABEL, SEED

# Larger vocabularies use a lookup in one array literal, since an expression per level would generate too much code.
_MAX_INLINE_LEVELS = 64
# Features are clipped to this magnitude, leaving headroom for weighted sums and distances to stay finite.
_MAX_VALUE = 1e300
# Multiplying by this power of two is exact, and keeps the square of any finite number from overflowing.
_DOWNSCALE_FACTOR = 2.0**-600


class Feature(NamedTuple):
    """A numeric value, 0/1 flag or indicator for one category ``level``, standardised by ``mean`` and ``deviation``."""

    column: str
    level: str | None = None
    mean: float = 0.0
    deviation: float = 1.0

    @property
    def name(self) -> str:
        return self.column if self.level is None else f"{self.column}_{self.level}"

    @property
    def sql(self) -> str:
        source = quoted(self.column)
        value = (
            f"double({source})"
            if self.level is None
            else f"double({source} <=> {text(self.level)})"
        )
        if (self.mean, self.deviation) == (0, 1):
            return value
        return f"({value} - {double(self.mean)}) / {double(self.deviation)}"


def learn_scales(df: DataFrame, numeric_cols: Sequence[str]) -> list[Feature]:
    """Return features standardised by mean and population standard deviation. Constant columns are only centred."""

    def build_stats_expr(name: str) -> str:
        unscaled = f"double({quoted(name)})"
        downscaled = f"{quoted(name)} * {double(_DOWNSCALE_FACTOR)}"
        moments = ", ".join(
            f"avg({value}), stddev_pop({value})" for value in (unscaled, downscaled)
        )
        return f"struct(min({unscaled}) < max({unscaled}), {moments})"

    def build_feature(
        name: str, has_variance: bool | None, *moments: float | None
    ) -> Feature:
        mean, stddev, *downscaled = (moment or 0.0 for moment in moments)
        if not math.isfinite(mean + stddev):
            mean, stddev = (moment / _DOWNSCALE_FACTOR for moment in downscaled)
        return Feature(name, None, mean, stddev if has_variance and stddev else 1.0)

    column_stats = (
        df.selectExpr(*map(build_stats_expr, numeric_cols)).first()
        if numeric_cols
        else []
    )
    return [
        build_feature(name, *stats) for name, stats in zip(numeric_cols, column_stats)
    ]


def learn_levels(df: DataFrame, categorical_cols: Sequence[str]) -> list[Feature]:
    """Return an indicator feature for each non-null level, ordered by column position and then by code point."""
    if not categorical_cols:
        return []
    distinct_rows = (
        melt(df, categorical_cols, "STRING")
        .filter("value IS NOT NULL")
        .distinct()
        .collect()
    )
    levels = (Feature(column, level) for column, level in distinct_rows)
    return sorted(
        levels,
        key=lambda feature: (categorical_cols.index(feature.column), feature.level),
    )


def _vector_sql(features: Sequence[Feature], clip_cols: Sequence[str]) -> str:
    """Return SQL that assembles the features into an array. Features from ``clip_cols`` are clipped to stay finite."""

    def build_element_expr(feature: Feature) -> str:
        limit = double(_MAX_VALUE)
        return (
            f"least(greatest({feature.sql}, -{limit}), {limit})"
            if feature.column in clip_cols
            else feature.sql
        )

    def get_one_hot_column(feature: Feature) -> str | None:
        return (
            feature.column
            if feature.level is not None and (feature.mean, feature.deviation) == (0, 1)
            else None
        )

    parts = []
    for column, group in itertools.groupby(features, get_one_hot_column):
        group = list(group)
        if column and len(group) > _MAX_INLINE_LEVELS:
            position = f"int(array_position(array({', '.join(text(feat.level) for feat in group)}), {quoted(column)}))"
            indicators = f"array_insert(array_repeat(0D, {len(group) - 1}), greatest(_place, 1), double(_place > 0))"
            parts.append(f"transform(array({position}), _place -> {indicators})[0]")
        else:
            parts.append(f"array({', '.join(map(build_element_expr, group))})")
    return f"CAST(concat({', '.join(parts) or 'array()'}) AS ARRAY<DOUBLE>)"


class ColumnEncoderModel(Stage, Model):
    """Adds one double column per learned feature."""

    features = StageParam([], "the learned features")
    suffix = StageParam("", "appended to the features' names")

    @property
    def names(self) -> list[str]:
        return [Feature(*fields).name + self["suffix"] for fields in self["features"]]

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = (
            f"{Feature(*fields).sql} AS {quoted(name)}"
            for fields, name in zip(self["features"], self.names)
        )
        return df.selectExpr("*", *exprs)


class StandardScaler(Stage, Estimator):
    """Fits a model that adds ``<column>_scaled``. Uses the population standard deviation; MLlib uses the sample one."""

    columns = StageParam([], "numeric columns")

    def _fit(self, df: DataFrame) -> ColumnEncoderModel:
        return ColumnEncoderModel(
            features=learn_scales(df, self["columns"]), suffix="_scaled"
        )


def with_dummies(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Add a 0/1 column ``<column>_<level>`` per level, for exploratory analysis; models use ``OneHotEncoder``.

    Column names are case-insensitive, so names that collide ignoring case get the suffix ``_2``, ``_3`` and so on.
    """
    used_names = {name.casefold() for name in df.columns}
    dummy_exprs = []
    for feature in learn_levels(df, categorical_cols):
        candidates = itertools.chain(
            [feature.name],
            (f"{feature.name}_{suffix}" for suffix in itertools.count(2)),
        )
        name = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names.add(name.casefold())
        dummy_exprs.append(f"tinyint({feature.sql}) AS {quoted(name)}")
    return df.selectExpr("*", *dummy_exprs)


class FeatureModel(Stage, Model):
    """Adds a named feature vector: the base features, then the add-on count and the distance to each cluster centre.

    The vector is null if any input value is null. An unseen level is encoded as all zeros.
    """

    output_col = StageParam("features", "column to add")
    base = StageParam([], "the base features")
    counted = StageParam([], "flags whose number is a feature; none to leave it out")
    centres = StageParam([], "centres, in base features, whose distances are features")

    @property
    def base_features(self) -> list[Feature]:
        return [Feature(*fields) for fields in self["base"]]

    @property
    def names(self) -> list[str]:
        count_names = ["addon_count"] if self["counted"] else []
        distance_names = [f"distance_{index}" for index in range(len(self["centres"]))]
        return (
            [feature.name for feature in self.base_features]
            + count_names
            + distance_names
        )

    def without_engineering(self) -> "FeatureModel":
        return self.using(counted=[], centres=[])

    def with_segments(self, df: DataFrame) -> DataFrame:
        """Assign each row to the nearest of this model's cluster centres using ``KMeansModel``."""
        kmeans_model = KMeansModel(
            features_col=self["output_col"], centres=self["centres"]
        )
        return kmeans_model.transform(self.without_engineering().transform(df))

    def _transform(self, df: DataFrame) -> DataFrame:
        output_col = self["output_col"]
        input_cols = dict.fromkeys(feature.column for feature in self.base_features)
        vector_expr = _vector_sql(
            self.base_features, [name for name, dtype in df.dtypes if dtype == "double"]
        )
        parts = [col(output_col)]
        if self["counted"]:
            parts.append(array(count_true_flags(self["counted"]).cast("double")))
        if self["centres"]:
            parts.append(centre_distances(output_col, np.array(self["centres"])))
        return (
            require_columns(df, input_cols)
            .withColumn(
                output_col, expr(f"IF({all_not_null(input_cols)}, {vector_expr}, NULL)")
            )
            .withColumn(
                output_col, with_feature_names(concat(*parts), output_col, self.names)
            )
        )


class OneHotEncoder(Stage, Estimator):
    """Fits a one-hot encoding with an indicator for every level; no reference level is dropped.

    The output is a vector because levels may differ only in case, while Spark column names are case-insensitive.
    """

    columns = StageParam([], "categorical columns")
    output_col = StageParam("indicators", "column that the fitted model adds")

    def _fit(self, df: DataFrame) -> FeatureModel:
        return FeatureModel(
            output_col=self["output_col"], base=learn_levels(df, self["columns"])
        )


class FeatureBuilder(Stage, Estimator):
    """Fits the full feature transform, inferring column roles from types: numeric features, flags, then indicators."""

    key_col = StageParam(KEY, "unique column, which is no feature")
    exclude = StageParam(
        [LABEL, "fold", "is_holdout"], "other columns that are no features"
    )
    output_col = StageParam("features", "column that the fitted model adds")
    scale = StageParam(True, "whether to standardise the numbers")
    engineer = StageParam(
        True, "whether to add the count of add-ons and the distances to k-means centres"
    )
    counted = StageParam(
        list(ADDON_COLUMNS), "flags to count; those that the table lacks are ignored"
    )
    segments = StageParam(SEGMENTS, "number of k-means centres")
    seed = StageParam(SEED, "seed of the k-means")

    def _fit(self, df: DataFrame) -> FeatureModel:
        excluded_cols = [self["key_col"], *self["exclude"]]
        numeric_cols, flag_cols, categorical_cols = (
            columns_with_role(df, role, exclude=excluded_cols)
            for role in (NUMERIC, BINARY, CATEGORICAL)
        )
        scaled = (
            learn_scales(df, numeric_cols)
            if self["scale"]
            else map(Feature, numeric_cols)
        )
        model = FeatureModel(
            output_col=self["output_col"],
            base=[
                *scaled,
                *map(Feature, flag_cols),
                *learn_levels(df, categorical_cols),
            ],
        )
        if not self["engineer"]:
            return model
        kmeans = KMeans(
            features_col=self["output_col"],
            key_col=self["key_col"],
            k=self["segments"],
            seed=self["seed"],
        )
        counted_cols = [name for name in flag_cols if name in self["counted"]]
        return model.using(
            counted=counted_cols, centres=kmeans.fit(model.transform(df))["centres"]
        )


def explode_features(
    df: DataFrame, keep_cols: Sequence[str], **vector_cols: str
) -> DataFrame:
    """Explode to one row per input row and ``feature``. Each ``name=column`` adds that vector's element as ``name``."""
    names = ", ".join(map(text, feature_names(df, next(iter(vector_cols.values())))))
    explode_expr = (
        f"posexplode(CAST(array({names}) AS ARRAY<STRING>)) AS (feature_no, feature)"
    )
    exploded_df = df.selectExpr(*keep_cols, *vector_cols.values(), explode_expr)
    element_exprs = (
        f"{column}[feature_no] AS {name}" for name, column in vector_cols.items()
    )
    return exploded_df.selectExpr(*keep_cols, "feature", "feature_no", *element_exprs)
