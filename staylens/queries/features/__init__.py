"""Training data preparation: splits, class weights and feature engineering."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from staylens.functions.sql import quoted
from staylens.ml.features import (
    FeatureBuilder,
    OneHotEncoder,
    StandardScaler,
    explode_features,
)
from staylens.ml.function_stage import FunctionStage, flags_as_integers, true_count
from staylens.operators.columns import drop_missing
from staylens.operators.sampling import (
    in_holdout,
    with_class_weights,
    with_exact_holdout,
    with_folds,
)
from staylens.plans.profiling import encode_dummies
from staylens.plans.training import filter_complete_labelled
from staylens.queries.inputs import subscribers
from staylens.schema import (
    ADDON_COLUMNS,
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
)
from staylens.session import map_concurrently, ensure_min_partitions
from staylens.sources.models import load_model, save_model
from staylens.sources.tables import table_path
from staylens.storage import scratch_folder


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign exactly 20% of the labelled customers to the holdout set."""
    return with_exact_holdout(_load_labels(spark, sf_dir), KEY)


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the labelled customers to five stratified folds."""
    return with_folds(_load_labels(spark, sf_dir), KEY, LABEL)


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labelled customers with balanced class weights."""
    return with_class_weights(_load_labels(spark, sf_dir), LABEL)


def scale_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise the numeric columns with a scaler fitted on the training set only."""
    labelled, train = _load_labelled_and_train(spark, sf_dir)
    scaler = StandardScaler(columns=list(NUMERIC_COLUMNS)).fit(train)
    return scaler.transform(labelled).select(KEY, "is_holdout", *scaler.names)


def one_hot_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode the categorical columns using the levels seen in the training set."""
    labelled, train = _load_labelled_and_train(spark, sf_dir)
    encoded = (
        OneHotEncoder(columns=list(CATEGORICAL_COLUMNS))
        .fit(train)
        .transform(ensure_min_partitions(labelled))
    )
    return explode_features(encoded, [KEY], indicator="indicators").withColumn(
        "indicator", col("indicator").cast("int")
    )


def dummy_encoded_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dummy-encoded table. Indicator columns vary with the data, so they are concatenated into a string."""
    wide = encode_dummies(
        spark, table_path(sf_dir, "subscribers"), scratch_folder(spark)
    )
    fixed_cols = [KEY, *NUMERIC_COLUMNS, *FLAG_COLUMNS]
    indicator_cols = [quoted(name) for name in wide.columns if name not in fixed_cols]
    indicator_string = concat_ws("", *indicator_cols).alias("indicators")
    return wide.select(
        *fixed_cols, lit(len(indicator_cols)).alias("indicator_count"), indicator_string
    )


def fit_engineered_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scaled and unscaled value of every feature for each customer."""
    labelled, train = _load_labelled_and_train(spark, sf_dir)
    builders = [
        FeatureBuilder(output_col="scaled"),
        FeatureBuilder(output_col="unscaled", scale=False),
    ]
    feature_models = map_concurrently(
        spark, lambda builder: builder.fit(train), builders
    )
    featurised = PipelineModel(feature_models).transform(
        ensure_min_partitions(labelled)
    )
    exploded = explode_features(
        featurised,
        [KEY, "is_holdout"],
        scaled_value="scaled",
        unscaled_value="unscaled",
    )
    return exploded.select(
        KEY, "feature", "feature_no", "is_holdout", "scaled_value", "unscaled_value"
    )


def custom_feature_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count add-ons and cast flags to integers using two saved and reloaded custom pipeline stages."""
    stages = [
        # Count the discontinued mailbox add-on if a legacy table still has the column.
        FunctionStage.of(
            true_count, names=[*ADDON_COLUMNS, "mailbox_plus"], output="addon_count"
        ),
        FunctionStage.of(flags_as_integers, exclude=[LABEL]),
    ]
    model_dir = scratch_folder(spark)
    save_model(PipelineModel(stages), model_dir)
    return (
        load_model(spark, model_dir)
        .transform(subscribers(spark, sf_dir))
        .selectExpr(KEY, *FLAG_COLUMNS, "addon_count")
    )


def _load_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return drop_missing(subscribers(spark, sf_dir), [LABEL]).select(KEY, LABEL)


def _load_labelled_and_train(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    labelled = filter_complete_labelled(subscribers(spark, sf_dir))
    return labelled.withColumn("is_holdout", in_holdout(KEY)), labelled.filter(
        ~in_holdout(KEY)
    )
