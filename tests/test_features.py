import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql.functions import pandas_udf

from staylens.functions.vectors import as_mllib_vector, feature_names
from staylens.ml.base import ConvergenceWarning
from staylens.ml.features import (
    FeatureBuilder,
    OneHotEncoder,
    StandardScaler,
    with_dummies,
)
from staylens.ml.function_stage import FunctionStage
from staylens.ml.kmeans import KMeans
from staylens.ml.logistic import LogisticClassifier
from staylens.queries.features import custom_feature_stage, fit_engineered_features
from staylens.schema import ADDON_COLUMNS, FLAG_COLUMNS, KEY
from staylens.sources.models import load_model, save_model
from staylens.sources.tables import create_small_table, write_table
from tests import support
from tests.support import (
    assert_same_rows,
    best_kmeans_loss,
    connect_duckdb,
    reference_encode_features,
    load_train_holdout,
    collect_tuples,
)


@pytest.fixture(scope="module")
def plans(spark):
    rows = [
        ("a", "Monthly", True, 1, 0.1),
        ("b", "monthly", False, 2, 0.1),
        ("c", "Yearly", True, 3, 0.1),
    ]
    schema = (
        "customer_id string, plan string, tech_support boolean, age int, fee double"
    )
    return create_small_table(spark, rows, schema).coalesce(1)


def test_scaler_uses_population_stddev_and_only_centres_constant_columns(plans):
    scaled_df = (
        StandardScaler(columns=["age", "fee"])
        .fit(plans)
        .transform(plans)
        .select("age_scaled", "fee_scaled")
    )
    assert_same_rows(scaled_df, [(-(1.5**0.5), 0.0), (0.0, 0.0), (1.5**0.5, 0.0)])


def test_one_hot_encodes_unseen_category_as_zeros_and_preserves_nulls(spark, plans):
    encoder = OneHotEncoder(columns=["plan"]).fit(plans)
    assert encoder.names == ["plan_Monthly", "plan_Yearly", "plan_monthly"]
    test_df = create_small_table(
        spark, [("monthly",), ("MONTHLY",), (None,)], "plan string"
    )
    assert dict(collect_tuples(encoder.transform(test_df))) == {
        "monthly": [0, 0, 1],
        "MONTHLY": [0, 0, 0],
        None: None,
    }


def test_dummies_keep_categories_differing_only_in_case_and_are_writable(
    plans, tmp_path
):
    dummies_df = write_table(
        with_dummies(plans.select("plan"), ["plan"]), str(tmp_path)
    )
    assert dummies_df.columns == [
        "plan",
        "plan_Monthly",
        "plan_Yearly",
        "plan_monthly_2",
    ]
    assert collect_tuples(dummies_df) == [
        ("Monthly", 1, 0, 0),
        ("monthly", 0, 0, 1),
        ("Yearly", 0, 1, 0),
    ]


def test_encodes_and_fits_high_cardinality_column(spark):
    df = spark.range(6_000).selectExpr(
        "id AS customer_id", "concat('shop ', id) AS dealer", "id % 3 = 0 AS churn"
    )
    encoder = OneHotEncoder(columns=["dealer"], output_col="features").fit(df)
    assert len(encoder.names) == 6_000
    model = LogisticClassifier().fit(encoder.transform(df))
    scored_df = model.transform(encoder.transform(df.where("id < 90")))
    assert scored_df.where("(probability > 0.5) = churn").count() == 90


def test_scaler_handles_extreme_value_without_overflow(spark):
    df = create_small_table(spark, [(0.0,), (0.0,), (0.0,), (4e200,)], "fee double")
    scaled_df = (
        StandardScaler(columns=["fee"]).fit(df).transform(df).select("fee_scaled")
    )
    assert_same_rows(scaled_df, [(-(3**-0.5),)] * 3 + [(3**0.5,)])


@pytest.mark.parametrize(
    "learner", [KMeans(k=30, most_passes=1), LogisticClassifier(most_passes=1)]
)
def test_fit_warns_when_not_converged(spark, learner):
    with pytest.warns(ConvergenceWarning):
        learner.fit(
            support.make_training_df(spark, *support.make_synthetic_points(5_000))
        )


def test_scaling_and_engineering_are_independent_and_feature_names_propagate_to_mllib(
    plans,
):
    base_df = FeatureBuilder(scale=False, engineer=False).fit(plans).transform(plans)
    assert base_df.first().features == [1, 0.1, 1, 1, 0, 0]
    engineered_df = (
        FeatureBuilder(scale=False, segments=2)
        .fit(plans)
        .transform(plans.select(*reversed(plans.columns)))
    )
    assert feature_names(engineered_df) == [
        *feature_names(base_df),
        "addon_count",
        "distance_0",
        "distance_1",
    ]
    slicer = VectorSlicer(
        inputCol="features", outputCol="picked", names=["age", "addon_count"]
    )
    selected_features = [
        list(row.picked)
        for row in slicer.transform(as_mllib_vector(engineered_df)).collect()
    ]
    assert selected_features == [[1, 1], [2, 0], [3, 1]]


def test_engineered_features_match_reference_implementation(spark, awkward_data):
    features_pdf = fit_engineered_features(spark, awkward_data).toArrow().to_pandas()
    train_pdf, holdout_pdf = load_train_holdout(awkward_data)
    subscribers_pdf = pd.concat([train_pdf, holdout_pdf]).sort_index()
    names = list(features_pdf.sort_values("feature_no").feature.unique())
    for column, scale in (("scaled_value", True), ("unscaled_value", False)):
        matrix = features_pdf.pivot(index=KEY, columns="feature", values=column)[names]
        expected = reference_encode_features(subscribers_pdf, train_pdf, scale)
        assert names == [*expected, "addon_count", *(f"distance_{i}" for i in range(8))]
        np.testing.assert_allclose(matrix[expected.columns], expected, atol=1e-9)
        assert (
            matrix.addon_count.tolist()
            == subscribers_pdf[list(ADDON_COLUMNS)].sum(axis=1).tolist()
        )
        loss = np.square(matrix.loc[train_pdf.index, names[-8:]].min(axis=1)).sum()
        assert loss < 1.05 * best_kmeans_loss(
            expected.loc[train_pdf.index].to_numpy(), 8
        )


def test_reloaded_function_stages_convert_and_count_flags(spark, awkward_data):
    addon_count_sql = " + ".join(f"coalesce({name}::INT, 0)" for name in ADDON_COLUMNS)
    flags_sql = ", ".join(f"{name}::INT" for name in FLAG_COLUMNS)
    expected = connect_duckdb(awkward_data).sql(
        f"SELECT {KEY}, {flags_sql}, {addon_count_sql} FROM subscribers"
    )
    assert_same_rows(custom_feature_stage(spark, awkward_data), expected.fetchall())


def test_local_function_with_pandas_udf_can_be_saved_and_loaded(spark, plans, tmp_path):
    def increment_age(df, years):
        return {"age": pandas_udf(lambda ages: ages + years, "int")(df.age)}

    save_model(
        PipelineModel([FunctionStage.of(increment_age, years=10)]), str(tmp_path)
    )
    assert collect_tuples(
        load_model(spark, str(tmp_path)).transform(plans).select("age")
    ) == [(11,), (12,), (13,)]
