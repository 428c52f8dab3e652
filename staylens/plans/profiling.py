"""Exploratory profiling of the customer base. Each report function returns the data for one chart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from staylens.functions.customer import (
    addon_count,
    charge_drift,
    is_premium,
    lifetime_average,
)
from staylens.functions.sql import quoted, text
from staylens.ml.features import with_dummies
from staylens.operators.columns import (
    BINARY,
    CATEGORICAL,
    NUMERIC,
    find_columns_by_description,
    columns_with_role,
    drop_missing,
    melt,
    infer_role,
    with_descriptions,
)
from staylens.operators.correlation import (
    correlation_matrix,
    level_correlations,
    level_pair_correlations,
    target_correlations,
)
from staylens.operators.counts import (
    cross_counts,
    distinct_counts,
    joint_proportions,
    value_counts,
)
from staylens.operators.density import density, joint_density, violin_stats
from staylens.operators.evaluation import RankedScores
from staylens.operators.quantiles import box_stats, find_outliers
from staylens.operators.ranking import rank_groups
from staylens.plans.reports import write_report
from staylens.schema import KEY, LABEL
from staylens.sources.customers import read_customers
from staylens.sources.json_files import read_dictionary
from staylens.sources.tables import read_table, create_small_table, write_table

# Maps each prerequisite service to a SQL predicate matching customers who do not have it.
NO_SERVICE_CONDITIONS = {
    "phone service": "NOT phone_service",
    "internet service": "internet_service = 'No'",
}


def attribute_columns(customers: DataFrame, *roles: str) -> list[str]:
    return columns_with_role(customers, *roles, exclude=[KEY, LABEL])


def with_derived_columns(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {
            "addon_count": addon_count(),
            "lifetime_average": lifetime_average(),
            "charge_drift": charge_drift(),
            "is_premium": is_premium(),
        }
    )


def column_overview(customers: DataFrame) -> DataFrame:
    """Return each attribute's role, description, null and distinct counts, and correlation with churn."""
    attribute_cols = attribute_columns(customers, NUMERIC, BINARY, CATEGORICAL)
    column_metadata = [
        (field.name, infer_role(field.dataType), field.metadata.get("comment"))
        for field in customers.schema
        if field.name in attribute_cols
    ]
    corr_df = target_correlations(
        customers, attribute_columns(customers, NUMERIC, BINARY), LABEL
    )
    return (
        create_small_table(
            customers.sparkSession,
            column_metadata,
            "column_name string, role string, description string",
        )
        .join(distinct_counts(customers, attribute_cols), "column_name")
        .join(
            corr_df.selectExpr("feature AS column_name", "r AS churn_correlation"),
            "column_name",
            "left",
        )
    )


def service_dependencies(customers: DataFrame) -> DataFrame:
    """For each flag whose description mentions a service, count all subscribers and those without that service."""
    flag_cols = attribute_columns(customers, BINARY)
    count_exprs = [
        f"struct({text(service)}, {text(name)}, count_if({quoted(name)}), count_if({quoted(name)} AND {no_service}))"
        for service, no_service in NO_SERVICE_CONDITIONS.items()
        for name in find_columns_by_description(
            customers, service, exclude=["phone_service"]
        )
        if name in flag_cols
    ]
    struct_type = "STRUCT<service: STRING, column_name: STRING, subscribed: BIGINT, without_service: BIGINT>"
    counts_df = customers.agg(
        expr(
            f"CAST(array({', '.join(count_exprs)}) AS ARRAY<{struct_type}>) AS dependencies"
        )
    )
    return counts_df.selectExpr("inline(dependencies)")


def class_balance(customers: DataFrame) -> DataFrame:
    return joint_proportions(drop_missing(customers, [LABEL]), [LABEL])


def value_frequencies(customers: DataFrame) -> DataFrame:
    return value_counts(customers, attribute_columns(customers, CATEGORICAL, BINARY))


def value_churn_counts(customers: DataFrame) -> DataFrame:
    return value_counts(
        customers, attribute_columns(customers, CATEGORICAL, BINARY), by=[LABEL]
    )


def premium_segment_churn(customers: DataFrame) -> DataFrame:
    return cross_counts(with_derived_columns(customers), ["is_premium", LABEL])


def senior_churn_shares(customers: DataFrame) -> DataFrame:
    return joint_proportions(customers, ["senior_citizen", LABEL])


def number_densities(customers: DataFrame) -> DataFrame:
    return density(
        melt(customers, attribute_columns(customers, NUMERIC), "DOUBLE"),
        "value",
        ["column_name"],
    )


def number_densities_by_churn(customers: DataFrame) -> DataFrame:
    numeric_cols = [*attribute_columns(customers, NUMERIC), "charge_drift"]
    melted_df = melt(
        with_derived_columns(customers),
        numeric_cols,
        "DOUBLE",
        keep=[LABEL],
        name="measure",
    )
    return density(melted_df, "value", ["measure", LABEL], share_within=["measure"])


def charge_density_by_contract(customers: DataFrame) -> DataFrame:
    return density(customers, "monthly_charges", ["contract"], share_within=[])


def tenure_charge_density(customers: DataFrame) -> DataFrame:
    return joint_density(customers, "tenure", "monthly_charges", [LABEL])


def charge_violins_by_senior(customers: DataFrame) -> DataFrame:
    return violin_stats(customers, "monthly_charges", ["senior_citizen", LABEL])


def charge_boxes_by_contract(customers: DataFrame) -> DataFrame:
    return box_stats(customers, "monthly_charges", ["contract", LABEL])


def charge_outliers(customers: DataFrame) -> DataFrame:
    return find_outliers(
        customers.select(KEY, "contract", LABEL, "monthly_charges"),
        "monthly_charges",
        ["contract", LABEL],
    )


def addon_boxes_by_premium(customers: DataFrame) -> DataFrame:
    return box_stats(
        with_derived_columns(customers), "addon_count", ["is_premium", LABEL]
    )


def churn_correlations(customers: DataFrame) -> DataFrame:
    numeric_corr_df = target_correlations(
        customers, attribute_columns(customers, NUMERIC, BINARY), LABEL
    )
    categorical_corr_df = level_correlations(
        customers, attribute_columns(customers, CATEGORICAL), LABEL
    )
    return rank_groups(
        numeric_corr_df.union(categorical_corr_df),
        [F.round("r", 9).asc_nulls_last(), "feature"],
    )


def feature_correlation_matrix(customers: DataFrame) -> DataFrame:
    numeric_cols = attribute_columns(customers, NUMERIC, BINARY)
    categorical_cols = attribute_columns(customers, CATEGORICAL)
    corr_df = correlation_matrix(
        customers, {name: quoted(name) for name in numeric_cols}
    )
    return (
        corr_df.union(
            level_pair_correlations(customers, categorical_cols, numeric_cols)
        )
        if categorical_cols
        else corr_df
    )


def charge_drift_rank_test(customers: DataFrame) -> DataFrame:
    return RankedScores(
        with_derived_columns(customers), "charge_drift", LABEL
    ).mann_whitney()


REPORT_TABLES = (
    tenure_charge_density,
    charge_violins_by_senior,
    charge_boxes_by_contract,
    addon_boxes_by_premium,
    charge_outliers,
    churn_correlations,
    feature_correlation_matrix,
    number_densities_by_churn,
    number_densities,
    charge_density_by_contract,
    charge_drift_rank_test,
    column_overview,
    service_dependencies,
    class_balance,
    value_frequencies,
    value_churn_counts,
    premium_segment_churn,
    senior_churn_shares,
)


def profile_customers(
    spark: SparkSession,
    clean_csv: str,
    dictionary: str,
    report: str,
    one_line_records: bool = False,
) -> DataFrame:
    """Write each profiling table under its function's name and return the column overview."""
    customers = read_customers(spark, clean_csv, one_line_records)
    customers = with_descriptions(customers, read_dictionary(spark, dictionary))
    table_builders = {
        builder.__name__: partial(builder, customers) for builder in REPORT_TABLES
    }
    return write_report(spark, report, table_builders)["column_overview"]


def encode_dummies(spark: SparkSession, customers: str, output: str) -> DataFrame:
    """One-hot encode the categorical columns and write them with the customer key, numeric and flag columns."""
    customers_df = read_table(spark, customers)
    categorical_cols = attribute_columns(customers_df, CATEGORICAL)
    return write_table(
        with_dummies(customers_df, categorical_cols).drop(LABEL, *categorical_cols),
        output,
    )
