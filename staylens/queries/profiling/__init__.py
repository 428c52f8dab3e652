"""Distributions of customer attributes and their relationship to churn."""

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.customer import charge_drift
from staylens.operators.columns import drop_missing, melt, with_descriptions
from staylens.operators.quantiles import approx_quartiles
from staylens.operators.ranking import cumulative_share, with_midrank
from staylens.plans import profiling
from staylens.queries.inputs import subscribers, subscribers_as_csv
from staylens.schema import KEY, LABEL, NUMERIC_COLUMNS
from staylens.sources.tables import load
from staylens.storage import scratch_folder


def service_dependencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise usage of each flag that the data dictionary links to phone or internet service."""
    annotated = with_descriptions(
        subscribers(spark, sf_dir), load(spark, sf_dir, "column_notes")
    )
    return profiling.service_dependencies(annotated)


def class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count churned and retained customers, to show how much class weighting is needed."""
    return profiling.class_balance(subscribers(spark, sf_dir))


def value_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count customers per value of each categorical and flag column."""
    return profiling.value_frequencies(subscribers(spark, sf_dir))


def value_churn_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count churned and retained customers per value of each categorical and flag column."""
    return profiling.value_churn_counts(subscribers(spark, sf_dir))


def premium_segment_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count churned and retained customers in and outside the premium segment (long tenure, high charges)."""
    return profiling.premium_segment_churn(subscribers(spark, sf_dir))


def senior_churn_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulate senior status and churn as shares of all customers."""
    return profiling.senior_churn_shares(subscribers(spark, sf_dir))


def leavers_by_tenure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and cumulative share of churned customers by tenure, to show how early to intervene."""
    churn_flags = drop_missing(subscribers(spark, sf_dir), [LABEL]).selectExpr(
        "tenure", f"int({LABEL}) AS leavers"
    )
    return cumulative_share(churn_flags, "leavers", "tenure")


def number_densities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the density of each numeric column."""
    return profiling.number_densities(subscribers(spark, sf_dir))


def number_densities_by_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the density of each numeric column and of charge drift, by churn label."""
    return profiling.number_densities_by_churn(subscribers(spark, sf_dir))


def charge_density_by_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the density of monthly charges by contract type."""
    return profiling.charge_density_by_contract(subscribers(spark, sf_dir))


def tenure_charge_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the joint density of tenure and monthly charges by churn label."""
    return profiling.tenure_charge_density(subscribers(spark, sf_dir))


def charge_violins_by_senior(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute violin plot statistics for monthly charges by senior status and churn label.

    Used to check whether price explains churn among seniors.
    """
    return profiling.charge_violins_by_senior(subscribers(spark, sf_dir))


def charge_boxes_by_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for monthly charges by contract type and churn label."""
    return profiling.charge_boxes_by_contract(subscribers(spark, sf_dir))


def charge_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customers whose charges are outliers for their contract type and churn label."""
    return profiling.charge_outliers(subscribers(spark, sf_dir))


def addon_boxes_by_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics for the add-on count, to check whether premium customers get more add-ons."""
    return profiling.addon_boxes_by_premium(subscribers(spark, sf_dir))


def approx_number_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column by contract type and churn label."""
    melted = melt(
        subscribers(spark, sf_dir), NUMERIC_COLUMNS, "DOUBLE", keep=["contract", LABEL]
    )
    return approx_quartiles(melted, "value", ["column_name", "contract", LABEL])


def churn_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank numeric columns, flags and category levels by correlation with churn, most negative first."""
    return profiling.churn_correlations(subscribers(spark, sf_dir))


def feature_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of all numeric columns, flags and category levels."""
    return profiling.feature_correlation_matrix(subscribers(spark, sf_dir))


def charge_drift_midranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank customers by charge drift, assigning ties their average rank."""
    return with_midrank(
        subscribers(spark, sf_dir).select(KEY, charge_drift().alias("charge_drift")),
        "charge_drift",
    )


def charge_drift_rank_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a rank test for a difference in charge drift between churned and retained customers."""
    return profiling.charge_drift_rank_test(subscribers(spark, sf_dir))
