"""Basic exploration of the customer table: shape, row filters and column selection."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import columns, counts
from staylens.operators.ranking import top_n_rows
from staylens.plans.profiling import with_derived_columns
from staylens.queries.inputs import subscribers
from staylens.schema import ATTRIBUTES, KEY, LABEL
from staylens.sources.tables import load


def preview_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the attributes of the first five customers, ordered by key."""
    attributes, _ = columns.split_label(subscribers(spark, sf_dir), KEY, LABEL)
    return top_n_rows(attributes, [KEY], 5, rank="row_no").selectExpr(
        KEY, "row_no", *ATTRIBUTES
    )


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the customer table's rows and columns, excluding the key and label."""
    return counts.table_shape(subscribers(spark, sf_dir).drop(KEY, LABEL))


def distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact null and distinct counts for each attribute."""
    return counts.distinct_counts(subscribers(spark, sf_dir), ATTRIBUTES)


def split_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the key and attributes without the label, for use as model input."""
    return columns.split_label(subscribers(spark, sf_dir), KEY, LABEL)[0]


def select_by_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the numeric attributes by column type."""
    return columns.select_by_role(
        subscribers(spark, sf_dir), columns.NUMERIC, KEY, LABEL
    )


def select_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the key and billing columns in schema order."""
    billing_cols = [
        KEY,
        "contract",
        "paperless_billing",
        "payment_method",
        "monthly_charges",
    ]
    return columns.select_columns(subscribers(spark, sf_dir), billing_cols)


def select_by_description(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the internet add-on columns by their data dictionary descriptions."""
    annotated = columns.with_descriptions(
        subscribers(spark, sf_dir), load(spark, sf_dir, "column_notes")
    )
    addon_cols = columns.find_columns_by_description(
        annotated, "internet service", exclude=["internet_service"]
    )
    return columns.select_columns(annotated, [KEY, *addon_cols])


def filter_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the churned customers."""
    return columns.filter_class(subscribers(spark, sf_dir), LABEL, True)


def drop_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop customers with a missing value in any attribute."""
    return columns.drop_missing(subscribers(spark, sf_dir), ATTRIBUTES)


def derived_subscriber_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each customer's add-on count, lifetime average charge, charge drift and premium flag."""
    return with_derived_columns(subscribers(spark, sf_dir)).drop(*ATTRIBUTES, LABEL)
