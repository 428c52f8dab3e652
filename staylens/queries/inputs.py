"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from staylens.plans.training import split_train_holdout
from staylens.schema import CUSTOMER_COLUMNS
from staylens.sources.csv_files import write_csv
from staylens.sources.tables import load
from staylens.storage import scratch_folder


def subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "subscribers").selectExpr(*CUSTOMER_COLUMNS)


def split_subscribers(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_train_holdout(subscribers(spark, sf_dir))


def subscribers_as_csv(spark: SparkSession, sf_dir: str) -> str:
    """Write the subscribers as the clean CSV that the profiling and training jobs expect, and return its path."""
    csv_dir = scratch_folder(spark)
    write_csv(subscribers(spark, sf_dir), csv_dir)
    return csv_dir
