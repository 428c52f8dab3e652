"""Validation, cleaning and upserts of raw exports and uploaded archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.ml.cleaner import TableCleaner
from staylens.operators.cleaning import ParsedLines, detect_flags
from staylens.operators.columns import infer_role
from staylens.operators.counts import approx_distinct_counts
from staylens.plans.cleaning import (
    clean_archives,
    clean_export,
    list_export_faults,
    upsert_customers,
)
from staylens.queries.inputs import subscribers, subscribers_as_csv
from staylens.schema import ATTRIBUTES, CUSTOMER_COLUMNS, KEY, LABEL
from staylens.sources.archives import UnpackedArchives
from staylens.sources.tables import load, create_small_table, table_path, write_table
from staylens.storage import scratch_folder


def clean_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the export and return its valid, typed records, read back from the output CSV."""
    return clean_export(
        spark, table_path(sf_dir, "subscriber_exports"), scratch_folder(spark)
    )


def clean_archives_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean all readable archives and return their valid, typed records, read back from the output CSV."""
    return clean_archives(
        spark, table_path(sf_dir, "export_archives"), scratch_folder(spark)
    )


def archive_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each archive is readable and how many of its records are malformed or not yet billed."""
    unpacked = UnpackedArchives(
        load(spark, sf_dir, "export_archives"), CUSTOMER_COLUMNS
    )
    return unpacked.audit(blank_totals=("total_charges", " "))


def export_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each export value that fails to parse, with its source line."""
    return list_export_faults(
        spark, table_path(sf_dir, "subscriber_exports"), scratch_folder(spark)
    )


def detect_flag_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect binary raw columns, ignoring placeholders. Gender is never a flag, as it may take more values."""
    return detect_flags(
        load(spark, sf_dir, "subscriber_exports"),
        [*ATTRIBUTES, LABEL],
        never=["gender"],
    )


def clean_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the valid export records with a ``TableCleaner``, which infers the flag columns from the data."""
    valid_records = (
        ParsedLines(load(spark, sf_dir, "subscriber_exports"))
        .sound()
        .drop("line_id", "exported_at")
    )
    return TableCleaner().fit(valid_records).transform(valid_records)


def approx_export_distincts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, to help identify keys, flags and columns with dirty values."""
    return approx_distinct_counts(
        load(spark, sf_dir, "subscriber_exports"), CUSTOMER_COLUMNS
    )


def upsert_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the export into a stored copy of the customer table and return the result."""
    scratch_dir = scratch_folder(spark)
    write_table(subscribers(spark, sf_dir), f"{scratch_dir}/customers")
    export_path = table_path(sf_dir, "subscriber_exports")
    return upsert_customers(
        spark, export_path, f"{scratch_dir}/customers", f"{scratch_dir}/quarantine"
    )
