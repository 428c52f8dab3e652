"""Jobs that turn raw billing data into the clean customer table."""

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from staylens.functions import parsing
from staylens.functions.sql import quoted
from staylens.ml.cleaner import TableCleaner
from staylens.operators.cleaning import EXPORT_ORDER, ParsedLines, upsert_rows
from staylens.operators.columns import BINARY, columns_with_role, require_columns
from staylens.operators.joins import latest_per_key
from staylens.plans.reports import write_report
from staylens.schema import CUSTOMER_COLUMNS, EXPORT_SCHEMA, KEY
from staylens.session import map_concurrently
from staylens.sources.archives import UnpackedArchives, read_archive_files
from staylens.sources.csv_files import write_csv
from staylens.sources.raw_files import read_raw_files
from staylens.sources.tables import read_table, write_table


def clean_export(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Clean the billing export and write it as typed CSV.

    Writes ``clean`` (all valid records), ``customers`` (the latest valid record per customer, for profiling and
    training) and ``quarantine`` (invalid records with rejection reasons). Returns ``clean``, read back from storage.
    """
    parsed = ParsedLines(read_table(spark, export))
    order_cols = [name for name in EXPORT_ORDER if name in parsed.lines.columns]
    valid_df = parsed.accepted(keep=order_cols).replace("", None)
    writes = [
        lambda: write_csv(valid_df.drop(*order_cols), f"{output}/clean"),
        lambda: write_csv(
            _newest(valid_df, order_cols).drop(*order_cols), f"{output}/customers"
        ),
        lambda: write_table(parsed.rejected(), f"{output}/quarantine"),
    ]
    return map_concurrently(spark, call, writes)[0]


def clean_raw_files(
    spark: SparkSession,
    files: str,
    key: str,
    output: str,
    mapping: dict | None = None,
    one_line_records: bool = False,
) -> DataFrame:
    """Clean raw CSV and ZIP files with custom headers and deduplicate them to one typed row per customer.

    ``key`` is the source customer ID column, and ``mapping`` renames other columns to match the customer schema.
    Extra columns are kept, and cast to boolean if they hold flag values in all valid records. Deduplication keeps
    the record with the latest ``exported_at``, then the greatest ``line_id``, where those columns exist.
    Writes ``customers`` as CSV, and rejected records and unreadable input under ``quarantine``.
    """
    raw = read_raw_files(spark, files, key, one_line_records)
    mapped_cols = [
        ((mapping or {}) | {key: KEY}).get(name, name) for name in raw.lines.columns
    ]
    missing_cols = [name for name in CUSTOMER_COLUMNS if name not in mapped_cols]
    if unmapped_cols := [name for name in mapped_cols if name.lower() in missing_cols]:
        raise ValueError(
            f"Map the columns {', '.join(unmapped_cols)}: they differ from customer columns only in case."
        )
    padded_df = raw.lines.toDF(*mapped_cols).withColumns(
        dict.fromkeys(missing_cols, lit(None).cast("string"))
    )
    parsed = ParsedLines(padded_df, charge=parsing.number)
    quarantine = {
        "rejected_lines": parsed.rejected,
        "unreadable": lambda: raw.unreadable,
    }
    write_report(spark, f"{output}/quarantine", quarantine)

    order_cols = [name for name in EXPORT_ORDER if name in mapped_cols]
    valid_df = parsed.accepted(
        keep=[quoted(name) for name in mapped_cols if name not in CUSTOMER_COLUMNS]
    ).drop(*missing_cols)
    typed_df = valid_df.withColumns(
        {name: col(name).try_cast(EXPORT_SCHEMA[name].dataType) for name in order_cols}
    )
    cleaned_df = (
        TableCleaner(keep_text=[*CUSTOMER_COLUMNS, *order_cols], amounts=[])
        .fit(typed_df)
        .transform(typed_df)
    )
    flag_cols = columns_with_role(cleaned_df, BINARY)
    output_cols = sorted(cleaned_df.columns, key=lambda name: name in flag_cols)
    return write_csv(
        _newest(cleaned_df, order_cols).selectExpr(*map(quoted, output_cols)),
        f"{output}/customers",
    )


def list_export_faults(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Write the distinct validation errors of each rejected export record, for billing to correct."""
    errors_df = (
        ParsedLines(read_table(spark, export))
        .rejected()
        .selectExpr("line_id", "inline(faults)")
    )
    return write_table(errors_df.distinct(), output)


def clean_archives(
    spark: SparkSession, archives: str, output: str, zip_files: bool = False
) -> DataFrame:
    """Clean zipped CSV uploads and write them as typed CSV.

    ``archives`` is a table of ``archive_id`` and ``zip_bytes``, or a file path or glob if ``zip_files`` is set.
    Writes valid records to ``clean``, and skipped archives and malformed or rejected records under ``quarantine``.
    """
    source_df = (
        read_archive_files(spark, archives)
        if zip_files
        else read_table(spark, archives)
    )
    unpacked = UnpackedArchives(source_df, CUSTOMER_COLUMNS).materialised()
    parsed = ParsedLines(unpacked.lines())
    quarantine = {
        "archives": unpacked.skipped,
        "malformed_lines": unpacked.malformed,
        "rejected_lines": parsed.rejected,
    }
    write_report(spark, f"{output}/quarantine", quarantine)
    return write_csv(parsed.accepted(), f"{output}/clean")


def upsert_customers(
    spark: SparkSession, export: str, table: str, quarantine: str
) -> DataFrame:
    """Upsert each customer's latest valid export record into the published customer table.

    The result is written as a new table version, so an interrupted run loses no data. Reruns are idempotent.
    """
    return write_table(merge_export(spark, export, table, quarantine), table)


def merge_export(
    spark: SparkSession, export: str, table: str, quarantine: str
) -> DataFrame:
    """Write invalid export records to ``quarantine`` and return the customer table merged with the valid ones."""
    parsed = ParsedLines(read_table(spark, export))
    target_df = require_columns(read_table(spark, table), CUSTOMER_COLUMNS).select(
        *CUSTOMER_COLUMNS
    )
    write_table(parsed.rejected(), quarantine)
    return upsert_rows(target_df, parsed.latest(), KEY)


def _newest(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Return the latest record per customer by ``order_cols``, using a row hash as a deterministic tiebreaker."""
    hashed_df = df.withColumn("_lot", xxhash64(struct("*").cast("string")))
    return latest_per_key(hashed_df, [KEY], [*order_cols, "_lot"]).drop("_lot")
