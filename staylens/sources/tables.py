"""Read and write Parquet tables."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.storage import resolve_current_version, publish


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(resolve_current_version(spark, location))


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table by name from a data folder."""
    return read_table(spark, table_path(folder, name))


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` and read it back so that downstream steps do not recompute it."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish(spark, folder, df.write.parquet)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of settings or model parameters via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
