"""Frequency counts, proportions and distinct counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from staylens.functions.sql import quoted, text
from staylens.operators.columns import drop_missing, melt

# 2^14 HyperLogLog registers give a standard error below 1%, and exact counts for small sets.
_HLL_LG_CONFIG_K = 14


def table_shape(df: DataFrame) -> DataFrame:
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def cross_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``customers`` for each combination of non-null values."""
    return (
        drop_missing(df, columns).groupBy(*columns).agg(count("*").alias("customers"))
    )


def joint_proportions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``cross_counts`` with each count's ``share`` of all rows, including rows with nulls."""
    return cross_counts(df, columns).withColumn(
        "share", col("customers") / df.select(count("*")).scalar()
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``customers`` for every ``level`` of each given column in one scan."""
    return cross_counts(
        melt(df, columns, "STRING", keep=by, value="level"),
        [*by, "column_name", "level"],
    )


def aggregate_per_column(
    df: DataFrame, aggregates: dict[str, dict[str, str]]
) -> DataFrame:
    """Compute ``{column_name: {metric: SQL aggregate}}`` in one scan, returning one row per column."""
    struct_exprs = (
        f"struct({text(name)} AS column_name, {', '.join(f'{sql} AS {metric}' for metric, sql in metrics.items())})"
        for name, metrics in aggregates.items()
    )
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``row_count``, ``null_count`` and exact ``distinct_count`` of non-null values."""
    # Add zero to normalise -0.0 to 0.0; otherwise they would differ when cast to string.
    float_cols = [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("float", "double")
    ]
    normalised_df = df.withColumns(
        {name: expr(f"{quoted(name)} + 0D") for name in float_cols}
    )
    counts_df = (
        melt(normalised_df, columns, "STRING").groupBy("column_name", "value").count()
    )
    # Add a zero-count row per column so every column appears even when the input is empty.
    zero_counts_df = df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(text, columns))})), NULL, 0L"
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
        )
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``filled_count`` and a ``distinct_estimate``. Only HLL sketches are shuffled."""

    def build_aggregates(column: str) -> dict[str, str]:
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_HLL_LG_CONFIG_K})"
        return {
            "filled_count": f"count({column})",
            "distinct_estimate": f"hll_sketch_estimate({sketch})",
        }

    return aggregate_per_column(
        df, {name: build_aggregates(quoted(name)) for name in columns}
    )
