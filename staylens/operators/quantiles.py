"""Quantiles, box plot statistics and outlier detection. Rows with a null value or grouping key are dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from staylens.functions.sql import quoted
from staylens.operators.columns import drop_missing
from staylens.operators.joins import GroupSummary
from staylens.operators.ranking import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey fences lie this many interquartile ranges below Q1 and above Q3.
WHISKER_IQR_MULTIPLIER = 1.5


def quantiles(
    rows: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    shares: dict[str, float] = QUARTILES,
) -> DataFrame:
    """Return each group's row count (``customers``) and exact, linearly interpolated quantiles.

    Spark's ``percentile`` holds all of a group's distinct values in one task; this ranks them in parallel.
    """
    ranked_df = running_totals(drop_missing(rows, by), value_col, {"n": "count(*)"}, by)

    def value_at(position: str) -> str:
        return f"max(IF({position} BETWEEN running_n - n AND running_n - 1, double({quoted(value_col)}), NULL))"

    def quantile_expr(prob: float) -> str:
        position = f"({prob}D * (total_n - 1))"
        lower = value_at(f"floor{position}")
        upper = value_at(f"ceil{position}")
        return f"{lower} + ({upper} - {lower}) * max({position} % 1)"

    return ranked_df.groupBy(*by).agg(
        expr("sum(n) AS customers"),
        *(expr(f"{quantile_expr(prob)} AS {name}") for name, prob in shares.items()),
    )


def approx_quartiles(
    rows: DataFrame, value_col: str, by: Sequence[str] = (), rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles and the exact count, minimum and maximum in a single scan, without sorting."""
    numeric_value = col(value_col).cast("double")
    quartiles = percentile_approx(
        numeric_value, list(QUARTILES.values()), round(1 / rank_error)
    )
    return (
        drop_missing(rows, [value_col, *by])
        .groupBy(*by)
        .agg(
            count("*").alias("customers"),
            F.min(numeric_value).alias("minimum"),
            F.max(numeric_value).alias("maximum"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
    )


def _with_quartiles_and_outlier_side(
    rows: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Add each group's quartiles and a ``side`` column that marks outliers as low or high."""
    rows = drop_missing(rows, [value_col, *by])
    fence_offset = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    # Round so that floating-point error does not turn a value exactly on a fence into an outlier.
    bounds_df = quantiles(rows, value_col, by).selectExpr(
        "*",
        f"round(q1 - {fence_offset}, 6) AS _low",
        f"round(q3 + {fence_offset}, 6) AS _high",
    )
    side_expr = f"CASE WHEN {quoted(value_col)} < _low THEN 'low' WHEN {quoted(value_col)} > _high THEN 'high' END"
    return GroupSummary(bounds_df).attach(rows, by).withColumn("side", expr(side_expr))


def box_stats(rows: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's quartiles, whiskers (minimum and maximum within the fences) and outlier count."""
    inlier_expr = f"IF(side IS NULL, double({quoted(value_col)}), NULL)"
    return (
        _with_quartiles_and_outlier_side(rows.select(*by, value_col), value_col, by)
        .groupBy(*by, "customers", *QUARTILES)
        .agg(
            expr(f"min({inlier_expr}) AS whisker_low"),
            expr(f"max({inlier_expr}) AS whisker_high"),
            expr("count(side) AS outliers"),
        )
    )


def find_outliers(rows: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows outside their group's Tukey fences, with ``side`` set to low or high."""
    return (
        _with_quartiles_and_outlier_side(rows, value_col, by)
        .filter("side IS NOT NULL")
        .select(*map(quoted, rows.columns), "side")
    )
