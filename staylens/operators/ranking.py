"""Exact, distributed ranks and running totals.

A window over a large group runs in a single task. These operators range partition the data and process the
ranges in parallel, so only the per-range totals are accumulated sequentially.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
)

from staylens.functions.sql import double, quoted
from staylens.operators.columns import drop_missing
from staylens.operators.joins import BROADCAST_ROWS, GroupSummary, skew_aware_join
from staylens.session import task_count
from staylens.storage import materialise

_RANGES_PER_TASK = 4
_MAX_RANGES = 20_000
_SKETCH_SAMPLE_FRACTION = 0.01


def running_totals(
    rows: DataFrame,
    value_col: str,
    agg_exprs: dict[str, str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute running totals ordered by ``value_col``, with one row per group and distinct non-null value.

    ``agg_exprs`` maps names to SQL aggregates. Each produces three columns: ``name`` for the current value,
    ``running_name`` up to and including it, and ``total_name`` for the whole group. Equal values are
    aggregated before the shuffle, so skewed values or groups do not overload a single task.
    """
    rows = drop_missing(rows, [value_col])
    group_cols = [quoted(name) for name in by]
    direction = "DESC" if descending else "ASC"
    agg_df = rows.groupBy(*by, value_col).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    bucketed_df = Bucketizer(
        splits=_compute_range_bounds(rows, value_col),
        inputCol=value_col,
        outputCol="_range",
    ).transform(agg_df)

    # Each range starts with a null-valued offset row that carries the totals of all preceding ranges.
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if by else ""
    window_prefix = f"{partition_clause} ORDER BY _range {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    offsets_df = (
        bucketed_df.groupBy(*by, "_range")
        .agg(*(expr(f"sum({name}) AS _{name}") for name in agg_exprs))
        .selectExpr(
            *group_cols,
            "_range",
            *(
                f"sum(_{name}) OVER ({window_prefix} 1 PRECEDING) AS {name}"
                for name in agg_exprs
            ),
            *(
                f"sum(_{name}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _total_{name}"
                for name in agg_exprs
            ),
        )
    )
    running_window = (
        f"PARTITION BY {', '.join(['_range', *group_cols])} ORDER BY {quoted(value_col)} {direction} NULLS FIRST "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    cumulative_df = bucketed_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).selectExpr(
        *group_cols,
        quoted(value_col),
        *agg_exprs,
        *(
            f"sum({name}) OVER ({running_window}) AS running_{name}"
            for name in agg_exprs
        ),
        *(
            f"first(_total_{name}) OVER ({running_window}) AS total_{name}"
            for name in agg_exprs
        ),
    )
    return drop_missing(cumulative_df, [value_col])


def _compute_range_bounds(rows: DataFrame, value_col: str) -> list[float]:
    """Estimate bounds for ranges with similar row counts. They affect partition balance but never the result."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        _RANGES_PER_TASK * max(shuffle_partitions, task_count(rows.sparkSession)),
        _MAX_RANGES,
    )
    probs = [index / num_ranges for index in range(1, num_ranges)]
    sketch_expr = f"percentile_approx(double({quoted(value_col)}), array({', '.join(map(double, probs))}), {4 * num_ranges})"
    bounds = (
        rows.sample(_SKETCH_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{sketch_expr} AS cuts")
        .first()
        .cuts
        or []
    )
    return [-math.inf, *sorted({0.0, *filter(math.isfinite, bounds)}), math.inf]


def cumulative_share(
    rows: DataFrame, value_col: str, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cumulative ``share`` of each group's ``value_col`` total at each distinct value of ``order``."""
    totals_df = running_totals(
        rows, order, {"amount": f"coalesce(sum({quoted(value_col)}), 0)"}, by
    )
    share = try_divide("running_amount", "total_amount")
    return totals_df.select(
        *by, order, col("amount").alias(value_col), share.alias("share")
    )


def with_midrank(rows: DataFrame, value_col: str) -> DataFrame:
    """Add the ascending ``midrank`` and tie count (``tied``) of ``value_col``, dropping rows where it is missing."""
    ranks_df = running_totals(rows, value_col, {"tied": "count(*)"}).selectExpr(
        quoted(value_col), "tied", "running_tied - (tied - 1) / 2 AS midrank"
    )
    joined_df = skew_aware_join(
        drop_missing(rows, [value_col]), ranks_df, [value_col], "inner"
    )
    return joined_df.selectExpr(*map(quoted, rows.columns), "tied", "midrank")


def with_position(
    rows: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number within each group (``position``) and the ``group_size``.

    ``order`` should end in a unique tiebreaker column, which also spreads large sets of ties across partitions.
    """
    sorted_df = materialise(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {
                "_run": struct(spark_partition_id().alias("_part"), *by),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    running_window = Window.partitionBy(*(col("_run")[name] for name in by)).orderBy(
        "_run._part"
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_stats_df = sorted_df.groupBy("_run").agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    offsets_df = partition_stats_df.select(
        "_run",
        (F.sum("size").over(running_window) - col("last")).alias("_shift"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    joined_df = GroupSummary(offsets_df).attach(sorted_df, ["_run"])
    return joined_df.selectExpr(
        *map(quoted, rows.columns), "_serial + _shift AS position", "group_size"
    )


def rank_by_score(
    rows: DataFrame, score: Column | str, key: str, top_share: float = 1.0
) -> DataFrame:
    """Add ``risk_rank`` (1 for the highest score) and keep the top ``top_share`` fraction of rows, rounded up."""
    ranked_df = with_position(rows, [desc(score), key]).filter(
        f"position <= ceil(group_size * {top_share}BD)"
    )
    return ranked_df.withColumnRenamed("position", "risk_rank").drop("group_size")


def rank_groups(groups_df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``rank_no`` to a DataFrame with one row per group, falling back to distributed ranking if it is large."""
    summary = GroupSummary(groups_df)
    if summary.is_small:
        return top_n_rows(summary.frame, order, BROADCAST_ROWS)
    return with_position(summary.frame, order).selectExpr(
        *map(quoted, groups_df.columns), "int(position) AS rank_no"
    )


def top_n_rows(
    rows: DataFrame, order: Sequence[Column | str], n: int, rank: str = "rank_no"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .withColumn(rank, row_number().over(Window.orderBy(*order)))
    )
