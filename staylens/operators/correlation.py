"""Pearson correlations over pairwise-complete rows. ``r`` is null when either variable has zero variance."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from staylens.functions.sql import double, quoted, text
from staylens.functions.vectors import to_matrix
from staylens.operators.columns import drop_missing, melt
from staylens.operators.ranking import rank_groups
from staylens.storage import materialise


def target_correlations(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the correlation ``r`` of each numeric or boolean ``feature`` with the label, over ``pairs`` rows."""
    long_df = melt(
        df.withColumn("_y", col(label_col).cast("double")),
        columns,
        "DOUBLE",
        ["_y"],
        name="feature",
    )
    pairs_df = long_df.selectExpr(
        "feature",
        "IF(_y IS NULL, NULL, value) AS x",
        "IF(value IS NULL, NULL, _y) AS y",
    )
    # Detect constant columns with min and max, since their computed variance is often slightly above zero.
    corr_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return pairs_df.groupBy("feature").agg(
        F.expr("count(x) AS pairs"),
        F.expr(f"IF(min(x) < max(x) AND min(y) < max(y), {corr_sql}, NULL) AS r"),
    )


def level_correlations(
    df: DataFrame, categorical_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute ``target_correlations`` for the 0/1 indicator of every level, named ``<column>_<level>``.

    Correlations are derived from counts without one-hot encoding, so any cardinality is supported.
    A null category is 0 in all of its column's indicators.
    """
    count_exprs = [
        f"count({quoted(label_col)}) AS n",
        f"double(count_if({quoted(label_col)})) AS leavers",
    ]
    totals = df.selectExpr(f"struct({', '.join(count_exprs)})").scalar()
    levels_df = drop_missing(
        melt(df, categorical_cols, "STRING", [label_col]), ["value"]
    )
    return (
        levels_df.groupBy("column_name", "value")
        .agg(*map(F.expr, count_exprs))
        .withColumn("every", totals)
        .selectExpr(
            "concat(column_name, '_', value) AS feature",
            "every.n AS pairs",
            "try_divide(every.n * leavers - n * every.leavers,"
            " sqrt(every.leavers * (every.n - every.leavers) * n * (every.n - n))) AS r",
        )
    )


def level_pair_correlations(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Compute ``correlation_matrix`` rows for each level indicator against every indicator and numeric column.

    Correlations are derived from per-level counts and sums without one-hot encoding, so any cardinality is supported.
    """
    numeric_exprs = [f"double({quoted(name)})" for name in numeric_cols]
    stat_exprs = (
        f"struct(count({x}), coalesce(avg({x}), 0D), IF(min({x}) < max({x}), stddev_pop({x}), 0D))"
        for x in numeric_exprs
    )
    row_count, *numeric_stats = df.selectExpr("double(count(*))", *stat_exprs).first()
    levels_sql = ", ".join(
        f"concat({text(name)}, '_', {quoted(name)})" for name in categorical_cols
    )
    centred_sql = ", ".join(
        f"{expr} - {double(mean)}"
        for expr, (_, mean, _) in zip(numeric_exprs, numeric_stats)
    )
    arrays_df = df.selectExpr(
        f"array_compact(array({levels_sql})) AS levels",
        f"array({centred_sql}) AS centred",
    )
    exploded_df = arrays_df.withColumn("feature_a", explode("levels"))

    sums_sql = ", ".join(
        f"struct(count(centred[{i}]) AS n, sum(centred[{i}]) AS x)"
        for i in range(len(numeric_cols))
    )
    level_stats_df = exploded_df.groupBy("feature_a").agg(
        F.expr("double(count(*)) AS a"), F.expr(f"array({sums_sql}) AS sums")
    )
    levels_df = materialise(rank_groups(level_stats_df, ["feature_a"]))
    cooccurrence_df = (
        exploded_df.withColumn("feature_b", explode("levels"))
        .groupBy("feature_a", "feature_b")
        .count()
    )
    n = double(row_count)
    level_corr_df = (
        levels_df.selectExpr(
            "feature_a", "a", f"explode(sequence(1, {levels_df.count()})) AS rank_no"
        )
        .join(
            levels_df.selectExpr("rank_no", "feature_a AS feature_b", "a AS b"),
            "rank_no",
        )
        .join(cooccurrence_df, ["feature_a", "feature_b"], "left")
        .selectExpr(
            "feature_a",
            "feature_b",
            f"bigint({n}) AS pairs",
            f"try_divide({n} * coalesce(count, 0) - a * b, sqrt((a * ({n} - a)) * (b * ({n} - b)))) AS r",
        )
    )
    if not numeric_cols:
        return level_corr_df
    numeric_corr_exprs = (
        f"struct({text(name)} AS feature_b, {pair_count}L AS pairs, try_divide(sums[{i}].x, "
        f"{double(stddev)} * sqrt(double(sums[{i}].n) * ({pair_count}L - sums[{i}].n))) AS r)"
        for i, (name, (pair_count, _, stddev)) in enumerate(
            zip(numeric_cols, numeric_stats)
        )
    )
    numeric_corr_df = levels_df.selectExpr(
        "feature_a", f"inline(array({', '.join(numeric_corr_exprs)}))"
    )
    return level_corr_df.union(numeric_corr_df).union(
        numeric_corr_df.select("feature_b", "feature_a", "pairs", "r")
    )


def correlation_matrix(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Compute ``r`` and the row count ``pairs`` for every ordered pair of ``features`` (name to SQL expression).

    Each task aggregates its rows into a few matrices, so shuffle size scales with columns rather than rows.
    """
    names = list(features)
    feature_exprs = [f"double({sql})" for sql in features.values()]
    # Centre first to avoid catastrophic cancellation in the sums of squares when values are far from zero.
    means = df.selectExpr(
        *(f"coalesce(avg({expr}), 0D)" for expr in feature_exprs)
    ).first()
    centred_sql = ", ".join(
        f"{expr} - {double(mean)}" for expr, mean in zip(feature_exprs, means)
    )
    reducers = {
        "n": np.add,
        "x": np.add,
        "xx": np.add,
        "xy": np.add,
        "low": np.fmin,
        "high": np.fmax,
    }

    def aggregate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            moments = _pairwise_moments(to_matrix(batch.column(0)))
            acc = (
                moments
                if acc is None
                else {
                    name: reducer(acc[name], moments[name])
                    for name, reducer in reducers.items()
                }
            )
        if acc is not None:
            pairs = {
                "feature_a": np.repeat(names, len(names)),
                "feature_b": np.tile(names, len(names)),
            }
            stats_a = {name: matrix.ravel() for name, matrix in acc.items()}
            stats_b = {
                f"{name}_b": acc[name].T.ravel() for name in ("x", "xx", "low", "high")
            }
            yield pa.record_batch(pairs | stats_a | stats_b)

    stat_cols = [*reducers, "x_b", "xx_b", "low_b", "high_b"]
    schema = "feature_a string, feature_b string, " + ", ".join(
        f"{name} double" for name in stat_cols
    )

    def build_comoment_sql(product: str, left: str, right: str) -> str:
        return f"(sum({product}) - try_divide(sum({left}) * sum({right}), sum(n)))"

    sum_sq_product_sql = f"{build_comoment_sql('xx', 'x', 'x')} * {build_comoment_sql('xx_b', 'x_b', 'x_b')}"
    corr_sql = f"IF(feature_a = feature_b, 1D, try_divide({build_comoment_sql('xy', 'x', 'x_b')}, sqrt({sum_sq_product_sql})))"
    return (
        df.selectExpr(f"array({centred_sql}) AS centred")
        .mapInArrow(aggregate_moments, schema)
        .groupBy("feature_a", "feature_b")
        .agg(
            F.expr("bigint(sum(n)) AS pairs"),
            F.expr(
                f"IF(min(low) < max(high) AND min(low_b) < max(high_b), {corr_sql}, NULL) AS r"
            ),
        )
    )


def _pairwise_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Return one matrix per statistic; entry (a, b) summarises column a over rows where a and b are both present."""
    is_present = ~np.isnan(values)
    weights = is_present.astype(float)
    filled = np.where(is_present, values, 0.0)
    stats = {
        "n": weights.T @ weights,
        "x": filled.T @ weights,
        "xx": (filled**2).T @ weights,
        "xy": filled.T @ filled,
    }
    for name, reducer, initial in (
        ("low", np.fmin, np.inf),
        ("high", np.fmax, -np.inf),
    ):
        stats[name] = np.repeat(
            reducer.reduce(values, initial=initial)[:, None], values.shape[1], axis=1
        )
        for column in np.flatnonzero(~is_present.all(axis=0)):
            stats[name][:, column] = reducer.reduce(
                values[is_present[:, column]], initial=initial
            )
    return stats
