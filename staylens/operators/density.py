"""Gaussian kernel density estimation with Scott's bandwidth. Rows with a null value or group key are excluded.

To avoid joining rows to grid points, rows are aggregated before the shuffle into bins a small fraction of a
bandwidth wide. Only the bins are evaluated on the grid.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import ArrayType, DoubleType, StructType

from staylens.functions.sql import double, quoted
from staylens.operators.columns import drop_missing
from staylens.operators.joins import GroupSummary
from staylens.operators.quantiles import quantiles
from staylens.session import map_concurrently, task_count

# With 16 bins per bandwidth, 12 series terms give a relative error near 1e-14 out to 12 bandwidths.
_BINS_PER_BANDWIDTH = 16
_EXPANSION_TERMS = 12

# In 2D each bin is approximated by its centroid, with an error below 0.3% of the kernel's peak.
_BINS_PER_BANDWIDTH_2D = 10
_KERNEL_RADIUS_2D = 6
_STRIP_COLUMNS = 25
_SINGULARITY_TOLERANCE = 1e-12


def density(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    points: int = 200,
    cut: float = 3,
    share_within: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate each group's ``density`` on a uniform ``x`` grid extending ``cut`` bandwidths beyond its min and max.

    With ``share_within``, a subset of ``by``, curves with the same values in those columns jointly integrate to 1.
    Groups with fewer than two distinct values are omitted.

    For a row at offset d from its bin and a grid point at offset u, both in bandwidths, the kernel is
    exp(-u^2/2) exp(-d^2/2) exp(ud). The power series of the last factor separates rows from grid points,
    so a few sums per bin give the exact density (Greengard and Strain, The Fast Gauss Transform, 1991).
    """
    group_cols = [quoted(name) for name in by]
    values_df = drop_missing(df, [value_col, *by]).selectExpr(
        *group_cols, f"double({quoted(value_col)}) AS _v"
    )
    stats_df = values_df.groupBy(*by).agg(
        *map(
            expr,
            [
                "count(*) AS _n",
                "stddev_samp(_v) AS _deviation",
                "min(_v) AS _low",
                "max(_v) AS _high",
            ],
        )
    )
    params_df = (
        _with_group_share(stats_df, share_within)
        .filter("_low < _high")
        .selectExpr(
            *group_cols,
            "_low",
            "_deviation * pow(_n, -0.2D) AS _h",
            f"((_high - _low) / _h + 2 * {double(cut)}) / {points - 1} AS _step",
            "_share / (_n * _h * sqrt(2 * pi())) AS _scale",
        )
    )
    param_cols = ["_low", "_h", "_step", "_scale"]
    bins_df = (
        GroupSummary(params_df)
        .attach(values_df, by)
        .selectExpr(
            "*",
            f"rint((_v - _low) / _h * {_BINS_PER_BANDWIDTH}) / {_BINS_PER_BANDWIDTH} AS _cell",
            "(_v - _low) / _h - _cell AS _d",
            "exp(-_d * _d / 2) AS _kernel",
        )
        .groupBy(*by, *param_cols, "_cell")
        .agg(
            *(
                expr(f"sum(_kernel{' * _d' * k}) / {math.factorial(k)} AS _m{k}")
                for k in range(_EXPANSION_TERMS)
            )
        )
    )
    series_sql = " + _u * (".join(f"_m{k}" for k in range(_EXPANSION_TERMS)) + ")" * (
        _EXPANSION_TERMS - 1
    )
    offset_sql = f"(point_no * _step - {double(cut)})"
    return (
        bins_df.selectExpr("*", f"explode(sequence(0, {points - 1})) AS point_no")
        .selectExpr(
            "*", f"_low + {offset_sql} * _h AS x", f"{offset_sql} - _cell AS _u"
        )
        .groupBy(*by, "point_no", "x")
        .agg(expr(f"sum(_scale * exp(-_u * _u / 2) * ({series_sql})) AS density"))
        .withColumn("density", expr("IF(density < 1e-12, 0D, density)"))
    )


def violin_stats(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's density on a coarse grid with its size and quartiles on each row. Scans ``df`` four times."""
    jobs = [
        lambda: density(df, value_col, by, points=100, cut=2),
        lambda: GroupSummary(quantiles(df, value_col, by)),
    ]
    density_df, quartiles = map_concurrently(df.sparkSession, lambda job: job(), jobs)
    return quartiles.attach(density_df, by)


def joint_density(
    df: DataFrame,
    x_col: str,
    y_col: str,
    by: Sequence[str] = (),
    points: int = 200,
    cut: float = 3,
) -> DataFrame:
    """Estimate each group's bivariate ``density`` on a square grid, scaled by the group's share of the rows.

    The kernel uses the group's full covariance matrix. Groups with collinear points are omitted.
    """
    group_cols = [quoted(name) for name in by]
    values_df = drop_missing(df, [x_col, y_col, *by]).selectExpr(
        *group_cols, f"double({quoted(x_col)}) AS _x", f"double({quoted(y_col)}) AS _y"
    )
    stat_exprs = [
        f"{stat}(_{axis}) AS _{stat}_{axis}"
        for stat in ("stddev", "min", "max")
        for axis in "xy"
    ]
    stats_df = values_df.groupBy(*by).agg(
        *map(expr, ["count(*) AS _n", "covar_samp(_x, _y) AS _covar", *stat_exprs])
    )
    grid_params = GroupSummary(
        _with_group_share(stats_df, ())
        .selectExpr("*", "try_divide(_covar, _stddev_x * _stddev_y) AS _rho")
        .filter(
            f"_min_x < _max_x AND _min_y < _max_y AND 1 - _rho * _rho > {double(_SINGULARITY_TOLERANCE)}"
        )
        .selectExpr(
            *group_cols,
            "_rho",
            "sqrt(1 - _rho * _rho) AS _width",
            *(f"_stddev_{ax} * pow(_n, -1D / 6) AS _h{ax}" for ax in "xy"),
            *(f"_min_{ax} - {double(cut)} * _h{ax} AS _{ax}0" for ax in "xy"),
            *(
                f"((_max_{ax} - _min_{ax}) / _h{ax} + 2 * {double(cut)}) / {points - 1} AS _d{ax}"
                for ax in "xy"
            ),
            "_share / (_n * 2 * pi() * _hx * _hy * _width) AS _scale",
        )
    )
    # _a and _b are offsets from the grid origin, in bandwidths. Bins are sheared so the kernel is isotropic in them.
    bins_df = (
        grid_params.attach(values_df, by)
        .selectExpr(
            *group_cols,
            "(_x - _x0) / _hx AS _a",
            "(_y - _y0) / _hy AS _b",
            f"floor(_a * {_BINS_PER_BANDWIDTH_2D}) AS _column",
            f"floor((_b - _rho * _a) / _width * {_BINS_PER_BANDWIDTH_2D}) AS _row",
        )
        .groupBy(*by, "_column", "_row")
        .agg(*map(expr, ["count(*) AS _n", "avg(_a) AS _a", "avg(_b) AS _b"]))
    )

    def evaluate_strip(strip: pa.Table) -> pa.Table:
        kernel_sums = pa.array([_sum_kernels_on_grid(strip, points).ravel()])
        return pa.table(
            {name: strip[name][:1] for name in by} | {"_masses": kernel_sums}
        )

    kernel_sums_df = (
        grid_params.attach(bins_df, by)
        .withColumn("_strip", expr(f"_column div {_STRIP_COLUMNS}"))
        .repartition(task_count(df.sparkSession), *by, "_strip")
        .groupBy(*by, "_strip")
        .applyInArrow(
            evaluate_strip,
            StructType([values_df.schema[name] for name in by]).add(
                "_masses", ArrayType(DoubleType())
            ),
        )
        .selectExpr(*group_cols, "posexplode(_masses) AS (_spot, _mass)")
        .groupBy(
            *by,
            expr(f"int(_spot div {points}) AS x_no"),
            expr(f"_spot % {points} AS y_no"),
        )
        .agg(F.sum("_mass").alias("_mass"))
    )
    return grid_params.attach(kernel_sums_df, by).selectExpr(
        *group_cols,
        "x_no",
        "y_no",
        *(f"_{ax}0 + {ax}_no * _d{ax} * _h{ax} AS {ax}" for ax in "xy"),
        "_mass * _scale AS density",
    )


def _sum_kernels_on_grid(bins: pa.Table, points: int) -> np.ndarray:
    """Sum the bins' kernels over the full grid, evaluating each only at grid points within the kernel radius."""
    rho, width, x_step, y_step = (
        bins[name][0].as_py() for name in ("_rho", "_width", "_dx", "_dy")
    )
    xs = np.arange(points) * x_step
    ys = np.arange(points) * y_step
    kernel_sums = np.zeros((points, points))
    for count, bin_x, bin_y in zip(
        *(bins[name].to_pylist() for name in ("_n", "_a", "_b"))
    ):
        x_window = slice(
            *xs.searchsorted([bin_x - _KERNEL_RADIUS_2D, bin_x + _KERNEL_RADIUS_2D])
        )
        y_window = slice(
            *ys.searchsorted([bin_y - _KERNEL_RADIUS_2D, bin_y + _KERNEL_RADIUS_2D])
        )
        dx = xs[x_window, None] - bin_x
        sheared_dy = (ys[y_window] - bin_y - rho * dx) / width
        kernel_sums[x_window, y_window] += count * np.exp(-(dx**2 + sheared_dy**2) / 2)
    return kernel_sums


def _with_group_share(stats_df: DataFrame, within: Sequence[str] | None) -> DataFrame:
    """Add ``_share``: each group's row count ``_n`` as a fraction of the total for its ``within`` key."""
    if within is None:
        return stats_df.withColumn("_share", lit(1.0))
    stats_df = GroupSummary(stats_df).frame
    if not within:
        return stats_df.withColumn(
            "_share", col("_n") / stats_df.select(F.sum("_n")).scalar()
        )
    totals_df = stats_df.groupBy(*within).agg(F.sum("_n").alias("_total"))
    return stats_df.join(totals_df, list(within)).withColumn(
        "_share", expr("_n / _total")
    )
