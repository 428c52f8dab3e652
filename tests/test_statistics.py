import math

import numpy as np
import pandas as pd
import pytest

from staylens.operators import joins
from staylens.operators.correlation import correlation_matrix, target_correlations
from staylens.operators.density import density, joint_density
from staylens.operators.evaluation import RankedScores
from staylens.operators.quantiles import box_stats, find_outliers, quantiles
from staylens.queries.profiling import (
    approx_number_quartiles,
    charge_drift_rank_test,
    tenure_charge_density,
)
from staylens.sources.tables import create_small_table
from tests.support import assert_same_rows, auc, collect_tuples


def column(spark, values):
    return create_small_table(spark, [(value,) for value in values], "v double")


def test_box_stats_and_outliers(spark):
    df = column(spark, [1, 2, 3, 4, 5, 100, None])
    assert collect_tuples(box_stats(df, "v")) == [(6, 2.25, 3.5, 4.75, 1.0, 5.0, 1)]
    assert collect_tuples(find_outliers(df, "v")) == [(100.0, "high")]


def test_arbitrary_quantiles_are_exact(spark):
    values = np.append(np.random.default_rng(0).lognormal(size=2_000), [1.0] * 1_000)
    probabilities = {"least": 0.0, "third": 1 / 3, "top": 0.999, "most": 1.0}
    expected = (3_000, *np.quantile(values, list(probabilities.values())).tolist())
    assert_same_rows(
        quantiles(column(spark, values), "v", shares=probabilities), [expected]
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 1])
def test_density_matches_exact_kde_including_tails(spark, broadcast_rows, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(1)
    samples = {
        "outlier": np.append(rng.normal(size=900), 60),
        "tiny": 1e-9 * rng.random(50),
        "pair": np.array([1.0, 3.0]),
    }
    rows = [(name, value) for name, values in samples.items() for value in values]
    rows += [("flat", 0.1)] * 3 + [(None, 1.0), ("pair", None)]
    curves = density(
        create_small_table(spark, rows, "name string, v double"),
        "v",
        ["name"],
        share_within=[],
    ).toPandas()
    assert set(curves.name) == set(samples)
    n_valid = sum(None not in row for row in rows)
    for name, values in samples.items():
        h = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
        exact = np.exp(-(((grid[:, None] - values) / h) ** 2) / 2).sum(axis=1) / (
            n_valid * h * math.sqrt(2 * math.pi)
        )
        curve = curves[curves.name == name].sort_values("point_no")
        np.testing.assert_allclose(curve.x, grid, rtol=1e-9)
        np.testing.assert_allclose(
            curve.density, np.where(exact < 1e-12, 0, exact), rtol=1e-9
        )


def assert_close_to_exact_density(
    cells: pd.DataFrame, points: np.ndarray, group_fraction: float
) -> None:
    kernel_cov = np.cov(points.T) * len(points) ** (-1 / 3)
    padding = 3 * np.sqrt(kernel_cov.diagonal())
    assert len(cells) == 200 * 200
    bounds = [points.min(axis=0) - padding, points.max(axis=0) + padding]
    np.testing.assert_allclose(cells[["x", "y"]].agg(["min", "max"]), bounds)
    sampled_cells = pd.concat(
        [cells.nlargest(300, "density"), cells.sample(1_500, random_state=0)]
    )
    offsets = sampled_cells[["x", "y"]].to_numpy()[:, None] - points
    kernel_means = np.exp(
        -(offsets @ np.linalg.inv(kernel_cov) * offsets).sum(axis=2) / 2
    ).mean(axis=1)
    exact = (
        group_fraction
        * kernel_means
        / (2 * math.pi * math.sqrt(np.linalg.det(kernel_cov)))
    )
    np.testing.assert_allclose(sampled_cells.density, exact, atol=0.003 * exact.max())


def test_tenure_charge_density_approximates_exact_kde(spark, data):
    customers = pd.read_parquet(
        f"{data}/subscribers.parquet", columns=["tenure", "monthly_charges", "churn"]
    ).dropna()
    cells = tenure_charge_density(spark, data).toArrow().to_pandas()
    for churn, group in customers.groupby("churn"):
        points = group[["tenure", "monthly_charges"]].to_numpy(float)
        assert_close_to_exact_density(
            cells[cells.churn == churn], points, len(group) / len(customers)
        )


def test_joint_density_handles_near_collinear_data_and_skips_singular_groups(spark):
    x, noise = np.random.default_rng(2).normal(size=(2, 200))
    samples = {
        "ridge": (x, -3 * x + 0.02 * noise),
        "line": (x, 0.1 * x + 7),
        "flat": (x, 0 * x + 0.1),
        "twice": (x[:2], noise[:2]),
    }
    rows = [(name, *point) for name, axes in samples.items() for point in zip(*axes)]
    df = create_small_table(spark, rows, "name string, a double, b double")
    cells = joint_density(df, "a", "b", ["name"]).toArrow().to_pandas()
    assert set(cells.name) == {"ridge"}
    assert_close_to_exact_density(cells, np.transpose(samples["ridge"]), 200 / 602)


def test_correlations_use_pairwise_complete_rows_and_are_null_for_zero_variance(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {
            "far": 1e9 + rng.normal(size=300),
            "flag": np.arange(300) % 2 * 0.1,
            "flat": 0.1,
        }
    )
    pdf["gappy"] = (pdf.far - 1e9 + rng.normal(size=300)).where(pdf.flag > 0)
    pdf["absent"] = np.nan
    df = spark.createDataFrame(pdf).replace(float("nan"), None).repartition(4)
    matrix = (
        correlation_matrix(df, {name: name for name in pdf})
        .toPandas()
        .set_index(["feature_a", "feature_b"])
    )
    expected = (pdf - pdf.mean()).corr()
    pd.testing.assert_frame_equal(
        matrix.r.unstack(), expected, check_like=True, check_names=False, rtol=1e-9
    )
    assert matrix.pairs["gappy", "flag"] == 150
    flag_correlations = {
        name: r
        for name, _, r in collect_tuples(
            target_correlations(df, ["far", "flat", "gappy"], "flag")
        )
    }
    assert flag_correlations == {
        "far": pytest.approx(expected.far.flag, abs=1e-6),
        "flat": None,
        "gappy": None,
    }


@pytest.mark.parametrize(
    ("leavers", "stayers", "expected"),
    [
        ([1, 2, 2, 5, None], [2, 3, 4, 6, 7], (4, 5, 4.0, 1.370250, 0.170609)),
        ([1, 3], [1, 3], (2, 2, 2.0, -0.433013, 1.0)),
        ([4, 4], [4], (2, 1, 1.0, None, None)),
        ([1, 2], [], (2, 0, 0.0, None, None)),
        ([], [], (0, 0, 0.0, None, None)),
    ],
)
def test_mann_whitney(spark, leavers, stayers, expected):
    df = create_small_table(
        spark,
        [(v, True) for v in leavers] + [(v, False) for v in stayers],
        "v int, gone boolean",
    )
    assert collect_tuples(RankedScores(df, "v", "gone").mann_whitney()) == [
        pytest.approx(expected, abs=1e-6)
    ]


def test_charge_drift_mann_whitney_matches_pairwise_reference(spark, awkward_data):
    pdf = pd.read_parquet(f"{awkward_data}/subscribers.parquet").query("tenure != 0")
    pdf = pdf.assign(drift=pdf.monthly_charges - pdf.total_charges / pdf.tenure).dropna(
        subset=["drift", "churn"]
    )
    n = len(pdf)
    n_pos = int(pdf.churn.sum())
    ties = pdf.drift.value_counts()
    u = auc(pdf.drift, pdf.churn) * n_pos * (n - n_pos)
    variance = (
        n_pos * (n - n_pos) / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1)))
    )
    z = (abs(u - n_pos * (n - n_pos) / 2) - 0.5) / math.sqrt(variance)
    assert_same_rows(
        charge_drift_rank_test(spark, awkward_data),
        [(n_pos, n - n_pos, u, z, math.erfc(z / math.sqrt(2)))],
    )


def test_approximate_quartiles_are_within_rank_error_tolerance(spark, data):
    customers = pd.read_parquet(f"{data}/subscribers.parquet")
    for (
        name,
        contract,
        churn,
        count,
        min_value,
        max_value,
        *estimates,
    ) in collect_tuples(approx_number_quartiles(spark, data)):
        values = customers[
            (customers.contract == contract) & (customers.churn == churn)
        ][name].dropna()
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for q, estimate in zip((0.25, 0.5, 0.75), estimates):
            assert (
                values.quantile(q - 0.005, "lower")
                <= estimate
                <= values.quantile(q + 0.005, "higher")
            )
