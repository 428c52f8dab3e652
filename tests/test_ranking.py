import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from staylens.operators.ranking import (
    rank_by_score,
    cumulative_share,
    running_totals,
    top_n_rows,
    with_midrank,
    with_position,
)
from staylens.operators.sampling import (
    in_holdout,
    with_class_weights,
    with_exact_holdout,
    with_folds,
)
from staylens.sources.tables import create_small_table
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def values():
    """Skewed records in which about a third share one value and one group key is null."""
    rng = random.Random(1)
    pool = (
        [0.5] * 100
        + [None, 0.0, -1e300, 1e300]
        + [round(rng.gauss(0, 1), 2) for _ in range(200)]
    )
    return [
        (key, rng.choice(["hot", "hot", "rare", None]), rng.choice(pool))
        for key in range(900)
    ]


@pytest.fixture(scope="module")
def rows(spark, values):
    return create_small_table(
        spark, values, "id int, team string, value double"
    ).repartition(5)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that a small shuffle spans many partitions, like a large one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_sequential_sum(rows, values, descending, uncoalesced):
    expected = []
    for team in ("hot", "rare", None):
        counts = Counter(
            value
            for _, row_team, value in values
            if row_team == team and value is not None
        )
        ordered = sorted(counts, reverse=descending)
        cum_counts = itertools.accumulate(counts[value] for value in ordered)
        expected += [
            (team, value, counts[value], cum_count, counts.total())
            for value, cum_count in zip(ordered, cum_counts)
        ]
    assert_same_rows(
        running_totals(rows, "value", {"n": "count(*)"}, ["team"], descending), expected
    )


def test_positions_continue_across_partitions_and_restart_in_each_group(
    rows, values, uncoalesced
):
    expected = []
    for team in ("hot", "rare", None):
        ordered = sorted(
            (row for row in values if row[1] == team and row[2] is not None),
            key=lambda r: (-r[2], r[0]),
        )
        expected += [
            (*row, position, len(ordered)) for position, row in enumerate(ordered, 1)
        ]
    assert_same_rows(
        with_position(rows.dropna(subset="value"), [desc("value"), "id"], ["team"]),
        expected,
    )


def test_ranking_empty_input_returns_no_rows(rows):
    empty_df = rows.filter("id < 0")
    assert not running_totals(empty_df, "value", {"n": "count(*)"}).collect()
    assert not with_position(empty_df, ["id"]).collect()


def test_midranks_average_ties_and_treat_negative_zero_as_zero(spark):
    df = create_small_table(
        spark, enumerate([2.0, -0.0, 0.0, 2.0, 2.0, None, 7.0]), "id int, value double"
    )
    ranks_df = with_midrank(df, "value").select("id", "tied", "midrank")
    assert_same_rows(
        ranks_df,
        [(1, 2, 1.5), (2, 2, 1.5), (0, 3, 4.0), (3, 3, 4.0), (4, 3, 4.0), (6, 1, 6.0)],
    )


def test_cumulative_share_ends_at_one(spark):
    df = create_small_table(
        spark, [(1, 2), (2, None), (3, 5), (3, 1)], "step int, amount int"
    )
    assert_same_rows(
        cumulative_share(df, "amount", "step"),
        [(1, 2, 0.25), (2, 0, 0.25), (3, 6, 1.0)],
    )


def test_top_share_is_rounded_up_without_floating_point_error(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS score")
    assert_same_rows(
        rank_by_score(df, "score", "id", top_share=0.07),
        [(2 * n - 1, 1, n) for n in range(1, 8)],
    )
    assert collect_tuples(top_n_rows(df, [desc("score"), "id"], 2)) == [
        (1, 1, 1),
        (3, 1, 2),
    ]


def test_exact_holdout_depends_only_on_keys_and_seed(spark, uncoalesced):
    def get_holdout_keys(df, **kwargs):
        return {
            key
            for key, is_holdout in collect_tuples(
                with_exact_holdout(df, "id", **kwargs)
            )
            if is_holdout
        }

    holdout_keys = get_holdout_keys(spark.range(501))
    assert len(holdout_keys) == 101
    assert holdout_keys == get_holdout_keys(spark.range(500, -1, -1).repartition(7))
    assert holdout_keys != get_holdout_keys(spark.range(501), seed=1)


def test_hashed_holdout_approximates_target_fraction(spark):
    assert spark.range(20_000).filter(in_holdout("id")).count() == pytest.approx(
        4_000, rel=0.05
    )


def test_folds_are_stratified_by_label(spark, uncoalesced):
    df = spark.range(503).selectExpr("id", "id % 4 = 0 AS gone")
    sizes = Counter(collect_tuples(with_folds(df, "id", "gone").drop("id")))
    assert [sizes[True, fold] for fold in range(5)] == [26, 25, 25, 25, 25]
    assert [sizes[False, fold] for fold in range(5)] == [76, 76, 75, 75, 75]


def test_class_weights_handle_single_class_and_null_labels(spark):
    df = create_small_table(spark, [(True,), (True,), (None,)], "gone boolean")
    assert collect_tuples(with_class_weights(df, "gone")) == [(True, 0.5, 0.0)] * 2
    assert not with_class_weights(df.filter("gone IS NULL"), "gone").collect()
