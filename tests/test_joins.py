from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from staylens.operators import joins
from staylens.operators.joins import (
    GroupSummary,
    cogroup_in_lanes,
    skew_aware_join,
    latest_per_key,
)
from staylens.sources.tables import create_small_table
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def skewed(spark):
    """Skewed data in which a third of the rows have join key 7 and another third have a null key."""
    return spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS account"
    )


@pytest.fixture
def accounts(spark):
    return spark.range(400).selectExpr("int(id) AS account", "id * 10 AS charge")


@pytest.fixture
def shuffle_joins(spark):
    """Disable auto-broadcast and partition coalescing so that small joins shuffle like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_join_spreads_hot_keys_and_matches_plain_join(
    skewed, accounts, how, shuffle_joins
):
    joined_df = skew_aware_join(skewed, accounts, ["account"], how, rows_per_task=100)
    assert_same_rows(joined_df, skewed.join(accounts, "account", how))
    partition_sizes = Counter(collect_tuples(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_skew_aware_join_rejects_full_outer_join(skewed, accounts):
    with pytest.raises(ValueError, match="left and inner"):
        skew_aware_join(skewed, accounts, ["account"], "full")


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_summary_above_threshold_is_not_broadcast(
    skewed, accounts, limit, monkeypatch, shuffle_joins, capsys
):
    broadcast_df = GroupSummary(accounts).attach(skewed, ["account"])
    monkeypatch.setattr(joins, limit, 10)
    shuffled_df = GroupSummary(accounts).attach(skewed, ["account"])
    assert_same_rows(shuffled_df, broadcast_df)
    for joined_df, is_broadcast in ((broadcast_df, True), (shuffled_df, False)):
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_salted_cogroup_bounds_probe_rows_and_replicates_lookup_rows(skewed, accounts):
    def count_group_rows(probe, lookup):
        return pa.table(
            {
                "account": probe["account"][:1],
                "visitors": [len(probe)],
                "hosts": [len(lookup)],
            }
        )

    lookup_df = accounts.withColumn("account", col("account").cast("long"))
    schema = "account bigint, visitors bigint, hosts bigint"
    group_sizes = collect_tuples(
        cogroup_in_lanes(
            skewed.dropna(),
            lookup_df,
            ["account"],
            "id",
            count_group_rows,
            schema,
            lane_rows=200,
        )
    )
    assert sum(n_probe for _, n_probe, _ in group_sizes) == 6_000
    assert all(
        n_probe < 300 and n_lookup == (account < 400)
        for account, n_probe, n_lookup in group_sizes
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    records = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "x"),
        ("a", 2, 2, None),
        (None, 1, 1, "y"),
    ]
    df = create_small_table(spark, records, "id string, day int, line int, plan string")
    assert_same_rows(
        latest_per_key(df, ["id"], ["day", "line"]),
        [("a", 2, 2, None), (None, 1, 1, "y")],
    )
