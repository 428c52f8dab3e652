import numpy as np
import pytest
from pyspark.sql.functions import expr

from staylens.ml.forest import ForestClassifier
from staylens.ml.forest import classifier as forest
from staylens.ml.forest import model as forest_model
from staylens.ml.forest.steps import (
    SplitRules,
    bootstrap_sample,
    count_cells,
    count_node,
    grow_subtree,
)
from staylens.sources.models import load_model, save_model
from tests.support import (
    auc,
    collect_column_by_key,
    make_synthetic_points,
    make_training_df,
)


def test_bootstrap_counts_are_poisson_and_exclude_held_out_fold():
    row_ids = np.arange(100_000)
    block = {
        "lot": row_ids,
        "fold": row_ids % 2,
        "label": row_ids < 0,
        "codes": row_ids[:, None],
    }
    codes, draws = bootstrap_sample(block, left_out=1, tree_no=0)
    assert not (codes % 2).any()
    assert (len(draws), (draws // 2).sum()) == pytest.approx(
        (50_000 * (1 - np.exp(-1)), 50_000), rel=0.02
    )


def test_splits_minimise_gini_impurity_and_leaves_meet_stopping_criteria():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 6, (400, 3), np.uint8)
    bootstrap_counts = rng.integers(1, 4, 400)
    labels = rng.random(400) < codes[:, 0] / 8
    class_weights = np.array([0.7, 1.9])
    tree = grow_subtree(
        1,
        codes,
        (2 * bootstrap_counts + labels).astype(np.uint8),
        SplitRules(3, 3, class_weights, min_split=7),
    )
    weights = bootstrap_counts * class_weights[labels.astype(int)]

    def impurity(*sides: np.ndarray) -> float:
        return sum(
            weights[side & labels].sum()
            * weights[side & ~labels].sum()
            / weights[side].sum()
            for side in sides
        )

    queue = [(0, np.ones(400, bool))]
    for node, mask in queue:
        split_impurities = [
            impurity(mask & (v <= cut), mask & (v > cut))
            for v in codes.T
            for cut in np.unique(v[mask])[:-1]
        ]
        assert tree["value"][node] == pytest.approx(
            np.average(labels[mask], weights=weights[mask])
        )
        assert bool(tree["left"][node]) == (
            mask.sum() >= 7 and impurity(mask) > 0 and bool(split_impurities)
        )
        if tree["left"][node]:
            goes_left = codes[:, tree["feature"][node]] <= tree["threshold"][node]
            assert impurity(mask & goes_left, mask & ~goes_left) == pytest.approx(
                min(split_impurities)
            )
            queue += [
                (tree["left"][node], mask & goes_left),
                (tree["left"][node] + 1, mask & ~goes_left),
            ]
    assert len(queue) == len(tree["left"]) > 50


@pytest.fixture(scope="module")
def sample(spark):
    """Training data in which a third of the rows duplicate one point, so no split can separate them."""
    points, labels = make_synthetic_points(900)
    points[:300] = points[0]
    return points, labels, make_training_df(spark, points, labels)


def test_predictions_match_across_training_persistence_and_scoring_modes(
    spark, sample, monkeypatch, tmp_path
):
    points, labels, train_df = sample
    classifier = ForestClassifier(trees=4, split_features=5)
    with_null_df = train_df.withColumn(
        "features", expr("IF(customer_id = 0, NULL, features)")
    )
    expected = collect_column_by_key(
        classifier.fit(train_df).transform(with_null_df), "probability"
    )

    subtree_model = classifier.using(subtree_rows=150).fit(
        make_training_df(spark, points, labels, 2)
    )
    assert subtree_model.tables["pieces"].count() > 4 * 4
    assert "binary" not in subtree_model.tables["pieces"].schema.simpleString()
    save_model(subtree_model, str(tmp_path))
    reloaded_df = load_model(spark, str(tmp_path)).transform(with_null_df)
    np.testing.assert_array_equal(
        collect_column_by_key(reloaded_df, "probability"), expected
    )

    monkeypatch.setattr(
        "staylens.ml.forest.model._SHUFFLED_BYTES_PER_CORE", points.size
    )
    monkeypatch.setattr("staylens.ml.forest.model._ROWS_PER_BUNDLE", 128)
    for model in (subtree_model, classifier.fit(train_df)):
        joined_df = model.using(broadcast_bytes=0).transform(with_null_df)
        np.testing.assert_array_equal(
            collect_column_by_key(joined_df, "probability"), expected
        )
    assert expected[0] is None


def test_forest_has_high_auc_on_unseen_data(spark, sample):
    points, labels = make_synthetic_points(800, seed=1)
    scored_df = (
        ForestClassifier(trees=40)
        .fit(sample[2])
        .transform(make_training_df(spark, points, labels))
    )
    assert auc(collect_column_by_key(scored_df, "probability"), labels) > 0.8


def test_small_tree_batches_add_no_scans_for_upper_levels(sample, monkeypatch):
    original_scan = forest._split_open_nodes
    tree_counts = []

    def scan_spy(blocks, top_trees, *args):
        tree_counts.append(len(top_trees))
        original_scan(blocks, top_trees, *args)

    monkeypatch.setattr(forest, "_split_open_nodes", scan_spy)
    monkeypatch.setattr("staylens.ml.forest.model._SHUFFLED_BYTES_PER_CORE", 1)
    ForestClassifier(trees=3, subtree_rows=400).fit(sample[2])
    assert tree_counts[0] == 3 and tree_counts == sorted(tree_counts, reverse=True)


def test_scoring_shuffles_one_batch_per_partition_and_subtree(
    spark, sample, monkeypatch
):
    original_cogroup = forest_model.cogroup_in_lanes
    counts = []

    def cogroup_spy(probe_df, *args, **kwargs):
        counts.append(probe_df.count())
        return original_cogroup(probe_df, *args, **kwargs)

    monkeypatch.setattr(forest_model, "cogroup_in_lanes", cogroup_spy)
    model = ForestClassifier(trees=2).fit(sample[2]).using(broadcast_bytes=0)
    model.transform(
        make_training_df(spark, *make_synthetic_points(25_000), partitions=1)
    )
    assert counts == [2]


def test_large_node_histogram_needs_only_candidate_columns():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 200, (300_000, 5), np.uint8)
    row_indices = np.arange(0, 300_000, 2)
    draws = rng.integers(2, 32, len(row_indices), np.uint8)
    candidates = np.array([3, 1])
    actual = count_node(
        {feature: codes[:, feature] for feature in candidates},
        row_indices,
        draws,
        candidates,
    )
    expected = count_cells(
        codes[row_indices],
        draws,
        np.zeros(len(row_indices), np.intp),
        candidates[None],
        np.full(5, 200),
    )
    np.testing.assert_array_equal(np.vstack(actual), np.vstack(expected))
