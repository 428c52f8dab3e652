from pathlib import Path

import numpy as np
import pytest

from staylens.ml.bins import learn_bins
from staylens.ml.blocks import Blocks, unpack
from staylens.ml.boosting import (
    BoostedTreesClassifier,
    LeafwiseTreesClassifier,
    histograms,
    scans,
)
from staylens.ml.forest import ForestClassifier
from staylens.session import map_concurrently
from staylens.storage import get_shared_folder
from tests.support import collect_column_by_key, make_synthetic_points, make_training_df


def reference_boosting(
    points: np.ndarray, labels: np.ndarray, weights: np.ndarray, params
) -> np.ndarray:
    """Fit leaf-wise boosted trees by exhaustive split search and return the predicted probabilities."""
    margin = np.zeros(len(points))

    def meets_leaf_constraints(mask: np.ndarray) -> bool:
        return (
            mask.sum() >= params["min_leaf_rows"]
            and hessian[mask].sum() >= params["min_child_weight"]
        )

    def score_node(mask: np.ndarray) -> float:
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + params["l2"])

    def find_best_split(mask: np.ndarray, depth: int) -> tuple:
        best = (1e-6, None)
        for values in points.T if depth != params["max_depth"] else ():
            for threshold in np.unique(values[mask])[:-1]:
                children = [mask & (values <= threshold), mask & (values > threshold)]
                if all(map(meets_leaf_constraints, children)):
                    left_score, right_score, parent_score = map(
                        score_node, (*children, mask)
                    )
                    if left_score + right_score - parent_score > best[0] + 1e-9:
                        best = (left_score + right_score - parent_score, children)
        return (*best, mask, depth)

    for _ in range(params["rounds"]):
        probability = 1 / (1 + np.exp(-margin))
        gradient = weights * (probability - labels)
        hessian = weights * probability * (1 - probability)
        leaves = [find_best_split(np.ones(len(points), bool), 0)]
        while len(leaves) != params["leaves"] and leaves[-1][1]:
            _, children, _, depth = leaves.pop()
            leaves = sorted(
                leaves + [find_best_split(child, depth + 1) for child in children],
                key=lambda leaf: leaf[0],
            )
        for *_, mask, _ in leaves:
            margin[mask] -= (
                params["learning_rate"]
                * gradient[mask].sum()
                / (hessian[mask].sum() + params["l2"])
            )
    return 1 / (1 + np.exp(-margin))


@pytest.fixture(scope="module")
def sample(spark):
    points, labels = make_synthetic_points(700)
    return points, labels, make_training_df(spark, points, labels)


def test_depth_limited_trees_match_exhaustive_search(sample):
    points, labels, df = sample
    classifier = BoostedTreesClassifier(
        rounds=4, max_depth=4, min_child_weight=3, weighted=True
    )
    expected = reference_boosting(
        points, labels, np.where(labels, (~labels).sum() / labels.sum(), 1), classifier
    )
    np.testing.assert_allclose(
        collect_column_by_key(classifier.fit(df).transform(df), "probability"),
        expected,
        atol=1e-5,
    )


def test_leaf_limited_trees_match_leafwise_reference(sample):
    points, labels, df = sample
    classifier = LeafwiseTreesClassifier(rounds=5, leaves=9, min_leaf_rows=25)
    model = classifier.fit(df)
    expected = reference_boosting(
        points,
        labels,
        0.5 / np.where(labels, labels.mean(), 1 - labels.mean()),
        classifier,
    )
    np.testing.assert_allclose(
        collect_column_by_key(model.transform(df), "probability"), expected, atol=1e-5
    )
    assert [len(tree) for tree in model["trees"]] == [17] * 5


@pytest.mark.parametrize(
    ("classifier", "candidates"),
    [
        (
            BoostedTreesClassifier(row_share=0.8, tree_columns=0.7, level_columns=0.7),
            [{"rounds": 3}, {"rounds": 1, "max_depth": 2}],
        ),
        (
            LeafwiseTreesClassifier(rounds=3, leaves=5),
            [{}, {"min_leaf_rows": 21}, {"min_leaf_rows": 90}],
        ),
    ],
)
def test_trees_are_independent_of_partitioning_and_batching(
    spark, sample, classifier, candidates, monkeypatch
):
    points, labels, df = sample
    expected = collect_column_by_key(
        classifier.score_out_of_fold(df, candidates, 3), "scores"
    )
    limits = {
        "_SMALLEST_GROUP": 3,
        "_CELLS_PER_SCAN": 500,
        "_RECENT_TREES_PER_FIT": 0,
        "_FEWEST_RECENT_TREES": 2,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(scans, name, limit)
    monkeypatch.setattr("staylens.ml.boosting.classifier._LOT_BYTES", 1)
    batched_df = classifier.score_out_of_fold(
        make_training_df(spark, points, labels, partitions=5), candidates, 3
    )
    np.testing.assert_array_equal(collect_column_by_key(batched_df, "scores"), expected)


def test_no_task_holds_all_training_rows(sample, monkeypatch):
    original_reduce_parts = Blocks.reduce_parts
    max_block_rows = []

    def spy_reduce_parts(blocks, *args):
        max_block_rows.append(blocks.reduce(lambda block: len(block["lot"]), max))
        assert blocks.frame.rdd.getNumPartitions() > 1
        return original_reduce_parts(blocks, *args)

    monkeypatch.setattr(Blocks, "reduce_parts", spy_reduce_parts)
    BoostedTreesClassifier(rounds=1, max_depth=2).fit(sample[2])
    assert 0 < max(max_block_rows) < 0.7 * len(sample[0])


def test_scans_collect_best_splits_without_histograms(sample, monkeypatch):
    df_class = type(sample[2])
    original_boost = scans._boost
    original_to_arrow = df_class.toArrow
    collected_bytes = []

    def spy_to_arrow(df):
        collected_bytes.append((table := original_to_arrow(df)).nbytes)
        return table

    def spy_boost(*args):
        monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
        return original_boost(*args)

    monkeypatch.setattr(scans, "_boost", spy_boost)
    BoostedTreesClassifier(rounds=1, max_depth=2).fit(sample[2])
    assert len(collected_bytes) == 2 and max(collected_bytes) < 500


def test_thresholds_use_all_rows_to_split_sparse_feature_accurately(spark):
    values = np.zeros((120_000, 1))
    values[:199, 0] = np.arange(5, 1_000, 5)
    df = make_training_df(spark, values, values[:, 0] > 500)
    for classifier in (
        BoostedTreesClassifier(rounds=1, max_depth=1),
        ForestClassifier(trees=3),
    ):
        scored_df = classifier.fit(df).transform(df.filter("features[0] > 0"))
        assert (
            abs((collect_column_by_key(scored_df, "probability") > 0.5).sum() - 99) <= 2
        )


def test_bins_are_balanced_partition_independent_and_isolate_heavy_hitters(spark):
    values = np.random.default_rng(0).normal(size=(30_000, 1))
    values[:10_000] = 0.25
    bin_edges = []
    for partitions in (1, 7):
        df = make_training_df(spark, values, values[:, 0] > 0, partitions).selectExpr(
            "features AS points"
        )
        with Blocks.of(df) as blocks:
            bin_edges += learn_bins(blocks, 64)
    np.testing.assert_array_equal(*bin_edges)
    *other_counts, max_count = np.sort(
        np.bincount(np.searchsorted(bin_edges[0], values[:, 0]))
    )
    assert len(other_counts) > 60 and max(other_counts) < 600 and max_count < 10_200


@pytest.mark.parametrize(
    ("classifier", "limit", "values"),
    [
        (
            BoostedTreesClassifier(rounds=12, max_depth=2),
            "min_child_weight",
            [6, 0.5, 1, 30],
        ),
        (
            LeafwiseTreesClassifier(rounds=12, leaves=4, learning_rate=0.5),
            "min_leaf_rows",
            [0, 1, 10, 40, 150],
        ),
    ],
)
def test_candidates_share_trees_only_while_leaf_constraints_allow(
    spark, sample, classifier, limit, values
):
    def score_candidates(limit_values):
        return collect_column_by_key(
            classifier.score_out_of_fold(
                sample[2], [{limit: v} for v in limit_values], [0]
            ),
            "scores",
        )

    joint_scores, *individual_scores = map_concurrently(
        spark, score_candidates, [values, *([value] for value in values)]
    )
    np.testing.assert_array_equal(joint_scores, np.hstack(individual_scores))
    assert len(np.unique(joint_scores, axis=1).T) > 2


def test_evicting_cached_margins_does_not_change_trees(spark, sample, monkeypatch):
    original_reduce_parts = Blocks.reduce_parts

    def clear_cache_and_reduce(blocks, *args):
        spark.catalog.clearCache()
        return original_reduce_parts(blocks, *args)

    classifier = BoostedTreesClassifier(rounds=3, max_depth=1, row_share=0.8)
    expected = classifier.fit(sample[2])["trees"]
    monkeypatch.setattr(Blocks, "reduce_parts", clear_cache_and_reduce)
    assert classifier.fit(sample[2])["trees"] == expected


def test_each_subsampling_param_changes_trees_but_row_share_requires_bagging(sample):
    candidates = [{}, {"row_share": 0.5, "bagging": False}]
    candidates += [
        {name: 0.5} for name in ("row_share", "tree_columns", "level_columns")
    ]
    scores = collect_column_by_key(
        BoostedTreesClassifier(rounds=5).score_out_of_fold(sample[2], candidates, 3),
        "scores",
    ).T
    assert [np.array_equal(scores[0], other) for other in scores[1:]] == [
        True,
        False,
        False,
        False,
    ]


def test_constant_features_predict_base_rate(spark):
    df = make_training_df(spark, np.zeros((50, 2)), np.arange(50) < 10)
    probabilities = collect_column_by_key(
        BoostedTreesClassifier(rounds=40).fit(df).transform(df), "probability"
    )
    np.testing.assert_allclose(probabilities, 0.2, atol=1e-3)


def test_margin_updates_do_not_leak_checkpoints(spark, sample, monkeypatch):
    monkeypatch.setattr(scans, "_FEWEST_RECENT_TREES", 1)
    monkeypatch.setattr(scans, "_RECENT_TREES_PER_FIT", 1)
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    initial_paths = set(shared_folder.iterdir())
    classifier = LeafwiseTreesClassifier(rounds=5, leaves=3)
    trees = classifier.fit(sample[2])["trees"]
    assert len(set(shared_folder.iterdir()) - initial_paths) <= 1

    monkeypatch.setattr(scans, "_REWRITES_IN_LINEAGE", 2)
    monkeypatch.setattr(scans, "_SCANS_IN_LINEAGE", 1)
    assert classifier.fit(sample[2])["trees"] == trees


def test_each_level_builds_histograms_for_only_one_child_per_split(sample, monkeypatch):
    original_best_splits = scans._PartitionedRows.best_splits
    node_counts = []

    def spy_best_splits(rows, requests):
        node_counts.extend(
            (len(request.nodes), len(request.counted)) for request in requests
        )
        return original_best_splits(rows, requests)

    monkeypatch.setattr(scans._PartitionedRows, "best_splits", spy_best_splits)
    BoostedTreesClassifier(rounds=1, max_depth=3).fit(sample[2])
    assert node_counts == [(1, 1), (2, 1), (4, 2)]


def test_correlated_columns_are_bundled_and_yield_per_column_histograms():
    rng = np.random.default_rng(0)
    base, independent = rng.integers(0, 64, (2, 6_000), np.uint8)
    block = histograms.with_joint_cells(
        {"cells": np.array([base, independent, base // 2, 63 - base])}
    )
    assert sorted(sorted(columns) for columns, _, _ in block["joints"]) == [
        [0, 2, 3],
        [1],
    ]
    row_indices = np.arange(0, 6_000, 2)
    node_indices = rng.integers(0, 3, 3_000)
    values = rng.integers(-9, 9, 3_000)
    expected = [
        np.bincount(node_indices * 64 + column[row_indices], values, 3 * 64)
        for column in block["cells"]
    ]
    np.testing.assert_array_equal(
        histograms._build_column_histograms(
            block, row_indices, node_indices, values, 3, 64
        ),
        expected,
    )


def test_row_bitsets_support_more_than_256_leaves():
    values = np.random.default_rng(0).integers(0, 301, 1_003)
    bitsets = histograms.RowBitsets(values[None])
    leaves = bitsets.by_leaf(
        histograms.pack_splits(
            [
                (2 * threshold, 0, threshold, 2 * threshold + 1)
                for threshold in range(300)
            ]
        )
    )
    np.testing.assert_array_equal(bitsets.places(list(leaves.values())), values)


def test_scans_read_only_joint_cells_and_stream_blocks_one_array_at_a_time(spark):
    df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "array_repeat(id % 9D, 36) AS points", "id AS lot"
    )
    layout = histograms.HistogramLayout(
        [np.arange(8) + 0.5] * 12 + [np.array([3.5])] * 24, 64
    )

    def with_margins(block):
        return block | {
            "margins": {
                fit_id: np.full(50_000, fit_id, np.float32) for fit_id in range(40)
            }
        }

    with Blocks.of(df) as blocks, scans._bin_blocks(blocks, layout, 1) as binned:
        assert binned.frame.selectExpr("sum(length(packed))").first()[0] < 50_000 * 12
        with binned.map_lazily(with_margins, checkpoint=False) as mapped:
            assert mapped._pieces.map(len).max() <= 50_000 * 8
            (block,) = mapped.values().collect()
    assert [set(margins) for margins in block["margins"].values()] == [
        {fit_id} for fit_id in range(40)
    ]
    feature_values = np.arange(50_000) % 9
    np.testing.assert_array_equal(
        layout.expand(block)["codes"], [feature_values] * 12 + [feature_values > 3] * 24
    )


def test_binning_does_not_load_whole_partition_into_worker_memory(spark, monkeypatch):
    def unpack_with_batch_sizes(batches):
        return (
            block | {"batch": np.array([batch.nbytes])}
            for batch in batches
            for block in unpack([batch])
        )

    monkeypatch.setattr(scans, "unpack", unpack_with_batch_sizes)
    df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 36) AS points", "id AS lot"
    )
    layout = histograms.HistogramLayout([np.array([0.5])] * 36, 64)
    with Blocks.of(df) as blocks, scans._bin_blocks(blocks, layout, 1) as binned:
        assert binned.reduce(lambda block: block["batch"].max(), max) < 8 << 20
