"""A random forest of unlimited depth, trained in two phases (Panda et al., PLANET, 2009).

Nodes with many rows form each tree's upper levels, called the top tree. They are split using per-bin class
counts aggregated by Spark. Once a node is small enough, its rows are shuffled to a single task, which grows
its subtree locally.

By contrast, MLlib's random forest scans the data once per level, holds all nodes on the driver, and has no
stopping criterion for the size of the node being split.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylens.functions.vectors import to_vectors
from staylens.ml.base import NO_FOLD, Classifier, FoldScores, StageParam
from staylens.ml.bins import learn_bins, to_bins
from staylens.ml.blocks import Block, Blocks, in_lots, unpack
from staylens.ml.draws import splitmix64
from staylens.ml.forest.model import (
    TOP_TREE_NODE,
    TOP_TREE_BYTES,
    NODE_BYTES,
    PAYLOAD_SCHEMA,
    SUBTREE_KEY,
    SUBTREE_SCHEMA,
    SubforestSpec,
    ForestModel,
    build_payload_batch,
    build_subtree_batch,
    trees_per_wave,
)
from staylens.ml.forest.steps import (
    GrowingTree,
    SplitRules,
    best_splits,
    bootstrap_sample,
    can_split,
    count_node,
    grow_subtree,
    samples_by_node,
    pack_bins,
    total_counts,
    unpack_bins,
)
from staylens.ml.outline import summarise_training_data
from staylens.session import SMALL_ARROW_BATCH_CONF, task_count, with_settings
from staylens.storage import stage

# Top trees keyed by (held-out fold, tree index).
TopTrees = dict[tuple[int, int], GrowingTree]

# Conservative estimate of a top tree's memory use during training, per full-size subtree below it.
_TOP_TREE_BYTES_PER_SUBTREE = 128
_ROWS_PER_GROWING_TASK = 500_000
# Each block emits one payload per node it reaches, so tasks concatenate their blocks up to this size.
_ROWS_PER_BLOCK = 750_000


class ForestClassifier(Classifier):
    """A class-weighted random forest with Gini splits on bootstrap samples."""

    trees = StageParam(100, "number of trees")
    min_split = StageParam(9, "fewest distinct rows in a node that is split")
    split_features = StageParam(
        None, "candidate features per split; by default the square root of all"
    )
    weighting = StageParam("balanced", "class weights: balanced, ratio or none")
    bins = StageParam(256, "most bins of a feature")
    subtree_rows = StageParam(
        100_000,
        "most rows that one task grows a subtree from; it does not change the forest",
    )

    shuffles_rows = True

    def _fit_all(self, rows: DataFrame) -> ForestModel:
        return self._grow(rows, [NO_FOLD])

    def _score_folds(
        self,
        rows: DataFrame,
        validation_df: DataFrame,
        variants: list[Self],
        folds: list[int],
    ) -> FoldScores:
        # Variants that differ only in trees and min_split are scored as subforests of the largest, deepest forest.
        variant_groups = {}
        score_exprs = [""] * len(variants)
        for index, variant in enumerate(variants):
            shared_params = tuple(
                variant[name]
                for name in ("split_features", "weighting", "bins", "seed")
            )
            variant_groups.setdefault(shared_params, []).append(index)
        for group_id, indices in enumerate(variant_groups.values()):
            subforests = [
                SubforestSpec(variants[index]["trees"], variants[index]["min_split"])
                for index in indices
            ]
            tree_counts, min_splits = zip(*subforests)
            largest = variants[indices[0]].using(
                trees=max(tree_counts), min_split=min(min_splits)
            )
            validation_df = largest._grow(rows, folds).with_scores(
                validation_df, "fold", subforests, f"_scores{group_id}"
            )
            for position, index in enumerate(indices):
                score_exprs[index] = f"_scores{group_id}[{position}]"
        return FoldScores.within(
            validation_df.withColumn("scores", expr(f"array({', '.join(score_exprs)})"))
        )

    def _grow(self, rows: DataFrame, left_out: list[int]) -> ForestModel:
        with Blocks.of(rows.select(*self._training_columns())) as blocks:
            summary = summarise_training_data(blocks, 1, left_out)
            edges = learn_bins(blocks, self["bins"])
            binned = blocks.map(partial(_with_bins, edges=edges))
        num_candidates = min(
            self["split_features"] or math.isqrt(len(edges)), len(edges)
        )
        rules = {
            fold: SplitRules(
                len(edges),
                num_candidates,
                summary.class_weights(fold, self["weighting"]),
                self["min_split"],
            )
            for fold in left_out
        }
        spark = rows.sparkSession
        num_bins = np.array([len(feature_edges) + 1 for feature_edges in edges])
        top_tree_bytes = _TOP_TREE_BYTES_PER_SUBTREE * math.ceil(
            summary.rows / self["subtree_rows"]
        )
        trees_per_batch = trees_per_wave(
            spark, summary.rows * len(edges), top_tree_bytes
        )
        tree_keys = itertools.product(left_out, range(self["trees"]))
        subtree_dfs = []
        with binned, with_settings(spark, SMALL_ARROW_BATCH_CONF):
            # One scan grows all top trees by a level. Only the subtrees shuffle rows, so only they need small batches.
            for tree_batch in itertools.batched(
                tree_keys, max(1, TOP_TREE_BYTES // top_tree_bytes)
            ):
                for top_trees in itertools.batched(
                    self._grow_crowns(binned, tree_batch, rules).items(),
                    trees_per_batch,
                ):
                    subtree_dfs.append(
                        _grow_subtrees(binned, dict(top_trees), rules, num_bins)
                    )
        subtrees_df = reduce(DataFrame.union, subtree_dfs)
        size_expr = f"size(value) * {NODE_BYTES}L"
        sizes = subtrees_df.selectExpr(
            f"sum({size_expr})", f"max(IF(node = {TOP_TREE_NODE}, {size_expr}, 0))"
        ).first()
        return ForestModel(
            {"pieces": subtrees_df},
            features_col=self["features_col"],
            edges=[feature_edges.tolist() for feature_edges in edges],
            trees=self["trees"],
            size_bytes=sizes[0],
            crown_bytes=sizes[1] * len(left_out),
        )

    def _grow_crowns(
        self, blocks: Blocks, trees: tuple[tuple, ...], rules: dict
    ) -> TopTrees:
        root_counts = blocks.reduce(
            lambda block: np.array(
                [
                    total_counts(bootstrap_sample(block, *tree_key)[1])
                    for tree_key in trees
                ]
            )
        )
        seeds = splitmix64(
            np.array([self["seed"]]), np.array([tree_id for _, tree_id in trees])
        )
        top_tree_min_split = max(self["subtree_rows"] + 1, self["min_split"])
        top_trees = {
            (fold, tree_id): GrowingTree(
                seed, counts, rules[fold]._replace(min_split=top_tree_min_split)
            )
            for (fold, tree_id), seed, counts in zip(trees, seeds, root_counts)
        }
        while active_trees := {
            tree_key: top_tree
            for tree_key, top_tree in top_trees.items()
            if top_tree.open.size
        }:
            _split_open_nodes(blocks, active_trees, rules)
        return top_trees


def _with_bins(block: Block, edges: list[np.ndarray]) -> Block:
    bins = to_bins(block.pop("points"), edges)
    return block | {"codes": bins}


def _map_blocks_to_payloads(
    blocks: Blocks, map_fn: Callable[[Block], Iterator[pa.RecordBatch]], rows: int
) -> DataFrame:
    """Apply ``map_fn`` to concatenated blocks, each with a feature-major copy of ``codes`` added as ``columns``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in in_lots(
            unpack(batches), lambda part: len(part["lot"]), _ROWS_PER_BLOCK
        ):
            block = {
                name: np.concatenate([part.pop(name) for part in parts])
                for name in list(parts[0])
            }
            yield from map_fn(block | {"columns": block["codes"].T.copy()})

    num_partitions = task_count(blocks.frame.sparkSession, rows, _ROWS_PER_BLOCK)
    return blocks.frame.coalesce(num_partitions).mapInArrow(
        map_partition, PAYLOAD_SCHEMA
    )


def _max_sample_size(crowns: TopTrees) -> int:
    return max(int(top_tree.counts[0, 0]) for top_tree in crowns.values())


def _split_open_nodes(
    blocks: Blocks, crowns: TopTrees, rules: dict[int, SplitRules]
) -> None:
    """Grow the top trees by one level in a single scan, collecting only each node's best split to the driver."""
    tree_states = {
        tree_key: (top_tree.nodes, top_tree.slots(), top_tree.candidates)
        for tree_key, top_tree in crowns.items()
    }

    def build_histograms(block: Block) -> Iterator[pa.RecordBatch]:
        for tree_key, (nodes, slots, candidates) in tree_states.items():
            histograms = {}
            for node, rows, samples in samples_by_node(
                block, *tree_key, nodes, slots >= 0
            ):
                histogram = count_node(
                    block["columns"], rows, samples, candidates[slots[node]]
                )
                histograms[slots[node]] = [
                    field.astype(np.min_scalar_type(field.max())) for field in histogram
                ]
            yield build_payload_batch(*tree_key, histograms)

    def find_best_split(payloads: pa.Table) -> pa.Table:
        cells, counts = map(np.hstack, zip(*unpack(payloads.to_batches())))
        sums = np.array([np.bincount(cells, weights) for weights in counts]).astype(
            np.int64
        )
        nonempty_cells = np.flatnonzero(sums[0])
        splits = best_splits(
            nonempty_cells, sums[:, nonempty_cells], rules[payloads["fold"][0].as_py()]
        )
        splits[:, 0] = payloads["node"][0].as_py()
        return (
            payloads.select(["fold", "tree"])
            .slice(0, len(splits))
            .append_column("split", to_vectors(splits))
        )

    best_splits_df = (
        _map_blocks_to_payloads(blocks, build_histograms, _max_sample_size(crowns))
        .repartition(task_count(blocks.frame.sparkSession), *SUBTREE_KEY)
        .groupBy(*SUBTREE_KEY)
        .applyInArrow(find_best_split, "fold bigint, tree bigint, split array<bigint>")
    )
    splits = {tree_key: [] for tree_key in crowns}
    for row in best_splits_df.collect():
        splits[row.fold, row.tree].append(row.split)
    for tree_key, top_tree in crowns.items():
        top_tree.split(sorted(splits[tree_key]))


def _grow_subtrees(
    blocks: Blocks, crowns: TopTrees, rules: dict[int, SplitRules], num_bins: np.ndarray
) -> DataFrame:
    """Grow each splittable leaf's subtree in the task its rows are shuffled to, and stage them with the top trees."""
    routes, shuffle_rows = {}, 0
    for (fold, tree_id), top_tree in crowns.items():
        # A large leaf holds rows that no feature separates, such as duplicates. It is terminal, so skip the shuffle.
        needs_subtree = can_split(top_tree.counts, rules[fold]) & ~can_split(
            top_tree.counts, top_tree.rules
        )
        routes[fold, tree_id] = top_tree.nodes, top_tree.keys, needs_subtree
        shuffle_rows += int(top_tree.counts[needs_subtree, 0].sum())

    def route_to_leaves(block: Block) -> Iterator[pa.RecordBatch]:
        packed_bins = pack_bins(block["codes"], num_bins)
        for tree_key, (nodes, seeds, needs_subtree) in routes.items():
            leaf_samples = samples_by_node(block, *tree_key, nodes, needs_subtree)
            yield build_payload_batch(
                *tree_key,
                {
                    leaf: (seeds[leaf], packed_bins.take(rows, axis=0), samples)
                    for leaf, rows, samples in leaf_samples
                },
            )

    def fit_subtree(payloads: pa.Table) -> pa.Table:
        fold, tree_id, leaf = (payloads[name][0].as_py() for name in SUBTREE_KEY)
        seeds, packed_bins, samples = zip(*unpack(payloads.to_batches()))
        subtree = grow_subtree(
            seeds[0],
            unpack_bins(np.vstack(packed_bins), num_bins),
            np.concatenate(samples),
            rules[fold],
        )
        return pa.table(build_subtree_batch(fold, tree_id, leaf, subtree))

    spark = blocks.frame.sparkSession
    num_partitions = task_count(spark, shuffle_rows, _ROWS_PER_GROWING_TASK)
    routed_df = _map_blocks_to_payloads(
        blocks, route_to_leaves, _max_sample_size(crowns)
    ).repartition(num_partitions, *SUBTREE_KEY)
    subtrees_df = routed_df.groupBy(*SUBTREE_KEY).applyInArrow(
        fit_subtree, SUBTREE_SCHEMA
    )
    top_tree_table = pa.table(
        pa.concat_batches(
            [
                build_subtree_batch(*tree_key, TOP_TREE_NODE, top_tree.finished())
                for tree_key, top_tree in crowns.items()
            ]
        )
    )
    return stage(subtrees_df.union(spark.createDataFrame(top_tree_table).coalesce(1)))
