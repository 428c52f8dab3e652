"""A fitted random forest, stored as a table with one row per top tree (a tree's upper levels) or subtree.

A forest no larger than ``broadcast_bytes`` is broadcast for scoring. For a larger one, rows are routed through
the top trees and shuffled to the subtrees they reach, one batch of trees at a time. Rows are shuffled in
bundles, each covering a fixed range of row IDs.
"""

import itertools
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from staylens.functions.vectors import to_matrix, to_vectors, make_vector_udf
from staylens.ml.base import NO_FOLD, ClassifierModel, StageParam
from staylens.ml.bins import to_bins
from staylens.ml.blocks import pack, run_starts, unpack
from staylens.ml.forest.steps import (
    leaf_values,
    rows_by_leaf,
    single_leaf,
    pack_bins,
    unpack_bins,
)
from staylens.ml.trees import Tree
from staylens.operators.joins import cogroup_in_lanes
from staylens.session import task_count
from staylens.storage import (
    Materialiser,
    materialise,
    set_aside,
    stage,
    temporary_tables,
)

# A subtree is keyed by its tree's held-out fold, the tree index, and the top-tree leaf it is rooted at.
SUBTREE_KEY = ("fold", "tree", "node")
_KEY_SCHEMA = "fold bigint, tree bigint, node bigint"
SUBTREE_SCHEMA = (
    f"{_KEY_SCHEMA}, feature array<int>, threshold array<smallint>, left array<int>, value array<float>, "
    "rows array<float>"
)
PAYLOAD_SCHEMA = f"{_KEY_SCHEMA}, packed binary"
TOP_TREE_NODE = -1

_NODE_FIELDS = {
    "feature": np.int32,
    "threshold": np.int16,
    "left": np.int32,
    "value": np.float32,
    "rows": np.float32,
}
NODE_BYTES = sum(np.dtype(dtype).itemsize for dtype in _NODE_FIELDS.values())

# Top-tree size and shuffle volume both scale with the data, so trees are batched to stay within these limits.
TOP_TREE_BYTES = 32 << 20
_SHUFFLED_BYTES_PER_CORE = 256 << 20

# A bundle emits one payload per subtree it reaches, so it must have far more rows than a tree has subtrees.
_ROWS_PER_BUNDLE = 131_072
_ROWS_PER_LANE = 500_000


class SubforestSpec(NamedTuple):
    """The first ``trees`` trees of a forest, pruned at nodes with fewer than ``min_split`` rows."""

    trees: int
    min_split: int


def build_subtree_batch(
    fold: int, tree: int, node: int, subtree: Tree
) -> pa.RecordBatch:
    fields = {
        name: pa.array([subtree[name].astype(dtype)])
        for name, dtype in _NODE_FIELDS.items()
    }
    return pa.record_batch({"fold": [fold], "tree": [tree], "node": [node]} | fields)


def build_payload_batch(
    fold: int, tree: int, payloads: dict[int, object]
) -> pa.RecordBatch:
    """Build a record batch with one pickled payload for each given node of a tree."""
    nodes = np.fromiter(payloads, np.int64)
    key_columns = {
        "fold": np.full_like(nodes, fold),
        "tree": np.full_like(nodes, tree),
        "node": nodes,
    }
    return pa.record_batch(key_columns | {"packed": _pickle_values(payloads.values())})


def trees_per_wave(spark: SparkSession, binned_bytes: int, crown_bytes: int) -> int:
    """Return the number of trees to train or score per batch. Each shuffles at most one copy of the binned rows."""
    max_trees_by_shuffle = (
        task_count(spark) * _SHUFFLED_BYTES_PER_CORE // max(binned_bytes, 1)
    )
    return max(1, min(max_trees_by_shuffle, TOP_TREE_BYTES // crown_bytes))


class ForestModel(ClassifierModel):
    """Scores each row as the class-weighted churn rate of its leaf, averaged over all trees."""

    edges = StageParam([], "upper bin edges of each feature")
    trees = StageParam(0, "number of trees")
    size_bytes = StageParam(0, "size of all pieces")
    crown_bytes = StageParam(0, "most bytes in the crowns of one tree number")
    broadcast_bytes = StageParam(128 << 20, "largest forest that is sent to every task")

    # Cached so the forest is broadcast only once across streaming micro-batches.
    _sent: Broadcast | None = None

    def _transform(self, rows: DataFrame) -> DataFrame:
        full_forest = SubforestSpec(self["trees"], min_split=0)
        scored_df = self.with_scores(
            rows.withColumn("_fold", lit(NO_FOLD)), "_fold", [full_forest], "_scores"
        )
        return scored_df.withColumn(self["probability_col"], col("_scores")[0]).drop(
            "_fold", "_scores"
        )

    def with_scores(
        self, rows: DataFrame, fold: str, subforests: list[SubforestSpec], output: str
    ) -> DataFrame:
        """Add an array column with one score per subforest, using the trees that held out the row's fold."""
        can_broadcast = self["size_bytes"] <= self["broadcast_bytes"]
        return (self._score_by_broadcast if can_broadcast else self._score_by_join)(
            rows, fold, subforests, output
        )

    def _score_by_broadcast(
        self, rows: DataFrame, fold: str, subforests: list[SubforestSpec], output: str
    ) -> DataFrame:
        subtrees_bc = self._sent = self._sent or _broadcast_subtrees(
            self.tables["pieces"]
        )
        edges = list(map(np.array, self["edges"]))
        tree_counts, min_splits, min_split_indices = _subforest_arrays(subforests)

        def sum_votes(held_out_fold: int, bins: np.ndarray) -> np.ndarray:
            sums = np.zeros((len(bins), len(tree_counts)))
            for tree_id in range(tree_counts.max()):
                top_tree = subtrees_bc.value[held_out_fold, tree_id, TOP_TREE_NODE]
                for leaf, indices in rows_by_leaf(top_tree, bins):
                    subtree = subtrees_bc.value.get(
                        (held_out_fold, tree_id, leaf), top_tree
                    )
                    votes = leaf_values(subtree, bins.take(indices, axis=0), min_splits)
                    sums[indices] += votes[:, min_split_indices] * (
                        tree_id < tree_counts
                    )
            return sums

        def forest_scores(points: np.ndarray, folds: np.ndarray) -> np.ndarray:
            bins = to_bins(points, edges)
            sums = np.empty((len(points), len(tree_counts)))
            for held_out_fold in np.unique(folds):
                sums[folds == held_out_fold] = sum_votes(
                    held_out_fold, bins[folds == held_out_fold]
                )
            return sums / tree_counts

        return rows.withColumn(
            output,
            make_vector_udf(forest_scores, returns_vector=True)(
                self["features_col"], fold
            ),
        )

    def _score_by_join(
        self, rows: DataFrame, fold: str, subforests: list[SubforestSpec], output: str
    ) -> DataFrame:
        spark = rows.sparkSession
        rows = set_aside(rows.withColumn("_row", monotonically_increasing_id()))
        features_df = rows.select(
            "_row", col(self["features_col"]).alias("point"), col(fold).alias("fold")
        ).dropna()
        features_df = materialise(self._bundled(features_df))
        trees_per_batch = trees_per_wave(
            spark, rows.count() * len(self["edges"]), self["crown_bytes"]
        )
        means_sql = ", ".join(
            f"sum(votes[{index}]) / {subforest.trees}"
            for index, subforest in enumerate(subforests)
        )
        with temporary_tables(spark) as store:
            vote_dfs = [
                self._votes(features_df, trees, subforests, store)
                for trees in itertools.batched(range(self["trees"]), trees_per_batch)
            ]
            scores_df = stage(
                reduce(DataFrame.union, vote_dfs)
                .groupBy("_row")
                .agg(expr(f"array({means_sql})").alias(output))
            )
        return rows.join(scores_df, "_row", "left").drop("_row")

    def _votes(
        self,
        points: DataFrame,
        trees: tuple[int, ...],
        subforests: list[SubforestSpec],
        store: Materialiser,
    ) -> DataFrame:
        """Materialise each row's ``votes`` summed over the given trees. Rows and votes are shuffled in bundles."""
        tree_counts, min_splits, min_split_indices = _subforest_arrays(subforests)
        num_bins = self._widths()
        subtrees_df = self.tables["pieces"].filter(
            col("tree").between(trees[0], trees[-1])
        )

        def score_subtree(payloads: pa.Table, subtree_table: pa.Table) -> pa.Table:
            offset_deltas, packed_bins, values = zip(*unpack(payloads.to_batches()))
            subtree = next(_iter_trees(subtree_table), single_leaf(values[0]))
            tree_id = payloads["tree"][0].as_py()
            votes = leaf_values(
                subtree, unpack_bins(np.vstack(packed_bins), num_bins), min_splits
            ).astype("f4")
            bundle_votes = zip(
                itertools.repeat(tree_id),
                offset_deltas,
                np.split(votes, np.cumsum(list(map(len, offset_deltas)))[:-1]),
            )
            return pa.table(
                {"packed": _pickle_values(bundle_votes), "bundle": payloads["bundle"]}
            )

        def aggregate_votes(bundle_votes: pa.Table) -> pa.Table:
            # Pre-aggregate votes from trees that belong to the same subforests.
            partial_sums = defaultdict(
                lambda: np.zeros((len(min_splits), _ROWS_PER_BUNDLE))
            )
            has_votes = np.zeros(_ROWS_PER_BUNDLE, bool)
            for tree_id, offset_deltas, votes in unpack(bundle_votes.to_batches()):
                offsets = offset_deltas.cumsum(dtype=np.intp)
                for sums, min_split_votes in zip(
                    partial_sums[tuple(tree_id < tree_counts)], votes.T
                ):
                    sums[offsets] += min_split_votes
                has_votes[offsets] = True
            totals = sum(
                sums.T[has_votes][:, min_split_indices] * has_tree
                for has_tree, sums in partial_sums.items()
            )
            base_row_id = bundle_votes["bundle"][0].as_py() * _ROWS_PER_BUNDLE
            return pa.table(
                {
                    "_row": base_row_id + np.flatnonzero(has_votes),
                    "votes": to_vectors(totals),
                }
            )

        schema = "packed binary, bundle bigint"
        # Routing the rows through the top trees a second time is cheaper than persisting a copy per tree.
        routed_df = self._down_the_crowns(
            points,
            _broadcast_subtrees(subtrees_df.filter(col("node") == TOP_TREE_NODE)),
        )
        votes_df = cogroup_in_lanes(
            routed_df,
            subtrees_df,
            SUBTREE_KEY,
            "bundle",
            score_subtree,
            schema,
            _ROWS_PER_LANE,
            weight="size",
            is_stored=True,
        )
        repartitioned_df = votes_df.repartition(
            task_count(points.sparkSession, points.rdd.getNumPartitions() * 2), "bundle"
        )
        return store(
            repartitioned_df.groupBy("bundle").applyInArrow(
                aggregate_votes, "_row bigint, votes array<double>"
            )
        )

    def _down_the_crowns(self, points: DataFrame, top_trees_bc: Broadcast) -> DataFrame:
        """Emit a payload per bundle and top-tree leaf reached: delta-encoded row offsets, bins and the leaf value."""
        num_bins = self._widths()

        def route_to_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle_id, bundle_fold, offsets, packed_bins in unpack(batches):
                bins = np.asfortranarray(unpack_bins(packed_bins, num_bins))
                for (fold, tree_id, _), top_tree in top_trees_bc.value.items():
                    if fold != bundle_fold:
                        continue
                    payloads = {
                        leaf: (
                            _delta_encode(offsets[indices]),
                            packed_bins.take(indices, axis=0),
                            float(top_tree["value"][leaf]),
                        )
                        for leaf, indices in rows_by_leaf(top_tree, bins)
                    }
                    sizes = np.array(
                        [
                            len(offset_deltas)
                            for offset_deltas, _, _ in payloads.values()
                        ]
                    )
                    payload_batch = build_payload_batch(
                        fold, tree_id, payloads
                    ).append_column("bundle", np.full_like(sizes, bundle_id))
                    yield payload_batch.append_column("size", sizes)

        return points.mapInArrow(
            route_to_leaves, f"{PAYLOAD_SCHEMA}, bundle bigint, size bigint"
        )

    def _bundled(self, points: DataFrame) -> DataFrame:
        """Return one serialised record per bundle and fold, holding its row offsets and bit-packed bins."""
        edges = list(map(np.array, self["edges"]))
        num_bins = self._widths()

        def split_by_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                packed_bins = pack_bins(
                    to_bins(to_matrix(batch["point"]), edges), num_bins
                )
                columns = (
                    batch["_row"].to_numpy().copy(),
                    batch["fold"].to_numpy().copy(),
                    packed_bins,
                )
                starts = run_starts(columns[0] // _ROWS_PER_BUNDLE)
                yield from zip(*(np.split(column, starts[1:]) for column in columns))

        def pack_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for bundle_id, chunks in itertools.groupby(
                split_by_bundle(batches), lambda chunk: chunk[0][0] // _ROWS_PER_BUNDLE
            ):
                row_ids, folds, packed_bins = map(np.concatenate, zip(*chunks))
                for fold in np.unique(folds):
                    # Sort by row ID, since a task may read a table's part files in any order.
                    indices = np.flatnonzero(folds == fold)[
                        row_ids[folds == fold].argsort()
                    ]
                    yield pack(
                        (
                            bundle_id,
                            fold,
                            (row_ids[indices] % _ROWS_PER_BUNDLE).astype(np.int32),
                            packed_bins[indices],
                        )
                    )

        return points.mapInArrow(pack_bundles, "packed binary")

    def _widths(self) -> np.ndarray:
        return np.array([len(feature_edges) + 1 for feature_edges in self["edges"]])


def _delta_encode(offsets: np.ndarray) -> np.ndarray:
    """Delta-encode ascending offsets so that they fit in a smaller dtype."""
    deltas = offsets.copy()
    deltas[1:] -= offsets[:-1]
    return deltas.astype(np.min_scalar_type(deltas.max()))


def _iter_trees(pieces: pa.Table) -> Iterator[Tree]:
    for row in range(pieces.num_rows):
        yield {name: pieces[name][row].values.to_numpy() for name in _NODE_FIELDS}


def _broadcast_subtrees(pieces: DataFrame) -> Broadcast:
    """Collect the subtrees and broadcast them keyed by ``SUBTREE_KEY``. The caller must check their size first."""
    table = pieces.toArrow()
    keys = zip(*(table[name].to_pylist() for name in SUBTREE_KEY))
    return pieces.sparkSession.sparkContext.broadcast(
        dict(zip(keys, _iter_trees(table)))
    )


def _pickle_values(values: Iterable) -> pa.Array:
    return pa.array(
        [pickle.dumps(value, pickle.HIGHEST_PROTOCOL) for value in values], pa.binary()
    )


def _subforest_arrays(
    subforests: list[SubforestSpec],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tree counts, the distinct ``min_split`` values, and each subforest's index into those values."""
    tree_counts, min_splits = np.transpose(subforests)
    return tree_counts, *np.unique(min_splits, return_inverse=True)
