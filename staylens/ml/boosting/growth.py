"""Split finding and tree growth for boosted trees, based on aggregated histograms.

Gains and leaf values use the second-order formulas of Chen and Guestrin (2016); best-first growth follows
Ke et al. (2017).
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from staylens.ml.blocks import in_lots
from staylens.ml.boosting.histograms import (
    CURVATURE,
    GRADIENT,
    ROWS,
    BoostingFit,
    HistogramLayout,
    SplitRequest,
    Split,
    downcast_sums,
)

_MIN_GAIN = 1e-6
_EPSILON = 1e-12
# Split finding is batched across trees, using arrays small enough to fit in the CPU cache.
_CELL_BATCH_SIZE = 20_000


class _BestSplit(NamedTuple):
    """A node's best split, with leaf values for the node and its children, and the size of the smaller child."""

    gain: float
    cut: int
    own_value: float
    side_values: list[float]
    lighter_side: int
    least_weight: float
    least_rows: float


class GrowingTree:
    """A tree that grows by one level each time ``split_level`` receives the best splits for its ``wanted`` nodes.

    With a leaf limit, all leaves that currently rank among the best are split speculatively, and a split is pruned if
    better ones displace it later. This produces the same tree as splitting one leaf at a time, in far fewer scans.
    """

    def __init__(self, fit: BoostingFit, layout: HistogramLayout):
        self.fit = fit
        self.splits: list[Split] = []
        self.wanted = [0]
        # For each sibling pair in ``wanted``, the index of its parent in the previous level's ``wanted``.
        self.parents: list[int] = []
        self._layout = layout
        self.depth = 0
        self._values: list[float] = []
        self._choices: dict[int, _BestSplit] = {}
        self._first_children: dict[int, int] = {}
        self._chosen: dict[int, _BestSplit] = {}

    def suits(self, other: BoostingFit) -> bool:
        """Return whether a fit in the same family would grow an identical tree from the same margins."""
        if (
            other.min_child_weight < self.fit.min_child_weight
            or other.min_leaf_rows < self.fit.min_leaf_rows
        ):
            return False
        return all(
            split.least_weight >= other.min_child_weight
            and split.least_rows >= other.min_leaf_rows
            for split in self._chosen.values()
        )

    def values(self) -> np.ndarray:
        """Return the log odds at each node. Descendants of a pruned node inherit its value."""
        values = list(self._values)
        for node_id, _, _, left_child in self.splits:
            if node_id not in self._chosen:
                values[left_child] = values[left_child + 1] = values[node_id]
        return np.array(values)

    def finished(self) -> np.ndarray:
        """Return the final tree as one row per node: feature, unbinned threshold, left child, value and gain."""
        queue, rows = [0], []
        for node_id in queue:
            if split := self._chosen.get(node_id):
                feature, last_bin = self._layout.cuts[split.cut]
                rows.append(
                    (
                        feature,
                        self._layout.edges[feature][last_bin],
                        len(queue),
                        0.0,
                        split.gain,
                    )
                )
                queue += [
                    self._first_children[node_id],
                    self._first_children[node_id] + 1,
                ]
            else:
                rows.append((0, 0.0, 0, self._values[node_id], 0.0))
        return np.array(rows, float)

    def split_level(self, best_splits: Sequence[tuple]) -> None:
        """Split the selected nodes at this level and set ``wanted`` to the children that can be split further."""
        level_splits = dict(
            zip(self.wanted, map(_BestSplit._make, best_splits), strict=True)
        )
        self._values = self._values or [level_splits[0].own_value]
        self._choices |= level_splits
        self.depth += 1
        if self.fit.leaves:
            self._chosen = self._best_first()
        else:
            self._chosen |= {
                node_id: split
                for node_id, split in level_splits.items()
                if split.gain > _MIN_GAIN
            }

        last_split_node = (
            next(reversed(self._chosen), None)
            if len(self._chosen) + 1 == self.fit.leaves
            else None
        )
        smaller_children, larger_children, self.parents = [], [], []
        for index, (node_id, split) in enumerate(level_splits.items()):
            if node_id not in self._chosen:
                continue
            left_child = self._first_children[node_id] = len(self._values)
            self._values += split.side_values
            self.splits.append((node_id, *self._layout.cuts[split.cut], left_child))
            if self.depth != self.fit.max_depth and node_id != last_split_node:
                smaller_children.append(left_child + split.lighter_side)
                larger_children.append(left_child + 1 - split.lighter_side)
                self.parents.append(index)
        self.wanted = smaller_children + larger_children

    def _best_first(self) -> dict[int, _BestSplit]:
        """Select the nodes to split, in the order that leaf-wise growth would split them."""
        selected = {}
        leaf_heap = [(-self._choices[0].gain, 0)]
        while (
            leaf_heap
            and -leaf_heap[0][0] > _MIN_GAIN
            and len(selected) + 1 != self.fit.leaves
        ):
            _, node_id = heapq.heappop(leaf_heap)
            selected[node_id] = self._choices[node_id]
            if (left_child := self._first_children.get(node_id)) in self._choices:
                heapq.heappush(leaf_heap, (-self._choices[left_child].gain, left_child))
                heapq.heappush(
                    leaf_heap, (-self._choices[left_child + 1].gain, left_child + 1)
                )
        return selected


def choose_splits(
    questions: dict[int, SplitRequest],
    layout: HistogramLayout,
    sums: dict[int, np.ndarray],
    parents: dict[int, np.ndarray],
) -> Iterator[tuple[int, list[tuple], np.ndarray | None]]:
    """For each request in ``sums``, yield its ID, each node's best split, and the histograms (None at max depth)."""
    get_split_mask = cache(_sample_split_mask)

    def add_sibling_histograms(request: SplitRequest) -> np.ndarray:
        aggregated = sums[request.number]
        if not request.parents:
            return aggregated
        siblings = np.subtract(
            parents[request.number][:, request.parents], aggregated, dtype=np.int64
        )
        return np.concatenate([aggregated, downcast_sums(siblings)], axis=1)

    for batch in in_lots(
        map(questions.get, sums),
        lambda request: len(request.nodes) * layout.cells_per_node,
        _CELL_BATCH_SIZE,
    ):
        histograms = list(map(add_sibling_histograms, batch))
        splits_by_request = _find_splits_for_requests(
            batch, layout, np.concatenate(histograms, axis=1), get_split_mask
        )
        for request, best_splits, node_histograms in zip(
            batch, splits_by_request, histograms
        ):
            yield request.number, best_splits, (
                None if request.depth + 1 == request.fit.max_depth else node_histograms
            )


def _find_splits_for_requests(
    questions: Sequence[SplitRequest],
    layout: HistogramLayout,
    histograms: np.ndarray,
    get_split_mask: Callable,
) -> list[list[tuple]]:
    """Return each node's best split, grouped by request. ``histograms`` covers all nodes in request order."""
    node_counts = [len(request.nodes) for request in questions]
    fits = [request.fit for request in questions]
    params = [
        (
            fit.learning_rate,
            fit.l2 or _EPSILON,
            fit.min_child_weight or _EPSILON,
            fit.min_leaf_rows,
        )
        for fit in fits
    ]
    split_masks = [
        get_split_mask(
            layout,
            fit.seed,
            request.tree_no,
            fit.tree_columns,
            fit.level_columns,
            request.depth,
        )
        for fit, request in zip(fits, questions)
    ]
    node_params = np.repeat(params, node_counts, axis=0).T[:, :, None]
    best_splits = _find_best_splits(
        layout.left_sums(histograms),
        np.repeat(split_masks, node_counts, axis=0),
        *node_params,
    )
    return [
        best_splits[end - count : end]
        for count, end in zip(node_counts, np.cumsum(node_counts).tolist())
    ]


def _find_best_splits(
    left: np.ndarray,
    mask: np.ndarray,
    learning_rate: np.ndarray,
    l2: np.ndarray,
    min_weight: np.ndarray,
    min_rows: np.ndarray,
) -> list[tuple]:
    """Find each node's best split in ``mask`` for which both children meet ``min_weight`` and ``min_rows``."""
    right = left[:, :, -1:] - left
    has_row_counts = len(left) > ROWS
    mask &= np.minimum(left[CURVATURE], right[CURVATURE]) >= min_weight
    if has_row_counts:
        mask &= np.minimum(left[ROWS], right[ROWS]) >= min_rows
    gains = np.square(left[GRADIENT]) / (left[CURVATURE] + l2)
    gains += np.square(right[GRADIENT]) / (right[CURVATURE] + l2)
    gains -= gains[:, -1:].copy()
    gains *= mask

    nodes = np.arange(len(gains))
    best_cuts = gains.argmax(axis=1)
    stats = np.stack(
        [left[:, nodes, best_cuts], right[:, nodes, best_cuts], left[:, :, -1]], axis=2
    )
    values = -learning_rate * stats[GRADIENT] / (stats[CURVATURE] + l2)
    min_stats = stats.min(axis=2)
    min_sizes = min_stats[CURVATURE], (
        min_stats[ROWS] if has_row_counts else np.zeros(len(nodes))
    )
    fields = (
        gains[nodes, best_cuts],
        best_cuts,
        values[:, 2],
        values[:, :2],
        stats[-1, :, :2].argmin(axis=1),
        *min_sizes,
    )
    # Return plain tuples: tasks receive this package's classes by value and cannot pickle them by name.
    return list(zip(*(field.tolist() for field in fields)))


def _sample_split_mask(
    layout: HistogramLayout,
    seed: int,
    tree_no: int,
    tree_share: float,
    level_share: float,
    depth: int,
) -> np.ndarray:
    """Return a mask over the left sums that selects the features sampled for one tree level."""
    rng = np.random.default_rng([seed, tree_no])

    def sample_features(features: np.ndarray, fraction: float) -> np.ndarray:
        return (
            features
            if fraction >= 1
            else rng.permutation(features)[: max(1, int(fraction * len(features)))]
        )

    tree_features = sample_features(np.arange(len(layout.edges)), tree_share)
    *_, level_features = (
        sample_features(tree_features, level_share) for _ in range(depth + 1)
    )
    return np.append(
        np.bincount(level_features, minlength=len(layout.edges))[layout.cut_features]
        > 0,
        False,
    )
