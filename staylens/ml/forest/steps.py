"""Tree training primitives: build per-bin class histograms from rows, then find Gini splits from their sums.

All randomness comes from hashing the row or the node's path. Splits are therefore independent of how rows are
partitioned, and pruning a tree gives the same result as training it with a larger ``min_split``.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from staylens.ml.blocks import Block, run_starts
from staylens.ml.draws import splitmix64, uniform
from staylens.ml.trees import Tree, take_unchecked, traverse_tree

# A row's bootstrap count is Poisson-distributed with mean 1. A count above 15 has a probability of about 1e-14.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])
_USUAL_COPIES = 4

# Each sample is encoded in 5 bits as 2 * bootstrap count + label. The three counts tracked are distinct rows
# and the bootstrap counts of the negative (retained) and positive (churned) classes.
_DRAW_BITS, _BIN_BITS = 5, 8
_COUNTS_OF_DRAW = np.array(
    [
        (1, sample // 2 * (1 - sample % 2), sample // 2 * (sample % 2))
        for sample in range(32)
    ]
).T
_SPLIT_FIELDS = 6

# The three counts are summed as bit fields of one integer. Limiting the rows per sum prevents field overflow.
_COUNT_BITS, _ROWS_PER_SUM = 21, 1 << 17
_COUNT_SHIFTS = _COUNT_BITS * np.arange(3)[:, None]
_PACKED_COUNTS = (_COUNTS_OF_DRAW << _COUNT_SHIFTS).sum(axis=0)
_ROWS_AT_ONCE, _DRAWN_AT_ONCE = 8_192, 16_000
_TABLE_CELLS = 2_000_000


class SplitRules(NamedTuple):
    """Split settings: feature count, candidate features per node, class weights and minimum rows to split."""

    features: int
    candidates: int
    class_weights: np.ndarray
    min_split: int


def bootstrap_sample(
    block: Block, left_out: int, tree_no: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bins and encoded samples for the rows in a tree's bootstrap sample."""
    in_bag_rows, samples = _draw_sample(block, left_out, tree_no)
    return block["codes"].take(in_bag_rows, axis=0), samples.take(in_bag_rows)


def samples_by_node(
    block: Block, left_out: int, tree_no: int, top_tree: Tree, leaf_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (leaf, row indices, encoded samples) for each leaf in ``leaf_mask`` reached by the block's in-bag rows."""
    in_bag_rows, samples = _draw_sample(block, left_out, tree_no)
    for node, rows in rows_by_leaf(
        top_tree, block["columns"].T, leaf_mask, in_bag_rows
    ):
        yield node, rows, samples.take(rows)


def _draw_sample(
    block: Block, left_out: int, tree_no: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's in-bag row indices, and the encoded bootstrap count and label of every row in the block."""

    def sample_poisson(row_hashes: np.ndarray) -> np.ndarray:
        uniforms = uniform(row_hashes, tree_no)
        counts = sum(
            (uniforms > limit).view(np.uint8) for limit in _POISSON_CDF[:_USUAL_COPIES]
        )
        tail_rows = np.flatnonzero(counts == _USUAL_COPIES)
        counts[tail_rows] = np.searchsorted(_POISSON_CDF, uniforms[tail_rows])
        return counts

    chunks = np.array_split(block["lot"], 1 + len(block["lot"]) // _DRAWN_AT_ONCE)
    bootstrap_counts = np.concatenate(list(map(sample_poisson, chunks)))
    return (
        np.flatnonzero((bootstrap_counts > 0) & (block["fold"] != left_out)),
        2 * bootstrap_counts + block["label"],
    )


def pack_bins(bins: np.ndarray, num_bins: np.ndarray) -> np.ndarray:
    """Pack bins for shuffling, storing each binary feature as a bit instead of a byte."""
    is_nonbinary = num_bins > 2
    return np.hstack(
        [
            bins.compress(is_nonbinary, axis=1),
            np.packbits(bins.compress(~is_nonbinary, axis=1), axis=1),
        ]
    )


def unpack_bins(packed_bins: np.ndarray, num_bins: np.ndarray) -> np.ndarray:
    is_nonbinary = num_bins > 2
    nonbinary_bins, bits = np.hsplit(packed_bins, [is_nonbinary.sum()])
    binary_bins = np.unpackbits(bits, axis=1)[
        :, : len(is_nonbinary) - nonbinary_bins.shape[1]
    ]
    return np.hstack([binary_bins, nonbinary_bins]).take(
        is_nonbinary.argsort(kind="stable").argsort(), axis=1
    )


def total_counts(samples: np.ndarray) -> np.ndarray:
    return _COUNTS_OF_DRAW @ np.bincount(samples, minlength=1 << _DRAW_BITS)


def count_node(
    columns: np.ndarray, rows: np.ndarray, samples: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build histograms like ``count_cells`` for one large node's ``rows``, reading only its candidate ``columns``."""
    counts = np.zeros((3, len(candidates) << _BIN_BITS), np.int64)
    for start in range(0, len(rows), _ROWS_PER_SUM):
        batch = slice(start, start + _ROWS_PER_SUM)
        packed_counts = take_unchecked(_PACKED_COUNTS, samples[batch]).view(np.int64)
        histograms = np.zeros((len(candidates), 1 << _BIN_BITS), np.int64)
        for histogram, feature in zip(histograms, candidates):
            np.add.at(
                histogram, take_unchecked(columns[feature], rows[batch]), packed_counts
            )
        counts += histograms.ravel() >> _COUNT_SHIFTS & (1 << _COUNT_BITS) - 1
    cells = np.flatnonzero(counts[0])
    return cells, counts.take(cells, axis=1)


def count_cells(
    bins: np.ndarray,
    samples: np.ndarray,
    slots: np.ndarray,
    candidates: np.ndarray,
    num_bins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and counts of the non-empty histogram cells.

    A cell ID encodes the open node (``slot``), candidate feature and bin. ``num_bins`` has one entry per feature.
    """
    sizes = num_bins[candidates]
    if sizes.sum() > _TABLE_CELLS and len(candidates) > 1:
        half = len(candidates) // 2
        is_lower = slots < half
        lower = count_cells(
            bins[is_lower],
            samples[is_lower],
            slots[is_lower],
            candidates[:half],
            num_bins,
        )
        upper = count_cells(
            bins[~is_lower],
            samples[~is_lower],
            slots[~is_lower] - half,
            candidates[half:],
            num_bins,
        )
        return np.append(
            lower[0], upper[0] + (candidates[:half].size << _BIN_BITS)
        ), np.hstack([lower[1], upper[1]])

    # Size each histogram to its feature's number of bins, which keeps the table small even at deep levels.
    starts = sizes.cumsum().reshape(sizes.shape) - sizes
    features = candidates.T.copy()
    feature_starts = starts.T.copy()
    tables = []
    for start in range(0, len(slots), _ROWS_AT_ONCE):
        if not start % _ROWS_PER_SUM:
            tables.append(np.zeros(sizes.sum(), np.int64))
        batch = slice(start, start + _ROWS_AT_ONCE)
        # An unpickled array has its own dtype instance, which puts ``add.at`` on a much slower path without the view.
        batch_slots = slots[batch]
        packed_counts = take_unchecked(_PACKED_COUNTS, samples[batch]).view(np.int64)
        offsets = np.arange(len(batch_slots)) * bins.shape[1]
        for feature, feature_start in zip(features, feature_starts):
            if len(candidates) == 1:
                indices = bins[batch, feature[0]] + feature_start
            else:
                indices = take_unchecked(feature_start, batch_slots) + take_unchecked(
                    bins[batch], take_unchecked(feature, batch_slots) + offsets
                )
            np.add.at(tables[-1], indices, packed_counts)
    indices = (reduce(np.bitwise_or, tables) != 0).nonzero()[0]
    counts = sum(
        table.take(indices) >> _COUNT_SHIFTS & (1 << _COUNT_BITS) - 1
        for table in tables
    )
    num_nonempty = np.diff(
        np.searchsorted(indices, starts.ravel()), append=len(indices)
    )
    return (
        indices
        + ((np.arange(starts.size) << _BIN_BITS) - starts.ravel()).repeat(num_nonempty),
        counts,
    )


def best_splits(cells: np.ndarray, counts: np.ndarray, rules: SplitRules) -> np.ndarray:
    """Return one row per splittable node: its slot, best candidate index, threshold and left child counts."""
    starts = run_starts(cells >> _BIN_BITS)
    lengths = np.diff(starts, append=len(cells))
    prefix_sums = np.zeros((3, len(cells) + 1), np.int64)
    np.cumsum(counts, axis=1, out=prefix_sums[:, 1:])
    # There is a split point after every cell except the last one of each candidate feature.
    split_points = np.delete(np.arange(len(cells)), starts + lengths - 1)
    if not split_points.size:
        return np.empty((0, _SPLIT_FIELDS), np.int64)
    sums_at_split = prefix_sums.take(split_points + 1, axis=1)
    left_counts = sums_at_split - prefix_sums.take(
        np.repeat(starts, lengths - 1), axis=1
    )
    right_counts = (
        prefix_sums.take(np.repeat(starts + lengths, lengths - 1), axis=1)
        - sums_at_split
    )

    def compute_purity(child_counts: np.ndarray) -> np.ndarray:
        negatives = child_counts[1] * rules.class_weights[0]
        positives = child_counts[2] * rules.class_weights[1]
        return (negatives * negatives + positives * positives) / (negatives + positives)

    # Maximising the summed purity minimises the weighted Gini impurity. Ties go to the first split.
    scores = compute_purity(left_counts) + compute_purity(right_counts)
    slots = cell_slots(cells[split_points], rules)
    node_starts = run_starts(slots)
    best = np.flatnonzero(
        scores
        == np.repeat(
            np.maximum.reduceat(scores, node_starts),
            np.diff(node_starts, append=len(slots)),
        )
    )
    best = best[run_starts(slots[best])]
    lower_cells = cells[split_points[best]]
    upper_cells = cells[split_points[best] + 1]
    # Place the threshold midway between the two non-empty bins.
    threshold = (lower_cells + upper_cells - 1) // 2 % (1 << _BIN_BITS)
    return np.column_stack(
        [
            slots[best],
            (lower_cells >> _BIN_BITS) % rules.candidates,
            threshold,
            left_counts[:, best].T,
        ]
    )


def cell_slots(cells: np.ndarray, rules: SplitRules) -> np.ndarray:
    return (cells >> _BIN_BITS) // rules.candidates


def can_split(counts: np.ndarray, rules: SplitRules) -> np.ndarray:
    """Return a mask of the nodes that have at least ``min_split`` rows and contain both classes."""
    return (counts[:, 0] >= rules.min_split) & (counts[:, 1] > 0) & (counts[:, 2] > 0)


class GrowingTree:
    """A tree that grows level by level. ``open`` lists the nodes that are still to be split."""

    def __init__(self, key: int, counts: np.ndarray, rules: SplitRules):
        self.rules = rules
        self.keys = np.array([key], np.uint64)
        self.counts = np.array([counts])
        self.nodes = {
            name: np.zeros(1, np.intp) for name in ("feature", "threshold", "left")
        }
        self.open = np.flatnonzero(can_split(self.counts, rules))
        self._draw_candidates(np.zeros(len(self.open), int))

    def slots(self) -> np.ndarray:
        """Return each node's index in ``open``, or -1 if it is not open."""
        slots = np.full(len(self.keys), -1)
        slots[self.open] = np.arange(len(self.open))
        return slots

    def split(self, splits: ArrayLike) -> None:
        """Apply the output of ``best_splits``. Nodes with only constant candidates retry with the next features."""
        splits = np.asarray(splits, np.int64).reshape(-1, _SPLIT_FIELDS)
        slots, left_counts = splits[:, 0], splits[:, 3:]
        parents = self.open[slots]
        first_child = len(self.keys)
        self.nodes["feature"][parents] = self.candidates[slots, splits[:, 1]]
        self.nodes["threshold"][parents] = splits[:, 2]
        self.nodes["left"][parents] = first_child + 2 * np.arange(len(parents))
        child_counts = np.hstack(
            [left_counts, self.counts[parents] - left_counts]
        ).reshape(-1, 3)
        self.nodes = {
            name: np.append(field, np.zeros(len(child_counts), np.intp))
            for name, field in self.nodes.items()
        }
        self.keys = np.append(
            self.keys, splitmix64(self.keys[parents, None], np.arange(2))
        )
        self.counts = np.vstack([self.counts, child_counts])

        num_tried = self._tried + self.rules.candidates
        should_retry = num_tried < self.rules.features
        should_retry[slots] = False
        open_children = first_child + np.flatnonzero(
            can_split(child_counts, self.rules)
        )
        self.open = np.append(self.open[should_retry], open_children)
        self._draw_candidates(
            np.append(num_tried[should_retry], np.zeros(len(open_children), int))
        )

    def finished(self) -> Tree:
        """Return the compact tree, with each node's row count (``rows``) and class-weighted churn rate (``value``)."""
        weights = self.counts[:, 1:] * self.rules.class_weights
        value = np.divide(
            weights[:, 1],
            weights.sum(axis=1),
            out=np.full(len(weights), 0.5),
            where=weights.any(axis=1),
        )
        dtypes = {"feature": np.uint16, "threshold": np.uint8, "left": np.int32}
        compact = {
            name: field.astype(dtypes[name]) for name, field in self.nodes.items()
        }
        return compact | {
            "value": value.astype(np.float32),
            "rows": self.counts[:, 0].astype(np.float32),
        }

    def _draw_candidates(self, num_tried: np.ndarray) -> None:
        """Select each open node's candidates from its own random feature permutation, starting at ``num_tried``."""
        self._tried = num_tried
        num_features = self.rules.features
        order = splitmix64(
            self.keys[self.open, None], np.arange(num_features) + 2
        ).argsort(axis=1)
        self.candidates = np.take_along_axis(
            order,
            (num_tried[:, None] + np.arange(self.rules.candidates)) % num_features,
            1,
        )


def grow_subtree(
    key: int, bins: np.ndarray, samples: np.ndarray, rules: SplitRules
) -> Tree:
    """Grow the full subtree below a node whose rows fit in a single task."""
    tree = GrowingTree(key, total_counts(samples), rules)
    node_ids, num_bins = (
        np.zeros(len(samples), np.intp),
        bins.max(axis=0, initial=0).astype(np.intp) + 1,
    )
    offsets = np.arange(len(samples)) * bins.shape[1]
    while tree.open.size:
        slots = tree.slots().take(node_ids)
        if len(active_rows := np.flatnonzero(slots >= 0)) < len(slots):
            bins, samples, node_ids, slots = (
                field.take(active_rows, axis=0)
                for field in (bins, samples, node_ids, slots)
            )
        tree.split(
            best_splits(
                *count_cells(bins, samples, slots, tree.candidates, num_bins), rules
            )
        )
        feature, threshold, left = (
            tree.nodes[name].take(node_ids) for name in ("feature", "threshold", "left")
        )
        node_ids = np.where(
            left,
            left + (bins.take(offsets[: len(left)] + feature) > threshold),
            node_ids,
        )
    return tree.finished()


def single_leaf(value: float) -> Tree:
    return dict.fromkeys(("feature", "threshold", "left", "rows"), np.zeros(1, int)) | {
        "value": np.array([value])
    }


def rows_by_leaf(
    tree: Tree,
    bins: np.ndarray,
    leaf_mask: np.ndarray | None = None,
    row_subset: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (leaf, row indices) for a small tree. If ``leaf_mask`` is given, skip branches with no selected leaf."""
    feature, threshold, left = (
        tree[name].tolist() for name in ("feature", "threshold", "left")
    )
    should_visit = [True] * len(left) if leaf_mask is None else leaf_mask.tolist()
    for node in np.flatnonzero(tree["left"])[::-1].tolist():
        should_visit[node] = should_visit[left[node]] or should_visit[left[node] + 1]
    stack = (
        [(0, np.arange(len(bins)) if row_subset is None else row_subset)]
        if should_visit[0]
        else []
    )
    while stack:
        node, rows = stack.pop()
        if rows.size and left[node]:
            column = bins[:, feature[node]]
            goes_right = (
                column.take(rows) if column.flags.contiguous else column[rows]
            ) > threshold[node]
            branches = (left[node], ~goes_right), (left[node] + 1, goes_right)
            stack += [
                (child, rows.compress(mask))
                for child, mask in branches
                if should_visit[child]
            ]
        elif rows.size:
            yield node, rows


def leaf_values(tree: Tree, bins: np.ndarray, min_splits: list[int]) -> np.ndarray:
    """Return each row's prediction per ``min_split``, stopping at the first node on its path with fewer rows."""
    internal_nodes = np.flatnonzero(tree["left"])
    parent = np.zeros(len(tree["left"]), np.intp)
    parent[tree["left"][internal_nodes]] = parent[tree["left"][internal_nodes] + 1] = (
        internal_nodes
    )
    leaves, values = traverse_tree(tree, bins), []
    for min_split in min_splits:
        node_ids = leaves.copy()
        while (
            pruned_rows := np.flatnonzero(
                (tree["rows"][parent[node_ids]] < min_split) & (node_ids > 0)
            )
        ).size:
            node_ids[pruned_rows] = parent[node_ids[pruned_rows]]
        values.append(tree["value"][node_ids])
    return np.column_stack(values).astype(float)
