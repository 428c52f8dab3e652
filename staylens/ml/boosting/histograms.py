"""Executor-side boosting: aggregate a block's gradients and Hessians by tree node, feature and bin."""

import itertools
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from staylens.ml.bins import to_bins
from staylens.ml.blocks import Block, in_lots, run_starts
from staylens.ml.draws import uniform
from staylens.ml.logistic import logistic
from staylens.ml.trees import take_unchecked

# (node, feature, last bin that goes left, left child). The right child is left child + 1.
Split = tuple[int, int, int, int]

# Histogram statistics: gradient, Hessian and row count. Rows are counted only for fits that set min_leaf_rows.
GRADIENT, CURVATURE, ROWS = range(3)

# Gradients and Hessians are quantised at this scale. Their sums are then exact, so partitioning cannot change a tree.
_GRADIENT_SCALE = 2.0**20
_UNITS = np.array([1 / _GRADIENT_SCALE, 1 / _GRADIENT_SCALE, 1])

_ROW_BATCH_SIZE = 16_000
# Aggregating columns jointly saves a pass over the block, which is worth one extra addition per this many rows.
_ROWS_PER_ADDITION = 4
# Adding a row to a histogram costs about as much as zeroing and scanning this many of its cells.
_CELLS_PER_ADDITION = 2


class BoostingFit(NamedTuple):
    """Training configuration for one ensemble; see ``BoostedTreesClassifier`` for the hyperparameters."""

    left_out: int
    class_weights: tuple[float, float]
    rounds: int
    learning_rate: float
    max_depth: int | None
    leaves: int | None
    min_child_weight: float
    min_leaf_rows: int
    l2: float
    row_share: float
    tree_columns: float
    level_columns: float
    seed: int

    @property
    def family(self) -> "BoostingFit":
        """Grouping key shared by fits that differ only in their minimum leaf size."""
        return self._replace(min_child_weight=0, min_leaf_rows=0)


class FinishedTree(NamedTuple):
    """A serialised tree: its splits from ``pack_splits`` and each node's log odds as float32 bytes."""

    splits: bytes
    values: bytes


class SplitRequest(NamedTuple):
    """A request for the best splits of ``nodes`` in the partially grown tree of the fit with index ``number``.

    The fit's margins are those cached in the blocks under the key ``stored``, plus those of the ``recent`` trees.
    ``nodes`` lists the lighter children first, then their siblings. ``parents`` is set if their histograms are cached.
    """

    number: int
    fit: BoostingFit
    stored: int | None
    recent: list[FinishedTree]
    tree_no: int
    depth: int
    splits: bytes
    nodes: list[int]
    parents: list[int]

    @property
    def counted(self) -> list[int]:
        """The nodes whose rows must be aggregated. The rest use histogram subtraction (parent minus sibling)."""
        return self.nodes[: len(self.nodes) - len(self.parents)]


class HistogramLayout:
    """Maps features to histogram columns. Flags are bit-packed into shared columns, which more than halves the work."""

    def __init__(self, edges: list[np.ndarray], num_bins: int):
        self.edges = edges
        self.bins = num_bins
        self._wide = [
            feature for feature, bin_edges in enumerate(edges) if len(bin_edges) > 1
        ]
        flags = [
            feature for feature, bin_edges in enumerate(edges) if len(bin_edges) <= 1
        ]
        bits = num_bins.bit_length() - 1
        self._bundles = [
            flags[start : start + bits] for start in range(0, len(flags), bits)
        ]
        self.cells_per_node = (len(self._wide) + len(self._bundles)) * num_bins
        self._bit_is_clear = 1.0 - (
            (np.arange(num_bins)[:, None] >> np.arange(bits)) & 1
        )
        # All candidate splits, as (feature, last bin that goes left).
        self.cuts = [
            *itertools.product(self._wide, range(num_bins)),
            *itertools.product(flags, [0]),
        ]
        self.cut_features = np.array([feature for feature, _ in self.cuts])

    def encode(self, block: Block) -> Block:
        """Replace a block's ``points`` with ``cells``, the bin indices for each histogram column."""
        codes = to_bins(block.pop("points"), self.edges).T.copy()
        bundled = [
            (1 << np.arange(len(bundle))) @ codes[bundle] for bundle in self._bundles
        ]
        return block | {
            "cells": np.vstack([codes[self._wide], *bundled]).astype(np.uint8)
        }

    def expand(self, block: Block) -> Block:
        """Decode ``cells`` and per-feature bins (``codes``) from ``joints``, which is faster than reading them."""
        cells = np.empty(
            (self.cells_per_node // self.bins, len(block["lot"])), np.uint8
        )
        for columns, combinations, combination_ids in block["joints"]:
            indices = combination_ids.astype(np.intp)
            for column, bins in zip(columns, combinations):
                cells[column] = take_unchecked(bins, indices)
        codes = dict(zip(self._wide, cells))
        for bundle, bits in zip(self._bundles, cells[len(self._wide) :]):
            codes |= {
                feature: (bits & (1 << bit) > 0).view(np.uint8)
                for bit, feature in enumerate(bundle)
            }
        return block | {
            "cells": cells,
            "codes": [codes[feature] for feature in sorted(codes)],
        }

    def left_sums(self, histograms: np.ndarray) -> np.ndarray:
        """Return each candidate split's left-child sums by statistic and node. The last entry is the node total."""
        shape = (*histograms.shape[:2], -1)
        num_numeric = len(self._wide)
        numeric = histograms[:, :, :num_numeric].cumsum(axis=3).reshape(shape)
        flags = (
            histograms[:, :, num_numeric:].reshape(-1, self.bins) @ self._bit_is_clear
        ).reshape(shape)
        num_flags = len(self.cuts) - numeric.shape[2]
        sums = np.concatenate(
            [
                numeric,
                flags[:, :, :num_flags],
                histograms[:, :, 0].sum(axis=2, keepdims=True),
            ],
            axis=2,
        )
        sums *= _UNITS[: len(sums), None, None]
        return sums


class RowBitsets:
    """Routes rows through many trees. Row sets are stored as bitsets, so applying a split is a bitwise operation."""

    def __init__(self, columns: Sequence[np.ndarray]):
        self.count = len(columns[0])
        self._all = np.packbits(np.ones(self.count, bool))
        self._above = cache(
            lambda feature, threshold: np.packbits(columns[feature] > threshold)
        )

    def by_leaf(self, splits: bytes) -> dict[int, np.ndarray]:
        """Return the row bitset of each leaf, given splits serialised by ``pack_splits``."""
        return self.parted(struct.iter_unpack("4i", splits))

    def parted(
        self, splits: Iterable[tuple[int, int, float, int]]
    ) -> dict[int, np.ndarray]:
        """Return the row bitset of each leaf. A node's split must be listed before those of its children."""
        leaves = {0: self._all}
        for node, feature, threshold, left_child in splits:
            rows = leaves.pop(node)
            right = rows & self._above(feature, threshold)
            leaves[left_child], leaves[left_child + 1] = rows ^ right, right
        return leaves

    def members(self, bitsets: list[np.ndarray], mask: np.ndarray) -> np.ndarray:
        """Return the indices of the rows that are in ``mask`` and in any of the bitsets."""
        return (
            np.unpackbits(np.bitwise_or.reduce(bitsets) & mask, count=self.count)
            .view(bool)
            .nonzero()[0]
        )

    def places(self, bitsets: list[np.ndarray]) -> np.ndarray:
        """Return the index of the single bitset containing each row, or 0 if none does. Built one bit at a time."""
        indices = np.zeros(self.count, np.min_scalar_type(len(bitsets)))
        stacked = np.array(bitsets)
        for bit in reversed(range((len(bitsets) - 1).bit_length())):
            stacked, upper = stacked[: 1 << bit], stacked[1 << bit :]
            stacked[: len(upper)] |= upper
            indices += indices
            indices += np.unpackbits(np.bitwise_or.reduce(upper), count=self.count)
        return indices


def with_joint_cells(block: Block) -> Block:
    """Add ``joints``: dictionary-encoded column groups, as (columns, distinct bin combinations, index per row).

    Correlated features have few distinct combinations. Aggregating rows once by combination covers the whole group,
    at one addition per combination and column. The cheapest pair of groups is merged greedily while that saves work.
    """
    cells = block["cells"]
    groups = {
        (column,): np.unique(bins, True, True)[1:] for column, bins in enumerate(cells)
    }

    def combine_keys(first: tuple, second: tuple) -> np.ndarray:
        return groups[first][1] * len(groups[second][0]) + groups[second][1]

    @cache
    def estimate_merge_cost(pair: tuple[tuple, tuple]) -> int:
        num_combinations = len(run_starts(np.sort(combine_keys(*pair))))
        return sum(
            (num_combinations - len(groups[columns][0])) * len(columns)
            for columns in pair
        )

    while len(groups) > 1:
        pair = first, second = min(
            itertools.combinations(groups, 2), key=estimate_merge_cost
        )
        if estimate_merge_cost(pair) * _ROWS_PER_ADDITION > cells.shape[1]:
            break
        groups[first + second] = np.unique(combine_keys(first, second), True, True)[1:]
        del groups[first], groups[second]
    joints = [
        (
            list(columns),
            cells[np.ix_(columns, first_rows)],
            combination_ids.astype(np.min_scalar_type(len(first_rows))),
        )
        for columns, (first_rows, combination_ids) in groups.items()
    ]
    return block | {"joints": joints}


def pack_splits(splits: list[Split]) -> bytes:
    """Serialise splits to bytes. A scan ships thousands of small trees, and bytes pickle far faster than arrays."""
    return np.array(splits, np.int32).tobytes()


def histograms_for(
    block: Block,
    questions: Sequence[SplitRequest],
    layout: HistogramLayout,
    counts_rows: bool,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each request's quantised gradient, Hessian and optional count sums by statistic, node, column and bin."""
    block, num_bins = layout.expand(block), layout.bins
    bitsets = RowBitsets(block["codes"])
    row_keys = block["lot"]

    @cache
    def get_training_mask(
        held_out_fold: int, fraction: float, tree_no: int
    ) -> np.ndarray:
        return np.packbits(block["fold"] != held_out_fold) & (
            get_sample_mask(fraction, tree_no) if fraction < 1 else 0xFF
        )

    @cache
    def get_sample_mask(fraction: float, tree_no: int) -> np.ndarray:
        return np.packbits(
            np.concatenate(
                [
                    uniform(row_keys[chunk], tree_no) < fraction
                    for chunk in _row_batch_slices(len(row_keys))
                ]
            )
        )

    def prepare_inputs(request: SplitRequest) -> tuple:
        """Select the rows of the nodes to aggregate, with each row's node index, gradient and Hessian."""
        fit = request.fit
        leaves = bitsets.by_leaf(request.splits)
        nodes = [leaves[node] for node in request.counted]
        rows = bitsets.members(
            nodes, get_training_mask(fit.left_out, fit.row_share, request.tree_no)
        )
        node_indices = (
            take_unchecked(bitsets.places(nodes), rows)
            if len(nodes) > 1
            else np.zeros(len(rows), np.uint8)
        )
        margins = compute_margins(block, bitsets, request.stored, request.recent, rows)
        grad_hess = _compute_gradients_and_hessians(
            margins, take_unchecked(block["label"], rows), fit.class_weights
        )
        return request.number, len(nodes), rows, node_indices, grad_hess

    for batch in in_lots(
        map(prepare_inputs, questions),
        lambda inputs: len(inputs[2]) + inputs[1] * num_bins,
        _ROW_BATCH_SIZE,
    ):
        sums = _build_histograms(
            block, [inputs[1:] for inputs in batch], num_bins, counts_rows
        )
        end = 0
        for fit_id, num_nodes, *_ in batch:
            yield fit_id, downcast_sums(sums[:, end : (end := end + num_nodes)])


def add_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return downcast_sums(np.add(left, right, dtype=np.int64))


def compute_margins(
    block: Block,
    bitsets: RowBitsets,
    cache_key: int | None,
    recent_trees: list[FinishedTree],
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Return one fit's log odds for ``rows`` (default: all): the cached margins plus those of the recent trees."""

    def select_rows(values: np.ndarray) -> np.ndarray:
        return values if rows is None else take_unchecked(values, rows)

    margin = select_rows(
        np.zeros(len(block["lot"]), np.float32)
        if cache_key is None
        else block["margins"][cache_key]
    )
    for splits, values in recent_trees:
        leaves = bitsets.by_leaf(splits)
        leaf_values = np.frombuffer(values, np.float32).take(list(leaves))
        margin = margin + take_unchecked(
            leaf_values, select_rows(bitsets.places([*leaves.values()]))
        )
    return margin


def downcast_sums(sums: np.ndarray) -> np.ndarray:
    """Cast integer sums to int32 if they fit, otherwise to int64."""
    return sums.astype(
        np.int32 if max(sums.max(), -sums.min()) < 2**31 else np.int64, order="C"
    )


def _row_batch_slices(num_rows: int) -> list[slice]:
    """Return row slices small enough for their working arrays to fit in the CPU cache."""
    return [
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, num_rows, _ROW_BATCH_SIZE)
    ]


def _compute_gradients_and_hessians(
    margins: np.ndarray, labels: np.ndarray, class_weights: tuple[float, float]
) -> np.ndarray:
    """Return each row's gradient and Hessian packed into one complex number, so a single addition sums both."""
    grad_hess = np.empty(len(margins), complex)
    scaled_weights = np.array(class_weights) * _GRADIENT_SCALE
    for chunk in _row_batch_slices(len(margins)):
        probability = logistic(margins[chunk].astype(float))
        weights = take_unchecked(scaled_weights, labels[chunk])
        np.rint(weights * (probability - labels[chunk]), out=grad_hess.real[chunk])
        np.rint(weights * probability * (1 - probability), out=grad_hess.imag[chunk])
    return grad_hess


def _build_histograms(
    block: Block, batch: list[tuple], num_bins: int, counts_rows: bool
) -> np.ndarray:
    node_counts, *fields = zip(*batch)
    rows, node_indices, grad_hess = (
        np.concatenate(field) if len(batch) > 1 else field[0] for field in fields
    )
    if len(batch) > 1:
        node_indices = node_indices + np.repeat(
            np.cumsum(node_counts) - node_counts, list(map(len, fields[0]))
        )

    # Pack row counts into the bits above the Hessian sum, if a double has enough precision left.
    count_unit = 2.0 ** int(grad_hess.imag.sum()).bit_length() if counts_rows else 0
    can_pack_counts = counts_rows and count_unit * (len(rows) + 1) <= 2**53
    if can_pack_counts:
        grad_hess.imag += count_unit

    sums = _build_column_histograms(
        block, rows, node_indices, grad_hess, sum(node_counts), num_bins
    )
    if can_pack_counts:
        counts = np.floor(sums.imag / count_unit)
        sums.imag -= counts * count_unit
    elif counts_rows:
        counts = _build_column_histograms(
            block, rows, node_indices, np.ones(len(rows)), sum(node_counts), num_bins
        )
    stats = np.array(
        [sums.real, sums.imag, counts] if counts_rows else [sums.real, sums.imag]
    )
    return stats.reshape(len(stats), len(sums), -1, num_bins).swapaxes(1, 2)


def _build_column_histograms(
    block: Block,
    rows: np.ndarray,
    node_indices: np.ndarray,
    values: np.ndarray,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Sum the rows' ``values`` by node index and bin for each column."""
    sums = np.zeros((len(block["cells"]), num_nodes * num_bins), values.dtype)

    def add_rows(histogram: np.ndarray, keys: np.ndarray) -> None:
        cells = take_unchecked(keys, rows)
        if num_nodes > 1:
            cells = cells + node_indices.astype(np.min_scalar_type(len(histogram))) * (
                len(histogram) // num_nodes
            )
        for chunk in _row_batch_slices(len(rows)):
            np.add.at(histogram, cells[chunk].astype(np.intp), values[chunk])

    for columns, combinations, combination_ids in block["joints"]:
        num_combinations = combinations.shape[1]
        if num_nodes * num_combinations < _CELLS_PER_ADDITION * len(rows) * (
            len(columns) - 1
        ):
            add_rows(
                joint_histogram := np.zeros(num_nodes * num_combinations, values.dtype),
                combination_ids,
            )
            # Skip empty cells: deeper nodes contain fewer of the combinations.
            occupied = joint_histogram.astype(bool).nonzero()[0]
            cell_nodes = occupied // num_combinations
            totals = take_unchecked(joint_histogram, occupied)
            bin_offsets = cell_nodes * num_bins
            cell_combinations = occupied - cell_nodes * num_combinations
            for column, cells in zip(columns, combinations):
                np.add.at(
                    sums[column],
                    bin_offsets + take_unchecked(cells, cell_combinations),
                    totals,
                )
        else:
            for column in columns:
                add_rows(sums[column], block["cells"][column])
    return sums
