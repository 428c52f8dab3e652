"""Feature binning: computes candidate split thresholds for trees from all rows in a single scan.

Each feature's values are counted in cells that group them by their leading bits, using the longest prefix that stays
within the cell limit. These counts merge exactly, so the thresholds do not depend on how the rows are partitioned.
"""

from typing import NamedTuple

import numpy as np

from staylens.ml.blocks import Blocks

_CELLS_PER_BIN = 16


class _Cells(NamedTuple):
    """Per-cell minimum, maximum and row count, in ascending order. Grouping skips the lowest ``ignored_bits`` bits."""

    ignored_bits: int
    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    def coarsened(self, max_cells: int) -> "_Cells":
        bits = self.lows.view(np.uint64)
        bit_diffs = bits[1:] ^ bits[:-1]
        ignored_bits = self.ignored_bits
        if len(bit_diffs) >= max_cells:
            ignored_bits = max(
                ignored_bits,
                int(np.partition(bit_diffs, -max_cells)[-max_cells]).bit_length(),
            )
        starts = np.flatnonzero(np.append(True, bit_diffs >> ignored_bits != 0))
        highs = np.maximum.reduceat(self.highs, starts)
        counts = np.add.reduceat(self.counts, starts)
        return _Cells(ignored_bits, self.lows[starts], highs, counts)


def learn_bins(blocks: Blocks, max_bins: int) -> list[np.ndarray]:
    """Compute the upper bin edges for each feature in the blocks' ``points``."""
    if not 2 <= max_bins <= 256:
        raise ValueError("There must be between 2 and 256 bins.")
    max_cells = _CELLS_PER_BIN * max_bins

    def build_cells(values: np.ndarray) -> tuple:
        distinct, counts = np.unique(values + 0.0, return_counts=True)
        return tuple(_Cells(0, distinct, distinct, counts).coarsened(max_cells))

    def merge_cells(*partials: tuple) -> tuple:
        ignored_bits, *fields = zip(*partials)
        lows, highs, counts = map(np.concatenate, fields)
        order = lows.argsort(kind="stable")
        return tuple(
            _Cells(
                max(ignored_bits), lows[order], highs[order], counts[order]
            ).coarsened(max_cells)
        )

    cells_by_feature = blocks.reduce(
        lambda block: list(map(build_cells, block["points"].T)),
        lambda left, right: list(map(merge_cells, left, right)),
    )
    return [_compute_bin_edges(_Cells(*cells), max_bins) for cells in cells_by_feature]


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            np.searchsorted(splits, values).astype(np.uint8)
            for splits, values in zip(edges, features.T)
        ]
    )


def _compute_bin_edges(cells: _Cells, max_bins: int) -> np.ndarray:
    """Give each cell with over two bins' worth of rows its own bin, and split the remaining rows by quantile."""
    boundaries = cells.highs[:-1] / 2 + cells.lows[1:] / 2
    if len(boundaries) < max_bins:
        return boundaries
    is_frequent = cells.counts * max_bins > 2 * cells.counts.sum()
    reserved_edges = np.flatnonzero(is_frequent[:-1] | is_frequent[1:])
    cum_counts = np.cumsum(cells.counts * ~is_frequent)
    quantiles = np.searchsorted(
        cum_counts,
        np.linspace(0, cum_counts[-1], max_bins - len(reserved_edges) + 1)[1:-1],
    )
    return boundaries[
        np.union1d(reserved_edges, np.minimum(quantiles, len(boundaries) - 1))
    ]
