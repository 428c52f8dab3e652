"""Distributed training of many boosting fits over partitioned rows.

Each scan builds the histograms for the next tree level of a whole group of fits. Fits in a group do not synchronise
between trees, and several groups run concurrently, so a grid of thousands of fits takes about as many sequential scans
as its deepest single fit. Histograms are merged in a shuffle keyed by fit, whose reduce tasks choose the splits; only
those are collected. The histograms stay cached for the next scan, which only aggregates the lighter child of each split.
"""

import itertools
import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD

from staylens.ml.blocks import Block, Blocks, in_lots, pack, unpack
from staylens.ml.boosting.growth import GrowingTree, choose_splits
from staylens.ml.boosting.histograms import (
    BoostingFit,
    FinishedTree,
    HistogramLayout,
    SplitRequest,
    RowBitsets,
    add_sums,
    histograms_for,
    compute_margins,
    pack_splits,
    with_joint_cells,
)
from staylens.session import (
    SMALL_ARROW_BATCH_CONF,
    map_concurrently,
    task_count,
    with_settings,
)
from staylens.storage import materialise

# One matrix per tree, with a row of feature, threshold, left child, value and gain for each node.
Ensemble = list[np.ndarray]

_MAX_CONCURRENT_GROUPS = 4
_SMALLEST_GROUP = 48
_MAX_GROUP_SIZE = 512
# Each row is cached with one margin per running fit. Groups are sized to stay within this many margins per core.
_MARGINS_PER_CORE = 32_000_000
_CELLS_PER_SCAN = 2_000_000
# Trees are shipped with each scan until the per-fit and total thresholds are both met, then added to the margins.
_RECENT_TREES_PER_FIT = 2
_FEWEST_RECENT_TREES = 16
# A task's histogram size is independent of its row count, so coalesce small partitions and blocks up to these sizes.
_ROWS_PER_TASK, _ROWS_PER_BLOCK = 16_384, 131_072
# Cached data can be recomputed from its lineage. Truncate it by checkpointing after this many margin rewrites, and
# by aggregating both children of every split after this many scans.
_REWRITES_IN_LINEAGE, _SCANS_IN_LINEAGE = 12, 24


def fit_ensembles(
    blocks: Blocks, row_count: int, layout: HistogramLayout, fits: Sequence[BoostingFit]
) -> dict[BoostingFit, Ensemble]:
    """Bin the rows and train an ensemble for each fit. ``blocks`` is released after binning."""
    spark = blocks.frame.sparkSession
    num_cores = task_count(spark)
    groups = _group_fits(
        fits,
        affordable=num_cores
        * _MARGINS_PER_CORE
        // (row_count * _MAX_CONCURRENT_GROUPS),
    )
    num_tasks = _tasks_per_scan(row_count, num_cores, len(groups))

    def fit_group(group: list[BoostingFit]) -> list[Ensemble]:
        with closing(_PartitionedRows(binned, group, layout)) as rows:
            return _boost(rows, layout, group)

    with _bin_blocks(blocks, layout, min(blocks.partitions, num_tasks)) as binned:
        blocks.release()
        # Initialise before the groups start so that they share one cached copy.
        binned.values()
        fitted = map_concurrently(spark, fit_group, groups, _MAX_CONCURRENT_GROUPS)
    return dict(zip(itertools.chain(*groups), itertools.chain(*fitted)))


def _tasks_per_scan(rows: int, num_cores: int, num_groups: int) -> int:
    """Return the task count: one per full block, or enough for two tasks per core across all concurrent groups."""
    target_tasks = max(
        rows / _ROWS_PER_BLOCK, 2 * num_cores / min(num_groups, _MAX_CONCURRENT_GROUPS)
    )
    return max(2, math.ceil(min(target_tasks, rows / _ROWS_PER_TASK)))


def _group_fits(
    fits: Sequence[BoostingFit], affordable: int
) -> list[list[BoostingFit]]:
    """Split fits into load-balanced groups, keeping each ``family`` together. Each group lists deepest fits first."""
    families = {}
    for fit in sorted(
        fits,
        key=lambda fit: (
            -(fit.leaves or fit.max_depth),
            fit.min_child_weight,
            fit.min_leaf_rows,
        ),
    ):
        families.setdefault(fit.family, []).append(fit)
    # Every group scans all rows at each level. Two are enough for one to aggregate while the other chooses splits.
    group_size = max(_SMALLEST_GROUP, min(affordable, _MAX_GROUP_SIZE, len(fits) / 2))
    num_groups = min(math.ceil(len(fits) / group_size), len(families))
    return [
        list(itertools.chain(*list(families.values())[offset::num_groups]))
        for offset in range(num_groups)
    ]


def _bin_blocks(blocks: Blocks, layout: HistogramLayout, partitions: int) -> Blocks:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in in_lots(
            map(layout.encode, unpack(batches)),
            lambda part: len(part["lot"]),
            _ROWS_PER_BLOCK,
        ):
            merged = {
                name: np.concatenate([part[name] for part in parts], axis=-1)
                for name in parts[0]
            }
            yield pack(
                {
                    name: value
                    for name, value in with_joint_cells(merged).items()
                    if name != "cells"
                }
            )

    encoded_df = blocks.frame.coalesce(partitions).mapInArrow(encode, "packed binary")
    with with_settings(encoded_df.sparkSession, SMALL_ARROW_BATCH_CONF):
        return Blocks(materialise(encoded_df).persist(), partitions)


class _PartitionedRows:
    """Binned rows with running margins for each fit: a cached value plus the contribution of the recent trees."""

    def __init__(
        self, blocks: Blocks, fits: Sequence[BoostingFit], layout: HistogramLayout
    ):
        self._shared = self._blocks = blocks
        self._layout = layout
        self._counts_rows = any(fit.min_leaf_rows for fit in fits)
        self._outdated: Blocks | None = None
        self._histograms: RDD | None = None
        self._scans = self._rewrites = 0
        self.stored: dict[int, int] = {}
        self.recent: list[list[FinishedTree]] = [[] for _ in fits]
        # The fits whose histograms from the previous scan are cached.
        self.remembered: set[int] = set()

    def best_splits(self, questions: list[SplitRequest]) -> list[list[tuple]]:
        """Return the best split of each node in each request."""
        layout = self._layout
        stripped_requests = {
            request.number: request._replace(recent=[], splits=b"")
            for request in questions
        }
        build_histograms = partial(
            histograms_for,
            questions=questions,
            layout=layout,
            counts_rows=self._counts_rows,
        )
        num_cells = (
            sum(len(request.nodes) for request in questions)
            * layout.cells_per_node
            * self._blocks.partitions
        )
        num_cores = task_count(self._blocks.frame.sparkSession)
        num_tasks = math.ceil(
            min(
                num_cells / _CELLS_PER_SCAN,
                num_cores / _MAX_CONCURRENT_GROUPS,
                len(questions),
            )
        )
        parent_histograms = (
            self._histograms if any(request.parents for request in questions) else None
        )
        choose = partial(choose_splits, stripped_requests, layout)
        splits, histograms = self._blocks.reduce_parts(
            build_histograms, add_sums, choose, num_tasks, parent_histograms
        )
        self._release(self._outdated)
        self._outdated, self._histograms = None, histograms
        self._scans += 1
        self.remembered = (
            set(stripped_requests) if self._scans % _SCANS_IN_LINEAGE else set()
        )
        return [splits[request.number] for request in questions]

    def close(self) -> None:
        self._release(self._blocks, self._outdated)

    def settle(self, subgroups: Collection[tuple[int, ...]]) -> None:
        """Add the recent trees to each subgroup's cached margins, once there are enough to justify a rewrite."""
        pending = {
            fit_id: (self.stored.get(fit_id), self.recent[fit_id])
            for fit_id, *_ in subgroups
        }
        num_trees = sum(len(trees) for _, trees in pending.values())
        if num_trees < max(_FEWEST_RECENT_TREES, _RECENT_TREES_PER_FIT * len(pending)):
            return
        pending_bc = self._blocks.frame.sparkSession.sparkContext.broadcast(
            {
                fit_id: (cache_key, list(map(tuple, trees)))
                for fit_id, (cache_key, trees) in pending.items()
            }
        )
        layout = self._layout

        def update_margins(block: Block) -> Block:
            bitsets = RowBitsets(layout.expand(block)["codes"])
            margins = {
                fit_id: compute_margins(block, bitsets, *args)
                for fit_id, args in pending_bc.value.items()
            }
            return block | {"margins": margins}

        self._rewrites += 1
        self._outdated = self._blocks
        self._blocks = self._blocks.map_lazily(
            update_margins, checkpoint=not self._rewrites % _REWRITES_IN_LINEAGE
        )
        self.stored = {
            fit_id: subgroup[0] for subgroup in subgroups for fit_id in subgroup
        }
        self.recent = [[] for _ in self.recent]

    def _release(self, *cached: Blocks | None) -> None:
        if self._histograms is not None:
            self._histograms.unpersist()
        for blocks in cached:
            if blocks not in (None, self._shared):
                blocks.release()


def _boost(
    rows: _PartitionedRows, layout: HistogramLayout, fits: Sequence[BoostingFit]
) -> list[Ensemble]:
    """Train a group of ensembles using shared scans.

    Fits that differ only in minimum leaf size form a subgroup and share their trees until that constraint first binds,
    which is rare on large tables. When a scan is at capacity, the subgroups with the deepest trees take priority.
    """
    ensembles = [[] for _ in fits]
    active_trees: dict[tuple[int, ...], GrowingTree] = {}

    def start_tree(subgroup: tuple[int, ...]) -> None:
        if subgroup and len(ensembles[subgroup[0]]) < fits[subgroup[0]].rounds:
            active_trees[subgroup] = GrowingTree(fits[subgroup[0]], layout)

    def finish_tree(subgroup: tuple[int, ...]) -> None:
        tree = active_trees.pop(subgroup)
        compatible_ids = [fit_id for fit_id in subgroup if tree.suits(fits[fit_id])]
        nodes = tree.finished()
        packed = FinishedTree(
            pack_splits(tree.splits), tree.values().astype(np.float32).tobytes()
        )
        for fit_id in compatible_ids:
            ensembles[fit_id].append(nodes)
            rows.recent[fit_id].append(packed)
        start_tree(tuple(compatible_ids))
        start_tree(tuple(fit_id for fit_id in subgroup if fit_id not in compatible_ids))

    def build_request(subgroup: tuple[int, ...]) -> SplitRequest:
        tree, fit_id = active_trees[subgroup], subgroup[0]
        splits = pack_splits(tree.splits)
        parents = tree.parents if fit_id in rows.remembered else []
        margins = rows.stored.get(fit_id), rows.recent[fit_id]
        return SplitRequest(
            fit_id,
            tree.fit,
            *margins,
            len(ensembles[fit_id]),
            tree.depth,
            splits,
            tree.wanted,
            parents,
        )

    def count_cells(subgroup: tuple[int, ...]) -> int:
        tree = active_trees[subgroup]
        return (
            len(tree.wanted) - len(tree.parents) * (subgroup[0] in rows.remembered)
        ) * layout.cells_per_node

    for _, family in itertools.groupby(
        range(len(fits)), key=lambda fit_id: fits[fit_id].family
    ):
        start_tree(tuple(family))
    while active_trees:
        rows.settle(active_trees)
        batch = next(in_lots(sorted(active_trees), count_cells, _CELLS_PER_SCAN))
        for subgroup, best_splits in zip(
            batch, rows.best_splits(list(map(build_request, batch))), strict=True
        ):
            active_trees[subgroup].split_level(best_splits)
            if not active_trees[subgroup].wanted:
                finish_tree(subgroup)
    return ensembles
