"""Training rows cached as blocks of NumPy arrays, for solvers that scan them many times.

A pass maps every block to a small summary and merges the summaries in a tree of shuffles. Only the last
few reach the application, however many partitions there are. Blocks go to Python one or two at a time, so a
worker's memory does not follow the size of its partition.
"""

import gc
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from staylens.functions.vectors import feature_names, to_matrix
from staylens.session import SMALL_ARROW_BATCH_CONF, with_settings
from staylens.storage import materialise, get_shared_folder

Block = dict[str, np.ndarray]

_PACKED_SCHEMA = "packed binary"
_FAN_IN = 32
_COLLECTED_BYTES = 64 << 20
# The interpreter freezes a few hundred objects by itself; NumPy, pandas and Arrow bring over a hundred thousand.
_FROZEN_AT_START = 10_000


def freeze_imports() -> None:
    """Exempt what a Python worker has imported from garbage collection, once in its life.

    A reused worker collects its garbage after every task, and walking those objects takes longer than a short task.
    """
    if gc.get_freeze_count() < _FROZEN_AT_START:
        gc.freeze()


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator:
    """The values in the ``packed`` column of Arrow batches."""
    for batch in batches:
        for value in batch.column("packed"):
            yield pickle.loads(value.as_buffer())


def pack(value: object) -> pa.RecordBatch:
    return pa.record_batch({"packed": [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]})


def _in_pieces(block: Block) -> Iterator[bytes]:
    """A block's outline, then each of its arrays. Spark would allocate several buffers as large as a whole block."""
    arrays = []
    yield pickle.dumps(block, pickle.HIGHEST_PROTOCOL, buffer_callback=arrays.append)
    yield from (array.raw().tobytes() for array in arrays)


def _from_pieces(pieces: Iterator[bytes]) -> Iterator[Block]:
    """Blocks of read-only arrays, from what ``_in_pieces`` gives."""
    for outline in pieces:
        yield pickle.loads(outline, buffers=pieces)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal entries begins in arrays that are sorted together."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    return changes.nonzero()[0]


def in_lots[T](
    items: Iterable[T], size_of: Callable[[T], int], size: int
) -> Iterator[list[T]]:
    """Runs of items, each ending with the item that brings it to ``size``."""
    lot, held = [], 0
    for item in items:
        lot.append(item)
        if (held := held + size_of(item)) >= size:
            yield lot
            lot, held = [], 0
    if lot:
        yield lot


class Blocks:
    """A DataFrame with one block per row. Use it in a ``with`` statement to cache it for several passes."""

    def __init__(
        self,
        frame: DataFrame,
        partitions: int,
        width: int = 0,
        pieces: RDD | None = None,
    ):
        self.frame = frame
        self.partitions = partitions
        self.width = width
        self._pieces = pieces

    def values(self) -> RDD:
        """The blocks as an RDD. It is cached array by array, and goes to Python without any conversion."""
        if self._pieces is None:
            pieces = self.frame.rdd.flatMap(
                lambda row: _in_pieces(pickle.loads(row[0]))
            )
            self._pieces = pieces.persist(StorageLevel.MEMORY_AND_DISK)
        return self._pieces.mapPartitions(_from_pieces)

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Cache ``rows`` with each Arrow batch as one block; a vector column becomes a matrix, ``width`` wide."""

        def as_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pack(
                    {
                        name: (
                            to_matrix(column)
                            if pa.types.is_list(column.type)
                            else column.to_numpy(False)
                        )
                        for name, column in zip(batch.column_names, batch.columns)
                    }
                )

        # Equal plans share one cache entry, and the first of two concurrent fits to finish would drop it.
        as_block.__name__ += f"_{uuid.uuid4().hex}"
        frame = rows.mapInArrow(as_block, _PACKED_SCHEMA).persist()
        return cls(
            frame,
            frame.rdd.getNumPartitions(),
            max(len(feature_names(rows, name)) for name in rows.columns),
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        self.frame.unpersist()
        if self._pieces is not None:
            self._pieces.unpersist()

    def map(self, change: Callable[[Block], Block]) -> Self:
        """Changed blocks, checkpointed and cached in their turn."""
        frame = self.emit(lambda block: [pack(change(block))], _PACKED_SCHEMA)
        with with_settings(frame.sparkSession, SMALL_ARROW_BATCH_CONF):
            return type(self)(materialise(frame).persist(), self.partitions, self.width)

    def map_lazily(self, change: Callable[[Block], Block], checkpoint: bool) -> Self:
        """Changed blocks that their first scan caches, and checkpoints only if asked. That scan still reads these."""
        pieces = (
            self.values()
            .map(change)
            .flatMap(_in_pieces)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        if checkpoint:
            get_shared_folder(self.frame.sparkSession)
            pieces.checkpoint()
        packed = pieces.mapPartitions(_from_pieces).map(
            lambda block: [pickle.dumps(block)]
        )
        return type(self)(
            self.frame.sparkSession.createDataFrame(packed, _PACKED_SCHEMA),
            self.partitions,
            self.width,
            pieces,
        )

    def emit(
        self, rows_of: Callable[[Block], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """The rows that each block gives rise to."""
        return self.frame.mapInArrow(
            lambda batches: (
                rows for block in unpack(batches) for rows in rows_of(block)
            ),
            schema,
        )

    def reduce[T](
        self,
        summarise: Callable[[Block], T],
        merge: Callable[[T, T], T] = np.add,
        summary_bytes: int = 0,
    ) -> T:
        """Merge the summaries of all blocks. A summary's size must not depend on the number of rows.

        Given their approximate size, large summaries are merged further before they are collected.
        """

        def merged(values: Iterator[T]) -> Iterator[pa.RecordBatch]:
            freeze_imports()
            for first in values:
                yield pack(reduce(merge, values, first))

        partial = self.frame.mapInArrow(
            lambda batches: merged(map(summarise, unpack(batches))), _PACKED_SCHEMA
        )
        remaining = self.partitions
        while remaining > _FAN_IN or (
            remaining > 1 and remaining * summary_bytes > _COLLECTED_BYTES
        ):
            remaining = -(-remaining // _FAN_IN)
            gathered = partial.repartition(remaining)
            partial = gathered.mapInArrow(
                lambda batches: merged(unpack(batches)), _PACKED_SCHEMA
            )
        with with_settings(partial.sparkSession, SMALL_ARROW_BATCH_CONF):
            summaries = list(unpack(partial.toArrow().to_batches()))
        if not summaries:
            raise ValueError("There are no rows to learn from.")
        return reduce(merge, summaries)

    def reduce_parts[T, R, K](
        self,
        summarise: Callable[[Block], Iterable[tuple[int, T]]],
        merge: Callable[[T, T], T],
        finish: Callable[[dict[int, T], dict[int, K]], Iterable[tuple[int, R, K]]],
        tasks: int,
        earlier: RDD | None,
    ) -> tuple[dict[int, R], RDD]:
        """Merge numbered summaries in a shuffle, whose files are freed at once, and collect only a result for each.

        ``finish`` takes a task's totals and what the ``earlier`` scan kept for them, and gives each number its result
        and what to keep. That stays cached on the executors in the returned RDD, which the caller must unpersist.
        """

        def merged(
            parts: Iterable[tuple[tuple[int, bool], T]],
        ) -> Iterable[tuple[tuple[int, bool], T]]:
            freeze_imports()
            totals = {}
            for key, part in parts:
                totals[key] = merge(totals[key], part) if key in totals else part
            return totals.items()

        def summed(blocks: Iterator[Block]) -> Iterable[tuple[tuple[int, bool], T]]:
            return merged(
                ((number, False), part)
                for block in blocks
                for number, part in summarise(block)
            )

        def finished(parts: Iterator) -> Iterable[tuple[int, R, K]]:
            totals, kept = {}, {}
            for (number, is_kept), value in merged(parts):
                (kept if is_kept else totals)[number] = value
            return finish(totals, kept)

        number_of = itemgetter(0)
        dealt = self.values().mapPartitions(summed).partitionBy(tasks, number_of)
        if earlier is not None:
            # Both sides have one partitioner, so their union joins the matching partitions.
            dealt = dealt.union(
                earlier.map(lambda done: ((done[0], True), done[2])).partitionBy(
                    tasks, number_of
                )
            )
        outcome = dealt.mapPartitions(finished).persist(StorageLevel.MEMORY_AND_DISK)
        brief = self.frame.sparkSession.createDataFrame(
            outcome.map(lambda done: [pickle.dumps(done[:2])]), _PACKED_SCHEMA
        )
        results = dict(unpack(brief.toArrow().to_batches()))
        outcome.cleanShuffleDependencies()
        if not results:
            raise ValueError("There are no rows to learn from.")
        return results, outcome
