"""Exact top-k inner product search, implemented as a block matrix join on int8-quantised vectors.

Each task compares a query block with a candidate block. Scores are estimated with tiled int8 matrix products, and
the quantisation errors bound the error of each estimate. Only pairs that could still be in a query's top k are
rescored in double precision and pushed onto its heap. The bounds are guaranteed, so no neighbour is missed.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, row_number, sequence

from staylens.session import task_count

_QUERY_TILE = 256
_CANDIDATE_TILE = 4_096
_MAX_QUANTISED_VALUE = 127
# Dot products of codes use floating-point BLAS kernels. float32 represents integers exactly up to this limit.
_FLOAT32_MAX_EXACT_INT = 1 << 24
_ROUNDING_TOLERANCE = 1e-12
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_by_inner_product(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 4_000_000
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Self-matches are excluded, and ties go to the smaller
    id. Rows are skipped if the id is null, or if the vector is null, all zeros or contains a null or non-finite value.
    Only vectors of the same dimension are compared. Duplicate rows count once. Each block holds about
    ``block_values`` vector elements.
    """
    spark = queries.sparkSession
    queries = _usable(queries)
    candidates = _usable(candidates)
    query_blocks = _block_count(queries, block_values)
    candidate_blocks = max(
        _block_count(candidates, block_values), -(-task_count(spark) // query_blocks)
    )
    num_partitions = task_count(spark, 2 * query_blocks * candidate_blocks)
    group_keys = ["query_block", "candidate_block", "length"]

    def group_by_block_pair(
        vectors: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int
    ) -> GroupedData:
        return (
            vectors.withColumn(own, pmod(F.hash("vec_id"), lit(own_blocks)))
            .withColumn(other, explode(sequence(lit(0), lit(other_blocks - 1))))
            .repartition(num_partitions, *group_keys)
            .groupBy(*group_keys)
        )

    query_groups = group_by_block_pair(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_groups = group_by_block_pair(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    top_k_per_block = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_block(left, right, k),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return top_k_per_block.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _usable(vectors: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('infinity'), false))"
    )
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value != 0)"
    ).selectExpr("bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS length")


def _block_count(vectors: DataFrame, block_values: int) -> int:
    return (vectors.agg(F.sum("length")).first()[0] or 0) // block_values + 1


@dataclass(frozen=True)
class Tile:
    """A batch of vectors and their int8 codes. Each vector is ``scale * code`` plus a residual of norm ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantised(cls, ids: np.ndarray, vectors: np.ndarray) -> "Tile":
        vectors = vectors.astype(np.float64)
        scales = np.abs(vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        scaled_vectors = vectors / scales[:, None]
        codes = np.rint(scaled_vectors).astype(np.int8)
        norms = scales * np.linalg.norm(scaled_vectors, axis=1)
        errors = (
            scales * np.linalg.norm(scaled_vectors - codes, axis=1)
            + _ROUNDING_TOLERANCE * norms
        )
        return cls(ids, vectors, codes, scales, norms, errors)

    def score_bounds(self, other: "Tile") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pair's inner product, using the Cauchy-Schwarz inequality."""
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_VALUE**2 <= _FLOAT32_MAX_EXACT_INT
            else np.float64
        )
        estimates = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        margins = np.column_stack([self.errors, self.norms + self.errors]) @ np.vstack(
            [other.norms, other.errors]
        )
        return estimates - margins, estimates + margins


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    result_batches = []
    candidate_tiles = _split_into_tiles(candidates, _CANDIDATE_TILE)
    for query_tile in _split_into_tiles(queries, _QUERY_TILE):
        heaps = [[] for _ in query_tile.ids]
        for candidate_tile in candidate_tiles:
            _update_top_k_heaps(heaps, query_tile, candidate_tile, k)
        columns = [
            np.repeat(query_tile.ids, [len(heap) for heap in heaps]),
            [-negated_id for heap in heaps for _, negated_id in heap],
            [score for heap in heaps for score, _ in heap],
        ]
        result_batches.append(pa.record_batch(columns, schema=_NEIGHBOUR_SCHEMA))
    return pa.Table.from_batches(result_batches, _NEIGHBOUR_SCHEMA)


def _split_into_tiles(block: pa.Table, size: int) -> list[Tile]:
    """Deduplicate and sort the block by id, then split it into quantised tiles of at most ``size`` rows."""
    if not block.num_rows:
        return []
    vectors = (
        block["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(block.num_rows, -1)
    )
    ids, rows = np.unique(block["vec_id"].to_numpy(), return_index=True)
    return [
        Tile.quantised(ids[i : i + size], vectors[rows[i : i + size]])
        for i in range(0, len(ids), size)
    ]


def _update_top_k_heaps(
    heaps: list[list], query_tile: Tile, candidate_tile: Tile, k: int
) -> None:
    """Update each query's min-heap of (score, negated id). The root is the worst of the current top ``k``."""
    lower_bounds, upper_bounds = query_tile.score_bounds(candidate_tile)
    is_self = query_tile.ids[:, None] == candidate_tile.ids
    lower_bounds[is_self] = -np.inf
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidate_tile.ids) >= k:
        thresholds = np.maximum(
            thresholds, np.partition(lower_bounds, -k, axis=1)[:, -k]
        )
    needs_rescoring = (upper_bounds >= thresholds[:, None]) & ~is_self
    for row in np.flatnonzero(needs_rescoring.any(axis=1)):
        columns = np.flatnonzero(needs_rescoring[row])
        # Sum left to right so that identical vectors get identical scores regardless of their tile.
        scores = np.cumsum(
            candidate_tile.vectors[columns] * query_tile.vectors[row], axis=1
        )[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:k]
        heap = heaps[row]
        for score, candidate_id in zip(
            scores[top_k].tolist(), candidate_tile.ids[columns[top_k]].tolist()
        ):
            push = heapq.heappush if len(heap) < k else heapq.heappushpop
            push(heap, (score, -candidate_id))
