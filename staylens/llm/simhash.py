"""Near-duplicate detection with SimHash, using an exact tiled Hamming distance search.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. Distinct fingerprints
are split into tiles of equal popcount, and only tiles whose popcounts are within the radius are paired. Within a
task, the same bound on the four 16-bit quarters prunes most candidate pairs, and the rest are compared with XOR.
There are no false negatives. Run time is quadratic in the number of distinct fingerprints; memory use is bounded.
"""

from collections.abc import Iterator
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from staylens.llm.components import connected_components, merge_roots
from staylens.operators.joins import skew_aware_join
from staylens.session import task_count
from staylens.storage import stage

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
_COMPARISON_BATCH_SIZE = 1 << 17
_TILE_PAIRS_PER_TASK = 32


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    tile_size: int = 65_536,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    Documents are linked when their fingerprints differ in at most ``radius`` bits. ``component_id`` is the smallest
    id in the connected component. Null and blank texts have fingerprint zero and so form one group. Duplicate rows
    are preserved. A row with a null id creates no links, but gets the component of its fingerprint if there is one.
    """
    hashed_docs = stage(fingerprints(documents, shingle_words))
    nodes = stage(
        hashed_docs.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        _find_near_duplicate_links(nodes, radius, tile_size)
    )
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return skew_aware_join(hashed_docs, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Drop near-duplicates, keeping all rows with the smallest id in their group and all rows with a null id."""
    duplicates = near_duplicate_groups(documents, shingle_words, radius).filter(
        "doc_id != component_id"
    )
    return documents.join(stage(duplicates.select("doc_id")), "doc_id", "left_anti")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id`` and SimHash ``fingerprint``, stored as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    encoded = col("text").cast("binary")
    return documents.select(
        col("doc_id").cast("bigint"), simhash_udf(encoded).alias("fingerprint")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text``: the bits that are set in more than half of its shingle hashes.

    Lowercasing and whitespace tokenisation are ASCII-only.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _find_near_duplicate_links(
    nodes: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return the edges of one spanning forest per tile pair.

    These give the same connected components as the full set of pairs within ``radius``.
    """
    popcount = bit_count("fingerprint")
    bucket_sizes = dict(nodes.groupBy(popcount).count().collect())
    # Tile ids are assigned in popcount order, so the tiles to compare against form a contiguous id range.
    tile_offsets = [
        0,
        *accumulate(
            -(-bucket_sizes.get(count, 0) // tile_size) for count in range(_BITS + 1)
        ),
    ]
    first_tile = lit(tile_offsets)
    bits = col("bits")
    tile_id = first_tile[bits] + pmod(
        xxhash64("fingerprint"), first_tile[bits + 1] - first_tile[bits]
    )
    candidate_tiles = sequence(
        first_tile[greatest(bits - radius, lit(0))],
        first_tile[least(bits + radius, lit(_BITS)) + 1] - 1,
    )
    tile_pairs = (
        nodes.withColumn("bits", popcount)
        .groupBy("bits", tile_id.alias("tile"))
        .agg(collect_list(struct("fingerprint", "node")).alias("members"))
        .select(
            "tile",
            "members.fingerprint",
            "members.node",
            explode(candidate_tiles).alias("partner"),
        )
        .selectExpr(
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
            "fingerprint",
            "node",
        )
    )
    num_partitions = task_count(
        nodes.sparkSession, tile_offsets[-1] ** 2 // 4, _TILE_PAIRS_PER_TASK
    )
    return (
        tile_pairs.repartition(num_partitions, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            lambda tiles: _spanning_links(tiles, radius), "one bigint, other bigint"
        )
    )


def _spanning_links(tiles: pa.Table, radius: int) -> pa.Table:
    """Compare two tiles, or one with itself, and link each node to the smallest node in its component."""
    hashes = [tile.values.to_numpy().view(np.uint64) for tile in tiles["fingerprint"]]
    nodes, indices = np.unique(
        np.concatenate([tile.values.to_numpy() for tile in tiles["node"]]),
        return_inverse=True,
    )
    left_indices = indices[: len(hashes[0])]
    right_indices = indices[-len(hashes[-1]) :]
    roots = np.arange(len(nodes))
    for left, right in _close_pairs(hashes[0], hashes[-1], radius):
        roots = merge_roots(roots, left_indices[left], right_indices[right])
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"one": nodes[is_non_root], "other": nodes[roots[is_non_root]]})


def _close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within Hamming distance ``radius``, in batches of bounded size."""
    left_popcounts, left_group_ids = _group_by_quarter_popcounts(left)
    right_popcounts, right_group_ids = _group_by_quarter_popcounts(right)
    for group_id, popcounts in enumerate(left_popcounts):
        is_candidate = np.abs(right_popcounts - popcounts).sum(axis=1) <= radius
        columns = np.flatnonzero(is_candidate[right_group_ids])
        if not len(columns):
            continue
        rows = np.flatnonzero(left_group_ids == group_id)
        candidates = right[columns]
        batch_size = max(1, _COMPARISON_BATCH_SIZE // len(columns))
        for batch in np.split(rows, range(batch_size, len(rows), batch_size)):
            matches = np.flatnonzero(
                np.bitwise_count(left[batch, None] ^ candidates) <= radius
            )
            yield batch[matches // len(columns)], columns[matches % len(columns)]


def _group_by_quarter_popcounts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct popcount tuples of the four 16-bit quarters, and each fingerprint's index into them."""
    packed, group_ids = np.unique(
        np.bitwise_count(hashes.view(np.uint16)).view(np.uint32), return_inverse=True
    )
    return packed.view(np.int8).reshape(-1, 4), group_ids
