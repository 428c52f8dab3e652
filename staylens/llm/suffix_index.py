"""An incremental index of sparse suffix arrays for finding candidate duplicate substrings.

A *window* is a substring of ``min_bytes`` bytes. It is represented by its minimiser (Grabowski and Raniszewski 2015):
the suffix with the smallest hash among those whose key fits in the window. The minimiser depends only on the window's
bytes, so identical windows select suffixes with the same prefix, and adjacent windows usually select the same suffix.
Indexing only the minimisers, about one suffix in 35, therefore misses no duplicates. Suffixes are sorted by their
prefix, the ``key``, which is stored in the index so that tasks can compare them without reading the text.

The index uses the logarithmic method (Bentley and Saxe 1980). Each new batch of documents is sorted into a suffix
array and matched against every level. It then becomes a one-batch level, and levels with the same number of batches
are merged, like carries in a binary counter. So n batches occupy at most log n levels, and a suffix is rewritten at
most log n times. Suffixes are sharded by key, and one task maintains all levels of a shard.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from staylens.llm.arrays import let
from staylens.llm.batches import concat_binary_values, sliding_argmin, pieces
from staylens.storage import stage

SEGMENT_BYTES = 1 << 16

_ENTRY_SCHEMA = "level int, key binary, doc_id bigint, start bigint, windows int"
# Sentinel values for the level column: a suffix not yet indexed, and one that shares its key with another suffix.
_NEW = -1
_MATCHED = -2
_MAX_KEY_BYTES = 32
_CHUNK_BYTES = 1 << 19
_MAX_CACHED_KEYS = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SuffixIndex:
    """Index state after ``batches`` batches. Choose ``shards`` so that each covers a few MB of the final corpus.

    ``levels[h]`` holds the suffix arrays for ``2 ** h`` batches, one per shard, deduplicated by key.
    ``matches`` lists every suffix with a duplicate ``key``, along with its ``doc_id`` and the run it represents:
    ``windows`` consecutive windows from byte offset ``start``. Every duplicate window is in one of these runs. The
    data is held in plain DataFrames, so an index can be saved and restored in a later session.
    """

    shards: int
    min_bytes: int = 100
    batches: int = 0
    levels: dict[int, DataFrame] | None = field(default_factory=dict)
    matches: DataFrame | None = None

    def add(
        self, documents: DataFrame, batches: int = 1, last: bool = False
    ) -> "SuffixIndex":
        """Return a new index with ``documents`` added as the given number of ``batches``, in a single pass.

        Only merged levels are rewritten. If ``last`` is true, no levels are written and only the matches are kept.
        """
        if self.levels is None:
            raise ValueError("This index has had its last addition.")
        min_bytes = self.min_bytes
        old_heights = sorted(self.levels)
        total_batches = self.batches + batches
        lowest_unchanged = (total_batches ^ self.batches).bit_length()
        new_heights = (
            []
            if last
            else [
                height
                for height in range(lowest_unchanged)
                if total_batches >> height & 1
            ]
        )

        sampled = segments(documents, min_bytes).mapInArrow(
            lambda rows: _sample_suffixes(rows, min_bytes), _ENTRY_SCHEMA
        )
        entries = reduce(DataFrame.unionByName, self.levels.values(), sampled)
        shard_hash = when(
            col("level") == _MATCHED, xxhash64("doc_id", "start")
        ).otherwise(xxhash64("key"))
        updated_entries = stage(
            entries.withColumn("shard", pmod(shard_hash, lit(self.shards)))
            .groupBy("shard")
            .applyInArrow(
                lambda rows: _update_shard(
                    rows, min_bytes, old_heights, batches, new_heights
                ),
                _ENTRY_SCHEMA,
            )
        )

        new_matches = updated_entries.filter(col("level") == _MATCHED).drop("level")
        levels = {
            height: updated_entries.filter(col("level") == height)
            for height in new_heights
        }
        levels |= {
            height: level
            for height, level in self.levels.items()
            if height >= lowest_unchanged
        }
        matches = (
            new_matches
            if self.matches is None
            else self.matches.unionByName(new_matches)
        )
        return replace(
            self,
            batches=total_batches,
            levels=None if last else levels,
            matches=matches,
        )


def segments(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded (``offset``, ``content``) segments that overlap so each window is in exactly one."""

    def split_text(encoded):
        offsets = sequence(lit(0), length(encoded) - min_bytes, lit(SEGMENT_BYTES))
        return transform(
            offsets,
            lambda offset: struct(
                offset.cast("bigint").alias("offset"),
                substring(encoded, offset + 1, SEGMENT_BYTES + min_bytes - 1).alias(
                    "content"
                ),
            ),
        )

    eligible = documents.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= min_bytes)
    )
    return eligible.select(
        col("doc_id").cast("bigint"),
        inline(let(col("text").cast("binary"), split_text)),
    )


def _suffix_type(min_bytes: int) -> np.dtype:
    key_bytes = min(_MAX_KEY_BYTES, -(-min_bytes // 3))
    return np.dtype(
        [
            ("key", f"S{key_bytes}"),
            ("doc_id", np.int64),
            ("start", np.int64),
            ("windows", np.int32),
        ]
    )


def _sample_suffixes(
    record_batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the minimiser suffixes of a partition's segments.

    Keys duplicated within a chunk are emitted as matches immediately and cached. Only one suffix per such key is
    passed on for indexing, so even a passage shared by a third of the corpus does not skew its shard.
    """
    hot_key_cache = np.empty(0, _suffix_type(min_bytes))
    for chunk in pieces(record_batches, "content", _CHUNK_BYTES):
        sampled = _sort_suffixes(_minimisers(chunk, min_bytes))
        is_cached, _ = _match_against_level(sampled, hot_key_cache)
        distinct, duplicates = _split_repeats(sampled.compress(~is_cached))
        yield _as_batch(distinct, _NEW)
        yield _as_batch(
            np.concatenate([sampled.compress(is_cached), duplicates]), _MATCHED
        )
        retained_entries = (
            hot_key_cache
            if len(hot_key_cache) < _MAX_CACHED_KEYS
            else hot_key_cache[:0]
        )
        hot_key_cache = _merge_suffix_arrays(
            retained_entries, _split_repeats(duplicates)[0]
        )


def _minimisers(chunk: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    suffix_type = _suffix_type(min_bytes)
    key_bytes = suffix_type["key"].itemsize
    data, offsets = concat_binary_values(chunk["content"])

    # Hash each suffix on at most the first eight bytes of its key.
    prefixes = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(7, np.uint8)]), strides=1
    )
    hashes = prefixes & np.uint64((1 << 8 * min(key_bytes, 8)) - 1)
    hashes *= _HASH_MULTIPLIER
    min_positions = sliding_argmin(hashes, min_bytes - key_bytes + 1)

    # A run ends where the minimiser changes, or where the next window would extend past the end of its segment.
    start_limits = offsets[1:] - min_bytes + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(min_positions)] = min_positions[1:] != min_positions[:-1]
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    starts = boundaries[:-1][in_bounds]
    rows = rows[in_bounds]

    suffixes = np.empty(len(starts), suffix_type)
    suffixes["key"] = sliding_window_view(data, key_bytes)[min_positions[starts]].view(
        suffix_type["key"]
    )[:, 0]
    suffixes["doc_id"] = chunk["doc_id"].to_numpy()[rows]
    suffixes["start"] = chunk["offset"].to_numpy()[rows] + starts - offsets[rows]
    suffixes["windows"] = np.diff(boundaries)[in_bounds]
    return suffixes


def _update_shard(
    shard: pa.Table,
    min_bytes: int,
    old_heights: list[int],
    batches: int,
    new_heights: list[int],
) -> pa.Table:
    """Index a shard's new suffixes batch by batch. Return the matches and the levels listed in ``new_heights``."""
    suffixes = _as_suffixes(shard, min_bytes)
    level_ids = shard["level"].to_numpy()
    levels = {
        height: _sort_suffixes(suffixes.compress(level_ids == height))
        for height in old_heights
    }
    matches = [suffixes.compress(level_ids == _MATCHED)]
    batch_ids = np.where(level_ids == _NEW, suffixes["doc_id"] % batches, -1)
    for batch_id in range(batches):
        suffix_array, duplicates = _split_repeats(
            _sort_suffixes(suffixes.compress(batch_ids == batch_id))
        )
        matches.append(duplicates)
        for level in levels.values():
            is_match, level_matches = _match_against_level(suffix_array, level)
            matches += [suffix_array.compress(is_match), level_matches]
            suffix_array = suffix_array.compress(~is_match)
        height = 0
        while height in levels:
            suffix_array = _merge_suffix_arrays(levels.pop(height), suffix_array)
            height += 1
        levels[height] = suffix_array
    level_batches = [_as_batch(levels[height], height) for height in new_heights]
    return pa.Table.from_batches(
        [_as_batch(np.concatenate(matches), _MATCHED), *level_batches]
    )


def _sort_suffixes(suffixes: np.ndarray) -> np.ndarray:
    return suffixes.take(np.argsort(suffixes["key"], kind="stable"))


def _merge_suffix_arrays(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two suffix arrays. The stable sort detects the two sorted runs and merges them in linear time."""
    return _sort_suffixes(np.concatenate([left, right]))


def _split_repeats(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted suffixes, return the first suffix for each key and all suffixes with a duplicate key."""
    same_as_prev = np.zeros(len(suffixes) + 1, bool)
    same_as_prev[1:-1] = suffixes["key"][1:] == suffixes["key"][:-1]
    return suffixes.compress(~same_as_prev[:-1]), suffixes.compress(
        same_as_prev[:-1] | same_as_prev[1:]
    )


def _match_against_level(
    suffixes: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each suffix's key in ``level``. Return a match mask over ``suffixes`` and the matching level entries."""
    if not len(level):
        return np.zeros(len(suffixes), bool), level
    candidates = level.take(np.searchsorted(level["key"], suffixes["key"]), mode="clip")
    is_match = candidates["key"] == suffixes["key"]
    return is_match, candidates.compress(is_match)


def _as_batch(suffixes: np.ndarray, level: int) -> pa.RecordBatch:
    keys = np.ascontiguousarray(suffixes["key"])
    key_array = pa.Array.from_buffers(
        pa.binary(keys.itemsize), len(keys), [None, pa.py_buffer(keys)]
    )
    runs = {
        name: np.ascontiguousarray(suffixes[name])
        for name in ("doc_id", "start", "windows")
    }
    return pa.record_batch(
        {
            "level": np.full(len(keys), level, np.int32),
            "key": key_array.cast(pa.binary()),
            **runs,
        }
    )


def _as_suffixes(entries: pa.Table, min_bytes: int) -> np.ndarray:
    suffixes = np.empty(entries.num_rows, _suffix_type(min_bytes))
    key_type = suffixes.dtype["key"]
    keys = pa.concat_arrays(entries["key"].cast(pa.binary(key_type.itemsize)).chunks)
    suffixes["key"] = np.frombuffer(keys.buffers()[1], key_type, len(keys))
    for name in ("doc_id", "start", "windows"):
        suffixes[name] = entries[name].to_numpy()
    return suffixes
