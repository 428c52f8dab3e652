"""Executor-side helpers for word shingling, MinHash LSH banding and exact Jaccard similarity.

Words are split on ASCII whitespace, and only ASCII letters are lowercased.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import xxhash

from staylens.llm.batches import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)
_SHINGLE_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class Shingles:
    """Concatenated shingle hashes for a batch of texts, with the start offset of each text."""

    hashes: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[list[bytes]], shingle_size: int) -> "Shingles":
        """Hash the shingles of tokenised texts. Each text must have at least ``shingle_size`` words."""
        lengths = np.fromiter(map(len, texts), np.int64)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64
        )
        shingle_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            shingle_hashes = _mix_hashes(
                shingle_hashes + word_hashes[offset : offset + len(shingle_hashes)]
            )
        counts = lengths - shingle_size + 1
        return cls(
            shingle_hashes[concat_ranges(np.cumsum(lengths) - lengths, counts)],
            np.cumsum(counts) - counts,
        )


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two texts collide if all ``rows`` hashes match in at least one of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, hashes: int) -> "Banding":
        """Return the most selective banding that reaches ``recall`` at ``threshold`` with at most ``hashes`` hashes."""
        for rows in range(hashes, 0, -1):
            for bands in range(1, hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, shingles: Shingles) -> np.ndarray:
        """Return a matrix of band keys with one row per text."""
        keys = np.empty((len(shingles.firsts), self.bands), np.uint64)
        for band in range(self.bands):
            key = np.full(len(keys), band, np.uint64)
            for row in range(self.rows):
                permutation = np.uint64(
                    xxhash.xxh3_64_intdigest(f"{band}:{row}".encode()) | 1
                )
                key = _mix_hashes(
                    key
                    + np.minimum.reduceat(
                        shingles.hashes * permutation, shingles.firsts
                    )
                )
            keys[:, band] = key
        return keys.view(np.int64)


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def extract_shingles(text: bytes, shingle_size: int) -> set[bytes]:
    words = words_of(text)
    return set(
        map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
    )


def jaccard(one: set, other: set) -> float:
    intersection_size = len(one & other)
    return intersection_size / max(len(one) + len(other) - intersection_size, 1)


def jaccard_matrix(texts: Sequence[bytes], shingle_size: int) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity from the shingle incidence matrix. The diagonal is not meaningful."""
    vocab: dict[bytes, int] = {}
    shingle_ids = [
        [vocab.setdefault(s, len(vocab)) for s in extract_shingles(text, shingle_size)]
        for text in texts
    ]
    sizes = np.fromiter(map(len, shingle_ids), np.int64)
    rows = np.repeat(np.arange(len(texts)), sizes)
    columns = np.fromiter(chain.from_iterable(shingle_ids), np.int64)

    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    intersection_sizes = np.zeros((len(texts), len(texts)))
    for batch_start in range(0, is_shared.sum(), _SHINGLE_BATCH_SIZE):
        in_batch = (columns >= batch_start) & (
            columns < batch_start + _SHINGLE_BATCH_SIZE
        )
        incidence = np.zeros(
            (len(texts), columns[in_batch].max() - batch_start + 1), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - batch_start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / np.maximum(
        sizes[:, None] + sizes - intersection_sizes, 1
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> _HALF_BITS)
