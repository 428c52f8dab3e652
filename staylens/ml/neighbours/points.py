"""Compact point encoding for storage and shuffles: 0 and 1 take two bits, and other values keep full precision.

A packed point is a sequence of 8-byte words: a header with its dimension and bitmasks, then the non-binary values.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from staylens.functions.vectors import to_matrix

_WORD_BYTES, _WIDTH_BYTES = 8, 4


def packed(vector_col: str, max_abs: float = np.inf) -> Column:
    """Encode a column of non-null vectors as packed points, clipping values to +/- ``max_abs``."""

    def packed_points(values: pa.Array) -> pa.Array:
        return pack_points(
            to_matrix(values).astype(float, copy=False).clip(-max_abs, max_abs)
        )

    return arrow_udf(packed_points, "binary")(vector_col)


def pack_points(points: np.ndarray) -> pa.Array:
    n_points, n_features = points.shape
    is_one = points == 1
    is_non_binary = ~is_one & (points != 0)
    bits = np.packbits(np.hstack([is_non_binary, is_one]), axis=1)
    header = np.zeros((n_points, _header_word_count(n_features)), np.uint64)
    header.view(np.uint32)[:, 0] = n_features
    header.view(np.uint8)[:, _WIDTH_BYTES : _WIDTH_BYTES + bits.shape[1]] = bits
    is_stored = np.hstack([np.ones(header.shape, bool), is_non_binary])
    offsets = np.append(0, _WORD_BYTES * is_stored.sum(axis=1).cumsum()).astype(
        np.int32
    )
    words = np.hstack([header, points.view(np.uint64)])[is_stored]
    return pa.Array.from_buffers(
        pa.binary(), n_points, [None, pa.py_buffer(offsets), pa.py_buffer(words)]
    )


def unpack_points(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode packed points into a matrix. Also accepts plain vectors, which a saved model may contain."""
    if pa.types.is_list(points.type):
        return to_matrix(points)
    points = (
        points.combine_chunks() if isinstance(points, pa.ChunkedArray) else points
    ).cast(pa.large_binary())
    _, offsets, data = points.buffers()
    offsets = np.frombuffer(offsets, np.int64, points.offset + len(points) + 1)[
        points.offset :
    ]
    words = np.frombuffer(data[offsets[0] : offsets[-1]], np.uint64)
    n_features = int(words[:1].view(np.uint32)[0])
    header_indices = (offsets[:-1, None] - offsets[0]) // _WORD_BYTES + np.arange(
        _header_word_count(n_features)
    )
    bits = np.unpackbits(
        words[header_indices].view(np.uint8)[:, _WIDTH_BYTES:],
        axis=1,
        count=2 * n_features,
    )
    matrix = bits[:, n_features:].astype(float)
    matrix[bits[:, :n_features].view(bool)] = np.delete(
        words, header_indices.ravel()
    ).view(float)
    return matrix


def _header_word_count(n_features: int) -> int:
    return -(-(8 * _WIDTH_BYTES + 2 * n_features) // (8 * _WORD_BYTES))
