"""Helpers for Python tasks that read Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def pieces(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``target_bytes`` in ``column``, to bound memory use."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start_rows = np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1))
        for start, length in zip(
            start_rows, np.diff(start_rows, append=len(end_offsets))
        ):
            yield batch.slice(start, length)


def concat_binary_values(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate binary values into ``(data, offsets)``, where value ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    parts = values.to_pylist()
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of 64-bit hashes, comparing the upper 32 bits."""
    minima = hashes & ~_LOW_32_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window_size - span):
        minima = np.minimum(minima[:-step], minima[step:], out=minima[:-step])
        span += step
    minima &= _LOW_32_MASK
    return minima.view(np.int64)
