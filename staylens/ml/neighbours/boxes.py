"""K-d tree partitioning of points, and radius queries against the partitions' bounding boxes.

Splits prefer gaps in the data. Points on opposite sides of a binary feature's split are at least one unit apart,
so a bounding box prunes far more than a bounding sphere around the same points would.
"""

import bisect
import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_SPLIT_SAMPLE_ROWS = 256
# A feature without a gap is scored as if it had a gap of this many standard deviations.
_GAP_STDDEV_RATIO = 0.25


class SpatialPartition(NamedTuple):
    """The ``rows`` within the bounds (``floor``, ``ceiling``]. ``path`` has a digit for the branch at each split."""

    path: str
    rows: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray


def parted(
    points: np.ndarray, max_partitions: int, leaf_size: int = 1
) -> list[SpatialPartition]:
    """Repeatedly split the largest partition in two. The partitions cover the whole space and are sorted by path."""
    unbounded = np.full(points.shape[1], np.inf)
    heap = [(0, SpatialPartition("", np.arange(len(points)), -unbounded, unbounded))]
    leaves = []
    while heap and len(heap) + len(leaves) < max_partitions:
        _, partition = heapq.heappop(heap)
        path, indices, lower, upper = partition
        sampled = indices[:: 1 + len(indices) // _SPLIT_SAMPLE_ROWS]
        if len(indices) <= leaf_size or not (
            split := _find_best_split(points[sampled])
            or _find_best_split(points[indices])
        ):
            leaves.append(partition)
            continue
        feature, threshold = split
        above = points[indices, feature] > threshold
        is_split_feature = np.arange(len(lower)) == feature
        left = SpatialPartition(
            f"{path}0",
            indices[~above],
            lower,
            np.where(is_split_feature, threshold, upper),
        )
        right = SpatialPartition(
            f"{path}1",
            indices[above],
            np.where(is_split_feature, threshold, lower),
            upper,
        )
        for child in (left, right):
            heapq.heappush(heap, (-len(child.rows), child))
    return sorted(leaves + [partition for _, partition in heap])


def assign_partitions(
    points: np.ndarray,
    lower_bounds: Sequence[np.ndarray],
    upper_bounds: Sequence[np.ndarray],
) -> np.ndarray:
    """Return the index of the partition containing each point."""
    columns = points.T.copy()
    partition_ids = np.zeros(len(points), np.intp)
    for partition_id, (lower, upper) in enumerate(zip(lower_bounds, upper_bounds)):
        inside = np.ones(len(points), bool)
        for feature in np.flatnonzero(lower > -np.inf):
            inside &= columns[feature] > lower[feature]
        for feature in np.flatnonzero(upper < np.inf):
            inside &= columns[feature] <= upper[feature]
        partition_ids[inside] = partition_id
    return partition_ids


def squared_distances_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each point's squared distance to a bounding box."""
    deltas = np.maximum(points, low)
    np.minimum(deltas, high, out=deltas)
    deltas -= points
    return np.einsum("ij,ij->i", deltas, deltas)


def find_boxes_within_radii(
    points: np.ndarray,
    radii: np.ndarray,
    paths: Sequence[str],
    lows: np.ndarray,
    highs: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (box index, point indices) for boxes within a point's radius. Callers may shrink ``radii`` mid-loop."""
    stack = [("", 0, len(paths), np.arange(len(points)))]
    while stack:
        path, start, end, indices = stack.pop()
        if start == end:
            continue
        sq_distances = squared_distances_to_box(
            points.take(indices, axis=0),
            lows[start:end].min(axis=0),
            highs[start:end].max(axis=0),
        )
        indices = indices[~(np.sqrt(sq_distances) > radii[indices])]
        if indices.size and end - start == 1:
            yield start, indices
        elif indices.size:
            middle = bisect.bisect_left(paths, f"{path}1", start, end)
            stack += [
                (f"{path}0", start, middle, indices),
                (f"{path}1", middle, end, indices),
            ]


def _find_best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the (feature, threshold) of a balanced, well-separated split, or None if all points are identical."""
    with np.errstate(over="ignore", invalid="ignore"):
        mean = points.mean(axis=0)
        above = points > np.clip(
            mean, points.min(axis=0), np.nextafter(points.max(axis=0), -np.inf)
        )
        right_counts = above.sum(axis=0)
        pair_counts = right_counts * (len(points) - right_counts)
        if not pair_counts.any():
            return None
        left_max = np.where(above, -np.inf, points).max(axis=0)
        right_min = np.where(above, points, np.inf).min(axis=0)
        between_variance = np.square(above.T.astype(float) @ (points - mean)).sum(
            axis=1
        ) / np.maximum(pair_counts, 1)
        split_scores = between_variance * np.square(
            right_min - left_max + _GAP_STDDEV_RATIO * points.std(axis=0)
        )
        feature = np.where(pair_counts > 0, np.nan_to_num(split_scores), -1).argmax()
        midpoint = left_max[feature] / 2 + right_min[feature] / 2
    return feature, (
        midpoint
        if left_max[feature] <= midpoint < right_min[feature]
        else left_max[feature]
    )
