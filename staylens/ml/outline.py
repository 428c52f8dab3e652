"""Training data statistics needed to initialise a solver, computed in a single scan."""

from collections.abc import Callable, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from staylens.ml.blocks import Block, Blocks


class TrainingSummary(NamedTuple):
    """The row count, a sample of the training data, and the class counts excluding each held-out fold.

    ``sample`` holds the ``points`` of the rows with the lowest sampling keys (``lots``).
    """

    rows: int
    lots: np.ndarray
    sample: np.ndarray
    class_sizes: dict[int, np.ndarray]

    def class_weights(self, held_out_fold: int, weighting: str) -> np.ndarray:
        """Return the weights of the retained and churned classes for a fit that holds out one fold."""
        counts = self.class_sizes[held_out_fold]
        retained, churned = np.maximum(counts, 1)
        weights_by_strategy = {
            "balanced": [counts.sum() / (2 * retained), counts.sum() / (2 * churned)],
            "ratio": [1.0, retained / churned],
            "none": [1.0, 1.0],
        }
        return np.array(weights_by_strategy[weighting])


def summarise_training_data(
    blocks: Blocks,
    sample_size: int,
    held_out_folds: Sequence[int] = (),
    lots: Callable[[Block], np.ndarray] = itemgetter("lot"),
) -> TrainingSummary:
    """Count and sample the training rows in one scan.

    Sampling keys (``lots``) derive from hashes of the row keys, so the sample is independent of partitioning.
    """

    def truncate_sample(
        row_count: int, sample_keys: np.ndarray, points: np.ndarray, class_counts: dict
    ) -> tuple:
        sample_idx = np.argsort(sample_keys, kind="stable")[:sample_size]
        return row_count, sample_keys[sample_idx], points[sample_idx], class_counts

    def summarise_block(block: Block) -> tuple:
        class_counts = {
            fold: np.bincount(block["label"][block["fold"] != fold], minlength=2)
            for fold in held_out_folds
        }
        return truncate_sample(
            len(block["points"]), lots(block), block["points"], class_counts
        )

    def merge_summaries(*summaries: tuple) -> tuple:
        row_counts, sample_keys, points, class_counts = zip(*summaries)
        class_totals = {
            fold: sum(counts[fold] for counts in class_counts)
            for fold in held_out_folds
        }
        return truncate_sample(
            sum(row_counts),
            np.concatenate(sample_keys),
            np.vstack(points),
            class_totals,
        )

    return TrainingSummary(
        *blocks.reduce(summarise_block, merge_summaries, 8 * sample_size * blocks.width)
    )
