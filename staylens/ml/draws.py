"""Hash-based random numbers that are deterministic across task retries and repartitioning."""

import numpy as np


def splitmix64(keys: np.ndarray, salt: int | np.ndarray = 0) -> np.ndarray:
    """Return the SplitMix64 hash of each key."""
    mixed = (
        keys.astype(np.uint64)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    return (splitmix64(keys, salt) >> 11) * 2.0**-53
