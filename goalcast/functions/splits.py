"""Deterministic, hash-based random splits.

A row's random value is a hash of its key and the seed. Unlike `randomSplit`, it doesn't depend on row order,
partitioning or other rows, so task retries and reruns assign every match to the same split.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TRAIN_TEST = {"train": 0.7, "test": 0.3}


def draw(seed: int, salt: str, key: Column | str = "match_id") -> Column:
    """Return a deterministic uniform value in [0, 1). Different salts give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), key), 11) / float(
        2**53
    )


def split_name(
    seed: int = DEFAULT_SEED,
    weights: Mapping[str, float] = TRAIN_TEST,
    key: str = "match_id",
) -> Column:
    """Return the name of the split a row is assigned to. Weights need not sum to 1."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError("split weights must not be negative, and one must be positive")
    sample = draw(seed, "split", key) * total_weight
    cases = [
        F.when(sample < upper_bound, name)
        for name, upper_bound in zip(weights, accumulate(weights.values()))
    ]
    return F.coalesce(*cases[:-1], F.lit(list(weights)[-1]))


def is_held_out(seed: int = DEFAULT_SEED) -> Column:
    """Return true for the 30% of matches held out as the test set."""
    return split_name(seed) == "test"


def assign_fold(seed: int, num_folds: int) -> Column:
    """Return a match's zero-based cross-validation fold."""
    return F.floor(draw(seed, "fold") * num_folds)
