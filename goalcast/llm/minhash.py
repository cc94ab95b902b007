"""Shingle sets and their MinHash sketches, as computed inside a task."""

import itertools
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

PARITY_WORDS = 16

_CHUNK_SHINGLES = 4_096
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """Two texts are linked if the Jaccard similarity of their sets of `words`-word shingles is `percent` or more.

    A *half key* combines `rows` minhashes, and every pair of half keys is a table key. There are enough half keys
    that a pair right at the threshold shares no table key with a chance of at most `miss_rate`. At 85% these are
    16 half keys: 48 minhashes fill 120 tables, for which plain banding would need 720.
    """

    percent: int = 80
    words: int = 5
    rows: int = 3
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be from 1 to 100 percent")

    @cached_property
    def half_keys(self) -> int:
        agree = (self.percent / 100) ** self.rows
        return next(
            count
            for count in itertools.count(2)
            if (1 - agree) ** count + count * agree * (1 - agree) ** (count - 1)
            <= self.miss_rate
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        size = (self.half_keys * self.rows, 1)
        return np.random.default_rng(0).integers(
            1 << 64, size=size, dtype=np.uint64
        ) | np.uint64(1)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """The distinct shingles of the words between ASCII white space, with A-Z in lower case."""
        words = text.lower().split()
        return set(
            zip(*(words[first:] for first in range(min(self.words, len(words)))))
        )

    def linked(self, one: set, other: set) -> bool:
        shared = len(one & other)
        return 100 * shared >= self.percent * (len(one) + len(other) - shared)

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """A 64-bit hash of each of `shingles(text)`, sorted."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.words, len(words))
        hashes = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
        for first in range(width):
            hashes = (hashes ^ words[first : first + len(hashes)]) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def sketch(self, hashes: np.ndarray) -> np.ndarray:
        """The half keys of a set of shingle hashes."""
        least = np.full(len(self._permutations), np.iinfo(np.uint64).max)
        for first in range(0, len(hashes), _CHUNK_SHINGLES):
            np.minimum(
                least,
                (self._permutations * hashes[first : first + _CHUNK_SHINGLES]).min(
                    axis=1
                ),
                out=least,
            )
        return (
            (least * self._permutations[:, 0])
            .reshape(-1, self.rows)
            .sum(axis=1)
            .view(np.int64)
        )


def compute_parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bitmap in which each shingle flips one bit. Two sets differ in at least as many shingles as these in bits."""
    bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount(hashes.view(np.int64) & (bits - 1), minlength=bits) & 1
    ).view(np.int64)
