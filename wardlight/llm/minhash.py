"""Shingle sets and MinHash signatures, with LSH bands and thresholds derived from the target similarity."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash

from wardlight.llm.batches import run_starts
from wardlight.llm.lexical import mix64

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash near-duplicate detection with a configurable similarity threshold and false negative rate.

    Two texts are similar if the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `similarity`. For a pair exactly at that threshold, the probabilities of sharing no band and of failing
    the signature check are each at most `miss_rate`; both fall steeply for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 256
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be above 0 and at most 1."
            )
        if self.band_miss_rate(1) > self.miss_rate:
            raise ValueError(
                "There are too few hashes for this similarity and miss rate."
            )

    @cached_property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)

    @cached_property
    def band_rows(self) -> int:
        """The maximum number of rows per band that satisfies `miss_rate`, which minimizes false positives."""
        return max(
            rows
            for rows in range(1, self.hashes + 1)
            if self.band_miss_rate(rows) <= self.miss_rate
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values required before a pair's shingle sets are compared."""
        n, p = self.hashes, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def band_miss_rate(self, rows: int) -> float:
        return (1 - self.similarity**rows) ** (self.hashes // rows)

    def is_similar(self, overlap, left_size, right_size):
        """Check the Jaccard threshold using exact integer arithmetic. Accepts scalars, arrays or columns."""
        return (
            overlap * self.threshold.denominator
            >= (left_size + right_size - overlap) * self.threshold.numerator
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A text too short for a full shingle forms a single one."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = mix64(hashes) + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes.view(np.int64))
        return hashes[run_starts(hashes)]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the minimum of each hash (a * x + b) mod 2^32 over the shingles, XOR-folded to two bytes."""
        (multipliers, addends), keys = self._family, shingles.astype(np.uint32)
        minima = np.full(self.hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashed = keys[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
            hashed += addends
            np.minimum(minima, hashed.min(axis=0), out=minima)
        return (minima ^ (minima >> 16)).astype("<u2").tobytes()

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Unpack signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(signatures), "<u2").reshape(-1, self.hashes)

    def signatures_agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left == right).sum(axis=1) >= self.least_agreement

    @cached_property
    def _family(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        multipliers, addends = rng.integers(
            1 << 32, size=(2, self.hashes), dtype=np.uint32
        )
        return multipliers | 1, addends
