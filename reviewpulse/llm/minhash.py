"""Word shingling and MinHash signatures for batches of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewpulse.llm.ragged import RaggedArray, iter_row_spans
from reviewpulse.llm.words import hash_strings, mix_hashes, ngram_hashes, split_words

# Each MinHash value is truncated to 16 bits, so a band of four fits in one 64-bit key.
ROWS_PER_BAND = 4
_SHINGLES_PER_CHUNK = 2**15
_FALSE_NEGATIVE_RATE = 1e-8


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme. Texts match if their Jaccard similarity is at least ``percent`` / 100.

    With the defaults, the false negative probability is 3e-7 for a pair exactly at the threshold
    and 7e-10 for a pair at 80 percent similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.n_bands < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"sizes must be positive and the percentage at most 100: {self}"
            )

    @property
    def n_minima(self) -> int:
        return self.n_bands * ROWS_PER_BAND

    def least_agreement(self) -> int:
        """Return the number of equal hash values below which a true match is extremely unlikely."""
        n, p = self.n_minima, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, prob in enumerate(binomial_cdf) if prob > _FALSE_NEGATIVE_RATE
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
        the shingle size yields a single shingle of all its words. A text without words yields none.
        """
        words = split_words(pc.ascii_lower(texts))
        ngrams = ngram_hashes(
            words.spread(hash_strings(words.distinct)), self.shingle_words
        )
        shingle_sizes = np.repeat(
            np.minimum(ngrams.sizes, self.shingle_words), ngrams.sizes
        )
        shingles = ngrams.where(ngrams.places() + 1 >= shingle_sizes)
        for row in shingles:
            row.sort()
        is_duplicate = (shingles.values == np.roll(shingles.values, 1)) & (
            shingles.places() > 0
        )
        return shingles.where(~is_duplicate)

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return one signature row per set, using multiply-add permutations of 64-bit values."""
        coefficients = mix_hashes(
            np.arange(2 * self.n_minima, dtype=np.uint64) + np.uint64(self.seed << 32)
        )
        multipliers = coefficients[0::2] | np.uint64(1)
        addends = coefficients[1::2]
        min_hashes = np.full(
            (self.n_minima, len(shingle_sets)), np.iinfo(np.uint64).max, np.uint64
        )
        for span in iter_row_spans(shingle_sets.offsets, _SHINGLES_PER_CHUNK):
            chunk = shingle_sets.part(span)
            non_empty_idx = np.flatnonzero(chunk.sizes)
            starts = chunk.offsets[non_empty_idx]
            columns = span.start + non_empty_idx
            permuted = np.empty_like(chunk.values)
            for hash_row, multiplier, addend in zip(
                min_hashes, multipliers, addends, strict=True
            ):
                np.multiply(chunk.values, multiplier, out=permuted)
                permuted += addend
                hash_row[columns] = np.minimum.reduceat(permuted, starts)
        return np.ascontiguousarray((min_hashes.T >> np.uint64(16)).astype("<u2"))


def intersection_and_union_sizes(
    left: np.ndarray, right: np.ndarray
) -> tuple[int, int]:
    """Return the intersection and union sizes of two sorted, non-empty sets."""
    n_shared = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return n_shared, len(left) + len(right) - n_shared
