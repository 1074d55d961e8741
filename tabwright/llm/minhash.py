"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from tabwright.functions.draws import DEFAULT_SEED
from tabwright.llm.words import encode_utf8, distinct, combine_hashes, split_words

SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each shingle has ``shingle_words`` words. The signature keeps the lowest ``bits`` bits of each of the ``minima``
    MinHash values. LSH banding and the similarity estimate each miss a pair exactly at the threshold with a probability
    of at most ``miss_rate``, and miss more similar pairs far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 256
    bits: int = 2
    miss_rate: float = 5e-6
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        if self.minima not in range(64, 1024, 64) or not 1 <= self.bits <= 32:
            raise ValueError(
                "minima must be a multiple of 64 below 1024, and bits between 1 and 32"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that the miss rate allows, which minimizes false positives."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.minima // rows)
            for rows in range(1, self.minima + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimate cutoff that a pair at the threshold reaches with probability at least ``1 - miss_rate``."""
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        pmf = (
            comb(self.minima, k) * match_prob**k * (1 - match_prob) ** (self.minima - k)
            for k in range(self.minima)
        )
        return self._corrected(
            sum(
                cumulative_prob <= self.miss_rate for cumulative_prob in accumulate(pmf)
            )
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(0, 2**32, self.minima, np.uint32)
            | 1
        )

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. A text with too few words is a single shingle."""
        words = split_words(encode_utf8(texts, lower=True))
        ngrams = words.ngrams(self.shingle_words)
        for start, end in words.spans():
            width = max(1, min(self.shingle_words, end - start))
            yield distinct(ngrams[width - 1][start : end - width + 1])

    def minimize(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return each set's minimum under each permutation, rehashed so that the low bits are uniformly distributed."""
        min_hashes = np.full((len(shingle_sets), self.minima), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (
                        odd_hashes[start : start + SHINGLE_BATCH_SIZE, None]
                        * self._multipliers
                    ).min(axis=0),
                    out=row,
                )
        return combine_hashes(np.arange(self.minima, dtype=np.uint64), min_hashes)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        n_bands = self.minima // self.band_rows
        return (
            min_hashes[:, : n_bands * self.band_rows]
            .reshape(-1, n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, min_hashes: np.ndarray) -> list[bytes]:
        """Pack the low bits of the MinHash values into signatures, with one plane per bit."""
        bit_planes = np.concatenate(
            [(min_hashes >> bit & 1).astype(np.uint8) for bit in range(self.bits)],
            axis=1,
        )
        return [row.tobytes() for row in np.packbits(bit_planes, axis=1)]

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity of left and right signatures, both given as rows of 64-bit words."""
        words_per_plane = self.minima // 64
        n_matches = np.full((len(left), len(right)), self.minima, np.uint16)
        for word_index in range(words_per_plane):
            mismatch_bits = left[:, word_index, None] ^ right[:, word_index]
            for offset in range(
                word_index + words_per_plane, left.shape[1], words_per_plane
            ):
                mismatch_bits |= left[:, offset, None] ^ right[:, offset]
            n_matches -= np.bitwise_count(mismatch_bits)
        return self._corrected(n_matches)

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert match counts to similarity estimates, correcting for random collisions in the low bits."""
        collision_prob = 0.5**self.bits
        return (n_matches / self.minima - collision_prob) / (1 - collision_prob)

    def reaches_threshold(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the exact Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection_size * self._fraction.denominator
            >= union_size * self._fraction.numerator
        )
