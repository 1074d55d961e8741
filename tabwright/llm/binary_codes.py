"""Binary vector quantization for unbiased cosine similarity estimates with confidence bounds (Gao and Long, 2024).

Each unit vector is randomly rotated and quantized to its sign bits. The stored ``factor`` is the inner product of that
code with the vector itself; dividing the code's inner product with a query vector by this factor removes the bias. The
query vector is quantized to four bits per coordinate, using randomized rounding to keep the estimate unbiased.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import ceil, log

import numpy as np

from tabwright.llm.words import combine_hashes

WORD_BITS = 64
MIDDLE_LEVEL = 7.5
MAX_PROJECTIONS = 128
NUM_TRIALS = 20_000


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves precision and avoids norm overflow or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a uniformly random rotation, padded to a multiple of 64 dimensions, and per-coordinate rounding offsets."""
    width = ceil(dimensions / WORD_BITS) * WORD_BITS
    rng = np.random.default_rng([seed, dimensions])
    q, r = np.linalg.qr(rng.standard_normal((width, dimensions)))
    return (q * np.sign(np.diag(r))).T, rng.random(width)


@dataclass(frozen=True)
class Codes:
    """Quantized vectors: bit-packed ``signs`` with a correction ``factor``, and 4-bit ``levels`` with a ``step`` size."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, seed: int) -> "Codes":
        rotation, offsets = _random_rotation(unit_vectors.shape[1], seed)
        rotated = unit_vectors @ rotation
        factor = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        step = np.abs(rotated).max(axis=1) / MIDDLE_LEVEL
        levels = (
            np.floor(rotated / step[:, None] + MIDDLE_LEVEL + offsets)
            .clip(0, 15)
            .astype(np.uint8)
        )
        high, low = np.hsplit(levels, 2)
        signs = np.packbits(rotated > 0, axis=1)
        return cls(
            signs, factor.astype(np.float32), high << 4 | low, step.astype(np.float32)
        )


class CosineEstimator:
    """Estimate cosine similarities between slices of one set of codes. Rows use sign bits; columns use 4-bit levels."""

    def __init__(self, codes: Codes):
        signs = np.unpackbits(codes.signs, axis=1).astype(np.float32) * 2 - 1
        self._width = signs.shape[1]
        self._factor = codes.factor
        self._step = codes.step
        self._corrected = signs / (codes.factor[:, None] * self._width**0.5)
        levels = np.hstack([codes.levels >> 4, codes.levels & 15]).astype(np.float32)
        self._rounded = (levels - MIDDLE_LEVEL) * codes.step[:, None]

    def estimates(self, rows: slice, columns: slice) -> np.ndarray:
        return self._corrected[rows] @ self._rounded[columns].T

    def deviations(self, rows: slice, min_cosine: float) -> np.ndarray:
        """Return a per-row upper bound on the estimates' standard deviation for cosines of at least ``min_cosine``."""
        factor_squared = self._factor[rows] ** 2
        sign_variance = (
            (1 - min_cosine**2) * np.maximum(1 - factor_squared, 0) / (self._width - 1)
        )
        return np.sqrt((sign_variance + self._step.max() ** 2 / 4) / factor_squared)

    def may_reach(
        self, rows: slice, columns: slice, cosine: float, confidence: float
    ) -> np.ndarray:
        """Check whether each pair's upper bound (estimate + ``confidence`` standard deviations) is at least ``cosine``."""
        return (
            self.estimates(rows, columns)
            >= cosine - confidence * self.deviations(rows, cosine)[:, None]
        )


@dataclass(frozen=True)
class Cells:
    """Cross-polytope LSH (Andoni et al., 2015), used to compare codes within a bucket (cell) instead of all pairs.

    In each of the ``tables``, a vector's bucket combines ``depth`` hashes. Each hash identifies the nearest of
    ``directions`` random vectors and their negations. The hashing is data-independent and requires no fitting.
    """

    tables: int
    depth: int
    directions: int
    seed: int

    @classmethod
    def sized(cls, cells: float, cosine: float, recall: float, seed: int) -> "Cells":
        """Size for ``cells`` buckets, with enough tables that a pair at ``cosine`` collides with probability ``recall``."""
        if cells <= 1:
            return cls(1, 0, 1, seed)
        depth = ceil(log(cells, 2 * MAX_PROJECTIONS))
        directions = ceil(cells ** (1 / depth) / 2)
        # A pair's random projections are normally distributed, with correlation equal to its cosine similarity.
        samples, noise = np.random.default_rng(seed).standard_normal(
            (2, NUM_TRIALS, directions)
        )
        collision_prob = (
            np.mean(
                _cross_polytope_hash(samples)
                == _cross_polytope_hash(
                    cosine * samples + (1 - cosine**2) ** 0.5 * noise
                )
            )
            ** depth
        )
        return cls(
            (
                ceil(log(1 - recall) / log(1 - collision_prob))
                if collision_prob < 1
                else 1
            ),
            depth,
            directions,
            seed,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a bucket key for each vector and table. Vectors of different dimensionality do not share keys."""
        num_vectors, dimensions = unit_vectors.shape
        keys = combine_hashes(
            np.full((num_vectors, 1), dimensions, np.uint64),
            np.arange(self.tables, dtype=np.uint64),
        )
        for projection in _random_projections(self, dimensions):
            projected = (unit_vectors.astype(np.float32) @ projection).reshape(
                num_vectors, self.tables, self.directions
            )
            keys = combine_hashes(
                keys, _cross_polytope_hash(projected).astype(np.uint64)
            )
        return keys.view(np.int64)


@lru_cache(maxsize=2)
def _random_projections(cells: Cells, dimensions: int) -> np.ndarray:
    shape = (cells.depth, dimensions, cells.tables * cells.directions)
    return np.random.default_rng([cells.seed, *shape]).standard_normal(
        shape, np.float32
    )


def _cross_polytope_hash(coordinates: np.ndarray) -> np.ndarray:
    return np.concatenate([coordinates, -coordinates], axis=-1).argmax(axis=-1)
