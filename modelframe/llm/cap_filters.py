"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their cosine similarity exceeds a threshold.
Similar vectors tend to pass the same filters. A code has millions of directions, each formed by
concatenating one codeword from each of a few small codebooks, so a vector's matching filters can
be enumerated without an exhaustive search.
"""

import math
from functools import lru_cache

import numpy as np

from modelframe.llm.ragged import mix64

# Target maximum codebook size. A code uses the fewest codebooks (two to four) that meet it,
# because fewer codebooks cover the sphere more uniformly.
_MAX_WORDS = 256
_PROJECTION_DIM = 72
_FILTERS_PER_CODE = 1.0
_CALIBRATION_TRIALS = 512
# The code size is reduced until pairs at the threshold collide at least this often per code.
_MIN_COLLISION_RATE = 0.08


class ProductCode:
    """A product code with at least ``size`` directions in a random 72-dimensional projection."""

    def __init__(self, dimension: int, size: int, rng: np.random.Generator):
        n_blocks = min(max(math.ceil(math.log(size, _MAX_WORDS)), 2), 4)
        n_codewords = math.ceil(size ** (1 / n_blocks))
        shape = max(dimension, _PROJECTION_DIM), min(dimension, _PROJECTION_DIM)
        basis = np.linalg.qr(rng.normal(size=shape))[0]
        self._turn = basis if dimension >= _PROJECTION_DIM else basis.T
        codebooks = rng.normal(
            size=(n_blocks, _PROJECTION_DIM // n_blocks, n_codewords)
        )
        self._books = (
            codebooks
            / np.linalg.norm(codebooks, axis=1, keepdims=True)
            / math.sqrt(n_blocks)
        )
        self.level = cap_level(_FILTERS_PER_CODE / n_codewords**n_blocks)

    def block_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return partial cosine similarities, indexed by block, vector and codeword."""
        projected = l2_normalize(vectors @ self._turn).reshape(
            len(vectors), len(self._books), -1
        )
        return projected.transpose(1, 0, 2) @ self._books

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector and direction indices of all pairs with cosine above ``level``.

        A partial direction is pruned unless the best remaining codewords would take it above
        ``level``, so every explored branch produces a result.
        """
        scores = self.block_scores(vectors)
        max_scores = scores.max(axis=2)
        remaining_bounds = np.cumsum(max_scores[::-1], axis=0)[::-1] - max_scores
        row = np.arange(len(vectors))
        direction = np.zeros(len(row), np.int64)
        cosine = np.zeros(len(row))
        for block, bound in zip(scores, remaining_bounds, strict=True):
            prefix_idx, codeword = np.nonzero(
                block[row] > (self.level - cosine - bound[row])[:, None]
            )
            row = row[prefix_idx]
            direction = direction[prefix_idx] * block.shape[1] + codeword
            cosine = cosine[prefix_idx] + block[row, codeword]
        return row, direction


class CapFilters:
    """Product codes calibrated so that a pair at ``threshold`` collides with probability ``recall``.

    The code size scales with ``count`` so that unrelated vectors rarely share a filter. Each code
    is randomly rotated, so its collision probability depends only on the angle between the
    vectors. That probability is estimated by simulation.
    """

    def __init__(
        self, dimension: int, count: int, threshold: float, recall: float, seed: int
    ):
        rng = np.random.default_rng([seed, dimension])
        size = 16 * max(count, 16)
        while (
            collision_rate := _estimate_collision_rate(dimension, size, threshold, rng)
        ) < _MIN_COLLISION_RATE and size > 16:
            size //= 4
        n_codes = math.ceil(
            math.log1p(-recall) / math.log1p(-min(max(collision_rate, 0.01), 0.5))
        )
        self.codes = [ProductCode(dimension, size, rng) for _ in range(n_codes)]

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of vector indices and the 64-bit ids of the filters they pass."""
        rows, filter_ids = [], []
        for code_idx, code in enumerate(self.codes):
            row, direction = code.decode(vectors)
            rows.append(row)
            filter_ids.append(mix64(direction) + np.uint64(code_idx))
        return np.concatenate(rows), np.concatenate(filter_ids).view(np.int64)


cap_filters = lru_cache(maxsize=4)(CapFilters)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, avoiding intermediate overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache
def cap_level(share: float) -> float:
    """Return the cosine threshold of a cap that covers the fraction ``share`` of the sphere."""
    cosines = np.linspace(1, -1, 20_001)
    area = np.cumsum((1 - cosines**2) ** ((_PROJECTION_DIM - 3) / 2))
    return float(cosines[np.searchsorted(area, share * area[-1])])


def _estimate_collision_rate(
    dimension: int, size: int, threshold: float, rng: np.random.Generator
) -> float:
    """Estimate the probability that two vectors at the threshold share a filter in one code."""
    shape = (_CALIBRATION_TRIALS, max(dimension, 2))
    rates = []
    first = l2_normalize(rng.normal(size=shape))
    noise = rng.normal(size=shape)
    orthogonal = l2_normalize(
        noise - first * (noise * first).sum(axis=1, keepdims=True)
    )
    second = threshold * first + math.sqrt(1 - threshold**2) * orthogonal
    for _ in range(8 if dimension >= 16 else 64):
        code = ProductCode(shape[1], size, rng)
        match_keys = [
            direction * _CALIBRATION_TRIALS + row
            for row, direction in map(code.decode, (first, second))
        ]
        rates.append(
            len(np.unique(np.intersect1d(*match_keys) % _CALIBRATION_TRIALS))
            / _CALIBRATION_TRIALS
        )
    return float(np.mean(rates))
