"""SetSketch (Ertl, 2021): a compact sketch that is both mergeable and locality-sensitive.

Each set element draws an exponential random variable for every register. A register stores only the
negated logarithm of the minimum, quantized to 16 bits. The sketch of a union is therefore the
element-wise maximum, and the fraction of matching registers approximates Jaccard similarity.
"""

from collections.abc import Sequence

import numpy as np

from footfall.llm.arrays import GOLDEN_GAMMA, mix64

# The paper's base and rate for 16-bit registers, which support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0

_SET_BATCH_SIZE = 128
_SEARCH_STEPS = 30


def build_sketches(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. An empty set yields all zeros."""
    starts = range(0, len(sets), _SET_BATCH_SIZE)
    minima = np.concatenate(
        [
            _register_minima(sets[start : start + _SET_BATCH_SIZE], num_registers)
            for start in starts
        ]
    )
    return np.floor(1 - np.log(minima) / np.log(BASE)).clip(0, 0xFFFF).astype(np.uint16)


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sketches with known set cardinalities."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        sizes: np.ndarray,
        others: np.ndarray,
    ):
        self._higher = np.count_nonzero(first > second, axis=1)
        self._lower = np.count_nonzero(first < second, axis=1)
        self._equal = first.shape[1] - self._higher - self._lower
        self._share = sizes / (sizes + others)
        self.ceiling = np.minimum(sizes, others) / np.maximum(sizes, others)

    def log_at(self, similarity: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the higher, lower and equal register counts."""

        def prob_higher(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-300
            )
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_higher = prob_higher(self._share)
        p_lower = prob_higher(1 - self._share)
        p_equal = np.maximum(1 - p_higher - p_lower, 1e-300)
        unequal_log_likelihood = self._higher * np.log(p_higher) + self._lower * np.log(
            p_lower
        )
        return unequal_log_likelihood + self._equal * np.log(p_equal)

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by ternary search (log-likelihood is concave)."""
        low = np.zeros_like(self.ceiling)
        high = self.ceiling
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_at(left) < self.log_at(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2


def _register_minima(sets: Sequence[np.ndarray], num_registers: int) -> np.ndarray:
    """Return the minimum sampled value for each set and register.

    Each element generates exponentially spaced points in ascending order and assigns each to a
    random register. It stops early once it exceeds the largest register minimum of its set, which
    for a large set happens after the first point.
    """
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    last_points = np.zeros(len(elements))
    minima = np.full((len(sets), num_registers), np.inf)
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(
            num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64
        )
        random_bits = mix64(elements + GOLDEN_GAMMA * draw_indices[:, None])
        spacings = np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / (
            -RATE * num_registers
        )
        points = last_points + spacings.cumsum(axis=0)
        registers = ((random_bits & 0xFFFFFF) * num_registers >> 24).view(
            np.int64
        ) + set_indices * num_registers
        np.minimum.at(minima.ravel(), registers.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1, active]
        num_draws += len(draw_indices)
    return minima
