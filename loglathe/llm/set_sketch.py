"""SetSketch: a mergeable, locality-sensitive sketch of a set (Ertl, VLDB 2021).

Each element has an exponentially distributed arrival time per register. A register stores the
set's minimum arrival time, quantized on a logarithmic scale to fit in 16 bits. The probability
that two sets match in a register approximates their Jaccard similarity, and the sketch of a union
is the element-wise maximum of the sketches. All functions are vectorized, with one set per row.
"""

import numpy as np

from loglathe.llm.batches import splitmix64, lengths_to_parent_indices

# Quantization base and exponential rate. These values support cardinalities from 1 to 10**18.
BASE, RATE = 1.001, 20.0
MAX_REGISTER_VALUE = 2**16 - 1
LIKELIHOOD_STEPS = 100
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)


def sketch_sets(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Sketch sets stored as consecutive runs of 64-bit hashes. Empty sets get all-zero registers.

    Each element generates ascending arrival times from a Poisson process, assigns them to random
    registers, and stops early once it can no longer update any register of its set. Sketching n
    elements into m registers therefore takes about n + m log m steps instead of n * m.
    """
    min_times = np.full((len(sizes), n_registers), np.inf)
    set_indices = lengths_to_parent_indices(sizes).astype(np.int64)
    last_times = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        steps = np.arange(n_draws + 1, n_draws + 2 + n_draws // 2, dtype=np.uint64)
        random_bits = splitmix64(elements[:, None] + steps * _STREAM_STEP)
        interarrival_times = -np.log(
            ((random_bits >> 20).view(np.int64) + 0.5) / 2**44
        ) / (RATE * n_registers)
        times = last_times[:, None] + np.cumsum(interarrival_times, axis=1)
        register_indices = (random_bits & 0xFFFFF).view(np.int64) * n_registers >> 20
        flat_indices = set_indices[:, None] * n_registers + register_indices
        np.minimum.at(min_times.ravel(), flat_indices.ravel(), times.ravel())
        is_active = times[:, -1] < min_times.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_times = times[is_active, -1]
        n_draws += len(steps)
    return np.clip(
        np.floor(1 - np.log(min_times) / np.log(BASE)), 0, MAX_REGISTER_VALUE
    ).astype("<u2")


def merge_sketches(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of each pair of sets."""
    return np.maximum(first, second)


class JointEstimate:
    """Maximum-likelihood Jaccard similarity estimates from sketch pairs and their set sizes.

    Uses the number of registers in which each sketch is greater, as well as the number that match.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        n_first: np.ndarray,
        n_second: np.ndarray,
    ):
        outcomes = (first > second, first < second, first == second)
        self._counts = [outcome.sum(axis=1, keepdims=True) for outcome in outcomes]
        self._share = (n_first / (n_first + n_second))[:, None]
        self._highest = np.minimum(n_first, n_second) / np.maximum(n_first, n_second)
        grid = self._highest[:, None] * np.linspace(0, 1, LIKELIHOOD_STEPS + 1)
        log_likelihoods = self._log_likelihood(grid)
        self.similarity = grid[np.arange(len(grid)), log_likelihoods.argmax(axis=1)]
        self._best = log_likelihoods.max(axis=1)

    def may_reach(self, threshold: float, min_likelihood_ratio: float) -> np.ndarray:
        """Return False for pairs whose set sizes or likelihood ratio rule out `threshold`."""
        threshold_log_likelihood = self._log_likelihood(
            np.minimum(threshold, self._highest)[:, None]
        )[:, 0]
        is_plausible = (self.similarity >= threshold) | (
            threshold_log_likelihood - self._best > np.log(min_likelihood_ratio)
        )
        return is_plausible & (self._highest >= threshold)

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def compute_p_greater(relative_size: np.ndarray) -> np.ndarray:
            exclusive_fraction = relative_size - (1 - relative_size) * similarity
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_greater = compute_p_greater(self._share)
        p_less = compute_p_greater(1 - self._share)
        probabilities = (p_greater, p_less, 1 - p_greater - p_less)
        return sum(
            n * np.log(np.maximum(p, 1e-12))
            for n, p in zip(self._counts, probabilities)
        )
