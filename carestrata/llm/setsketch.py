"""SetSketch for estimating Jaccard similarity and for locality-sensitive hashing (LSH).

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (VLDB 2021). For a set S, register i holds

    max over d in S of clamp(floor(1 - log_base(h_i(d))), 0, 65535),   with h_i(d) exponentially distributed.

The sketch of a union is the element-wise maximum of the sketches. The probability that two sets collide in a register
is at least their Jaccard similarity, so bands of registers can be used as LSH keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from carestrata.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_list_indices

REGISTER_DTYPE = np.dtype("<u2")

_RATE = 20.0
_CONFIDENCE_MARGIN = 6.0
"""Number of standard deviations required to reject a pair, giving a false negative rate of about 1 in 10^8."""


@dataclass(frozen=True)
class SetSketch:
    """Sketch with ``bands`` bands of ``rows`` registers. Defaults miss about 1 in 8 million pairs at similarity 0.8."""

    bands: int = 40
    rows: int = 5
    base: float = 1.001

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def miss_probability(self, similarity: float) -> float:
        """Return an upper bound on the probability that two sets have no matching band."""
        return (1 - similarity**self.rows) ** self.bands

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of registers for each list of 64-bit elements.

        Each element seeds an increasing sequence of points with exponential gaps, each assigned to a random register.
        Its first point in each register is then an independent exponential variable. Sampling stops once the sequence
        exceeds all of the set's minima, so most elements of a large set draw one or two points, not one per register.
        """
        minima = np.full((len(offsets) - 1, self.size), np.inf)
        set_indices = offsets_to_list_indices(offsets)
        last_points = np.zeros(len(elements))
        num_drawn = 0
        while len(elements):
            count = 1 + num_drawn // 3
            bits = mix64(
                elements
                + GOLDEN_GAMMA
                * np.arange(num_drawn + 1, num_drawn + count + 1, dtype=np.uint64)[
                    :, None
                ]
            )
            gaps = -np.log(((bits >> 11).view(np.int64) + 0.5) * 2.0**-53)
            points = last_points + (gaps.cumsum(axis=0) if count > 1 else gaps)
            slots = set_indices * self.size + (
                (bits.view(np.int64) & 0xFFFFFF) * self.size >> 24
            )
            np.minimum.at(minima.reshape(-1), slots.ravel(), points.ravel())
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
            elements = elements[active]
            set_indices = set_indices[active]
            last_points = points[-1][active]
            num_drawn = num_drawn + count
        log_minima = np.log(minima / (_RATE * self.size)) / np.log(self.base)
        return (
            np.floor(1 - log_minima)
            .clip(0, np.iinfo(REGISTER_DTYPE).max)
            .astype(REGISTER_DTYPE)
        )

    def first_common_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band for each pair of sketches, assuming at least one matches."""
        return (
            (left == right)
            .reshape(-1, self.bands, self.rows)
            .all(axis=2)
            .argmax(axis=1)
        )

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Cheaply check whether pairs could reach ``similarity``, using Hoeffding's bound on the equal-register count."""
        return (
            np.count_nonzero(left == right, axis=-1)
            >= similarity * self.size - _CONFIDENCE_MARGIN * np.sqrt(self.size) / 2
        )


class JointEstimate:
    """Likelihood model for the Jaccard similarity of pairs of non-empty sets, given their cardinalities and sketches.

    Uses the counts of higher, lower and equal registers, which are more informative than the equal fraction alone.
    """

    def __init__(
        self,
        sketch: SetSketch,
        left: np.ndarray,
        right: np.ndarray,
        left_size,
        right_size,
    ):
        self._base, self._size = sketch.base, sketch.size
        self._higher = np.count_nonzero(left > right, axis=-1)
        self._lower = np.count_nonzero(left < right, axis=-1)
        self._u = left_size / (left_size + right_size)
        self._v = 1 - self._u

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def compute_probability(fraction: np.ndarray) -> np.ndarray:
            return -np.log1p(-fraction * (self._base - 1) / self._base) / np.log(
                self._base
            )

        p_higher = compute_probability(self._u - self._v * similarity)
        p_lower = compute_probability(self._v - self._u * similarity)
        counts = (self._higher, self._lower, self._size - self._higher - self._lower)
        return sum(
            n * np.log(np.maximum(p, 1e-12))
            for n, p in zip(counts, (p_higher, p_lower, 1 - p_higher - p_lower))
        )

    def most_likely(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the similarity, using the closed form valid for a base near 1."""
        u, v = self._u, self._v
        a = u * u * (self._size - self._higher)
        b = v * v * (self._size - self._lower)
        root = np.sqrt((a - b) ** 2 + 4 * self._higher * self._lower * (u * v) ** 2)
        return (a + b - root) / (2 * self._size * u * v)

    def allows(self, similarity: float) -> np.ndarray:
        """Check whether pairs could reach ``similarity``, based on their set sizes and a likelihood-ratio test."""
        estimate = self.most_likely()
        sizes_compatible = (
            np.minimum(self._u, self._v)
            >= similarity * np.maximum(self._u, self._v) - 1e-12
        )
        lr_statistic = 2 * (
            self.log_likelihood(estimate) - self.log_likelihood(similarity)
        )
        return sizes_compatible & (
            (estimate >= similarity) | (lr_statistic <= _CONFIDENCE_MARGIN**2)
        )
