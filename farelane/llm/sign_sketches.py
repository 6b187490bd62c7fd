"""Sign sketches (Charikar, 2002): 32-byte signatures that prefilter vectors of any dimension for likely matches.

Each bit records which side of a random hyperplane the vector lies on. A hyperplane separates two vectors with
probability proportional to their angle, so the Hamming distance is binomial regardless of the data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from farelane.llm.arrays import Strings

_SKETCH_BITS = 256


@dataclass(frozen=True)
class SignSketches:
    """Random hyperplanes (``planes``) and the maximum Hamming distance (``reach``) at which two sketches match."""

    planes: np.ndarray
    reach: int

    @classmethod
    def design(
        cls, dimensions: int, cosine: float, max_miss_rate: float
    ) -> "SignSketches":
        """Choose the smallest ``reach`` that a pair at ``cosine`` exceeds with probability at most ``max_miss_rate``."""
        flip_prob = math.acos(cosine) / math.pi
        pmf = [
            math.comb(_SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (_SKETCH_BITS - bits)
            for bits in range(_SKETCH_BITS + 1)
        ]
        tail_probs = np.cumsum(pmf[::-1])[::-1]
        planes = np.random.default_rng(1).normal(size=(dimensions, _SKETCH_BITS))
        return cls(planes, int(np.flatnonzero(tail_probs > max_miss_rate)[-1]))

    def of(self, vectors: np.ndarray) -> pa.LargeBinaryArray:
        """Compute the sketch of each row of ``vectors``."""
        packed = np.packbits(vectors @ self.planes[: vectors.shape[1]] > 0)
        return Strings(
            packed, np.arange(len(vectors) + 1) * (_SKETCH_BITS // 8)
        ).to_arrow()

    def have_partner(self, sketches: pa.Array, groups: np.ndarray) -> np.ndarray:
        """Flag sketches that match another in the same group. Memory is quadratic in the largest group's size."""
        words = (
            Strings.of(sketches).data.view(np.uint64).reshape(-1, _SKETCH_BITS // 64)
        )
        order = np.argsort(groups)
        has_match = np.zeros(len(groups), bool)
        for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            hamming_distances = np.zeros((len(rows), len(rows)), np.uint16)
            for word in words[rows].T.copy():
                hamming_distances += np.bitwise_count(word[:, None] ^ word)
            has_match[rows] = (
                np.count_nonzero(hamming_distances <= self.reach, axis=1) > 1
            )
        return has_match
