"""Spherical locality-sensitive filters built from random product codes (Becker, Ducas, Gama, Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold. Similar vectors
are likely to share a filter and dissimilar ones are not. A code's directions are all concatenations of one
random codeword per coordinate block. This structure makes it possible to find the few filters a vector passes,
out of billions, using only its inner products with the codewords.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_MIN_DIMENSIONS = 32
_MAX_CODEWORDS_PER_BLOCK = 256
_MAX_CAP_FRACTION = 1 / 200
_CALIBRATION_PAIRS = 4000


@dataclass(frozen=True)
class CapFilters:
    """Product codes sharing one ``rotation``, each with its own per-block ``coordinates`` and codewords (``words``)."""

    rotation: np.ndarray
    coordinates: np.ndarray
    words: np.ndarray
    threshold: float

    @classmethod
    def design(
        cls,
        num_vectors: int,
        dim: int,
        cosine: float,
        miss_rate: float,
        bucket_size: int,
    ) -> "CapFilters":
        """Build filters that each match about ``bucket_size`` of ``num_vectors`` uniformly distributed vectors.

        The number of codes is chosen so that a pair with similarity exactly ``cosine`` shares no filter with
        probability ``miss_rate``; closer pairs are missed far less often. The random rotation makes this rate
        independent of the data, so it is calibrated on random pairs.
        """
        cap_fraction = min(_MAX_CAP_FRACTION, bucket_size / max(num_vectors, 1))
        # Filters in a code share codewords and are correlated; many small codes give more recall with fewer filters.
        num_filters = 1 / cap_fraction
        num_blocks = max(2, math.ceil(math.log(num_filters, _MAX_CODEWORDS_PER_BLOCK)))
        width = math.ceil(max(dim, _MIN_DIMENSIONS) / num_blocks)
        padded_dim = num_blocks * width
        rng = np.random.default_rng(0)

        def with_codes(filters: "CapFilters", count: int) -> "CapFilters":
            coordinates = rng.permuted(
                np.tile(np.arange(padded_dim), (count, 1)), axis=1
            )
            codewords = normalize_rows(
                rng.normal(
                    size=(
                        count,
                        num_blocks,
                        math.ceil(num_filters ** (1 / num_blocks)),
                        width,
                    )
                )
            )
            scaled = (codewords / math.sqrt(num_blocks)).astype(np.float32)
            return replace(
                filters,
                coordinates=coordinates.reshape(count, num_blocks, width),
                words=scaled,
            )

        rotation = np.linalg.qr(rng.normal(size=(padded_dim, padded_dim))).Q.astype(
            np.float32
        )
        single_code = with_codes(
            cls(
                rotation,
                np.empty(0),
                np.empty(0),
                _cap_height(padded_dim, cap_fraction),
            ),
            1,
        )
        num_codes = math.log(miss_rate) / math.log1p(
            -single_code._share_found(cosine, rng)
        )
        return with_codes(single_code, math.ceil(num_codes))

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode unit vectors and return (row indices, filter ids) for all matches, sorted by row.

        A partial codeword combination is pruned once the best codewords of the remaining blocks can no longer
        reach the threshold, so no work is spent on non-matching filters.
        """
        rotated = (
            unit_vectors.astype(np.float32) @ self.rotation[: unit_vectors.shape[1]]
        )
        matches = []
        for code_id, (coordinates, codewords) in enumerate(
            zip(self.coordinates, self.words)
        ):
            products = [
                rotated[:, block] @ block_codewords.T
                for block, block_codewords in zip(coordinates, codewords)
            ]
            max_products = [block.max(axis=1) for block in products]
            rows = np.arange(len(unit_vectors))
            filters = np.full(len(unit_vectors), code_id)
            slack = sum(max_products) - np.float32(self.threshold)
            for block, block_max in zip(products, max_products):
                margin = (slack - block_max[rows])[:, None] + block[rows]
                prefix, codeword = np.nonzero(margin >= 0)
                rows = rows[prefix]
                filters = filters[prefix] * block.shape[1] + codeword
                slack = margin[prefix, codeword]
            matches.append((rows, filters))
        rows, filters = map(np.concatenate, zip(*matches))
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]

    def _share_found(self, cosine: float, rng: np.random.Generator) -> float:
        """Estimate recall on random pairs at this cosine similarity, smoothed so it is never exactly 0 or 1."""
        first, orthogonal = (
            rng.normal(size=(_CALIBRATION_PAIRS, len(self.rotation))) for _ in range(2)
        )
        first = normalize_rows(first)
        orthogonal = normalize_rows(
            orthogonal - first * np.sum(first * orthogonal, axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        collisions = set(zip(*self.passed(first))) & set(zip(*self.passed(second)))
        return (len({row for row, _ in collisions}) + 1) / (_CALIBRATION_PAIRS + 2)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_height(dim: int, fraction: float) -> float:
    """Return the inner product threshold of a spherical cap that covers ``fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 100_001)
    area = np.cumsum((1 - heights**2) ** ((dim - 3) / 2))
    return float(heights[np.searchsorted(area, fraction * area[-1])])
