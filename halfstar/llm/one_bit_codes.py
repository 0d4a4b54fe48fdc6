"""Distance estimation using one-bit quantization with a random rotation.

Implements RaBitQ (Gao and Long, 2024). A vector is stored as the sign bits of its rotated residual
from a centroid, plus two correction factors for the quantization loss. Together they give an
unbiased estimate of each distance and an error bound.
"""

import math
from dataclasses import dataclass

import numpy as np

_QUERY_BITS = 4


@dataclass(frozen=True)
class Quantizer:
    """A RaBitQ quantizer. `rotation` has orthonormal rows and one column per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, min_bits: int, seed: int) -> "Quantizer":
        """Create a quantizer centred on `centroid` with a seeded random rotation.

        Low-dimensional vectors are embedded in at least `min_bits` dimensions, which tightens the
        error bounds.
        """
        n_bits = 64 * math.ceil(max(len(centroid), min_bits) / 64)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centroid)))
        )
        return cls(centroid, basis.T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's code, distance to the centroid and cosine similarity to its code."""
        directions, radius = self._rotate(vectors)
        alignment = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
        return _pack_bits(directions > 0), radius, np.where(radius > 0, alignment, 1.0)

    def estimate(
        self,
        query: np.ndarray,
        codes: np.ndarray,
        radius: np.ndarray,
        alignment: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated squared distances to the encoded vectors and their standard errors.

        The query is quantized to a few bits, so each bit plane costs one AND and one popcount.
        """
        (direction,), (query_radius,) = self._rotate(query[None])
        n_bits = len(direction)
        min_value = direction.min()
        step = np.ptp(direction) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((direction - min_value) / step).astype(np.uint8)
        dot_products = min_value * _count_bits(codes)
        for bit in range(_QUERY_BITS):
            dot_products += (
                step * 2**bit * _count_bits(codes & _pack_bits(levels >> bit & 1))
            )
        cosine = (
            (2 * dot_products - (min_value + step * levels).sum())
            / math.sqrt(n_bits)
            / alignment
        )
        error = (
            np.sqrt(np.maximum(1 - alignment**2, 0) / (n_bits - 1) + step**2 / 12)
            / alignment
        )
        scale = 2 * radius * query_radius
        return radius**2 + query_radius**2 - scale * cosine, scale * error

    def _rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residuals = vectors - self.centre
        radius = np.linalg.norm(residuals, axis=1)
        return (
            residuals @ self.rotation / np.where(radius > 0, radius, 1)[:, None],
            radius,
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def _count_bits(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes).sum(axis=1, dtype=np.int32)
