"""Binary vector quantization and inner product estimation with known error bounds.

Implements Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound
for Approximate Nearest Neighbor Search" (2024). Each unit vector's residual from the centroid is
randomly rotated and reduced to one sign bit per dimension. For any data distribution, the estimation
error is approximately normal, with a standard deviation derived from the quantization error.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_QUERY_BITS = 4
_ROTATION_ROUNDS = 3
_ROUNDING_TOLERANCE = 1e-9


class Codes(NamedTuple):
    """Bit-packed ``signs`` (one row per vector) and per-vector correction factors.

    ``scale`` is the magnitude each sign bit represents, ``deviation`` is the standard deviation of
    the error for a unit-length query, and ``offset`` is the centroid's contribution to the inner
    product.
    """

    signs: np.ndarray
    scale: np.ndarray
    deviation: np.ndarray
    offset: np.ndarray


class QuantizedQueries(NamedTuple):
    """Queries quantized to ``low + step * level``, with the levels packed into bit ``planes``.

    ``total`` is the sum of the quantized components, ``length`` is the norm before quantization,
    and ``lost`` is the norm of the quantization error.
    """

    planes: np.ndarray
    low: np.ndarray
    step: np.ndarray
    total: np.ndarray
    length: np.ndarray
    lost: np.ndarray
    offset: np.ndarray


def encode(units: np.ndarray, centre: np.ndarray, seed: int) -> Codes:
    """Quantize unit vectors into binary codes."""
    rotated = rotate(units - centre, seed)
    squared_norms = (rotated**2).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    num_bits = rotated.shape[1]
    scale = np.divide(
        squared_norms, l1_norms, out=np.zeros(len(units)), where=l1_norms > 0
    )
    deviation = np.sqrt(
        np.maximum(scale**2 * num_bits - squared_norms, 0) / (num_bits - 1)
    )
    return Codes(_pack_bits(rotated > 0), scale, deviation, (units - centre) @ centre)


def prepare(units: np.ndarray, centre: np.ndarray, seed: int) -> QuantizedQueries:
    """Quantize unit vectors as queries. ``centre`` and ``seed`` must match those of the codes."""
    rotated = rotate(units - centre, seed)
    low = rotated.min(axis=1, keepdims=True)
    step = (rotated.max(axis=1, keepdims=True) - low) / (2**_QUERY_BITS - 1)
    levels = np.rint((rotated - low) / np.where(step > 0, step, 1)).astype(np.uint8)
    quantized = low + step * levels
    planes = np.hstack([_pack_bits(levels >> bit & 1) for bit in range(_QUERY_BITS)])
    norms = (
        np.linalg.norm(vectors, axis=1) for vectors in (rotated, rotated - quantized)
    )
    return QuantizedQueries(
        planes, low[:, 0], step[:, 0], quantized.sum(axis=1), *norms, units @ centre
    )


class InnerProductEstimator:
    """Estimates inner products between one query and many vectors using bitwise AND and popcount."""

    def __init__(self, codes: Codes) -> None:
        self._codes = codes
        self._words = np.ascontiguousarray(codes.signs.T)
        self._positives = np.bitwise_count(self._words).sum(axis=0)

    def __call__(self, query: QuantizedQueries) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner products and their standard errors for a single query row."""
        level_sums = np.zeros(len(self._positives), np.int32)
        for bit, plane in enumerate(query.planes.reshape(_QUERY_BITS, -1, 1)):
            level_sums += (
                np.bitwise_count(self._words & plane).sum(axis=0, dtype=np.int32) << bit
            )
        signed_sums = (
            2 * (query.low * self._positives + query.step * level_sums) - query.total
        )
        _, scale, deviation, offset = self._codes
        std_errors = deviation * query.length + scale * query.lost + _ROUNDING_TOLERANCE
        return scale * signed_sums + offset + query.offset, std_errors


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Zero-pad vectors to a power of two and rotate them with randomized Hadamard transforms.

    No rotation matrix is needed, so this scales to any dimension and is reproducible across machines.
    """
    num_vectors, dimensions = vectors.shape
    num_bits = max(1 << (dimensions - 1).bit_length(), _WORD_BITS)
    columns = np.zeros((num_bits, num_vectors))
    columns[:dimensions] = vectors.T
    flip_masks = np.random.PCG64(seed).random_raw(
        (_ROTATION_ROUNDS, num_bits, 1)
    ) & np.uint64(1)
    for flip_mask in flip_masks:
        columns *= np.where(flip_mask, -1, 1) / np.sqrt(num_bits)
        for stage in range(num_bits.bit_length() - 1):
            upper, lower = columns.reshape(-1, 2, num_vectors << stage).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return np.ascontiguousarray(columns.T)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view("<u8")
