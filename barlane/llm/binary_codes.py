"""Binary quantisation of randomly rotated unit vectors, with unbiased inner product estimates.

Based on Gao and Long, "RaBitQ" (2024). A vector's code holds the signs of its coordinates after a
random rotation, and its correction factor is the cosine similarity between the vector and its code.
Dividing the code by the factor gives the vector plus an orthogonal error term, which has a known
norm and is isotropic over the choice of rotation.

The paper compares a code with an unquantised query. Here both sides are quantised, so each vector
gets two codes from independent rotations. Comparing the first code of one vector with the second
code of another gives an unbiased estimate.
"""

from __future__ import annotations

import numpy as np

_MIN_BITS = 256


class Quantiser:
    """Quantise vectors of a given `dimension` under two rotations, zero-padding short vectors."""

    def __init__(self, dimension: int, seed: int) -> None:
        self.dimension = dimension
        self.bits = max(_MIN_BITS, 1 << (dimension - 1).bit_length())
        rng = np.random.default_rng([seed, dimension])
        self._flips = rng.choice(np.float32([-1, 1]), (2, 3, self.bits))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's two codes, packed into a row of bytes, and correction factors."""
        padded = np.pad(
            unit_vectors.astype(np.float32), ((0, 0), (0, self.bits - self.dimension))
        )
        rotated = np.stack([padded, padded], axis=1)
        for sign_flips in self._flips.transpose(1, 0, 2):
            rotated = _hadamard_transform(rotated * sign_flips)
        factors = np.abs(rotated).sum(axis=2) / np.float32(np.sqrt(self.bits))
        return np.packbits(rotated > 0).reshape(len(unit_vectors), -1), factors

    def restore(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Decode two independent unbiased estimates of each vector, indexed by [code, vector]."""
        signs = (
            np.unpackbits(codes).reshape(len(codes), 2, self.bits) * np.float32(2) - 1
        )
        for sign_flips in self._flips.transpose(1, 0, 2)[::-1]:
            signs = _hadamard_transform(signs) * sign_flips
        scale = factors[:, :, None] * np.float32(np.sqrt(self.bits))
        return np.ascontiguousarray(
            (signs[:, :, : self.dimension] / scale).transpose(1, 0, 2)
        )

    def deviations(self, factors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return a per-vector upper bound on the standard error of its inner product estimates.

        The bound holds for all pairs of these vectors whose true inner product is at least
        `min_cosine`.
        """
        variances = np.maximum(1 / factors**2 - 1, 0) / (self.bits - 1)
        left_var = variances[:, 0]
        max_right_var = variances[:, 1].max()
        return np.sqrt(
            (1 - min_cosine**2) * (left_var + max_right_var)
            + self.dimension * left_var * max_right_var
        )


def _hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal, self-inverse Walsh-Hadamard transform along the last axis.

    Three rounds with random sign flips approximate a uniformly random rotation (Andoni et al.,
    2015) without a dense d x d matrix. The transform is factored into two small matrix products.
    """
    log2_size = values.shape[-1].bit_length() - 1
    left = _hadamard_matrix(log2_size // 2)
    right = _hadamard_matrix(log2_size - log2_size // 2)
    grid = (values.reshape(-1, len(right)) @ right).reshape(-1, len(left), len(right))
    return (left @ grid).reshape(values.shape)


def _hadamard_matrix(log2_size: int) -> np.ndarray:
    matrix = np.ones((1, 1), np.float32)
    for _ in range(log2_size):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix / np.float32(np.sqrt(len(matrix)))
