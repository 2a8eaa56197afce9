"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

N_AXES = 12
BITS_PER_AXIS = 5
MAX_SHIFT = 0.2


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of integer grid coordinates.

    Uses the algorithm from J. Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit_is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(bit_is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(bit_is_set, low_mask, swap_mask)
            axis ^= swap_mask

    # Interleaved level by level, the bits form the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert orderings that tend to place vectors with a large inner product close together.

    An extra coordinate lifts every indexed vector onto a sphere of radius ``max_norm``, which
    reduces maximum inner product search to Euclidean nearest neighbour search.
    """

    max_norm: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, n_curves: int, seed: int
    ) -> "Curves":
        """Draw random projections and shifts, scaling each axis to unit variance on the sample."""
        rng = np.random.default_rng(seed)
        points = _lift_to_sphere(sample / max_norm)
        dimension = points.shape[1]
        rotations = [
            np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
            for _ in range(-(-n_curves * N_AXES // dimension))
        ]
        directions = np.hstack(rotations)[:, : n_curves * N_AXES]
        directions /= np.maximum((points @ directions).std(axis=0), 1e-9)
        shifts = rng.uniform(0, MAX_SHIFT, (n_curves, 1, N_AXES))
        return cls(
            max_norm,
            points.mean(axis=0),
            np.stack(np.hsplit(directions, n_curves)),
            shifts,
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return one row of Hilbert keys per curve. Queries are normalised to unit length."""
        scale = np.where(
            is_query, np.hypot.reduce(vectors, axis=1, initial=0), self.max_norm
        )
        projected = (
            _lift_to_sphere(vectors / scale[:, None]) - self.centre
        ) @ self.projections
        # Approximate the normal CDF so that grid cells are filled about evenly.
        uniform = (1 + np.tanh(0.85 * projected)) / 2
        cells = (uniform + self.shifts) / (1 + MAX_SHIFT) * (1 << BITS_PER_AXIS)
        return hilbert_keys(cells.reshape(-1, N_AXES), BITS_PER_AXIS).reshape(
            len(self.shifts), -1
        )


def _lift_to_sphere(vectors: np.ndarray) -> np.ndarray:
    extra_coord = np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))
    return np.column_stack([vectors, extra_coord])
