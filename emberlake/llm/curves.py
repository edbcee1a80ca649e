"""Randomly shifted Hilbert curves over random projections of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KEY_BITS = 60
MAX_AXES = 15


@dataclass(frozen=True)
class HilbertCurves:
    """Locality-preserving sort orders for approximate maximum inner product search.

    An extra coordinate maps all indexed vectors onto a sphere, where maximizing the inner product with
    a query is equivalent to minimizing the distance to it. Each curve projects onto a few random axes
    and uses a randomly shifted grid, so neighbours separated on one curve stay close on another.

    When norms vary, a query's best matches do not always have the largest norm. Each curve therefore
    scales queries to a different norm, from the largest in the sample down to the lower quartile.
    """

    largest_norm: float
    centre: np.ndarray
    axes: np.ndarray
    shifts: np.ndarray
    query_lengths: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, largest_norm: float, num_curves: int, seed: int
    ) -> HilbertCurves:
        """Fit ``num_curves`` curves, centred on a sample of the vectors and scaled by its standard deviation."""
        rng = np.random.default_rng(seed)
        points = _project_to_unit_sphere(sample / largest_norm)
        num_axes = min(MAX_AXES, points.shape[1])
        axes = np.stack(
            [
                np.linalg.qr(rng.normal(size=(points.shape[1], num_axes)))[0]
                for _ in range(num_curves)
            ]
        )
        scale = np.sqrt(points.var(axis=0).mean()) or 1.0
        query_norms = np.quantile(
            np.linalg.norm(points[:, :-1], axis=1), np.linspace(1, 0.25, num_curves)
        )
        return cls(
            largest_norm,
            points.mean(axis=0),
            axes / scale,
            rng.random((num_curves, 1, num_axes)),
            query_norms,
        )

    def keys(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        """Return the Hilbert index of each vector, with one row per curve."""
        if are_queries:
            directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            points_per_curve = (
                _project_to_unit_sphere(directions * norm) - self.centre
                for norm in self.query_lengths
            )
            projected = np.stack(
                [points @ axes for points, axes in zip(points_per_curve, self.axes)]
            )
        else:
            projected = (
                _project_to_unit_sphere(vectors / self.largest_norm) - self.centre
            ) @ self.axes
        # Spread the data roughly uniformly over three quarters of each axis, offset by the random shift.
        unit_coords = 0.375 * (1 + np.tanh(0.8 * projected)) + 0.25 * self.shifts
        bits = KEY_BITS // unit_coords.shape[2]
        cells = np.minimum(unit_coords * (1 << bits), (1 << bits) - 1).astype(np.int32)
        return hilbert_keys(cells.reshape(-1, cells.shape[2]).T, bits).reshape(
            len(self.axes), -1
        )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of grid coordinates using the algorithm of Skilling (2004)."""
    axes = cells.copy(order="C")
    for bit in range(bits - 1, 0, -1):
        lower_bits = (1 << bit) - 1
        for axis in axes:
            invert_mask = (axis >> bit & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & (lower_bits ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    gray_code = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            gray_code = gray_code << 1 | (axis >> bit & 1)
    for log_shift in range(6):
        gray_code ^= gray_code >> (1 << log_shift)
    return gray_code


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Append a coordinate that gives each vector unit norm. Assumes input norms are at most 1."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))]
    )
