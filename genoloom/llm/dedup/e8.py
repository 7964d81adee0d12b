"""Locality-sensitive hashing (LSH) of unit vectors using the Voronoi cells of the E8 lattice.

E8 consists of the points of R^8 whose coordinates are all integers or all half-integers and have an even sum. Its
cells are more spherical than cubes, so nearby points collide more often at the same cell volume. Decoding follows
Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers and Codes" (1982).
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np

from genoloom.llm.support.arrays import splitmix64

# Projections are scaled so that two vectors at the threshold differ by this much in each coordinate.
_SPREAD = 0.11
_CALIBRATION_PAIRS = 4000


def generate_root_vectors() -> np.ndarray:
    """Return the 240 shortest lattice vectors, which are the offsets from a cell to its neighbour across each facet."""
    integer_roots = [
        point for point in product((-1, 0, 1), repeat=8) if point.count(0) == 6
    ]
    half_integer_roots = [
        point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0
    ]
    return np.array(integer_roots + half_integer_roots)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each coordinate; if the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = (points - rounded)[odd_rows]
    max_error_cols = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_cols]
    )
    return rounded


def find_nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row of an n x 8 array."""
    integer_points = _round_to_even_sum(points)
    half_integer_points = _round_to_even_sum(points - 0.5) + 0.5
    is_integer_closer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer_points, half_integer_points)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, even where their squares would overflow or underflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class LatticeHasher:
    """Multi-probe LSH tables for unit vectors of a fixed dimension.

    Each table projects a vector onto `8 * lattices` random orthogonal axes, applies a random shift, and decodes each
    group of eight coordinates to a lattice point; together these identify its home cell. For each lattice it also
    probes the cell across the nearest facet. The number of tables is calibrated on simulated pairs so that a pair at
    exactly the threshold collides with probability `recall`. Closer pairs collide with higher probability.
    """

    def __init__(
        self, dimensions: int, threshold: float, recall: float, lattices: int, seed: int
    ):
        self._random = np.random.default_rng([seed, dimensions])
        self._dimensions = dimensions
        self._lattices = lattices
        self._roots = generate_root_vectors()
        distance = max(math.sqrt(2 - 2 * threshold), 1e-6)
        self._scale = _SPREAD * math.sqrt(dimensions) / distance
        self._tables = [self._new_table()]
        n_tables = math.ceil(
            math.log1p(-recall) / math.log1p(-self._meeting_rate(distance))
        )
        self._tables += [self._new_table() for _ in range(n_tables - 1)]

    def _new_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = 8 * self._lattices
        shape = (
            -(-width // self._dimensions),
            self._dimensions,
            min(width, self._dimensions),
        )
        axes = np.hstack(np.linalg.qr(self._random.standard_normal(shape)).Q)[:, :width]
        multipliers = self._random.integers(-(2**63), 2**63, (self._lattices, 8))
        return self._scale * axes, self._random.uniform(0, 2, width), multipliers

    def _meeting_rate(self, distance: float) -> float:
        points = self._random.standard_normal((_CALIBRATION_PAIRS, self._dimensions))
        left_cells = self.cells(points)[:, 0]
        right_cells = self.cells(
            points
            + distance * normalize_rows(self._random.standard_normal(points.shape))
        )[:, 0]
        collided = (left_cells[:, :1] == right_cells).any(axis=1) | (
            right_cells[:, :1] == left_cells
        ).any(axis=1)
        return (collided.sum() + 1) / (len(collided) + 2)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit cell ids indexed by vector and table, with the home cell first and the probed cells after."""
        cell_ids = []
        for axes, shift, multipliers in self._tables:
            points = (vectors @ axes + shift).reshape(-1, 8)
            decoded = find_nearest_lattice_points(points)
            facets = (
                (points - decoded).astype(np.float32) @ self._roots.T.astype(np.float32)
            ).argmax(axis=1)
            # The id is linear in the doubled coordinates, so a neighbour's id is offset by the id of its root vector.
            home_ids = (2 * decoded).astype(np.int64).reshape(
                len(vectors), -1
            ) @ multipliers.reshape(-1, 1)
            root_offsets = (2 * self._roots).astype(np.int64) @ multipliers.T
            probe_ids = (
                home_ids
                + root_offsets[
                    facets.reshape(len(vectors), -1), np.arange(self._lattices)
                ]
            )
            cell_ids.append(np.hstack([home_ids, probe_ids]))
        return splitmix64(np.stack(cell_ids, axis=1).view(np.uint64)).view(np.int64)
