"""Locality-sensitive hashing of unit vectors with the E8 lattice (Jégou et al., 2008).

Each hash table randomly projects a vector into eight-dimensional blocks and quantizes each block to
its nearest lattice point. Together, these points identify the vector's cell. E8 is the densest
packing in eight dimensions, so close pairs collide more often than in cubic cells of equal volume.
"""

from __future__ import annotations

import math
from itertools import product
from typing import NamedTuple

import numpy as np

PROBES = 12
SKETCH_WORDS = 2
_DIMENSIONS = 8
# Mean squared quantization error per dimension for E8.
_SECOND_MOMENT = 929 / 12960
_MAX_CELLS_PER_BLOCK = 400
_TRIAL_PAIRS = 4000


def _shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from a lattice point to the neighbours that share a cell face."""
    half_integer_points = np.array(list(product([-0.5, 0.5], repeat=_DIMENSIONS)))
    integer_points = np.array(list(product([-1.0, 0.0, 1.0], repeat=_DIMENSIONS)))
    offsets = np.concatenate([integer_points, half_integer_points])
    return offsets[((offsets**2).sum(axis=1) == 2) & (offsets.sum(axis=1) % 2 == 0)]


NEIGHBOUR_STEPS = _shortest_vectors()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each input point (Conway and Sloane).

    E8 is the union of D8 (integer points with an even sum) and D8 shifted by one half.
    """
    unshifted = _nearest_d8(points)
    shifted = _nearest_d8(points - 0.5) + 0.5
    use_unshifted = ((points - unshifted) ** 2).sum(axis=1) <= (
        (points - shifted) ** 2
    ).sum(axis=1)
    return np.where(use_unshifted[:, None], unshifted, shifted)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the highest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(points - rounded)[odd_rows].argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] >= rounded[odd_rows, max_error_dims], 1, -1
    )
    return rounded


class LatticeHash(NamedTuple):
    """A family of LSH tables. Projections derive from the seed, so tasks need no shared state."""

    blocks: int
    scale: float
    seed: int

    @classmethod
    def with_cells(cls, num_cells: float, seed: int) -> LatticeHash:
        """Create a family where unrelated vectors collide at a rate of about ``1 / num_cells``."""
        num_cells = max(num_cells, _MAX_CELLS_PER_BLOCK / 4)
        blocks = math.ceil(math.log(num_cells, _MAX_CELLS_PER_BLOCK))
        variance = (
            num_cells ** (2 / (blocks * _DIMENSIONS)) / (4 * math.pi) - _SECOND_MOMENT
        )
        return cls(blocks, math.sqrt(variance), seed)

    def tables_for(self, cosine: float, recall: float, probes: int = PROBES) -> int:
        """Estimate the number of tables needed to achieve ``recall`` at this cosine similarity.

        A pair's projections are normally distributed with correlation ``cosine``, regardless of the
        vectors, so the collision probability can be simulated without the data.
        """
        rng = np.random.default_rng(self.seed)
        shape = _TRIAL_PAIRS, self.blocks * _DIMENSIONS
        left = rng.normal(size=shape)
        offsets = rng.uniform(0, 2, shape)
        right = cosine * left + math.sqrt(1 - cosine**2) * rng.normal(size=shape)
        weights = rng.integers(1 << 63, size=shape[1])
        a, b = (
            _compute_cell_ids(v * self.scale + offsets, weights, probes)
            for v in (left, right)
        )
        collisions = np.count_nonzero(((a == b[:, :1]) | (b == a[:, :1])).any(axis=1))
        return math.ceil(
            math.log1p(-recall) / math.log1p(-(collisions + 1) / (_TRIAL_PAIRS + 2))
        )

    def cells(
        self, unit_vectors: np.ndarray, table: int, probes: int = PROBES
    ) -> np.ndarray:
        """Return each vector's cell ID in one table, followed by its nearest neighbouring cells."""
        rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
        projection_dim = self.blocks * _DIMENSIONS
        projected = unit_vectors @ rng.normal(
            0, self.scale, (unit_vectors.shape[1], projection_dim)
        )
        offsets = rng.uniform(0, 2, projection_dim)
        weights = rng.integers(1 << 63, size=projection_dim)
        return _compute_cell_ids(projected + offsets, weights, probes) + rng.integers(
            1 << 63
        )


def _compute_cell_ids(
    projected: np.ndarray, weights: np.ndarray, probes: int
) -> np.ndarray:
    """Compute the IDs of each projected vector's own cell and its probe cells.

    An ID is a weighted sum of lattice coordinates, so neighbouring IDs differ by a known offset.
    """
    blocks = projected.reshape(-1, _DIMENSIONS)
    points = nearest_e8(blocks)
    cell_ids = ((2 * points).astype(np.int64).reshape(projected.shape) @ weights)[
        :, None
    ]
    if not probes:
        return cell_ids
    id_offsets = (
        weights.reshape(-1, _DIMENSIONS) @ (2 * NEIGHBOUR_STEPS).astype(np.int64).T
    ).ravel()
    probe_scores = ((blocks - points) @ NEIGHBOUR_STEPS.T).reshape(len(projected), -1)
    return np.hstack(
        [
            cell_ids,
            cell_ids + id_offsets[np.argpartition(probe_scores, -probes)[:, -probes:]],
        ]
    )


def sketches(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Compute each vector's random-hyperplane (SimHash) sketch, packed into 64-bit words."""
    planes = np.random.default_rng(seed).normal(
        size=(unit_vectors.shape[1], 64 * SKETCH_WORDS)
    )
    return np.packbits(unit_vectors @ planes > 0, axis=1).view(np.int64)


def sketch_tolerance(angle: float) -> int:
    """Return the Hamming distance that pairs within ``angle`` exceed about once in a million."""
    num_bits = 64 * SKETCH_WORDS
    flip_prob = angle / math.pi
    return (
        math.ceil(
            num_bits * flip_prob + 5 * math.sqrt(num_bits * flip_prob * (1 - flip_prob))
        )
        + 1
    )
