"""Locality-sensitive hashing of unit vectors with the E8 lattice (Jegou et al., ICASSP 2008).

E8 is the densest packing in eight dimensions, so its cells are nearly spherical and split few close
pairs. Each hash table projects a vector to several groups of eight coordinates and quantizes each
to the nearest lattice point; together these points identify the vector's *primary* cell. Its
*probes* are the neighbouring cells across the nearest cell boundaries.
"""

import functools
import itertools
import math
from dataclasses import dataclass, replace

import numpy as np

from staylens.llm.words import mix_bits


def shortest_vectors() -> np.ndarray:
    """Return the 240 vectors from a lattice point to its nearest neighbours."""
    integer_steps = [
        step for step in itertools.product((-1, 0, 1), repeat=8) if step.count(0) == 6
    ]
    half_steps = [
        step for step in itertools.product((-0.5, 0.5), repeat=8) if sum(step) % 2 == 0
    ]
    return np.array(integer_steps + half_steps)


NEIGHBOUR_STEPS = shortest_vectors()

# With the default hash family and DEFAULT_CAPACITY vectors, each collides with about six unrelated
# ones. Each extra group multiplies the capacity by CAPACITY_PER_GROUP and needs TABLES_PER_GROUP
# times as many tables to maintain recall.
DEFAULT_CAPACITY = 500_000
CAPACITY_PER_GROUP = 22
TABLES_PER_GROUP = 1.8


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each row of eight coordinates.

    E8 consists of the points with an even sum whose coordinates are all integer or all half-integer.
    """
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst_cols = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, worst_cols] += np.copysign(
        1, points[odd_rows, worst_cols] - rounded[odd_rows, worst_cols]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHashing:
    """A multi-probe LSH family. ``scale`` is the lattice unit relative to the distance threshold.

    With the defaults, a pair exactly at the threshold collides with probability above 99%, and a
    closer pair almost surely. At a cosine threshold of 0.95, about 1 in 80,000 unrelated pairs
    collides. More groups lower this false positive rate; see ``for_size``.
    """

    tables: int = 16
    groups: int = 4
    probes: int = 3
    scale: float = 8.2
    seed: int = 0

    @classmethod
    def for_size(cls, n_vectors: int) -> "LatticeHashing":
        """Size a family for ``n_vectors``, with default recall and few false positives each."""
        family, capacity = cls(), DEFAULT_CAPACITY
        while capacity < n_vectors:
            tables = math.ceil(family.tables * TABLES_PER_GROUP)
            family = replace(family, groups=family.groups + 1, tables=tables)
            capacity *= CAPACITY_PER_GROUP
        return family

    def cells(
        self, unit_vectors: np.ndarray, distance: float, tables: range | None = None
    ) -> np.ndarray:
        """Return cell keys of shape (vectors, tables, 1 + probes), with the primary cell first.

        Vectors of different dimensions get different projections and keys.
        """
        table_ids = range(self.tables) if tables is None else tables
        return np.stack(
            [self._cells_in(table, unit_vectors, distance) for table in table_ids],
            axis=1,
        )

    def _cells_in(
        self, table: int, unit_vectors: np.ndarray, distance: float
    ) -> np.ndarray:
        n_vectors, dim = unit_vectors.shape
        projection, shifts, multipliers, key_deltas = _generate_hash_table(
            self.seed, dim, table, self.groups
        )
        projected = (
            unit_vectors @ projection / (self.scale * distance) + shifts
        ).reshape(-1, 8)
        points = nearest_points(projected)
        primary_cells = _to_doubled_coordinates(points).reshape(
            n_vectors, -1
        ) @ multipliers + (dim << 32 | table)
        keys = np.repeat(primary_cells[:, None], 1 + self.probes, axis=1)
        # Round to integers so that sums are exact and a vector's probes do not depend on its batch.
        residuals = np.rint((projected - points) * 2**16).astype(np.float32)
        probe_scores = (residuals @ NEIGHBOUR_STEPS.T.astype(np.float32)).reshape(
            n_vectors, -1
        )
        for probe in range(1, 1 + self.probes):
            best_neighbour = probe_scores.argmax(axis=1)
            keys[:, probe] += key_deltas[best_neighbour]
            probe_scores[np.arange(n_vectors), best_neighbour] = -np.inf
        return mix_bits(keys.view(np.uint64)).view(np.int64)


@functools.lru_cache(maxsize=128)
def _generate_hash_table(
    seed: int, length: int, table: int, groups: int
) -> tuple[np.ndarray, ...]:
    """Generate a table's projection, shifts, key multipliers and per-neighbour key deltas."""
    rng = np.random.default_rng([seed, length, table])
    projection = rng.normal(size=(length, 8 * groups))
    shifts = rng.uniform(0, 2, 8 * groups)
    multipliers = rng.integers(2**63, size=(groups, 8))
    return (
        projection,
        shifts,
        multipliers.ravel(),
        (multipliers @ _to_doubled_coordinates(NEIGHBOUR_STEPS).T).ravel(),
    )


def _to_doubled_coordinates(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64)
