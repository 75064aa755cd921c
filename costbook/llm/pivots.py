"""Partition unit vectors into Voronoi cells so that every close pair is co-located in one task.

Each vector is assigned to the cell of its nearest pivot. Let x be assigned to pivot p, and let y,
within distance r of x, be assigned to pivot q. The triangle inequality gives

    d(x, q) <= d(y, q) + r <= d(y, p) + r <= d(x, p) + 2r

so x only needs to probe cells that satisfy both bounds. The segment from x to y also crosses the
hyperplane bisecting p and q, so one of the two lies within r / 2 of that boundary. Only vectors in
that band are replicated across it. If both are, the pair is counted for the one nearer the boundary.

Each cell has two zones. The core lies within r / 2 of the pivot, so all its pairs are close and need
no comparison. The rest is the shell. Zones are split into blocks of bounded size, and a heavily
probed block is replicated to several tasks, which divide the probe vectors between them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from costbook.llm.batches import counts_to_offsets, positions_within_runs
from costbook.llm.words import mix64

# A vector's role in a task: a block member included in the block's self-join (MINGLING), a block
# member compared only with probe vectors (RESIDENT), or a probe vector (VISITOR).
NUM_ROLES = 3
MINGLING, RESIDENT, VISITOR = range(NUM_ROLES)

# Distances are square roots of rounded values, so every bound is widened by this tolerance.
_TOLERANCE = 1e-6


def _project_onto_axis(vectors: np.ndarray, axis: np.ndarray) -> np.ndarray:
    """Normalize the vectors and project them onto `axis`.

    Sums in a fixed order so that results are bit-identical across tasks.
    """
    dot_products, squared_norms = (
        (vectors * other).cumsum(axis=1)[:, -1] for other in (axis, vectors)
    )
    return dot_products / np.sqrt(squared_norms)


@dataclass(frozen=True, eq=False)
class Pivots:
    """Unit vectors that define the cells used to find pairs within `radius` of each other."""

    points: np.ndarray
    radius: float

    @classmethod
    def choose(
        cls, sample: np.ndarray, num_probes: int, max_pivots: int, radius: float
    ) -> Pivots:
        """Greedily select up to `max_pivots` sample points more than `radius` apart, densest first.

        Density is estimated from the first `num_probes` points, so a large cluster becomes one core.
        """
        density = (
            cls(sample[:num_probes], radius).distances(sample) <= radius / 2
        ).sum(axis=1)
        remaining = sample[np.argsort(-density, kind="stable")]
        selected = []
        while len(remaining) and len(selected) < max_pivots:
            selected.append(remaining[0].copy())
            remaining = remaining[
                cls(remaining[:1], radius).distances(remaining)[:, 0]
                > radius + _TOLERANCE
            ]
        return cls(np.array(selected), radius)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each unit vector to each pivot."""
        return np.sqrt(np.maximum(2 - 2 * vectors @ self.points.T, 0))

    def homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home zone (2 * cell, plus 1 in the shell) and pivot distance."""
        distances = self.distances(vectors)
        min_distances = distances.min(axis=1)
        return (
            2 * distances.argmin(axis=1)
            + (min_distances > self.radius / 2 - _TOLERANCE),
            min_distances,
        )

    def visits(
        self, vectors: np.ndarray, home_zones: np.ndarray, zone_radii: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the zones each vector probes, given each zone's radius from its pivot."""
        cells = np.arange(len(zone_radii)) // 2
        home_cells = home_zones[:, None] // 2
        distances = self.distances(vectors)
        home_distances = np.take_along_axis(distances, home_cells, axis=1)
        limit = np.minimum(zone_radii, home_distances + self.radius)
        # The distance from x to the boundary is (d(x, q)^2 - d(x, p)^2) / 2d(p, q).
        pivot_distances = self.distances(self.points[home_zones // 2])
        in_band = (
            distances**2 - home_distances**2
            <= pivot_distances * self.radius + _TOLERANCE
        )
        is_eligible = np.where(
            cells == home_cells, home_zones[:, None] % 2 == 1, in_band[:, cells]
        )
        return is_eligible & (distances[:, cells] <= limit + self.radius + _TOLERANCE)

    def counted(
        self,
        matches: np.ndarray,
        probe_vectors: np.ndarray,
        home_zones: np.ndarray,
        block_vectors: np.ndarray,
        zone: int,
    ) -> np.ndarray:
        """Deduplicate `matches`, keeping pairs counted in `zone` rather than the probe's home zone.

        If both vectors are equidistant from the boundary, the one from the lower cell is the probe.
        """
        keep_mask = matches.copy()
        current_cell = zone // 2
        home_cells = home_zones // 2
        is_cross_cell = matches.any(axis=1) & (home_cells != current_cell)
        for cell in np.unique(home_cells[is_cross_cell]):
            probe_idx = np.flatnonzero(is_cross_cell & (home_cells == cell))
            member_idx = np.flatnonzero(matches[probe_idx].any(axis=0))
            axis = self.points[cell] - self.points[current_cell]
            is_nearer = np.less_equal if cell < current_cell else np.less
            keep_mask[np.ix_(probe_idx, member_idx)] &= is_nearer.outer(
                _project_onto_axis(probe_vectors[probe_idx], axis),
                _project_onto_axis(block_vectors[member_idx], -axis),
            )
        return keep_mask


@dataclass(frozen=True, eq=False)
class TaskLayout:
    """The number of blocks and of replicas per block for each zone."""

    blocks: np.ndarray
    copies: np.ndarray

    def __len__(self) -> int:
        return int(self.blocks @ self.copies)

    def seats(
        self, ids: np.ndarray, home_zones: np.ndarray, probe_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return task assignments, encoded as `NUM_ROLES * task + role`, and the count per vector."""
        task_offsets = counts_to_offsets(self.blocks * self.copies)
        block_hash, replica_hash = (
            mix64(ids.astype(np.uint64)).view(np.uint32).reshape(-1, 2).T
        )
        home_block = block_hash % self.blocks[home_zones]
        num_replicas = self.copies[home_zones]

        member_idx = np.repeat(np.arange(len(ids)), num_replicas)
        replica = positions_within_runs(num_replicas)
        role = np.where(
            (home_zones[member_idx] % 2 == 1) & (replica == 0), MINGLING, RESIDENT
        )
        home_assignments = (
            NUM_ROLES
            * (
                (task_offsets[home_zones] + home_block * num_replicas)[member_idx]
                + replica
            )
            + role
        )

        probe_idx, zone = np.nonzero(probe_mask)
        num_blocks = np.where(
            zone == home_zones[probe_idx], home_block[probe_idx], self.blocks[zone]
        )
        probe_idx = np.repeat(probe_idx, num_blocks)
        zone = np.repeat(zone, num_blocks)
        task_in_zone = (
            positions_within_runs(num_blocks) * self.copies[zone]
            + replica_hash[probe_idx] % self.copies[zone]
        )
        probe_assignments = NUM_ROLES * (task_offsets[zone] + task_in_zone) + VISITOR

        vec_idx = np.append(member_idx, probe_idx)
        return np.append(home_assignments, probe_assignments)[
            vec_idx.argsort(kind="stable")
        ], np.bincount(vec_idx)
