"""Multi-probe LSH with Gaussian projections, for maximum inner product search.

Vectors are first mapped onto a sphere, where a larger inner product means a smaller distance (Neyshabur and
Srebro, 2015). A table hashes a point to the cells `floor((a.x + b) / width)` of several projections (Datar et
al., 2004). A query also probes buckets that are one cell away in some projections. The closer it is to a cell
boundary, the likelier a neighbour is on the other side, so the buckets of all tables are probed in that order (Lv et al.,
"Multi-Probe LSH", 2007).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

_PROBES_PER_TABLE = 512
_ROWS_PER_PASS = 2**13


@dataclass(frozen=True)
class StableHash:
    """The p-stable hash functions of all tables, for vectors with a norm of at most `radius`."""

    radius: float
    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, radius: float, width: float, tables: int, projections: int
    ) -> "StableHash":
        rng = np.random.default_rng(0)
        return cls(
            radius,
            rng.standard_normal((dimensions + 1, tables * projections)) / width,
            rng.uniform(0, 2**20, (tables, projections)),
            rng.integers(1, 2**63, (tables, projections)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each indexed vector's bucket key in each table."""
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        cells = np.floor(self._project(np.column_stack([scaled, extra_coordinate])))
        return (cells.astype(np.int64) * self.factors).sum(axis=2)

    def probes(self, query: np.ndarray, n_probes: int | None = None) -> np.ndarray:
        """Return a query's top `n_probes` bucket keys across all tables, best first; by default the full probe sequence."""
        projected = self._project(np.append(l2_normalize(query), 0)[None])[0]
        cells = np.floor(projected)
        upper_is_nearer = projected - cells > 0.5
        boundary_distances = np.abs(projected - cells - upper_is_nearer)
        order = np.argsort(boundary_distances, axis=1)
        boundary_distances = np.take_along_axis(boundary_distances, order, 1)
        key_deltas = np.take_along_axis(
            np.where(upper_is_nearer, self.factors, -self.factors), order, 1
        )

        masks = _perturbation_masks(boundary_distances.shape[1])
        costs = (
            np.square(np.hstack([boundary_distances, 1 - boundary_distances[:, ::-1]]))
            @ masks.T
        ).ravel()
        n_probes = min(n_probes or len(costs), len(costs))
        best_probes = np.argpartition(costs, n_probes - 1)[:n_probes]
        table_indices, mask_indices = np.divmod(
            best_probes[np.argsort(costs[best_probes])], len(masks)
        )
        perturbations = np.hstack([key_deltas, -key_deltas[:, ::-1]])[table_indices] * (
            masks[mask_indices] > 0
        )
        return (cells.astype(np.int64) * self.factors).sum(axis=1)[
            table_indices
        ] + perturbations.sum(axis=1)

    def _project(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.directions).reshape(-1, *self.shifts.shape) + self.shifts


class HashTables:
    """An LSH index that maps bucket keys to the row indices of their vectors."""

    def __init__(self, hasher: StableHash, vectors: np.ndarray) -> None:
        batch_starts = range(0, len(vectors), _ROWS_PER_PASS)
        keys = np.concatenate(
            [
                hasher.keys(vectors[start : start + _ROWS_PER_PASS])
                for start in batch_starts
            ]
        )
        bucket_ids, unique_keys = pd.factorize(keys.ravel())
        row_indices = (np.argsort(bucket_ids) // keys.shape[1]).astype(np.int32)
        self._buckets = pd.Index(unique_keys)
        self._members = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(np.bincount(bucket_ids))), row_indices
        )
        self._size = len(vectors)

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the probed buckets of all tables."""
        bucket_ids = self._buckets.get_indexer(probes)
        seen = np.zeros(self._size, bool)
        seen[self._members.take(bucket_ids[bucket_ids >= 0]).values.to_numpy()] = True
        return np.flatnonzero(seen)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


@lru_cache
def _perturbation_masks(projections: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected cost, as 0/1 rows over cell boundaries from nearest to farthest."""
    masks = np.zeros((min(_PROBES_PER_TABLE, 3**projections), 2 * projections))
    for mask, boundaries in zip(masks[1:], _perturbation_sets(2 * projections)):
        mask[list(boundaries)] = 1
    return masks


def _perturbation_sets(n_boundaries: int) -> Iterator[tuple[int, ...]]:
    """Yield sets of boundaries in order of expected squared distance, skipping any with both boundaries of one cell."""
    heap = [(0, (0,))]
    while heap:
        _, boundaries = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in boundaries for boundary in boundaries
        ):
            yield boundaries
        if (next_boundary := boundaries[-1] + 1) < n_boundaries:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(
                    heap,
                    (
                        sum((boundary + 1) * (boundary + 2) for boundary in successor),
                        successor,
                    ),
                )
