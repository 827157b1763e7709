"""Nearest-neighbour search over integer points using a vantage-point tree (Yianilos, 1993).

Squared distances are exact integers. Only the bounds that order and prune the search are floating
point. They are rounded down, so a subtree that could contain a tie is always visited.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from claimspan.llm.texts import run_starts

# Well above the relative error of a square root and a subtraction, but too small to weaken pruning.
ROUNDING_TOLERANCE = 1e-12


class Branch(NamedTuple):
    """A child node, with the min and max distance of its points from the parent's vantage point."""

    node: int
    nearest: float
    farthest: float


class Node(NamedTuple):
    """A vantage point with two branches, or a leaf of point indices in ascending order."""

    members: np.ndarray
    branches: tuple[Branch, ...] = ()


class NearestResult(NamedTuple):
    """The nearest point, squared distance and number of distance evaluations for each query."""

    point: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances. Terms may overflow, but a result that fits is exact."""
    squared_norms = [
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (vectors, points)
    ]
    return squared_norms[0][:, None] - 2 * (vectors @ points.T) + squared_norms[1]


def _check_distance_overflow(*matrices: np.ndarray) -> None:
    extent = np.ptp(np.vstack(matrices), axis=0).astype(float)
    if extent @ extent >= 2.0**63 * (1 - ROUNDING_TOLERANCE):
        raise OverflowError(
            "squared distances could exceed 64 bits; choose a smaller scale"
        )


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree. Points are identified by row index, and the root is the last node."""

    points: np.ndarray
    nodes: tuple[Node, ...]

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int | None = None) -> "VantageTree":
        """Build the tree by recursively splitting at the median distance from an outlying point.

        Splitting by rank keeps the tree balanced even with duplicate points. ``leaf_size`` defaults
        to the square root of the point count, which keeps the search queue as small as a leaf.
        """
        _check_distance_overflow(points)
        leaf_size, nodes = max(leaf_size or math.isqrt(len(points)), 2), []

        def build_subtree(members: np.ndarray) -> int:
            if len(members) <= leaf_size:
                nodes.append(Node(np.sort(members)))
                return len(nodes) - 1
            outlier = squared_distances(points[members], points[members[:1]]).argmax()
            vantage = members[[outlier]]
            others = np.delete(members, outlier)
            radii = np.sqrt(squared_distances(points[others], points[vantage])[:, 0])
            halves = np.array_split(np.argsort(radii, kind="stable"), 2)
            branches = [
                Branch(build_subtree(others[h]), radii[h[0]], radii[h[-1]])
                for h in halves
            ]
            nodes.append(Node(vantage, tuple(branches)))
            return len(nodes) - 1

        build_subtree(np.arange(len(points)))
        return cls(points, tuple(nodes))

    def nearest(self, vectors: np.ndarray) -> NearestResult:
        """Find each vector's nearest point by best-first search, breaking ties by lowest index.

        Each vector has its own priority queue: a row of ``queued`` nodes and their lower
        ``bounds``. Each iteration visits the node with the lowest bound. A search ends once that
        bound exceeds the best distance so far; a node with an equal bound is still visited.
        """
        _check_distance_overflow(vectors, self.points)
        size = len(vectors)
        sentinel = np.iinfo(np.int64).max
        result = NearestResult(
            np.zeros(size, np.int32), np.full(size, sentinel), np.zeros(size, np.int32)
        )
        active = np.arange(size)
        queued = np.full((size, 1), len(self.nodes) - 1, np.int32)
        bounds = np.zeros((size, 1))
        while True:
            slots = bounds.argmin(axis=1)
            min_bounds = bounds[np.arange(len(active)), slots]
            is_active = min_bounds <= np.sqrt(result.distance[active])
            if not is_active.any():
                return result
            active = active[is_active]
            slots = slots[is_active]
            min_bounds = min_bounds[is_active]
            queued = np.pad(queued[is_active], [(0, 0), (0, 1)])
            bounds = np.pad(bounds[is_active], [(0, 0), (0, 1)], constant_values=np.inf)
            popped = np.arange(len(active)), slots
            node_ids, bounds[popped] = queued[popped], np.inf
            by_node = np.argsort(node_ids, kind="stable")
            for rows in np.split(
                by_node, np.flatnonzero(run_starts(node_ids[by_node]))[1:]
            ):
                node = self.nodes[node_ids[rows[0]]]
                distance = np.sqrt(self._measure(node, vectors, active[rows], result))
                for branch, slot in zip(node.branches, [slots[rows], -1]):
                    gap = np.maximum(
                        branch.nearest - distance, distance - branch.farthest
                    )
                    gap -= ROUNDING_TOLERANCE * (distance + branch.farthest)
                    queued[rows, slot], bounds[rows, slot] = branch.node, gap.clip(
                        min_bounds[rows]
                    )

    def _measure(
        self, node: Node, vectors: np.ndarray, rows: np.ndarray, result: NearestResult
    ) -> np.ndarray:
        """Update ``result`` from the node's points and return the min squared distance to them."""
        distances = squared_distances(vectors[rows], self.points[node.members])
        point = node.members[distances.argmin(axis=1)]
        distance = distances.min(axis=1)
        best = result.distance[rows]
        better = (distance < best) | ((distance == best) & (point < result.point[rows]))
        result.point[rows[better]], result.distance[rows[better]] = (
            point[better],
            distance[better],
        )
        result.measured[rows] += len(node.members)
        return distance
