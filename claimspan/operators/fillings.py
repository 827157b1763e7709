"""Feasible values for the suppressed cells of a two-way table, given its marginal totals.

The table is modelled as a bipartite graph with rows and columns as nodes and cells as edges. Any
two feasible solutions differ by cycles that alternately increase and decrease cells, so a cell's
bounds are maximum flows (Gusfield, 1988). Table size is bounded by its two code lists regardless of
data volume, and Spark processes each table in its own task. This module is pickled by value so
that it ships to the executors with those tasks.
"""

import heapq
import sys
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence

from pyspark import cloudpickle

RAISE, LOWER = 1, -1
# A cell index and the direction of its change.
Move = tuple[int, int]
# Returns the cost of a move, or None if the move is infeasible.
CostFunction = Callable[[int, int], int | None]


class FeasibleTable:
    """Cell counts of at least 1 that satisfy the margins, initialised to the true counts."""

    def __init__(
        self,
        rows: Sequence[Hashable],
        columns: Sequence[Hashable],
        counts: Sequence[int],
        suppressed: Iterable[int],
    ):
        self._true = counts
        self._counts = list(counts)
        self.hidden = set(suppressed)
        # A cycle exits a row node by increasing a cell, and a column node by decreasing one.
        self._ends = [
            ((RAISE, row), (LOWER, column)) for row, column in zip(rows, columns)
        ]
        self._exits = defaultdict(list)
        for cell, (row, column) in enumerate(self._ends):
            self._exits[row].append((cell, column))
            self._exits[column].append((cell, row))

    def extreme(self, cell: int, direction: int) -> int:
        """Return the upper (``RAISE``) or lower (``LOWER``) bound of a suppressed cell."""
        while cycle := self._cycle(cell, direction, self._if_hidden_with_room):
            bottleneck = min(
                self._counts[other] - 1 for other, sign in cycle if sign == LOWER
            )
            for other, sign in cycle:
                self._counts[other] += sign * bottleneck
        return self._counts[cell]

    def is_bridge(self, cell: int) -> bool:
        """Return whether a suppressed cell is on no cycle, so the margins alone determine it."""
        return not self._cycle(
            cell, RAISE, lambda other, _: 1 if other in self.hidden else None
        )

    def cheapest_cover(self, cell: int, min_range: int = 1) -> set[int] | None:
        """Return the extra cells to suppress so that ``cell``'s bounds are ``min_range`` apart.

        Greedily widens the interval in whichever direction suppresses the fewest people, which is
        optimal for a range of 1. Returns None if suppressing every cell would still not be enough,
        e.g. for the only cell in a row.
        """
        initially_suppressed = set(self.hidden)
        cover = None
        while cover is None:
            width, candidates = 0, []
            for direction in (RAISE, LOWER):
                width += direction * self.extreme(cell, direction)
                if cycle := self._cycle(cell, direction, self._people_to_hide):
                    candidates.append({other for other, _ in cycle} - self.hidden)
            if width >= min_range:
                cover = self.hidden - initially_suppressed
            elif candidates:
                self.hidden |= min(
                    candidates, key=lambda cells: sum(self._true[x] for x in cells)
                )
            else:
                break
        self._counts, self.hidden = list(self._true), initially_suppressed
        return cover

    def _people_to_hide(self, cell: int, direction: int) -> int | None:
        if self._counts[cell] + direction < 1:
            return None
        return 0 if cell in self.hidden else self._true[cell]

    def _if_hidden_with_room(self, cell: int, direction: int) -> int | None:
        return (
            1 if cell in self.hidden and self._counts[cell] + direction >= 1 else None
        )

    def _cycle(self, cell: int, direction: int, cost_fn: CostFunction) -> list[Move]:
        """Find the minimum-cost margin-preserving cycle starting with this move; empty if none."""
        target, source = self._ends[cell][::direction]
        queue = (
            [(0, [(cell, direction)], source)]
            if cost_fn(cell, direction) is not None
            else []
        )
        visited = set()
        while queue:
            cost, moves, node = heapq.heappop(queue)
            if node == target:
                return moves
            if node in visited:
                continue
            visited.add(node)
            for edge, neighbour in self._exits[node]:
                edge_cost = (
                    None
                    if edge == cell or neighbour in visited
                    else cost_fn(edge, node[0])
                )
                if edge_cost is not None:
                    heapq.heappush(
                        queue, (cost + edge_cost, [*moves, (edge, node[0])], neighbour)
                    )
        return []


cloudpickle.register_pickle_by_value(sys.modules[__name__])
