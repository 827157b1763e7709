"""Per-shard Vamana graph index (Subramanya et al., 2019) with batched beam search.

Edges connect vectors with high cosine similarity: the graph is built on unit vectors, for which a
larger inner product means a smaller distance. Searches then rank nodes by the query's inner product
with the unnormalised vectors. Adjacency lists are padded with self-loops.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from claimspan.llm.texts import positions_in_runs

SEARCH_BATCH_SIZE = 256
ENTRY_POINTS = 32
EXPANSIONS_PER_STEP = 8


@dataclass(frozen=True)
class GraphParams:
    """Build parameters. Each node keeps up to ``degree`` of ``build_beam`` candidate neighbours.

    A candidate is pruned only if a selected neighbour is ``relaxation`` times closer to it than the
    node itself is. Values above 1 retain some long-range edges, which shorten later searches.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def directions(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise vectors of any magnitude and cast to float32. Zero vectors stay zero."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return (scaled / np.where(norms > 0, norms, 1)).astype(np.float32)


def build_graph(points: np.ndarray, params: GraphParams) -> np.ndarray:
    """Build the adjacency lists by inserting points in growing batches. Points must be shuffled.

    An extra last column links each node to the next, so that every node is reachable.
    """
    edges = np.repeat(
        np.arange(len(points), dtype=np.int32)[:, None], params.degree, axis=1
    )
    n_added = 1
    while n_added < len(points):
        batch = np.arange(n_added, min(n_added + max(n_added // 4, 1), len(points)))
        candidates = beam_search(
            points[:n_added], edges, points[batch], params.build_beam
        ).nodes
        entries = np.tile(np.arange(min(ENTRY_POINTS, n_added)), (len(batch), 1))
        edges[batch] = robust_prune(
            points, batch, np.column_stack([candidates, entries]), params
        )
        _add_reverse_edges(points, edges, batch, params)
        n_added += len(batch)
    nodes = np.arange(len(points), dtype=np.int32)[:, None]
    successors = np.roll(nodes, -1)
    return np.hstack([np.where(edges == successors, nodes, edges), successors])


class SearchResult(NamedTuple):
    """The top ``nodes`` (unordered) and the number of nodes ``scored`` for each query."""

    nodes: np.ndarray
    scored: np.ndarray


def beam_width(n_nodes: int, k: int, effort: float) -> int:
    """Size the beam to keep recall roughly stable as the graph grows, even on unstructured data."""
    return k + math.ceil(effort * math.sqrt(n_nodes))


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> SearchResult:
    """Greedily search for each query's top ``width`` nodes, scoring each node at most once."""
    batches = np.array_split(
        queries, range(SEARCH_BATCH_SIZE, len(queries), SEARCH_BATCH_SIZE)
    )
    results = [
        _beam_search_batch(points, edges, batch, min(width, len(points)))
        for batch in batches
    ]
    return SearchResult(*map(np.concatenate, zip(*results)))


def _beam_search_batch(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> SearchResult:
    """Expand each query's top few frontier nodes until every node in its beam is expanded."""
    n_entries = max(width, min(ENTRY_POINTS, len(points)))
    scores = np.einsum("qd,nd->qn", queries, points[:n_entries])
    nodes = np.argpartition(-scores, width - 1, axis=1)[:, :width]
    scores = np.take_along_axis(scores, nodes, axis=1)
    frontier_scores = scores.copy()
    visited = np.zeros((len(queries), len(points)), bool)
    visited[:, :n_entries] = True
    result = SearchResult(np.empty_like(nodes), np.full(len(queries), n_entries))
    active = np.arange(len(queries))
    while len(active):
        row = np.arange(len(active))
        neighbours, was_visited = [], []
        for _ in range(EXPANSIONS_PER_STEP):
            best = frontier_scores.argmax(axis=1)
            frontier_scores[row, best] = -np.inf
            neighbours.append(edges.take(nodes[row, best], axis=0))
            flat_idx = neighbours[-1] + active[:, None] * len(points)
            was_visited.append(visited.take(flat_idx))
            visited.put(flat_idx, True)
        neighbours = np.hstack(neighbours)
        is_new = ~np.hstack(was_visited)
        n_new = is_new.sum(axis=1)
        new_scores = np.full(neighbours.shape, -np.inf, np.float32)
        new_scores[is_new] = _ragged_inner_products(
            points, neighbours[is_new], n_new, queries[active]
        )
        result.scored[active] += n_new

        merged = np.hstack([scores, new_scores])
        top_idx = (
            np.argpartition(merged, -width, axis=1)[:, -width:]
            + row[:, None] * merged.shape[1]
        )
        scores = merged.take(top_idx)
        nodes = np.hstack([nodes, neighbours]).take(top_idx)
        frontier_scores = np.hstack([frontier_scores, new_scores]).take(top_idx)
        is_active = frontier_scores.max(axis=1) > -np.inf
        if not is_active.all():
            result.nodes[active] = nodes
            state = [active, scores, frontier_scores, nodes]
            active, scores, frontier_scores, nodes = (
                values[is_active] for values in state
            )
    return result


def _ragged_inner_products(
    points: np.ndarray, nodes: np.ndarray, counts: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with its slice of ``nodes``, split by ``counts``."""
    ends = np.cumsum(counts).tolist()
    groups = (nodes[start:end] for start, end in zip([0, *ends], ends))
    return np.concatenate(
        [points.take(ids, 0).dot(query) for ids, query in zip(groups, queries)]
    )


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with its row of ``nodes``, batched to fit in cache."""
    products = np.empty((*nodes.shape, 1), np.float32)
    for start in range(0, len(nodes), 8):
        batch = slice(start, start + 8)
        np.matmul(
            points.take(nodes[batch], axis=0),
            queries[batch, :, None],
            out=products[batch],
        )
    return products[:, :, 0]


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select each node's neighbours, preferring nearby candidates in diverse directions."""
    splits = range(SEARCH_BATCH_SIZE, len(nodes), SEARCH_BATCH_SIZE)
    batches = zip(np.array_split(nodes, splits), np.array_split(candidates, splits))
    return np.concatenate([_prune(points, *batch, params) for batch in batches])


def _prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Prune in a strict pass, then a relaxed one, so a dense cluster cannot use up all edges."""
    candidates = np.sort(candidates, axis=1)
    distance = 1 - _inner_products(points, candidates, points[nodes])
    distance[
        (candidates == nodes[:, None]) | (np.diff(candidates, prepend=-1) == 0)
    ] = np.inf
    order = np.argsort(distance, axis=1, kind="stable")
    candidates, distance = (
        np.take_along_axis(x, order, axis=1) for x in [candidates, distance]
    )
    candidate_points = points.take(candidates, axis=0)
    pairwise_distance = 1 - candidate_points @ candidate_points.transpose(0, 2, 1)

    edges = np.repeat(nodes[:, None], params.degree, axis=1)
    n_edges = np.zeros(len(nodes), np.intp)
    is_available = np.isfinite(distance)
    min_distance = np.full(distance.shape, np.inf, np.float32)
    for factor in [1, params.relaxation**2]:
        while True:
            eligible = is_available & (factor * min_distance > distance)
            row = np.flatnonzero(eligible.any(axis=1) & (n_edges < params.degree))
            if not len(row):
                break
            selected = eligible[row].argmax(axis=1)
            edges[row, n_edges[row]] = candidates[row, selected]
            n_edges[row] += 1
            is_available[row, selected] = False
            min_distance[row] = np.minimum(
                min_distance[row], pairwise_distance[row, selected]
            )
    return edges


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, params: GraphParams
) -> None:
    """Add each new node as a candidate for its out-neighbours and re-prune their edges in place."""
    sources = np.repeat(new_nodes, params.degree)
    targets = edges[new_nodes].ravel()
    sources, targets = sources[sources != targets], targets[sources != targets]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    batch_ids, slots = np.divmod(
        positions_in_runs(np.unique(targets, return_counts=True)[1]), params.degree
    )
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        nodes, row = np.unique(targets[in_batch], return_inverse=True)
        candidates = np.repeat(nodes[:, None], slots[in_batch].max() + 1, axis=1)
        candidates[row, slots[in_batch]] = sources[in_batch]
        edges[nodes] = robust_prune(
            points, nodes, np.hstack([edges[nodes], candidates]), params
        )
