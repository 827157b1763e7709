"""Exact top-k search by integer inner product, with a KD-tree per shard.

The corner of a bounding box in the query's direction gives an upper bound on the scores inside it.
The search visits nodes best-first and stops when none can beat the current k-th score. This
threshold is also shared across shards: each query searches one shard first, then uses its k-th
score as a lower bound for the others, which prune more nodes and return fewer rows. Each tree is
built once and checkpointed.
"""

import heapq
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, transform, when

from claimspan.llm.joins import group_round_robin
from claimspan.llm.vectors import (
    BLOCK_BYTES,
    Extent,
    SearchGrid,
    as_matrix,
    top_k_per_query,
    finite_vectors,
    hash_partition,
)
from claimspan.runtime import checkpoint, checkpoint_concurrently

LOWEST, HIGHEST = -(2**63), 2**63 - 1
SHARD_BYTES = 64 << 20
NODE_SCHEMA = "node long, box array<long>, smallest_id long, ids array<long>, points array<long>, shard int"


def tree_nodes(ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> pa.Table:
    """Build KD-tree nodes by splitting points at the median of their widest dimension.

    Node ``n`` has children 2n and 2n+1. Each node stores its minimum bounding ``box`` as lower
    bounds followed by upper bounds. Only leaves store ``ids`` and ``points``.
    """
    nodes, stack = [], [(1, ids, points)]
    while stack:
        node, ids, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        leaf_slice = slice(None if len(ids) <= leaf_rows else 0)
        nodes.append(
            (
                node,
                np.append(low, high),
                ids.min(),
                ids[leaf_slice],
                points[leaf_slice].ravel(),
            )
        )
        if len(ids) > leaf_rows:
            order = np.lexsort((ids, points[:, np.argmax(high.astype(float) - low)]))
            for child, indices in enumerate(np.array_split(order, 2), 2 * node):
                stack.append((child, ids[indices], points[indices]))
    return pa.table(
        dict(zip(["node", "box", "smallest_id", "ids", "points"], zip(*nodes)))
    )


class KdTree:
    """A searchable KD-tree loaded from the output of ``tree_nodes``."""

    def __init__(self, nodes: pa.Table):
        node_ids = nodes["node"].to_pylist()
        boxes = as_matrix(nodes["box"])
        self.width = boxes.shape[1] // 2
        self.leaves_opened = 0
        self._boxes = np.zeros((max(node_ids) + 1, 2 * self.width), np.int64)
        self._boxes[node_ids] = boxes
        self._smallest_id = dict(zip(node_ids, nodes["smallest_id"].to_pylist()))
        self._largest = max(int(boxes.max()), -int(boxes.min()))
        self._leaves = {
            node: (
                ids.values.to_numpy(),
                points.values.to_numpy().reshape(-1, self.width),
            )
            for node, ids, points in zip(node_ids, nodes["ids"], nodes["points"])
            if len(ids)
        }

    def search(
        self, query: np.ndarray, k: int, floor: int, skip: int
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs scoring at least ``floor``, excluding id ``skip``."""
        if sum(map(abs, query.tolist())) * self._largest > HIGHEST:
            query = query.astype(object)
        bound_weights = np.concatenate([np.minimum(query, 0), np.maximum(query, 0)])
        top_k: list[tuple[int, int]] = []
        threshold = (floor, LOWEST - 1)
        heap = [(-HIGHEST, self._smallest_id[1], 1)]
        while heap:
            negated_bound, smallest_id, node = heapq.heappop(heap)
            if (-negated_bound, -smallest_id) < threshold:
                break
            if node not in self._leaves:
                bounds = _inner_products(
                    self._boxes[2 * node : 2 * node + 2], bound_weights
                ).tolist()
                for child, bound in enumerate(bounds, 2 * node):
                    heapq.heappush(heap, (-bound, self._smallest_id[child], child))
                continue
            self.leaves_opened += 1
            ids, points = self._leaves[node]
            scores = _inner_products(points, query)
            is_candidate = (scores >= threshold[0]) & (ids != skip)
            top_k += [
                (s, -i)
                for s, i in zip(
                    scores[is_candidate].tolist(), ids[is_candidate].tolist()
                )
            ]
            top_k = sorted(top_k, reverse=True)[:k]
            if len(top_k) == k:
                threshold = top_k[-1]
        return [(-negated_id, score) for score, negated_id in top_k]


def _inner_products(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamping object-dtype results that would overflow int64."""
    products = matrix @ vector
    return products.clip(LOWEST, HIGHEST) if vector.dtype == object else products


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 1_024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components are quantised to ``floor(scale * x)`` so that scores are exact; scores that overflow
    64 bits are clamped. Ties are broken by the smaller id, and the row with the query's own id is
    excluded. If there are fewer than ``k`` other rows, all are returned. Rows with a null id, a
    null vector, or a null or non-finite component are dropped. Shorter and empty vectors are
    zero-padded. Rows are deduplicated by id, keeping the largest vector. Other columns are ignored,
    and empty input returns an empty result.
    """

    def quantise(df: DataFrame) -> DataFrame:
        quantised = transform("vector", lambda x: F.floor(x * lit(float(scale))))
        return finite_vectors(df, id_column, vector_column).withColumn(
            "vector", quantised
        )

    def build_tree(shard: pa.Table) -> pa.Table:
        nodes = tree_nodes(
            shard["vec_id"].to_numpy(), as_matrix(shard["vector"]), leaf_rows
        )
        return nodes.append_column("shard", pa.repeat(shard["shard"][0], len(nodes)))

    def make_searcher(nodes: pa.Table) -> Callable[[pa.Table], pa.Table]:
        return partial(_search_tree, k, KdTree(nodes))

    corpus_extent, query_extent = (
        Extent.of(df, vector_column) for df in (vectors, queries)
    )
    grid = SearchGrid(
        corpus_extent.shards(shard_bytes), query_extent.blocks(block_bytes)
    )
    sharded = quantise(vectors).withColumn(
        "shard", hash_partition("vec_id", grid.n_shards, "shard")
    )
    trees, query_vectors = checkpoint_concurrently(
        group_round_robin(sharded, col("shard")).applyInArrow(build_tree, NODE_SCHEMA),
        quantise(queries).withColumnRenamed("vec_id", "query_id"),
    )
    first_shard = hash_partition("query_id", grid.n_shards, "shard")

    first_probes = query_vectors.withColumns(
        {"shard": first_shard, "floor": lit(LOWEST)}
    )
    first_grid = SearchGrid(grid.n_shards, -(-grid.n_blocks // grid.n_shards))
    first_hits = checkpoint(
        first_grid.search(trees, first_probes, make_searcher, "long")
    )
    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    remaining_probes = (
        query_vectors.join(
            first_hits.groupBy("query_id").agg(kth_score), "query_id", "left"
        )
        .withColumn("floor", coalesce("floor", lit(LOWEST)))
        .withColumn("shard", grid.every_shard())
        .filter(col("shard") != first_shard)
    )
    remaining_hits = grid.search(trees, remaining_probes, make_searcher, "long")
    return top_k_per_query(first_hits.unionByName(remaining_hits), k)


def _search_tree(k: int, tree: KdTree, queries: pa.Table) -> pa.Table:
    query_vectors = as_matrix(queries["vector"], tree.width)
    probes = zip(
        queries["query_id"].to_pylist(), queries["floor"].to_pylist(), query_vectors
    )
    hits = [
        (query_id, *hit)
        for query_id, min_score, vector in probes
        for hit in tree.search(vector, k, min_score, skip=query_id)
    ]
    columns = np.array(hits, np.int64).reshape(-1, 3).T.copy()
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])
