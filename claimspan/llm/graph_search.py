"""Approximate nearest neighbour search by inner product, using a robust-pruned graph per shard."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, exists, try_divide

from claimspan.llm.joins import group_round_robin
from claimspan.llm.pruned_graph import (
    SEARCH_BATCH_SIZE,
    GraphParams,
    beam_search,
    beam_width,
    build_graph,
    directions,
)
from claimspan.llm.texts import positions_in_runs
from claimspan.llm.vectors import (
    BLOCK_BYTES,
    Extent,
    SearchGrid,
    as_matrix,
    top_k_per_query,
    finite_vectors,
    hash_partition,
)
from claimspan.runtime import checkpoint

SEARCH_EFFORT = 1.0
SHARD_BYTES = 32 << 20
NODE_SCHEMA = (
    "shard int, node int, vec_ids array<long>, vector array<double>, edges array<int>"
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index.

    ``nodes`` has one row per distinct vector in each shard and can be saved and loaded as a table.
    """

    nodes: DataFrame
    n_shards: int

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        effort: float | None = SEARCH_EFFORT,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Runs a beam search in every shard. Higher ``effort`` widens the beam and improves recall;
        None uses brute force instead. The score is the exact inner product in double precision, and
        ties go to the smaller id. The row with the query's own id is excluded. If fewer than ``k``
        other rows exist, all are returned. Queries are cleaned as in ``build_index``.
        """
        valid_df = _filter_valid_vectors(
            queries_df, id_column, vector_column
        ).withColumnRenamed("vec_id", "query_id")
        grid = SearchGrid(
            self.n_shards, Extent.of(queries_df, vector_column).blocks(block_bytes)
        )
        probes_df = valid_df.withColumn("shard", grid.every_shard())
        hits_df = grid.search(
            self.nodes,
            probes_df,
            lambda nodes: _Shard(nodes, k, effort).search,
            "double",
        )
        return top_k_per_query(hits_df, k)

    def recall(
        self, queries_df: DataFrame, k: int, effort: float = SEARCH_EFFORT, **options
    ) -> float | None:
        """Compute recall@k at the given ``effort``, using brute-force search as ground truth."""
        ann_df = self.search(queries_df, k, effort, **options).select(
            "query_id", "vec_id", "rank"
        )
        exact_df = self.search(queries_df, k, None, **options).drop("rank")
        joined_df = exact_df.join(ann_df, ["query_id", "vec_id"], "left")
        return joined_df.agg(try_divide(count("rank"), count("*"))).first()[0]


def build_index(
    df: DataFrame,
    params: GraphParams = GraphParams(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_bytes: int = SHARD_BYTES,
) -> GraphIndex:
    """Build a graph index in parallel, with up to ``shard_bytes`` of vectors per shard.

    Rows are dropped if the id is null or the vector is null, empty, zero or contains a null or
    non-finite component. Shorter vectors are treated as zero-padded. Identical vectors share a
    node, and rows are deduplicated by id, keeping the largest vector. Other columns are ignored,
    and empty input produces an index that returns no hits.
    """
    n_shards = Extent.of(df, vector_column).shards(shard_bytes)
    valid_df = _filter_valid_vectors(df, id_column, vector_column)
    sharded_df = valid_df.withColumn(
        "shard", hash_partition("vec_id", n_shards, "shard")
    )
    shards = group_round_robin(sharded_df, col("shard"))
    nodes_df = shards.applyInArrow(
        lambda shard: _index_shard(shard, params), NODE_SCHEMA
    )
    return GraphIndex(checkpoint(nodes_df), n_shards)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_nonzero = exists("vector", lambda x: x != 0)
    return finite_vectors(df, id_column, vector_column).filter(is_nonzero)


def _index_shard(table: pa.Table, params: GraphParams) -> pa.Table:
    table = table.sort_by("vec_id")
    unique_vectors, first_indices, inverse = np.unique(
        as_matrix(table["vector"]), axis=0, return_index=True, return_inverse=True
    )
    ids = table["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")]
    id_lists = pa.ListArray.from_arrays(
        np.cumsum([0, *np.bincount(inverse)], dtype=np.int32), ids
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    columns = {
        "shard": table["shard"][: len(order)],
        "node": np.arange(len(order), dtype=np.int32),
        "vec_ids": id_lists.take(order),
        "vector": table["vector"].take(first_indices[order]),
        "edges": list(build_graph(directions(unique_vectors[order]), params)),
    }
    return pa.table(columns)


def _brute_force_search(vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` nodes for each query by scoring every vector."""
    batches = np.array_split(
        queries, range(SEARCH_BATCH_SIZE, len(queries), SEARCH_BATCH_SIZE)
    )
    return np.concatenate(
        [np.argsort(-batch @ vectors.T)[:, :k].copy() for batch in batches]
    )


class _Shard:
    """One shard's in-memory graph, loaded once and reused for all queries in a task."""

    def __init__(self, nodes: pa.Table, k: int, effort: float | None):
        nodes = nodes.sort_by("node")
        self._vectors = as_matrix(nodes["vector"])
        self._edges = as_matrix(nodes["edges"])
        self._points = (self._vectors / np.abs(self._vectors).max()).astype(np.float32)
        self._copies = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1)
        self._k = k
        self._beam = effort and beam_width(len(nodes), k + 1, effort)

    def search(self, batch: pa.Table) -> pa.Table:
        queries = as_matrix(batch["vector"], self._vectors.shape[1])
        k = self._k
        if self._beam:
            nodes = beam_search(
                self._points, self._edges, directions(queries), self._beam
            ).nodes
        else:
            nodes = _brute_force_search(self._vectors, queries, k + 1)

        # Sum in a fixed order so that identical vectors get exactly the same score in every shard.
        scores = np.zeros(nodes.shape)
        for component, query_component in zip(self._vectors.T, queries.T):
            scores += component.copy()[nodes] * query_component[:, None]

        id_lists = self._copies.take(nodes.ravel())
        hit = id_lists.value_parent_indices().to_numpy()
        vec_id = id_lists.flatten().to_numpy()
        query_id = batch["query_id"].to_numpy()[hit // nodes.shape[1]]
        score = scores.ravel()[hit]
        order = np.lexsort((vec_id, -score, query_id))
        order = order[(vec_id != query_id)[order]]
        topk = order[
            positions_in_runs(np.unique(query_id[order], return_counts=True)[1]) < k
        ]
        return pa.table(
            {"query_id": query_id[topk], "vec_id": vec_id[topk], "score": score[topk]}
        )
