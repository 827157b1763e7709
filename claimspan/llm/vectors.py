"""Shared utilities for the two vector searches, which cogroup corpus shards with query blocks.

Shards and blocks are sized by a memory budget, so nothing is broadcast and task size is bounded.
The corpus is shuffled once per block and the queries once per shard, so larger budgets reduce the
shuffle volume. Each task returns only the top matches per query within its shard.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from claimspan.llm.joins import group_round_robin
from claimspan.llm.texts import positions_in_runs

# Bytes of vector data per query block, and the number of queries per search batch within a task.
BLOCK_BYTES, QUERIES_AT_ONCE = 128 << 20, 2_048
# A small corpus is still split into up to MIN_SHARDS shards of at least MIN_SHARD_ROWS rows.
MIN_SHARDS, MIN_SHARD_ROWS = 4, 4_096

# Takes a shard's stored rows and returns a function mapping queries to their top matches in it.
ShardLoader = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]


def finite_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one ``vector`` of finite doubles per ``vec_id``, keeping the max for duplicate IDs."""
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid = df.filter(col(id_column).isNotNull() & is_finite)
    by_id = valid.groupBy(col(id_column).cast("long").alias("vec_id"))
    return by_id.agg(F.max(vector).alias("vector"))


def as_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the max length)."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros(
        (len(lists), max(lengths.max(initial=1), width or 0)), values.dtype
    )
    matrix[np.repeat(np.arange(len(lists)), lengths), positions_in_runs(lengths)] = (
        values
    )
    return np.ascontiguousarray(matrix[:, :width])


class Extent(NamedTuple):
    """The row count and size in bytes of a set of vectors, at eight bytes per component."""

    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, vector_column: str) -> "Extent":
        """Compute the in-memory size of the vectors, with all padded to the maximum length."""
        n_rows, width = df.agg(count("*"), F.max(array_size(vector_column))).first()
        return cls(n_rows, 8 * n_rows * (width or 1))

    def blocks(self, block_bytes: int) -> int:
        """Return the number of blocks of size ``block_bytes`` needed, at least one."""
        return max(math.ceil(self.n_bytes / block_bytes), 1)

    def shards(self, shard_bytes: int) -> int:
        """Return the shard count like ``blocks``, but also split small corpora for parallelism."""
        return max(
            self.blocks(shard_bytes), min(self.n_rows // MIN_SHARD_ROWS, MIN_SHARDS)
        )


def hash_partition(key: str, n_partitions: int, salt: str) -> Column:
    """Assign rows evenly to partitions by salted key hash, regardless of vector similarity."""
    return pmod(xxhash64(lit(salt), key), lit(n_partitions)).cast("int")


@dataclass(frozen=True)
class SearchGrid:
    """A grid of search tasks, one per pair of corpus shard and query block."""

    n_shards: int
    n_blocks: int

    def every_shard(self) -> Column:
        """Explode each row into one row per shard ID."""
        return explode(sequence(lit(0), lit(self.n_shards - 1)))

    def search(
        self,
        shards: DataFrame,
        probes: DataFrame,
        load_shard: ShardLoader,
        score_type: str,
    ) -> DataFrame:
        """Search each ``shard`` with each block of the queries routed to it."""
        block_ids = explode(sequence(lit(0), lit(self.n_blocks - 1)))
        sides = [
            shards.withColumn("block", block_ids),
            probes.withColumn(
                "block", hash_partition("query_id", self.n_blocks, "block")
            ),
        ]
        task_id = col("block").cast("long") * self.n_shards + col("shard")
        corpus_groups, query_groups = (
            group_round_robin(side, task_id) for side in sides
        )
        columns = {"query_id": "long", "vec_id": "long", "score": score_type}
        types = {"long": pa.int64(), "double": pa.float64()}
        empty = pa.schema(
            {name: types[dtype] for name, dtype in columns.items()}
        ).empty_table()

        def search_shard(shard: pa.Table, queries: pa.Table) -> pa.Table:
            if not len(shard) or not len(queries):
                return empty
            search = load_shard(shard)
            offsets = range(0, len(queries), QUERIES_AT_ONCE)
            return pa.concat_tables(
                search(queries.slice(i, QUERIES_AT_ONCE)) for i in offsets
            )

        schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        return corpus_groups.cogroup(query_groups).applyInArrow(search_shard, schema)


def top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query, ties by lowest ID. Spark limits before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)
