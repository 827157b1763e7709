"""K-means (Lloyd's algorithm) in exact integer arithmetic, reproducible on any Spark cluster.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks look up each
vector's nearest centroid and emit only partial sums per centroid. Vectors are never shuffled, so
unbalanced cluster sizes do not cause partition skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, sha2, size
from pyspark.sql.types import StructType

from claimspan.llm.quantised import sum_over_blocks, iter_vector_blocks
from claimspan.llm.shipping import SelfContainedBroadcast
from claimspan.llm.vantage_tree import VantageTree
from claimspan.runtime import create_small_dataframe

# Maximum total number of components across all centroids. Caps the broadcast tree at about 32 MB.
MAX_CENTROID_CELLS = 1 << 22


@dataclass(frozen=True)
class Clustering:
    """A k-means model with one integer centroid per row. The row index is the cluster id."""

    centroids: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """Return the ``vec_id``, nearest ``cluster`` and squared ``distance`` for each vector.

        Ties go to the smaller cluster id. Null vectors and vectors of the wrong length are dropped.
        """
        n_dims = self.centroids.shape[1]
        schema = StructType([df.schema["vec_id"]]).add("cluster", "integer")
        schema.add("distance", "long")
        if not len(self.centroids):
            return df.sparkSession.createDataFrame([], schema)
        tree = SelfContainedBroadcast(df.sparkSession, VantageTree.of(self.centroids))

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                matches = map(
                    tree.value.nearest, iter_vector_blocks(batch["vector"], n_dims)
                )
                cluster, distance, _ = map(np.concatenate, zip(*matches))
                yield pa.record_batch(
                    [batch["vec_id"], cluster, distance], schema.names
                )

        return _filter_by_dimensions(df, n_dims).mapInArrow(assign_batches, schema)

    def improved(self, df: DataFrame) -> "Clustering":
        """Update each centroid to its cluster mean, rounded down. Empty clusters are unchanged."""
        n_clusters, n_dims = self.centroids.shape
        tree = SelfContainedBroadcast(df.sparkSession, VantageTree.of(self.centroids))

        def aggregate_block(block: np.ndarray) -> np.ndarray:
            totals = np.zeros((n_clusters, n_dims + 1), np.int64)
            with_counts = np.pad(block, [(0, 0), (0, 1)], constant_values=1)
            np.add.at(totals, tree.value.nearest(block).point, with_counts)
            return totals

        totals = sum_over_blocks(
            _filter_by_dimensions(df, n_dims),
            aggregate_block,
            (n_clusters, n_dims + 1),
            n_dims,
        )
        tree.release()
        centroids = self.centroids.copy()
        non_empty = np.flatnonzero(totals[:, -1])
        centroids[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
        return Clustering(centroids)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``cluster`` and its ``centroid``."""
        records = [
            {"cluster": i, "centroid": row}
            for i, row in enumerate(self.centroids.tolist())
        ]
        return create_small_dataframe(
            spark, records, "cluster int, centroid array<bigint>"
        )


def _filter_by_dimensions(df: DataFrame, dimensions: int) -> DataFrame:
    return df.select("vec_id", "vector").filter(size("vector") == dimensions)


def fit_clustering(
    df: DataFrame, n_clusters: int, dimensions: int, iterations: int, seed: int = 0
) -> Clustering:
    """Fit k-means on the ``integer_vectors`` rows that have exactly ``dimensions`` components.

    Centroids are initialised to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in
    that order. Duplicate ids are ordered by vector, and null ids sort last. Rows are not
    deduplicated, and other columns are ignored. With fewer than ``n_clusters`` vectors there is one
    cluster per vector, and none for empty input. ``df`` is scanned once per iteration, so persist
    it if it is expensive to compute. Stops early once the centroids converge.
    """
    if min(n_clusters, dimensions) < 1 or n_clusters * dimensions > MAX_CENTROID_CELLS:
        raise ValueError(
            f"the centroids must have between 1 and {MAX_CENTROID_CELLS} components"
        )
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    hashed_df = _filter_by_dimensions(df, dimensions).select(
        id_hash.alias("draw"), "vector"
    )
    sample = (
        hashed_df.orderBy(asc_nulls_last("draw"), "vector").limit(n_clusters).collect()
    )
    model = Clustering(
        np.array([r.vector for r in sample], np.int64).reshape(-1, dimensions)
    )
    for _ in range(iterations if sample else 0):
        previous_model, model = model, model.improved(df)
        if np.array_equal(previous_model.centroids, model.centroids):
            break
    return model
