"""PCA whitening: centre vectors, project onto principal components and scale to unit variance.

The fit never forms the covariance matrix, which would square the condition number. Tasks reduce
their centred rows to a triangular factor by blockwise QR, and the factors are merged by a tree
reduction over shuffles (Demmel et al., 2012). Only the final factor is collected and decomposed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    expr,
    lit,
    size,
    spark_partition_id,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from claimspan.llm import bidiagonal
from claimspan.llm.quantised import sum_over_blocks, iter_vector_blocks
from claimspan.llm.shipping import SelfContainedBroadcast
from claimspan.runtime import checkpoint

# A factor is a d x d matrix, so this limit keeps it within 32 MB.
MAX_DIMENSIONS = 2_048
# Total number of matrix elements across the factors merged by one task.
MERGED_CELLS = 1 << 23
# Components whose standard deviation is below this fraction of the largest are rounding noise.
NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Centre:
    """The exact mean of ``count`` vectors, stored as per-component ``sums`` in Python integers."""

    count: int
    sums: np.ndarray

    def subtracted_from(self, block: np.ndarray) -> np.ndarray:
        """Subtract the mean, exact integer part first, so large offsets lose no precision."""
        integer_part = self.sums // self.count
        fraction = self.sums % self.count / self.count
        return (block - integer_part.astype(np.int64)) - fraction.astype(float)

    def scaled_deviation(self, vector: Column) -> Column:
        """Return the exact sum of (count * x - sum)^2 over components; null on int64 overflow."""
        sums = lit(self.sums.tolist()).cast("array<bigint>")
        count, zero = (lit(number).cast("long") for number in (self.count, 0))

        def scaled_diff(x: Column, total: Column) -> Column:
            return try_subtract(try_multiply(coalesce(x, zero), count), total)

        diffs = zip_with(vector, sums, scaled_diff)
        return aggregate(diffs, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


@dataclass(frozen=True)
class Whitening:
    """The mean, all ``variances`` in descending order, and the top ``directions`` as columns."""

    centre: Centre
    variances: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each retained component."""
        return self.variances[: self.directions.shape[1]] / self.variances.sum()

    def project(self, block: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row of an integer matrix."""
        stddevs = np.sqrt(self.variances[: self.directions.shape[1]])
        return self.centre.subtracted_from(block) @ self.directions / stddevs

    def transform(self, vector: Column) -> Column:
        """Whiten a column of non-null integer vectors, returning arrays of doubles."""
        broadcast = SelfContainedBroadcast(SparkSession.active(), self)
        width, n_components = self.directions.shape

        @arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            blocks = [
                broadcast.value.project(block).ravel()
                for block in iter_vector_blocks(vectors, width)
            ]
            offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_components
            return pa.ListArray.from_arrays(
                offsets, np.concatenate([np.zeros(0), *blocks])
            )

        return whitened(vector)

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the max absolute difference between the whitened covariance and the identity."""
        width, n_components = self.directions.shape
        broadcast = SelfContainedBroadcast(vectors.sparkSession, self)

        def compute_gram(block: np.ndarray) -> np.ndarray:
            augmented = np.pad(
                broadcast.value.project(block), [(0, 0), (0, 1)], constant_values=1
            )
            return augmented.T @ augmented

        sums = sum_over_blocks(
            vectors, compute_gram, (n_components + 1,) * 2, width, exact=False
        )
        moments = sums / max(sums[-1, -1], 1)
        covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
        return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def fit_whitening(
    vectors: DataFrame, n_components: int | None = None, fan_in: int | None = None
) -> Whitening:
    """Fit the top principal components of the ``vector`` column produced by ``integer_vectors``.

    Every row counts, so deduplicate first if needed. Variances are divided by the row count. Short
    vectors are zero-padded, and other columns are ignored. Zero-variance components cannot be
    whitened and are dropped, so empty input or a single vector yields none. Components with equal
    variance get an arbitrary orthogonal basis of their subspace. Each component's largest-magnitude
    entry is positive. ``vectors`` is scanned three times, and each task merges ``fan_in`` factors.
    """
    vectors = vectors.select("vector").dropna()
    count, width = vectors.agg(F.count("*"), zeroifnull(F.max(size("vector")))).first()
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have {MAX_DIMENSIONS} components, but one has {width}"
        )
    if not width:
        return Whitening(
            Centre(count, np.zeros(0, object)), np.zeros(0), np.zeros((0, 0))
        )
    centre = Centre(
        count,
        sum_over_blocks(vectors, lambda block: block.sum(axis=0), (width,), width),
    )
    factor = _triangular_factor(
        vectors, centre, max(fan_in or MERGED_CELLS // width**2, 2)
    )
    matrix, basis = bidiagonal.bidiagonalise(factor)
    eigenvalues = bidiagonal.squared_singular_values(matrix)
    leading = eigenvalues[eigenvalues > NOISE_TOLERANCE**2 * eigenvalues[0]][
        :n_components
    ]
    directions = basis @ bidiagonal.right_singular_vectors(matrix, leading)
    largest_entries = directions[
        np.abs(directions).argmax(axis=0), np.arange(len(leading))
    ]
    return Whitening(centre, eigenvalues / count, directions * np.sign(largest_entries))


def _triangular_factor(vectors: DataFrame, centre: Centre, fan_in: int) -> np.ndarray:
    """Compute the square R factor of the QR decomposition of all centred rows."""
    width = len(centre.sums)
    schema = "part int, factor binary"

    def to_row(part_id: int, factor: np.ndarray) -> dict[str, pa.Array]:
        return {
            "part": pa.array([part_id], pa.int32()),
            "factor": pa.array([factor.tobytes()]),
        }

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        factor, part_id = np.zeros((width, width)), None
        for batch in filter(len, batches):
            part_id = batch["part"][0].as_py()
            for block in iter_vector_blocks(batch["vector"], width):
                factor = np.linalg.qr(
                    np.vstack([factor, centre.subtracted_from(block)]), mode="r"
                )
        if part_id is not None:
            yield pa.record_batch(to_row(part_id, factor))

    def merge_factors(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        stacked = np.frombuffer(b"".join(group.sort_by("part")["factor"].to_pylist()))
        return pa.table(
            to_row(key[0].as_py(), np.linalg.qr(stacked.reshape(-1, width), mode="r"))
        )

    with_part_id = vectors.withColumn("part", spark_partition_id())
    factors = checkpoint(with_part_id.mapInArrow(factorise_partition, schema))
    max_part_id = factors.agg(F.max("part")).first()[0]
    while max_part_id:
        grouped = factors.withColumn("merged", expr(f"part div {fan_in}")).groupBy(
            "merged"
        )
        factors = grouped.applyInArrow(merge_factors, schema)
        max_part_id = max_part_id // fan_in
    (root,) = factors.collect()
    return np.frombuffer(root.factor).reshape(width, width)
