"""Integer-quantised vectors, whose sums are exact regardless of partitioning."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, forall, lit, transform

from claimspan.llm.vectors import as_matrix

# These limits keep per-block sums within 64 bits.
MAX_COMPONENT, BLOCK_ROWS = 1 << 48, 4_096


def integer_vectors(
    df: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantise each component x to floor(scale * x), returning ``vec_id`` and ``vector``.

    Null vectors and vectors with a null or non-finite component are filtered out. Duplicate rows
    and null ids are kept, and other columns are dropped.
    """
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return df.filter(is_finite).select(
        col(id_column).alias("vec_id"),
        transform(vector, lambda x: floor(x * scale)).alias("vector"),
    )


def iter_vector_blocks(
    vectors: pa.Array, width: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the vectors as matrices of up to ``BLOCK_ROWS`` rows, zero-padding short vectors."""
    for start in range(0, len(vectors), BLOCK_ROWS):
        block = as_matrix(pa.chunked_array([vectors.slice(start, BLOCK_ROWS)]), width)
        if (
            block.max(initial=0) > MAX_COMPONENT
            or block.min(initial=0) < -MAX_COMPONENT
        ):
            raise OverflowError(
                "a component is too large for exact sums; choose a smaller scale"
            )
        yield block


def sum_over_blocks(
    vectors: DataFrame,
    block_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    width: int,
    exact: bool = True,
) -> np.ndarray:
    """Apply ``block_fn`` to each block of ``vector`` and sum the resulting arrays of ``shape``.

    Spark aggregates each cell before and after the shuffle, so only one array is collected.
    If ``exact`` is set, sums are Python integers, which cannot overflow; otherwise doubles.
    """

    def iter_nonzero_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_vector_blocks(batch["vector"], width):
                values = block_fn(block).ravel()
                cells = np.flatnonzero(values)
                yield pa.record_batch({"cell": cells, "value": values[cells]})

    value_type, sum_type = ("long", "decimal(38, 0)") if exact else ("double", "double")
    partials = vectors.select("vector").mapInArrow(
        iter_nonzero_cells, f"cell long, value {value_type}"
    )
    sums = np.zeros(math.prod(shape), object if exact else float)
    for cell, value in (
        partials.groupBy("cell").agg(F.sum(col("value").cast(sum_type))).collect()
    ):
        sums[cell] = int(value) if exact else value
    return sums.reshape(shape)
