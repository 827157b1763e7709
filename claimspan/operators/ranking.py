"""Distributed ranks and running totals for groups that are too large for one task.

A plain window would sort each group in a single task. Instead, each group is split into slices,
contiguous ranges of its sort order. Slices are numbered in parallel, and only their totals are
combined in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from claimspan.runtime import broadcast_if_small, checkpoint

SLICE = "_slice"
RUNNING_TOTAL_SLICE_ROWS = 8_192


def assign_slices(
    rows: DataFrame, position: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's slice key. ``position`` must be non-decreasing in the group's sort order."""
    return rows.withColumn(SLICE, struct(*by, position.alias("_position")))


def compute_slice_offsets(
    sliced: DataFrame,
    weight: Column,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Sum ``weight`` per slice (``_within``), over prior slices (``_before``) and per group (``_total``)."""
    group_window = Window.partitionBy(*(col(SLICE)[column] for column in by))
    running_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_totals = sliced.groupBy(SLICE).agg(F.sum(weight).alias("_within"), *also)
    return slice_totals.withColumns(
        {
            "_before": F.sum("_within").over(running_window) - col("_within"),
            "_total": F.sum("_within").over(group_window),
        }
    )


def with_rank(
    rows: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based ``rank`` and ``group_rows``. ``order_by`` must have no ties.

    Rows are range-partitioned and sorted, so even a run of equal scores is split by its
    tie-breaker. The checkpoint ensures that counting and numbering see the same partitions.
    """
    numbered = checkpoint(
        rows.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    sliced = assign_slices(numbered, col("_range"), by)
    offsets = compute_slice_offsets(
        sliced, lit(1), by, also=[F.min("_row").alias("_first_row")]
    )
    return sliced.join(broadcast_if_small(offsets), SLICE).select(
        *rows.columns,
        expr("_before + _row - _first_row + 1 AS rank"),
        col("_total").alias("group_rows"),
    )


def with_running_total(
    ranked: DataFrame,
    value: Column,
    running_col: str,
    total: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of a non-null ``value`` in ``rank`` order, and its group total."""
    sliced = assign_slices(ranked, expr(f"rank div {RUNNING_TOTAL_SLICE_ROWS}"), by)
    running_window = (
        Window.partitionBy(SLICE)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = compute_slice_offsets(sliced, value, by).hint("shuffle_hash")
    return sliced.join(offsets, SLICE).select(
        *ranked.columns,
        (col("_before") + F.sum(value).over(running_window)).alias(running_col),
        col("_total").alias(total),
    )
