"""Statistical disclosure control.

No released value may be based on, or reveal, a group of fewer than ``min_units`` units. The
protected unit is usually a person, but any unit with one row per group is supported.
"""

from collections.abc import Mapping, Sequence
from itertools import count as counting_from

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    row_number,
    when,
)

from claimspan.operators.keys import join_groups_null_safe
from claimspan.operators.percentiles import compute_exact_percentiles
from claimspan.runtime import checkpoint
from claimspan.study import MIN_CELL_SIZE

COUNT = "claimant_count"

# A fuzzy percentile at p is the mean of the exact percentiles at p - FUZZ and p + FUZZ.
FUZZ = 0.05


def suppress_small(
    cells: DataFrame, min_units: int = MIN_CELL_SIZE, count: str = COUNT
) -> DataFrame:
    """Keep only the cells whose ``count`` is at least ``min_units``."""
    return cells.filter(col(count) >= min_units)


def mask_small_cells(
    cells: DataFrame,
    value_cols: Sequence[str] = (),
    min_units: int = MIN_CELL_SIZE,
    count: str = COUNT,
) -> DataFrame:
    """Flag small cells as ``masked`` and set their ``count`` and ``value_cols`` to null."""
    is_masked = coalesce(col(count) < min_units, lit(True))
    masked_cols = {name: when(~is_masked, col(name)) for name in [count, *value_cols]}
    return cells.withColumns({"masked": is_masked, **masked_cols})


def filter_safe_proportions(
    curves: DataFrame, min_units: int = MIN_CELL_SIZE
) -> DataFrame:
    """Add ``total_exits`` and keep points where stayers and exits (if any) meet ``min_units``."""
    exits = col("cohort_start_pop") - col(COUNT)
    safe_points = suppress_small(curves, min_units).filter(
        (exits == 0) | (exits >= min_units)
    )
    return safe_points.withColumn("total_exits", exits)


def _needs_secondary_suppression(
    is_suppressed: Column, partition_cols: Sequence[str], tiebreakers: Sequence[str]
) -> Column:
    """Flag the smallest unsuppressed cell in each partition with exactly one suppressed cell."""
    window = Window.partitionBy(*partition_cols)
    ordered_window = window.orderBy(
        is_suppressed, COUNT, *map(asc_nulls_last, tiebreakers)
    )
    is_candidate = ~is_suppressed & (row_number().over(ordered_window) == 1)
    return is_candidate & (count_if(is_suppressed).over(window) == 1)


def suppress_with_total(
    cells: DataFrame,
    table: Sequence[str],
    cell_col: str,
    min_units: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Apply cell suppression to one-way tables that are published with their ``total``.

    Small cells are ``primary`` suppressions. A single suppressed cell could be derived from the
    total, so in that case the table's next smallest cell becomes a ``secondary`` suppression.
    """
    is_primary = col(COUNT) < min_units
    status = (
        when(is_primary, "primary")
        .when(_needs_secondary_suppression(is_primary, table, [cell_col]), "secondary")
        .otherwise("released")
    )
    total = F.sum(COUNT).over(Window.partitionBy(*table))
    return cells.withColumns({"status": status, "total": total}).select(
        *table,
        cell_col,
        "status",
        when(col("status") == "released", col(COUNT)).alias(COUNT),
        when(col("total") >= min_units, col("total")).alias("total"),
    )


def select_cells_to_suppress(
    cells: DataFrame,
    table: Sequence[str],
    row: str,
    column: str,
    min_units: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Select the cells to suppress in two-way tables that are published with both margins.

    Iteration 0 suppresses small cells. Each later iteration suppresses the smallest remaining cell
    in every row and column with exactly one suppressed cell, until convergence. ``hidden_round``
    records the iteration that suppressed a cell. All tables are processed together, and each
    iteration is checkpointed to truncate the lineage.
    """
    is_suppressed = col("hidden_round").isNotNull()
    is_secondary = _needs_secondary_suppression(is_suppressed, [*table, row], [column])
    is_secondary |= _needs_secondary_suppression(is_suppressed, [*table, column], [row])
    cells = cells.withColumn("hidden_round", when(col(COUNT) < min_units, 0))
    for iteration in counting_from(1):
        hidden_round = coalesce("hidden_round", when(is_secondary, iteration))
        cells = checkpoint(
            cells.repartition(*table).withColumn("hidden_round", hidden_round)
        )
        if cells.filter(col("hidden_round") == iteration).isEmpty():
            return cells


def suppress_with_margins(
    cells: DataFrame,
    table: Sequence[str],
    row: str,
    column: str,
    min_units: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Set the count to null for every cell flagged by ``select_cells_to_suppress``."""
    flagged_cells = select_cells_to_suppress(cells, table, row, column, min_units)
    return flagged_cells.withColumn(COUNT, when(isnull("hidden_round"), col(COUNT)))


def combine_small_categories(
    df: DataFrame,
    by: Sequence[str],
    category: str,
    min_units: int = MIN_CELL_SIZE,
    unit: str = "ssn_id",
    label: str = "Combined",
) -> DataFrame:
    """Count distinct units per category, merging each group's small categories under ``label``.

    A unit in multiple merged categories counts once. Only the few members of merged categories
    are re-aggregated.
    """
    cell_key = [*by, category]
    members = df.select(*cell_key, unit).distinct()
    cell_counts = members.groupBy(*cell_key).agg(F.count("*").alias(COUNT))
    should_merge = (col(COUNT) < min_units) | col(category).eqNullSafe(label)
    merged_counts = (
        join_groups_null_safe(
            members, cell_counts.filter(should_merge), cell_key, "left_semi"
        )
        .groupBy(*by, lit(label).alias("_label"))
        .agg(
            count_distinct(category).alias("codes_merged"),
            count_distinct(unit).alias(COUNT),
        )
        .withColumnRenamed("_label", category)
    )
    unmerged_counts = cell_counts.filter(~should_merge).withColumn(
        "codes_merged", lit(1).cast("bigint")
    )
    return merged_counts.unionByName(unmerged_counts)


def compute_fuzzy_percentiles(
    units: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute fuzzy percentiles for release, since exact ones would disclose a unit's value.

    Returns each group's count of non-null values as ``units`` and, for each name in ``quantiles``,
    the fuzzy percentile and ``<name>_gap``, its absolute difference from the exact percentile.
    The gap can be zero when many values are tied.
    """
    bands = {
        name: (round(p - FUZZ, 9), p, round(p + FUZZ, 9))
        for name, p in quantiles.items()
    }
    percentiles = compute_exact_percentiles(
        units, value_col, [p for ps in bands.values() for p in ps], by
    )
    columns = []
    for name, band in bands.items():
        lower, exact, upper = (col("percentiles")[p] for p in band)
        fuzzy = (lower + upper) / 2
        columns += [fuzzy.alias(name), F.abs(fuzzy - exact).alias(f"{name}_gap")]
    return percentiles.select(*by, col("value_count").alias("units"), *columns)


def audit_plot_lines(
    points: DataFrame,
    line_key: Sequence[str],
    position_col: str,
    min_units: int = MIN_CELL_SIZE,
) -> DataFrame:
    """Count the points below ``min_units`` in each plotted line and locate the first failure."""
    is_failing = coalesce(col(COUNT) < min_units, lit(True))
    return points.groupBy(*line_key).agg(
        F.count("*").alias("points"),
        count_if(is_failing).alias("failing_points"),
        F.min(COUNT).alias("min_count"),
        F.min(when(is_failing, col(position_col))).alias("first_failing"),
        bool_and(~is_failing).alias("passes"),
    )
