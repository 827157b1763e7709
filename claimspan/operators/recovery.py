"""Disclosure audit: find and protect suppressed cells recoverable from a two-way table's margins.

Ensuring that no row or column has exactly one suppressed cell is not enough. A cell can still be
determined by combining several margins, or from the constraint that every cell present has a count
of at least 1.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimspan.operators.disclosure import COUNT
from claimspan.operators.fillings import LOWER, RAISE, FeasibleTable


def _apply_per_table(
    cells: DataFrame,
    table: Sequence[str],
    row: str,
    column: str,
    table_fn: Callable[[FeasibleTable, list[int | None]], list[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``table_fn`` to each table and its suppression rounds, appending the per-cell results."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_table(group: pa.Table) -> pa.Table:
        group = group.sort_by([(row, "ascending"), (column, "ascending")])
        *dimensions, counts, rounds = (
            group[x].to_pylist() for x in [row, column, COUNT, "hidden_round"]
        )
        suppressed = [
            cell for cell, round_num in enumerate(rounds) if round_num is not None
        ]
        for field, values in zip(
            arrow_schema,
            zip(*table_fn(FeasibleTable(*dimensions, counts, suppressed), rounds)),
        ):
            group = group.append_column(field, pa.array(values, field.type))
        return group

    return cells.groupBy(*table).applyInArrow(
        process_table, StructType([*cells.schema, *result_schema])
    )


def compute_suppressed_cell_bounds(
    cells: DataFrame, table: Sequence[str], row: str, column: str
) -> DataFrame:
    """Compute the bounds of each cell suppressed by ``select_cells_to_suppress``.

    ``lowest_count`` and ``highest_count`` are exact over all positive integer solutions that
    satisfy the table's margins. A cell is ``recoverable`` if they are equal, and ``by_sums_alone``
    if the margins would determine it even with negative counts allowed. A null row or column label
    is treated as an ordinary category.
    """

    def compute_bounds(
        feasible_table: FeasibleTable, rounds: list[int | None]
    ) -> list[tuple]:
        results = []
        for cell in range(len(rounds)):
            lower, upper = (
                feasible_table.extreme(cell, direction) for direction in (LOWER, RAISE)
            )
            is_recoverable = lower == upper
            results.append(
                (
                    lower,
                    upper,
                    is_recoverable,
                    is_recoverable and feasible_table.is_bridge(cell),
                )
            )
        return results

    result_ddl = "lowest_count long, highest_count long, recoverable boolean, by_sums_alone boolean"
    return _apply_per_table(
        cells.dropna(subset="hidden_round"),
        table,
        row,
        column,
        compute_bounds,
        result_ddl,
    )


def protect_recoverable_cells(
    cells: DataFrame, table: Sequence[str], row: str, column: str, min_range: int = 1
) -> DataFrame:
    """Extend the suppressions from ``select_cells_to_suppress`` until no small count is recoverable.

    A small cell's lower and upper bounds must be at least ``min_range`` apart. Small cells are
    processed in row and column order, each protected by the cycles that suppress the fewest
    additional people (Cox, 1995). ``status`` is ``released``, ``primary``, ``secondary`` or, for a
    newly suppressed cell, ``cover``. A small cell that no amount of suppression can protect is
    ``exposed``: its table may only be released without margins.
    """
    if min_range < 1:
        raise ValueError(f"a range of {min_range} protects nothing")

    def assign_statuses(
        feasible_table: FeasibleTable, rounds: list[int | None]
    ) -> list[tuple]:
        statuses = [
            {None: "released", 0: "primary"}.get(round_num, "secondary")
            for round_num in rounds
        ]
        for cell in (cell for cell, round_num in enumerate(rounds) if round_num == 0):
            cover = feasible_table.cheapest_cover(cell, min_range)
            if cover is None:
                statuses[cell] = "exposed"
            for cover_cell in cover or ():
                feasible_table.hidden.add(cover_cell)
                statuses[cover_cell] = "cover"
        return list(zip(statuses))

    return _apply_per_table(cells, table, row, column, assign_statuses, "status string")
