"""Test recovery of suppressed cells from marginal totals against exhaustive enumeration."""

from itertools import product
from random import Random

import numpy as np

from claimspan import plans
from claimspan.operators.fillings import LOWER, RAISE, FeasibleTable
from claimspan.operators.recovery import (
    protect_recoverable_cells,
    compute_suppressed_cell_bounds,
)
from claimspan.plans.release.tables import count_by_region_and_industry
from claimspan.runtime import create_small_dataframe
from claimspan.study import HOME_STATE_FIPS, TREND_START
from tests.support import rows, get_sample_data_dir

SCHEMA = (
    "week int, region string, trade string, claimant_count bigint, hidden_round int"
)
TABLES = {"table": ["week"], "row": "region", "column": "trade"}


def generate_random_cells(seed: int) -> tuple[list, list, list[int]]:
    rng = Random(seed)
    cell_keys = rng.sample(
        list(product("ABCD", [None, "x", "y", "z"])), rng.randint(1, 10)
    )
    return *map(list, zip(*cell_keys)), [rng.choice([1, 1, 2, 3]) for _ in cell_keys]


def build_margin_constraints(regions: list, industries: list) -> np.ndarray:
    return np.array(
        [
            [x == label for x in axis]
            for axis in (regions, industries)
            for label in set(axis)
        ]
    )


def enumerate_feasible_tables(
    constraints: np.ndarray, residuals: np.ndarray, prefix: tuple = ()
) -> list[tuple]:
    if len(prefix) == constraints.shape[1]:
        return [] if residuals.any() else [prefix]
    margin_mask = constraints[:, len(prefix)]
    counts = range(1, residuals[margin_mask].min() + 1)
    return [
        x
        for n in counts
        for x in enumerate_feasible_tables(
            constraints, residuals - n * margin_mask, (*prefix, n)
        )
    ]


def make_cells_df(spark, *cells: tuple):
    column_names = [column.split()[0] for column in SCHEMA.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(column_names, cell)) for cell in cells], SCHEMA
    )


def test_bounds_match_enumeration_and_bridges_match_constraint_row_space():
    outcomes = set()
    for seed in range(300):
        regions, industries, counts = generate_random_cells(seed)
        constraints = build_margin_constraints(regions, industries)
        cells = range(len(counts))
        solutions = np.array(
            enumerate_feasible_tables(constraints, constraints @ counts)
        )
        table = FeasibleTable(regions, industries, counts, cells)
        rank = np.linalg.matrix_rank(constraints)
        for cell, unit_vector in zip(cells, np.eye(len(counts))):
            bounds = table.extreme(cell, LOWER), table.extreme(cell, RAISE)
            assert bounds == (solutions[:, cell].min(), solutions[:, cell].max())
            in_row_space = (
                np.linalg.matrix_rank(np.vstack([constraints, unit_vector])) == rank
            )
            assert table.is_bridge(cell) == in_row_space
            outcomes.add((bounds[0] == bounds[1], in_row_space))
    assert outcomes == {(False, False), (True, False), (True, True)}


def test_complementary_suppression_minimizes_suppressed_claimants():
    for seed in range(150):
        regions, industries, counts = generate_random_cells(seed)
        constraints, suppressed = build_margin_constraints(regions, industries), set(
            range(0, len(counts), 3)
        )
        alternatives = [
            x
            for x in enumerate_feasible_tables(constraints, constraints @ counts)
            if x[0] != counts[0]
        ]
        candidates = [
            set(np.flatnonzero(np.not_equal(x, counts))) - suppressed
            for x in alternatives
        ]
        costs = [sum(counts[cell] for cell in candidate) for candidate in candidates]
        complementary_cells = FeasibleTable(
            regions, industries, counts, suppressed
        ).cheapest_cover(0)
        assert complementary_cells in (
            [x for x, cost in zip(candidates, costs) if cost == min(costs)] or [None]
        )


def test_complementary_suppression_reaches_min_range_when_feasible():
    outcomes = set()
    for seed, min_range in product(range(200), [2, 3]):
        regions, industries, counts = generate_random_cells(seed)
        constraints = build_margin_constraints(regions, industries)
        suppressed = set(range(0, len(counts), 3))
        solutions = np.array(
            enumerate_feasible_tables(constraints, constraints @ counts)
        )
        table = FeasibleTable(regions, industries, counts, suppressed)
        complementary_cells = table.cheapest_cover(0, min_range)
        assert table.hidden == suppressed
        assert (complementary_cells is None) == (np.ptp(solutions[:, 0]) < min_range)
        if complementary_cells is not None:
            released = sorted(
                set(range(len(counts))) - suppressed - complementary_cells
            )
            matches_released = (solutions == counts)[:, released].all(axis=1)
            assert np.ptp(solutions[matches_released, 0]) >= min_range
        outcomes.add((min_range, complementary_cells is None))
    assert len(outcomes) == 4


def test_bridge_cell_is_recoverable_despite_multiple_suppressions_per_margin(spark):
    block_keys = [*product("AB", [None, "x"]), *product("CD", "yz")]
    bridged_blocks = [*((1, *key, 3, 0) for key in block_keys), (1, "B", "y", 7, 0)]
    all_ones = [(2, *key, 1, 0) for key in product("AB", "xy")]
    cells_df = make_cells_df(
        spark,
        *bridged_blocks,
        (1, "C", "x", 50, None),
        (1, "D", "x", 60, None),
        *all_ones,
    )
    bounds_df = compute_suppressed_cell_bounds(cells_df, **TABLES).drop(
        "claimant_count", "hidden_round"
    )
    assert set(rows(bounds_df)) == {
        *((1, *key, 1, 5, False, False) for key in block_keys),
        (1, "B", "y", 7, 7, True, True),
        *((*cell[:3], 1, 1, True, False) for cell in all_ones),
    }
    non_primary_df = protect_recoverable_cells(cells_df, **TABLES).filter(
        "status <> 'primary'"
    )
    assert rows(non_primary_df, "week", "region", "trade", "status") == [
        (1, "C", "x", "cover"),
        (1, "D", "x", "released"),
        *((*cell[:3], "exposed") for cell in all_ones),
    ]


def test_audited_suppression_marks_small_cells_exposed_only_when_recoverable(spark):
    source = get_sample_data_dir("sf0.01")
    counts = rows(
        count_by_region_and_industry(spark, source, TREND_START, HOME_STATE_FIPS)
    )
    released = rows(plans.audited_suppression(spark, source))
    assert [cell[:3] for cell in released] == [cell[:3] for cell in counts]
    for week in {cell[0] for cell in counts}:
        week_cells = [
            (*cell[1:], *published[3:])
            for cell, published in zip(counts, released)
            if cell[0] == week
        ]
        regions, industries, true_counts, statuses, published, safe_flags = zip(
            *week_cells
        )
        table = FeasibleTable(
            regions,
            industries,
            true_counts,
            (n for n, x in enumerate(published) if x is None),
        )
        for cell, count in enumerate(true_counts):
            assert published[cell] == (count if statuses[cell] == "released" else None)
            if count < 10:
                is_recoverable = table.extreme(cell, LOWER) == table.extreme(
                    cell, RAISE
                )
                assert statuses[cell] == ("exposed" if is_recoverable else "primary")
        assert set(safe_flags) == {"exposed" not in statuses}
