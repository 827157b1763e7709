"""Test cell suppression in two-way tables with marginal totals by auditing the exported files."""

import csv
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from claimspan import plans
from claimspan.operators.fillings import LOWER, RAISE, FeasibleTable
from claimspan.plans.release.protected import publish_protected
from claimspan.runtime import create_small_dataframe
from tests.support import (
    get_latest_request_dir,
    rows,
    get_sample_data_dir,
    read_report_lines,
)

NAMES = ["week_end_date", "region", "naics_maj_code_rv", "claimant_count"]
SCHEMA = (
    "week_end_date date, region string, naics_maj_code_rv string, claimant_count bigint"
)


def make_counts_df(spark, *tables: list[list[int]]):
    cells = [
        dict(zip(NAMES, (date(2020, 1, day), region, industry, count)))
        for day, table in enumerate(tables, 1)
        for region, region_counts in zip("ABC", table)
        for industry, count in zip([None, "x", "y"], region_counts)
    ]
    return create_small_dataframe(spark, cells, SCHEMA)


def group_by_week(report_path: Path) -> dict[str, list[dict]]:
    rows_by_week = defaultdict(list)
    for row in csv.DictReader(read_report_lines(report_path)):
        rows_by_week[row["week_end_date"]].append(row)
    return rows_by_week


def test_wider_protection_range_suppresses_more_cells(spark, tmp_path):
    # The four primary suppressions protect each other, but the totals bound each cell to 1 or 2.
    counts_df = make_counts_df(spark, [[1, 2, 30], [2, 1, 40], [50, 60, 70]])
    narrow_df, wide_df = (
        publish_protected(counts_df, str(tmp_path), 10, min_range)
        for min_range in (1, 3)
    )
    assert (
        rows(narrow_df.filter("claimant_count IS NULL"), "status") == [("primary",)] * 4
    )
    assert wide_df.filter("status = 'cover'").count() > 0
    totals_df = wide_df.filter("export_name <> 'cells'")
    assert rows(totals_df, "claimant_count") == [
        (33,),
        (43,),
        (53,),
        (63,),
        (140,),
        (180,),
    ]
    (ranges,) = group_by_week(
        get_latest_request_dir(spark, tmp_path) / "support" / "hidden_ranges"
    ).values()
    primary_cells = [cell for cell in ranges if cell["status"] == "primary"]
    assert [
        int(x["highest_count"]) - int(x["lowest_count"]) >= 3 for x in primary_cells
    ] == [True] * 4


def test_totals_are_withheld_for_weeks_with_small_total_or_unprotected_cell(
    spark, tmp_path
):
    safe = [[20, 30], [40, 50]]
    small_total = [[4, 30], [5, 50]]
    unprotected_cell = [[5, 30], [20]]
    result_df = publish_protected(
        make_counts_df(spark, safe, small_total, unprotected_cell), str(tmp_path), 10, 3
    )
    totals_df = result_df.filter("export_name <> 'cells'").selectExpr(
        "day(week_end_date)", "status", "claimant_count IS NULL"
    )
    withheld = {(day, "withheld", True) for day in (2, 3)}
    assert set(rows(totals_df)) == {(1, "released", False), *withheld}
    assert read_report_lines(
        get_latest_request_dir(spark, tmp_path) / "export" / "cells"
    )[0] == ",".join(NAMES)


def test_empty_panel_returns_no_rows_and_zero_min_range_raises(spark, empty_source):
    assert rows(plans.protected_table_release(spark, empty_source)) == []
    with pytest.raises(ValueError, match="protects nothing"):
        plans.protected_table_release(spark, empty_source, min_range=0)


def test_exported_totals_preserve_protection_range_for_small_cells(spark, tmp_path):
    plans.protected_table_release(spark, get_sample_data_dir("sf0.1"), str(tmp_path))
    request_dir = get_latest_request_dir(spark, tmp_path)
    n_checked = 0
    exported, unsuppressed = (
        group_by_week(request_dir / subdir / "cells")
        for subdir in ["export", "support"]
    )
    for week, totals in group_by_week(request_dir / "export" / "region_totals").items():
        exported_counts = {
            (x["region"], x["naics_maj_code_rv"]): x["claimant_count"]
            for x in exported[week]
        }
        cell_keys = [(x["region"], x["naics_maj_code_rv"]) for x in unsuppressed[week]]
        counts = [int(cell["claimant_count"]) for cell in unsuppressed[week]]
        suppressed_cells = {
            i for i, key in enumerate(cell_keys) if exported_counts[key] == "NA"
        }
        small_cells = {i for i, count in enumerate(counts) if count < 10}
        assert small_cells <= suppressed_cells
        if totals[0]["claimant_count"] != "NA":
            feasible_table = FeasibleTable(*zip(*cell_keys), counts, suppressed_cells)
            assert all(
                feasible_table.extreme(i, RAISE) - feasible_table.extreme(i, LOWER) >= 3
                for i in small_cells
            )
            n_checked += len(small_cells)
    assert n_checked > 0
