"""Test exit curves on cohorts small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from claimspan import plans
from claimspan.operators.cohorts import (
    filter_entry_cohort,
    compute_exit_curves,
    compute_survival_curves,
)
from claimspan.operators.cross_section import count_weekly_claimants
from claimspan.sources.tables import CLAIM_WEEKS
from tests.support import (
    SPRING_ENTRY_WEEK,
    SUMMER_ENTRY_WEEK,
    claim_weeks,
    make_table_df,
    rows,
    read_report_lines,
    write_source,
)

FOUR_PEOPLE = [
    *claim_weeks(1, [1, 2, 3, 4], entry=date(2020, 3, 7)),
    *claim_weeks(2, [1, 2, 3]),
    *claim_weeks(3, [1, 2]),
    *claim_weeks(4, [1, 2], entry=date(2020, 4, 4)),
]


def collect_survival_curve(spark, records, group_cols=()):
    curves_df = compute_exit_curves(
        make_table_df(spark, CLAIM_WEEKS, records), group_cols
    )
    return rows(
        curves_df, *group_cols, "week_number", "claimant_count", "cohort_start_pop"
    )


def test_cross_section_counts_active_claimants_and_cohort_counts_entrants(spark):
    panel_df = make_table_df(spark, CLAIM_WEEKS, FOUR_PEOPLE)
    assert (SPRING_ENTRY_WEEK, 3) in rows(count_weekly_claimants(panel_df))
    curves_df = compute_exit_curves(filter_entry_cohort(panel_df, [SPRING_ENTRY_WEEK]))
    assert rows(curves_df, "week_number", "claimant_count") == [(1, 2), (2, 2), (3, 1)]


def test_aligns_entrants_by_weeks_since_entry(spark):
    curves_df = compute_exit_curves(
        filter_entry_cohort(make_table_df(spark, CLAIM_WEEKS, FOUR_PEOPLE))
    )
    assert rows(curves_df, "week_number", "exit_pct") == [
        (1, 0),
        (2, 0),
        (3, pytest.approx(2 / 3)),
    ]


def test_counts_late_starters_in_week_one_and_includes_returning_claimants(spark):
    records = claim_weeks(1, [1, 2, 4]) + claim_weeks(2, [4]) + claim_weeks(3, [-1])
    assert collect_survival_curve(spark, records) == [(1, 3, 3), (2, 1, 3), (4, 2, 3)]


def test_deduplicates_claimants_per_week_in_long_spells(spark):
    weeks = [63, 64, 65, 128, 700]
    midweek_records = claim_weeks(
        1, [64], week_end_date=SPRING_ENTRY_WEEK + timedelta(weeks=63, days=3)
    )
    assert collect_survival_curve(spark, claim_weeks(1, weeks) + midweek_records) == [
        (week, 1, 1) for week in weeks
    ]


def test_claimant_who_changes_group_counts_in_both_including_null_group(spark):
    records = claim_weeks(1, [1], city="A") + claim_weeks(1, [2], city=None)
    assert collect_survival_curve(spark, records, ["city"]) == [
        (None, 2, 1, 1),
        ("A", 1, 1, 1),
    ]


def test_continuous_spell_ends_at_first_missed_week(spark):
    records = (
        claim_weeks(1, [1, 2, 3]) + claim_weeks(2, [1, 3]) + claim_weeks(3, [2, 3])
    )
    survival_df = compute_survival_curves(
        make_table_df(spark, CLAIM_WEEKS, records), by=[], weeks=3
    )
    assert rows(survival_df, "week_number", "stayers", "first_exits") == [
        (1, 2, 1),
        (2, 1, 1),
        (3, 1, 0),
    ]


def test_report_saves_curves_for_selected_entry_weeks(spark, tmp_path):
    industry_group = {
        "naics_maj_code": "72",
        "naics_maj_code_rv": "72",
        "naics_maj_desc_rv": "Inns, bars",
    }
    panel = claim_weeks(
        8, [1, 2], SUMMER_ENTRY_WEEK, naics_code="722511"
    ) + claim_weeks(9, [1], SUMMER_ENTRY_WEEK)
    panel += FOUR_PEOPLE
    source = write_source(
        tmp_path / "source", claim_weeks=panel, industry_groups=[industry_group]
    )
    plans.cohort_exit_report(spark, source, str(tmp_path))
    plans.cohort_exit_report(
        spark, source, str(tmp_path), entry_weeks=[SUMMER_ENTRY_WEEK]
    )
    assert read_report_lines(tmp_path / "state_exits") == [
        "week_number,claimant_count,cohort_start_pop,stay_pct,exit_pct",
        "1,2,2,1.0,0.0",
        "2,1,2,0.5,0.5",
    ]
    assert read_report_lines(tmp_path / "industry_exits")[1:3] == [
        "NA,NA,1,1,1,1.0,0.0",
        '72,"Inns, bars",1,1,1,1.0,0.0',
    ]
