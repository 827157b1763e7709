"""Test weekly reports and their output files, alternative claim sources and estimate accuracy."""

import math
from bisect import bisect_left, bisect_right

import pytest

from claimspan import plans
from claimspan.operators.cross_section import is_regular_programme
from claimspan.operators.keys import KeyViolationError
from claimspan.plans.definitions import build_sql_query
from claimspan.sources.tables import CLAIM_WEEKS
from tests.support import (
    claim_weeks,
    rows,
    run_duckdb_sql,
    get_sample_data_dir,
    read_report_lines,
    write_source,
)


def query_regular_claims(source: str, select_list: str, clauses: str) -> list[tuple]:
    result = run_duckdb_sql(
        source,
        f"SELECT {select_list} FROM ({build_sql_query('regular_claims')}) {clauses}",
    )
    return list(zip(*result.to_pydict().values()))


def is_plausible_sample(sample_count: int, full_count: int) -> bool:
    expected = full_count / 100
    tolerance = 5 * math.sqrt(expected) + 3
    return sample_count <= full_count and abs(sample_count - expected) <= tolerance


def test_report_writes_pay_for_top_three_industries_in_peak_week(spark, tmp_path):
    sectors = ["11"] * 3 + ["22"] * 2 + ["44", "33"]
    panel = [
        row
        for i, code in enumerate(sectors)
        for row in claim_weeks(i, [1], naics_code=code)
    ]
    panel += claim_weeks(0, [2], naics_code="11", total_pay=None)
    groups = [
        {"naics_maj_code": code, "naics_maj_code_rv": code} for code in set(sectors)
    ]
    source = write_source(
        tmp_path / "source", claim_weeks=panel, industry_groups=groups
    )
    plans.cross_section_report(spark, source, str(tmp_path))
    assert read_report_lines(tmp_path / "state_counts")[1:] == [
        "2020-03-28,7",
        "2020-04-04,1",
    ]
    assert read_report_lines(tmp_path / "state_pay")[1:] == [
        "2020-03-28,100.0",
        "2020-04-04,NA",
    ]
    assert len(read_report_lines(tmp_path / "industry_counts")) == 1 + 5
    top_industries = [
        line.split(",")[1]
        for line in read_report_lines(tmp_path / "top_industry_pay")[1:]
    ]
    assert top_industries == ["11", "22", "33", "11"]


@pytest.mark.parametrize(
    "job", [plans.cross_section_report, plans.regional_cross_section_report]
)
def test_duplicate_person_week_fails_without_writing_reports(spark, tmp_path, job):
    panel = claim_weeks(1, [1, 1], county_fips_code="001")
    regions = [{"fips": 17001, "region": "North"}]
    source = write_source(
        tmp_path / "source", claim_weeks=panel, county_regions=regions
    )
    with pytest.raises(KeyViolationError):
        job(spark, source, str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()


def test_charts_require_only_saved_reports(
    spark, awkward_source, empty_source, tmp_path
):
    plans.cross_section_report(spark, awkward_source, str(tmp_path))
    plans.cohort_exit_report(spark, awkward_source, str(tmp_path))
    charts_df = plans.chart_tables(
        spark, empty_source, str(tmp_path), reports=str(tmp_path)
    )
    assert (
        charts_df.count()
        == run_duckdb_sql(awkward_source, build_sql_query("chart_tables")).num_rows
    )
    assert len(list((tmp_path / "charts").iterdir())) == 5


def test_extract_reads_named_table_with_string_dates(spark, awkward_source):
    panel_df = CLAIM_WEEKS.read(spark, awkward_source)
    string_date_cols = {
        name: panel_df[name].cast("string") for name in ["week_end_date", "birth_date"]
    }
    panel_df.withColumns(string_date_cols).createOrReplaceTempView("stored_claims")
    plans.cross_section_extract(
        spark, awkward_source, table="stored_claims", view="chosen"
    )
    assert rows(spark.table("chosen")) == rows(
        plans.cross_section_extract(spark, awkward_source)
    )


def test_report_filters_to_selected_regions(spark, awkward_source):
    all_regions_df = plans.regional_subgroup_counts(spark, awkward_source)
    south_df = plans.regional_subgroup_counts(spark, awkward_source, regions=["South"])
    assert rows(south_df) == rows(all_regions_df.filter("region = 'South'")) != []


def test_weekly_estimates_are_scaled_from_claimant_sample(spark):
    source = get_sample_data_dir("sf0.1")
    full_counts = dict(
        query_regular_claims(source, "week_end_date, count(*)", "GROUP BY 1")
    )
    sample_df = plans.sample_claimants(spark, source).filter(is_regular_programme())
    sample_counts = dict(rows(sample_df.groupBy("week_end_date").count()))
    estimates = rows(plans.sample_weekly_estimates(spark, source))
    assert {week: count for week, count, *_ in estimates} == full_counts
    for week, count, sample_count, estimate, relative_error in estimates:
        assert sample_count == sample_counts.get(week, 0) and is_plausible_sample(
            sample_count, count
        )
        assert (estimate, relative_error) == (
            100 * sample_count,
            (100 * sample_count - count) / count,
        )


def test_sample_rates_scale_labor_force_by_sampling_fraction(spark):
    source = get_sample_data_dir("sf0.1")
    exact_rates = rows(plans.county_rate_map(spark, source))
    estimated_rates = rows(plans.sample_county_rates(spark, source))
    assert [row[:3] for row in estimated_rates] == [row[:3] for row in exact_rates]
    for (*_, labor_force, count, rate), exact_row in zip(estimated_rates, exact_rates):
        assert count != 0 and is_plausible_sample(count or 0, exact_row[3] or 0)
        if count is None or labor_force is None:
            assert rate == 0
        else:
            assert rate == (count / (labor_force / 100) if labor_force else None)


def test_approx_distinct_claimant_counts_are_within_five_percent(spark):
    source = get_sample_data_dir("sf0.1")
    month_expr = "strftime(week_end_date, '%Y-%m')"
    exact_rows = query_regular_claims(
        source,
        f"naics_maj_code_rv, coalesce({month_expr}, 'all'), count(*), count(DISTINCT ssn_id)",
        f"WHERE classified GROUP BY naics_maj_code_rv, ROLLUP ({month_expr})",
    )
    estimates = {
        row[:3]: row[3] for row in rows(plans.approx_industry_claimants(spark, source))
    }
    assert estimates.keys() == {row[:3] for row in exact_rows}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(3, 0.05 * row[3]) for row in exact_rows
    )


def test_approx_percentile_rank_error_is_within_one_percent(spark):
    source = get_sample_data_dir("sf0.1")
    clauses = "WHERE total_pay IS NOT NULL GROUP BY 1"
    pay_by_week = dict(
        query_regular_claims(
            source, "week_end_date, list_sort(list(total_pay))", clauses
        )
    )
    estimates = rows(plans.approx_pay_percentiles(spark, source))
    assert {week: count for week, count, *_ in estimates} == {
        w: len(p) for w, p in pay_by_week.items()
    }
    for week, count, *amounts in estimates:
        for quantile, amount in zip([0.1, 0.45, 0.5, 0.55, 0.9], amounts):
            min_rank = bisect_left(pay_by_week[week], amount) + 1
            max_rank = bisect_right(pay_by_week[week], amount)
            tolerance = count / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
