"""Data tables for charts and maps. Rendering is left to an external plotting tool."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimspan import study
from claimspan.functions.dates import recurs_from
from claimspan.functions.labels import count_label, week_label
from claimspan.operators import cross_section, crosswalks
from claimspan.operators.charts import (
    build_chart_points,
    get_top_group_attrition,
    get_top_group_trends,
)
from claimspan.operators.cohorts import compute_exit_curves
from claimspan.operators.cross_section import WEEK
from claimspan.operators.crosswalks import INDUSTRY, INDUSTRY_NAME, attach_outline
from claimspan.operators.keys import union_by_name
from claimspan.operators.subgroups import NAMED_GROUPS, explode_dimensions
from claimspan.plans.cohorts.exits import cohort_exit_report, regional_exit_report
from claimspan.plans.inputs import read_entry_cohort, read_regular_claims
from claimspan.plans.trends.peaks import compute_peak_county_rates
from claimspan.plans.trends.reports import (
    cross_section_report,
    regional_cross_section_report,
)
from claimspan.runtime import (
    checkpoint,
    checkpoint_concurrently,
    new_folder,
    run_concurrently,
)
from claimspan.sources.csv_files import REPORT_NULL, read_report, write_reports
from claimspan.sources.tables import (
    COUNTY_AREAS,
    COUNTY_REGIONS,
    INDUSTRY_GROUPS,
    Source,
)

SUBGROUP_KEY = ["region", "dimension", "category"]


def _string_columns_ddl(columns: Sequence[str]) -> str:
    return "".join(f"{column} string, " for column in columns)


def _read_counts(
    spark: SparkSession, path: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    return read_report(
        spark,
        path,
        f"{WEEK} date, {_string_columns_ddl(group_cols)}claimant_count bigint",
    )


def _read_curves(
    spark: SparkSession, path: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    measures_ddl = "claimant_count bigint, cohort_start_pop bigint, stay_pct double, exit_pct double"
    return read_report(
        spark, path, f"{_string_columns_ddl(group_cols)}week_number int, {measures_ddl}"
    )


def _save_charts(
    spark: SparkSession, output: str, charts: dict[str, DataFrame]
) -> DataFrame:
    """Write one table per chart, then read them back and union them with a ``chart`` column."""
    write_reports(
        spark, output, {f"charts/{name}": points for name, points in charts.items()}
    )
    return union_by_name(
        [
            read_report(spark, f"{output}/charts/{name}", points.schema).withColumn(
                "chart", lit(name)
            )
            for name, points in charts.items()
        ]
    )


def chart_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    reports: str | None = None,
) -> DataFrame:
    """Build trend, top-five bar and attrition chart tables from saved counts and exit curves.

    ``reports`` is the output directory of ``cross_section_report`` and ``cohort_exit_report``.
    If omitted, both jobs are run first.
    """
    output = output or new_folder(spark, "charts")
    if reports is None:
        reports = output
        jobs = [cross_section_report, cohort_exit_report]
        run_concurrently(
            spark, [lambda job=job: job(spark, source, reports) for job in jobs]
        )
    industry_cols = [INDUSTRY, INDUSTRY_NAME]
    points = build_chart_points(
        _read_counts(spark, f"{reports}/state_counts"),
        _read_counts(spark, f"{reports}/industry_counts", industry_cols),
        _read_curves(spark, f"{reports}/state_exits"),
        _read_curves(spark, f"{reports}/industry_exits", industry_cols),
        group=INDUSTRY,
        rank="industry_rank",
    )
    charts = {
        "state_trend": points.trend,
        "peak_bars": points.peak_bars,
        "industry_trends": points.group_trends,
        "state_attrition": points.attrition,
        "industry_attrition": points.group_attrition,
    }
    return _save_charts(spark, output, charts).select(
        "chart", INDUSTRY, WEEK, "week_number", "industry_rank", "value"
    )


def regional_chart_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    reports: str | None = None,
) -> DataFrame:
    """Build the five ``chart_tables`` charts per region, with education groups as the series.

    Each region uses its own peak week. ``reports`` is the output directory of the two regional
    report jobs. If omitted, both jobs are run first.
    """
    output = output or new_folder(spark, "charts")
    if reports is None:
        reports = output
        jobs = [regional_cross_section_report, regional_exit_report]
        run_concurrently(
            spark, [lambda job=job: job(spark, source, reports) for job in jobs]
        )
    subgroup_cols = ["region", "educ_recode"]
    points = build_chart_points(
        _read_counts(spark, f"{reports}/region_counts", ["region"]),
        _read_counts(spark, f"{reports}/region_education_counts", subgroup_cols),
        _read_curves(spark, f"{reports}/region_exits", ["region"]),
        _read_curves(spark, f"{reports}/region_education_exits", subgroup_cols),
        group="educ_recode",
        rank="education_rank",
        by=["region"],
    )
    charts = {
        "region_trend": points.trend,
        "region_peak_bars": points.peak_bars,
        "education_trends": points.group_trends,
        "region_attrition": points.attrition,
        "education_attrition": points.group_attrition,
    }
    return _save_charts(spark, output, charts).select(
        "chart", *subgroup_cols, WEEK, "week_number", "education_rank", "value"
    )


def _build_subgroup_reports(
    regular_claims: DataFrame, cohort: DataFrame, dimensions: Sequence[str]
) -> dict[str, DataFrame]:
    """Compute counts, pay and exit curves per region and subgroup in one pass over each input."""
    rules = {**NAMED_GROUPS, "everyone": lambda: lit("")}
    levels = ["everyone", *dimensions]
    exploded_claims = explode_dimensions(
        regular_claims, levels, ["region", WEEK, "total_pay"], rules
    )
    exploded_cohort = explode_dimensions(
        cohort, levels, ["region", WEEK, "ssn_id", "byr_start_week"], rules
    )
    weekly, curves = checkpoint_concurrently(
        cross_section.aggregate_weekly_counts_and_pay(exploded_claims, SUBGROUP_KEY),
        compute_exit_curves(exploded_cohort, SUBGROUP_KEY),
    )
    measures = {
        "counts": weekly.drop("avg_total_pay"),
        "pay": weekly.drop("claimant_count"),
        "exits": curves,
    }
    reports = {}
    for name, df in measures.items():
        reports[f"region_{name}"] = df.filter("dimension = 'everyone'").drop(
            *SUBGROUP_KEY[1:]
        )
        reports[f"subgroup_{name}"] = df.filter("dimension <> 'everyone'")
    return {name: df.orderBy(*df.columns) for name, df in reports.items()}


def _build_subgroup_charts(spark: SparkSession, reports: str) -> dict[str, DataFrame]:
    """Build top-five chart tables for each region and dimension using only the saved reports."""
    group_cols = SUBGROUP_KEY[:2]
    pay_schema = f"{WEEK} date, {_string_columns_ddl(SUBGROUP_KEY)}avg_total_pay double"
    totals = _restore_na_codes(
        _read_counts(spark, f"{reports}/region_counts", ["region"])
    )
    counts = _restore_na_codes(
        _read_counts(spark, f"{reports}/subgroup_counts", SUBGROUP_KEY)
    )
    pay = _restore_na_codes(read_report(spark, f"{reports}/subgroup_pay", pay_schema))
    curves = _restore_na_codes(
        _read_curves(spark, f"{reports}/subgroup_exits", SUBGROUP_KEY)
    )

    region_dimensions = counts.select(group_cols).distinct()
    peaks = cross_section.peak_weeks(totals, ["region"]).join(
        region_dimensions, "region"
    )
    weekly = counts.join(pay, [WEEK, *SUBGROUP_KEY])
    top_groups = checkpoint(
        get_top_group_trends(weekly, peaks, "category", by=group_cols)
    )
    trends = cross_section.filter_complete_weeks(top_groups, among=totals)
    attrition = get_top_group_attrition(curves, "category", by=group_cols)
    series_exprs = [*SUBGROUP_KEY, "group_rank AS category_rank"]
    count_exprs = [*series_exprs, WEEK, "double(claimant_count) AS value"]
    return {
        "peak_bars": top_groups.filter(f"{WEEK} = peak_week").selectExpr(*count_exprs),
        "count_trends": trends.selectExpr(*count_exprs),
        "pay_trends": trends.selectExpr(*series_exprs, WEEK, "avg_total_pay AS value"),
        "attrition": attrition.selectExpr(
            *series_exprs, "week_number", "stay_pct AS value"
        ),
    }


def _restore_na_codes(df: DataFrame) -> DataFrame:
    """Restore literal NA codes parsed as null. Only valid for files with no true null strings."""
    return df.fillna(REPORT_NULL)


def regional_subgroup_charts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    dimensions: Sequence[str] = (
        "gender",
        "race",
        "age_band",
        "occupation",
        "industry",
    ),
    regions: Sequence[str] = (),
    since: date = study.TREND_START,
    entry_weeks: Sequence[date] = study.SPRING_ENTRY_WEEKS,
    state: str = study.HOME_STATE_FIPS,
) -> DataFrame:
    """Write regional counts, pay and exit curves by dimension, plus top-five chart tables."""
    output = output or new_folder(spark, "charts")
    county_regions = COUNTY_REGIONS.read(spark, source)
    industry_groups = INDUSTRY_GROUPS.read(spark, source)

    def filter_and_enrich(claims: DataFrame) -> DataFrame:
        regional_claims = crosswalks.filter_to_regions(
            claims, county_regions, state, regions
        )
        return crosswalks.attach_industry(regional_claims, industry_groups)

    regular_claims = filter_and_enrich(read_regular_claims(spark, source, since))
    cohort = filter_and_enrich(read_entry_cohort(spark, source, entry_weeks))
    write_reports(
        spark, output, _build_subgroup_reports(regular_claims, cohort, dimensions)
    )
    points = _restore_na_codes(
        _save_charts(spark, output, _build_subgroup_charts(spark, output))
    )
    return points.select(
        "chart", *SUBGROUP_KEY, WEEK, "week_number", "category_rank", "value"
    )


def annotated_claimant_trend(
    spark: SparkSession,
    source: Source,
    *,
    since: date = study.TREND_START,
    policy_week: date = study.POLICY_WEEK,
    first_tick: date = study.FIRST_TICK_DATE,
) -> DataFrame:
    """Return the statewide trend for complete weeks, with policy and peak flags and axis labels."""
    counts = checkpoint(
        cross_section.count_weekly_claimants(read_regular_claims(spark, source, since))
    )
    trend = cross_section.filter_complete_weeks(counts)
    return trend.withColumns(
        {
            "is_policy_week": col(WEEK) == policy_week,
            "is_peak": col(WEEK) == cross_section.peak_week(trend),
            "is_tick": recurs_from(WEEK, first_tick, study.TICK_INTERVAL_DAYS),
            "week_label": week_label(WEEK),
            "count_label": count_label("claimant_count"),
        }
    )


def county_rate_map(
    spark: SparkSession,
    source: Source,
    *,
    since: date = study.TREND_START,
    year: int = study.BASE_YEAR,
    state: str = study.HOME_STATE_FIPS,
) -> DataFrame:
    """Return peak-week claimants as a share of each county's labour force, with map boundaries."""
    rates = compute_peak_county_rates(spark, source, since, year).select(
        "county_fips_code",
        "peak_week",
        f"labor_force_{year}",
        "claimant_count",
        "claimant_rate",
    )
    return attach_outline(rates, COUNTY_AREAS.read(spark, source), state)
