"""Jobs that export statistics from the secure environment, individually or as one package."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    try_divide,
)

from claimspan.functions.dates import week_number
from claimspan.functions.recodes import employer_size_band
from claimspan.operators import cross_section, disclosure
from claimspan.operators.charts import get_top_group_trends
from claimspan.operators.cohorts import compute_exit_curves
from claimspan.operators.cross_section import WEEK
from claimspan.operators.crosswalks import (
    INDUSTRY,
    filter_to_level,
    attach_industry,
    attach_region,
    filter_to_industries,
)
from claimspan.operators.disclosure import COUNT, suppress_small
from claimspan.operators.keys import union_by_name
from claimspan.operators.subgroups import NAMED_GROUPS, explode_dimensions
from claimspan.operators.wages import get_accepted_wages
from claimspan.plans.inputs import read_entry_cohort, read_regular_claims
from claimspan.plans.release.exports import Export, write_exports
from claimspan.plans.trends.peaks import (
    compute_peak_county_rates,
    count_by_state_and_industry,
)
from claimspan.runtime import checkpoint, run_concurrently
from claimspan.sources.tables import COUNTY_REGIONS, INDUSTRY_GROUPS, WAGE_FEED, Source
from claimspan.study import (
    BASE_YEAR,
    HOME_STATE_FIPS,
    MIN_CELL_SIZE,
    SPRING_ENTRY_WEEKS,
    TREND_START,
)

QUARTILES = {"fuzzy_q1": 0.25, "fuzzy_med": 0.5, "fuzzy_q3": 0.75}
# A fuzzy percentile within this tolerance of the true percentile discloses it.
PERCENTILE_TOLERANCE = 0.001


def _build_count_export(
    name: str,
    counts: DataFrame,
    labels: Sequence[str],
    min_people: int,
    get_members: Callable[[], DataFrame],
) -> Export:
    releasable = checkpoint(suppress_small(counts.dropna(subset=INDUSTRY), min_people))
    support = releasable.select(*labels, COUNT)
    return Export(
        name, releasable, labels, [COUNT], [COUNT], support, members=get_members
    )


def _build_industry_exports(
    spark: SparkSession, source: Source, since: date, min_people: int
) -> list[Export]:
    counts = count_by_state_and_industry(spark, source, since)
    state_counts = filter_to_level(counts, "state")
    industry_counts = filter_to_level(counts, "industry")
    is_peak = col(WEEK) == cross_section.peak_week(state_counts)
    peak_counts = industry_counts.filter(is_peak)
    top_industries = get_top_group_trends(
        industry_counts, cross_section.peak_weeks(state_counts), INDUSTRY
    )
    trends = cross_section.filter_complete_weeks(top_industries, among=state_counts)

    def get_members() -> DataFrame:
        claims = read_regular_claims(spark, source, since)
        return filter_to_industries(claims, INDUSTRY_GROUPS.read(spark, source))

    def get_peak_members() -> DataFrame:
        return get_members().filter(is_peak)

    return [
        _build_count_export(
            "industry_counts", peak_counts, [INDUSTRY], min_people, get_peak_members
        ),
        _build_count_export(
            "industry_trends", trends, [INDUSTRY, WEEK], min_people, get_members
        ),
    ]


def _build_fuzzy_median_export(
    spark: SparkSession, source: Source, since: date, min_people: int
) -> Export:
    claims = read_regular_claims(spark, source, since)
    medians = disclosure.compute_fuzzy_percentiles(
        claims, "total_pay", {"fuzzy_med": 0.5}, [WEEK]
    )
    releasable = checkpoint(
        suppress_small(medians, min_people, count="units").select(
            WEEK,
            "fuzzy_med",
            col("units").alias("number_individuals"),
            (col("fuzzy_med_gap") <= PERCENTILE_TOLERANCE).alias("equals_true_median"),
        )
    )
    return Export(
        "fuzzy_median",
        releasable,
        labels=[WEEK],
        values=["fuzzy_med"],
        counts=["number_individuals"],
        support=releasable.drop("fuzzy_med"),
        members=lambda: claims.dropna(subset="total_pay"),
    )


def _build_exit_rate_export(
    spark: SparkSession, source: Source, entry_weeks: Sequence[date], min_people: int
) -> Export:
    cohort = read_entry_cohort(spark, source, entry_weeks)
    releasable = checkpoint(
        disclosure.filter_safe_proportions(compute_exit_curves(cohort), min_people)
    )
    first_and_current_week = explode(array(lit(1), week_number()))
    return Export(
        "exit_rates",
        releasable,
        labels=["week_number"],
        values=["exit_pct"],
        counts=[COUNT, "cohort_start_pop"],
        counts_or_zero=["total_exits"],
        support=releasable.select(
            "week_number", COUNT, "total_exits", "cohort_start_pop"
        ),
        members=lambda: cohort.withColumn("week_number", first_and_current_week),
    )


def _build_county_rate_export(
    spark: SparkSession, source: Source, since: date, year: int, min_people: int
) -> Export:
    # Maps default the rate to 0 when the labour force is unknown, but exports need the true rate.
    true_rate = try_divide(COUNT, f"labor_force_{year}")
    counties = checkpoint(compute_peak_county_rates(spark, source, since, year))
    rates = counties.withColumn("claimant_rate", true_rate).drop("peak_week")

    def get_members() -> DataFrame:
        peak_week = counties.agg(F.max("peak_week")).scalar()
        return read_regular_claims(spark, source, since).filter(col(WEEK) == peak_week)

    return Export(
        "county_rates",
        disclosure.mask_small_cells(rates, ["claimant_rate"], min_people),
        labels=["county_fips_code"],
        values=["claimant_rate"],
        counts=[COUNT],
        support=rates,
        members=get_members,
    )


def package_exports(
    spark: SparkSession,
    source: Source,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
    entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS,
    year: int = BASE_YEAR,
) -> list[Export]:
    """Build the exports for the weekly request concurrently, without writing them."""
    industry_exports, *other_exports = run_concurrently(
        spark,
        [
            lambda: _build_industry_exports(spark, source, since, min_people),
            lambda: _build_fuzzy_median_export(spark, source, since, min_people),
            lambda: _build_exit_rate_export(spark, source, entry_weeks, min_people),
            lambda: _build_county_rate_export(spark, source, since, year, min_people),
        ],
    )
    return industry_exports + other_exports


def get_released_numbers(exports: Sequence[Export]) -> DataFrame:
    """Return one row per released value in the exports, with its underlying person count."""
    value_dfs = [
        export.rows.select(
            *export.cell(),
            col(export.values[0]).cast("double").alias("value"),
            col(export.counts[0]).alias("people"),
        )
        for export in exports
    ]
    return union_by_name(value_dfs).dropna(subset="value")


def release_package(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
    entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Build and write the export request: counts, fuzzy medians, exit rates and county rates.

    Returns one row per released value, with its underlying person count.
    """
    exports = package_exports(spark, source, min_people, since, entry_weeks, year)
    write_exports(spark, output, exports, min_people)
    return get_released_numbers(exports)


def grouped_pay_release(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    dimensions: Sequence[str] = ("industry", "region"),
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
    state: str = HOME_STATE_FIPS,
) -> DataFrame:
    """Export fuzzy quartiles of weekly pay for each dimension, pooled across all weeks.

    ``dimensions`` accepts ``region`` and any subgroup dimension. The minimum cell size applies to
    distinct people, not person-weeks.
    """
    claims = read_regular_claims(spark, source, since).dropna(subset="total_pay")
    if "industry" in dimensions:
        claims = attach_industry(claims, INDUSTRY_GROUPS.read(spark, source))
    if "region" in dimensions:
        claims = attach_region(claims, COUNTY_REGIONS.read(spark, source), state)
    payments = explode_dimensions(
        claims, dimensions, ["ssn_id", "total_pay"], NAMED_GROUPS
    )
    group_cols = ["dimension", "category"]
    count_col = "number_individuals"
    quartiles, person_counts = run_concurrently(
        spark,
        [
            lambda: disclosure.compute_fuzzy_percentiles(
                payments, "total_pay", QUARTILES, group_cols
            ),
            lambda: checkpoint(
                payments.groupBy(*group_cols).agg(
                    count_distinct("ssn_id").alias(count_col)
                )
            ),
        ],
    )
    min_gap = least(*(f"{name}_gap" for name in QUARTILES))
    group_stats = checkpoint(
        quartiles.join(person_counts, group_cols).select(
            *group_cols,
            col("units").alias("person_weeks"),
            count_col,
            *QUARTILES,
            (min_gap <= PERCENTILE_TOLERANCE).alias("equals_true_quartile"),
        )
    )

    def build_export(dimension: str) -> Export:
        stats = group_stats.filter(col("dimension") == dimension).drop("dimension")
        releasable = suppress_small(stats, min_people, count_col)
        support = stats.drop(*QUARTILES)
        return Export(
            f"pay_by_{dimension}",
            releasable,
            ["category"],
            [*QUARTILES],
            [count_col],
            support,
        )

    write_exports(
        spark, output, [build_export(dimension) for dimension in dimensions], min_people
    )
    return suppress_small(group_stats, min_people, count_col)


def fuzzy_median_pay(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
) -> DataFrame:
    """Export weekly fuzzy median pay, which may be released in place of the true median."""
    export = _build_fuzzy_median_export(spark, source, since, min_people)
    write_exports(spark, output, [export], min_people)
    return export.rows


def masked_county_rates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Export each county's peak-week claimant rate, masking cells below the minimum size."""
    public_cols = ["county_fips_code", f"labor_force_{year}", "masked"]
    export = replace(
        _build_county_rate_export(spark, source, since, year, min_people),
        labels=public_cols,
        values=[COUNT, "claimant_rate"],
    )
    write_exports(spark, output, [export], min_people)
    return export.rows.select(*export.labels, *export.values)


def employer_payroll_release(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_employers: int = MIN_CELL_SIZE,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Export fuzzy median payrolls by quarter and size band, suppressing on employer count."""
    wages = get_accepted_wages(WAGE_FEED.read(spark, source), year).dropna(
        subset="wage"
    )
    payrolls = wages.groupBy("quarter", "empr_no").agg(
        F.sum("wage").alias("payroll"),
        employer_size_band(count("*")).alias("size_band"),
    )
    group_cols = ["quarter", "size_band"]
    medians = disclosure.compute_fuzzy_percentiles(
        payrolls, "payroll", {"fuzzy_payroll": 0.5}, group_cols
    )
    medians = checkpoint(
        medians.selectExpr(*group_cols, "units AS employer_count", "fuzzy_payroll")
    )
    export = Export(
        "employer_payroll",
        suppress_small(medians, min_employers, count="employer_count"),
        labels=group_cols,
        values=["fuzzy_payroll"],
        counts=["employer_count"],
        support=medians.drop("fuzzy_payroll"),
    )
    write_exports(spark, output, [export], min_employers)
    return export.rows
