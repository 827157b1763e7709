"""Disclosure-controlled tables, with small cells suppressed, merged or coarsened."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspan.functions.recodes import or_unknown
from claimspan.operators import disclosure, histograms
from claimspan.operators.cohorts import compute_exit_curves
from claimspan.operators.cross_section import (
    WEEK,
    filter_complete_weeks,
    count_weekly_claimants,
)
from claimspan.operators.crosswalks import (
    INDUSTRY,
    filter_to_industries,
    filter_to_regions,
)
from claimspan.operators.disclosure import COUNT
from claimspan.operators.evaluation import SCORE
from claimspan.operators.wages import (
    get_accepted_wages,
    wages_column,
    sum_wages_per_person,
)
from claimspan.plans.inputs import read_entry_cohort, read_regular_claims
from claimspan.runtime import checkpoint
from claimspan.sources.tables import (
    COUNTY_REGIONS,
    HOLDOUT_SCORES,
    INDUSTRY_GROUPS,
    WAGE_FEED,
    Source,
)
from claimspan.study import (
    BASE_YEAR,
    HOME_STATE_FIPS,
    MIN_CELL_SIZE,
    SPRING_ENTRY_WEEKS,
    TREND_START,
)


def safe_exit_rates(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS,
) -> DataFrame:
    """Return cumulative cohort exit rates by industry and week that pass the disclosure rules."""
    cohort = read_entry_cohort(spark, source, entry_weeks)
    claims = filter_to_industries(cohort, INDUSTRY_GROUPS.read(spark, source))
    return disclosure.filter_safe_proportions(
        compute_exit_curves(claims, [INDUSTRY]), min_people
    )


def biweekly_exit_rates(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS,
    period_weeks: int = 2,
) -> DataFrame:
    """Compute multi-week industry exit rates, for use when weekly rates fail disclosure rules."""
    cohort = read_entry_cohort(spark, source, entry_weeks)
    claims = filter_to_industries(cohort, INDUSTRY_GROUPS.read(spark, source))
    curves = compute_exit_curves(
        claims, [INDUSTRY], period_weeks, period="period_number"
    )
    return disclosure.filter_safe_proportions(curves, min_people).selectExpr(
        INDUSTRY,
        "period_number",
        COUNT,
        "cohort_start_pop",
        "total_exits",
        "total_exits / cohort_start_pop AS exit_pct",
    )


def suppress_small_cells(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
) -> DataFrame:
    """Count weekly claimants by NAICS code, dropping cells below the minimum size."""
    counts = count_weekly_claimants(
        read_regular_claims(spark, source, since), ["naics_code"]
    )
    return disclosure.suppress_small(counts, min_people)


def secondary_suppression(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
) -> DataFrame:
    """Return weekly industry counts and totals, suppressing a second cell if only one is small."""
    claims = read_regular_claims(spark, source, since)
    industry_groups = INDUSTRY_GROUPS.read(spark, source)
    counts = count_weekly_claimants(
        filter_to_industries(claims, industry_groups), [INDUSTRY]
    )
    protected = disclosure.suppress_with_total(counts, [WEEK], INDUSTRY, min_people)
    return protected.withColumnRenamed("total", "week_total")


def count_by_region_and_industry(
    spark: SparkSession, source: Source, since: date, state: str
) -> DataFrame:
    """Count weekly claimants by region and industry, without suppression."""
    claims = read_regular_claims(spark, source, since)
    industry_groups = INDUSTRY_GROUPS.read(spark, source)
    enriched = filter_to_regions(
        filter_to_industries(claims, industry_groups),
        COUNTY_REGIONS.read(spark, source),
        state,
    )
    return count_weekly_claimants(enriched, ["region", INDUSTRY])


def two_way_suppression(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
    state: str = HOME_STATE_FIPS,
) -> DataFrame:
    """Return weekly region-by-industry counts where no single margin reveals a suppressed cell."""
    counts = count_by_region_and_industry(spark, source, since, state)
    protected = disclosure.suppress_with_margins(
        counts, [WEEK], "region", INDUSTRY, min_people
    )
    return protected.select(WEEK, "region", INDUSTRY, "hidden_round", COUNT)


def combine_small_groups(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
) -> DataFrame:
    """Merge each county's small occupation groups into one instead of suppressing them."""
    claims = (
        read_regular_claims(spark, source, since)
        .filter("county_fips_code IS NOT NULL")
        .withColumn("occupation_group", or_unknown("occupation_major_code"))
    )
    groups = disclosure.combine_small_categories(
        claims, ["county_fips_code"], "occupation_group", min_people
    )
    return disclosure.mask_small_cells(groups, min_units=min_people).drop("masked")


def fuzzy_wage_quartiles(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    year: int = BASE_YEAR,
) -> DataFrame:
    """Compute fuzzy quartiles of per-person earnings for each quarter."""
    wages = get_accepted_wages(WAGE_FEED.read(spark, source), year)
    earnings = wages.groupBy("quarter", "ssn").agg(F.sum("wage").alias("earnings"))
    probabilities = {"fuzzy_q1": 0.25, "fuzzy_med": 0.5, "fuzzy_q3": 0.75}
    quartiles = disclosure.compute_fuzzy_percentiles(
        earnings, "earnings", probabilities, ["quarter"]
    )
    return disclosure.suppress_small(quartiles, min_people, count="units").selectExpr(
        "quarter", "units AS number_individuals", *probabilities
    )


def release_check(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    since: date = TREND_START,
) -> DataFrame:
    """Check whether every point on each county's weekly trend line meets the minimum cell size."""
    claims = read_regular_claims(spark, source, since)
    points = filter_complete_weeks(
        checkpoint(count_weekly_claimants(claims, ["county_fips_code"]))
    )
    audit = disclosure.audit_plot_lines(points, ["county_fips_code"], WEEK, min_people)
    return audit.withColumnRenamed("first_failing", "first_failing_week")


def safe_score_histogram(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    bins: int = 50,
) -> DataFrame:
    """Build a score histogram for each model, masking bins below the minimum cell size."""
    scores = HOLDOUT_SCORES.read(spark, source)
    histogram = histograms.score_histogram(scores, SCORE, bins, ["model"], min_people)
    return histogram.withColumnRenamed("masked", "suppressed")


def merged_wage_histogram(
    spark: SparkSession,
    source: Source,
    *,
    min_people: int = MIN_CELL_SIZE,
    year: int = BASE_YEAR,
    bin_width: int = 1000,
) -> DataFrame:
    """Build an annual wage histogram, merging sparse bins until all meet the minimum cell size."""
    totals = sum_wages_per_person(
        get_accepted_wages(WAGE_FEED.read(spark, source), year), "ssn", year
    )
    return histograms.merge_sparse_bins(
        totals, wages_column(year), bin_width, min_people
    )
