"""Stay and exit rates of entry cohorts, by week since entry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, struct

from claimspan import study
from claimspan.functions.recodes import cohort_label, education_label
from claimspan.operators import crosswalks
from claimspan.operators.cohorts import (
    compute_exit_curves,
    compute_exit_rates_at,
    assign_cohorts,
    filter_new_claims,
    compute_survival_curves,
)
from claimspan.operators.crosswalks import INDUSTRY, INDUSTRY_NAME, filter_to_level
from claimspan.operators.subgroups import DIMENSIONS, explode_dimensions
from claimspan.plans.inputs import read_entry_cohort
from claimspan.runtime import checkpoint
from claimspan.sources.csv_files import write_reports
from claimspan.sources.tables import (
    CLAIM_WEEKS,
    COUNTY_REGIONS,
    INDUSTRY_GROUPS,
    Source,
)
from claimspan.study import COHORTS, HOME_STATE_FIPS, SPRING_ENTRY_WEEKS

_CURVE_COLUMNS = [
    "week_number",
    "claimant_count",
    "cohort_start_pop",
    "stay_pct",
    "exit_pct",
]
_PRESENCE_COLUMNS = ["ssn_id", "week_end_date", "byr_start_week"]


def _format_curves(curves: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return curves.select(*group_cols, *_CURVE_COLUMNS).orderBy(
        *group_cols, "week_number"
    )


def cohort_exit_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS,
) -> DataFrame:
    """Write a cohort's stay and exit rates to CSV, statewide and by industry group."""
    claims = read_entry_cohort(spark, source, entry_weeks)
    crosswalk = INDUSTRY_GROUPS.read(spark, source)
    expanded = crosswalks.expand_state_and_industry(claims, crosswalk)
    curves = checkpoint(compute_exit_curves(expanded, ["level", INDUSTRY]))
    by_industry = crosswalks.attach_industry_name(
        filter_to_level(curves, "industry"), crosswalk
    )
    reports = {
        "state_exits": _format_curves(filter_to_level(curves, "state"), []),
        "industry_exits": _format_curves(by_industry, [INDUSTRY, INDUSTRY_NAME]),
    }
    write_reports(spark, output, reports)
    return curves


def regional_exit_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS,
    state: str = HOME_STATE_FIPS,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Write a cohort's stay and exit rates per region to CSV, overall and by education."""
    cohort = read_entry_cohort(spark, source, entry_weeks)
    claims = crosswalks.filter_to_regions(
        cohort, COUNTY_REGIONS.read(spark, source), state, regions
    )
    expanded = crosswalks.expand_total_and_detail(
        claims.withColumn("educ_recode", education_label()),
        "region",
        "education",
        "educ_recode",
    )
    group_cols = ["region", "educ_recode"]
    curves = checkpoint(compute_exit_curves(expanded, ["level", *group_cols]))
    reports = {
        "region_exits": _format_curves(filter_to_level(curves, "region"), ["region"]),
        "region_education_exits": _format_curves(
            filter_to_level(curves, "education"), group_cols
        ),
    }
    write_reports(spark, output, reports)
    return curves


def regional_subgroup_exits(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: Sequence[str] = tuple(DIMENSIONS),
    entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS,
    state: str = HOME_STATE_FIPS,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Compute a cohort's exit curves per region for each subgroup of the given dimensions."""
    cohort = read_entry_cohort(spark, source, entry_weeks)
    claims = crosswalks.filter_to_regions(
        cohort, COUNTY_REGIONS.read(spark, source), state, regions
    )
    with_industry = crosswalks.attach_industry(
        claims, INDUSTRY_GROUPS.read(spark, source)
    )
    subgroups = explode_dimensions(
        with_industry, dimensions, keep=["region", *_PRESENCE_COLUMNS]
    )
    return compute_exit_curves(subgroups, ["region", "dimension", "category"])


def cohort_population_by_region(
    spark: SparkSession,
    source: Source,
    *,
    cohorts: study.Cohorts = COHORTS,
    state: str = HOME_STATE_FIPS,
) -> DataFrame:
    """Count new claimants by region and entry cohort, to see which regions can be modelled."""
    claims = filter_new_claims(CLAIM_WEEKS.read(spark, source))
    return (
        crosswalks.attach_region(claims, COUNTY_REGIONS.read(spark, source), state)
        .groupBy("region", cohort_label(cohorts).alias("cohort"))
        .agg(count_distinct("ssn_id").alias("people"), count("*").alias("row_count"))
    )


def exit_curves_by_entry_week(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exit curves for every weekly entry cohort, to compare early and late entrants."""
    claims = filter_new_claims(CLAIM_WEEKS.read(spark, source)).filter(
        "byr_start_week IS NOT NULL"
    )
    return compute_exit_curves(claims, ["byr_start_week"])


def exit_curves_by_demographic(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: Sequence[str] = ("gender", "race", "age_band", "occupation"),
    entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS,
) -> DataFrame:
    """Compute a cohort's exit curves by demographic subgroup, each with its own denominator."""
    claims = read_entry_cohort(spark, source, entry_weeks)
    return compute_exit_curves(
        explode_dimensions(claims, dimensions, _PRESENCE_COLUMNS),
        ["dimension", "category"],
    )


def industry_exit_gaps(
    spark: SparkSession,
    source: Source,
    *,
    weeks: Sequence[int] = (study.HORIZON_WEEKS, study.BENEFIT_WEEKS),
    entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS,
) -> DataFrame:
    """Compare each industry's exit rate with the whole cohort's, at the given weeks since entry."""
    claims = read_entry_cohort(spark, source, entry_weeks)
    expanded = crosswalks.expand_state_and_industry(
        claims, INDUSTRY_GROUPS.read(spark, source)
    )
    rates = checkpoint(compute_exit_rates_at(expanded, weeks, ["level", INDUSTRY]))
    overall = filter_to_level(rates, "state").select(struct("*")).scalar()
    gaps = {f"gap_{w}": col(f"exit_pct_{w}") - overall[f"exit_pct_{w}"] for w in weeks}
    return filter_to_level(rates, "industry").withColumns(gaps)


def unbroken_stay_curve(
    spark: SparkSession,
    source: Source,
    *,
    cohorts: study.Cohorts = COHORTS,
    weeks: int = study.BENEFIT_WEEKS,
) -> DataFrame:
    """Compute each cohort's survival curve, treating the first missed claim week as the exit."""
    return compute_survival_curves(
        assign_cohorts(CLAIM_WEEKS.read(spark, source), cohorts), weeks=weeks
    )
