"""Weekly claimant counts and pay reports for regular claims."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from claimspan.functions.dates import age_at_entry
from claimspan.functions.recodes import (
    DEMOGRAPHIC_CODES,
    age_band,
    education_label,
    industry_prefix,
    is_classified,
)
from claimspan.operators import cross_section, crosswalks
from claimspan.operators.charts import get_top_group_trends
from claimspan.operators.cross_section import (
    WEEK,
    regular_claims,
    aggregate_weekly_counts_and_pay,
)
from claimspan.operators.crosswalks import INDUSTRY, INDUSTRY_NAME, filter_to_level
from claimspan.operators.percentiles import compute_exact_percentiles
from claimspan.operators.subgroups import DIMENSIONS, explode_dimensions
from claimspan.plans.inputs import read_regular_claims
from claimspan.runtime import checkpoint, run_concurrently
from claimspan.sources.csv_files import write_reports
from claimspan.sources.database import JdbcConnection, read_sql_table
from claimspan.sources.tables import (
    CLAIM_WEEKS,
    COUNTY_REGIONS,
    INDUSTRY_GROUPS,
    Source,
)
from claimspan.study import HOME_STATE_FIPS, TREND_START

PAY_REPORT_INDUSTRIES = 3


def _compute_with_grain_check(
    claims: DataFrame, group_cols: Sequence[str], report: DataFrame
) -> DataFrame:
    """Checkpoint ``report`` while validating that ``claims`` does not double-count claimants."""
    actions = [
        lambda: checkpoint(report),
        lambda: cross_section.check_grain(claims, group_cols),
    ]
    return run_concurrently(claims.sparkSession, actions)[0]


def _select_series(
    report: DataFrame, group_cols: Sequence[str], metric_col: str
) -> DataFrame:
    return report.select(WEEK, *group_cols, metric_col).orderBy(WEEK, *group_cols)


def cross_section_extract(
    spark: SparkSession,
    source: Source,
    *,
    table: str | None = None,
    connection: JdbcConnection | None = None,
    view: str = "regular_claims",
    since: date = TREND_START,
    state: str = HOME_STATE_FIPS,
) -> DataFrame:
    """Extract regular-programme claims with their region and register them as a temp view.

    Claims are read from the source folder, from ``table`` in the Spark catalog, or from ``table``
    over the JDBC ``connection``. Filters and projections are pushed down to the source.
    """
    if table or connection:
        panel = read_sql_table(spark, table or CLAIM_WEEKS.name, connection)
    else:
        panel = CLAIM_WEEKS.read(spark, source)
    required_cols = [
        "ssn_id",
        WEEK,
        "byr_start_week",
        "sub_program_type",
        "program_type",
        "claim_type",
        "birth_date",
        *DEMOGRAPHIC_CODES,
        "education",
        "county_fips_code",
        "naics_code",
        "occupation_major_code",
        "total_pay",
    ]
    # The analysis table is also a valid source, and already uses the shorter column name.
    panel = panel.withColumnRenamed("occupation_code", "occupation_major_code")
    claims = (
        regular_claims(panel, since)
        .selectExpr(
            *(
                f"CAST({name} AS {CLAIM_WEEKS.columns[name]}) AS {name}"
                for name in required_cols
            )
        )
        .withColumnRenamed("occupation_major_code", "occupation_code")
    )
    extract = crosswalks.attach_region(
        claims, COUNTY_REGIONS.read(spark, source), state
    )
    extract.createOrReplaceTempView(view)
    return extract


def cross_section_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    since: date = TREND_START,
) -> DataFrame:
    """Write weekly claimant counts and mean pay, statewide and by industry group, as four CSVs."""
    claims = read_regular_claims(spark, source, since)
    industry_groups = INDUSTRY_GROUPS.read(spark, source)
    expanded_df = crosswalks.expand_state_and_industry(claims, industry_groups)
    report = _compute_with_grain_check(
        claims, [], aggregate_weekly_counts_and_pay(expanded_df, ["level", INDUSTRY])
    )

    state_df = filter_to_level(report, "state")
    industry_df = crosswalks.attach_industry_name(
        filter_to_level(report, "industry"), industry_groups
    )
    peak_weeks = cross_section.peak_weeks(state_df)
    top_industries_df = get_top_group_trends(
        industry_df, peak_weeks, INDUSTRY, PAY_REPORT_INDUSTRIES
    )
    csv_reports = {
        "state_counts": _select_series(state_df, [], "claimant_count"),
        "state_pay": _select_series(state_df, [], "avg_total_pay"),
        "industry_counts": _select_series(
            industry_df, [INDUSTRY, INDUSTRY_NAME], "claimant_count"
        ),
        "top_industry_pay": _select_series(
            top_industries_df, [INDUSTRY, INDUSTRY_NAME], "avg_total_pay"
        ),
    }
    write_reports(spark, output, csv_reports)
    return report.select("level", WEEK, INDUSTRY, "claimant_count", "avg_total_pay")


def regional_cross_section_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    since: date = TREND_START,
    state: str = HOME_STATE_FIPS,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Write weekly claimant counts and mean pay per region, overall and by education, as CSVs."""
    regular_claims = read_regular_claims(spark, source, since).withColumn(
        "educ_recode", education_label()
    )
    claims = crosswalks.filter_to_regions(
        regular_claims, COUNTY_REGIONS.read(spark, source), state, regions
    )
    expanded_df = crosswalks.expand_total_and_detail(
        claims, "region", "education", "educ_recode"
    )
    counts = aggregate_weekly_counts_and_pay(
        expanded_df, ["level", "region", "educ_recode"]
    )
    report = _compute_with_grain_check(claims, ["region"], counts)

    region_df = filter_to_level(report, "region")
    education_df = filter_to_level(report, "education")
    csv_reports = {
        "region_counts": _select_series(region_df, ["region"], "claimant_count"),
        "region_pay": _select_series(region_df, ["region"], "avg_total_pay"),
        "region_education_counts": _select_series(
            education_df, ["region", "educ_recode"], "claimant_count"
        ),
        "region_education_pay": _select_series(
            education_df, ["region", "educ_recode"], "avg_total_pay"
        ),
    }
    write_reports(spark, output, csv_reports)
    return report.select(
        "level", "region", WEEK, "educ_recode", "claimant_count", "avg_total_pay"
    )


def regional_subgroup_counts(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: Sequence[str] = tuple(DIMENSIONS),
    since: date = TREND_START,
    state: str = HOME_STATE_FIPS,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Return weekly claimant counts and mean pay per region and subgroup of ``dimensions``."""
    regular_claims = read_regular_claims(spark, source, since)
    claims = crosswalks.filter_to_regions(
        regular_claims, COUNTY_REGIONS.read(spark, source), state, regions
    )
    claims_with_industry = crosswalks.attach_industry(
        claims, INDUSTRY_GROUPS.read(spark, source)
    )
    subgroups = explode_dimensions(
        claims_with_industry, dimensions, keep=["region", WEEK, "total_pay"]
    )
    return aggregate_weekly_counts_and_pay(
        subgroups, ["region", "dimension", "category"]
    )


def industry_code_frequencies(
    spark: SparkSession, source: Source, *, since: date = TREND_START
) -> DataFrame:
    """Tabulate two-digit industry codes to show which are excluded or unknown before grouping."""
    claims_with_naics = read_regular_claims(spark, source, since).dropna(
        subset="naics_code"
    )
    sector_counts = (
        claims_with_naics.groupBy("naics_code", "ssn_id")
        .count()
        .groupBy(
            industry_prefix().alias("naics_maj_code"),
            is_classified().alias("classified"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("ssn_id").alias("person_count"),
            count_distinct("naics_code").alias("detailed_codes"),
        )
    )
    known_codes = INDUSTRY_GROUPS.read(spark, source).selectExpr(
        "naics_maj_code", "true AS listed"
    )
    return sector_counts.join(known_codes, "naics_maj_code", "left").selectExpr(
        "naics_maj_code",
        "CASE WHEN NOT classified THEN 'excluded' WHEN listed THEN 'listed' ELSE 'unlisted' END"
        " AS status",
        "row_count",
        "person_count",
        "detailed_codes",
    )


def weekly_age_band_counts(
    spark: SparkSession, source: Source, *, since: date = TREND_START
) -> DataFrame:
    """Return weekly claimant counts and mean pay by age at entry, excluding implausible ages."""
    claims = read_regular_claims(spark, source, since).withColumn("age", age_at_entry())
    claims_with_age_band = claims.withColumn("age_band", age_band(col("age")))
    return aggregate_weekly_counts_and_pay(claims_with_age_band, ["age_band"]).dropna(
        subset="age_band"
    )


def weekly_demographic_profile(
    spark: SparkSession, source: Source, *, since: date = TREND_START
) -> DataFrame:
    """Return weekly counts, shares and mean pay by gender, race, ethnicity and disability."""
    claims = read_regular_claims(spark, source, since)
    subgroups = explode_dimensions(
        claims, list(DEMOGRAPHIC_CODES), keep=[WEEK, "total_pay"]
    )
    total_claimants = F.sum("claimant_count").over(
        Window.partitionBy(WEEK, "dimension")
    )
    return aggregate_weekly_counts_and_pay(subgroups, ["dimension", "category"]).select(
        WEEK,
        "dimension",
        "category",
        "claimant_count",
        (col("claimant_count") / total_claimants).alias("share"),
        "avg_total_pay",
    )


def weekly_pay_quartiles(
    spark: SparkSession, source: Source, *, since: date = TREND_START
) -> DataFrame:
    """Return the exact median and quartiles of pay per week. For internal use; not for release."""
    claims = read_regular_claims(spark, source, since)
    quartiles = {"q1_pay": 0.25, "median_pay": 0.5, "q3_pay": 0.75}
    return compute_exact_percentiles(
        claims, "total_pay", list(quartiles.values()), [WEEK]
    ).select(
        WEEK,
        col("value_count").alias("paid_count"),
        *(
            col("percentiles")[quantile].alias(name)
            for name, quantile in quartiles.items()
        ),
    )


def stock_and_inflow(
    spark: SparkSession, source: Source, *, since: date = TREND_START
) -> DataFrame:
    """Count new, continuing, returning and exiting claimants per week."""
    return cross_section.compute_weekly_flows(read_regular_claims(spark, source, since))
