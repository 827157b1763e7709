"""Peak claim weeks, the largest groups at the peak and post-peak trends."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from claimspan.functions.labels import percent_label
from claimspan.operators import cross_section, crosswalks
from claimspan.operators.charts import (
    TOP_GROUPS,
    rank_groups,
    get_top_group_trends,
    get_top_groups,
)
from claimspan.operators.cross_section import (
    WEEK,
    filter_complete_weeks,
    count_weekly_claimants,
)
from claimspan.operators.crosswalks import INDUSTRY, filter_to_level
from claimspan.plans.inputs import read_regular_claims
from claimspan.runtime import checkpoint
from claimspan.sources.tables import (
    COUNTY_LABOR,
    COUNTY_REGIONS,
    INDUSTRY_GROUPS,
    Source,
)
from claimspan.study import HOME_STATE_FIPS, TREND_START


def count_by_state_and_industry(
    spark: SparkSession, source: Source, since: date
) -> DataFrame:
    """Checkpoint weekly claimant counts at the ``state`` and ``industry`` levels in one scan."""
    claims = read_regular_claims(spark, source, since)
    industry_groups = INDUSTRY_GROUPS.read(spark, source)
    expanded_claims = crosswalks.expand_state_and_industry(claims, industry_groups)
    return checkpoint(count_weekly_claimants(expanded_claims, ["level", INDUSTRY]))


def compute_peak_county_rates(
    spark: SparkSession, source: Source, since: date, year: int
) -> DataFrame:
    """Compute each county's claimant count and rate in the statewide ``peak_week``."""
    claims = read_regular_claims(spark, source, since)
    counts = checkpoint(count_weekly_claimants(claims, ["county_fips_code"]))
    peak_week = cross_section.peak_week(cross_section.roll_up_counts(counts))
    peak_counts = counts.filter(col(WEEK) == peak_week)
    rates = cross_section.county_rates(
        peak_counts, COUNTY_LABOR.read(spark, source), year
    )
    return rates.withColumn("peak_week", peak_week)


def peak_weeks(
    spark: SparkSession, source: Source, *, since: date = TREND_START
) -> DataFrame:
    """Find the statewide and per-industry peak weeks, and the decline since each peak."""
    counts = count_by_state_and_industry(spark, source, since)
    last_week = cross_section.latest_week(
        filter_complete_weeks(filter_to_level(counts, "state"))
    )
    last_count = F.sum(
        col("claimant_count") * (col(WEEK) == col("last_week")).cast("int")
    )
    group_cols = ["level", INDUSTRY, "last_week"]
    peaks = cross_section.peak_weeks(
        counts.withColumn("last_week", last_week),
        group_cols,
        also=[last_count.alias("last_count")],
    )
    return peaks.selectExpr(
        "level",
        INDUSTRY,
        "peak_week",
        "peak_count",
        "last_week AS last_complete_week",
        "last_count",
        "1 - last_count / peak_count AS decline_pct",
    )


def industry_change_after_peak(
    spark: SparkSession,
    source: Source,
    *,
    since: date = TREND_START,
    weeks_later: int = 4,
) -> DataFrame:
    """Rank industries at the statewide peak and compute their change after ``weeks_later`` weeks."""
    counts = count_by_state_and_industry(spark, source, since)
    peak_week = cross_section.peak_week(filter_to_level(counts, "state"))

    def count_after_peak(weeks: int) -> Column:
        is_target_week = datediff(WEEK, "peak_week") == 7 * weeks
        return F.sum(when(is_target_week, col("claimant_count")).otherwise(0))

    comparison = (
        filter_to_level(counts, "industry")
        .withColumn("peak_week", peak_week)
        .groupBy(INDUSTRY, "peak_week")
        .agg(
            count_after_peak(0).alias("claimant_count"),
            count_after_peak(weeks_later).alias("later_count"),
        )
        .filter("claimant_count > 0")
    )
    return rank_groups(comparison, INDUSTRY, ["peak_week"]).selectExpr(
        INDUSTRY,
        "peak_week",
        "group_rank AS peak_rank",
        "claimant_count AS peak_count",
        "later_count",
        "later_count - claimant_count AS count_change",
        "(later_count - claimant_count) / claimant_count AS change_pct",
    )


def regional_top_occupations(
    spark: SparkSession,
    source: Source,
    *,
    since: date = TREND_START,
    state: str = HOME_STATE_FIPS,
    top: int = TOP_GROUPS,
) -> DataFrame:
    """Return weekly trends for each region's top occupations, ranked in its own peak week."""
    occupation_col = "occupation_major_code"
    claims = crosswalks.attach_region(
        read_regular_claims(spark, source, since),
        COUNTY_REGIONS.read(spark, source),
        state,
    )
    counts = checkpoint(count_weekly_claimants(claims, ["region", occupation_col]))
    peaks = cross_section.peak_weeks(
        cross_section.roll_up_counts(counts, ["region"]), ["region"]
    )
    trends = get_top_group_trends(counts, peaks, occupation_col, top, by=["region"])
    return filter_complete_weeks(trends, among=counts).selectExpr(
        "region",
        occupation_col,
        WEEK,
        "peak_week",
        "group_rank AS peak_rank",
        "claimant_count",
    )


def regional_peak_weeks(
    spark: SparkSession,
    source: Source,
    *,
    since: date = TREND_START,
    state: str = HOME_STATE_FIPS,
) -> DataFrame:
    """Find each region's peak week and its lag in days from the statewide peak."""
    claims = crosswalks.attach_region(
        read_regular_claims(spark, source, since),
        COUNTY_REGIONS.read(spark, source),
        state,
    )
    counts = checkpoint(count_weekly_claimants(claims, ["region"]))
    return (
        cross_section.peak_weeks(counts.dropna(subset="region"), ["region"])
        .withColumn(
            "state_peak_week",
            cross_section.peak_week(cross_section.roll_up_counts(counts)),
        )
        .withColumn("days_after_state", datediff("peak_week", "state_peak_week"))
    )


def top_counties_at_peak(
    spark: SparkSession,
    source: Source,
    *,
    since: date = TREND_START,
    top: int = TOP_GROUPS,
) -> DataFrame:
    """Return the top counties by peak-week claimants, labelled with their statewide share."""
    county_col = "county_fips_code"
    counts = checkpoint(
        count_weekly_claimants(read_regular_claims(spark, source, since), [county_col])
    )
    state_peak = cross_section.peak_weeks(cross_section.roll_up_counts(counts))
    peak_counts = counts.withColumnRenamed(WEEK, "peak_week").join(
        state_peak, "peak_week"
    )
    return get_top_groups(peak_counts, county_col, ["peak_week"], top).select(
        county_col,
        "peak_week",
        col("group_rank").alias("peak_rank"),
        "claimant_count",
        percent_label(col("claimant_count"), col("peak_count")).alias("share_label"),
    )
