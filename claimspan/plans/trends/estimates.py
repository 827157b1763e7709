"""Fast estimates from the working sample or from sketches. For exploration only, not release."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from claimspan.operators import cross_section
from claimspan.operators.cross_section import WEEK
from claimspan.operators.crosswalks import INDUSTRY, filter_to_industries
from claimspan.operators.sampling import sample_people, is_sampled
from claimspan.plans.inputs import read_regular_claims
from claimspan.runtime import checkpoint
from claimspan.sources.tables import CLAIM_WEEKS, COUNTY_LABOR, INDUSTRY_GROUPS, Source
from claimspan.study import (
    ANALYSIS_START,
    BASE_YEAR,
    SAMPLE_FRACTION,
    SEED,
    TREND_START,
)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def _count_full_and_sample(
    spark: SparkSession,
    source: Source,
    since: date,
    share: float,
    seed: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count weekly claimants overall (``claimant_count``) and in the sample (``sample_count``)."""
    panel = CLAIM_WEEKS.read(spark, source)
    sample = sample_people(
        cross_section.filter_weeks_since(panel, min(since, ANALYSIS_START)), share, seed
    )
    return (
        cross_section.regular_claims(panel, since)
        .withColumn("drawn", is_sampled(sample, seed))
        .groupBy(WEEK, *group_cols)
        .agg(
            count("*").alias("claimant_count"), count_if("drawn").alias("sample_count")
        )
    )


def sample_weekly_estimates(
    spark: SparkSession,
    source: Source,
    *,
    since: date = TREND_START,
    share: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Estimate weekly claimant counts from the working sample and compare with the full counts."""
    estimate = F.round(col("sample_count") / share).cast("bigint")
    return (
        _count_full_and_sample(spark, source, since, share, seed)
        .withColumn("estimated_count", estimate)
        .withColumn(
            "relative_error",
            expr("(estimated_count - claimant_count) / claimant_count"),
        )
    )


def sample_county_rates(
    spark: SparkSession,
    source: Source,
    *,
    since: date = TREND_START,
    year: int = BASE_YEAR,
    share: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Estimate peak-week county rates from the sample, scaling the labour force by ``share``."""
    county_col = "county_fips_code"
    counts = checkpoint(
        _count_full_and_sample(spark, source, since, share, seed, [county_col])
    )
    peak_week = cross_section.peak_week(cross_section.roll_up_counts(counts))
    sampled = counts.filter((col(WEEK) == peak_week) & (col("sample_count") > 0))
    rates = cross_section.county_rates(
        sampled.withColumn("claimant_count", col("sample_count")),
        COUNTY_LABOR.read(spark, source),
        year,
        sample_share=share,
    )
    return rates.select(
        county_col,
        peak_week.alias("peak_week"),
        f"labor_force_{year}",
        col("claimant_count").alias("sample_count"),
        "claimant_rate",
    )


def approx_industry_claimants(
    spark: SparkSession, source: Source, *, since: date = TREND_START
) -> DataFrame:
    """Estimate distinct claimants per industry by month, and overall by merging HLL sketches."""
    claims = filter_to_industries(
        read_regular_claims(spark, source, since), INDUSTRY_GROUPS.read(spark, source)
    )
    monthly = claims.groupBy(INDUSTRY, trunc(WEEK, "month").alias("month")).agg(
        count("*").alias("rows"),
        hll_sketch_agg("ssn_id", SKETCH_PRECISION).alias("people"),
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        monthly.withColumn("claim_month", periods)
        .groupBy(INDUSTRY, "claim_month")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("people")).alias("approx_people"),
        )
    )


def approx_pay_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    since: date = TREND_START,
    percents: Sequence[int] = (10, 45, 50, 55, 90),
) -> DataFrame:
    """Compute approximate pay percentiles for each week in a single pass."""
    payments = read_regular_claims(spark, source, since).filter("total_pay IS NOT NULL")
    probabilities = [percent / 100 for percent in percents]
    weekly = payments.groupBy(WEEK).agg(
        count("*").alias("row_count"),
        percentile_approx("total_pay", probabilities, PERCENTILE_ACCURACY).alias(
            "amounts"
        ),
    )
    percentile_exprs = [
        f"amounts[{index}] AS p{percent:d}" for index, percent in enumerate(percents)
    ]
    return weekly.selectExpr(WEEK, "row_count", *percentile_exprs)
