"""County-level consumer spending features that provide context for claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from claimspan.operators.features import FeatureSpec
from claimspan.operators.spending import (
    get_daily_spending,
    build_spending_lags,
    aggregate_weekly_spending,
)
from claimspan.sources.tables import CLAIM_WEEKS, COUNTY_SPENDING, Source
from claimspan.study import HOME_STATE_FIPS


def weekly_county_spending(
    spark: SparkSession, source: Source, *, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Resample the daily spending index to weekly means for the home state's counties."""
    spending = COUNTY_SPENDING.read(spark, source)
    return aggregate_weekly_spending(
        get_daily_spending(spending, spec.state, spec.skip_counties)
    )


def spending_lags(
    spark: SparkSession, source: Source, *, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Build county spending features lagged from each cohort's entry week to avoid data leakage."""
    weekly = weekly_county_spending(spark, source, spec=spec)
    return build_spending_lags(weekly, spec.cohorts, spec.lags)


def spending_coverage(
    spark: SparkSession, source: Source, *, state: str = HOME_STATE_FIPS
) -> DataFrame:
    """Report spending data coverage and the number of claimants for each county."""
    daily = get_daily_spending(COUNTY_SPENDING.read(spark, source), state)
    coverage = (
        daily.groupBy("county_fips_code", "day")
        .agg(count("*").alias("rows"), count("spend_all").alias("values"))
        .groupBy("county_fips_code")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("days_reported"),
            count_if(col("values") > 0).alias("days_with_value"),
        )
    )
    claimant_counts = (
        CLAIM_WEEKS.read(spark, source)
        .filter("county_fips_code IS NOT NULL")
        .groupBy("county_fips_code")
        .agg(count_distinct("ssn_id").alias("claimants"))
    )
    total_days = daily.agg(count_distinct("day")).scalar()
    return (
        coverage.join(claimant_counts, "county_fips_code", "full")
        .fillna(0)
        .select(
            *coverage.columns,
            (total_days - col("days_reported")).alias("days_absent"),
            "claimants"
        )
    )
