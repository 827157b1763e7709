"""Aggregate the daily county card-spending index into weekly features for claims."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, first, inline, lit, struct, when

from claimspan.functions.dates import epi_week, week_ending
from claimspan.functions.measures import mean
from claimspan.functions.parsing import county_code, date_from_parts
from claimspan.operators.cross_section import WEEK
from claimspan.study import COHORTS, HOME_STATE_FIPS, SPENDING_LAGS, Cohorts

# Means within this tolerance of zero are treated as floating-point error and set to zero.
ZERO_TOLERANCE = 1e-12


def spending_column(lag: int) -> str:
    """Return the column name for spending ``lag`` weeks before entry."""
    return f"avg_spend_{lag}"


def get_daily_spending(
    spending: DataFrame, state: str = HOME_STATE_FIPS, skip_counties: Sequence[str] = ()
) -> DataFrame:
    """Return ``county_fips_code``, ``day`` and ``spend_all`` for a state's validly dated rows."""
    min_fips = int(state) * 1000
    return (
        spending.filter(col("county_fips").between(min_fips, min_fips + 999))
        .select(
            county_code((col("county_fips") % 1000).cast("string")).alias(
                "county_fips_code"
            ),
            date_from_parts(col("year"), col("month"), col("day")).alias("day"),
            "spend_all",
        )
        .filter(
            col("day").isNotNull() & ~col("county_fips_code").isin(list(skip_counties))
        )
    )


def aggregate_weekly_spending(daily: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Compute ``avg_spend`` per county and benefit week."""
    weekly = daily.groupBy("county_fips_code", week_ending("day").alias(WEEK)).agg(
        count("*").alias("row_count"), mean("spend_all", skip_nulls).alias("mean")
    )
    avg_spend = when(F.abs("mean") <= ZERO_TOLERANCE, 0.0).otherwise(col("mean"))
    return weekly.select(
        "county_fips_code",
        WEEK,
        epi_week(WEEK).alias("epi_week"),
        "row_count",
        avg_spend.alias("avg_spend"),
    )


def build_spending_lags(
    weekly: DataFrame, cohorts: Cohorts = COHORTS, lags: Sequence[int] = SPENDING_LAGS
) -> DataFrame:
    """Pivot spending per county and cohort into one column per lag from the first entry week.

    County codes have three digits, so the result never exceeds 1,000 rows per cohort.
    """
    lag_weeks = [
        struct(
            lit(cohort).alias("cohort"),
            lit(spending_column(lag)).alias("feature"),
            lit(min(entry_weeks) - timedelta(weeks=lag)).alias("wanted_week"),
        )
        for cohort, entry_weeks in cohorts.items()
        for lag in lags
    ]
    return (
        weekly.select("*", inline(array(*lag_weeks)))
        .filter(col(WEEK) == col("wanted_week"))
        .groupBy("county_fips_code", "cohort")
        .pivot("feature", [spending_column(lag) for lag in lags])
        .agg(first("avg_spend"))
    )
