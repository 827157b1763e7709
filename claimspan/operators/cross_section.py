"""Weekly claimant aggregates: counts, pay, peaks, flows and county rates.

The panel's grain is one row per person-week, so a week's row count equals its claimant count.
This allows map-side aggregation without a distinct count. Use ``check_grain`` where a job needs
to verify that assumption.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    min_by,
    struct,
    try_divide,
    when,
)

from claimspan.functions.measures import mean
from claimspan.operators.keys import KeyViolationError
from claimspan.runtime import checkpoint_concurrently
from claimspan.study import BASE_YEAR, TREND_START

WEEK = "week_end_date"


def is_regular_programme() -> Column:
    """Return whether a row belongs to the regular state programme."""
    return expr("program_type = 1 AND sub_program_type = 1")


def filter_weeks_since(panel: DataFrame, since: date) -> DataFrame:
    """Filter to benefit weeks that end on or after ``since``."""
    return panel.filter(col(WEEK) >= since)


def regular_claims(panel: DataFrame, since: date = TREND_START) -> DataFrame:
    """Filter to regular-programme rows of any claim type, on or after ``since``."""
    return filter_weeks_since(panel, since).filter(is_regular_programme())


def count_weekly_claimants(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``claimant_count`` for each week and group in the data."""
    return claims.groupBy(WEEK, *by).agg(count("*").alias("claimant_count"))


def aggregate_weekly_counts_and_pay(
    claims: DataFrame, by: Sequence[str] = (), skip_null_pay: bool = False
) -> DataFrame:
    """Compute ``claimant_count`` and ``avg_total_pay`` for each week and group in the data."""
    return claims.groupBy(WEEK, *by).agg(
        count("*").alias("claimant_count"),
        mean("total_pay", skip_null_pay).alias("avg_total_pay"),
    )


def profile_weekly_grain(
    df: DataFrame, person: str = "ssn_id", by: Sequence[str] = ()
) -> DataFrame:
    """Count rows, distinct people and people with duplicate rows per week and group."""
    rows_per_person = df.groupBy(WEEK, *by, person).count()
    return (
        rows_per_person.groupBy(WEEK, *by)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("person_count"),
            count_if(col("count") > 1).alias("repeated_people"),
        )
        .withColumn("uniq_check", col("row_count") == col("person_count"))
    )


def check_grain(claims: DataFrame, by: Sequence[str] = ()) -> None:
    """Raise ``KeyViolationError`` if a person has multiple rows in any week and group."""
    violation_count = (
        profile_weekly_grain(claims, by=by).filter(~col("uniq_check")).count()
    )
    if violation_count:
        raise KeyViolationError(
            f"{violation_count} weekly counts would include the same person twice"
        )


def peak_weeks(
    counts: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Return each group's ``peak_week`` and ``peak_count``, breaking ties by earliest week."""
    sort_key = struct(-col("claimant_count"), WEEK)
    return counts.groupBy(*by).agg(
        min_by(WEEK, sort_key).alias("peak_week"),
        F.max("claimant_count").alias("peak_count"),
        *also,
    )


def peak_week(counts: DataFrame) -> Column:
    """Return the peak week of a single weekly series as a scalar subquery."""
    return peak_weeks(counts).select("peak_week").scalar()


def latest_week(df: DataFrame) -> Column:
    """Return the latest week in ``df`` as a scalar subquery."""
    return df.agg(F.max(WEEK)).scalar()


def filter_complete_weeks(
    counts: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Exclude the latest week, which is incomplete because some claimants have yet to certify.

    The latest week is taken from ``among`` if provided, otherwise from ``counts``.
    """
    return counts.filter(col(WEEK) < latest_week(counts if among is None else among))


def roll_up_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up weekly counts to a coarser grain. The input groups must be disjoint."""
    return counts.groupBy(WEEK, *by).agg(
        F.sum("claimant_count").alias("claimant_count")
    )


def compute_weekly_flows(claims: DataFrame) -> DataFrame:
    """Split weekly ``stock`` into first-time, continuing and returning claimants, and count exits.

    A run of consecutive weeks starts when the previous week is missing and ends when the next
    week is missing. Set differences on each person's claimed weeks therefore yield only the few
    entry and exit events that change the stock.
    """
    claim_histories = claims.groupBy("ssn_id").agg(collect_list(WEEK).alias("weeks"))
    run_boundaries = claim_histories.selectExpr(
        "array_min(weeks) AS first_week",
        "array_except(weeks, transform(weeks, week -> week + 7)) AS started",
        "array_except(weeks, transform(weeks, week -> week - 7)) AS ended",
    )
    events = (
        run_boundaries.unpivot("first_week", ["started", "ended"], "event", "weeks")
        .withColumn(WEEK, explode("weeks"))
        .groupBy(WEEK)
        .agg(
            expr(f"count_if(event = 'started' AND {WEEK} = first_week) AS first_seen"),
            expr(f"count_if(event = 'started' AND {WEEK} > first_week) AS returned"),
            expr("count_if(event = 'ended') AS leaving"),
        )
    )
    stocks = claims.groupBy(WEEK).agg(
        count("*").alias("stock"),
        expr(f"count_if(claim_type = 1 AND byr_start_week = {WEEK}) AS new_entrants"),
    )
    stocks, events = checkpoint_concurrently(stocks, events)
    return (
        stocks.join(events, WEEK, "left")
        .fillna(0)
        .select(
            WEEK,
            "stock",
            "new_entrants",
            "first_seen",
            expr("stock - first_seen - returned AS continuing"),
            "returned",
            when(col(WEEK) < latest_week(stocks), col("leaving")).alias("leaving"),
        )
    )


def county_rates(
    counts: DataFrame,
    labor: DataFrame,
    year: int = BASE_YEAR,
    sample_share: float = 1.0,
) -> DataFrame:
    """Return each county's labour force for ``year``, ``claimant_count`` and ``claimant_rate``.

    The rate is 0 for counties with no claimants or an unknown labour force. For sampled counts,
    the denominator is scaled by ``sample_share``.
    """
    labor_force_col = f"labor_force_{year}"
    counties = labor.filter(col("year") == year).selectExpr(
        "fips AS county_fips_code", f"labor_force AS {labor_force_col}"
    )
    rate = try_divide("claimant_count", col(labor_force_col) / (1 / sample_share))
    has_null_input = isnull("claimant_count") | isnull(labor_force_col)
    return counties.join(
        counts.select("county_fips_code", "claimant_count"), "county_fips_code", "left"
    ).withColumn("claimant_rate", when(has_null_input, 0.0).otherwise(rate))
