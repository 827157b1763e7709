"""Entry cohort selection, exit rates and survival curves."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    transform,
    when,
)

from claimspan.functions.dates import week_number
from claimspan.functions.recodes import cohort_label
from claimspan.operators.cross_section import WEEK, is_regular_programme
from claimspan.study import BENEFIT_WEEKS, COHORTS, SPRING_ENTRY_WEEKS, Cohorts


def filter_new_claims(panel: DataFrame) -> DataFrame:
    """Filter to new regular-programme claims, excluding additional and transitional claims."""
    return panel.filter(is_regular_programme() & (col("claim_type") == 1))


def filter_entry_cohort(
    panel: DataFrame, entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS
) -> DataFrame:
    """Return all rows for new claims that began in one of ``entry_weeks``."""
    return filter_new_claims(panel).filter(col("byr_start_week").isin(*entry_weeks))


def assign_cohorts(panel: DataFrame, cohorts: Cohorts = COHORTS) -> DataFrame:
    """Filter to new claims in the given cohorts and add a ``cohort`` label."""
    entry_weeks = [week for weeks in cohorts.values() for week in weeks]
    return filter_entry_cohort(panel, entry_weeks).withColumn(
        "cohort", cohort_label(cohorts)
    )


def count_people_per_period(
    claims: DataFrame, period: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct ``people`` per group and 1-based ``period``. Period 0 is the group total.

    Each person's periods are packed into 64-bit bitmaps before the shuffle. This keeps counts
    exact and shuffles one row per person, group and bitmap instead of one per week.
    """
    person_periods = claims.select(
        *by, "ssn_id", explode(array(lit(0), greatest(period, lit(0)))).alias("period")
    )
    bitmaps = person_periods.groupBy(
        *by, "ssn_id", expr("period - period % 64 AS base")
    ).agg(expr("bit_or(shiftleft(1L, period % 64)) AS word"))
    return (
        bitmaps.withColumn("bit", expr("explode(sequence(0, 63))"))
        .filter("getbit(word, bit) = 1")
        .groupBy(*by, expr("base + bit AS period"))
        .agg(count("*").alias("people"))
    )


def compute_exit_curves(
    claims: DataFrame,
    by: Sequence[str] = (),
    period_weeks: int = 1,
    period: str = "week_number",
) -> DataFrame:
    """Compute stay and exit rates per period since entry, relative to each group's population.

    Everyone counts as active in period 1 because some first payments are late. The curve measures
    active claimants rather than survival, so it rises when people return. Periods with no
    claimants are omitted.
    """
    counts = count_people_per_period(
        claims, ceil(week_number() / period_weeks).cast("int"), by
    )
    population = F.max("people").over(Window.partitionBy(*by))
    return (
        counts.withColumn("cohort_start_pop", population)
        .filter("period >= 1")
        .selectExpr(
            *by,
            f"period AS {period}",
            "if(period = 1, cohort_start_pop, people) AS claimant_count",
            "cohort_start_pop",
        )
        .withColumn("stay_pct", expr("claimant_count / cohort_start_pop"))
        .withColumn("exit_pct", 1 - col("stay_pct"))
    )


def compute_exit_rates_at(
    claims: DataFrame, weeks: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with ``cohort_start_pop`` and each week's ``exit_pct_<week>``."""
    population = F.max("people")

    def exit_rate(week: int) -> Column:
        active_count = F.sum(when(col("period") == week, col("people")).otherwise(0))
        return (1 - active_count / population).alias(f"exit_pct_{week}")

    counts = count_people_per_period(claims, week_number(), by)
    return counts.groupBy(*by).agg(
        population.alias("cohort_start_pop"), *map(exit_rate, weeks)
    )


def compute_survival_curves(
    claims: DataFrame, by: Sequence[str] = ("cohort",), weeks: int = BENEFIT_WEEKS
) -> DataFrame:
    """Compute survival curves, where ``stayers`` claimed every week since their earliest entry."""
    week_in_horizon = when(week_number() <= weeks, col(WEEK))
    claim_histories = claims.groupBy(*by, "ssn_id").agg(
        F.min("byr_start_week").alias("entry"),
        collect_list(week_in_horizon).alias("weeks"),
    )
    claimed_weeks = transform("weeks", lambda week: week_number(week, "entry"))
    all_weeks = sequence(lit(1), lit(weeks))
    first_missed = array_min(array_except(all_weeks, claimed_weeks)).alias(
        "first_missed"
    )
    return (
        claim_histories.groupBy(*by, first_missed)
        .count()
        .withColumn("week_number", explode(all_weeks))
        .groupBy(*by, "week_number")
        .agg(
            F.sum("count").alias("cohort_start_pop"),
            expr("sum(if(first_missed <= week_number, 0, count)) AS stayers"),
            expr("sum(if(first_missed = week_number, count, 0)) AS first_exits"),
        )
        .withColumn("stay_pct", expr("stayers / cohort_start_pop"))
    )
