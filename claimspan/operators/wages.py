"""Validate, deduplicate and aggregate quarterly wage records by person and employer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, when

from claimspan.functions.parsing import is_non_empty
from claimspan.runtime import broadcast_if_small
from claimspan.study import BASE_YEAR

QUARTERS = 4
JOB_KEY = ["year", "quarter", "ssn", "empr_no"]


def wages_column(year: int = BASE_YEAR) -> str:
    """Return the column name for a person's total wages in ``year``."""
    return f"wages_{year}"


def matches_filing_period(year: int) -> Column:
    """Check whether a record's year and quarter match those of its source file."""
    return (col("year") == year) & (col("quarter") == col("file_quarter"))


def has_wage_key() -> Column:
    """Check whether a record has non-empty person and employer keys."""
    return is_non_empty(col("ssn")) & is_non_empty(col("empr_no"))


def aggregate_reported_jobs(feed: DataFrame, year: int = BASE_YEAR) -> DataFrame:
    """Aggregate the year's wages to one row per person and employer, with a ``quarters`` array.

    Identical reports are deduplicated. Reports that differ under null-safe comparison are flagged
    as a ``conflict`` and never summed. The person hash dominates the row size, so storing all four
    quarters in one row makes shuffles up to four times smaller. Quarters outside 1 to 4 go in
    additional rows.
    """

    def summarize_quarter(offset: int) -> Column:
        wage = f"if(_place = {offset}, wage, NULL)"
        n_reports = f"count_if(_place = {offset})"
        has_conflict = f"NOT (min({wage}) <=> max({wage})) OR count({wage}) NOT IN (0, {n_reports})"
        return expr(
            f"struct(int(_first + {offset}) AS quarter, {n_reports} AS reports,"
            f" min({wage}) AS wage, {has_conflict} AS conflict)"
        )

    return (
        feed.filter(matches_filing_period(year) & has_wage_key())
        .withColumn("_place", expr(f"pmod(quarter - 1L, {QUARTERS})"))
        .withColumn("_first", expr("quarter - _place"))
        .groupBy("year", "ssn", "empr_no", "_first")
        .agg(array(*map(summarize_quarter, range(QUARTERS))).alias("quarters"))
        .drop("_first")
    )


def explode_job_quarters(jobs: DataFrame, conflict: bool = False) -> DataFrame:
    """Explode the output of ``aggregate_reported_jobs`` into one row per reported quarter.

    Returns only conflicting quarters if ``conflict`` is true, otherwise only non-conflicting ones.
    """
    return (
        jobs.select("*", inline("quarters"))
        .filter((col("reports") > 0) & (col("conflict") == conflict))
        .drop("quarters", "reports", "conflict")
    )


def get_accepted_wages(feed: DataFrame, year: int = BASE_YEAR) -> DataFrame:
    """Return deduplicated wages for ``year`` with a valid filing period and key and no conflict."""
    return explode_job_quarters(aggregate_reported_jobs(feed, year))


def get_rejected_wages(
    feed: DataFrame, conflicts: DataFrame, year: int = BASE_YEAR
) -> DataFrame:
    """Return every rejected record with its original columns and a rejection ``reason``."""
    reason = when(~matches_filing_period(year).eqNullSafe(True), "misfiled").when(
        ~has_wage_key(), "missing_key"
    )
    flagged = feed.withColumn("reason", reason)
    conflict_keys = broadcast_if_small(conflicts.select(*JOB_KEY))
    conflict_records = flagged.filter("reason IS NULL").join(
        conflict_keys, JOB_KEY, "left_semi"
    )
    return flagged.filter("reason IS NOT NULL").unionByName(
        conflict_records.withColumn("reason", lit("conflict"))
    )


def sum_wages_per_person(
    wages: DataFrame, person_key: str, year: int = BASE_YEAR
) -> DataFrame:
    """Sum each person's wages over the year's quarters and employers; null if all are null."""
    year_wages = wages.filter(col("year") == year)
    return year_wages.groupBy(person_key).agg(F.sum("wage").alias(wages_column(year)))


def sum_wages_by_id(
    feed: DataFrame, identity_map: DataFrame, year: int = BASE_YEAR
) -> DataFrame:
    """Sum accepted annual wages by ``ssn_id`` for people in the identity map."""
    totals = sum_wages_per_person(get_accepted_wages(feed, year), "ssn", year)
    return totals.join(identity_map, "ssn").select("ssn_id", wages_column(year))
