"""Shared helpers for reading and filtering the source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimspan.operators.cohorts import filter_entry_cohort, assign_cohorts
from claimspan.operators.cross_section import regular_claims
from claimspan.operators.keys import bloom_filter_by_keys
from claimspan.operators.wages import sum_wages_by_id
from claimspan.runtime import checkpoint
from claimspan.sources.tables import CLAIM_WEEKS, PERSON_IDS, WAGE_FEED, Source
from claimspan.study import Cohorts


def read_regular_claims(spark: SparkSession, source: Source, since: date) -> DataFrame:
    """Read the panel's regular-programme rows from ``since`` onwards."""
    return regular_claims(CLAIM_WEEKS.read(spark, source), since)


def read_entry_cohort(
    spark: SparkSession, source: Source, entry_weeks: Sequence[date]
) -> DataFrame:
    """Read the panel rows for new claims that began in one of ``entry_weeks``."""
    return filter_entry_cohort(CLAIM_WEEKS.read(spark, source), entry_weeks)


def read_cohort_claims(
    spark: SparkSession, source: Source, cohorts: Cohorts
) -> DataFrame:
    """Read the panel rows for new claims in the given cohorts, with a ``cohort`` column."""
    return assign_cohorts(CLAIM_WEEKS.read(spark, source), cohorts)


def with_annual_wages(people: DataFrame, source: Source, year: int) -> DataFrame:
    """Add each person's accepted wages for ``year`` (null if unknown) and checkpoint the result.

    Most earners are not in any cohort, so Bloom filters drop their records before the shuffle.
    """
    spark = people.sparkSession
    people = checkpoint(people)
    identities = bloom_filter_by_keys(PERSON_IDS.read(spark, source), people, "ssn_id")
    feed = bloom_filter_by_keys(WAGE_FEED.read(spark, source), identities, "ssn")
    return checkpoint(
        people.join(sum_wages_by_id(feed, identities, year), "ssn_id", "left")
    )
