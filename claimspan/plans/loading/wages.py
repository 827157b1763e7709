"""Quarterly wage load, key validation and annual totals."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_distinct, lit, size, when

from claimspan.operators import wages
from claimspan.operators.keys import left_join_skewed, union_by_name
from claimspan.plans.loading.people import register_people
from claimspan.runtime import checkpoint, run_concurrently
from claimspan.sources.tables import PERSON_IDS, WAGE_FEED, WAGE_FILE, Source, Table
from claimspan.sources.warehouse import Warehouse
from claimspan.study import BASE_YEAR, LOAD_DATE

QUARTER_WAGES = Table(
    "quarter_wages",
    {
        "year": "int",
        "quarter": "int",
        "ssn_id": "bigint",
        "empr_no": "string",
        "wage": "decimal(18,2)",
        "date_updated": "date",
    },
    key=("year", "quarter", "ssn_id", "empr_no"),
    partition_by=("year", "quarter"),
)
REJECTED_WAGES = Table("rejected_wages", {**WAGE_FEED.columns, "reason": "string"})


def read_quarter_files(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """Read and union the quarterly files, tagging each row with its ``file_quarter``."""
    return union_by_name(
        [
            WAGE_FILE.read_parquet(spark, path).withColumn("file_quarter", lit(quarter))
            for quarter, path in paths.items()
        ]
    )


def run_wage_load(
    store: Warehouse, feed: DataFrame, year: int, load_date: date
) -> None:
    """Quarantine the rejected records in ``feed`` and overwrite the wage table with the rest."""
    reported_jobs = checkpoint(wages.aggregate_reported_jobs(feed, year))
    accepted = wages.explode_job_quarters(reported_jobs)
    conflicts = wages.explode_job_quarters(reported_jobs, conflict=True)
    _, identities = run_concurrently(
        store.spark,
        [
            lambda: store.replace(
                REJECTED_WAGES, wages.get_rejected_wages(feed, conflicts, year)
            ),
            lambda: register_people(store, accepted),
        ],
    )
    wages_with_ids = wages.explode_job_quarters(
        left_join_skewed(reported_jobs, identities, "ssn")
    )
    store.replace(
        QUARTER_WAGES, wages_with_ids.withColumn("date_updated", lit(load_date))
    )


def load_wages(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    *,
    year: int = BASE_YEAR,
    load_date: date = LOAD_DATE,
    quarter_files: Mapping[int, str] | None = None,
) -> DataFrame:
    """Union a year's wage files, map SSN hashes to shared IDs and fully reload the wage table.

    Reads ``quarter_files`` (paths keyed by quarter) if given, otherwise the source's combined wage
    feed. Returns the written rows joined back to their SSN hashes.
    """
    store = Warehouse(spark, warehouse, source)
    if quarter_files:
        feed = read_quarter_files(spark, quarter_files)
    else:
        feed = WAGE_FEED.read(spark, source)
    run_wage_load(store, feed, year, load_date)
    return (
        store.read(QUARTER_WAGES)
        .join(store.read(PERSON_IDS), "ssn_id")
        .select("year", "quarter", "ssn", "empr_no", "ssn_id", "wage", "date_updated")
    )


def wage_key_violations(
    spark: SparkSession, source: Source, *, year: int = BASE_YEAR
) -> DataFrame:
    """List key violations in the wage feed: incomplete keys and keys with conflicting wages."""
    records = WAGE_FEED.read(spark, source).filter(wages.matches_filing_period(year))
    wage_counts = records.groupBy("quarter", "ssn", "empr_no", "wage").count()
    violation = when(~wages.has_wage_key(), "missing_key").when(
        count("*") > 1, "conflict"
    )
    return (
        wage_counts.groupBy("quarter", "ssn", "empr_no")
        .agg(
            violation.alias("violation"),
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_wages"),
            F.min("wage").alias("min_wage"),
            F.max("wage").alias("max_wage"),
        )
        .dropna(subset="violation")
    )


def annual_wages(
    spark: SparkSession, source: Source, *, year: int = BASE_YEAR
) -> DataFrame:
    """Sum each earner's accepted wages across all quarters and employers for the year."""
    accepted = wages.get_accepted_wages(WAGE_FEED.read(spark, source), year)
    totals = accepted.groupBy("ssn").agg(
        F.sum("wage").alias(wages.wages_column(year)),
        size(collect_set("quarter")).cast("bigint").alias("quarter_count"),
        count_distinct("empr_no").alias("employer_count"),
    )
    identities = PERSON_IDS.read(spark, source)
    return totals.join(identities, "ssn", "left").select(
        "ssn", "ssn_id", *totals.columns[1:]
    )
