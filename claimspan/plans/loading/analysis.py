"""Jobs that build the analysis and sample tables and refresh their upstream tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from claimspan.operators.cross_section import WEEK, filter_weeks_since
from claimspan.operators.sampling import sample_people, is_sampled
from claimspan.operators.wages import (
    sum_wages_by_id,
    wages_column,
    sum_wages_per_person,
)
from claimspan.plans.loading.claims import PANEL, load_action_on, run_claims_load
from claimspan.plans.loading.wages import QUARTER_WAGES, run_wage_load
from claimspan.sources.tables import CLAIM_WEEKS, PERSON_IDS, WAGE_FEED, Source, Table
from claimspan.sources.warehouse import Warehouse
from claimspan.study import ANALYSIS_START, BASE_YEAR, LOAD_DATE, SAMPLE_FRACTION, SEED

SAMPLE_FOLDER = "sample"
SAMPLED_PEOPLE = Table("sampled_people", {"ssn_id": "bigint"})


def analysis_table(year: int = BASE_YEAR) -> Table:
    """Return the analysis table definition: selected panel columns plus wages for ``year``."""
    columns = {
        "ssn_id": "bigint",
        "week_end_date": "date",
        "byr_start_week": "date",
        "sub_program_type": "int",
        "program_type": "int",
        "claim_type": "int",
        "payment_type": "int",
        "birth_date": "date",
        "gender": "int",
        "race": "int",
        "ethnicity": "int",
        "disability": "int",
        "education": "int",
        "county_fips_code": "string",
        "naics_code": "string",
        "occupation_code": "string",
        "weekly_benefit_amount": "int",
        "total_pay": "int",
        wages_column(year): "decimal(28,2)",
        "date_updated": "date",
    }
    return Table("analysis", columns, key=CLAIM_WEEKS.key)


def link_wages(
    claims: DataFrame, annual_wages: DataFrame, build_date: date
) -> DataFrame:
    """Rename panel columns to the analysis schema and join annual wages (null if unmatched)."""
    return (
        claims.withColumnRenamed("occupation_major_code", "occupation_code")
        .join(annual_wages, "ssn_id", "left")
        .withColumn("date_updated", lit(build_date))
    )


def write_analysis_table(
    store: Warehouse,
    claims: DataFrame,
    annual_wages: DataFrame,
    year: int,
    build_date: date,
) -> DataFrame:
    """Register ``annual_wages`` as a temp view, join it to claims, and return the written table."""
    table = analysis_table(year)
    annual_wages.createOrReplaceTempView(wages_column(year))
    store.replace(table, link_wages(claims, annual_wages, build_date))
    return store.read(table)


def write_sample(
    store: Warehouse, table: Table, df: DataFrame, share: float, seed: int
) -> DataFrame:
    """Write a random sample of people and all their rows to the warehouse's ``sample`` folder.

    The table keeps its name, so a job reads the sample if that folder is first in its source.
    """
    sample_store = Warehouse(store.spark, store.folder.path(SAMPLE_FOLDER))
    sample_store.replace(SAMPLED_PEOPLE, sample_people(df, share, seed))
    sampled_df = df.filter(is_sampled(sample_store.read(SAMPLED_PEOPLE), seed)).hint(
        "rebalance", WEEK
    )
    sample_store.replace(replace(table, partition_by=()), sampled_df)
    return sample_store.read(table)


def build_analysis_table(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    *,
    since: date = ANALYSIS_START,
    year: int = BASE_YEAR,
    build_date: date = LOAD_DATE,
) -> DataFrame:
    """Build the analysis table by joining each claim week to the person's prior annual wages."""
    claims = filter_weeks_since(CLAIM_WEEKS.read(spark, source), since)
    wages = sum_wages_by_id(
        WAGE_FEED.read(spark, source), PERSON_IDS.read(spark, source), year
    )
    return write_analysis_table(
        Warehouse(spark, warehouse), claims, wages, year, build_date
    )


def sample_claimants(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    *,
    since: date = ANALYSIS_START,
    share: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample an exact fraction of claimants and write all their claim weeks."""
    claims = filter_weeks_since(CLAIM_WEEKS.read(spark, source), since)
    return write_sample(
        Warehouse(spark, warehouse), CLAIM_WEEKS, claims, share, seed
    ).select(
        "ssn_id",
        WEEK,
        "byr_start_week",
        "sub_program_type",
        "program_type",
        "claim_type",
        "county_fips_code",
        "naics_code",
        "total_pay",
    )


def refresh_all_tables(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    *,
    since: date = ANALYSIS_START,
    year: int = BASE_YEAR,
    load_date: date = LOAD_DATE,
    share: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Load claims and wages, rebuild the analysis table and its sample, and report weekly totals.

    A failed key check aborts the later stages. After any failure, rerun with the same arguments.
    """
    store = Warehouse(spark, warehouse, source)
    run_claims_load(store, load_date)
    run_wage_load(store, WAGE_FEED.read(spark, source), year, load_date)
    claims = filter_weeks_since(store.read(PANEL), since)
    wages = sum_wages_per_person(store.read(QUARTER_WAGES), "ssn_id", year)
    analysis = write_analysis_table(store, claims, wages, year, load_date)
    write_sample(store, analysis_table(year), analysis, share, seed)

    is_loaded = load_action_on(load_date) != "kept"
    loaded_counts = claims.groupBy(WEEK).agg(count_if(is_loaded).alias("loaded_rows"))
    totals = analysis.groupBy(WEEK).agg(
        count("*").alias("claimant_count"),
        count(wages_column(year)).alias("with_wages"),
        F.sum("total_pay").alias("pay_sum"),
        F.sum(wages_column(year)).cast("decimal(28,2)").alias("wages_sum"),
    )
    return totals.join(loaded_counts, WEEK).select(
        WEEK, "claimant_count", "loaded_rows", "with_wages", "pay_sum", "wages_sum"
    )
