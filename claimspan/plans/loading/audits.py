"""Standalone steps of the claims load, for auditing the feed before it is merged."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
)

from claimspan.functions.dates import recurs_from, week_number
from claimspan.operators import claims_feed
from claimspan.operators.calendars import (
    CALENDAR_WEEK,
    fill_missing_weeks,
    count_rows_per_week,
)
from claimspan.operators.claims_feed import field
from claimspan.operators.cross_section import WEEK, profile_weekly_grain
from claimspan.operators.keys import union_by_name
from claimspan.operators.merge import classify_merge_outcomes
from claimspan.plans.loading.claims import REJECTED_CLAIMS, read_batched_feed
from claimspan.sources.csv_files import write_reports
from claimspan.sources.tables import CLAIM_WEEKS, CLAIMS_FEED, PERSON_IDS, Source
from claimspan.sources.warehouse import Warehouse
from claimspan.study import FIRST_TICK_DATE, TICK_INTERVAL_DAYS


class RowCountMismatchError(RuntimeError):
    """Raised when the accepted and rejected row counts do not sum to the input row count."""


def new_batches(spark: SparkSession, source: Source) -> DataFrame:
    """List the feed's certification batches and flag those not yet in the panel."""
    has_week = col(WEEK).isNotNull() & ~claims_feed.has_placeholder_week()
    feed_counts = (
        CLAIMS_FEED.read(spark, source)
        .groupBy(field("certification_week"))
        .agg(count("*").alias("feed_rows"), count_if(has_week).alias("dated_rows"))
        .dropna(subset="certification_week")
    )
    panel_counts = CLAIM_WEEKS.read(spark, source).groupBy("certification_week").count()
    return feed_counts.join(panel_counts, "certification_week", "left").selectExpr(
        "certification_week",
        "feed_rows",
        "coalesce(count, 0) AS stored_rows",
        "count IS NULL AS is_new",
        "if(count IS NULL, dated_rows, 0) AS new_rows",
    )


def unreadable_claim_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count parse failures in each date and numeric column of the valid records."""
    return claims_feed.unreadable_values(
        claims_feed.filter_valid_records(CLAIMS_FEED.read(spark, source))
    )


def conform_claims(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Conform valid claim records to the target schema and report parse failures."""
    records = claims_feed.filter_valid_records(CLAIMS_FEED.read(spark, source))
    write_reports(
        spark, output, {"unreadable_values": claims_feed.unreadable_values(records)}
    )
    return claims_feed.conform_to_schema(records)


def quarantine_claims(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Quarantine claim records without a valid key, and count them by raw key and reason."""
    store = Warehouse(spark, warehouse)
    feed = read_batched_feed(spark, source)
    store.replace(REJECTED_CLAIMS, claims_feed.get_rejected_records(feed))
    quarantined = store.read(REJECTED_CLAIMS)
    is_valid = claims_feed.rejection_reason().isNull()
    total, accepted = feed.agg(count("*"), count_if(is_valid)).first()
    if accepted + (rejected := quarantined.count()) != total:
        raise RowCountMismatchError(
            f"read {total} rows, accepted {accepted}, rejected {rejected}"
        )
    return quarantined.groupBy("social_security_number", WEEK, "week", "reason").agg(
        count("*").alias("row_count")
    )


def benefit_year_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each claim's benefit-year start, entry week and week since entry from its end date."""
    records = CLAIMS_FEED.read(spark, source).filter(claims_feed.has_person_week())
    conformed = claims_feed.conform_to_schema(
        records, ["ssn", WEEK, "benefit_year_end"]
    )
    benefit_years = conformed.dropna(subset="benefit_year_end").distinct()
    return claims_feed.with_benefit_year(benefit_years).withColumn(
        "byr_sequence", week_number()
    )


def latest_certification(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the full feed by person and week, keeping the latest certification."""
    latest_records = claims_feed.get_latest_records(
        claims_feed.filter_valid_records(CLAIMS_FEED.read(spark, source))
    )
    return latest_records.select(
        *map(field, ["ssn", WEEK, "certification_week", "total_pay"]),
        "industry",
        "last_employer_name",
        "record_count",
        "first_certified",
    )


def claim_sequences(spark: SparkSession, source: Source) -> DataFrame:
    """Number each stored claim week within its certification batch, filing and benefit year."""
    batch_window = Window.partitionBy("ssn_id", "certification_week").orderBy(
        desc(WEEK)
    )
    filing_window = Window.partitionBy("ssn_id", "date_filed").orderBy(WEEK)
    by_person = CLAIM_WEEKS.read(spark, source).repartition("ssn_id")
    return by_person.select(
        "ssn_id",
        WEEK,
        row_number().over(batch_window).alias("certification_order"),
        row_number().over(filing_window).alias("claim_sequence"),
        week_number().alias("byr_sequence"),
    )


def upsert_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the weekly upsert and report inserted, replaced and ignored rows per new batch."""
    panel = CLAIM_WEEKS.read(spark, source)
    new_records = claims_feed.exclude_loaded_batches(
        CLAIMS_FEED.read(spark, source), panel
    )
    latest_records = claims_feed.get_latest_certifications(
        claims_feed.extract_certifications(new_records)
    )
    return (
        classify_merge_outcomes(latest_records, PERSON_IDS.read(spark, source), panel)
        .groupBy("certification_week", "outcome")
        .agg(
            count("*").alias("person_weeks"),
            count_distinct("ssn").alias("people"),
            expr("sum(coalesce(total_pay, 0)) AS incoming_pay"),
            expr("sum(coalesce(stored_pay, 0)) AS stored_pay"),
        )
    )


def weekly_grain_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check, for each week, whether the panel and the raw feed have one record per person."""
    panel_profile = profile_weekly_grain(CLAIM_WEEKS.read(spark, source))
    records = CLAIMS_FEED.read(spark, source).filter(claims_feed.has_person_week())
    feed_profile = profile_weekly_grain(
        claims_feed.conform_to_schema(records, ["ssn", WEEK]), person="ssn"
    )
    return panel_profile.selectExpr("'panel' AS source", "*").union(
        feed_profile.selectExpr("'feed'", "*")
    )


def calendar_gaps(
    spark: SparkSession,
    source: Source,
    *,
    first_tick: date = FIRST_TICK_DATE,
    tick_days: int = TICK_INTERVAL_DAYS,
) -> DataFrame:
    """Count panel and feed rows by claim week and by batch on a weekly date spine to find gaps.

    Each series has a row for every Saturday in its date range, and ``is_tick`` flags the chart
    axis ticks. Feed counts include all valid records, whether or not they have been loaded.
    """
    feed = claims_feed.extract_certifications(CLAIMS_FEED.read(spark, source))
    tables = {"panel": CLAIM_WEEKS.read(spark, source), "feed": feed}
    date_dfs = [
        df.selectExpr(
            f"{WEEK} AS {name}_weeks", f"{claims_feed.BATCH} AS {name}_batches"
        )
        for name, df in tables.items()
    ]
    series = union_by_name(
        [date_df.unpivot([], None, "series", "day") for date_df in date_dfs]
    )
    calendar = fill_missing_weeks(
        count_rows_per_week(series, "day", ["series"]), CALENDAR_WEEK, ["series"]
    )
    is_tick = recurs_from(CALENDAR_WEEK, first_tick, tick_days)
    return calendar.fillna(0).withColumn("is_tick", is_tick)
