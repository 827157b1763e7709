"""Validate, deduplicate and conform raw claim records to the target schema."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    struct,
    when,
)

from claimspan.functions.dates import benefit_start_week, benefit_year_start
from claimspan.functions.parsing import (
    county_code,
    is_non_empty,
    parse_batch_date,
    parse_date,
    parse_flag,
    parse_integer,
)
from claimspan.operators.keys import split_duplicate_candidates, union_by_name
from claimspan.sources.tables import CLAIMS_FEED, require_columns

FieldParser = Callable[[Column], Column]

BATCH = "certification_week"
PERSON_WEEK_KEY = ["social_security_number", "week_end_date"]

# Sentinel value that the agency's system writes when a record has no benefit week.
PLACEHOLDER_WEEK = "19691231"


def _truncate_to(length: int) -> FieldParser:
    return lambda text: text.substr(1, length)


def _parse_first_digit(text: Column) -> Column:
    return parse_integer(text.substr(1, 1))


_parse_bigint = partial(parse_integer, sql_type="bigint")
_FALLIBLE_PARSERS = {
    parse_date,
    parse_batch_date,
    parse_integer,
    _parse_bigint,
    _parse_first_digit,
}

# Maps each target column to its source column and parser.
FIELDS: dict[str, tuple[str, FieldParser]] = {
    "id_number": ("claimant_id_number", _parse_bigint),
    "ssn": ("social_security_number", lambda text: text),
    "week_end_date": ("week_end_date", parse_date),
    "birth_date": ("claimant_birth_date", parse_date),
    "gender": ("gender", parse_integer),
    "race": ("race", parse_integer),
    "ethnicity": ("ethnic", parse_integer),
    "disability": ("claimant_disability", parse_integer),
    "education": ("claimant_education_", parse_integer),
    "veteran_status": ("veteran_status", parse_flag),
    "county_fips_code": ("claimant_county_resident", county_code),
    "state": ("claimant_state", _truncate_to(2)),
    "city": ("city", _truncate_to(20)),
    "zip_code": ("zip_code", _truncate_to(10)),
    "naics_code": ("industry", _truncate_to(6)),
    "system_occ_code": ("standard_occupation_code", _parse_bigint),
    "last_employer_name": ("last_employer_name", _truncate_to(50)),
    "last_employer_account_number": ("last_employer_account_number", _truncate_to(8)),
    "date_filed": ("date_filed", parse_date),
    "benefit_year_end": ("benefit_year_end", parse_date),
    "sub_program_type": ("sub_program_type", parse_integer),
    "program_type": ("program_type", parse_integer),
    "claim_type": ("claim_type", _parse_first_digit),
    "payment_type": ("payment_type", parse_integer),
    "certification_status": ("certification_status", parse_integer),
    "total_pay": ("total_pay", parse_integer),
    "weekly_benefit_amount": ("weekly_benefit_amount", parse_integer),
    "earned_income": ("earned_income", parse_integer),
    "max_benefit_amount": ("max_benefit_amount", parse_integer),
    "mba_balance": ("mba_balance", parse_integer),
    "certification_week": ("week", parse_batch_date),
    "last_payment_indicator": ("last_payment_indicator", parse_flag),
}


def field(name: str) -> Column:
    """Return the expression that parses target column ``name`` from its source column."""
    source_col, parser = FIELDS[name]
    return parser(col(source_col)).alias(name)


def conform_to_schema(
    feed: DataFrame, columns: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Convert raw records to the target names and types. Unparseable values become null."""
    require_columns(feed, CLAIMS_FEED.columns, CLAIMS_FEED.name)
    return feed.select(*map(field, columns))


def unreadable_values(feed: DataFrame) -> DataFrame:
    """Count the non-null source values and parse failures for each date or integer column."""
    count_exprs = [
        struct(
            count(source_col).alias("delivered"), count(field(name)).alias("read")
        ).alias(source_col)
        for name, (source_col, parser) in FIELDS.items()
        if parser in _FALLIBLE_PARSERS
    ]
    return (
        feed.agg(*count_exprs)
        .unpivot([], None, "column_name", "tally")
        .selectExpr(
            "column_name",
            "tally.delivered",
            "tally.delivered - tally.read AS unreadable",
        )
    )


def has_placeholder_week() -> Column:
    """Return whether a raw record's benefit week is the placeholder value."""
    return col("week_end_date").eqNullSafe(PLACEHOLDER_WEEK)


def has_person_week() -> Column:
    """Return whether a raw record has an SSN and a valid benefit week, regardless of its batch."""
    has_ssn = is_non_empty(col("social_security_number"))
    return has_ssn & ~has_placeholder_week() & field("week_end_date").isNotNull()


def rejection_reason() -> Column:
    """Return a raw record's first key validation failure, or null if the record is valid."""
    return (
        when(~is_non_empty(col("social_security_number")), "no_person")
        .when(field("certification_week").isNull(), "bad_batch")
        .when(has_placeholder_week(), "placeholder_week")
        .when(field("week_end_date").isNull(), "bad_week")
    )


def filter_valid_records(feed: DataFrame) -> DataFrame:
    """Return the records that pass key validation, still in the raw schema."""
    return feed.filter(rejection_reason().isNull())


def get_rejected_records(feed: DataFrame) -> DataFrame:
    """Return the records that fail key validation, with all columns and a ``reason``."""
    return feed.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def with_batch_date(feed: DataFrame) -> DataFrame:
    """Add each raw record's batch date, or null if it cannot be parsed."""
    return feed.select("*", field(BATCH))


def _get_distinct_batch_dates(loaded: DataFrame) -> DataFrame:
    """Return the distinct batch dates. Two-digit years limit the result to 36,525 rows."""
    in_valid_range = f"{BATCH} BETWEEN DATE '2000-01-01' AND DATE '2099-12-31'"
    return loaded.select(BATCH).filter(in_valid_range).distinct()


def is_unloaded_batch(loaded: DataFrame) -> Column:
    """Return whether the batch date is null or not in ``loaded``. Supports partition pruning."""
    loaded_dates = _get_distinct_batch_dates(loaded).agg(collect_list(BATCH)).scalar()
    return ~coalesce(array_contains(loaded_dates, col(BATCH)), lit(False))


def exclude_loaded_batches(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """The records whose batch is no ``certification_week`` of ``loaded``. Nulls block nothing."""
    loaded_batches = broadcast(_get_distinct_batch_dates(loaded).toDF("_loaded"))
    return feed.join(loaded_batches, field(BATCH) == col("_loaded"), "left_anti")


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest raw record per person-week, with ``record_count`` and ``first_certified``.

    Selects the latest batch, breaking ties by highest pay and then by the greatest raw values in
    column order, so the result is deterministic. Uses an aggregate rather than a window so that
    duplicates are combined before the shuffle, even for skewed keys. ``feed`` must contain only
    valid records.
    """
    batch_date = field("certification_week")
    version = struct(
        batch_date, field("total_pay"), struct(*CLAIMS_FEED.columns).alias("record")
    )
    return (
        feed.groupBy(*PERSON_WEEK_KEY)
        .agg(
            F.max(version).alias("latest"),
            count("*").alias("record_count"),
            F.min(batch_date).alias("first_certified"),
        )
        .select("latest.record.*", "record_count", "first_certified")
    )


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Keep the latest raw record per person-week. Records with a unique key skip the shuffle."""
    duplicate_candidates, unique_records = split_duplicate_candidates(
        feed.select(*CLAIMS_FEED.columns), PERSON_WEEK_KEY
    )
    return union_by_name(
        [
            unique_records,
            get_latest_records(duplicate_candidates).select(*CLAIMS_FEED.columns),
        ]
    )


def extract_certifications(feed: DataFrame) -> DataFrame:
    """Extract the SSN, benefit week, batch date and pay from each valid record."""
    return conform_to_schema(
        filter_valid_records(feed),
        ["ssn", "week_end_date", "certification_week", "total_pay"],
    )


def get_latest_certifications(certifications: DataFrame) -> DataFrame:
    """Return the latest certification per person-week, with its ``first_certified`` batch date."""
    return (
        certifications.groupBy("ssn", "week_end_date")
        .agg(
            F.max(struct("certification_week", "total_pay")).alias("latest"),
            F.min("certification_week").alias("first_certified"),
        )
        .select("ssn", "week_end_date", "latest.*", "first_certified")
    )


def with_benefit_year(claims: DataFrame) -> DataFrame:
    """Replace ``benefit_year_end`` with the benefit year's end date, start date and entry week."""
    return (
        claims.withColumnRenamed("benefit_year_end", "byr_end_date")
        .withColumn("byr_start_date", benefit_year_start("byr_end_date"))
        .withColumn("byr_start_week", benefit_start_week("byr_start_date"))
    )


def summarize_batch_quality(feed: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Report total, invalid, placeholder and late row counts and the maximum lag per batch."""
    is_valid = rejection_reason().isNull()
    row_checks = feed.select(
        field("certification_week"),
        has_placeholder_week().alias("placeholder"),
        when(
            is_valid, datediff(field("certification_week"), field("week_end_date"))
        ).alias("lag"),
    )
    return row_checks.groupBy("certification_week").agg(
        count("*").alias("row_count"),
        count_if(isnull("lag")).alias("unusable_rows"),
        count_if("placeholder").alias("placeholder_rows"),
        count_if(col("lag") > late_after_days).alias("late_rows"),
        F.max("lag").alias("max_lag_days"),
    )
