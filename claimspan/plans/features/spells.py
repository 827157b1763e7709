"""Standalone feature engineering steps for claim weeks, and their upstream data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit

from claimspan.functions.dates import week_number
from claimspan.functions.recodes import DEMOGRAPHIC_CODES
from claimspan.operators import features
from claimspan.operators.encoding import encode_dummies, split_label
from claimspan.operators.features import CATEGORIES, SPELL_KEY, FeatureSpec
from claimspan.operators.profiling import find_changed_attributes, count_nulls
from claimspan.plans.inputs import read_cohort_claims, with_annual_wages
from claimspan.runtime import checkpoint
from claimspan.sources.tables import CLAIM_WEEKS, INDUSTRY_GROUPS, Source
from claimspan.study import COHORTS, HORIZON_WEEKS, TRAIN_COHORT, Cohorts


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and people with missing values in each column of the claims panel."""
    return count_nulls(CLAIM_WEEKS.read(spark, source), list(CLAIM_WEEKS.columns))


def attribute_changes(
    spark: SparkSession,
    source: Source,
    *,
    attributes: Sequence[str] = (*DEMOGRAPHIC_CODES, "education", "birth_date"),
) -> DataFrame:
    """Find people whose supposedly constant attributes differ between their records."""
    return find_changed_attributes(CLAIM_WEEKS.read(spark, source), attributes)


def entry_week_repairs(
    spark: SparkSession, source: Source, *, cohorts: Cohorts = COHORTS
) -> DataFrame:
    """List claim weeks whose entry week is after the spell's earliest, with the repaired values."""
    return (
        read_cohort_claims(spark, source, cohorts)
        .withColumn("repaired_start_week", features.earliest_entry())
        .filter("byr_start_week > repaired_start_week")
        .select(
            "ssn_id",
            "week_end_date",
            "cohort",
            "byr_start_week",
            "repaired_start_week",
            week_number().alias("week_number"),
            week_number(entry="repaired_start_week").alias("repaired_week_number"),
        )
    )


def spell_labels(
    spark: SparkSession, source: Source, *, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Label whether each cohort member is a slow exiter (claimed for the entire horizon)."""
    repaired = features.repair_entry_weeks(
        read_cohort_claims(spark, source, spec.cohorts)
    )
    return features.label_spells(repaired, spec.horizon, first_week=spec.first_week)


def label_balance(
    spark: SparkSession,
    source: Source,
    *,
    cohorts: Cohorts = COHORTS,
    horizons: Sequence[int] = (6, HORIZON_WEEKS),
) -> DataFrame:
    """Count fast and slow exiters per cohort for each horizon."""
    repaired = features.repair_entry_weeks(read_cohort_claims(spark, source, cohorts))
    per_horizon = repaired.withColumn("horizon", explode(lit(list(horizons))))
    spells = features.label_spells(per_horizon, col("horizon"), by=["horizon"])
    return features.compute_label_distribution(spells, ["horizon", "cohort"])


def claimant_features(
    spark: SparkSession, source: Source, *, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Build unscaled features per cohort member: first-record attributes, age and mean pay."""
    claims = read_cohort_claims(spark, source, spec.cohorts)
    return features.build_spell_features(
        claims, INDUSTRY_GROUPS.read(spark, source), spec
    ).drop("label")


def impute_wages(
    spark: SparkSession, source: Source, *, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Impute missing wages with education group means, in pooled and training-only variants."""
    spells = claimant_features(spark, source, spec=spec).select(*SPELL_KEY, "education")
    fit_conditions = {
        "wages_pooled": lit(True),
        "wages_train_only": col("cohort") == TRAIN_COHORT,
    }
    with_wages = with_annual_wages(spells, source, spec.wage_year)
    return features.impute_group_means(
        with_wages, spec.wages, ["education"], fit_conditions
    ).select(*spells.columns, isnull(spec.wages).alias("imputed"), *fit_conditions)


def encode_categories(
    spark: SparkSession, source: Source, *, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Apply a temporal train/test split and dummy-encode categories using the training levels."""
    spells = claimant_features(spark, source, spec=spec)
    with_split = spells.select("ssn_id", split_label().alias("split"), *CATEGORIES)
    return encode_dummies(checkpoint(with_split), ["ssn_id", "split"])
