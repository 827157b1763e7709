"""Full feature pipeline: one labelled, imputed and standardised row per person and cohort."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit

from claimspan.operators import features
from claimspan.operators.crosswalks import filter_to_regions
from claimspan.operators.features import CATEGORIES, FeatureSpec
from claimspan.plans.features.spending import spending_lags
from claimspan.plans.inputs import read_cohort_claims, with_annual_wages
from claimspan.sources.csv_files import read_report, write_reports
from claimspan.sources.tables import COUNTY_REGIONS, INDUSTRY_GROUPS, Source

MODEL_TABLE = "model_table"


class Spells(NamedTuple):
    """Unscaled feature rows before and after wage imputation."""

    observed: DataFrame
    imputed: DataFrame

    def scaled(self, spec: FeatureSpec, by: Sequence[str] = ()) -> DataFrame:
        """Return the model table, with numeric features standardised within each cohort."""
        return features.standardize(self.imputed, spec.numbers, [*by, "cohort"])

    def missing_values(self, spec: FeatureSpec) -> DataFrame:
        """Count nulls per feature before and after imputation."""
        feature_cols = [*CATEGORIES, *spec.numbers]
        before = self.observed.select(lit(True).alias("before"), *feature_cols)
        after = self.imputed.select(lit(False).alias("before"), *feature_cols)
        null_counts = [
            expr(
                f"struct(count_if(before AND {name} IS NULL) AS missing_before,"
                f" count_if(NOT before AND {name} IS NULL) AS missing_after) AS {name}"
            )
            for name in feature_cols
        ]
        wide_df = before.union(after).agg(
            count_if("before").alias("row_count"), *null_counts
        )
        long_df = wide_df.unpivot("row_count", None, "feature", "tally")
        return long_df.select("feature", "row_count", "tally.*")


def build_spells_with_spending(
    spark: SparkSession,
    source: Source,
    spec: FeatureSpec,
    claims: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build labels and features from the cohorts' ``claims`` in counties with spending data."""
    if claims is None:
        claims = read_cohort_claims(spark, source, spec.cohorts)
    # Safe to broadcast: at most 1,000 three-digit county codes per cohort, for any series length.
    spending = broadcast(spending_lags(spark, source, spec=spec))
    with_spending = claims.join(spending, ["county_fips_code", "cohort"])
    crosswalk = INDUSTRY_GROUPS.read(spark, source)
    return features.build_spell_features(
        with_spending, crosswalk, spec, by, carry=spec.spending
    )


def prepare_spells(
    spark: SparkSession,
    source: Source,
    spec: FeatureSpec,
    claims: DataFrame | None = None,
    by: Sequence[str] = (),
) -> Spells:
    """Join prior wages to ``build_spells_with_spending`` output and impute nulls by education."""
    spells = build_spells_with_spending(spark, source, spec, claims, by)
    observed = with_annual_wages(spells, source, spec.wage_year)
    fit_condition = col("cohort") == spec.impute_from if spec.impute_from else lit(True)
    imputed = features.impute_group_means(
        observed, spec.wages, [*by, "education"], fills={spec.wages: fit_condition}
    )
    return Spells(observed, imputed)


def model_table_columns(spec: FeatureSpec) -> dict[str, str]:
    """Return the model table's columns and types. Codes are strings so they stay categorical."""
    return {
        "ssn_id": "bigint",
        "cohort": "string",
        "label": "int",
        "byr_start_week": "date",
        **dict.fromkeys(CATEGORIES, "string"),
        **dict.fromkeys(spec.scaled_numbers, "double"),
    }


def read_model_table(
    spark: SparkSession, path: str, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Read a saved statewide or single-region model table."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in model_table_columns(spec).items()
    )
    # Categorical features are never null, so a null here is the literal code "NA" parsed as null.
    return read_report(spark, path, schema).fillna("NA", list(CATEGORIES))


def build_model_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Build the model table and write it to CSV, with label balance and missing value reports.

    ``spec`` defines the cohorts' entry weeks, the horizon and the other feature settings.
    """
    spells = prepare_spells(spark, source, spec)
    table = spells.scaled(spec).selectExpr(*model_table_columns(spec))
    reports = {
        MODEL_TABLE: table,
        "label_balance": features.compute_label_distribution(spells.observed),
        "missing_values": spells.missing_values(spec),
    }
    write_reports(spark, output, reports)
    return table


def build_regional_spells(
    spark: SparkSession, source: Source, spec: FeatureSpec, regions: Sequence[str]
) -> DataFrame:
    """Build each region's model table using only that region's claim weeks."""
    crosswalk = COUNTY_REGIONS.read(spark, source)
    claims = filter_to_regions(
        read_cohort_claims(spark, source, spec.cohorts), crosswalk, spec.state, regions
    )
    table = prepare_spells(spark, source, spec, claims, by=["region"]).scaled(
        spec, by=["region"]
    )
    return table.selectExpr("region", *model_table_columns(spec))


def regional_model_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    spec: FeatureSpec = FeatureSpec(),
    regions: Sequence[str] = (),
) -> DataFrame:
    """Build a model table for every region in one pass, and write each to its own directory."""
    table = build_regional_spells(spark, source, spec, regions)
    cohort_sizes = table.groupBy("region", "cohort").agg(count("*").alias("people"))
    output = write_reports(
        spark, output, {"regional_model_tables": table}, split_by=["region"]
    )
    write_reports(spark, output, {"regional_people": cohort_sizes})
    return table


def missing_feature_values(
    spark: SparkSession, source: Source, *, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Count the model table's missing values per feature, before and after imputation."""
    return prepare_spells(spark, source, spec).missing_values(spec)
