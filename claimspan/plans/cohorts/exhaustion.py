"""Exhaustion rates for regular benefits, and whether the long-spell label predicts exhaustion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from claimspan.operators.cohorts import assign_cohorts
from claimspan.operators.cross_section import filter_weeks_since
from claimspan.operators.crosswalks import INDUSTRY
from claimspan.operators.exhaustion import compute_exhaustion_rates, with_final_payments
from claimspan.operators.features import FeatureSpec, build_spell_features
from claimspan.sources.tables import CLAIM_WEEKS, INDUSTRY_GROUPS, Source
from claimspan.study import BENEFIT_WEEKS, HORIZON_WEEKS, SPRING_ENTRY_WEEKS


def benefit_exhaustion_report(
    spark: SparkSession,
    source: Source,
    *,
    entry_weeks: Sequence[date] = SPRING_ENTRY_WEEKS,
    horizon: int = HORIZON_WEEKS,
    benefit_weeks: int = BENEFIT_WEEKS,
) -> DataFrame:
    """Compute a cohort's regular benefit exhaustion rates statewide, by industry and by label.

    No cell suppression is applied, so the report is for internal use only.
    """
    panel = CLAIM_WEEKS.read(spark, source)
    spec = FeatureSpec({"followed": entry_weeks}, horizon)
    claims = assign_cohorts(panel, spec.cohorts)
    spells = build_spell_features(claims, INDUSTRY_GROUPS.read(spark, source), spec)
    members = spells.select("ssn_id", "byr_start_week", INDUSTRY, "label")
    final_payments = with_final_payments(
        members, filter_weeks_since(panel, min(entry_weeks))
    )
    dimension_map = expr(
        f"map('state', 'all', 'industry', {INDUSTRY}, 'label', string(label))"
    )
    exploded = final_payments.select(
        "*", explode(dimension_map).alias("dimension", "category")
    )
    return compute_exhaustion_rates(exploded, ["dimension", "category"], benefit_weeks)
