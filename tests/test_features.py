"""Tests for labels, features, imputation, scaling and the options that prevent data leakage."""

from datetime import date, timedelta

import pytest

from claimspan import plans
from claimspan.operators.features import FeatureSpec, standardize
from claimspan.plans.features.model_table import prepare_spells, read_model_table
from claimspan.runtime import create_small_dataframe
from tests.support import (
    SPRING_ENTRY_WEEK,
    SUMMER_ENTRY_WEEK,
    claim_weeks,
    rows,
    read_report_lines,
    make_wage_record,
    write_source,
)

WEEKS_1_TO_13 = range(1, 14)
WITHOUT_WEEK_5 = [week for week in range(1, 21) if week != 5]


def make_spending_record(day: date, value: float) -> dict:
    date_parts = {"year": day.year, "month": day.month, "day": day.day}
    return {"county_fips": 17001, **date_parts, "spend_all": value}


@pytest.mark.parametrize(("first_week", "early_claimer"), [(None, 1), (1, 0)])
def test_long_spell_label_requires_thirteen_weeks_within_horizon(
    spark, tmp_path, first_week, early_claimer
):
    panel = claim_weeks(1, WEEKS_1_TO_13) + claim_weeks(2, WITHOUT_WEEK_5)
    panel += claim_weeks(3, [0, *WITHOUT_WEEK_5]) + claim_weeks(4, [14])
    source = write_source(tmp_path, claim_weeks=panel)
    labels = plans.spell_labels(spark, source, spec=FeatureSpec(first_week=first_week))
    assert rows(labels, "ssn_id", "label") == [(1, 1), (2, 0), (3, early_claimer)]


def test_claimant_features_respect_feature_spec(spark, tmp_path):
    first = claim_weeks(
        1, [1], total_pay=100, birth_date=date(2015, 1, 1), naics_code="551111"
    )
    later = claim_weeks(1, [2], total_pay=200) + claim_weeks(1, [3], total_pay=None)
    source = write_source(tmp_path, claim_weeks=first + later)
    columns = ["age", "avg_total_pay", "naics_maj_code_rv"]
    spec = FeatureSpec(min_age=16, pay_weeks=2, industry_overrides={"55": "54"})
    assert rows(plans.claimant_features(spark, source), *columns) == [
        (14, None, "Unknown")
    ]
    assert rows(plans.claimant_features(spark, source, spec=spec), *columns) == [
        (16, 150, "54")
    ]


def test_spending_lags_cross_year_boundary(spark, tmp_path):
    entry_week = date(2021, 1, 9)
    spending = [
        make_spending_record(entry_week - timedelta(weeks=lag), lag)
        for lag in [1, 4, 53]
    ]
    source = write_source(tmp_path, county_spending=spending)
    lags = plans.spending_lags(
        spark, source, spec=FeatureSpec(cohorts={"winter": [entry_week]})
    )
    assert rows(lags) == [("001", "winter", 1.0, 4.0, None)]


@pytest.mark.parametrize(("impute_from", "filled"), [(None, 20.0), ("cohort1", 10.0)])
def test_imputation_can_exclude_test_cohort(spark, tmp_path, impute_from, filled):
    entry_weeks = {1: SPRING_ENTRY_WEEK, 2: SUMMER_ENTRY_WEEK, 3: SPRING_ENTRY_WEEK}
    source = write_source(
        tmp_path,
        claim_weeks=[
            claim_weeks(p, [1], e, county_fips_code="001")[0]
            for p, e in entry_weeks.items()
        ],
        county_spending=[
            make_spending_record(week - timedelta(7), 0.1)
            for week in [SPRING_ENTRY_WEEK, SUMMER_ENTRY_WEEK]
        ],
        person_ids=[{"ssn_id": 1, "ssn": "ann"}, {"ssn_id": 2, "ssn": "bo"}],
        wage_feed=[
            make_wage_record("ann", "a", "10.00"),
            make_wage_record("bo", "a", "30.00"),
        ],
    )
    spells = prepare_spells(spark, source, FeatureSpec(impute_from=impute_from))
    assert rows(spells.imputed, "ssn_id", "wages_2019") == [
        (1, 10.0),
        (2, 30.0),
        (3, filled),
    ]


def test_standardize_uses_sample_stddev_and_skips_constant_groups(spark):
    values = {"a": [1.0, 2.0, 3.0, None], None: [0.3, 0.1 + 0.2], "lone": [5.0]}
    records = [{"g": group, "x": x} for group, xs in values.items() for x in xs]
    scaled = standardize(
        create_small_dataframe(spark, records, "g string, x double"), ["x"], ["g"]
    )
    assert rows(scaled.dropna(subset="x_scaled")) == [
        ("a", -1.0),
        ("a", 0.0),
        ("a", 1.0),
    ]
    assert scaled.count() == len(records)


def test_model_table_round_trips(spark, awkward_source, tmp_path):
    df = plans.build_model_table(spark, awkward_source, str(tmp_path))
    assert {"NA", "", " 5"} <= {code for (code,) in rows(df, "occupation_code")}
    assert rows(read_model_table(spark, str(tmp_path / "model_table"))) == rows(df)
    assert (
        read_report_lines(tmp_path / "label_balance")[0]
        == "cohort,label,freq,cohort_pop,share"
    )
    assert len(read_report_lines(tmp_path / "missing_values")) == 1 + 13


def test_region_partition_can_be_read_independently(spark, awkward_source, tmp_path):
    df = plans.regional_model_table(spark, awkward_source, str(tmp_path))
    south_df = read_model_table(
        spark, str(tmp_path / "regional_model_tables" / "region=South")
    )
    assert rows(south_df) == rows(df.filter("region = 'South'").drop("region")) != []
    assert read_report_lines(tmp_path / "regional_people")[0] == "region,cohort,people"
