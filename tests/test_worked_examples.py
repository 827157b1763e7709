"""Test jobs on small tables against hand-calculated results. All personal data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import count
from unittest.mock import patch

import pytest
from pytest import approx

from claimspan import plans
from claimspan.operators.keys import KeyViolationError
from claimspan.plans.release import revisions
from tests.stops import Stopped
from tests.support import (
    SPRING_ENTRY_WEEK,
    SUMMER_ENTRY_WEEK,
    claim_weeks,
    make_feed_record,
    get_latest_request_dir,
    rows,
    read_report_lines,
    make_wage_record,
    write_source,
)

CROSSWALKS = {
    "industry_groups": [
        {"naics_maj_code": "23", "naics_maj_code_rv": "23"},
        {"naics_maj_code": "31", "naics_maj_code_rv": "31-33"},
    ],
    "county_regions": [
        {"fips": 17001, "region": "North"},
        {"fips": 17003, "region": "South"},
    ],
    "county_labor": [
        {"fips": fips, "year": 2019, "labor_force": 200} for fips in ["001", "003"]
    ],
}
BUILDING = {"naics_code": "236115"}
MAKING = {"naics_code": "311111"}
NORTH = {"county_fips_code": "001"}
SOUTH = {"county_fips_code": "003"}
_ID_COUNTER = count(1_000)


def get_week_end_date(week_number: int) -> date:
    return SPRING_ENTRY_WEEK + timedelta(weeks=week_number - 1)


def make_claimant_records(num_claimants: int, weeks, **columns) -> list[dict]:
    """Build panel rows for new claimants with the same claim weeks and column values."""
    return [
        row
        for _ in range(num_claimants)
        for row in claim_weeks(next(_ID_COUNTER), weeks, **columns)
    ]


def scored(model: str, *labels_and_scores: tuple) -> list[dict]:
    return [
        {"model": model, "ssn_id": ssn_id, "label": label, "predict_score": score}
        for ssn_id, (label, score) in enumerate(labels_and_scores)
    ]


@pytest.fixture
def tables(tmp_path):
    return lambda **records: write_source(
        tmp_path / "source", **{**CROSSWALKS, **records}
    )


def test_upsert_audit_classifies_each_outcome(spark, tables):
    loaded_batch = date(2021, 1, 2)
    new_batch = date(2020, 12, 26)
    source = tables(
        person_ids=[{"ssn_id": 1, "ssn": "ann"}],
        claim_weeks=claim_weeks(1, [1], certification_week=loaded_batch)
        + claim_weeks(1, [2]),
        claims_feed=[
            make_feed_record("ann", "20200328", "122620", total_pay="1"),
            make_feed_record("ann", "20200404", "122620", total_pay="20"),
            make_feed_record("ann", "20200404", "122620", total_pay=" 3"),
            make_feed_record("ann", "20200411", "122620", total_pay="x"),
            make_feed_record("ann", "20200418", "010221", total_pay="9"),
            make_feed_record("bo", "20200328", "122620", total_pay="4"),
            make_feed_record("bo", "20200404", "122620", total_pay="5"),
            make_feed_record("bo", "19691231", "122620"),
            make_feed_record("bo", "20200404", "023020"),
        ],
    )
    assert rows(plans.upsert_audit(spark, source)) == [
        (new_batch, "new_person", 2, 1, 9, 0),
        (new_batch, "new_week", 1, 1, 0, 0),
        (new_batch, "replace", 1, 1, 20, 100),
        (new_batch, "stale", 1, 1, 1, 100),
    ]
    batches_df = plans.new_batches(spark, source)
    assert rows(batches_df) == [
        (new_batch, 7, 0, True, 6),
        (loaded_batch, 1, 1, False, 0),
    ]


def test_only_missing_and_conflicting_wage_keys_are_violations(spark, tables):
    reports = [("ann", "a", "5"), ("ann", "a", "5"), ("bo", "a", "5"), ("bo", "a", "5")]
    reports += [("bo", "a", None), ("", "a", "1"), (None, "a", None)]
    feed = [
        *(make_wage_record(*report) for report in reports),
        make_wage_record("ann", "a", "6", year=2018),
    ]
    assert rows(plans.wage_key_violations(spark, tables(wage_feed=feed))) == [
        (1, None, "a", "missing_key", 1, 1, None, None),
        (1, "", "a", "missing_key", 1, 1, Decimal(1), Decimal(1)),
        (1, "bo", "a", "conflict", 3, 2, Decimal(5), Decimal(5)),
    ]


def test_weeks_are_numbered_by_batch_filing_and_benefit_year(spark, tables):
    first_batch = claim_weeks(
        1, [1, 2], certification_week=get_week_end_date(3), date_filed=SPRING_ENTRY_WEEK
    )
    panel = first_batch + claim_weeks(1, [5], date_filed=SPRING_ENTRY_WEEK)
    panel += claim_weeks(1, [6], byr_start_week=None)
    assert rows(plans.claim_sequences(spark, tables(claim_weeks=panel))) == [
        (1, get_week_end_date(1), 2, 1, 1),
        (1, get_week_end_date(2), 1, 2, 2),
        (1, get_week_end_date(5), 2, 3, 5),
        (1, get_week_end_date(6), 1, 1, None),
    ]


def test_weekly_stock_sums_new_continuing_and_returning_claimants(spark, tables):
    panel = (
        make_claimant_records(1, [1, 2, 3])
        + make_claimant_records(2, [1, 3])
        + make_claimant_records(4, [2])
    )
    panel += make_claimant_records(1, [1], claim_type=2) + make_claimant_records(
        9, [1, 2], program_type=2
    )
    assert rows(plans.stock_and_inflow(spark, tables(claim_weeks=panel))) == [
        (get_week_end_date(1), 4, 3, 4, 0, 0, 3),
        (get_week_end_date(2), 5, 0, 4, 1, 0, 4),
        (get_week_end_date(3), 3, 0, 0, 1, 2, None),
    ]


def test_attribute_changes_include_reverted_and_nulled_values(spark, tables):
    birth_date = date(1990, 1, 2)
    panel = claim_weeks(1, [1, 2, 4], gender=1, race=2) + claim_weeks(
        1, [3], gender=2, race=2
    )
    panel += claim_weeks(2, [1], birth_date=birth_date) + claim_weeks(2, [2])
    assert rows(plans.attribute_changes(spark, tables(claim_weeks=panel))) == [
        (1, "gender", 2, "1", "1", get_week_end_date(3)),
        (2, "birth_date", 2, "1990-01-02", None, get_week_end_date(2)),
    ]


def test_industry_change_is_measured_four_weeks_after_overall_peak(spark, tables):
    panel = (
        make_claimant_records(2, [1, 2, 6], **BUILDING)
        + make_claimant_records(1, [6], **BUILDING)
        + make_claimant_records(2, [1, 2])
    )
    panel += make_claimant_records(4, [1, 2], **MAKING) + make_claimant_records(
        1, [6], **MAKING
    )
    panel += make_claimant_records(1, [2], naics_code="990000")
    assert rows(plans.industry_change_after_peak(spark, tables(claim_weeks=panel))) == [
        (None, get_week_end_date(2), 3, 2, 0, -2, -1.0),
        ("23", get_week_end_date(2), 2, 2, 3, 1, 0.5),
        ("31-33", get_week_end_date(2), 1, 4, 1, -3, -0.75),
    ]


def test_exit_gap_is_industry_rate_minus_overall_rate(spark, tables):
    panel = make_claimant_records(1, [1, 13, 26], **BUILDING) + make_claimant_records(
        1, [13], **BUILDING
    )
    panel += make_claimant_records(4, [1], **MAKING) + make_claimant_records(
        2, [1, 13], naics_code="0"
    )
    assert rows(plans.industry_exit_gaps(spark, tables(claim_weeks=panel))) == [
        ("23", 2, 0.0, 0.5, -0.5, -0.375),
        ("31-33", 4, 1.0, 1.0, 0.5, 0.125),
    ]


def test_top_occupations_are_ranked_at_regional_peak_week(spark, tables):
    panel = [
        row
        for code in "abcdef"
        for row in make_claimant_records(1, [1], occupation_major_code=code, **NORTH)
    ]
    panel += make_claimant_records(1, [1, 2, 3], occupation_major_code="f", **NORTH)
    panel += make_claimant_records(
        2, [1], occupation_major_code="a", **SOUTH
    ) + make_claimant_records(2, [2], **SOUTH)
    panel += make_claimant_records(1, [2], occupation_major_code="b", **SOUTH)
    assert rows(
        plans.regional_top_occupations(spark, tables(claim_weeks=panel)),
        *["region", "occupation_major_code", "week_end_date"],
        *["peak_week", "peak_rank", "claimant_count"],
    ) == [
        *(
            ("North", code, get_week_end_date(1), get_week_end_date(1), rank, 1)
            for rank, code in enumerate("abcd", 2)
        ),
        ("North", "f", get_week_end_date(1), get_week_end_date(1), 1, 2),
        ("North", "f", get_week_end_date(2), get_week_end_date(1), 1, 1),
        ("South", "b", get_week_end_date(2), get_week_end_date(2), 1, 1),
    ]


def test_sweep_uses_exclusive_thresholds_and_breaks_ties_by_lowest_threshold(
    spark, tables
):
    scores = scored(
        "m", (1, 0.8), (1, 0.5), (0, 0.3), (0, 0.6), (1, None), (0, float("nan"))
    )
    sweep_df = plans.threshold_sweep(spark, tables(holdout_scores=scores))
    assert sweep_df.count() == 19
    assert rows(sweep_df.filter("is_best OR threshold_pct IN (25, 60, 80)")) == [
        ("m", 25, 4, 2, 0.5, 0.5, 1.0, False),
        ("m", 30, 3, 2, 0.75, 2 / 3, 1.0, True),
        ("m", 60, 1, 1, 0.75, 1.0, 0.5, False),
        ("m", 80, 0, 0, 0.5, None, 0.0, False),
    ]


def test_outreach_selects_top_decile_rounded_down_and_excludes_null_scores(
    spark, tables
):
    tied_scores = scored("tied", *[(0, 0.5)] * 29)
    sparse_scores = scored("sparse", (0, None), (1, 0.1), *[(0, None)] * 18)
    assert rows(
        plans.outreach_list(spark, tables(holdout_scores=tied_scores + sparse_scores))
    ) == [
        ("sparse", 1, 1, 0.1, 2),
        ("tied", 0, 1, 0.5, 1),
        ("tied", 1, 2, 0.5, 2),
    ]


def test_dummy_encoding_is_fitted_on_training_cohort_only(spark, tables):
    panel = claim_weeks(1, [1], gender=2, **BUILDING) + claim_weeks(
        2, [1], gender=1, **MAKING
    )
    panel += claim_weeks(
        3, [1], SUMMER_ENTRY_WEEK, gender=1, occupation_major_code="11"
    )
    assert rows(plans.encode_categories(spark, tables(claim_weeks=panel))) == [
        (1, "train", [], 0, 2),
        (2, "train", ["gender=Male", "naics_maj_code_rv=31-33"], 0, 2),
        (3, "test", ["gender=Male"], 2, 2),
    ]


def test_combined_occupations_count_distinct_claimants(spark, tables):
    def make_occupation_records(code, ssn_ids, week_number, county) -> list[dict]:
        columns = {"occupation_major_code": code, **county}
        return [
            row
            for ssn_id in ssn_ids
            for row in claim_weeks(ssn_id, [week_number], **columns)
        ]

    panel = make_occupation_records(
        "11", range(10), 1, NORTH
    ) + make_occupation_records("13", range(6), 2, NORTH)
    panel += make_occupation_records(None, range(5, 10), 3, NORTH)
    panel += make_occupation_records(
        "11", range(5), 4, SOUTH
    ) + make_occupation_records("13", range(4, 9), 5, SOUTH)
    assert rows(plans.combine_small_groups(spark, tables(claim_weeks=panel))) == [
        ("001", "11", 1, 10),
        ("001", "Combined", 2, 10),
        ("003", "Combined", 2, None),
    ]


def test_biweekly_periods_count_claimants_active_in_either_week(spark, tables):
    panel = make_claimant_records(9, [1, 3, 5, 7], **BUILDING) + make_claimant_records(
        1, [4, 6], **BUILDING
    )
    panel += make_claimant_records(9, [2, 3, 4], **BUILDING) + make_claimant_records(
        1, [0], **BUILDING
    )
    assert rows(plans.biweekly_exit_rates(spark, tables(claim_weeks=panel))) == [
        ("23", 1, 20, 20, 0, 0.0),
        ("23", 3, 10, 20, 10, 0.5),
    ]


def test_payroll_release_requires_ten_employers_regardless_of_headcount(
    spark, tables, tmp_path
):
    small_employer_wages = [
        make_wage_record("ann", f"small{n}", str(2**n)) for n in range(11)
    ]
    large_employer_wages = [
        make_wage_record(f"person{n}", "large", "1") for n in range(10)
    ]
    source = tables(
        wage_feed=[
            *small_employer_wages,
            *large_employer_wages,
            make_wage_record("bo", "unpaid", None),
        ]
    )
    released_df = plans.employer_payroll_release(spark, source, str(tmp_path))
    assert rows(released_df) == [(1, "1-9", 11, approx(36))]
    request_dir = get_latest_request_dir(spark, tmp_path)
    assert read_report_lines(request_dir / "export" / "employer_payroll")[1:] == [
        "1,1-9,36.0"
    ]
    assert read_report_lines(request_dir / "support" / "employer_payroll")[1:] == [
        "1,1-9,11",
        "1,10-99,1",
    ]


def test_weekly_median_and_county_rate_exports_suppress_small_cells(
    spark, tables, tmp_path
):
    panel = [
        row
        for n in range(11)
        for row in make_claimant_records(1, [1], total_pay=2**n, **NORTH)
    ]
    panel += make_claimant_records(
        9, [1], total_pay=None, **SOUTH
    ) + make_claimant_records(9, [2], **SOUTH)
    source = tables(claim_weeks=panel)
    plans.fuzzy_median_pay(spark, source, str(tmp_path))
    plans.masked_county_rates(spark, source, str(tmp_path))
    report_paths = tmp_path.glob("request-*/*port/*")
    assert {
        f"{path.parent.name}/{path.name}": read_report_lines(path)[1:]
        for path in report_paths
    } == {
        "export/fuzzy_median": ["2020-03-28,36.0"],
        "support/fuzzy_median": ["2020-03-28,11,false"],
        "export/county_rates": ["001,200,false,11,0.055", "003,200,true,NA,NA"],
        "support/county_rates": ["001,200,11,0.055", "003,200,9,0.045"],
    }


def test_grouped_pay_release_requires_ten_distinct_claimants(spark, tables, tmp_path):
    panel = [
        row
        for n in range(11)
        for row in make_claimant_records(1, [1], total_pay=2**n, **BUILDING)
    ]
    panel += make_claimant_records(
        9, [1, 2, 3], **MAKING, **SOUTH
    ) + make_claimant_records(1, [1], **SOUTH)
    released_df = plans.grouped_pay_release(
        spark, tables(claim_weeks=panel), str(tmp_path)
    )
    assert rows(released_df) == [
        ("industry", "23", 11, 11, approx(6), approx(36), approx(192), True),
        ("region", "South", 28, 10, 100, 100, 100, True),
    ]
    request_dir = get_latest_request_dir(spark, tmp_path)
    export_lines = read_report_lines(request_dir / "export" / "pay_by_industry")
    assert export_lines == ["category,fuzzy_q1,fuzzy_med,fuzzy_q3", "23,6.0,36.0,192.0"]
    support_lines = read_report_lines(request_dir / "support" / "pay_by_industry")
    assert support_lines[1:] == ["23,11,11,true", "31-33,27,9,true"]


def test_subgroup_charts_and_reports_use_selected_dimension_and_region(
    spark, tables, tmp_path
):
    panel = make_claimant_records(
        1, [1, 2], occupation_major_code="07", total_pay=None, **NORTH
    )
    panel += make_claimant_records(
        2, [1], occupation_major_code="NA", **NORTH
    ) + make_claimant_records(5, [1, 2, 3], **SOUTH)
    options = {
        "dimensions": ["occupation"],
        "regions": ["North"],
        "output": str(tmp_path),
    }
    points_df = plans.regional_subgroup_charts(
        spark, tables(claim_weeks=panel), **options
    )
    assert rows(points_df.drop("region", "dimension")) == [
        ("attrition", "07", None, 1, 2, 1.0),
        ("attrition", "07", None, 2, 2, 1.0),
        ("attrition", "NA", None, 1, 1, 1.0),
        ("count_trends", "07", get_week_end_date(1), None, 2, 1.0),
        ("count_trends", "NA", get_week_end_date(1), None, 1, 2.0),
        ("pay_trends", "07", get_week_end_date(1), None, 2, None),
        ("pay_trends", "NA", get_week_end_date(1), None, 1, 100.0),
        ("peak_bars", "07", get_week_end_date(1), None, 2, 1.0),
        ("peak_bars", "NA", get_week_end_date(1), None, 1, 2.0),
    ]
    _, *totals = read_report_lines(tmp_path / "region_counts")
    assert totals == ["2020-03-28,North,3", "2020-04-04,North,1"]
    assert (
        read_report_lines(tmp_path / "subgroup_pay")[1]
        == "2020-03-28,North,occupation,07,NA"
    )


def test_weekly_release_reports_added_revised_and_withdrawn_cells(
    spark, tables, tmp_path
):
    regular_claim = {
        "program_type": "1",
        "sub_program_type": "1",
        "claim_type": "2",
        "total_pay": "100",
    }
    panel = claim_weeks(1, [1], claim_type=2, **BUILDING) + make_claimant_records(
        9, [1], **BUILDING, **NORTH
    )
    source_tables = {
        "claim_weeks": panel + make_claimant_records(10, [1], **MAKING),
        "person_ids": [{"ssn_id": 1, "ssn": "ann"}],
        "claims_feed": [
            make_feed_record(
                ssn, "20200328", "122620", claimant_county_resident="1", **regular_claim
            )
            for ssn in ["ann", "bo"]
        ],
    }
    output_dir = tmp_path / "out"

    def run_release(warehouse: str) -> list[tuple]:
        return rows(
            plans.release_revisions(
                spark, source, str(tmp_path / warehouse), str(output_dir)
            )
        )

    source = tables(**source_tables)
    expected = [
        ("county_rates", "001", "added", None, None, 0.055, 11),
        ("exit_rates", "1", "unchanged", 0.0, 19, 0.0, 19),
        ("fuzzy_median", "2020-03-28", "revised", 100.0, 20, 100.0, 21),
        ("industry_counts", "23", "withdrawn", 10.0, 10, None, None),
        ("industry_counts", "31-33", "unchanged", 10.0, 10, 10.0, 10),
    ]
    with patch.object(revisions, "write_exports", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        run_release("warehouse")
    assert run_release("warehouse") == expected
    request_dir = get_latest_request_dir(spark, output_dir)
    assert not (request_dir / "export" / "revisions").exists()
    assert len(read_report_lines(request_dir / "support" / "revisions")) == 1 + len(
        expected
    )
    assert [status for _, _, status, *_ in run_release("warehouse")] == [
        "unchanged"
    ] * 4

    published_paths = sorted(output_dir.glob("request-*/**/*"))
    source = tables(**{**source_tables, "claim_weeks": panel + panel})
    with pytest.raises(KeyViolationError):
        run_release("other warehouse")
    assert sorted(output_dir.glob("request-*/**/*")) == published_paths


def test_calendar_gaps_fills_missing_weeks_and_flags_axis_ticks(spark, tables):
    panel = make_claimant_records(
        2, [-2, 1], certification_week=date(2020, 3, 29)
    ) + make_claimant_records(1, [3])
    week_ends = ["20201226", "20201226", "20210104", "19691231"]
    feed = [
        make_feed_record("", week_ends[0], "020621"),
        *(make_feed_record("ann", week_end, "010921") for week_end in week_ends),
    ]
    assert rows(
        plans.calendar_gaps(spark, tables(claim_weeks=panel, claims_feed=feed))
    ) == [
        ("feed_batches", date(2021, 1, 9), 3, 0, False, 0, False),
        ("feed_weeks", date(2020, 12, 26), 2, 0, False, 0, False),
        ("feed_weeks", date(2021, 1, 2), 0, 0, True, 1, True),
        ("feed_weeks", date(2021, 1, 9), 1, 1, False, 0, False),
        ("panel_batches", get_week_end_date(2), 4, 4, False, 0, False),
        ("panel_weeks", get_week_end_date(-2), 2, 0, False, 0, False),
        ("panel_weeks", get_week_end_date(-1), 0, 0, True, 2, True),
        ("panel_weeks", get_week_end_date(0), 0, 0, True, 2, False),
        ("panel_weeks", get_week_end_date(1), 2, 0, False, 0, True),
        ("panel_weeks", get_week_end_date(2), 0, 0, True, 1, False),
        ("panel_weeks", get_week_end_date(3), 1, 0, False, 0, True),
    ]


def test_benefit_exhaustion_uses_first_final_payment_across_claims(spark, tables):
    final_payment = {"last_payment_indicator": 1}
    with_earnings = {"earned_income": 50}
    panel = claim_weeks(1, range(1, 14), **BUILDING) + claim_weeks(
        1, [26, 30], **final_payment
    )
    panel += claim_weeks(2, [1], **BUILDING)
    panel += claim_weeks(
        2, [15], SUMMER_ENTRY_WEEK, claim_type=2, **final_payment, **with_earnings
    )
    panel += claim_weeks(3, [0], **final_payment, **with_earnings) + claim_weeks(
        3, [30], **final_payment
    )
    panel += claim_weeks(3, [31], **with_earnings)
    panel += claim_weeks(4, [1]) + claim_weeks(4, [40], program_type=2, **final_payment)
    panel += claim_weeks(5, [1], SUMMER_ENTRY_WEEK, **final_payment)
    assert rows(plans.benefit_exhaustion_report(spark, tables(claim_weeks=panel))) == [
        ("industry", "23", 2, 2, 1.0, 27.0, 1, 1),
        ("industry", "Unknown", 2, 1, 0.5, 30.0, 1, 0),
        ("label", "0", 3, 2, 2 / 3, 29.0, 2, 1),
        ("label", "1", 1, 1, 1.0, 26.0, 0, 0),
        ("state", "all", 4, 3, 0.75, 28.0, 2, 1),
    ]
