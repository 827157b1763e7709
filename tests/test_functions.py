"""Tests for column expressions, checked against Python's datetime and hand-picked edge cases."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_add, lit

from claimspan.functions import dates, labels, measures, parsing, recodes
from claimspan.runtime import create_small_dataframe


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Return a helper that evaluates an expression per input value, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def evaluate_cases(
        expression, cases: dict, sql_type: str, column: str = "x"
    ) -> dict:
        df = create_small_dataframe(
            spark, [{column: case} for case in cases], f"{column} {sql_type}"
        )
        results = df.select(expression(col(column))).collect()
        return {case: result[0] for case, result in zip(cases, results)}

    return evaluate_cases


def test_week_functions_match_python_datetime(spark):
    days = [date(1995, 1, 1) + timedelta(offset) for offset in range(13_000)]
    weeks_df = create_small_dataframe(
        spark, [{"day": day} for day in days], "day date"
    ).select(
        "day",
        dates.week_ending("day"),
        dates.benefit_start_week("day"),
        dates.epi_week("day"),
    )
    for day, saturday, start_week, epi_week in weeks_df.collect():
        assert saturday.weekday() == 5 and 0 <= (saturday - day).days <= 6
        assert start_week.weekday() == 5 and 1 <= (start_week - day).days <= 7
        wednesday = saturday - timedelta(3)
        assert (wednesday - timedelta(weeks=epi_week - 1)).year == wednesday.year
        assert (wednesday - timedelta(weeks=epi_week)).year < wednesday.year


def test_week_number_truncates_toward_zero(evaluate):
    entry = lit(date(2020, 3, 28))
    cases = {-14: -1, -7: 0, -3: 1, 0: 1, 6: 1, 7: 2, None: None}
    assert (
        evaluate(lambda x: dates.week_number(date_add(entry, x), entry), cases, "int")
        == cases
    )


def test_benefit_year_start_handles_leap_day(evaluate):
    cases = {date(2021, 2, 28): date(2020, 2, 29), date(2020, 2, 29): date(2019, 3, 1)}
    assert evaluate(dates.benefit_year_start, cases, "date") == cases


def test_parse_date_requires_valid_eight_digit_date(evaluate):
    invalid = [
        "20210229",
        "15000229",
        "00000101",
        "2020121",
        " 20200328",
        "20200328\n",
        "",
    ]
    cases = {"20200229": date(2020, 2, 29), None: None, **dict.fromkeys(invalid)}
    assert evaluate(parsing.parse_date, cases, "string") == cases


def test_parse_batch_date_reads_mmddyy_in_2000s(evaluate):
    cases = {"010921": date(2021, 1, 9), "123199": date(2099, 12, 31)}
    cases |= dict.fromkeys(["133220", "10921"])
    assert evaluate(parsing.parse_batch_date, cases, "string") == cases


def test_parse_integer_accepts_only_sign_digits_and_surrounding_spaces(evaluate):
    invalid = ["2147483648", "1.0", "1e2", "\t1", "1 2", "+", "", None]
    cases = {" 007 ": 7, "+3": 3, "-2147483648": -(2**31), **dict.fromkeys(invalid)}
    assert evaluate(parsing.parse_integer, cases, "string") == cases


def test_parse_number_rejects_nan_infinity_and_type_suffixes(evaluate):
    cases = {
        "-045.5": -45.5,
        "+.5": 0.5,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        "": None,
    }
    assert evaluate(parsing.parse_number, cases, "string") == cases


def test_parses_flags_and_county_codes(evaluate):
    flags = {"Y": 1, "y": 0, "N": 0, "": 0, None: None}
    counties = {"7": "007", "17057": "170", "": "000", None: None}
    assert evaluate(parsing.parse_flag, flags, "string") == flags
    assert evaluate(parsing.county_code, counties, "string") == counties


def test_age_band_bounds_are_inclusive(evaluate):
    cases = {
        13: None,
        14: "14-24",
        24: "14-24",
        64: "55-64",
        65: "65-99",
        99: "65-99",
        100: None,
    }
    assert evaluate(recodes.age_band, cases, "int") == cases


def test_unmapped_codes_default_to_unknown(evaluate):
    cases = {2: "African_American", 5: "Unknown", 6: "Other_race", None: "Unknown"}
    assert (
        evaluate(lambda _: recodes.demographic_label("race"), cases, "int", "race")
        == cases
    )


def test_missing_industry_code_counts_as_classified(evaluate):
    cases = {
        "0": False,
        "001234": False,
        "999999": False,
        "011111": True,
        "": True,
        None: True,
    }
    assert (
        evaluate(lambda _: recodes.is_classified(), cases, "string", "naics_code")
        == cases
    )


def test_mean_propagates_nulls_unless_skip_nulls_is_set(spark):
    df = create_small_dataframe(spark, [{"x": 1}, {"x": None}, {"x": 3}], "x int")
    assert df.agg(measures.mean("x"), measures.mean("x", skip_nulls=True)).first() == (
        None,
        2,
    )


def test_rounded_share_rounds_half_to_even(evaluate):
    cases = {125: 0.062, 127: 0.064, 1: 0.0, 3: 0.002}
    assert (
        evaluate(lambda x: measures.rounded_share(x, lit(2000), 3), cases, "bigint")
        == cases
    )


def test_shares_of_counts_use_exact_decimal_arithmetic(evaluate):
    share = measures.exact_decimal(0.29)
    percent = measures.exact_decimal(0.01)
    floored = {100: 29, 3: 0}
    rounded = {49: 0, 50: 1, 250: 3}
    assert (
        evaluate(lambda x: measures.share_rounded_down(x, share), floored, "bigint")
        == floored
    )
    assert (
        evaluate(lambda x: measures.share_rounded(x, percent), rounded, "bigint")
        == rounded
    )


def test_classify_flags_only_scores_strictly_above_threshold(evaluate):
    cases = {0.8: 0, 0.81: 1, math.nan: None, None: None}
    assert evaluate(lambda x: measures.classify(x, 0.8), cases, "double") == cases


def test_formats_chart_labels(spark):
    labels_df = spark.range(1).select(
        labels.week_label(lit(date(2020, 3, 7))),
        labels.count_label(lit(1_234_567)),
        labels.percent_label(lit(1), lit(8)),
    )
    assert labels_df.first() == ("Mar 07", "1,234,567", "12.5%")
