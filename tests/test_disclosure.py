"""Tests for disclosure control edge cases and release output files."""

from collections import Counter
from itertools import product
from operator import itemgetter
from random import Random

import pytest

from claimspan import plans
from claimspan.models.logistic import COEFFICIENT_SCHEMA
from claimspan.operators import disclosure, histograms
from claimspan.plans.definitions import build_sql_query
from claimspan.plans.release.exports import Export, UnsafeReleaseError, write_exports
from claimspan.plans.release.models import mask_unsafe_terms
from claimspan.runtime import create_small_dataframe
from tests.support import (
    claim_weeks,
    get_latest_request_dir,
    rows,
    run_duckdb_sql,
    get_sample_data_dir,
    read_report_lines,
    write_source,
)


def table(spark, schema: str, *values):
    names = [column.split()[0] for column in schema.split(", ")]
    return create_small_dataframe(
        spark, [dict(zip(names, row)) for row in values], schema
    )


def test_masks_null_counts_and_counts_below_ten(spark):
    cells = table(
        spark, "claimant_count bigint, rate double", (None, 0.0), (9, 0.1), (10, 0.2)
    )
    masked = disclosure.mask_small_cells(cells, ["rate"])
    assert rows(masked) == [(None, None, True), (None, None, True), (10, 0.2, False)]
    assert rows(disclosure.suppress_small(cells)) == [(10, 0.2)]


def test_safe_proportions_require_min_remaining_and_zero_or_min_exits(spark):
    points = [(remaining, 100) for remaining in [100, 91, 90, 10, 9]]
    curve = table(spark, "claimant_count bigint, cohort_start_pop bigint", *points)
    assert rows(disclosure.filter_safe_proportions(curve), "total_exits") == [
        (0,),
        (10,),
        (90,),
    ]


def test_fuzzy_median_differs_from_true_median_unless_values_are_tied(spark):
    values = [("spread", x) for x in [1, 2, 4, 8, 100]] + [("tied", 7)] * 5
    df = table(spark, "g string, x int", *values)
    fuzzy = rows(disclosure.compute_fuzzy_percentiles(df, "x", {"median": 0.5}, ["g"]))
    assert fuzzy == [
        ("spread", 5, pytest.approx(4.2), pytest.approx(0.2)),
        ("tied", 5, 7, 0),
    ]


def test_secondary_suppression_applies_only_to_groups_with_one_small_cell(spark):
    counts = [
        (1, "a", 3),
        (1, None, 20),
        (1, "b", 20),
        (2, "a", 3),
        (2, "b", 4),
        (2, "c", 20),
    ]
    cells = table(
        spark, "week int, code string, claimant_count bigint", *counts, (3, "a", 3)
    )
    assert rows(disclosure.suppress_with_total(cells, ["week"], "code")) == [
        (1, None, "released", 20, 43),
        (1, "a", "primary", None, 43),
        (1, "b", "secondary", None, 43),
        (2, "a", "primary", None, 27),
        (2, "b", "primary", None, 27),
        (2, "c", "released", 20, 27),
        (3, "a", "primary", None, None),
    ]


def test_two_way_table_has_no_row_or_column_with_single_suppressed_cell(
    spark, many_partitions
):
    rng = Random(5)
    counts = [
        (*cell, rng.randrange(5, 90)) for cell in product(range(30), "abcd", "vwxyz")
    ]
    cells = table(spark, "w int, r string, c string, claimant_count bigint", *counts)
    protected = rows(disclosure.suppress_with_margins(cells, ["w"], "r", "c"))
    suppressed = [(w, r, c) for w, r, c, count, _ in protected if count is None]
    assert (
        1
        not in Counter(
            key for w, r, c in suppressed for key in [(w, r), (w, c)]
        ).values()
    )
    assert [step == 0 for *_, step in protected] == [count < 10 for *_, count in counts]
    assert max(step or 0 for *_, step in protected) >= 3


@pytest.mark.parametrize(
    ("people", "spread"), [(9, 100), (10, 1), (400, 300), (1500, 10**9)]
)
def test_merged_bins_match_sequential_reference(spark, many_partitions, people, spread):
    rng = Random(people)
    values = [round(rng.gauss(0, spread) * rng.random() ** 8) for _ in range(people)]
    expected = []
    for lower_edge, size in sorted(
        Counter(value // 10 * 10 for value in values).items()
    ):
        if not expected or expected[-1][2] >= 10:
            expected.append([lower_edge, None, 0])
        expected[-1][1:] = lower_edge + 10, expected[-1][2] + size
    if expected[-1][2] < 10:
        _, upper_edge, remainder = expected.pop()
        if expected:
            expected[-1][1:] = upper_edge, expected[-1][2] + remainder

    merged = histograms.merge_sparse_bins(
        table(spark, "x bigint", *zip(values)), "x", width=10
    )
    assert rows(merged) == [
        (number, *row) for number, row in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize(("people", "exits"), [(9, 0), (None, 0), (50, 9), (50, None)])
def test_nothing_is_written_if_any_export_fails(spark, tmp_path, people, exits):
    def make_export(name, *values):
        cells = table(
            spark, "week int, rate double, people bigint, exits bigint", *values
        )
        return Export(
            name, cells, ["week"], ["rate"], ["people"], cells, counts_or_zero=["exits"]
        )

    safe = make_export("safe", (1, 0.0, 10, 0), (2, 0.5, 10, 10), (3, None, 2, 2))
    with pytest.raises(UnsafeReleaseError, match="^risky would"):
        write_exports(
            spark,
            str(tmp_path),
            [safe, make_export("risky", (1, 0.1, people, exits))],
            10,
        )
    assert not any(tmp_path.iterdir())


def test_county_rate_is_not_released_without_labor_force(spark, tmp_path):
    labor_force = {"001": 100, "003": 0, "005": None}
    counties = enumerate(list(labor_force) * 10)
    source = write_source(
        tmp_path,
        claim_weeks=[
            claim_weeks(i, [1], county_fips_code=county)[0] for i, county in counties
        ],
        county_labor=[
            {"fips": c, "year": 2019, "labor_force": n} for c, n in labor_force.items()
        ],
    )
    columns = ["county_fips_code", "claimant_count", "claimant_rate"]
    released = plans.masked_county_rates(spark, source)
    assert rows(released, *columns) == [
        ("001", 10, 0.1),
        ("003", 10, None),
        ("005", 10, None),
    ]
    assert rows(plans.county_rate_map(spark, source), *columns)[-1] == ("005", 10, 0)


def test_rejects_export_containing_person_ids(spark, tmp_path):
    cells = table(spark, "ssn_id bigint, people bigint", (1, 50))
    export = Export("list", cells, ["ssn_id"], ["people"], ["people"], cells)
    with pytest.raises(UnsafeReleaseError, match="ssn_id"):
        write_exports(spark, str(tmp_path), [export], 10)


def test_release_package_separates_supporting_counts_and_applies_threshold(
    spark, tmp_path
):
    released = plans.release_package(
        spark, get_sample_data_dir("sf0.01"), str(tmp_path), min_people=25
    )
    request_dir = get_latest_request_dir(spark, tmp_path)
    headers = {
        f"{f.parent.name}/{f.name}": read_report_lines(f)[0]
        for f in request_dir.glob("*/*")
    }
    assert headers == {
        "export/county_rates": "county_fips_code,claimant_rate",
        "export/exit_rates": "week_number,exit_pct",
        "export/fuzzy_median": "week_end_date,fuzzy_med",
        "export/industry_counts": "naics_maj_code_rv,claimant_count",
        "export/industry_trends": "naics_maj_code_rv,week_end_date,claimant_count",
        "support/county_rates": "county_fips_code,labor_force_2019,claimant_count,claimant_rate",
        "support/exit_rates": "week_number,claimant_count,total_exits,cohort_start_pop",
        "support/fuzzy_median": "week_end_date,number_individuals,equals_true_median",
        "support/industry_counts": "naics_maj_code_rv,claimant_count",
        "support/industry_trends": "naics_maj_code_rv,week_end_date,claimant_count",
    }
    assert released.filter("people < 25").isEmpty()
    for name, count in rows(released.groupBy("export_name").count()):
        lines = read_report_lines(request_dir / "export" / name)[1:]
        assert sum(not line.endswith("NA") for line in lines) == count


def test_logistic_release_masks_terms_with_rare_level_or_reference_level(
    spark, tmp_path
):
    source = get_sample_data_dir("sf0.01")
    released = plans.logistic_release(spark, source, str(tmp_path))
    counts = run_duckdb_sql(source, build_sql_query("dummy_counts")).to_pylist()
    levels = [
        c
        for c in counts
        if c["split"] == "train" and c["ones"] and c["variable"] != "label"
    ]
    levels.sort(key=itemgetter("level"), reverse=True)
    reference_counts = {c["variable"]: c["ones"] for c in levels}
    unsafe_levels = [
        c for c in levels if not c["releasable"] or reference_counts[c["variable"]] < 10
    ]
    unsafe_terms = {f"{c['variable']}={c['level']}" for c in unsafe_levels}
    unsafe_terms |= {"(Intercept)"} if min(reference_counts.values()) < 10 else set()
    terms = {term for (term,) in rows(released, "term")}
    request_dir = get_latest_request_dir(spark, tmp_path)
    lines = read_report_lines(request_dir / "export" / "logistic_terms")
    masked_terms = {
        line.split(",")[0] for line in lines if line.endswith(",NA,NA,NA,NA")
    }
    assert masked_terms == unsafe_terms & terms and 0 < len(masked_terms) < len(terms)
    assert len(
        read_report_lines(request_dir / "support" / "logistic_terms")
    ) == 1 + len(counts)
    assert (
        len(read_report_lines(request_dir / "support" / "variable_counts"))
        == 1 + 2 * 14
    )


@pytest.mark.parametrize(("base", "shown"), [(9, None), (10, 10)])
def test_rare_reference_level_masks_its_variable_and_intercept(spark, base, shown):
    levels = [("trade", "a", base), ("trade", "b", 40), ("trade", "c", 60 - base)]
    levels += [
        ("shift", "0", 0),
        ("shift", "1", 30),
        ("shift", "2", 70),
        ("label", "0", 5),
    ]
    counts = table(
        spark,
        "split string, variable string, level string, ones bigint, zeros bigint",
        *(("train", *level, 100 - level[2]) for level in levels),
    )
    names = ["(Intercept)", "shift=2", "trade=b", "trade=c", "x"]
    terms = table(
        spark, COEFFICIENT_SCHEMA, *((name, 1.0, 1.0, 1.0, 0.3, 100) for name in names)
    )
    masked = rows(mask_unsafe_terms(terms, counts, 10), "term", "people", "estimate")
    expected_counts = [shown, 30, shown, shown, 100]
    assert masked == [(name, n, n and 1.0) for name, n in zip(names, expected_counts)]


def test_model_release_package_matches_training_and_scored_rows(spark, tmp_path):
    source = get_sample_data_dir("sf0.1")
    output_dir = tmp_path / "out"
    package = plans.model_release_package(
        spark, source, str(output_dir), min_people=5
    ).collect()
    spells = plans.build_model_table(spark, source, str(tmp_path)).toPandas()
    model_table_path = str(tmp_path / "model_table")
    scores = plans.logistic_scores(
        spark, source, model_table=model_table_path
    ).collect()

    def get_section(name: str, split: str) -> dict:
        return {
            row.item: row[3:]
            for row in package
            if (row.section, row.split) == (name, split)
        }

    for split, cohort in [("train", "cohort1"), ("test", "cohort2")]:
        cohort_pdf = spells[spells.cohort == cohort].drop(
            columns=["ssn_id", "cohort", "byr_start_week"]
        )
        coverage = {
            name: (n, len(cohort_pdf) - n, None, None)
            for name, n in cohort_pdf.count().items()
        }
        assert get_section("variable_counts", split) == coverage
        assert (
            get_section("dummy_counts", split)["label=1"][0] == cohort_pdf.label.sum()
        )
    bins = Counter(int(row.predict_score * 50) for row in scores)
    histogram = {
        str(n): (None, None, bins[n] if bins[n] >= 5 else None, None) for n in range(50)
    }
    assert get_section("score_histogram", "test") == histogram
    top_k = sorted(scores, key=lambda row: (-row.predict_score, row.ssn_id))[
        : len(scores) // 10
    ]
    hits = sum(row.label for row in top_k)
    assert get_section("precision", "test") == {
        "top_tenth": (None, None, hits, hits / len(top_k))
    }
    assert get_section("coefficients", "train")["age_scaled"][3] > 0
    request_dir = get_latest_request_dir(spark, output_dir)
    assert read_report_lines(request_dir / "support" / "precision")[1:] == [
        f"test,{hits},{len(top_k)}"
    ]
    assert {
        path.name: read_report_lines(path)[0] for path in request_dir.glob("export/*")
    } == {
        "coefficients": "term,estimate,std_error,z_value,p_value",
        "precision": "split,precision",
        "score_histogram": "bin,lower_edge,people",
    }
