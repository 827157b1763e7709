"""Test job scalability by inspecting Spark physical plans and shuffle sizes."""

import re

import pytest

from claimspan import plans
from tests.support import (
    make_large_claim_records,
    make_feed_record,
    rows,
    get_sample_data_dir,
    measure_shuffle_bytes,
    write_source,
)

LOADING_JOBS = [
    plans.load_claims,
    plans.release_differencing_audit,
    plans.safe_release_update,
    plans.release_revisions,
]


@pytest.fixture
def plan_of(spark, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(job) -> str:
        job(spark, get_sample_data_dir("sf0.1")).explain()
        return capsys.readouterr().out

    return explain


def find_panel_scan(plan: str) -> str:
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "claim_weeks" in line
    ]
    return scan


def test_cohort_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = find_panel_scan(plan_of(plans.safe_exit_rates))
    assert "EqualTo(claim_type,1)" in scan and "In(byr_start_week" in scan
    assert len(re.search(r"ReadSchema: struct<(.*)>", scan)[1].split(",")) == 7


def test_extract_pushes_down_filter_and_prunes_columns_without_shuffle(plan_of):
    plan = plan_of(plans.cross_section_extract)
    assert "GreaterThanOrEqual(week_end_date,2020-03-07)" in find_panel_scan(plan)
    assert "last_employer_name" not in plan and "Exchange hashpartitioning" not in plan


def test_weekly_counts_do_not_read_or_shuffle_person_ids(plan_of):
    assert "ssn_id" not in plan_of(plans.weekly_demographic_profile)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (plans.claim_sequences, 1),
        (plans.claimant_features, 1),
        (plans.latest_certification, 1),
        (plans.regional_subgroup_counts, 1),
        (plans.attribute_changes, 2),
    ],
)
def test_steps_on_the_same_key_share_a_shuffle(plan_of, job, shuffles):
    plan = plan_of(job)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(plans.latest_certification)
    assert "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize("job", LOADING_JOBS)
def test_loading_jobs_do_not_shuffle_full_panel_rows(spark, tmp_path, job):
    source = write_source(
        tmp_path,
        claim_weeks=make_large_claim_records(1_000, employers=1_000),
        person_ids=[{"ssn_id": 1, "ssn": "ann"}],
        claims_feed=[make_feed_record("ann", "20200328", "122620")],
    )
    assert (
        0 < measure_shuffle_bytes(spark, lambda: job(spark, source).collect()) < 200_000
    )


def test_release_update_shuffles_raw_text_only_for_duplicate_person_weeks(
    spark, tmp_path
):
    def make_record(person_id: int, batch: str, **columns) -> dict:
        regular_program = {"program_type": "1", "sub_program_type": "1"}
        return make_feed_record(
            f"p{person_id}", "20200328", batch, **regular_program, **columns
        )

    feed = [
        make_record(
            n, "122620", total_pay="100", last_employer_name=row["last_employer_name"]
        )
        for n, row in enumerate(make_large_claim_records(1_000, employers=1_000))
    ]
    later_unpaid = make_record(0, "010221")
    earlier_unpaid = make_record(1, "121920")
    duplicate = feed[2]
    source = write_source(
        tmp_path, claims_feed=[*feed, later_unpaid, earlier_unpaid, duplicate]
    )

    def run_update() -> None:
        released_df = plans.safe_release_update(spark, source)
        assert rows(released_df) == [("fuzzy_median", "2020-03-28", 100.0, 999)]

    assert 0 < measure_shuffle_bytes(spark, run_update) < 1_000_000
