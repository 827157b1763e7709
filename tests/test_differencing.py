"""Test the release differencing audit against Python set differences of person IDs."""

from collections import defaultdict
from pathlib import Path
from random import Random

from claimspan import plans
from claimspan.operators.differencing import with_member_changes
from claimspan.plans.definitions import build_sql_query
from claimspan.plans.release.audits import audit_panels
from claimspan.runtime import create_small_dataframe
from claimspan.sources import warehouse
from claimspan.sources.tables import CLAIM_WEEKS, SOURCE_TABLES
from tests.support import (
    make_large_claim_records,
    claim_weeks,
    make_feed_record,
    get_latest_request_dir,
    rows,
    run_duckdb_sql,
    get_sample_data_dir,
    read_report_lines,
    write_source,
)


def get_members_by_cell(source: str) -> dict[tuple, set]:
    members = defaultdict(set)
    for row in run_duckdb_sql(source, build_sql_query("released_members")).to_pylist():
        members[row["export_name"], row["cell"]].add(row["ssn_id"])
    return members


def test_member_changes_match_set_differences_for_more_than_64_cells(
    spark, many_partitions
):
    rng, schema = Random(0), "cell int, ssn_id bigint"
    snapshots = [
        {cell: rng.choices(range(14), k=cell % 30) for cell in range(150)}
        for _ in range(2)
    ]
    before_df, after_df = (
        create_small_dataframe(
            spark,
            [{"cell": c, "ssn_id": x} for c in snapshot for x in snapshot[c]],
            schema,
        )
        for snapshot in snapshots
    )
    expected = []
    for cell in range(140):
        old, new = (set(snapshot[cell]) for snapshot in snapshots)
        expected.append(
            (cell, len(new - old), len(old - new), 1 <= len(old ^ new) <= 6)
        )
    cells_df = spark.range(140).selectExpr("int(id) AS cell")
    assert (
        rows(with_member_changes(cells_df, ["cell"], before_df, after_df, min_units=7))
        == expected
    )


def test_audit_after_load_matches_member_set_differences(spark, tmp_path):
    before_dir = get_sample_data_dir("sf0.01")
    after_dir = tmp_path / "after"
    plans.load_claims(spark, before_dir, str(tmp_path / "warehouse"))
    loaded_df = CLAIM_WEEKS.read(spark, str(tmp_path / "warehouse")).filter(
        "ssn_id % 97 > 0"
    )
    loaded_df.write.parquet(str(after_dir / CLAIM_WEEKS.file_name))
    for name in {table.file_name for table in SOURCE_TABLES} - {CLAIM_WEEKS.file_name}:
        (after_dir / name).symlink_to(Path(before_dir) / name)

    old = get_members_by_cell(before_dir)
    new = get_members_by_cell(str(after_dir))
    expected = []
    for cell in sorted(old.keys() & new.keys()):
        counts = map(
            len, [old[cell], new[cell], new[cell] - old[cell], old[cell] - new[cell]]
        )
        expected.append((*cell, *counts, 1 <= len(old[cell] ^ new[cell]) <= 9))
    assert (
        rows(audit_panels(spark, before_dir, str(after_dir), str(tmp_path / "out")))
        == expected
    )
    assert len({name for name, *_, at_risk in expected if at_risk}) == 5
    header, *lines = read_report_lines(
        tmp_path / "out" / "support" / "differencing_audit"
    )
    assert len(lines) == len(expected) and "ssn" not in header


def test_trial_load_copies_full_panel_at_similar_on_disk_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "new_folder", lambda *_: str(tmp_path / "trial"))
    employers = {
        row["ssn_id"]: row["last_employer_name"]
        for row in make_large_claim_records(50, employers=50)
    }
    claims = [
        claim_weeks(n, range(1, 11), last_employer_name=name)
        for n, name in employers.items()
    ]
    source = write_source(
        tmp_path,
        claim_weeks=[row for claim in claims for row in claim],
        person_ids=[{"ssn_id": 1, "ssn": "ann"}],
        claims_feed=[make_feed_record("ann", "20200404", "122620")],
    )
    audit_df = plans.release_differencing_audit(spark, source)
    assert rows(audit_df.filter("at_risk")) == [
        ("fuzzy_median", "2020-04-04", 50, 49, 0, 1, True)
    ]
    copy_dir = tmp_path / "trial" / CLAIM_WEEKS.file_name
    copied_df = spark.read.parquet(str(copy_dir))
    assert copied_df.count() == 500 and set(CLAIM_WEEKS.columns) <= set(
        copied_df.columns
    )
    bytes_written = sum(file.stat().st_size for file in copy_dir.rglob("*.parquet"))
    assert bytes_written < 2 * (tmp_path / CLAIM_WEEKS.file_name).stat().st_size


def test_member_swap_with_unchanged_counts_is_flagged_and_suppressed(spark, tmp_path):
    regular_claim = {"program_type": "1", "sub_program_type": "1", "total_pay": "100"}
    naics_codes = ["236115"] * 10 + ["311111"] * 10 + ["441110"] * 10
    source = write_source(
        tmp_path / "source",
        claim_weeks=[
            claim_weeks(n, [1], claim_type=2, naics_code=code)[0]
            for n, code in enumerate(naics_codes)
        ],
        person_ids=[{"ssn_id": 0, "ssn": "ann"}, {"ssn_id": 10, "ssn": "bo"}],
        claims_feed=[
            make_feed_record(
                "ann", "20200328", "122620", industry="311111", **regular_claim
            ),
            make_feed_record(
                "bo", "20200328", "122620", industry="236115", **regular_claim
            ),
        ],
        industry_groups=[
            {"naics_maj_code": x, "naics_maj_code_rv": x} for x in ["23", "31", "44"]
        ],
    )
    assert rows(plans.release_differencing_audit(spark, source)) == [
        ("fuzzy_median", "2020-03-28", 30, 30, 0, 0, False),
        ("industry_counts", "23", 10, 10, 1, 1, True),
        ("industry_counts", "31", 10, 10, 1, 1, True),
        ("industry_counts", "44", 10, 10, 0, 0, False),
    ]
    released_df = plans.safe_release_update(spark, source, str(tmp_path))
    assert rows(released_df, "cell", "people") == [("2020-03-28", 30), ("44", 10)]
    request_dir = get_latest_request_dir(spark, tmp_path)
    assert read_report_lines(request_dir / "export" / "industry_counts")[1:] == [
        "44,10"
    ]
    assert len(read_report_lines(request_dir / "support" / "differencing_audit")) == 5
