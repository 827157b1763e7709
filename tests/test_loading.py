"""Tests for load job outputs, idempotency and restart recovery."""

from datetime import date
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pytest

from claimspan import plans
from claimspan.operators import claims_feed, merge
from claimspan.operators.keys import KeyViolationError, left_join_skewed
from claimspan.plans.definitions import build_sql_query
from claimspan.plans.loading.analysis import SAMPLED_PEOPLE, analysis_table
from claimspan.plans.loading.claims import (
    PANEL,
    RAW_CLAIMS,
    REJECTED_CLAIMS,
    run_claims_load,
)
from claimspan.plans.loading.people import register_delivery
from claimspan.plans.loading.wages import QUARTER_WAGES, REJECTED_WAGES
from claimspan.sources.tables import (
    CLAIM_WEEKS,
    CLAIMS_FEED,
    OCCUPATION_CODES,
    PERSON_IDS,
    WAGE_FEED,
    WAGE_FILE,
)
from claimspan.sources.warehouse import Warehouse
from tests.stops import Stopped, stop_before_step
from tests.support import (
    SPRING_ENTRY_WEEK,
    assert_same_rows,
    make_large_claim_records,
    claim_weeks,
    make_feed_record,
    make_table_df,
    get_max_partition_rows,
    rows,
    run_duckdb_sql,
    read_report_lines,
    measure_shuffle_bytes,
    make_wage_record,
    write_source,
    write_table,
)

STORED_BATCH = date(2020, 12, 5)
PEOPLE = [{"ssn_id": 1, "ssn": "ann"}, {"ssn_id": 5, "ssn": "bo"}]
STORED_CLAIM_WEEKS = claim_weeks(1, [1], certification_week=STORED_BATCH) + claim_weeks(
    5, [1, 2]
)
FEED = [
    make_feed_record("ann", "20200328", "122620", total_pay="200"),
    make_feed_record("ann", "20200328", "010921", total_pay="150"),
    make_feed_record("ann", "20200411", "120520", total_pay="999"),
    make_feed_record(
        "cy", "20200404", "122620", total_pay="abc", benefit_year_end="20210320"
    ),
    make_feed_record("", "20200404", "122620"),
    make_feed_record("bo", "19691231", "122620"),
]
WAGES = [
    make_wage_record("ann", "a", "10.50"),
    make_wage_record("ann", "a", "10.50"),
    make_wage_record("cy", "a", "7.00"),
    make_wage_record("di", "a", None),
    make_wage_record("bo", "a", "1.00"),
    make_wage_record("bo", "a", None),
    make_wage_record("bo", "b", "2.00", year=2018),
    make_wage_record("bo", "b", "2.00", quarter=None),
    make_wage_record(None, "b", "3.00"),
]
ID_JOBS = ["load_claims", "load_wages", "assign_person_ids"]
REFRESHED_TABLES = [PERSON_IDS, PANEL, QUARTER_WAGES, analysis_table()]


def write_small_source(source_dir, **overrides) -> str:
    tables = {
        "claim_weeks": STORED_CLAIM_WEEKS,
        "person_ids": PEOPLE,
        "claims_feed": FEED,
        "wage_feed": WAGES,
    }
    return write_source(source_dir, **{**tables, **overrides})


def collect_tables(spark, warehouse_dir, tables=REFRESHED_TABLES) -> dict:
    warehouse = Warehouse(spark, str(warehouse_dir))
    sample_df = Warehouse(spark, str(warehouse_dir / "sample")).read(analysis_table())
    return {
        "sample": rows(sample_df),
        **{table.name: rows(warehouse.read(table)) for table in tables},
    }


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_small_source(tmp_path_factory.mktemp("source"))


@pytest.fixture(scope="module")
def refreshed(spark, source, tmp_path_factory):
    """Run an uninterrupted refresh and return its totals and warehouse directory."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    return (
        rows(plans.refresh_all_tables(spark, source, str(warehouse_dir), share=0.5)),
        warehouse_dir,
    )


def test_refresh_upserts_claims_and_shares_person_ids_with_wages(spark, refreshed):
    warehouse = Warehouse(spark, str(refreshed[1]))
    assert rows(warehouse.read(PERSON_IDS)) == [
        (1, "ann"),
        (5, "bo"),
        (6, "cy"),
        (7, "di"),
    ]
    assert rows(
        warehouse.read(PANEL), "ssn_id", "total_pay", "byr_start_week", "load_action"
    ) == [
        (1, 150, None, "replaced"),
        (5, 100, SPRING_ENTRY_WEEK, None),
        (5, 100, SPRING_ENTRY_WEEK, None),
        (6, None, SPRING_ENTRY_WEEK, "inserted"),
    ]
    assert rows(warehouse.read(QUARTER_WAGES), "ssn_id", "wage") == [
        (1, Decimal("10.50")),
        (6, Decimal("7.00")),
        (7, None),
    ]


def test_published_tables_exclude_ssn_hashes(spark, refreshed):
    for table in [PANEL, QUARTER_WAGES, analysis_table()]:
        written_df = spark.read.parquet(str(refreshed[1] / table.file_name))
        assert set(written_df.columns) == set(table.columns)
        assert not {"ssn", "social_security_number"} & set(written_df.columns)


def test_rejected_claims_and_wages_are_saved_with_reason(spark, refreshed):
    warehouse = Warehouse(spark, str(refreshed[1]))
    assert rows(warehouse.read(REJECTED_CLAIMS), "reason") == [
        ("no_person",),
        ("placeholder_week",),
    ]
    reasons = [reason for (reason,) in rows(warehouse.read(REJECTED_WAGES), "reason")]
    assert reasons == ["conflict", "conflict", "misfiled", "misfiled", "missing_key"]


def test_refresh_is_idempotent(spark, source, refreshed):
    totals, warehouse_dir = refreshed
    before = collect_tables(
        spark, warehouse_dir, [*REFRESHED_TABLES, REJECTED_CLAIMS, REJECTED_WAGES]
    )
    assert (
        rows(plans.refresh_all_tables(spark, source, str(warehouse_dir), share=0.5))
        == totals
    )
    assert (
        collect_tables(
            spark, warehouse_dir, [*REFRESHED_TABLES, REJECTED_CLAIMS, REJECTED_WAGES]
        )
        == before
    )


@pytest.mark.parametrize("step", range(2, 11))
def test_restarted_refresh_matches_uninterrupted_run(
    spark, source, refreshed, tmp_path, step
):
    totals, baseline_dir = refreshed
    with stop_before_step(step), pytest.raises(Stopped):
        plans.refresh_all_tables(spark, source, str(tmp_path), share=0.5)
    assert (
        rows(plans.refresh_all_tables(spark, source, str(tmp_path), share=0.5))
        == totals
    )
    assert collect_tables(spark, tmp_path) == collect_tables(spark, baseline_dir)


def test_key_violation_aborts_downstream_stages(spark, tmp_path):
    source = write_small_source(
        tmp_path / "source", claim_weeks=STORED_CLAIM_WEEKS + claim_weeks(5, [2])
    )
    with pytest.raises(KeyViolationError):
        plans.refresh_all_tables(spark, source, str(tmp_path / "warehouse"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert not any(map(warehouse.has, [PANEL, QUARTER_WAGES, analysis_table()]))


def test_incremental_load_applies_corrections_and_ignores_stale_versions(
    spark, source, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    plans.load_claims(spark, source, warehouse_dir)
    new_records = [
        make_feed_record("ann", "20200328", "010221", total_pay="1"),
        make_feed_record("cy", "20200404", "011621", total_pay="2"),
        make_feed_record("al", "20200418", "011621", total_pay="3"),
    ]
    updated_source = write_small_source(
        tmp_path / "source", claims_feed=FEED + new_records
    )
    loaded_df = plans.load_claims(
        spark, updated_source, warehouse_dir, load_date=date(2021, 1, 26)
    )
    assert rows(
        loaded_df.filter("ssn <> 'bo'"), "ssn", "ssn_id", "action", "total_pay"
    ) == [
        ("al", 7, "inserted", 3),
        ("ann", 1, "kept", 150),
        ("cy", 6, "replaced", 2),
    ]


def corrupt_parquet_files(*files: Path) -> None:
    """Deliberately corrupt the first columns of Parquet files, so that reading them fails."""
    assert files
    for file in files:
        file.write_bytes(bytes(300) + file.read_bytes()[300:])


def test_incremental_load_reads_and_rewrites_only_affected_files(
    spark, source, tmp_path
):
    raw_dir = tmp_path / "raw"
    warehouse_dir = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(warehouse_dir), [str(raw_dir), source])

    def ingest_and_load(records: list[dict], load_date: date) -> None:
        ingested_df = claims_feed.with_batch_date(
            make_table_df(spark, CLAIMS_FEED, records)
        )
        Warehouse(spark, str(raw_dir)).append(RAW_CLAIMS, ingested_df)
        run_claims_load(warehouse, load_date)

    ingest_and_load(FEED, date(2021, 1, 19))
    first_load_files = set(warehouse_dir.glob("[cr]*.parquet/*/*.parquet"))
    corrupt_parquet_files(*raw_dir.glob("*/*/*.parquet"))
    corrupt_parquet_files(
        *warehouse_dir.glob("claim_weeks.parquet/*=2020-03-28/*.parquet")
    )
    ingest_and_load([make_feed_record("al", "20200404", "011621")], date(2021, 1, 26))
    (second_load_file,) = (
        set(warehouse_dir.glob("[cr]*.parquet/*/*.parquet")) - first_load_files
    )
    correction = make_feed_record("al", "20200404", "012321", total_pay="5")
    ingest_and_load([correction], date(2021, 2, 2))

    assert all(file.exists() for file in first_load_files)
    assert [file.name for file in warehouse_dir.glob("_replaced/**/part-*")] == [
        second_load_file.name
    ]
    week_df = warehouse.read(PANEL).filter("week_end_date = '2020-04-04'")
    assert rows(week_df, "ssn_id", "total_pay") == [(5, 100), (6, None), (7, 5)]


def test_register_delivery_returns_ids_only_for_incoming_hashes(spark, tmp_path):
    people = [{"ssn_id": n, "ssn": f"p{n}"} for n in range(5_000)]
    warehouse = Warehouse(
        spark, str(tmp_path), write_source(tmp_path / "source", person_ids=people)
    )
    for new_id, new_hash in [(5_000, "ann"), (5_001, "bo")]:
        hashes_df = make_table_df(spark, PERSON_IDS, [{"ssn": "p7"}, {"ssn": new_hash}])
        assert rows(register_delivery(warehouse, hashes_df)) == [
            (7, "p7"),
            (new_id, new_hash),
        ]
    assert warehouse.read(PERSON_IDS).count() == 5_002


@pytest.mark.parametrize("order", list(permutations(ID_JOBS)))
def test_new_person_ids_do_not_collide_with_unmapped_panel_ids(spark, tmp_path, order):
    source = write_small_source(
        tmp_path / "source", claim_weeks=STORED_CLAIM_WEEKS + claim_weeks(7, [9])
    )
    for job in order:
        getattr(plans, job)(spark, source, str(tmp_path))
    person_ids_df = Warehouse(spark, str(tmp_path)).read(PERSON_IDS)
    assert rows(person_ids_df) == [(1, "ann"), (5, "bo"), (8, "cy"), (9, "di")]


def test_rejects_late_arriving_panel_with_already_assigned_ids(spark, tmp_path):
    write_table(tmp_path / "wages" / WAGE_FEED.file_name, WAGE_FEED, WAGES)
    write_table(tmp_path / "wages" / PERSON_IDS.file_name, PERSON_IDS, PEOPLE)
    plans.load_wages(spark, str(tmp_path / "wages"), str(tmp_path))
    source = write_small_source(
        tmp_path / "source", claim_weeks=STORED_CLAIM_WEEKS + claim_weeks(7, [9])
    )
    with pytest.raises(KeyViolationError, match="given to other people"):
        plans.load_claims(spark, source, str(tmp_path))


def test_missing_input_fails_before_any_write(spark, tmp_path):
    write_table(tmp_path / CLAIMS_FEED.file_name, CLAIMS_FEED, FEED)
    with pytest.raises(FileNotFoundError, match="occupation_codes"):
        plans.load_claims(spark, str(tmp_path), str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_many_new_claimants_in_one_week_do_not_skew_partitions(
    spark, configure, many_partitions
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    week = "DATE '2020-03-28'"
    incoming_df = spark.range(700).selectExpr(
        "string(id) AS ssn", f"{week} AS week_end_date", f"{week} AS certification_week"
    )
    person_ids_df = make_table_df(spark, PERSON_IDS, PEOPLE)
    stored_df = make_table_df(spark, CLAIM_WEEKS, STORED_CLAIM_WEEKS)
    outcomes_df = merge.classify_merge_outcomes(incoming_df, person_ids_df, stored_df)
    assert rows(outcomes_df.groupBy("outcome").count()) == [("new_person", 700)]
    assert get_max_partition_rows(outcomes_df) < 150


def test_skewed_id_join_spreads_hot_key_across_partitions(
    spark, configure, many_partitions
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ssn_expr = "CASE WHEN id % 2 = 0 THEN 'ann' WHEN id = 1 THEN 'bo' ELSE string(id) END AS ssn"
    skewed_df = spark.range(0, 7_000, 1, 7).selectExpr(ssn_expr)
    joined_df = left_join_skewed(
        skewed_df, make_table_df(spark, PERSON_IDS, PEOPLE), "ssn", hot_rows=1_000
    )
    assert rows(joined_df.groupBy("ssn_id").count()) == [
        (None, 3_499),
        (1, 3_500),
        (5, 1),
    ]
    assert get_max_partition_rows(joined_df) < 700


def test_merge_matches_reference_sql_when_overlap_exceeds_broadcast_limit(
    spark, awkward_source, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)
    loaded = plans.load_claims(spark, awkward_source).toArrow()
    assert set(loaded["action"].to_pylist()) == {"inserted", "replaced", "kept"}
    assert_same_rows(
        loaded, run_duckdb_sql(awkward_source, build_sql_query("load_claims"))
    )


def test_large_correction_batch_merges_without_broadcasting_full_rows(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(merge, "MAX_BROADCAST_CORRECTIONS", 0)
    monkeypatch.delattr(merge.Merge, "corrected")
    plans.load_claims(spark, source, str(tmp_path))
    new_records = [
        make_feed_record("ann", "20200328", "010221", total_pay="1"),
        make_feed_record("bo", "20200404", "011621", total_pay="2"),
        make_feed_record("al", "20200418", "011621", total_pay="3"),
    ]
    updated_source = write_small_source(
        tmp_path / "source", claims_feed=FEED + new_records
    )
    loaded_df = plans.load_claims(
        spark, updated_source, str(tmp_path), load_date=date(2021, 1, 26)
    )
    assert rows(loaded_df, "ssn", "action", "total_pay") == [
        ("al", "inserted", 3),
        ("ann", "kept", 150),
        ("bo", "kept", 100),
        ("bo", "replaced", 2),
        ("cy", "kept", None),
    ]


@pytest.mark.parametrize("most_keys", [0, merge.MAX_BROADCAST_KEYS])
def test_initial_load_does_not_shuffle_existing_panel(
    spark, tmp_path, monkeypatch, most_keys
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", most_keys)
    source = write_small_source(
        tmp_path / "source",
        claim_weeks=make_large_claim_records(1_000, employers=1_000),
    )
    warehouse = Warehouse(spark, str(tmp_path), source)
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: run_claims_load(warehouse, date(2021, 1, 19))
        )
        < 200_000
    )
    action_counts_df = warehouse.read(PANEL).groupBy("load_action").count()
    assert rows(action_counts_df) == [(None, 999), ("inserted", 2), ("replaced", 1)]


def test_large_correction_batch_does_not_shuffle_inserted_rows(spark, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)
    incoming = [
        {**record, "certification_week": STORED_BATCH}
        for record in make_large_claim_records(500, employers=500)
    ]
    stored = claim_weeks(0, [1], certification_week=date(2021, 1, 2)) + claim_weeks(
        1, [1, 2]
    )
    merged = merge.Merge.of(
        make_table_df(spark, CLAIM_WEEKS, stored),
        make_table_df(spark, CLAIM_WEEKS, incoming),
    )
    inserts = [(n, "inserted") for n in range(2, 500)]
    for result_df, expected in [
        (merged.loaded(), [(1, "replaced"), *inserts]),
        (merged.inserted(), inserts),
    ]:
        assert rows(result_df, "ssn_id", "load_action") == expected
        assert 0 < measure_shuffle_bytes(spark, result_df.collect) < 100_000


def test_partitioning_initial_load_by_week_adds_no_shuffle(spark, tmp_path):
    employer_names = [
        row["last_employer_name"]
        for row in make_large_claim_records(3_000, employers=3_000)
    ]
    weeks = ["20200328", "20200404", "20200411"]
    feed = [
        make_feed_record(
            f"p{n // 3}", weeks[n % 3], "122620", last_employer_name=name[:50]
        )
        for n, name in enumerate(employer_names)
    ]
    source = write_small_source(tmp_path / "source", claims_feed=feed)
    partitioned, unpartitioned = (
        Warehouse(spark, str(tmp_path / name), source) for name in ["filed", "flat"]
    )
    load_date = date(2021, 1, 19)
    unpartitioned_bytes = measure_shuffle_bytes(
        spark, lambda: run_claims_load(unpartitioned, load_date, by_week=False)
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: run_claims_load(partitioned, load_date))
        < 1.1 * unpartitioned_bytes
    )
    assert len(partitioned.folder.children(PANEL.file_name)) == len(weeks)
    assert partitioned.read(PANEL).count() == len(STORED_CLAIM_WEEKS) + len(feed)
    assert rows(partitioned.read(PANEL)) == rows(unpartitioned.read(PANEL))


def test_overlap_detection_does_not_shuffle_rows_from_new_weeks(spark):
    new_week_records = [
        row for person_id in range(10_000) for row in claim_weeks(person_id, [3, 4])
    ]
    stored_df = make_table_df(spark, CLAIM_WEEKS, STORED_CLAIM_WEEKS)
    incoming_df = make_table_df(
        spark, CLAIM_WEEKS, new_week_records + claim_weeks(5, [2]) + claim_weeks(6, [2])
    )

    def check_overlap() -> None:
        assert rows(merge.Merge.of(stored_df, incoming_df).overlap) == [
            (5, date(2020, 4, 4), "replaced")
        ]

    assert 0 < measure_shuffle_bytes(spark, check_overlap) < 10_000


def test_initial_load_succeeds_without_panel_or_id_mapping(spark, tmp_path):
    write_table(tmp_path / CLAIMS_FEED.file_name, CLAIMS_FEED, FEED)
    write_table(tmp_path / OCCUPATION_CODES.file_name, OCCUPATION_CODES, [])
    loaded_df = plans.load_claims(spark, str(tmp_path), str(tmp_path / "warehouse"))
    assert rows(loaded_df, "ssn", "ssn_id") == [("ann", 1), ("ann", 1), ("cy", 2)]


def test_rejects_panel_without_id_mapping(spark, tmp_path):
    for table, records in [
        (CLAIMS_FEED, FEED),
        (OCCUPATION_CODES, []),
        (CLAIM_WEEKS, STORED_CLAIM_WEEKS),
    ]:
        write_table(tmp_path / table.file_name, table, records)
    with pytest.raises(FileNotFoundError, match="person_ids"):
        plans.load_claims(spark, str(tmp_path), str(tmp_path / "warehouse"))


def test_rejects_source_directory_as_output(spark, source):
    with pytest.raises(ValueError, match="source"):
        plans.load_claims(spark, source, source + "/")


def test_loading_quarter_files_overwrites_entire_wage_table(spark, source, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    plans.load_wages(spark, source, warehouse_dir)
    files = {quarter: tmp_path / f"q{quarter}.parquet" for quarter in [2, 3]}
    for path in files.values():
        write_table(path, WAGE_FILE, [make_wage_record("bo", "c", "4.00", quarter=3)])
    paths = {quarter: str(path) for quarter, path in files.items()}
    loaded_df = plans.load_wages(spark, source, warehouse_dir, quarter_files=paths)
    assert rows(loaded_df, "quarter", "ssn", "empr_no") == [(3, "bo", "c")]


def test_assign_person_ids_is_idempotent(spark, source, tmp_path):
    first_run = rows(plans.assign_person_ids(spark, source, str(tmp_path)))
    assert rows(plans.assign_person_ids(spark, source, str(tmp_path))) == first_run


def test_annual_wages_are_published_as_a_view(spark, source, tmp_path):
    plans.build_analysis_table(spark, source, str(tmp_path))
    assert rows(spark.sql("SELECT * FROM wages_2019")) == [(1, Decimal("10.50"))]


def test_parse_failures_are_counted_without_raising(spark, source, tmp_path):
    plans.conform_claims(spark, source, str(tmp_path))
    assert "total_pay,4,1" in read_report_lines(tmp_path / "unreadable_values")


def test_sample_contains_all_recent_rows_for_sampled_claimants_only(spark, tmp_path):
    panel = [
        row
        for person_id in range(1000)
        for row in claim_weeks(person_id, [-30, 1, 2, 3])
    ]
    panel += [
        row for person_id in range(1000, 1500) for row in claim_weeks(person_id, [-30])
    ]
    source = write_source(tmp_path / "source", claim_weeks=panel)
    sample_df = plans.sample_claimants(spark, source, str(tmp_path))
    sampled_ids = rows(Warehouse(spark, str(tmp_path / "sample")).read(SAMPLED_PEOPLE))
    assert len(sampled_ids) == 10
    assert rows(sample_df, "ssn_id") == sorted(sampled_ids * 3)
    written_df = spark.read.parquet(str(tmp_path / "sample" / "claim_weeks.parquet"))
    assert written_df.columns == list(CLAIM_WEEKS.columns)
    sample_peaks_df = plans.peak_weeks(spark, [str(tmp_path / "sample"), source])
    assert rows(sample_peaks_df, "level", "peak_count") == [
        ("industry", 10),
        ("state", 10),
    ]
