"""Test catalog tables bucketed by person: layout, key constraints and reuse across sessions."""

import shutil
from decimal import Decimal
from pathlib import Path

import pytest

from claimspan import plans
from claimspan.operators.keys import KeyViolationError
from claimspan.plans.loading.claims import PANEL, run_claims_load
from claimspan.plans.loading.named import (
    build_linked_claims,
    open_warehouse,
    query_warehouse,
)
from claimspan.sources.catalog import NamedWarehouse
from claimspan.sources.tables import CLAIM_WEEKS, PERSON_IDS
from claimspan.study import ANALYSIS_START, LOAD_DATE
from tests.support import (
    make_large_claim_records,
    claim_weeks,
    make_feed_record,
    make_table_df,
    rows,
    measure_shuffle_bytes,
    make_wage_record,
    write_source,
)

SCHEMA = "claims_under_test"
NAMES = ["analysis", "claim_weeks", "person_ids", "quarter_wages", "wages_2019"]
TABLES = {
    "claim_weeks": claim_weeks(1, [1]) + claim_weeks(9, [1, 2]),
    "person_ids": [{"ssn_id": 1, "ssn": "ann"}],
    "claims_feed": [
        make_feed_record("ann", "20200328", "122620", total_pay="150"),
        make_feed_record("cy", "20200404", "122620"),
    ],
    "wage_feed": [
        make_wage_record("ann", "a", "10.50"),
        make_wage_record("ann", "b", "1.00", quarter=2, file_quarter=2),
        make_wage_record("di", "a", None),
    ],
}


def collect_tables(spark, schema: str = SCHEMA) -> dict:
    return {name: rows(spark.table(f"{schema}.{name}")) for name in NAMES}


def get_data_file_mtimes(warehouse_dir: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse_dir).glob("*.parquet/**/part-*")
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Run the initial load and return the source directory, warehouse directory and totals."""
    source = write_source(tmp_path_factory.mktemp("source"), **TABLES)
    warehouse_dir = str(tmp_path_factory.mktemp("named") / "the team's tables")
    return (
        source,
        warehouse_dir,
        rows(plans.named_warehouse(spark, source, warehouse_dir, schema=SCHEMA)),
    )


def test_reports_totals_for_created_and_loaded_stages(loaded):
    assert loaded[2] == [
        ("created", "claim_weeks", "2020-03-28", 2, 2, 1, 200),
        ("created", "claim_weeks", "2020-04-04", 1, 1, 0, 100),
        ("created", "claim_weeks", "all", 3, 2, 1, 300),
        ("created", "quarter_wages", "all", 0, 0, 0, None),
        ("loaded", "analysis", "2020-03-28", 2, 2, 1, Decimal("11.50")),
        ("loaded", "analysis", "2020-04-04", 2, 2, 1, None),
        ("loaded", "analysis", "all", 4, 3, 2, Decimal("11.50")),
        ("loaded", "claim_weeks", "2020-03-28", 2, 2, 1, 250),
        ("loaded", "claim_weeks", "2020-04-04", 2, 2, 1, 100),
        ("loaded", "claim_weeks", "all", 4, 3, 2, 350),
        ("loaded", "quarter_wages", "Q1", 2, 2, 2, Decimal("10.50")),
        ("loaded", "quarter_wages", "Q2", 1, 1, 1, 1),
        ("loaded", "quarter_wages", "all", 3, 2, 2, Decimal("11.50")),
        ("loaded", "wages_2019", "all", 2, 2, 2, Decimal("11.50")),
    ]


def test_bucketed_wage_join_has_no_exchange(spark, loaded, configure, capsys):
    warehouse = open_warehouse(spark, SCHEMA, loaded[1])
    build_linked_claims(warehouse, ANALYSIS_START, 2019, LOAD_DATE).repartition(
        4, "ssn_id"
    ).explain()
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.sql(
        f"FROM {SCHEMA}.claim_weeks JOIN {SCHEMA}.wages_2019 USING (ssn_id)"
    ).explain()
    physical_plans = capsys.readouterr().out
    assert (
        "Exchange" not in physical_plans and physical_plans.count("Bucketed: true") == 4
    )


def test_new_session_registers_tables_without_rewriting_files(spark, loaded):
    warehouse_dir = loaded[1]
    before = collect_tables(spark)
    mtimes = get_data_file_mtimes(loaded[1])
    table_names = rows(spark.sql(f"SHOW TABLES IN {SCHEMA}").filter("NOT isTemporary"))
    spark.sql(f"DROP SCHEMA {SCHEMA} CASCADE")
    new_session = spark.newSession()
    assert (
        rows(
            query_warehouse(
                new_session, SCHEMA, warehouse_dir, f"SHOW TABLES IN {SCHEMA}"
            )
        )
        == table_names
    )
    assert (
        collect_tables(new_session) == before
        and get_data_file_mtimes(warehouse_dir) == mtimes
    )
    metadata = dict(
        rows(new_session.sql(f"DESCRIBE EXTENDED {SCHEMA}.claim_weeks").drop("comment"))
    )
    assert metadata["Num Buckets"] == "4" and " bytes" in metadata["Statistics"]


def test_rerun_is_idempotent(spark, loaded):
    source, warehouse_dir, totals = loaded
    before = collect_tables(spark)
    loaded_totals = [row[1:] for row in totals if row[0] == "loaded"]
    rerun_totals = rows(
        plans.named_warehouse(spark, source, warehouse_dir, schema=SCHEMA)
    )
    assert [row[1:] for row in rerun_totals] == loaded_totals * 2 and collect_tables(
        spark
    ) == before


@pytest.mark.parametrize("ids", [[1], [50, 50], [None]])
def test_key_violation_leaves_catalog_table_unchanged(spark, loaded, ids):
    warehouse = open_warehouse(spark, SCHEMA, loaded[1])
    with pytest.raises(KeyViolationError):
        warehouse.append(
            PERSON_IDS, make_table_df(spark, PERSON_IDS, [{"ssn_id": x} for x in ids])
        )
    assert rows(spark.table(f"{SCHEMA}.person_ids")) == [
        (1, "ann"),
        (10, "cy"),
        (11, "di"),
    ]


def test_rejects_invalid_location_layout_or_schema_name(spark, loaded, tmp_path):
    source = write_source(tmp_path, **TABLES)
    with pytest.raises(ValueError, match="already belongs"):
        open_warehouse(spark, SCHEMA, source)
    with pytest.raises(ValueError, match="not stored by person"):
        open_warehouse(spark, "plain_files", source)
    with pytest.raises(ValueError, match="not a plain name"):
        open_warehouse(spark, "a`b", loaded[1])
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, SCHEMA, str(tmp_path / "nowhere"))


def test_weekly_load_and_compaction_preserve_bucketing(spark, loaded, tmp_path):
    warehouse_dir = str(shutil.copytree(loaded[1], tmp_path / "copy"))
    late_records = [
        make_feed_record(f"p{n}", "20200404", "010221", total_pay="1")
        for n in range(20)
    ]
    late_records.append(make_feed_record("cy", "20200404", "010221", total_pay="7"))
    plans.load_claims(
        spark,
        write_source(tmp_path / "source", claims_feed=late_records),
        warehouse_dir,
    )
    partition_dir = (
        Path(warehouse_dir) / CLAIM_WEEKS.file_name / "week_end_date=2020-04-04"
    )
    assert len(list(partition_dir.glob("part-*"))) > 4
    plans.compact_panel(spark, warehouse_dir)
    assert len(list(partition_dir.glob("part-*"))) == 4
    pay_sql = "SELECT /*+ MERGE(w) */ sum(total_pay) FROM copied.claim_weeks w JOIN copied.person_ids"
    assert rows(
        query_warehouse(spark, "copied", warehouse_dir, f"{pay_sql} USING (ssn_id)")
    ) == [(177,)]


def test_upsert_does_not_shuffle_existing_rows(spark, tmp_path):
    tables = {**TABLES, "claim_weeks": make_large_claim_records(1_000, employers=1_000)}
    source = write_source(tmp_path / "source", **tables)
    warehouse = NamedWarehouse(
        spark, "bulky", [PANEL, PERSON_IDS], str(tmp_path), source
    )
    warehouse.ensure(CLAIM_WEEKS)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: run_claims_load(warehouse, LOAD_DATE))
        < 200_000
    )
    action_counts_df = warehouse.read(PANEL).groupBy("load_action").count()
    assert rows(action_counts_df) == [(None, 999), ("inserted", 1), ("replaced", 1)]
