"""Test table schemas, CSV I/O, JDBC reads and warehouse writes."""

from itertools import count
from types import SimpleNamespace

import pytest

from claimspan.operators.keys import KeyViolationError
from claimspan.runtime import create_small_dataframe
from claimspan.sources.change_log import ChangeLog
from claimspan.sources.csv_files import MULTI_LINE_SETTING, read_report, write_reports
from claimspan.sources.database import JdbcConnection, read_sql_table
from claimspan.sources.files import Folder
from claimspan.sources.tables import (
    CLAIMS_FEED,
    COUNTY_LABOR,
    MissingColumnsError,
    Table,
)
from claimspan.sources.warehouse import Warehouse, collect_file_paths
from tests.stops import Stopped, stop_before_step
from tests.support import (
    make_table_df,
    get_max_partition_rows,
    rows,
    read_report_lines,
    write_table,
)

LEDGER = Table(
    "ledger", {"id": "int", "day": "int", "note": "string"}, ("id", "day"), ("day",)
)


def make_ledger_df(spark, *entries):
    return make_table_df(
        spark, LEDGER, [dict(zip(LEDGER.columns, entry)) for entry in entries]
    )


def test_read_rejects_table_missing_declared_columns(spark, tmp_path):
    columns = {
        name: dtype
        for name, dtype in CLAIMS_FEED.columns.items()
        if name != "total_pay"
    }
    write_table(tmp_path / CLAIMS_FEED.file_name, Table("short", columns), [])
    with pytest.raises(
        MissingColumnsError, match="claims_feed lacks the declared columns: total_pay"
    ):
        CLAIMS_FEED.read(spark, str(tmp_path))


def test_csv_crosswalk_preserves_leading_zeros(spark, tmp_path):
    path = tmp_path / "county_labor.csv"
    path.write_text(
        ",".join(COUNTY_LABOR.columns) + '\n031,"Lake, West",2019,500,NA,20\n'
    )
    county_labor_df = COUNTY_LABOR.read(spark, str(tmp_path))
    assert rows(county_labor_df) == [("031", "Lake, West", 2019, 500, None, 20)]
    assert rows(read_report(spark, str(path)), "fips", "year") == [(31, 2019)]


def test_reports_round_trip_with_header_and_na_for_nulls(spark, tmp_path):
    report_df = make_ledger_df(spark, (1, None, ' a "b", c\\'), (2, 7, "")).orderBy(
        "id"
    )
    write_reports(spark, str(tmp_path), {"notes": report_df})
    assert read_report_lines(tmp_path / "notes") == [
        "id,day,note",
        '1,NA," a ""b"", c\\"',
        '2,7,""',
    ]
    assert rows(read_report(spark, str(tmp_path / "notes"), LEDGER.schema)) == rows(
        report_df
    )


def test_rerun_replaces_report_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    write_reports(spark, str(tmp_path), {"notes": make_ledger_df(spark, (1, 1, "old"))})
    write_reports(spark, str(tmp_path), {"notes": make_ledger_df(spark, (2, 2, "new"))})
    assert read_report_lines(tmp_path / "notes")[1:] == ["2,2,new"]
    assert read_report_lines(next(tmp_path.glob("_replaced/*/notes")))[1:] == [
        "1,1,old"
    ]
    assert (tmp_path / "mine.txt").read_text() == "keep"


def test_failed_rerun_preserves_existing_reports(spark, tmp_path):
    old_df = make_ledger_df(spark, (1, 1, "old"))
    new_df = make_ledger_df(spark, (2, 2, "new"))
    write_reports(spark, str(tmp_path), {"first": old_df, "second": old_df})
    failing_df = new_df.selectExpr(
        "id", "day", "string(raise_error('planned failure')) AS note"
    )
    with pytest.raises(Exception, match="planned failure"):
        write_reports(spark, str(tmp_path), {"first": new_df, "second": failing_df})
    assert [read_report_lines(tmp_path / name)[1:] for name in ["first", "second"]] == [
        ["1,1,old"]
    ] * 2


@pytest.mark.parametrize("failing", range(4))
def test_failed_rename_rolls_back_all_reports(spark, tmp_path, monkeypatch, failing):
    old_df = make_ledger_df(spark, (1, 1, "old"))
    new_df = make_ledger_df(spark)
    move_counter = count()
    original_move = Folder.move
    write_reports(spark, str(tmp_path), {"first": old_df, "second": old_df})

    def move_or_fail(*args):
        if next(move_counter) == failing:
            raise OSError("planned failure")
        original_move(*args)

    monkeypatch.setattr(Folder, "move", move_or_fail)
    with pytest.raises(OSError, match="planned failure"):
        write_reports(spark, str(tmp_path), {"first": new_df, "second": new_df})
    assert [read_report_lines(tmp_path / name)[1:] for name in ["first", "second"]] == [
        ["1,1,old"]
    ] * 2


def test_large_csv_is_splittable_when_multiline_is_disabled(spark, configure, tmp_path):
    (tmp_path / "ledger.csv").write_text("id,day,note\n" + "1,2,three\n" * 1_000)
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    assert get_max_partition_rows(LEDGER.read(spark, str(tmp_path))) == 1_000
    configure(MULTI_LINE_SETTING, False)
    split_df = LEDGER.read(spark, str(tmp_path))
    assert split_df.count() == 1_000 and get_max_partition_rows(split_df) < 250


def test_jdbc_read_is_partitioned_by_id_range(spark):
    load_calls = []

    class RecordingReader(dict):
        """Fake Spark JDBC reader that records the options used for each load."""

        def options(self, **options):
            return RecordingReader(self, **options)

        def load(self):
            load_calls.append(self)
            return create_small_dataframe(
                spark, [{"a": 3, "b": 900}], "a bigint, b bigint"
            )

    session = SimpleNamespace(
        read=SimpleNamespace(format=lambda source: RecordingReader(kind=source))
    )
    # The URL and credentials are dummy test values.
    connection = JdbcConnection(
        "jdbc:example://claims", {"password": "made-up"}, partitions=4
    )
    read_sql_table(session, "panel", connection)
    bounds_options, scan_options = load_calls
    assert (
        bounds_options["query"]
        == "SELECT MIN(ssn_id) AS lowest, MAX(ssn_id) AS highest FROM panel"
    )
    assert scan_options == {
        "kind": "jdbc",
        "url": "jdbc:example://claims",
        "password": "made-up",
        "fetchsize": 10_000,
        "dbtable": "panel",
        "partitionColumn": "ssn_id",
        "lowerBound": 3,
        "upperBound": 900,
        "numPartitions": 4,
    }
    assert "made-up" not in repr(connection)


@pytest.mark.parametrize(
    "broken", [[(2, 1, "a"), (2, 1, "b")], [(None, 1, "a")], [(2, None, "a")]]
)
@pytest.mark.parametrize("publish", [Warehouse.replace, Warehouse.replace_partitions])
def test_publish_rejects_duplicate_or_null_keys(spark, tmp_path, publish, broken):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(LEDGER, make_ledger_df(spark, (1, 1, "good")))
    with pytest.raises(KeyViolationError):
        publish(warehouse, LEDGER, make_ledger_df(spark, *broken))
    assert rows(Warehouse(spark, str(tmp_path)).read(LEDGER)) == [(1, 1, "good")]


def test_partition_overwrite_preserves_files_in_other_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(LEDGER, make_ledger_df(spark, (1, 1, "a"), (1, 2, "b")))
    original_files = sorted(tmp_path.glob("ledger.parquet/day=1/*"))
    warehouse.replace_partitions(
        LEDGER, make_ledger_df(spark, (5, 2, "c"), (5, 3, "d"))
    )
    assert rows(warehouse.read(LEDGER)) == [(1, 1, "a"), (5, 2, "c"), (5, 3, "d")]
    assert sorted(tmp_path.glob("ledger.parquet/day=1/*")) == original_files


def test_partition_overwrite_rejects_unpartitioned_table(spark, tmp_path):
    write_table(
        tmp_path / LEDGER.file_name / "all.parquet", LEDGER, [{"id": 1, "day": 1}]
    )
    with pytest.raises(ValueError, match="not laid out"):
        Warehouse(spark, str(tmp_path)).replace_partitions(
            LEDGER, make_ledger_df(spark, (1, 1, "a"))
        )


@pytest.mark.parametrize("step", range(6))
def test_interrupted_partition_overwrite_is_atomic(spark, tmp_path, step):
    old_rows = [(1, 1, "old"), (1, 2, "old")]
    new_rows = [(1, 1, "new"), (1, 2, "new")]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(LEDGER, make_ledger_df(spark, *old_rows))
    with stop_before_step(step), pytest.raises(Stopped):
        warehouse.replace_partitions(LEDGER, make_ledger_df(spark, *new_rows))
    assert rows(Warehouse(spark, str(tmp_path)).read(LEDGER)) == (
        new_rows if step else old_rows
    )


@pytest.mark.parametrize("step", range(5))
def test_interrupted_file_replacement_is_atomic(spark, tmp_path, step):
    old_rows = [(1, 1, "old"), (2, 1, "kept")]
    new_rows = [(1, 1, "new"), (1, 2, "new")]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(LEDGER, make_ledger_df(spark, *old_rows).coalesce(1))
    file_paths = collect_file_paths(warehouse.read_located(LEDGER))
    with stop_before_step(step), pytest.raises(Stopped):
        warehouse.replace_files(
            LEDGER, file_paths, make_ledger_df(spark, *new_rows, old_rows[1])
        )
    assert rows(Warehouse(spark, str(tmp_path)).read(LEDGER)) == (
        [*new_rows, old_rows[1]] if step else old_rows
    )


def test_change_log_compacts_small_files_without_reading_base_file(spark, tmp_path):
    def open_change_log() -> ChangeLog:
        return ChangeLog(
            Warehouse(spark, str(tmp_path)), Table("notes", LEDGER.columns, ("id",))
        )

    expected = {n: (n, 0, str(n**5)) for n in range(2_000)}
    open_change_log().add(
        make_ledger_df(spark, *expected.values()).coalesce(1), delivery=0
    )
    (base_file,) = tmp_path.glob("notes.parquet/*/part-*")
    original_bytes = base_file.read_bytes()
    # Corrupt the base file so that any read of it fails while the small batches are added.
    base_file.write_bytes(bytes(len(original_bytes)))
    for batch_id in range(1, 9):
        expected[batch_id % 3] = (batch_id % 3, batch_id, "changed")
        changes_df = make_ledger_df(spark, expected[batch_id % 3])
        if batch_id == 4:
            with stop_before_step(5), pytest.raises(Stopped):
                open_change_log().add(changes_df, batch_id)
        open_change_log().add(changes_df, batch_id)
        assert len(list(tmp_path.glob("notes.parquet/*/part-*"))) <= 4
    base_file.write_bytes(original_bytes)
    assert rows(open_change_log().read()) == sorted(expected.values())
