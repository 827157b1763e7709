"""Test that compaction preserves rows, avoids unnecessary rewrites and recovers from crashes."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from claimspan import plans
from claimspan.operators.routing import repartition_columnar
from claimspan.sources import compaction
from claimspan.sources.compaction import CompactionError
from claimspan.sources.tables import CLAIM_WEEKS, Table
from claimspan.sources.warehouse import Warehouse
from tests.stops import Stopped, stop_before_step
from tests.support import (
    SPRING_ENTRY_WEEK,
    make_large_claim_records,
    make_feed_record,
    rows,
    measure_shuffle_bytes,
    write_source,
    write_table,
)

DATA_FILE_TABLE = Table(
    "file", {"ssn_id": "bigint", "total_pay": "int", "remark": "string"}
)
# IDs per file in five weekly partitions: fragmented, oversized, overlapping, too many files, compact.
WEEKLY_FILE_LAYOUTS = [
    [range(start, 23, 6) for start in range(6)],
    [range(9)],
    [[1, 3, 5, 7], [2, 4, 6]],
    [[1], [2]],
    [[1, 2], [3, 4, 5]],
]


def write_panel(warehouse_dir: Path, weekly_layouts=WEEKLY_FILE_LAYOUTS) -> Path:
    panel_dir = warehouse_dir / CLAIM_WEEKS.file_name
    for week, layout in enumerate(weekly_layouts):
        partition_dir = (
            panel_dir / f"week_end_date={SPRING_ENTRY_WEEK + timedelta(weeks=week)}"
        )
        for file_index, ids in enumerate(layout):
            records = [
                {"ssn_id": n, "total_pay": n or None, "remark": f"r{n}"} for n in ids
            ]
            write_table(
                partition_dir / f"delivered-{file_index}.parquet",
                DATA_FILE_TABLE,
                records,
            )
    return panel_dir


def list_partition_files(panel_dir: Path, week: str = "*") -> set[Path]:
    return set(panel_dir.glob(f"week_end_date={week}/*.parquet"))


def read_panel_rows(spark, panel_dir: Path) -> list[tuple]:
    return rows(spark.read.parquet(str(panel_dir)))


@pytest.mark.parametrize("shares_tasks", [True, False])
def test_compaction_writes_fewest_sorted_files_and_is_idempotent(
    spark, tmp_path, configure, shares_tasks
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", shares_tasks)
    panel_dir = write_panel(tmp_path)
    before = read_panel_rows(spark, panel_dir)
    already_compact_files = list_partition_files(panel_dir, "2020-04-25")
    report = rows(plans.compact_panel(spark, str(panel_dir), file_rows=4))
    assert [row[1:] for row in report] == [
        *((n + 1, 4 * n, 4 * n + 3, 4, 6, 23, 253) for n in range(5)),
        (6, 20, 22, 3, 6, 23, 253),
        *[(1, 0, 3, 4, 1, 9, 36), (2, 4, 7, 4, 1, 9, 36), (3, 8, 8, 1, 1, 9, 36)],
        *[(1, 1, 4, 4, 2, 7, 28), (2, 5, 7, 3, 2, 7, 28)],
        (1, 1, 2, 2, 2, 2, 3),
        *[(1, 1, 2, 2, 2, 5, 15), (2, 3, 5, 3, 2, 5, 15)],
    ]
    files = list_partition_files(panel_dir)
    assert read_panel_rows(spark, panel_dir) == before and already_compact_files < files
    assert len(files) == len(report)
    plans.compact_panel(spark, str(tmp_path), file_rows=4)
    assert list_partition_files(panel_dir) == files


@pytest.mark.parametrize("step", [0, 2, 3, 5])
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, step
):
    monkeypatch.setattr(compaction, "FILES_PER_TURN", 1)
    panel_dir = write_panel(tmp_path, WEEKLY_FILE_LAYOUTS[2:4]).rename(
        tmp_path / "any name"
    )
    before = read_panel_rows(spark, panel_dir)
    with stop_before_step(step), pytest.raises(Stopped):
        plans.compact_panel(spark, str(panel_dir))
    plans.compact_panel(spark, str(panel_dir))
    assert (
        read_panel_rows(spark, panel_dir) == before
        and len(list_partition_files(panel_dir)) == 2
    )


@pytest.mark.parametrize(
    "fault",
    [
        lambda df: df.filter("ssn_id <> 2").coalesce(1),
        lambda df: df.replace("r2", "other").coalesce(1),
        lambda df: df.repartition(2),
    ],
)
def test_failed_validation_keeps_original_files(spark, tmp_path, monkeypatch, fault):
    monkeypatch.setattr(compaction, "_in_file_order", lambda df, *_: fault(df))
    panel_dir = write_panel(tmp_path, WEEKLY_FILE_LAYOUTS[2:3])
    files = list_partition_files(panel_dir)
    with pytest.raises(CompactionError):
        plans.compact_panel(spark, str(panel_dir))
    Warehouse(spark, str(tmp_path))
    assert list_partition_files(panel_dir) == files


def test_rejects_unpartitioned_or_missing_directory(spark, awkward_source, tmp_path):
    with pytest.raises(ValueError, match="not laid out"):
        plans.compact_panel(spark, awkward_source)
    with pytest.raises(FileNotFoundError):
        plans.compact_panel(spark, str(tmp_path / "nowhere"))


def load_claim_correction(spark, warehouse_dir: Path, person_id: int) -> None:
    source = write_source(
        warehouse_dir / "source",
        person_ids=[{"ssn_id": person_id, "ssn": "ann"}],
        claims_feed=[make_feed_record("ann", "20200328", "122620", total_pay="500")],
    )
    result_df = plans.load_claims(spark, source, str(warehouse_dir))
    assert rows(result_df, "action", "total_pay") == [("replaced", 500)]


def test_correction_after_compaction_rewrites_only_affected_file(spark, tmp_path):
    panel_dir = write_panel(tmp_path, WEEKLY_FILE_LAYOUTS[:1])
    plans.compact_panel(spark, str(panel_dir), file_rows=4)
    files = list_partition_files(panel_dir)
    load_claim_correction(spark, tmp_path, 9)
    (rewritten_file,) = list_partition_files(panel_dir) - files
    assert len(list_partition_files(panel_dir)) == len(files)
    actual = pq.ParquetFile(rewritten_file).read(["ssn_id", "total_pay"]).to_pydict()
    assert actual == {"ssn_id": [8, 9, 10, 11], "total_pay": [8, 500, 10, 11]}


def test_load_compacts_partition_with_too_many_files(spark, tmp_path):
    panel_dir = write_panel(tmp_path, [[[person_id] for person_id in range(12)]])
    load_claim_correction(spark, tmp_path, 3)
    assert (
        len(list_partition_files(panel_dir)) == 1
        and len(read_panel_rows(spark, panel_dir)) == 12
    )


def test_shuffle_size_stays_close_to_on_disk_size(spark, tmp_path):
    source = write_source(
        tmp_path / "source", claim_weeks=make_large_claim_records(2_000, employers=100)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append(CLAIM_WEEKS, CLAIM_WEEKS.read(spark, source))
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: compaction.compact(warehouse, CLAIM_WEEKS, 1_000)
        )
        < 1e6
    )
    assert rows(warehouse.read(CLAIM_WEEKS)) == rows(CLAIM_WEEKS.read(spark, source))


def test_repartition_columnar_routes_mixed_type_rows_unchanged(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    mixed_types_df = spark.range(0, 60, 1, 2).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, '') AS text",
        "cast(id / 7 AS decimal(28, 2)) AS amount",
        "timestamp_micros(id) AS seen",
        "array(id, NULL) AS ids",
        "map('a', id) AS tags",
        "named_struct('day', DATE '0001-01-01') AS nested",
    )
    repartitioned_df = repartition_columnar(
        mixed_types_df, 3, col("id") % 3, chunk_bytes=1_000
    )
    assert repartitioned_df.orderBy("id").collect() == mixed_types_df.collect()
    assert rows(repartitioned_df.select("id", spark_partition_id())) == [
        (n, n % 3) for n in range(60)
    ]
