"""Compaction of small delivery files into fewer files with non-overlapping person ID ranges.

Tables are compacted per partition, using the warehouse's standard stage-and-swap write. A
correction then touches exactly one file of bounded size. In a warehouse that is bucketed by
person ID, a compacted partition has one file per bucket instead.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    get,
    isnull,
    lag,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from claimspan.operators.ranking import with_rank
from claimspan.operators.routing import repartition_columnar
from claimspan.runtime import run_concurrently, create_small_dataframe
from claimspan.sources.tables import Table
from claimspan.sources.warehouse import (
    FILE_PATH_COL,
    PERSON_ID_COL,
    Warehouse,
    with_file_path,
)

FILE_ROWS = 2_000_000
# A task can sort this many panel rows in about 500 MB, which avoids spilling to disk.
TASK_ROWS = 1_200_000
# A load compacts a partition only once it exceeds twice its target file count plus this margin.
SPARE_FILES = 8
# Partitions are swapped in batches of about this many files. This limits both the size of the
# broadcast file boundaries and the work lost if a run is interrupted.
FILES_PER_TURN = 200_000


class CompactionError(RuntimeError):
    """Raised when the rewritten files are not compact or their rows differ from the originals."""


def get_file_ranges(
    rows: DataFrame, table: Table, also: Sequence[Column] = ()
) -> DataFrame:
    """Return each file's ID range, row count and ``file_number`` from ``with_file_path`` rows."""
    file_stats = rows.groupBy(*table.partition_by, FILE_PATH_COL).agg(
        F.min(PERSON_ID_COL).alias("first_ssn_id"),
        F.max(PERSON_ID_COL).alias("last_ssn_id"),
        count("*").alias("file_rows"),
        *also,
    )
    return file_stats.withColumn(
        "file_number", row_number().over(_window_by_first_id(table))
    )


def compact(
    warehouse: Warehouse, table: Table, file_rows: int = FILE_ROWS
) -> dict[str, int]:
    """Compact each partition into the fewest non-overlapping files of at most ``file_rows`` rows.

    Partitions that are already compact are skipped. Returns the file counts before compaction,
    keyed by partition value as a string. ``table`` must have exactly one partition column.
    """
    if file_rows < 1:
        raise ValueError("a file must be allowed at least one row")
    partitions = _inspect_partitions(
        warehouse, table, warehouse.read_located(table), file_rows
    )
    _rewrite_partitions(
        warehouse,
        table,
        [stats for stats in partitions if not stats.is_compact],
        file_rows,
    )
    return {stats.partition: stats.files for stats in partitions}


def compact_fragmented(
    warehouse: Warehouse, table: Table, folders: Sequence[str]
) -> None:
    """Compact the partitions in ``folders`` that are heavily fragmented.

    Between rewrites, a partition gains at least as many files as a rewrite produces, so its file
    count stays bounded at an amortized cost of one rewritten file per file loaded.
    """
    listings = {
        name: warehouse.folder.children(f"{table.file_name}/{name}") for name in folders
    }
    if candidates := [
        name for name, files in listings.items() if len(files) > SPARE_FILES
    ]:
        partitions = _inspect_partitions(
            warehouse,
            table,
            with_file_path(warehouse.read_files(table, candidates), table),
        )
        fragmented = [
            stats
            for stats in partitions
            if stats.files > 2 * stats.fewest + SPARE_FILES
        ]
        _rewrite_partitions(warehouse, table, fragmented, FILE_ROWS)


def _window_by_first_id(table: Table) -> WindowSpec:
    return Window.partitionBy(*table.partition_by).orderBy(
        "first_ssn_id", FILE_PATH_COL
    )


def _partition(table: Table) -> Column:
    (column,) = table.partition_by
    return col(column).cast("string")


def _inspect_partitions(
    warehouse: Warehouse, table: Table, rows: DataFrame, file_rows: int = FILE_ROWS
) -> list[Row]:
    """Collect each partition's file count (``files``), target (``fewest``) and ``is_compact``."""
    if warehouse.is_bucketed(table):
        violates_layout = lit(False)
        target_file_count = count_distinct(
            pmod(F.hash("first_ssn_id"), lit(warehouse.buckets))
        )
    else:
        overlaps = lag("last_ssn_id").over(_window_by_first_id(table)) >= col(
            "first_ssn_id"
        )
        violates_layout = overlaps | (col("file_rows") > file_rows)
        target_file_count = ceil(F.sum("file_rows") / file_rows)
    is_compact = (count("*") == target_file_count) & (count_if("is_misfit") == 0)
    return (
        get_file_ranges(rows, table)
        .withColumn("is_misfit", violates_layout)
        .groupBy(_partition(table).alias("partition"))
        .agg(
            count("*").alias("files"),
            target_file_count.alias("fewest"),
            is_compact.alias("is_compact"),
        )
        .collect()
    )


def _rewrite_partitions(
    warehouse: Warehouse, table: Table, partitions: Sequence[Row], file_rows: int
) -> None:
    with_running_total = zip(
        accumulate(stats.fewest for stats in partitions), partitions
    )
    for _, batch in groupby(
        with_running_total, key=lambda pair: pair[0] // FILES_PER_TURN
    ):
        _swap_in(
            warehouse,
            table,
            {stats.partition: stats.fewest for _, stats in batch},
            file_rows,
        )


def _swap_in(
    warehouse: Warehouse,
    table: Table,
    target_file_counts: Mapping[str, int],
    file_rows: int,
) -> None:
    existing_df = warehouse.read(table).filter(
        _partition(table).isin(*target_file_counts)
    )

    def validate_staged(staged_df: DataFrame) -> None:
        partitions, existing_checksum, staged_checksum = run_concurrently(
            warehouse.spark,
            [
                lambda: _inspect_partitions(
                    warehouse, table, with_file_path(staged_df, table), file_rows
                ),
                lambda: _checksum(existing_df),
                lambda: _checksum(staged_df),
            ],
        )
        if staged_checksum != existing_checksum:
            raise CompactionError(
                f"the compacted files of {table.name} hold other rows"
            )
        if not all(stats.is_compact for stats in partitions):
            raise CompactionError(f"the new files of {table.name} are not compact")

    if warehouse.is_bucketed(table):
        warehouse.replace_partitions(table, existing_df, audit=validate_staged)
    else:
        sorted_df = _in_file_order(existing_df, table, target_file_counts, file_rows)
        warehouse.replace_partitions(table, sorted_df, file_rows, validate_staged)


def _checksum(rows: DataFrame) -> Row:
    """Return the row count and sum of row hashes. xxhash64 skips nulls, so null flags are added."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return rows.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first()


def _in_file_order(
    rows: DataFrame, table: Table, target_file_counts: Mapping[str, int], file_rows: int
) -> DataFrame:
    """Repartition and sort rows by target file, shuffling the full rows only once.

    Ranking just the keys gives each file's lower ID bound, and rows are assigned to files by binary
    search over those bounds. Every file in a partition except the last is full, so a writer that
    rolls over every ``file_rows`` rows splits at the same boundaries, whichever files share a task.
    Each task gets consecutive files: no more than it can sort in memory, but at least one.
    """
    partition_cols = list(table.partition_by)
    file_index = col("_number")
    max_files = max(target_file_counts.values())
    assigned_df = rows.withColumn("_number", lit(0))
    if max_files > 1:
        ranked_df = with_rank(
            rows.select(*partition_cols, PERSON_ID_COL), [PERSON_ID_COL], partition_cols
        )
        boundary_rows = ranked_df.filter((col("rank") - 1) % file_rows == 0).groupBy(
            *partition_cols
        )
        lower_bounds_df = boundary_rows.agg(
            sort_array(collect_list(PERSON_ID_COL)).alias("_starts")
        )
        assigned_df = assigned_df.join(broadcast(lower_bounds_df), partition_cols)
    for bit in reversed(range((max_files - 1).bit_length())):
        candidate_index = file_index + (1 << bit)
        meets_lower_bound = get("_starts", candidate_index) <= col(PERSON_ID_COL)
        assigned_df = assigned_df.withColumn(
            "_number", when(meets_lower_bound, candidate_index).otherwise(file_index)
        )

    spark = rows.sparkSession
    num_files = sum(target_file_counts.values())
    files_per_core = num_files // spark.sparkContext.defaultParallelism
    files_per_task = max(min(TASK_ROWS // file_rows, files_per_core), 1)
    partition_offsets = zip(
        target_file_counts, accumulate(target_file_counts.values(), initial=0)
    )
    records = [
        {"_partition": name, "_earlier": offset} for name, offset in partition_offsets
    ]
    offsets_df = broadcast(
        create_small_dataframe(spark, records, "_partition string, _earlier int")
    )
    joined_df = assigned_df.join(offsets_df, _partition(table) == col("_partition"))
    indexed_df = joined_df.select(
        *rows.columns, (col("_earlier") + file_index).alias("_number")
    )
    repartitioned_df = repartition_columnar(
        indexed_df,
        math.ceil(num_files / files_per_task),
        floor(file_index / files_per_task),
    )
    return repartitioned_df.sortWithinPartitions(*partition_cols, PERSON_ID_COL)
