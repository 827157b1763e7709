"""The warehouse of Parquet tables maintained by the load jobs.

Writes follow the write-audit-publish pattern: new data goes to ``_staging`` and replaces the old
data only after passing key validation. A run interrupted while publishing leaves the validated
data in ``_approved``, and the next run completes the swap. Concurrent writers are not supported.

A warehouse can be bucketed by person ID. Every table whose key includes that ID then uses the
same bucketing, whichever job writes it, so these tables can be joined without a shuffle.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import substring_index

from claimspan.operators.keys import check_key
from claimspan.runtime import checkpoint, new_folder, create_small_dataframe
from claimspan.sources.files import STAGING_DIR, Folder, generate_run_id
from claimspan.sources.tables import Source, Table, resolve_source_folders

log = logging.getLogger(__name__)

_APPROVED_TABLES_DIR = "_approved/tables"
_APPROVED_PARTITIONS_DIR = "_approved/partitions"
_APPROVED_FILES_DIR = "_approved/files"
_REMOVED_FILES_MANIFEST = "_retired"
_METADATA_PATH = "_notes"

# Column holding the path of each row's data file, relative to the table root.
FILE_PATH_COL = "_file"
PERSON_ID_COL = "ssn_id"

# Callback that validates staged rows and raises to block publishing.
Audit = Callable[[DataFrame], None]


def with_file_path(df: DataFrame, table: Table) -> DataFrame:
    """Add ``FILE_PATH_COL`` to a DataFrame read directly from the table's files."""
    relative_path = substring_index(
        "_metadata.file_path", "/", -1 - len(table.partition_by)
    )
    return df.withColumn(FILE_PATH_COL, relative_path)


def collect_file_paths(rows: DataFrame) -> list[str]:
    """Collect the distinct ``FILE_PATH_COL`` values, bounded by the table's file listing."""
    return sorted(path for (path,) in rows.select(FILE_PATH_COL).distinct().collect())


def _find_range_key_column(table: Table) -> str | None:
    """Return the last non-partition key column if it is a bigint or date, otherwise None."""
    key_cols = [column for column in table.key if column not in table.partition_by]
    return (
        key_cols[-1]
        if key_cols and table.columns[key_cols[-1]] in ("bigint", "date")
        else None
    )


class Warehouse:
    """Reads and writes the tables in ``folder``, which defaults to a new shared folder.

    A table that does not exist yet is initialized from its copy in ``source``, which is read-only.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, source: Source = ()
    ):
        self.spark = spark
        self.source = source
        self.folder = Folder(spark, folder or new_folder(spark, "warehouse"))
        if any(map(self.folder.is_same_as, resolve_source_folders(spark, source))):
            raise ValueError(
                f"the warehouse must be another folder than the source {source}"
            )
        self.buckets = self.noted("buckets")
        self._publish_approved()

    def as_source(self) -> list[str]:
        """Return a search path in which warehouse tables take precedence over source tables."""
        return [
            self.folder.root,
            *(x.root for x in resolve_source_folders(self.spark, self.source)),
        ]

    def store_by_person(self, num_buckets: int) -> None:
        """Enable bucketing by person ID for a new warehouse. The bucket count is permanent."""
        self.note("buckets", num_buckets)
        self.buckets = num_buckets

    def is_bucketed(self, table: Table) -> bool:
        """Return whether the table is bucketed by person ID."""
        return self.buckets > 0 and PERSON_ID_COL in table.key

    def note(self, name: str, number: int) -> None:
        """Persist an integer metadata value. A crash may leave it missing, but never corrupt."""
        staging_path = f"{STAGING_DIR}/{name}-{generate_run_id()}"
        self.folder.write_text(staging_path, str(number))
        self.folder.set_aside(f"{_METADATA_PATH}/{name}")
        self.folder.move(staging_path, f"{_METADATA_PATH}/{name}")

    def noted(self, name: str) -> int:
        """Return the metadata value stored under ``name``, or 0 if it is missing."""
        path = f"{_METADATA_PATH}/{name}"
        return int(self.folder.read_text(path)) if self.folder.holds(path) else 0

    def qualified(self, name: str) -> str:
        """Return the table's quoted SQL identifier. This warehouse has no schema prefix."""
        return f"`{name}`"

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the warehouse."""
        return self.folder.holds(table.file_name)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current contents."""
        return self._read(table, table.file_name)

    def read_located(self, table: Table) -> DataFrame:
        """Read the table with each row's file path in ``FILE_PATH_COL``."""
        return with_file_path(self.read(table), table)

    def read_files(self, table: Table, files: Sequence[str]) -> DataFrame:
        """Read only the given files or partition folders of the table."""
        if not files:
            return create_small_dataframe(self.spark, [], table.schema)
        root = self.folder.path(table.file_name)
        reader = self.spark.read.schema(table.schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{file}" for file in files)).selectExpr(
            *table.columns
        )

    def can_start(self, table: Table) -> bool:
        """Return whether the source contains a copy of the table to initialize from."""
        return table.find(self.spark, self.source) is not None

    def read_or_start(self, table: Table) -> DataFrame:
        """Read the table, falling back to its source copy and then to an empty DataFrame."""
        if self.has(table):
            return self.read(table)
        if self.can_start(table):
            return table.read(self.spark, self.source)
        return create_small_dataframe(self.spark, [], table.schema)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to the table, creating it if it does not exist.

        Appends to a bucketed table go through staging and fail on a key violation.
        """
        if not self.is_bucketed(table):
            self._writer(table, rows).mode("append").parquet(
                self.folder.path(table.file_name)
            )
            self._changed(table)
        elif self.has(table):
            key_cols, rows = list(table.key), checkpoint(rows)
            conflicts_df = (
                self.read(table).select(*key_cols).join(rows, key_cols, "left_semi")
            )
            check_key(conflicts_df.union(rows.select(*key_cols)), key_cols, table.name)
            self.replace_files(table, [], rows)
        else:
            self.replace(table, rows)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows`` after key validation."""
        self._approve(table, self._stage(table, rows), _APPROVED_TABLES_DIR)
        self._publish_table(table.file_name)
        self._changed(table)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        file_rows: int = 0,
        audit: Audit | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``rows`` after key validation.

        A nonzero ``file_rows`` caps the records per file. ``audit`` can raise to abort the swap.
        """
        if not self.has(table):
            return self.replace(table, rows)
        self.check_layout(table)
        staging_path = self._stage(table, rows, file_rows)
        if audit:
            audit(self._read(table, staging_path))
        self._approve(table, staging_path, _APPROVED_PARTITIONS_DIR)
        self._publish_partitions(table.file_name)
        self._changed(table)

    def replace_files(
        self, table: Table, files: Sequence[str], rows: DataFrame
    ) -> list[str]:
        """Replace only the given data files with ``rows`` after key validation.

        The caller must ensure that no other file contains a key from ``rows``. Returns the
        partition folders that received new files.
        """
        self.check_layout(table)
        staging_path = self._stage(table, rows)
        written_partitions = (
            self.folder.children(staging_path) if table.partition_by else []
        )
        self.folder.write_text(
            f"{staging_path}/{_REMOVED_FILES_MANIFEST}", "\n".join(files)
        )
        self._approve(table, staging_path, _APPROVED_FILES_DIR)
        self._publish_files(table.file_name)
        self._changed(table)
        return written_partitions

    def check_layout(self, table: Table) -> None:
        """Raise ``ValueError`` if the stored table is not partitioned as declared."""
        prefix = f"{table.partition_by[0]}=" if table.partition_by else ""
        if not all(
            child.startswith(prefix) for child in self.folder.children(table.file_name)
        ):
            raise ValueError(
                f"{self.folder.path(table.file_name)} is not laid out as {prefix}..."
            )

    def _changed(self, table: Table) -> None:
        """Hook called after each table change, for subclasses that maintain additional state."""

    def _read(self, table: Table, name: str) -> DataFrame:
        return table.read_parquet(self.spark, self.folder.path(name))

    def _writer(self, table: Table, rows: DataFrame) -> DataFrameWriter:
        writer = rows.selectExpr(*table.columns).write.option("compression", "zstd")
        return writer.partitionBy(*table.partition_by)

    def _stage(self, table: Table, rows: DataFrame, file_rows: int = 0) -> str:
        """Write ``rows`` to staging, validate the key and return the relative staging path."""
        staging_path = f"{STAGING_DIR}/{table.name}-{generate_run_id()}"
        path = self.folder.path(staging_path)
        if self.is_bucketed(table):
            self._stage_buckets(table, rows, path)
            return staging_path
        options = {"maxRecordsPerFile": file_rows} if file_rows else {}
        self._writer(table, rows).options(**options).parquet(path)
        if table.key:
            check_key(
                self._read(table, staging_path),
                table.key,
                path,
                _find_range_key_column(table),
            )
        return staging_path

    def _stage_buckets(self, table: Table, rows: DataFrame, path: str) -> None:
        """Stage via an external table, as bucketing needs one. Dropping it keeps the files."""
        staging_table = self.qualified(f"staged_{uuid.uuid4().hex}")
        writer = self._writer(table, rows.repartition(self.buckets, PERSON_ID_COL))
        writer.bucketBy(self.buckets, PERSON_ID_COL).sortBy(PERSON_ID_COL).saveAsTable(
            staging_table, "parquet", path=path
        )
        try:
            check_key(self.spark.table(staging_table), table.key, path)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")

    def _approve(self, table: Table, staging_path: str, approved_dir: str) -> None:
        self.folder.move(staging_path, f"{approved_dir}/{table.file_name}")

    def _publish_approved(self) -> None:
        for approved_dir, publish in [
            (_APPROVED_TABLES_DIR, self._publish_table),
            (_APPROVED_PARTITIONS_DIR, self._publish_partitions),
            (_APPROVED_FILES_DIR, self._publish_files),
        ]:
            if self.folder.holds(approved_dir):
                for name in self.folder.children(approved_dir):
                    publish(name)

    def _publish_table(self, name: str) -> None:
        self.folder.set_aside(name)
        self.folder.move(f"{_APPROVED_TABLES_DIR}/{name}", name)
        log.info("published %s", self.folder.path(name))

    def _publish_partitions(self, name: str) -> None:
        approved_dir = f"{_APPROVED_PARTITIONS_DIR}/{name}"
        run_id = generate_run_id()
        partitions = self.folder.children(approved_dir)
        for partition in partitions:
            self.folder.set_aside(f"{name}/{partition}", run_id)
            self.folder.move(f"{approved_dir}/{partition}", f"{name}/{partition}")
        self.folder.set_aside(approved_dir, run_id)
        log.info(
            "published %d partitions of %s", len(partitions), self.folder.path(name)
        )

    def _publish_files(self, name: str) -> None:
        approved_dir = f"{_APPROVED_FILES_DIR}/{name}"
        run_id = generate_run_id()
        old_files = self.folder.read_text(
            f"{approved_dir}/{_REMOVED_FILES_MANIFEST}"
        ).splitlines()
        for file in old_files:
            self.folder.set_aside(f"{name}/{file}", run_id)
        self._move_into(approved_dir, name)
        self.folder.set_aside(approved_dir, run_id)
        log.info("replaced %d files of %s", len(old_files), self.folder.path(name))

    def _move_into(self, src_dir: str, dst_dir: str) -> None:
        """Merge folders recursively. File names are unique per write, so only folders collide."""
        for child in self.folder.children(src_dir):
            move = (
                self._move_into
                if self.folder.holds(f"{dst_dir}/{child}")
                else self.folder.move
            )
            move(f"{src_dir}/{child}", f"{dst_dir}/{child}")
