"""A merge-on-read table that upserts each delivery's changes without reading existing rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from claimspan.sources.tables import Table
from claimspan.sources.warehouse import Warehouse

# Partition column: the range of deliveries (first and last) whose changes a partition contains.
DELIVERIES = "deliveries"
MIN_PARTITIONS_TO_MERGE = 4


class ChangeLog:
    """Stores each delivery as its own partition and deduplicates to the latest row per key on read.

    The latest partitions are compacted once their total size reaches that of the preceding one, so
    partition count and write amplification grow only logarithmically with table size.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        columns = {**table.columns, DELIVERIES: "string"}
        self._store = warehouse
        self._values = [name for name in table.columns if name not in table.key]
        self._table = replace(table, columns=columns, partition_by=(DELIVERIES,))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._store.read_or_start(self._table))

    def add(self, changes_df: DataFrame, delivery: int) -> None:
        """Append a delivery's changes idempotently. Deliveries must arrive in order."""
        folders = self._folders()
        if folders and delivery <= _parse_delivery_range(folders[-1])[1]:
            # Consume the replayed batch, as a stream commits state only for rows that were read.
            changes_df.write.format("noop").mode("overwrite").save()
        else:
            self._store.replace_partitions(
                self._table, _with_delivery_range(changes_df, delivery, delivery)
            )
        if folders_to_merge := self._due_for_merging():
            latest_df = self._newest(
                self._store.read_files(self._table, folders_to_merge)
            )
            (first, _), (_, last) = _parse_delivery_range(
                folders_to_merge[0]
            ), _parse_delivery_range(folders_to_merge[-1])
            self._store.replace_files(
                self._table,
                folders_to_merge,
                _with_delivery_range(latest_df, first, last),
            )

    def _folders(self) -> list[str]:
        exists = self._store.has(self._table)
        return self._store.folder.children(self._table.file_name) if exists else []

    def _due_for_merging(self) -> list[str]:
        folders = self._folders()
        sizes = [
            self._store.folder.size_of(f"{self._table.file_name}/{name}")
            for name in folders
        ]
        for start in range(len(folders) - MIN_PARTITIONS_TO_MERGE + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                return folders[start:]
        return []

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = max_by(struct(*self._values), DELIVERIES).alias("newest")
        return (
            df.groupBy(*self._table.key)
            .agg(latest_values)
            .select(*self._table.key, "newest.*")
        )


def _parse_delivery_range(folder: str) -> tuple[int, int]:
    first, last = folder.removeprefix(f"{DELIVERIES}=").split("_")
    return int(first), int(last)


def _with_delivery_range(df: DataFrame, first: int, last: int) -> DataFrame:
    return df.withColumn(DELIVERIES, lit(f"{first:010}_{last:010}"))
