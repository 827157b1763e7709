"""A warehouse whose tables are registered in the Spark catalog and bucketed by person ID.

The tables are external, so any catalog works, including Spark's in-memory one. Reopening the
folder in a later session registers the tables again without rewriting any data.
"""

import math
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from claimspan.operators.keys import union_by_name
from claimspan.runtime import create_small_dataframe
from claimspan.sources.files import Folder
from claimspan.sources.tables import Source, Table
from claimspan.sources.warehouse import PERSON_ID_COL, Warehouse

# A new warehouse gets one bucket per BUCKET_BYTES of initial data, which leaves room to grow.
BUCKET_BYTES = 32 << 20
MIN_BUCKETS = 4
MAX_BUCKETS = 1 << 16
# The schema location is a sibling of the table folders, so dropping the schema cannot delete them.
_SCHEMA_FOLDER = "_schema"


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


class NamedWarehouse(Warehouse):
    """A warehouse that registers each of ``tables`` as ``<schema>.<name>`` as soon as it exists.

    ``num_buckets`` applies only to a new warehouse; by default it is derived from the source size.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        tables: Sequence[Table],
        folder: str | None = None,
        source: Source = (),
        num_buckets: int | None = None,
    ):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", schema):
            raise ValueError(f"{schema!r} is not a plain name for a schema")
        super().__init__(spark, folder, source)
        self.schema = schema
        self._named = {table.name: table for table in tables}
        self._claim_schema()
        if not self.buckets:
            if any(self.has(table) for table in tables):
                raise ValueError(
                    f"{self.folder.root} is not stored by person; use it as a source"
                )
            self.store_by_person(num_buckets or self._fitting_buckets())
        for table in filter(self.has, tables):
            self._changed(table)

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return f"`{self.schema}`.`{name}`"

    def read(self, table: Table) -> DataFrame:
        """Read a table, through the catalog if registered, so that Spark can use its bucketing."""
        if table.name not in self._named:
            return super().read(table)
        return self.spark.table(self.qualified(table.name)).selectExpr(*table.columns)

    def ensure(self, table: Table) -> None:
        """Create the table if it does not exist, seeding it from the source when available."""
        if not self.has(table):
            empty_df = create_small_dataframe(
                self.spark, [], self._named[table.name].schema
            )
            self.replace(
                self._named[table.name],
                union_by_name([empty_df, self.read_or_start(table)]),
            )

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view in the schema. It always reflects the current table data."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _claim_schema(self) -> None:
        """Create the schema if needed. Raise if it points elsewhere, as it would shadow tables."""
        schema_folder = Folder(self.spark, self.folder.path(_SCHEMA_FOLDER))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION {_quote_sql_string(schema_folder.url)}"
        )
        location = unquote(self.spark.catalog.getDatabase(self.schema).locationUri)
        if not schema_folder.is_same_as(Folder(self.spark, location)):
            raise ValueError(f"the schema {self.schema} already belongs to {location}")

    def _fitting_buckets(self) -> int:
        paths = [table.find(self.spark, self.source) for table in self._named.values()]
        target_buckets = (
            sum(Folder(self.spark, path).size_of(".") for path in paths if path)
            / BUCKET_BYTES
        )
        return min(
            1 << math.ceil(math.log2(max(target_buckets, MIN_BUCKETS))), MAX_BUCKETS
        )

    def _changed(self, table: Table) -> None:
        """Register the table if it is new, then refresh its partitions and size statistics."""
        if not (table := self._named.get(table.name)):
            return
        name, clauses = self.qualified(table.name), ""
        if table.partition_by:
            clauses += f" PARTITIONED BY ({', '.join(table.partition_by)})"
        if self.is_bucketed(table):
            clauses += f" CLUSTERED BY ({PERSON_ID_COL}) SORTED BY ({PERSON_ID_COL}) INTO {self.buckets} BUCKETS"
        clauses += (
            f" LOCATION {_quote_sql_string(f'{self.folder.url}/{table.file_name}')}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet{clauses}"
        )
        if table.partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
        self.spark.catalog.refreshTable(name)
