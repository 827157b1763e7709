"""Access to SQL tables in the Spark catalog or over a JDBC connection."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from claimspan.sources.tables import SOURCE_TABLES, Source, resolve_source_folders


@dataclass(frozen=True)
class JdbcConnection:
    """Settings for an external database. ``properties`` holds JDBC options such as credentials."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 32


def read_sql_table(
    spark: SparkSession,
    table: str,
    connection: JdbcConnection | None = None,
    partition_col: str = "ssn_id",
) -> DataFrame:
    """Read ``table`` lazily, so that later filters and projections are pushed down to the source.

    JDBC reads use parallel connections, range-partitioned on the integer ``partition_col``.
    """
    if connection is None:
        return spark.table(table)

    def build_reader() -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **{"fetchsize": 10_000, **connection.properties, "url": connection.url}
        )

    bounds_query = f"SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {table}"
    lower_bound, upper_bound = build_reader().options(query=bounds_query).load().first()
    partition_options = {
        "partitionColumn": partition_col,
        "lowerBound": int(lower_bound or 0),
        "upperBound": int(upper_bound or 0),
        "numPartitions": connection.partitions,
    }
    return build_reader().options(dbtable=table, **partition_options).load()


def register_views(spark: SparkSession, source: Source) -> None:
    """Register each table in a source or warehouse as a temp view with the same name.

    Empty partitioned tables are skipped because they have no files to infer a schema from.
    """
    tables_by_csv_name = {f"{table.name}.csv": table for table in SOURCE_TABLES}
    for folder in reversed(resolve_source_folders(spark, source)):
        for name in folder.children("."):
            view, _, file_format = name.partition(".")
            if name in tables_by_csv_name:
                tables_by_csv_name[name].read(
                    spark, folder.root
                ).createOrReplaceTempView(view)
            elif (
                file_format == "parquet"
                and view.isidentifier()
                and folder.children(name)
            ):
                spark.read.parquet(folder.path(name)).createOrReplaceTempView(view)


def sql(spark: SparkSession, source: Source, query: str) -> DataFrame:
    """Run a Spark SQL query over the tables of a source or warehouse."""
    register_views(spark, source)
    return spark.sql(query)
