"""File maintenance jobs: panel compaction and CSV schema inference audits."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from claimspan.operators.cross_section import WEEK
from claimspan.operators.type_guessing import audit_type_inference
from claimspan.runtime import create_small_dataframe
from claimspan.sources.compaction import FILE_ROWS, compact, get_file_ranges
from claimspan.sources.csv_files import read_csv_as_strings
from claimspan.sources.files import Folder
from claimspan.sources.tables import CLAIM_WEEKS, require_columns
from claimspan.sources.warehouse import Warehouse


def compact_panel(
    spark: SparkSession, panel: str, *, file_rows: int = FILE_ROWS
) -> DataFrame:
    """Compact each week partition into fewer files sorted by person, and list the resulting files.

    ``panel`` is the path of the partitioned table or of its warehouse. Columns outside the declared
    schema are preserved. Safe to rerun after a failure; a compacted panel is not rewritten.
    """
    folder = Folder(spark, panel)
    path = (
        folder.path(CLAIM_WEEKS.file_name)
        if folder.holds(CLAIM_WEEKS.file_name)
        else folder.url
    )
    parent, _, name = path.rpartition("/")
    store, table = Warehouse(spark, parent), replace(CLAIM_WEEKS, stored_as=name)
    if not store.has(table):
        raise FileNotFoundError(f"there is no panel at {panel}")
    store.check_layout(table)
    if store.folder.children(name):
        existing = spark.read.parquet(path, mergeSchema=True)
        table = replace(table, columns={**dict(existing.dtypes), WEEK: "date"})
    file_count_rows = [
        {"week": week, "files": n}
        for week, n in compact(store, table, file_rows).items()
    ]
    counts_before = create_small_dataframe(
        spark, file_count_rows, "week string, files bigint"
    )

    week_window = Window.partitionBy(WEEK)
    file_stats = get_file_ranges(
        store.read_located(table), table, [F.sum("total_pay").alias("pay")]
    )
    return file_stats.join(
        broadcast(counts_before), col(WEEK).cast("string") == col("week")
    ).select(
        WEEK,
        "file_number",
        "first_ssn_id",
        "last_ssn_id",
        "file_rows",
        col("files").alias("files_before"),
        F.sum("file_rows").over(week_window).alias("week_rows"),
        F.sum("pay").over(week_window).alias("week_pay"),
    )


def csv_type_audit(
    spark: SparkSession, folder: str, schema: str, *, null_text: str | None = None
) -> DataFrame:
    """Report the CSV columns whose type or values would change under schema inference.

    ``schema`` is the declared schema as DDL. Inference uses all rows of the files and nothing else,
    as in ``read_report`` without a schema. A null is an unquoted empty field, or ``null_text``.
    """
    raw_df = read_csv_as_strings(spark, folder, null_text)
    declared_schema = StructType.fromDDL(schema)
    require_columns(raw_df, declared_schema.names, folder)
    return audit_type_inference(raw_df, declared_schema)
