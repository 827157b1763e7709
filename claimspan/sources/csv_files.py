"""CSV I/O in two dialects: reports, which use ``NA`` for null, and lossless deliveries."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import StructType

from claimspan.operators.type_guessing import with_inferred_types
from claimspan.runtime import new_folder, run_concurrently
from claimspan.sources.files import REPLACED_DIR, STAGING_DIR, Folder, generate_run_id

log = logging.getLogger(__name__)

# RFC 4180: a header row, quotes escaped by doubling, and whitespace preserved.
_COMMON_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fail the read on a malformed record or a header that does not match the schema.
_STRICT_READ_OPTIONS = {
    **_COMMON_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# In a delivery, an unquoted empty field is null and "" is an empty string. Spark distinguishes them
# only if nullValue is something else, so use a sentinel made of Unicode non-characters.
DELIVERY_READ_OPTIONS = {**_STRICT_READ_OPTIONS, "nullValue": "\uffff\ufffe\uffff"}
# Multiline CSV is not splittable, so deliveries are written as small files.
DELIVERY_WRITE_OPTIONS = {**_COMMON_CSV_OPTIONS, "maxRecordsPerFile": 250_000}

REPORT_NULL = "NA"

# In multiline mode, each file is read by a single task. If no value contains a line break, set
# this session config to false so that large files can be split.
MULTI_LINE_SETTING = "spark.claimspan.csv.multiLine"
# Above this size, it is worth checking whether a file is splittable.
LARGE_FILE_BYTES = 128 << 20
# A complete record is a non-blank line whose quotes all enclose whole fields.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]*+\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
)


def read_report(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a header and ``NA`` for null.

    Without a schema, types are inferred in an extra pass over all rows. A code like ``031`` then
    becomes 31; use ``csv_type_audit`` to preview such changes.
    """
    if schema is None:
        return with_inferred_types(read_csv_as_strings(spark, path))
    return _build_csv_reader(spark, REPORT_NULL).csv(path, schema=schema)


def read_csv_as_strings(
    spark: SparkSession, path: str, null_text: str | None = None
) -> DataFrame:
    """Read all columns as strings. Only unquoted empty fields and ``null_text`` become null.

    Unless ``MULTI_LINE_SETTING`` is set in the session, large files are split across tasks when a
    full scan confirms that every line is a complete record.
    """
    reader = _build_csv_reader(spark, null_text or DELIVERY_READ_OPTIONS["nullValue"])
    if spark.conf.get(MULTI_LINE_SETTING, None) is None and _should_split(spark, path):
        reader = reader.option("multiLine", False)
    return reader.csv(path)


def _should_split(spark: SparkSession, path: str) -> bool:
    file_sizes = spark.read.format("binaryFile").load(path).select("length")
    if file_sizes.filter(col("length") > LARGE_FILE_BYTES).isEmpty():
        return False
    return (
        spark.read.text(path)
        .filter(~col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )


def _build_csv_reader(spark: SparkSession, null_text: str) -> DataFrameReader:
    reader = spark.read.options(**_STRICT_READ_OPTIONS, nullValue=null_text)
    return reader.option("multiLine", spark.conf.get(MULTI_LINE_SETTING, "true"))


def _serialize_complex_columns(report: DataFrame) -> DataFrame:
    """Serialize array columns as JSON and binary columns as hex, since CSV supports neither."""
    array_cols = {
        name: to_json(name)
        for name, dtype in report.dtypes
        if dtype.startswith("array")
    }
    binary_cols = {
        name: F.hex(name) for name, dtype in report.dtypes if dtype == "binary"
    }
    return report.withColumns(array_cols | binary_cols)


def write_new_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    folder: str,
    split_by: Sequence[str] = (),
) -> None:
    """Write the reports concurrently as CSV to ``folder/<name>``, failing if a path exists."""

    def write_report(name: str) -> None:
        writer = _serialize_complex_columns(reports[name]).write.options(
            **_COMMON_CSV_OPTIONS, nullValue=REPORT_NULL
        )
        writer.partitionBy(*split_by).csv(f"{folder}/{name}")

    run_concurrently(spark, [partial(write_report, name) for name in reports])


def write_reports(
    spark: SparkSession,
    output: str | None,
    reports: Mapping[str, DataFrame],
    split_by: Sequence[str] = (),
) -> str:
    """Write each report as CSV to ``output/<name>``, replacing any existing version.

    All reports are staged before any is swapped in, and a failed swap is rolled back. Only a run
    killed mid-swap leaves a mix of old and new reports; use a ``Bundle`` if that is unacceptable.
    Returns the output folder, which is a new shared folder if ``output`` is None.
    """
    folder = Folder(spark, output or new_folder(spark, "reports"))
    run_id = generate_run_id()
    write_new_reports(spark, reports, folder.path(f"{STAGING_DIR}/{run_id}"), split_by)
    archive_moves = [
        (name, f"{REPLACED_DIR}/{run_id}/{name}")
        for name in reports
        if folder.holds(name)
    ]
    folder.move_all(
        [
            *archive_moves,
            *((f"{STAGING_DIR}/{run_id}/{name}", name) for name in reports),
        ]
    )
    log.info("wrote %s to %s", ", ".join(reports), folder.root)
    return folder.root
