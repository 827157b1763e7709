"""Helpers for building small inputs and comparing results."""

import math
import os
import random
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from claimspan.plans.release.exports import REQUEST
from claimspan.runtime import create_small_dataframe
from claimspan.sources.bundles import Bundle
from claimspan.sources.tables import CLAIMS_FEED, SOURCE_TABLES, Table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "decimal(18,2)": pa.decimal128(18, 2),
}
SPRING_ENTRY_WEEK = date(2020, 3, 28)
SUMMER_ENTRY_WEEK = date(2020, 6, 27)


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the shared sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def write_table(path: Path, table: Table, records: Iterable[Mapping]) -> None:
    """Write records to a single Parquet file, filling missing columns with null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_source(source_dir: Path, **records_by_table: Iterable[Mapping]) -> str:
    """Write all source tables; each is empty unless records are passed under its name."""
    for table in SOURCE_TABLES:
        write_table(
            source_dir / table.file_name, table, records_by_table.pop(table.name, [])
        )
    assert not records_by_table, f"unknown tables {list(records_by_table)}"
    return str(source_dir)


def claim_weeks(
    person: int, weeks: Iterable[int], entry: date = SPRING_ENTRY_WEEK, **columns
) -> list[dict]:
    """Build panel rows for the given weeks of one regular new claim; week 1 is the entry week."""
    defaults = {
        "program_type": 1,
        "sub_program_type": 1,
        "claim_type": 1,
        "total_pay": 100,
    }
    return [
        {
            **defaults,
            "ssn_id": person,
            "byr_start_week": entry,
            "week_end_date": entry + timedelta(weeks=week - 1),
            **columns,
        }
        for week in weeks
    ]


def make_large_claim_records(num_people: int, employers: int) -> list[dict]:
    """Build one panel row per person, each with a random 2,000-character employer name."""
    names = [random.Random(n).randbytes(1_000).hex() for n in range(employers)]
    return [
        claim_weeks(n, [1], last_employer_name=names[n % employers])[0]
        for n in range(num_people)
    ]


def make_feed_record(
    person: str | None, week_end: str | None, batch: str | None, **columns
) -> dict:
    """Build a claims feed record. Person hashes in tests are synthetic."""
    keys = {"social_security_number": person, "week_end_date": week_end, "week": batch}
    return {**dict.fromkeys(CLAIMS_FEED.columns), **keys, **columns}


def make_wage_record(
    person: str | None, employer: str | None, wage: str | None, **columns
) -> dict:
    """Build a wage record, defaulting to Q1 2019."""
    defaults = {"year": 2019, "quarter": 1, "file_quarter": 1}
    amount = None if wage is None else Decimal(wage)
    return {**defaults, "ssn": person, "empr_no": employer, "wage": amount, **columns}


def make_table_df(
    spark: SparkSession, table: Table, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return create_small_dataframe(spark, records, table.schema)


def run_duckdb_sql(source: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the source tables registered as views."""
    with duckdb.connect() as conn:
        for table in SOURCE_TABLES:
            path = Path(source) / table.file_name
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(table.name)
        return pa.table(conn.sql(sql))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    row_counts = Counter(
        partition_id
        for partition_id, *_ in df.select(spark_partition_id(), "*").collect()
    )
    return max(row_counts.values())


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle bytes it wrote."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        executors = jvm_context.statusStore().executorList(False)
        return sum(
            executors.apply(n).totalShuffleWrite() for n in range(executors.size())
        )

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def read_report_lines(report_dir: Path) -> list[str]:
    """Read the lines of a CSV report's part files, keeping only the first header."""
    parts = [
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(report_dir.glob("*.csv"))
    ]
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def get_latest_request_dir(spark: SparkSession, output_dir: Path) -> Path:
    """Return the directory of the most recently published export request."""
    return Path(Bundle.find(spark, str(output_dir), REQUEST).root)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert _get_date_columns(actual) == _get_date_columns(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _get_date_columns(table: pa.Table) -> list[str]:
    return [field.name for field in table.schema if field.type == pa.date32()]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows with dates as strings, as the last week of 9999 exceeds ``date.max``."""
    columns = [
        x.cast(pa.string()) if x.type == pa.date32() else x for x in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [(x is not None, round(x, 6) if isinstance(x, float) else x) for x in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
