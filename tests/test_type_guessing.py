"""Tests for CSV type inference and the data loss it can cause."""

from datetime import date

import pytest

from claimspan import plans
from claimspan.operators.type_guessing import infer_column_kinds
from claimspan.runtime import create_small_dataframe
from claimspan.sources import csv_files
from claimspan.sources.csv_files import (
    DELIVERY_WRITE_OPTIONS,
    read_csv_as_strings,
    read_report,
)
from claimspan.sources.tables import MissingColumnsError
from tests.support import get_max_partition_rows, rows

DECLARED = "county string, name string, pay int, wage decimal(9,2), day date, `a.b` int"
HEADER = "county,name,pay,wage,day,a.b,extra\n"
FILES = [
    HEADER + '031,"NA",5,1.50,2020-03-28,,1\n0,"",NA,2.00,NA,,2\n',
    HEADER + '031,,-7,3.25,2020-04-04,,3\n120,"007\n",8,,,,12345678901234567890\n',
]
EXPECTED_INFERRED_TYPES = {
    ("+1", "-0"): "integer",
    ("1", "2.50"): "number",
    ("-.5", "1E+3"): "number",
    ("2020-02-29", "NA"): "date",
    ("2020-02-29", "2021-02-29"): "text",
    ("2020-02-29", "2020-3-1"): "text",
    ("2020-02-29", "2020"): "text",
    ("1", " 2"): "text",
    ("1", "2\n"): "text",
    ("1", "NaN"): "text",
    ("1", "1d"): "text",
    ("1", "٣"): "text",
    ("", None): "text",
}


@pytest.fixture
def folder(tmp_path) -> str:
    for index, content in enumerate(FILES):
        (tmp_path / f"{index}.csv").write_text(content)
    return str(tmp_path)


def test_inferred_type_matches_all_column_values(spark):
    column_names = [f"c{n}" for n in range(len(EXPECTED_INFERRED_TYPES))]
    records = [
        dict(zip(column_names, values)) for values in zip(*EXPECTED_INFERRED_TYPES)
    ]
    raw_df = create_small_dataframe(
        spark, records, ", ".join(f"{name} string" for name in column_names)
    )
    assert rows(infer_column_kinds(raw_df), "position", "guessed_kind") == list(
        enumerate(EXPECTED_INFERRED_TYPES.values())
    )


def test_type_audit_counts_nulled_strings_and_altered_codes_across_files(spark, folder):
    assert rows(plans.csv_type_audit(spark, folder, DECLARED)) == [
        ("a.b", "integer", "text", 4, 0, 0, False),
        ("county", "text", "integer", 4, 0, 2, False),
        ("day", "date", "date", 4, 0, 0, True),
        ("extra", None, "integer", 4, 0, 0, False),
        ("name", "text", "text", 4, 2, 0, False),
        ("pay", "integer", "integer", 4, 0, 0, True),
        ("wage", "number", "number", 4, 0, 0, True),
    ]
    with pytest.raises(MissingColumnsError, match="zip"):
        plans.csv_type_audit(spark, folder, "county string, zip string")


def test_read_with_inferred_schema_matches_type_audit(spark, folder):
    assert [
        tuple(row) for row in read_report(spark, folder).orderBy("extra").collect()
    ] == [
        (31, None, 5, 1.5, date(2020, 3, 28), None, 1.0),
        (0, None, None, 2.0, None, None, 2.0),
        (31, None, -7, 3.25, date(2020, 4, 4), None, 3.0),
        (120, "007\n", 8, None, None, None, 1.2345678901234567e19),
    ]


@pytest.mark.parametrize(
    ("last_record", "is_split"),
    [('4,"a ""b"", c"', True), ('4,"a\n5,b"', False), ('4","a\nb"', False)],
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, configure, monkeypatch, tmp_path, last_record, is_split
):
    (tmp_path / "notes.csv").write_text(
        "id,note\n" + '1,\n2,""\n#3, x \n' * 400 + last_record
    )
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    unsplit_rows = rows(read_csv_as_strings(spark, str(tmp_path)))
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 1_000)
    raw_df = read_csv_as_strings(spark, str(tmp_path))
    assert rows(raw_df) == unsplit_rows and len(unsplit_rows) == 1_201
    assert (get_max_partition_rows(raw_df) < 250) == is_split


def test_large_delivery_partition_is_written_to_multiple_files(spark, tmp_path):
    spark.range(0, 250_001, 1, 1).write.options(**DELIVERY_WRITE_OPTIONS).csv(
        f"{tmp_path}/out"
    )
    assert len(list(tmp_path.glob("out/*.csv"))) == 2
