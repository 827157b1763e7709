"""Tests for Bloom filtering a large table by another table's keys, and for key validation."""

import pytest
from pyspark.sql.functions import expr, nullif

from claimspan.operators.keys import (
    BITMAP_WORDS,
    KeyViolationError,
    check_key,
    bloom_split_by_keys,
    bloom_filter_by_keys,
)
from tests.support import rows


def records(spark):
    return spark.range(6_000).withColumn("name", expr("string(id % 3000)"))


@pytest.mark.parametrize(
    ("words", "most_others"), [(1, 5_400), (64, 540), (BITMAP_WORDS, 0)]
)
def test_bloom_filter_has_no_false_negatives_or_duplicates(spark, words, most_others):
    filtered_df = bloom_filter_by_keys(
        records(spark), records(spark).filter("id % 10 = 0"), "name", words
    )
    assert rows(filtered_df.filter("id % 10 = 0"), "id") == [
        (n,) for n in range(0, 6_000, 10)
    ]
    assert filtered_df.filter("id % 10 != 0").count() <= most_others


def test_false_positive_rate_is_low_with_one_key_per_word(spark):
    filtered_df = bloom_filter_by_keys(
        spark.range(200_000), spark.range(1_024), "id", words=1_024
    )
    assert filtered_df.filter("id < 1024").count() == 1_024
    assert filtered_df.filter("id >= 1024").count() < 200


def test_bloom_filter_returns_no_rows_for_empty_key_set(spark):
    assert (
        rows(bloom_filter_by_keys(records(spark), records(spark).limit(0), "name"))
        == []
    )


def test_bloom_filter_shuffles_only_the_bitmap(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    bloom_filter_by_keys(
        records(spark), records(spark).filter("id < 9"), "name"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("words", [1, 64])
def test_bloom_split_outputs_each_row_once_without_false_negatives(spark, words):
    keys_df = records(spark).filter("id % 10 = 0")
    candidates_df, unmatched_df = bloom_split_by_keys(
        records(spark), keys_df, ["id", "name"], words
    )
    assert rows(candidates_df.union(unmatched_df), "id") == [(n,) for n in range(6_000)]
    assert rows(unmatched_df.filter("id % 10 = 0")) == []


@pytest.mark.parametrize("fold", ["id", "day"])
def test_bitmap_key_check_detects_duplicates_and_nulls(spark, fold):
    df = spark.range(-70, 70, 1, 2).withColumn("day", expr("date_from_unix_date(id)"))
    check_key(df, df.columns, "table", fold)
    last_bit_df = df.filter("id = -1")
    null_key_dfs = [
        last_bit_df.withColumn(name, nullif(name, name)) for name in df.columns
    ]
    for invalid_df in [last_bit_df, *null_key_dfs]:
        with pytest.raises(KeyViolationError, match=": 1 values"):
            check_key(df.union(invalid_df), df.columns, "table", fold)
