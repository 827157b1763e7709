"""Test that salted joins match unsalted results and spread a hot key across partitions."""

from pyspark.sql import functions as F

from claimspan.llm.joins import salted_lookup, with_group_totals
from tests.support import get_max_partition_rows, rows


def test_salting_spreads_hot_key_across_partitions(spark, configure, many_partitions):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 70)
    skewed_df = spark.range(7_000).selectExpr(
        "id", "if(id < 3500, -1, id div 2) AS key"
    )
    skewed_df = skewed_df.filter("id != 6999")

    totals_df = with_group_totals(
        skewed_df, ["key"], ["id"], [F.min("id").alias("low")], min_rows=2
    )
    expected = [(n, 3_500, 0) if n < 3_500 else (n, 2, n - n % 2) for n in range(6_998)]
    assert rows(totals_df, "id", "group_rows", "low") == expected
    assert get_max_partition_rows(totals_df) < 350

    joined_df = salted_lookup(
        skewed_df, spark.sql("SELECT -1L AS key, 'hot' AS name"), ["key"], ["id"]
    )
    assert rows(joined_df.groupBy("name").count()) == [(None, 3_499), ("hot", 3_500)]
    assert get_max_partition_rows(joined_df) < 350
