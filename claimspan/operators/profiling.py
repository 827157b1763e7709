"""Data-quality profiling: null counts, unexpected attribute changes and control totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from claimspan.operators.cross_section import WEEK


def count_nulls(
    df: DataFrame, columns: Sequence[str], person_col: str = "ssn_id"
) -> DataFrame:
    """Return one row per column with its null count and the number of people affected."""
    null_counts = [expr(f"count_if(`{name}` IS NULL) AS `_{name}`") for name in columns]
    # Rows without nulls need no person id, so they pre-aggregate into one group before the shuffle.
    has_null = expr(" OR ".join(f"`{name}` IS NULL" for name in columns))
    affected_person = when(has_null, col(person_col)).alias("_affected")
    per_person = df.groupBy(affected_person).agg(
        count("*").alias("row_count"), *null_counts
    )
    column_stats = [
        expr(
            f"struct(coalesce(sum(`_{name}`), 0) AS null_count,"
            f" count_if(`_{name}` > 0) AS people_affected) AS `{name}`"
        )
        for name in columns
    ]
    return (
        per_person.agg(expr("coalesce(sum(row_count), 0) AS row_count"), *column_stats)
        .unpivot("row_count", None, "column_name", "tally")
        .select("column_name", "row_count", "tally.*")
        .withColumn("null_share", try_divide("null_count", "row_count"))
    )


def find_changed_attributes(panel: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return one row per person and attribute with multiple values, counting null as a value.

    Each person's weeks are first deduplicated into distinct versions, usually one. Only people
    with multiple versions are then checked attribute by attribute.
    """
    versions = panel.groupBy("ssn_id", *attributes).agg(
        F.min(WEEK).alias("first_week"), F.max(WEEK).alias("last_week")
    )
    changed = versions.withColumn(
        "versions", count("*").over(Window.partitionBy("ssn_id"))
    ).filter("versions > 1")
    # Unlike unpivot, inline preserves the partitioning by person for downstream steps.
    attribute_structs = [
        struct(lit(name).alias("attribute"), col(name).cast("string").alias("value"))
        for name in attributes
    ]
    attribute_values = (
        changed.select(
            "ssn_id", "first_week", "last_week", inline(array(*attribute_structs))
        )
        .groupBy("ssn_id", "attribute", "value")
        .agg(
            F.min("first_week").alias("first_week"),
            F.max("last_week").alias("last_week"),
        )
    )
    first_seen_window = Window.partitionBy("ssn_id", "attribute").orderBy("first_week")
    return (
        attribute_values.withColumn("appearance", row_number().over(first_seen_window))
        .groupBy("ssn_id", "attribute")
        .agg(
            count("*").alias("value_count"),
            min_by("value", "first_week").alias("earliest_value"),
            max_by("value", "last_week").alias("latest_value"),
            expr("min(if(appearance > 1, first_week, NULL)) AS first_change_week"),
        )
        .filter("value_count > 1")
    )


def compute_control_totals(text_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute control totals over all string columns to detect data lost or altered in a copy."""

    def sum_across_columns(template: str) -> str:
        return " + ".join(
            f"bigint({template.format(f'`{name}`')})" for name in text_df.columns
        )

    distinct_rows = text_df.groupBy(*text_df.columns).agg(count("*").alias("_copies"))
    return distinct_rows.groupBy(*by).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        expr(f"sum(_copies * ({sum_across_columns('{} IS NULL')})) AS null_cells"),
        expr(
            f"sum(_copies * ({sum_across_columns('octet_length({}) <=> 0')})) AS empty_cells"
        ),
        expr(
            f"sum(_copies * ({sum_across_columns('coalesce(length({}), 0)')})) AS total_chars"
        ),
    )
