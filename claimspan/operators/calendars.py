"""Aggregate rows by calendar week and fill gaps in weekly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from claimspan.functions.dates import week_ending

CALENDAR_WEEK = "calendar_week"


def count_rows_per_week(
    df: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count total and non-Saturday rows per group and ``calendar_week``, ignoring null dates."""
    daily_df = df.dropna(subset=date_col).groupBy(*by, date_col).count()
    off_day_count = when(
        col(date_col) != week_ending(date_col), col("count")
    ).otherwise(0)
    return daily_df.groupBy(*by, week_ending(date_col).alias(CALENDAR_WEEK)).agg(
        F.sum("count").alias("row_count"), F.sum(off_day_count).alias("off_day_rows")
    )


def fill_missing_weeks(
    df: DataFrame, week_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each missing week between a group's first and last week.

    ``df`` must have one row per group and ``week_col``, all on the same weekday, so each window
    partition is bounded by the number of weeks. Added rows have ``is_missing`` set and null
    measures. ``gap_weeks`` is the length of the gap containing the row, or 0 for existing rows.
    """
    next_week = lead(week_col).over(Window.partitionBy(*by).orderBy(week_col))
    gap_weeks = coalesce((datediff(next_week, week_col) / 7).cast("int") - 1, lit(0))
    gaps_df = df.withColumn("_skipped", gap_weeks)
    calendar_df = gaps_df.withColumn("_step", explode(sequence(lit(0), "_skipped")))
    is_missing = col("_step") > 0
    measure_cols = [name for name in df.columns if name not in [*by, week_col]]
    return calendar_df.select(
        *by,
        date_add(week_col, 7 * col("_step")).alias(week_col),
        *(when(~is_missing, col(name)).alias(name) for name in measure_cols),
        is_missing.alias("is_missing"),
        when(is_missing, col("_skipped")).otherwise(0).alias("gap_weeks"),
    )
