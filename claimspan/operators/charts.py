"""Build data for top-five bar, trend and attrition charts from small, pre-aggregated counts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from claimspan.operators.cross_section import WEEK, filter_complete_weeks, peak_weeks

TOP_GROUPS = 5
ATTRITION_WEEKS = 30


def rank_groups(
    counts_df: DataFrame, group: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Add ``group_rank`` by descending ``claimant_count``, with ties by ``group``, nulls last."""
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("claimant_count"), asc_nulls_last(group)
    )
    return counts_df.withColumn("group_rank", row_number().over(rank_window))


def get_top_groups(
    counts_df: DataFrame, group: str, partition_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` largest non-null groups with their ``group_rank``."""
    non_null_df = counts_df.dropna(subset=group)
    return rank_groups(non_null_df, group, partition_cols).filter(
        col("group_rank") <= top_n
    )


def get_top_group_trends(
    counts_df: DataFrame,
    peaks_df: DataFrame,
    group: str,
    top_n: int = TOP_GROUPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return all weekly counts for the non-null groups that were largest in the ``peak_week``."""
    peak_counts_df = counts_df.join(
        peaks_df.selectExpr(*by, f"peak_week AS {WEEK}"), [*by, WEEK], "left_semi"
    )
    top_df = get_top_groups(peak_counts_df, group, [*by, WEEK], top_n)
    return counts_df.join(
        top_df.selectExpr(*by, group, f"{WEEK} AS peak_week", "group_rank"),
        [*by, group],
    )


def get_top_group_attrition(
    curves_df: DataFrame,
    group: str,
    top_n: int = TOP_GROUPS,
    max_weeks: int = ATTRITION_WEEKS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return exit curves up to ``max_weeks`` for the non-null groups that were largest in week 1."""
    top_df = get_top_groups(
        curves_df.filter("week_number = 1"), group, [*by, "week_number"], top_n
    )
    first_weeks_df = curves_df.filter(col("week_number") <= max_weeks)
    return first_weeks_df.join(top_df.select(*by, group, "group_rank"), [*by, group])


class ChartPoints(NamedTuple):
    """Data points for the five charts. Each DataFrame has a ``value`` column."""

    trend: DataFrame
    peak_bars: DataFrame
    group_trends: DataFrame
    attrition: DataFrame
    group_attrition: DataFrame


def build_chart_points(
    counts_df: DataFrame,
    group_counts_df: DataFrame,
    curves_df: DataFrame,
    group_curves_df: DataFrame,
    group: str,
    rank: str,
    by: Sequence[str] = (),
) -> ChartPoints:
    """Build chart data for weekly counts and exit curves, overall and for the largest groups."""
    series_exprs = [*by, group, f"group_rank AS {rank}"]
    count_exprs = [WEEK, "double(claimant_count) AS value"]
    retention_exprs = ["week_number", "stay_pct AS value"]
    top_trends_df = get_top_group_trends(
        group_counts_df, peak_weeks(counts_df, by), group, by=by
    )
    first_weeks_df = curves_df.filter(col("week_number") <= ATTRITION_WEEKS)
    top_attrition_df = get_top_group_attrition(group_curves_df, group, by=by)
    return ChartPoints(
        trend=filter_complete_weeks(counts_df).selectExpr(*by, *count_exprs),
        peak_bars=top_trends_df.filter(f"{WEEK} = peak_week").selectExpr(
            *series_exprs, *count_exprs
        ),
        group_trends=filter_complete_weeks(top_trends_df, among=counts_df).selectExpr(
            *series_exprs, *count_exprs
        ),
        attrition=first_weeks_df.selectExpr(*by, *retention_exprs),
        group_attrition=top_attrition_df.selectExpr(*series_exprs, *retention_exprs),
    )
