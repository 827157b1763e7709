"""Benefit exhaustion: track claimants to their final regular-programme payment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from claimspan.functions.dates import week_number
from claimspan.operators.cross_section import WEEK, is_regular_programme
from claimspan.study import BENEFIT_WEEKS


def with_final_payments(members: DataFrame, panel: DataFrame) -> DataFrame:
    """Add each member's ``final_week`` since entry (null if none) and an ``earned`` flag.

    Considers all of a member's regular-programme rows from ``byr_start_week`` onward, across
    claims. The final week is the earliest one flagged as a last payment, and earnings count up to
    and including that week. Rows with neither the flag nor earnings are filtered out at the scan.
    """
    is_last = col("last_payment_indicator") == 1
    has_earnings = col("earned_income") > 0
    events = panel.filter(is_regular_programme() & (is_last | has_earnings)).select(
        "ssn_id", WEEK, is_last.alias("is_last"), has_earnings.alias("has_earnings")
    )
    is_on_or_after_entry = col(WEEK) >= col("byr_start_week")
    final_payment_week, first_earnings_week = (
        F.min(when(is_on_or_after_entry & col(event), col(WEEK)))
        for event in ["is_last", "has_earnings"]
    )
    earned = coalesce(first_earnings_week <= final_payment_week, lit(False))
    member_events = members.join(events, "ssn_id", "left").groupBy(*members.columns)
    return member_events.agg(
        week_number(final_payment_week).alias("final_week"), earned.alias("earned")
    )


def compute_exhaustion_rates(
    final_payments: DataFrame, by: Sequence[str], benefit_weeks: int = BENEFIT_WEEKS
) -> DataFrame:
    """Compute exhaustion counts, the exhaustion rate and the mean final week per group.

    Exhaustion after ``benefit_weeks`` counts as late. Part-time earnings reduce the weekly
    payment, which spreads the benefits over more weeks.
    """
    is_late = col("final_week") > benefit_weeks
    return final_payments.groupBy(*by).agg(
        count("*").alias("people"),
        count("final_week").alias("exhausted"),
        (count("final_week") / count("*")).alias("exhaustion_rate"),
        avg("final_week").alias("mean_final_week"),
        count_if(is_late).alias("exhausted_late"),
        count_if(is_late & col("earned")).alias("late_with_earnings"),
    )
