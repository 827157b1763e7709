"""Benefit calendar functions. Weeks run Sunday to Saturday and are identified by their end date."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    datediff,
    dayofweek,
    dayofyear,
    get,
    lit,
    next_day,
    sequence,
    size,
    struct,
    zip_with,
)

DAYS_PER_YEAR = 365.25


def week_number(
    week: Column | str = "week_end_date", entry: Column | str = "byr_start_week"
) -> Column:
    """Return the 1-based week since entry. Division truncates toward zero, so day -3 is week 1."""
    return (datediff(week, entry) / 7).cast("int") + 1


def benefit_year_start(year_end: Column | str) -> Column:
    """Return the first day of the benefit year that ends on ``year_end``."""
    return date_add(add_months(year_end, -12), 1)


def benefit_start_week(year_start: Column | str) -> Column:
    """Return the entry week: the first Saturday strictly after the benefit year starts."""
    return next_day(year_start, "Sat")


def week_ending(day: Column | str) -> Column:
    """Return the Saturday that ends the week containing ``day``."""
    return date_add(day, 7 - dayofweek(day))


def epi_week(day: Column | str) -> Column:
    """Return the epidemiological week number. A week belongs to the year of its Wednesday."""
    wednesday = date_add(day, 4 - dayofweek(day))
    return ((dayofyear(wednesday) + 6) / 7).cast("int")


def age_at_entry(
    birth_date: Column | str = "birth_date", entry: Column | str = "byr_start_week"
) -> Column:
    """Return the age at entry in whole years of 365.25 days."""
    return (datediff(entry, birth_date) / DAYS_PER_YEAR).cast("int")


def recurs_from(day: Column | str, start_date: date, interval_days: int) -> Column:
    """Check whether ``day`` is ``start_date`` or a multiple of ``interval_days`` after it."""
    elapsed_days = datediff(day, lit(start_date))
    return (elapsed_days >= 0) & (elapsed_days % interval_days == 0)


def split_consecutive_weeks(weeks: Column | str) -> Column:
    """Split a sorted array of distinct dates into runs at every gap of more than 7 days."""
    indices = sequence(lit(0), size(weeks) - 1)

    def has_gap_after(index: Column) -> Column:
        gap_days = datediff(get(weeks, index + 1), get(weeks, index))
        return coalesce(gap_days > 7, lit(True))

    def build_run(start_index: Column, end_index: Column) -> Column:
        return struct(
            get(weeks, start_index).alias("first_week"),
            get(weeks, end_index).alias("last_week"),
            (end_index - start_index + 1).cast("bigint").alias("week_count"),
        )

    start_indices = F.filter(indices, lambda index: has_gap_after(index - 1))
    return zip_with(start_indices, F.filter(indices, has_gap_after), build_run)
