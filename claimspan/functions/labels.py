"""Label formatting for chart axes and annotations."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, format_number, lit

from claimspan.functions.measures import rounded_share


def week_label(week: Column | str) -> Column:
    """Format a date as month and day, e.g. ``Mar 07``."""
    return date_format(week, "MMM dd")


def count_label(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_number(count, 0)


def percent_label(count: Column, total: Column) -> Column:
    """Format ``count`` as a percentage of ``total``, e.g. ``12.5%``."""
    return concat(format_number(rounded_share(count, total, 3) * 100, 1), lit("%"))
