"""Strict parsers for raw text fields. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, lpad, when

# Patterns end in \z because $ would also accept a trailing line break. There is no year 0000.
_YYYYMMDD = r"^(?!0000)[0-9]{8}\z"
_MMDDYY = r"^[0-9]{6}\z"
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _iso_date(year: Column, month: Column, day: Column) -> Column:
    # A cast, unlike a format parser, does not depend on the session's time-parser policy.
    return concat_ws("-", year, month, day).try_cast("date")


def parse_date(text: Column) -> Column:
    """Parse a date in yyyyMMdd format, requiring exactly eight digits."""
    parsed = _iso_date(text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_YYYYMMDD), parsed)


def parse_batch_date(text: Column) -> Column:
    """Parse a date in MMDDYY format (years 2000 to 2099), requiring exactly six digits."""
    year = concat(lit("20"), text.substr(5, 2))
    return when(
        text.rlike(_MMDDYY), _iso_date(year, text.substr(1, 2), text.substr(3, 2))
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts, returning null if the date is invalid."""
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    padded_year = lpad(year.cast("string"), 4, "0")
    return when(
        in_range, _iso_date(padded_year, month.cast("string"), day.cast("string"))
    )


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse an integer that fits ``sql_type``, allowing a sign and surrounding spaces."""
    return when(text.rlike(_INTEGER), text.try_cast(sql_type))


def parse_number(text: Column) -> Column:
    """Parse a decimal number such as ``-045.12``. Special values like ``NaN`` become null."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_flag(text: Column) -> Column:
    """Return 1 for exactly ``Y`` and 0 for any other string."""
    return (text == "Y").cast("int")


def county_code(text: Column) -> Column:
    """Zero-pad or truncate a county code to three characters."""
    return lpad(text, 3, "0")


def is_non_empty(text: Column) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")
