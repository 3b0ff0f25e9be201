"""Strict parsers for string fields in lender data. Malformed values parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    find_in_set,
    lit,
    lower,
    make_date,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    when,
    year,
)

from creditlake.functions.columns import ColumnOrName, column

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Employment length labels used by the sources, indexed by number of years.
TENURES = (
    "< 1 year",
    "1 year",
    *(f"{years} years" for years in range(2, 10)),
    "10+ years",
)

_YEAR_PATTERN = r"(?!0000)\d{4}"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`. Anchoring with `$` would allow a trailing line break."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format, such as `2016-03-14`."""
    return when(
        full_match(text, rf"{_YEAR_PATTERN}-\d\d-\d\d"), column(text).try_cast("date")
    )


def month_start(text: ColumnOrName) -> Column:
    """Parse a month in strict `MMM-yyyy` format, such as `Mar-2016`, and return its first day."""
    text = column(text)
    month = find_in_set(text.substr(1, 3), lit(",".join(MONTH_NAMES)))
    first_day = make_date(text.substr(5, 4).try_cast("int"), month, lit(1))
    return when(
        full_match(text, f"(?:{'|'.join(MONTH_NAMES)})-{_YEAR_PATTERN}"), first_day
    )


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(column(date)) * 12 + F.month(column(date))


def percent(text: ColumnOrName) -> Column:
    """Extract the number from a percentage such as `21.4%` or `-1%`."""
    number = substring_index(column(text), "%", 1).try_cast("double")
    return when(full_match(text, r"-?\d+(?:\.\d+)?%"), number)


def term_months(text: ColumnOrName) -> Column:
    """Extract the number of months from a loan term such as `36 months`."""
    months = substring_index(column(text), " ", 1).try_cast("int")
    return when(full_match(text, r"\d{1,3} months"), months)


def tenure_years(text: ColumnOrName) -> Column:
    """Parse an employment length into years, from 0 for `< 1 year` to 10 for `10+ years`."""
    position = find_in_set(column(text), lit(",".join(TENURES)))
    return when(position > 0, position - 1)


def zip_prefix(text: ColumnOrName) -> Column:
    """Extract the three-digit prefix of a masked ZIP code such as `005xx`, as a string to keep leading zeros."""
    return when(full_match(text, r"\d{3}xx"), column(text).substr(1, 3))


def normalised_text(text: ColumnOrName) -> Column:
    """Lowercase free text, then collapse and trim whitespace. Return null if the result is empty."""
    collapsed = trim(regexp_replace(lower(column(text)), r"[ \t\r\n]+", " "))
    return nullif(collapsed, lit(""))
