"""Helpers for dates, fiscal years and Congress numbers."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    floor,
    isnull,
    regexp_extract,
)

FIRST_FISCAL_YEAR = 2008
FISCAL_YEAR_START_MONTH = 10

# Congress n runs for two years, starting on 3 January of the base year + 2n.
_CONGRESS_BASE_YEAR = 1787
_CONGRESS_START_DAY = 3


def parse_date(text: Column | str) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date, returning null if it is missing or invalid."""
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def fiscal_year(day: Column | str) -> Column:
    """Return the federal fiscal year, which is named after the calendar year in which it ends."""
    return F.year(add_months(day, 13 - FISCAL_YEAR_START_MONTH))


def fiscal_years_until(as_of: date) -> range:
    """Return the fiscal years covered by the archives as of the given date."""
    current_fiscal_year = as_of.year + (as_of.month >= FISCAL_YEAR_START_MONTH)
    return range(FIRST_FISCAL_YEAR, current_fiscal_year + 1)


def congress_of(day: Column | str) -> Column:
    """Return the number of the Congress in office on the given date."""
    year = F.year(date_sub(day, _CONGRESS_START_DAY - 1))
    return floor((year - _CONGRESS_BASE_YEAR) / 2).cast("int")


def congress_start(congress_number: int) -> date:
    """Return the start date of a Congress."""
    return date(_CONGRESS_BASE_YEAR + 2 * congress_number, 1, _CONGRESS_START_DAY)


def in_years(years: Collection[int | None]) -> Column:
    """Build a ``fiscal_year`` predicate for the given years that supports partition pruning."""
    predicate = col("fiscal_year").isin([year for year in years if year is not None])
    return predicate | isnull("fiscal_year") if None in years else predicate
