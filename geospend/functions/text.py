"""String helpers for trimming whitespace and formatting names and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substr,
    trim,
    when,
)

_WHITE_SPACE = r"\p{IsWhite_Space}"


def trim_spaces(text: Column | str) -> Column:
    """Remove leading and trailing spaces and no-break spaces, preserving tabs."""
    return btrim(text, lit(" \N{NO-BREAK SPACE}"))


def strip_white_space(text: Column | str) -> Column:
    """Remove all leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{_WHITE_SPACE}+|{_WHITE_SPACE}+\z", "")


def slug(text: Column | str) -> Column:
    """Convert free text to a slug: ``Ways & Means`` becomes ``ways_means``."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))


def full_name(*parts: Column | str) -> Column:
    """Join name parts with single spaces, skipping missing parts. The result is never null."""
    return trim(regexp_replace(concat_ws(" ", *parts), f"{_WHITE_SPACE}+", " "))


def ordinal(digits: Column | str) -> Column:
    """Format a digit string as an English ordinal (``03`` becomes ``3rd``); null for other text."""
    number = regexp_extract(digits, r"\A0*([0-9]+)\z", 1)
    suffix = (
        when(number.rlike(r"1[0-9]\z"), "th")
        .when(number.endswith("1"), "st")
        .when(number.endswith("2"), "nd")
        .when(number.endswith("3"), "rd")
        .when(number != "", "th")
    )
    return concat(number, suffix)


def district_label(state_name: Column | str, office_id: Column | str) -> Column:
    """Format a label like ``Ohio 3rd`` for ``OH03``. At-large seats (``00``) use only the state."""
    district_number = substr(office_id, lit(3))
    suffix = when(district_number == "00", "").otherwise(
        concat(lit(" "), ordinal(district_number))
    )
    return concat(state_name, suffix)
