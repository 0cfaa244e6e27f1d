"""Helpers for parsing numeric strings, summing dollar amounts and formatting legend labels."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, size, when

from geospend.schemas import AMOUNT_TYPE, TOTAL_TYPE

# Stricter than a cast, which also accepts "NaN", "1d", hexadecimal and non-ASCII digits.
_MANTISSA = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_ANY_EXPONENT = r"(?:[eE][+-]?[0-9]+)? *\z"
_SHORT_EXPONENT = r"(?:[eE][+-]?0*[0-9]{1,4})? *\z"
_NEGATIVE_EXPONENT = r"[eE]-[0-9]+ *\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null for invalid input."""
    return when(text.rlike(_MANTISSA + _ANY_EXPONENT), text.try_cast("double"))


def parse_amount(text: Column) -> Column:
    """Parse dollars, rounded HALF_UP to the cent; null for text like ``TBD`` or ``1,250.00``."""
    parsed = when(text.rlike(_MANTISSA + _SHORT_EXPONENT), text.try_cast(AMOUNT_TYPE))
    # Rounding a number like 1e-999999999 as a decimal would use gigabytes of memory.
    return parsed.when(text.rlike(_MANTISSA + _NEGATIVE_EXPONENT), 0)


def total(amount: str = "amount", where: str | None = None) -> Column:
    """Compute the signed sum of a column over the rows matching ``where``, defaulting to 0."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(f"CAST(coalesce(sum({amount}){filter_clause}, 0) AS {TOTAL_TYPE})")


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns or SQL expressions as doubles, returning null if the denominator is 0."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def millions(dollars: Column) -> Column:
    """Convert dollars to millions, rounded to two decimal places."""
    return _scale_amount(dollars, zeros=6, decimals=2)


def amount_label(dollars: Column) -> Column:
    """Format a legend label in whole millions (``260``), or billions (``1.3B``) from $1B up."""
    in_millions = _scale_amount(dollars, zeros=6, decimals=0).cast("string")
    in_billions = concat(
        _scale_amount(dollars, zeros=9, decimals=1).cast("string"), lit("B")
    )
    return when(F.abs(dollars) < 10**9, in_millions).otherwise(in_billions)


def amount_bucket(dollars: Column, breaks: Column | Sequence[int | Decimal]) -> Column:
    """Return the 1-based bucket index, using the ascending ``breaks`` as inclusive upper bounds.

    Amounts above the last break go in an overflow bucket, and amounts of 0 or less go in bucket 0.
    """
    upper_bounds = breaks if isinstance(breaks, Column) else lit(list(breaks))
    num_exceeded = size(F.filter(upper_bounds, lambda bound: bound < dollars))
    return when(dollars > 0, num_exceeded + 1).when(dollars <= 0, 0)


def _scale_amount(dollars: Column, zeros: int, decimals: int) -> Column:
    # Round before dividing: decimal division also rounds, which would cause double-rounding errors.
    return (F.round(dollars, decimals - zeros) / 10**zeros).cast(
        f"decimal(30,{decimals})"
    )
