"""Convert published contract actions to cleaned, typed transactions without shuffling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from geospend.functions.addresses import (
    clean_place,
    clean_street,
    clean_zip,
    is_domestic,
)
from geospend.functions.dates import (
    congress_of,
    congress_start,
    fiscal_year,
    parse_date,
)
from geospend.functions.numbers import parse_amount
from geospend.functions.text import trim_spaces
from geospend.schemas import PUBLISHED_COLUMNS, RECIPIENT_ADDRESS

# Map each typed column to the published string column it is parsed from.
AMOUNT_SOURCES = {
    "amount": "federal_action_obligation",
    "award_obligated": "total_dollars_obligated",
    "award_outlayed": "total_outlayed_amount_for_overall_award",
    "award_current": "current_total_value_of_award",
    "award_potential": "potential_total_value_of_award",
}
DAY_SOURCES = {
    "action_day": "action_date",
    "start_day": "period_of_performance_start_date",
    "end_day": "period_of_performance_current_end_date",
}


def conform_to_schema(
    df: DataFrame, columns: Sequence[str] = PUBLISHED_COLUMNS
) -> DataFrame:
    """Select ``columns`` in order and cast them to string, filling missing columns with null."""
    existing_columns = set(df.columns)
    sources = (f"`{name}`" if name in existing_columns else "NULL" for name in columns)
    return df.selectExpr(*(f"string({source})" for source in sources)).toDF(*columns)


def map_columns(
    df: DataFrame, mapping: Mapping[str, str], required: Sequence[str]
) -> DataFrame:
    """Rename columns by ``mapping`` and select the ``required`` ones, in that order."""
    sources = {name: name for name in df.columns if name not in mapping}
    sources |= {new: old for old, new in mapping.items() if old in df.columns}
    missing = [name for name in required if name not in sources]
    if missing:
        raise ValueError(
            f"no column is mapped to {', '.join(missing)}; found {df.columns}"
        )
    quoted_columns = ("`" + sources[name].replace("`", "``") + "`" for name in required)
    return df.select(*quoted_columns).toDF(*required)


def has_domestic_recipient() -> Column:
    """Return whether the recipient's country code or name is domestic. The result is never null."""
    code = col("recipient_country_code")
    name = col("recipient_country_name")
    return coalesce(is_domestic(code) | is_domestic(name), lit(False))


def filter_domestic(actions: DataFrame) -> DataFrame:
    """Return the actions whose recipient is in the United States."""
    return actions.filter(has_domestic_recipient())


def clean_address_fields(
    street: str, city: str, state: str, zip_code: str
) -> dict[str, Column]:
    """Return expressions, by field name, that normalize four raw columns into the address key."""
    return {
        "address": clean_street(street),
        "city": clean_place(city),
        "state": clean_place(state),
        "zip": clean_zip(zip_code),
    }


def clean_vendor(actions: DataFrame) -> DataFrame:
    """Add ``clean_uei`` and ``clean_name``, which are trimmed but keep their case."""
    return actions.withColumns(
        {
            "clean_uei": trim_spaces("recipient_uei"),
            "clean_name": trim_spaces("recipient_name"),
        }
    )


def clean_recipient(actions: DataFrame) -> DataFrame:
    """Add the six ``clean_*`` columns used as keys for all geocoding."""
    address_exprs = clean_address_fields(*RECIPIENT_ADDRESS)
    return clean_vendor(actions).withColumns(
        {f"clean_{key}": address_exprs[key] for key in address_exprs}
    )


def clean_transactions(actions: DataFrame) -> DataFrame:
    """Build the master table rows: domestic actions with cleaned recipient columns."""
    return clean_recipient(filter_domestic(actions))


def with_amount(actions: DataFrame) -> DataFrame:
    """Add ``amount``, the action's signed obligation in dollars."""
    return actions.withColumn("amount", parse_amount(col(AMOUNT_SOURCES["amount"])))


def with_fiscal_year(actions: DataFrame) -> DataFrame:
    """Add ``fiscal_year``, derived from the action date rather than the reported fiscal year."""
    return actions.withColumn(
        "fiscal_year", fiscal_year(parse_date(DAY_SOURCES["action_day"]))
    )


def with_calendar(actions: DataFrame) -> DataFrame:
    """Add ``action_day`` and derive ``fiscal_year`` and ``congress`` from it."""
    dated_actions = actions.withColumn(
        "action_day", parse_date(DAY_SOURCES["action_day"])
    )
    action_day = col("action_day")
    return dated_actions.withColumns(
        {"fiscal_year": fiscal_year(action_day), "congress": congress_of(action_day)}
    )


def with_typed_values(actions: DataFrame) -> DataFrame:
    """Add all typed amounts and dates, counting unparseable non-null inputs in ``bad_values``."""
    typed_columns = {
        name: parse_amount(col(source)) for name, source in AMOUNT_SOURCES.items()
    }
    typed_columns |= {name: parse_date(source) for name, source in DAY_SOURCES.items()}
    invalid_count_sql = " + ".join(
        f"int({source} IS NOT NULL AND {name} IS NULL)"
        for name, source in (AMOUNT_SOURCES | DAY_SOURCES).items()
    )
    return with_calendar(actions.withColumns(typed_columns)).withColumn(
        "bad_values", expr(invalid_count_sql)
    )


def is_in_congress(congress: int) -> Column:
    """Return whether the action date falls within the given Congress.

    The bounds are compared as strings so that predicate pushdown can use Parquet statistics to
    skip row groups from other years.
    """
    start_date = congress_start(congress)
    end_date = congress_start(congress + 1)
    in_term = expr(f"action_date >= '{start_date}' AND action_date < '{end_date}'")
    return in_term & parse_date("action_date").isNotNull()


def filter_by_congress(actions: DataFrame, congress: int) -> DataFrame:
    """Return the actions dated within the given Congress."""
    return actions.filter(is_in_congress(congress))
