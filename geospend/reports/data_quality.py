"""Profiling and reconciliation reports for the published source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from geospend.functions.addresses import clean_street
from geospend.functions.numbers import total
from geospend.operators.cleaning import (
    has_domestic_recipient,
    filter_domestic,
    with_amount,
    with_calendar,
)
from geospend.operators.geocoding import MATCH
from geospend.operators.snapshots import archive_standing, distinct_actions
from geospend.schemas import PUBLISHED_COLUMNS


def profile_street_values(actions: DataFrame) -> DataFrame:
    """Return each distinct street address with its cleaned form and action count."""
    street_col = "recipient_address_line_1"
    counts = (
        actions.dropna(subset=street_col)
        .groupBy(street_col)
        .agg(count("*").alias("actions"))
    )
    return counts.select(
        street_col, clean_street(street_col).alias("clean_address"), "actions"
    )


def profile_country_values(actions: DataFrame) -> DataFrame:
    """Aggregate actions and obligations by country code and name, with a ``domestic`` flag."""
    country_cols = ["recipient_country_code", "recipient_country_name"]
    counts = with_amount(actions).groupBy(*country_cols)
    counts = counts.agg(count("*").alias("actions"), total().alias("obligation"))
    is_domestic = has_domestic_recipient().alias("domestic")
    return counts.select(*country_cols, is_domestic, "actions", "obligation")


def profile_columns(
    actions: DataFrame, columns: Sequence[str] = PUBLISHED_COLUMNS
) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length per archive and column."""
    explode_expr = f"posexplode(array({', '.join(columns)})) AS (at, value)"
    profile = (
        actions.selectExpr("archive_name", explode_expr)
        .groupBy("archive_name", "at", "value")
        .count()
        .groupBy("archive_name", "at")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("sum(if(trim(value) = '', count, 0)) AS blank_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
        )
    )
    name_expr = f"array({', '.join(map(repr, columns))})[at] AS column_name"
    return profile.selectExpr("archive_name", name_expr, "* EXCEPT (archive_name, at)")


def summarize_double_counting(actions: DataFrame) -> DataFrame:
    """Quantify double counting of domestic rows and amounts per archive fiscal year.

    A row is ``replaced`` if a newer snapshot of its year exists, ``repeated`` if it is an extra
    copy of a row in that year's current archives, and ``current`` otherwise.
    """
    flagged = with_amount(filter_domestic(actions)).join(
        archive_standing(actions), "archive_name"
    )
    status_counts_expr = """
        stack(3, 'current', if(is_current, 1L, 0),
                 'repeated', if(is_current, copies - 1, 0),
                 'replaced', if(is_current, 0, copies)) AS (standing, rows)
    """
    return (
        distinct_actions(flagged, ["fiscal_year", "is_current", "amount"])
        .selectExpr("fiscal_year", "amount", status_counts_expr)
        .filter("rows > 0")
        .groupBy("fiscal_year", "standing")
        .agg(
            expr("sum(rows) AS transactions"),
            total("amount * rows").alias("obligation"),
        )
    )


def reconcile_actions(actions: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile raw action counts and amounts by fiscal year and attribution ``outcome``."""
    outcome_expr = f"""
        CASE WHEN lat IS NULL THEN 'unlocated'
             WHEN geoid IS NULL THEN 'outside'
             WHEN match = '{MATCH}' THEN 'exact'
             ELSE 'approximate' END AS outcome
    """
    foreign = with_calendar(with_amount(actions.filter(~has_domestic_recipient())))
    outcomes = facts.selectExpr("fiscal_year", "amount", outcome_expr).union(
        foreign.selectExpr("fiscal_year", "amount", "'foreign'")
    )
    return outcomes.groupBy("fiscal_year", "outcome").agg(
        expr("count(*) AS actions"),
        expr("count_if(amount IS NULL) AS null_amounts"),
        total().alias("obligation"),
    )
