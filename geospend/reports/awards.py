"""Reports on awards, aggregated from their actions, and on funding agencies."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from geospend.functions.dates import FISCAL_YEAR_START_MONTH
from geospend.functions.numbers import total
from geospend.operators.addresses import with_location_columns
from geospend.operators.cleaning import with_amount, with_calendar, with_typed_values
from geospend.operators.snapshots import distinct_actions
from geospend.schemas import AWARD_KEY, TOTAL_TYPE


def award_totals(transactions: DataFrame) -> DataFrame:
    """Compare each award's summed action amounts with its latest reported total.

    Rows are deduplicated on all published columns.
    """
    columns = [
        AWARD_KEY,
        "action_day",
        "modification_number",
        "amount",
        "award_obligated",
    ]
    typed = with_typed_values(transactions.dropna(subset=AWARD_KEY))
    actions = distinct_actions(typed, columns)
    latest_expr = "max(struct(action_day, modification_number, award_obligated))"
    awards = actions.groupBy(AWARD_KEY).agg(
        expr("count(*) AS actions"),
        expr("min(action_day) AS first_day"),
        expr("max(action_day) AS last_day"),
        total().alias("obligation"),
        expr(f"{latest_expr} FILTER (WHERE award_obligated IS NOT NULL) AS latest"),
    )
    return awards.selectExpr(
        "* EXCEPT (latest)",
        "latest.award_obligated AS reported_obligation",
        f"CAST(latest.award_obligated - obligation AS {TOTAL_TYPE}) AS gap",
    )


def active_awards(transactions: DataFrame, years: range) -> DataFrame:
    """Count active, started and ended awards per agency and month of the fiscal ``years``.

    Each award contributes a start and an end event to a running count instead of one row per
    month, so the cost does not grow with award duration.
    """
    typed = with_typed_values(transactions.dropna(subset=AWARD_KEY))
    awards = typed.groupBy(AWARD_KEY).agg(
        expr("min(awarding_agency_name) AS agency"),
        expr("min(start_day) AS start_day"),
        expr("max(end_day) AS end_day"),
    )
    events_expr = "stack(2, trunc(start_day, 'MM'), 1, 0, trunc(end_day, 'MM'), 0, 1)"
    events = (
        awards.filter("agency IS NOT NULL AND start_day <= end_day")
        .selectExpr("agency", f"{events_expr} AS (event_month, starts, ends)")
        .groupBy("agency", "event_month")
        .agg(expr("sum(starts) AS starts"), expr("sum(ends) AS ends"))
    )
    window = "OVER (PARTITION BY agency ORDER BY event_month)"
    min_month = f"DATE '{date(years[0] - 1, FISCAL_YEAR_START_MONTH, 1)}'"
    max_month = f"DATE '{date(years[-1], FISCAL_YEAR_START_MONTH - 1, 1)}'"
    interval_end = f"coalesce(add_months(lead(event_month) {window}, -1), event_month)"
    intervals = events.selectExpr(
        "*",
        f"sum(starts - ends) {window} AS continuing",
        f"greatest(event_month, {min_month}) AS first_month",
        f"least({interval_end}, {max_month}) AS last_month",
    )
    months = intervals.filter("first_month <= last_month").selectExpr(
        "*", "explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS month"
    )
    return months.selectExpr(
        "agency",
        "month",
        "continuing + if(month = event_month, ends, 0) AS active",
        "if(month = event_month, starts, 0) AS started",
        "if(month = event_month, ends, 0) AS ended",
    ).filter("active > 0")


def award_backlog(
    transactions: DataFrame, locations: DataFrame, as_of: date
) -> DataFrame:
    """Summarize awards active on ``as_of`` and their ceiling ``headroom`` per district.

    Each award takes its values from its latest action on or before that date, and its district
    from that action's entry in ``locations``. The ``expiring`` awards end within a year.
    """
    typed = with_typed_values(transactions.dropna(subset=AWARD_KEY))
    actions = with_location_columns(typed.filter(col("action_day") <= as_of), locations)
    fields = "action_day, modification_number, award_potential, award_obligated, end_day, geoid"
    latest = actions.groupBy(AWARD_KEY).agg(expr(f"max(struct({fields})) AS latest"))
    unobligated = "award_potential - award_obligated"
    active = (
        latest.select("latest.*")
        .filter(col("end_day") >= as_of)
        .selectExpr(
            "geoid",
            f"if({unobligated} < 0, 0, {unobligated}) AS room",
            f"end_day < add_months(DATE '{as_of}', 12) AS expires",
        )
    )
    return active.groupBy("geoid").agg(
        expr("count(*) AS awards"),
        expr("count_if(room IS NULL) AS unknown_awards"),
        total("room").alias("headroom"),
        expr("count_if(expires) AS expiring_awards"),
        total("room", where="expires").alias("expiring_headroom"),
    )


def funding_flows(transactions: DataFrame) -> DataFrame:
    """Aggregate contract spending by fiscal year, funding agency and awarding agency."""
    typed = with_calendar(with_amount(transactions))
    flows = typed.groupBy(
        "fiscal_year", "funding_agency_name", "awarding_agency_name"
    ).agg(
        expr("count(*) AS transactions"),
        expr(f"count(DISTINCT {AWARD_KEY}) AS awards"),
        total().alias("obligation"),
    )
    funder_total = (
        "sum(obligation) OVER (PARTITION BY fiscal_year, funding_agency_name)"
    )
    share = f"if({funder_total} > 0, double(obligation) / double({funder_total}), NULL)"
    return flows.withColumn("funder_share", expr(share))
