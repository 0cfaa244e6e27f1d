"""Detect amounts that are unusually large for their agency, industry and vendor."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from geospend.frames import join_null_safe, force_sort_merge_join, prepare_for_skew_join
from geospend.operators.cleaning import with_amount, with_calendar
from geospend.schemas import LOCATION_SOURCES, TRANSACTION_KEY
from geospend.workspace import materialize

# Peer groups from coarsest to finest. Modifications are grouped separately because they are
# smaller than new awards.
_PEER_GROUPS = {
    "agency": ("is_modification", "agency"),
    "sector": ("is_modification", "agency", "sector"),
    "vendor": ("is_modification", "agency", "sector", "uei"),
}
# Pseudo-count of actions used to shrink a group's mean towards its parent group's mean.
_PRIOR_ACTIONS = 5
# Minimum standard deviation (log10), so that uniform groups do not flag every small difference.
_MIN_SPREAD = 0.25


def detect_amount_outliers(transactions: DataFrame, min_score: float) -> DataFrame:
    """Return transactions whose ``score`` is at least ``min_score``, with their ``typical_amount``.

    Absolute amounts are compared on a log10 scale. The expected value is the leave-one-out mean of
    the finest peer group, shrunk towards its parent groups when it has few actions. The score is
    the excess over that value, in standard deviations of the agency's actions. Only high outliers
    are reported, since an amount that is too small does not distort totals.
    """
    typed = with_calendar(with_amount(transactions)).filter("amount != 0")
    actions = typed.selectExpr(
        f"{TRANSACTION_KEY} AS transaction_key",
        "action_day",
        "awarding_agency_name AS agency",
        "left(naics_code, 2) AS sector",
        "clean_uei AS uei",
        "clean_name AS vendor",
        f"{LOCATION_SOURCES['cd']} AS cd",
        "coalesce(modification_number != '0', false) AS is_modification",
        "amount",
        "log10(abs(amount)) AS size",
    )
    peer_count_sql = "nullif(agency_actions - 1, 0)"
    expected_sql = f"(agency_sum - size) / {peer_count_sql}"
    variance_sql = (
        f"(agency_squares - size * size) / {peer_count_sql} - pow({expected_sql}, 2)"
    )
    for level in ("sector", "vendor"):
        expected_sql = (
            f"({level}_sum - size + {_PRIOR_ACTIONS} * {expected_sql})"
            f" / ({level}_actions - 1 + {_PRIOR_ACTIONS})"
        )
    peer_stats = force_sort_merge_join(_aggregate_peer_stats(actions))
    scored = join_null_safe(
        actions, peer_stats, _PEER_GROUPS["vendor"], "inner"
    ).selectExpr(
        *actions.columns,
        f"pow(10, {expected_sql}) AS typical_amount",
        f"(size - {expected_sql}) / sqrt(greatest({variance_sql}, {_MIN_SPREAD**2}D)) AS score",
    )
    return scored.filter(col("score") >= min_score).drop("size")


def _aggregate_peer_stats(actions: DataFrame) -> DataFrame:
    """Return one row per vendor group with the count, sum and sum of squares at every level."""
    peer_stats = vendor_stats = materialize(
        actions.groupBy(*_PEER_GROUPS["vendor"]).agg(
            expr("count(*) AS vendor_actions"),
            expr("sum(size) AS vendor_sum"),
            expr("sum(size * size) AS vendor_squares"),
        )
    )
    for level in ("agency", "sector"):
        aggregations = (
            f"sum(vendor_{stat}) AS {level}_{stat}"
            for stat in ("actions", "sum", "squares")
        )
        level_stats = vendor_stats.groupBy(*_PEER_GROUPS[level]).agg(
            *map(expr, aggregations)
        )
        peer_stats = join_null_safe(
            peer_stats, prepare_for_skew_join(level_stats), _PEER_GROUPS[level], "left"
        )
    return peer_stats
