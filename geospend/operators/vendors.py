"""Vendor entity resolution: parent hierarchies, linked identifiers and address history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geospend.frames import prepare_for_skew_join, with_columns_once
from geospend.functions.text import trim_spaces
from geospend.operators.cleaning import clean_address_fields, with_calendar
from geospend.operators.graphs import connected_components, resolve_roots
from geospend.schemas import ADDRESS_FIELDS, RECIPIENT_ADDRESS
from geospend.workspace import materialize


def resolve_ultimate_parents(transactions: DataFrame) -> DataFrame:
    """Return each vendor's latest reported parent and the root of its ownership hierarchy.

    ``depth`` is the number of edges to ``root_uei``. If ownership forms a cycle, the smallest
    identifier in the cycle is used as the root and ``reaches_cycle`` is true.
    """
    vendor_actions = with_calendar(transactions.filter("clean_uei != ''"))
    vendor_actions = vendor_actions.withColumn(
        "owner", trim_spaces("recipient_parent_uei")
    )
    parent_last_seen = vendor_actions.groupBy("clean_uei", "owner").agg(
        expr("max(action_day) AS day")
    )
    latest_parent = "min_by(owner, struct(day IS NULL, -unix_date(day), owner)) FILTER (WHERE owner != '')"
    edges = parent_last_seen.groupBy(expr("clean_uei AS node")).agg(
        expr(f"{latest_parent} AS parent")
    )
    edges = materialize(edges)
    return edges.join(resolve_roots(edges), "node").selectExpr(
        "node AS uei",
        "parent AS parent_uei",
        "root AS root_uei",
        "depth",
        "reaches_cycle",
    )


def resolve_vendor_identities(transactions: DataFrame) -> DataFrame:
    """Group UEIs that are transitively linked by shared legacy DUNS numbers.

    UEIs and DUNS numbers are both nodes in the graph, so a widely shared DUNS number adds
    one edge per vendor rather than one per pair of vendors.
    """
    vendors = transactions.withColumn("duns", trim_spaces("recipient_duns"))
    edges = vendors.filter("clean_uei != ''").selectExpr(
        "concat('U', clean_uei) AS a",
        "if(duns != '', concat('D', duns), concat('U', clean_uei)) AS b",
    )
    nodes = connected_components(edges).selectExpr(
        "component", "if(startswith(node, 'U'), substr(node, 2), NULL) AS uei"
    )
    groups = nodes.groupBy("component").agg(
        expr("min(uei) AS group_uei"),
        expr("count(uei) AS group_size"),
        expr("count_if(uei IS NULL) AS group_duns"),
    )
    return (
        nodes.filter("uei IS NOT NULL")
        .join(prepare_for_skew_join(groups), "component")
        .drop("component")
    )


def build_address_history(transactions: DataFrame) -> DataFrame:
    """Build each vendor's SCD Type 2 address history, from ``valid_from`` up to ``valid_to``.

    Each day uses its most frequent address. The window functions run over one row per vendor and
    day, so partition size is bounded by the number of days even for the highest-volume vendor.
    """
    raw_address_counts = (
        with_calendar(transactions)
        .groupBy(expr("clean_uei AS uei"), "action_day", *RECIPIENT_ADDRESS)
        .agg(expr("count(*) AS actions"))
    )
    is_complete = " AND ".join(f"{field} != ''" for field in ("uei", *ADDRESS_FIELDS))
    most_frequent_address = (
        f"min(struct(-actions, struct({', '.join(ADDRESS_FIELDS)}) AS place)).place"
    )
    daily_addresses = (
        with_columns_once(raw_address_counts, clean_address_fields(*RECIPIENT_ADDRESS))
        .filter(f"action_day IS NOT NULL AND {is_complete}")
        .groupBy("uei", "action_day", *ADDRESS_FIELDS)
        .agg(expr("sum(actions) AS actions"))
        .groupBy("uei", "action_day")
        .agg(expr(f"{most_frequent_address} AS place"))
    )
    vendor_window = "OVER (PARTITION BY uei ORDER BY action_day)"
    periods = (
        daily_addresses.selectExpr(
            "*", f"NOT place <=> lag(place) {vendor_window} AS moved"
        )
        .selectExpr("*", f"int(count_if(moved) {vendor_window}) AS period_no")
        .groupBy("uei", "period_no", "place")
        .agg(expr("min(action_day) AS valid_from"), expr("count(*) AS action_days"))
    )
    return periods.selectExpr(
        "uei",
        "period_no",
        "place.*",
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY uei ORDER BY period_no) AS valid_to",
        "action_days",
    )
