"""Spending totals, rankings and trends per district.

``facts`` contains attributed transactions, and ``districts`` has one row per mapped ``geoid``.
Districts without spending are added with a union instead of an outer join to avoid a shuffle.
Windows run only over aggregates bounded by the number of districts, years or sectors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from geospend.frames import union_all
from geospend.functions.numbers import ratio, total
from geospend.operators.ranking import top_n_per_group
from geospend.schemas import TOTAL_TYPE
from geospend.workspace import materialize


def district_totals(facts: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the total ``obligation`` for every mapped district."""
    combined = union_all([facts.filter("geoid IS NOT NULL"), districts.select("geoid")])
    return combined.groupBy("geoid").agg(total().alias("obligation"))


def compute_subtotals(
    facts: DataFrame, group_cols: Sequence[str], entity_cols: Sequence[str]
) -> DataFrame:
    """Compute a ``subtotal`` per group and entity value in one pass, using grouping sets.

    Each row covers one entity column; the others are null. ``amount`` and ``transactions`` are
    populated for the first entity only, so they sum to the group totals. Counting an entity
    column's non-null values gives its distinct count.
    """
    grouping_sets = [[*group_cols, entity_col] for entity_col in entity_cols]
    is_first_entity = f"grouping({entity_cols[0]}) = 0"
    return facts.groupingSets(grouping_sets, *group_cols, *entity_cols).agg(
        total().alias("subtotal"),
        expr(f"if({is_first_entity}, sum(amount), NULL) AS amount"),
        expr(f"if({is_first_entity}, count(*), NULL) AS transactions"),
    )


def top_entity_expr(entity_col: str) -> Column:
    """Build an aggregate expression for the non-null entity with the largest subtotal.

    The result is a struct with ``name`` and ``amount``. Ties are broken by ascending name.
    """
    sort_key = f"struct(-subtotal, {entity_col} AS name, subtotal AS amount)"
    return expr(f"min({sort_key}) FILTER (WHERE {entity_col} IS NOT NULL)")


def district_summary(facts: DataFrame, districts: DataFrame) -> DataFrame:
    """Return each district's total obligation, counts, and top agency and vendor by obligation.

    Transactions without a district are grouped under a null ``geoid`` so the totals reconcile.
    """
    subtotals = compute_subtotals(facts, ["geoid"], ["agency", "vendor", "award"])
    combined = union_all([subtotals, districts.select("geoid")])
    summary = combined.groupBy("geoid").agg(
        total().alias("total_obligation"),
        expr("coalesce(sum(transactions), 0) AS transactions"),
        expr("count(award) AS awards"),
        expr("count(vendor) AS vendors"),
        top_entity_expr("agency").alias("agency"),
        top_entity_expr("vendor").alias("vendor"),
    )
    return summary.selectExpr(
        "* EXCEPT (agency, vendor)",
        "agency.name AS top_agency",
        "agency.amount AS top_agency_obligation",
        "vendor.name AS top_vendor",
        "vendor.amount AS top_vendor_obligation",
    )


def totals_by_congress(facts: DataFrame) -> DataFrame:
    """Return each district's obligation, rank and share within each Congress."""
    valid_facts = facts.filter("congress IS NOT NULL AND geoid IS NOT NULL")
    totals = valid_facts.groupBy("congress", "geoid").agg(
        total().alias("obligation"),
        expr("count(*) AS transactions"),
        expr("count(DISTINCT award) AS awards"),
    )
    return totals.select(
        "*",
        expr(
            "rank() OVER (PARTITION BY congress ORDER BY obligation DESC) AS district_rank"
        ),
        ratio("obligation", "sum(obligation) OVER (PARTITION BY congress)").alias(
            "share"
        ),
    )


def fiscal_year_trend(
    facts: DataFrame, districts: DataFrame, years: range
) -> DataFrame:
    """Return obligation, year-over-year change and running total for every district and year."""
    min_year, max_year = years[0], years[-1]
    spending = facts.filter(
        f"geoid IS NOT NULL AND fiscal_year >= {min_year} AND fiscal_year <= {max_year}"
    )
    year_spine = districts.selectExpr(
        "geoid", f"explode(sequence({min_year}, {max_year})) AS fiscal_year"
    )
    yearly = (
        union_all([spending, year_spine])
        .groupBy("geoid", "fiscal_year")
        .agg(
            total().alias("obligation"), total(where="amount < 0").alias("deobligated")
        )
    )
    window = "OVER (PARTITION BY geoid ORDER BY fiscal_year)"
    return yearly.selectExpr("*", f"lag(obligation) {window} AS earlier").selectExpr(
        "* EXCEPT (earlier)",
        f"CAST(obligation - earlier AS {TOTAL_TYPE}) AS change",
        "if(earlier > 0, double(obligation - earlier) / double(earlier), NULL) AS growth",
        f"CAST(sum(obligation) {window} AS {TOTAL_TYPE}) AS cumulative",
    )


def top_vendors(facts: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` vendors by obligation in each district."""
    valid_facts = facts.filter("geoid IS NOT NULL AND vendor IS NOT NULL")
    totals = valid_facts.groupBy("geoid", "vendor").agg(
        total().alias("obligation"),
        expr("count(*) AS transactions"),
        expr("count(DISTINCT award) AS awards"),
    )
    ranked = top_n_per_group(totals, "geoid", "vendor", "obligation", count)
    return ranked.select(
        "geoid", "position", "vendor", "obligation", "transactions", "awards"
    )


def top_families(facts: DataFrame, parents: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` ultimate parents (``root_uei``) by obligation in each district."""
    totals = (
        facts.filter("geoid IS NOT NULL AND uei != ''")
        .groupBy("geoid", "uei")
        .agg(expr("sum(amount) AS amount"), expr("count(*) AS transactions"))
        .join(parents, "uei")
        .groupBy("geoid", "root_uei")
        .agg(
            total().alias("obligation"),
            expr("count(*) AS members"),
            expr("sum(transactions) AS transactions"),
        )
    )
    ranked = top_n_per_group(totals, "geoid", "root_uei", "obligation", count)
    return ranked.select(
        "geoid", "position", "root_uei", "obligation", "members", "transactions"
    )


def vendor_concentration(facts: DataFrame) -> DataFrame:
    """Compute top vendor share, Herfindahl index and vendor count to reach 80% per district.

    Only vendors with a positive total are included. To avoid sorting all of a district's vendors,
    they are aggregated into narrow buckets by amount, and only the bucket that crosses 80% of
    spending is examined at vendor level.
    """
    vendor_totals = materialize(
        facts.filter("geoid IS NOT NULL AND vendor IS NOT NULL")
        .groupBy("geoid", "vendor")
        .agg(expr("sum(amount) AS amount"))
        .filter("amount > 0")
        .selectExpr("geoid", "amount", "floor(log2(amount) * 256) AS band")
    )
    buckets = vendor_totals.groupBy("geoid", "band").agg(
        expr("count(*) AS band_vendors"),
        total().alias("band_amount"),
        expr("max(amount) AS largest"),
        expr("sum(pow(amount, 2)) AS squares"),
    )
    district_window = "OVER (PARTITION BY geoid)"
    running_window = "OVER (PARTITION BY geoid ORDER BY band DESC)"
    threshold_buckets = (
        buckets.selectExpr(
            "geoid",
            "band",
            "band_amount",
            f"sum(band_vendors) {district_window} AS vendors",
            f"CAST(sum(band_amount) {district_window} AS {TOTAL_TYPE}) AS obligation",
            f"max(largest) {district_window} AS largest",
            f"sum(squares) {district_window} AS squares",
            f"sum(band_vendors) {running_window} - band_vendors AS vendors_above",
            f"CAST(sum(band_amount) {running_window} - band_amount AS {TOTAL_TYPE}) AS amount_above",
        )
        .withColumn("shortfall", expr("obligation * 0.8BD - amount_above"))
        .filter("0 < shortfall AND shortfall <= band_amount")
    )

    district_cols = [
        "geoid",
        "vendors",
        "obligation",
        "largest",
        "squares",
        "vendors_above",
    ]
    preceding_sum = (
        "sum(together) OVER (PARTITION BY geoid ORDER BY amount DESC) - together"
    )
    district_stats = (
        vendor_totals.join(threshold_buckets, ["geoid", "band"])
        .groupBy(*district_cols, "shortfall", "amount")
        .agg(expr("count(*) AS ties"), total().alias("together"))
        .withColumn("rest", expr(f"shortfall - CAST({preceding_sum} AS {TOTAL_TYPE})"))
        .filter("rest > 0")
        .groupBy(*district_cols)
        .agg(
            expr(
                "sum(least(ties, rest DIV amount + int(rest % amount > 0))) AS in_band"
            )
        )
    )
    return district_stats.selectExpr(
        "geoid",
        "vendors",
        "obligation",
        "double(largest) / double(obligation) AS top_share",
        "least(squares / pow(obligation, 2), 1) AS hhi",
        "vendors_above + in_band AS vendors_for_80pct",
    )


def spending_rollup(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up spending to district, state and national levels, overall and per agency.

    Distinct counts are not additive, so award and vendor keys are kept through every level. Each
    is pre-aggregated to one row per district and agency before being exploded across levels.
    """
    subtotals = compute_subtotals(
        facts.filter("geoid IS NOT NULL"), ["geoid", "agency"], ["vendor", "award"]
    )
    levels = "stack(3, 'district', geoid, 'state', left(geoid, 2), 'nation', NULL) AS (level, area)"
    group_cols = ["level", "area", "all_agencies", "agency"]
    totals = (
        subtotals.selectExpr("*", levels)
        .selectExpr("*", "explode(array(false, true)) AS all_agencies")
        .withColumn("agency", expr("if(all_agencies, NULL, agency)"))
        .groupBy(*group_cols, "vendor", "award")
        .agg(total().alias("amount"), expr("sum(transactions) AS transactions"))
        .groupBy(*group_cols)
        .agg(
            total().alias("obligation"),
            expr("sum(transactions) AS transactions"),
            expr("count(award) AS awards"),
            expr("count(vendor) AS vendors"),
        )
    )
    joined = totals.join(states, expr("left(area, 2) = statefp"), "left")
    return joined.selectExpr(
        *group_cols, "state_name", "obligation", "transactions", "awards", "vendors"
    )


def industry_mix(facts: DataFrame) -> DataFrame:
    """Return each district's positive sector totals, with shares and location quotients."""
    sector_totals = materialize(
        facts.filter(
            col("geoid").isNotNull() & col("naics_code").rlike(r"\A[0-9]{6}\z")
        )
        .groupBy("geoid", expr("left(naics_code, 2) AS sector"))
        .agg(total().alias("obligation"))
        .filter("obligation > 0")
    )
    national_total = sector_totals.agg(total("obligation")).first()[0]
    share = ratio("obligation", "sum(obligation) OVER (PARTITION BY geoid)")
    national_share = ratio(
        "sum(obligation) OVER (PARTITION BY sector)", str(national_total)
    )
    return sector_totals.withColumns(
        {"share": share, "location_quotient": share / national_share}
    )


def neighbour_spending(totals: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each district's total with its neighbour count, neighbour total and top neighbour."""
    adjacency = neighbours.groupBy("geoid").agg(
        collect_list("neighbor").alias("bordering")
    )
    # Fan out each district's total to itself and its neighbours, so totals are read only once.
    exploded = totals.join(adjacency, "geoid", "left").selectExpr(
        "explode(array_append(coalesce(bordering, array()), geoid)) AS receiver",
        "geoid AS sender",
        "obligation AS subtotal",
    )
    pairs = exploded.selectExpr(
        "*", "receiver AS geoid", "nullif(sender, receiver) AS neighbor"
    )
    return pairs.groupBy("geoid").agg(
        total("subtotal", where="neighbor IS NULL").alias("obligation"),
        F.count("neighbor").alias("neighbors"),
        total("subtotal", where="neighbor IS NOT NULL").alias("neighbor_obligation"),
        top_entity_expr("neighbor")["name"].alias("top_neighbor"),
    )


def vendor_turnover(facts: DataFrame, districts: DataFrame, years: range) -> DataFrame:
    """Count ``vendors`` by retention status for every district in each of the ``years``.

    ``retained`` vendors were also active in the district the previous year. ``entrants`` have no
    earlier row within ``years``, with or without a district. ``arrivals`` are the remaining active
    vendors. ``lost`` vendors were active in the district the previous year but not this year.
    Vendors are identified by a non-empty ``uei``.

    Active years are encoded as a bitmask, so rows are partially aggregated within each task and
    only one row per vendor and district is shuffled.
    """
    if len(years) > 62:
        raise ValueError("at most 62 years can be followed")
    min_year, max_year = years[0], years[-1]
    valid_facts = facts.filter(
        f"uei != '' AND fiscal_year >= {min_year} AND fiscal_year <= {max_year}"
    )
    active_mask = expr(f"bit_or(shiftleft(1L, fiscal_year - {min_year})) AS active")
    vendors = valid_facts.groupBy("uei", "geoid").agg(active_mask)
    vendors = vendors.selectExpr(
        "geoid", "active", "bit_or(active) OVER (PARTITION BY uei) ever"
    )
    masks = vendors.filter("geoid IS NOT NULL").selectExpr(
        "geoid",
        "active AS vendors",
        "active & shiftleft(active, 1) AS retained",
        "active & ever & -ever AS entrants",
        "active & ~shiftleft(active, 1) & ~(ever & -ever) AS arrivals",
        "~active & shiftleft(active, 1) AS lost",
    )
    years_expr = f"explode(sequence({min_year}, {max_year})) AS fiscal_year"
    exploded = union_all([masks, districts.select("geoid")]).selectExpr("*", years_expr)
    counts = (
        f"count_if(getbit({c}, fiscal_year - {min_year}) = 1) AS {c}"
        for c in masks.columns[1:]
    )
    return exploded.groupBy("geoid", "fiscal_year").agg(*map(expr, counts))
