"""District summaries maintained incrementally from stored subtotals instead of transactions.

A sum can be updated with a delta, but a top-ranked entity or a distinct count cannot: removing the
top vendor requires knowing the runner-up. Each fiscal year therefore stores one subtotal per vendor
and per award. Replacing a year *retracts* its old subtotals, and only the cells with a net change
are reaggregated.

A cell is keyed by Congress, district and agency. A null agency is the rollup of all agencies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct

from geospend.frames import broadcast_if_small, join_null_safe, union_all
from geospend.functions.numbers import total
from geospend.reports.district_spending import top_entity_expr, compute_subtotals
from geospend.schemas import TOTAL_TYPE

AREA_KEY = ["congress", "geoid"]
CELL_KEY = [*AREA_KEY, "agency"]
VALUE_COLUMNS = (
    "total_obligation",
    "transactions",
    "awards",
    "vendors",
    "top_agency",
    "top_vendor",
)
VALUE_SCHEMA = (
    f"total_obligation {TOTAL_TYPE}, transactions bigint, awards bigint, vendors bigint, "
    "top_agency string, top_vendor string"
)
CELL_SCHEMA = f"congress int, geoid string, agency string, {VALUE_SCHEMA}"


def yearly_subtotals(facts: DataFrame) -> DataFrame:
    """Return one subtotal row per vendor and one row per award for each fiscal year and cell."""
    assigned_facts = facts.filter("congress IS NOT NULL AND geoid IS NOT NULL")
    return compute_subtotals(
        assigned_facts, ["fiscal_year", *CELL_KEY], ["vendor", "award"]
    ).drop("subtotal")


def find_changed_areas(retracted: DataFrame, added: DataFrame) -> DataFrame:
    """Return the Congress and district pairs whose retracted and added subtotals differ."""
    deltas = retracted.withColumn("sign", lit(-1)).union(
        added.withColumn("sign", lit(1))
    )
    net_deltas = deltas.groupBy(*added.drop("fiscal_year").columns).agg(
        F.sum("sign").alias("sign")
    )
    return net_deltas.filter("sign != 0").select(*AREA_KEY).distinct()


def filter_by_areas(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Filter ``df`` to the materialized ``areas``, skipping files that hold only other Congresses."""
    congresses = areas.select(collect_set("congress")).first()[0]
    pruned = df.filter(col("congress").isin(congresses))
    return pruned.join(broadcast_if_small(areas), AREA_KEY, "left_semi")


def merge_cells(subtotals: DataFrame) -> DataFrame:
    """Aggregate subtotals across years into cells with the same metrics as ``district_summary``."""
    scoped = subtotals.selectExpr(
        "*", "explode(array_distinct(array(NULL, agency))) AS scope"
    )
    group_key = [*AREA_KEY, "scope"]
    entities = ["agency", "vendor", "award"]
    by_entity = scoped.groupingSets(
        [[*group_key, name] for name in entities], *group_key, *entities
    ).agg(
        total().alias("subtotal"),
        expr("if(grouping(agency) = 0, sum(amount), NULL) AS amount"),
        expr("if(grouping(agency) = 0, sum(transactions), NULL) AS transactions"),
    )
    cells = by_entity.groupBy(*group_key).agg(
        total().alias("total_obligation"),
        expr("sum(transactions) AS transactions"),
        expr("count(award) AS awards"),
        expr("count(vendor) AS vendors"),
        top_entity_expr("agency")["name"].alias("top_agency"),
        top_entity_expr("vendor")["name"].alias("top_vendor"),
    )
    return cells.withColumnRenamed("scope", "agency")


def diff_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the cells that were ``added``, ``removed`` or ``changed``, with their new values."""
    values = struct(*VALUE_COLUMNS)
    snapshots = before.select(*CELL_KEY, values.alias("old")), after.select(
        *CELL_KEY, values.alias("new")
    )
    paired = (
        union_all(snapshots)
        .groupBy(*CELL_KEY)
        .agg(expr("max(old) old"), expr("max(new) new"))
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return paired.filter("NOT old <=> new").selectExpr(
        *CELL_KEY, f"{change_type} AS change", "new.*"
    )


def apply_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one run's upserts and deletes to ``cells``."""
    unchanged = join_null_safe(cells, changes.select(*CELL_KEY), CELL_KEY, "left_anti")
    return unchanged.unionByName(
        changes.filter("change != 'removed'").select(*CELL_KEY, *VALUE_COLUMNS)
    )
