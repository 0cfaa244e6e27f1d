"""Pivot table with one row per district and four columns per awarding agency."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, first, get, lit, struct

from geospend.frames import union_all
from geospend.functions.numbers import total
from geospend.reports.district_spending import top_entity_expr, compute_subtotals
from geospend.schemas import TOTAL_TYPE

# Maps each measure to its default value for cells with no transactions.
MEASURES = {"obligation": "0", "transactions": "0", "awards": "0", "top_vendor": "NULL"}
_CELL_TYPE = f"struct<obligation {TOTAL_TYPE}, transactions long, awards long, top_vendor string>"


def aggregate_by_district_agency(facts: DataFrame) -> DataFrame:
    """Compute the measures for each district and agency pair present in ``facts``."""
    valid_facts = facts.filter("geoid IS NOT NULL AND agency IS NOT NULL")
    subtotals = compute_subtotals(valid_facts, ["geoid", "agency"], ["vendor", "award"])
    return subtotals.groupBy("geoid", "agency").agg(
        total().alias("obligation"),
        expr("sum(transactions) AS transactions"),
        expr("count(award) AS awards"),
        top_entity_expr("vendor")["name"].alias("top_vendor"),
    )


def make_column_prefixes(agencies: Sequence[str]) -> list[str]:
    """Return a unique column prefix per agency.

    Names that differ only in case or punctuation are disambiguated with a numeric suffix.
    """
    seen: Counter[str] = Counter()
    prefixes = []
    for agency in agencies:
        name = "_".join(re.findall("[a-z0-9]+", agency.lower())) or "agency"
        seen[name] += 1
        prefixes.append(name if seen[name] == 1 else f"{name}__{seen[name]}")
    return prefixes


def pivot(cells: DataFrame, districts: DataFrame, agencies: Sequence[str]) -> DataFrame:
    """Pivot to one row per mapped district and one ``<agency>_<measure>`` column per pair."""
    combined = union_all([cells, districts.select("geoid")])
    prefixes = make_column_prefixes(agencies)
    pivoted = (
        combined.groupBy("geoid")
        .pivot("agency", list(agencies))
        .agg(first(struct(*MEASURES)))
    )
    return pivoted.toDF("geoid", *(f"cell_{prefix}" for prefix in prefixes)).selectExpr(
        "geoid",
        *(
            f"coalesce(cell_{prefix}.{measure}, {default}) AS `{prefix}_{measure}`"
            for prefix in prefixes
            for measure, default in MEASURES.items()
        ),
    )


def unpivot(wide_df: DataFrame, agencies: Sequence[str]) -> DataFrame:
    """Unpivot the wide table to one row per district and agency."""
    cell_structs = ", ".join(
        f"struct({', '.join(f'`{prefix}_{measure}` AS {measure}' for measure in MEASURES)})"
        for prefix in make_column_prefixes(agencies)
    )
    explode_expr = (
        f"posexplode(CAST(array({cell_structs}) AS array<{_CELL_TYPE}>)) AS (at, cell)"
    )
    agency = get(lit(list(agencies)).cast("array<string>"), "at").alias("agency")
    return wide_df.selectExpr("geoid", explode_expr).select("geoid", agency, "cell.*")
