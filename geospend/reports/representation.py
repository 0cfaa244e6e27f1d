"""District spending by committee and party, and before and after redistricting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from geospend.frames import get_pivot_values, union_all
from geospend.functions.numbers import total
from geospend.operators.districts import (
    drop_unassigned,
    filter_mapped_districts,
    with_committees,
)
from geospend.schemas import TOTAL_TYPE
from geospend.spatial.containment import assign_district
from geospend.workspace import materialize


def agency_totals(facts: DataFrame) -> DataFrame:
    """Return the total ``obligation`` for each agency and district pair in ``facts``."""
    valid_facts = facts.filter("geoid IS NOT NULL AND agency IS NOT NULL")
    return valid_facts.groupBy("agency", "geoid").agg(total().alias("obligation"))


def committee_spending(facts: DataFrame, features: DataFrame) -> DataFrame:
    """Compare spending in members' districts with all other districts, by committee and agency.

    ``ratio`` compares the two groups' mean obligation per district.
    """
    totals = materialize(agency_totals(facts))
    agency_column = _explode_agencies(totals)
    district_totals = _fill_missing_totals(totals, features, agency_column)
    member_totals = (
        with_committees(drop_unassigned(features))
        .selectExpr("geoid", "explode(committees) AS committee")
        .distinct()
        .withColumn("agency", agency_column)
        .join(district_totals, ["geoid", "agency"], "left")
        .groupBy("committee", "agency")
        .agg(
            count("geoid").alias("member_districts"),
            total("obligation").alias("members"),
        )
    )
    overall_totals = district_totals.groupBy("agency").agg(
        count("*").alias("districts"), total("obligation").alias("overall")
    )
    comparison = member_totals.join(overall_totals, "agency").selectExpr(
        "committee",
        "agency",
        "member_districts",
        "districts - member_districts AS other_districts",
        "members AS member_obligation",
        f"CAST(overall - members AS {TOTAL_TYPE}) AS other_obligation",
    )
    per_district_ratio = """
        CASE WHEN member_districts > 0 AND other_districts > 0 AND other_obligation > 0
             THEN (double(member_obligation) / member_districts)
                  / (double(other_obligation) / other_districts) END
    """
    return comparison.withColumn("ratio", expr(per_district_ratio))


def party_spending(facts: DataFrame, features: DataFrame) -> DataFrame:
    """Return held and funded district counts and total and median obligation by party and agency."""
    totals = materialize(agency_totals(facts))
    parties = (
        filter_mapped_districts(features)
        .groupBy("geoid")
        .agg(expr("min_by(party, objectid) AS party"))
    )
    district_totals = _fill_missing_totals(
        totals, features, _explode_agencies(totals)
    ).join(parties, "geoid")
    return district_totals.groupBy("party", "agency").agg(
        expr("count(*) AS districts"),
        expr("count_if(obligation > 0) AS funded_districts"),
        total("obligation").alias("obligation"),
        expr("median(double(obligation)) AS median_obligation"),
    )


def redistricting_shift(facts: DataFrame, prior_districts: DataFrame) -> DataFrame:
    """Aggregate geocoded spending by prior district (``prior_geoid``) and current district."""
    points = (
        facts.filter("lat IS NOT NULL")
        .groupBy("lat", "lon", expr("geoid AS geoid_today"))
        .agg(expr("count(*) AS transactions"), expr("sum(amount) AS amount"))
    )
    assigned_points = assign_district(points, prior_districts)
    return assigned_points.groupBy(
        expr("geoid AS prior_geoid"), expr("geoid_today AS geoid")
    ).agg(
        expr("sum(transactions) AS transactions"),
        expr("count(*) AS points"),
        total().alias("obligation"),
    )


def _explode_agencies(totals: DataFrame) -> Column:
    return explode(lit(get_pivot_values(totals, "agency")).cast("array<string>"))


def _fill_missing_totals(
    totals: DataFrame, features: DataFrame, agency_column: Column
) -> DataFrame:
    """Return each agency's total in every mapped district, filling missing pairs with zero."""
    combined = union_all(
        [
            totals,
            filter_mapped_districts(features).select(
                "geoid", agency_column.alias("agency")
            ),
        ]
    )
    return combined.groupBy("geoid", "agency").agg(
        total("obligation").alias("obligation")
    )
