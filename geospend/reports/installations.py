"""Contract spending near military installations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from geospend.frames import broadcast_if_small, prepare_for_skew_join, union_all
from geospend.functions.numbers import total
from geospend.spatial.containment import join_points_to_shapes
from geospend.spatial.grid import SITE_GRID
from geospend.spatial.nearest import find_nearest_within
from geospend.spatial.rings import explode_rings
from geospend.workspace import materialize


def spending_near_sites(
    addresses: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Aggregate the spending of geocoded ``addresses`` by nearest site within ``radius_km``.

    The distance is 0 if the site covers the address, and is otherwise measured to the site's
    nearest vertex. Each address is assigned to at most one site to avoid double counting.
    """
    points = materialize(
        addresses.groupBy("lat", "lon").agg(
            expr("count(*) AS addresses"),
            expr("sum(transactions) AS transactions"),
            total("obligation").alias("amount"),
        )
    )
    unique_sites = _deduplicate_sites(sites)
    on_site = join_points_to_shapes(
        points.select("lat", "lon"), unique_sites, "site_id", SITE_GRID
    )

    vertices = explode_rings(unique_sites, ["site_id"]).selectExpr(
        "site_id", "explode(ring) AS vertex"
    )
    vertices = vertices.selectExpr("site_id", "vertex[1] AS lat", "vertex[0] AS lon")
    near_site = find_nearest_within(points, vertices, "site_id", radius_km)

    nearest_sites = (
        on_site.selectExpr("*", "0D AS distance_km", "false AS outside")
        .unionByName(near_site.selectExpr("*", "true AS outside"))
        .groupBy("lat", "lon")
        .agg(expr("min(struct(distance_km, site_id, outside)) AS owner"))
    )
    assigned_points = points.join(nearest_sites, ["lat", "lon"]).select("*", "owner.*")
    combined = union_all([assigned_points, sites.select("site_id")])
    return combined.groupBy("site_id").agg(
        expr("coalesce(sum(addresses), 0) AS addresses"),
        expr("coalesce(sum(transactions), 0) AS transactions"),
        total().alias("obligation"),
        total(where="NOT outside").alias("inside_obligation"),
    )


def sites_and_spending(
    facts: DataFrame,
    site_districts: DataFrame,
    districts: DataFrame,
    defense_agency: str,
) -> DataFrame:
    """Return each mapped district's installation counts, total obligation and defense share.

    Sites and transactions are unioned rather than joined to avoid join fan-out.
    """
    spending = facts.select(
        "geoid", "amount", (col("agency") == defense_agency).alias("defense")
    )
    sites = site_districts.select("geoid", "districts")
    combined = union_all([spending, sites, districts.select("geoid")]).filter(
        "geoid IS NOT NULL"
    )
    totals = combined.groupBy("geoid").agg(
        expr("count(districts) AS installations"),
        expr("count_if(districts > 1) AS shared_installations"),
        total().alias("obligation"),
        total(where="defense").alias("defense_obligation"),
    )
    defense_share = (
        "if(obligation > 0, double(defense_obligation) / double(obligation), NULL)"
    )
    return totals.withColumn("defense_share", expr(defense_share))


def _deduplicate_sites(sites: DataFrame) -> DataFrame:
    """Keep the lowest site id per geometry, matching the tie-breaker. Only geometry hashes are shuffled."""
    digests = materialize(
        sites.selectExpr("site_id", "sha2(to_json(rings), 256) AS digest")
    )
    min_ids = digests.groupBy("digest").agg(F.min("site_id").alias("first"))
    duplicate_ids = (
        digests.join(prepare_for_skew_join(min_ids), "digest")
        .filter("site_id != first")
        .select("site_id")
    )
    return sites.join(
        broadcast_if_small(materialize(duplicate_ids)), "site_id", "left_anti"
    )
