"""Intersections between installations and districts, and adjacency between districts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, collect_set, explode_outer, expr, size

from geospend.frames import broadcast_if_small, force_sort_merge_join, union_all
from geospend.functions import geometry as geo
from geospend.spatial.containment import build_district_index
from geospend.spatial.grid import CELL_KEYS, DISTRICT_GRID
from geospend.spatial.rings import explode_edges, explode_rings
from geospend.workspace import run_concurrently, materialize


def find_intersecting_pairs(sites: DataFrame, districts: DataFrame) -> DataFrame:
    """Find the ``site_id``, ``geoid`` pairs whose polygons intersect, including those that touch.

    Two polygons intersect if their boundaries do, or if a ring of one lies inside the other.
    ``is_cut`` is true if any of the district's boundary lies on or inside the site; otherwise
    ``rings_inside`` counts the site's rings inside the district. Sites grow with the data and
    districts do not, so only districts are indexed, and site edges are streamed against the index.
    """
    grid = DISTRICT_GRID
    pair_keys = ["site_id", "geoid"]
    first_vertices = explode_rings(districts, ["geoid"]).selectExpr(
        "geoid",
        "ring[0][0] AS lon",
        "ring[0][1] AS lat",
        f"{grid.row('ring[0][1]')} AS grid_row",
    )
    index, ring_starts = run_concurrently(
        sites.sparkSession,
        lambda: broadcast_if_small(
            materialize(build_district_index(districts, grid)), "size(edges)"
        ),
        lambda: broadcast_if_small(materialize(first_vertices.distinct())),
    )
    edges = explode_rings(sites, ["site_id"]).selectExpr(
        "site_id",
        "ring_no",
        f"posexplode({geo.build_edges('ring')}) AS (edge_no, edge)",
    )
    edges_by_row = grid.cut_into_rows(edges)

    starts_inside = (
        f"edge_no = 0 AND grid_row = {grid.row('edge.y1')}"
        f" AND {geo.covers('edges', 'edge.x1', 'edge.y1')}"
    )
    edge_matches = (
        edges_by_row.selectExpr("*", grid.columns_between("west", "east"))
        .join(index, CELL_KEYS)
        .filter("min_x <= east AND west <= max_x")
        .selectExpr(
            *pair_keys,
            f"if({starts_inside}, ring_no, NULL) AS ring_inside",
            f"exists(edges, e -> {geo.edges_intersect('e', 'edge')}) AS is_cut",
        )
        .filter("ring_inside IS NOT NULL OR is_cut")
    )
    crossings = edges_by_row.join(ring_starts, "grid_row").filter(
        geo.crosses_ray("edge", "lon", "lat")
    )
    contained_starts = (
        crossings.groupBy(*pair_keys, "lon", "lat").count().filter("count % 2 = 1")
    )
    matches_by_pair = union_all(
        [edge_matches, contained_starts.selectExpr(*pair_keys, "true AS is_cut")]
    ).groupBy(*pair_keys)
    rings_inside = size(collect_set("ring_inside")).alias("rings_inside")
    return matches_by_pair.agg(bool_or("is_cut").alias("is_cut"), rings_inside)


def join_sites_to_districts(sites: DataFrame, districts: DataFrame) -> DataFrame:
    """Return one row per site and intersecting district, with the site's count of ``districts``.

    A site that intersects no district keeps one row, with a null ``geoid``.
    """
    matches_by_site = find_intersecting_pairs(sites, districts).groupBy("site_id")
    matches_by_site = matches_by_site.agg(
        expr("collect_list(geoid) AS geoids"), expr("count(*) AS districts")
    )
    return (
        sites.join(matches_by_site, "site_id", "left")
        .withColumn("geoid", explode_outer("geoids"))
        .drop("geoids")
        .fillna({"districts": 0})
    )


def find_adjacent_districts(districts: DataFrame) -> DataFrame:
    """Pair each ``geoid`` with every ``neighbor`` that shares an edge, not just a vertex."""
    edges = explode_edges(districts, ["geoid"]).selectExpr("edge.*", "geoid")
    neighbor_edges = force_sort_merge_join(edges.withColumnRenamed("geoid", "neighbor"))
    shared_edges = edges.join(neighbor_edges, ["x1", "y1", "x2", "y2"]).filter(
        "geoid != neighbor"
    )
    return shared_edges.select("geoid", "neighbor").distinct()
