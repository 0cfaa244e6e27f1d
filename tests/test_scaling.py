"""Tests for physical plan properties that matter on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from geospend import frames
from geospend.models.unusual_amounts import detect_amount_outliers
from geospend.operators import fallback
from geospend.operators.addresses import with_location_columns, with_location_id
from geospend.operators.geocoding import (
    INDEX_KEY,
    build_address_index,
    geocode,
    look_up_distinct,
)
from geospend.plans import geography, spending
from geospend.schemas import ADDRESS_FIELDS, LOCATION_FIELDS, TRANSACTION_KEY
from geospend.spatial.containment import (
    assign_district,
    join_points_to_shapes,
    build_multiscale_index,
)
from geospend.spatial.grid import DISTRICT_GRID, SITE_GRID
from geospend.spatial.intersection import find_intersecting_pairs
from geospend.spatial.nearest import find_nearest_candidates
from geospend.spatial.rings import explode_edges
from geospend.workspace import materialize, materialize_in_buckets
from tests.builders import (
    action,
    box,
    centroids,
    districts,
    address_point,
    address_points_df,
    table,
    collect_sorted,
)
from tests.comparison import executed_plan

# Simulate a large dataset with a few thousand rows: disable auto-broadcast and use tiny partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def make_skewed_df(spark):
    """Return a DataFrame where ``n`` is 0 for a third of the rows and unique otherwise."""
    return spark.range(12_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) n", "rand(0) r"
    )


def test_district_report_reads_and_shuffles_only_required_data(spark, tiny_dir):
    plan = executed_plan(spending.top_vendors_by_district(spark, tiny_dir))
    assert "GreaterThanOrEqual(action_date,2023-01-03)" in plan
    assert "description" not in "".join(re.findall("ReadSchema: .*", plan))
    assert "regexp_replace(regexp_replace" not in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        geography.assign_districts,
        geography.audit_geometry,
        spending.spending_near_installations,
    ],
)
def test_spatial_joins_are_equi_joins_in_the_jvm(spark, tiny_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python", executed_plan(query(spark, tiny_dir))
    )


def test_salting_spreads_hot_vendor_across_tasks(spark, with_settings, monkeypatch):
    with_settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    fields = (
        f"string({'r' if name == TRANSACTION_KEY else 'n'}) AS {name}"
        for name in action()
    )
    df = make_skewed_df(spark).selectExpr("n", *fields)
    grouped = with_location_id(df).filter("n != 1").groupBy("location_id")
    by_location = materialize(
        grouped.agg(expr("count(*) transactions"), expr("min(n) found"))
    )

    broadcast = with_location_columns(df, by_location)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 100)
    salted = with_location_columns(df, by_location, rows_per_salt=50)
    assert salted.columns == broadcast.columns
    assert collect_sorted(salted, "n", "found") == collect_sorted(
        broadcast, "n", "found"
    )
    partition_counts = (
        salted.groupBy(spark_partition_id()).agg(F.count("found")).collect()
    )
    assert max(count for _, count in partition_counts) < 12_000 / 10


def test_hot_location_transactions_are_not_shuffled(spark, with_settings, monkeypatch):
    with_settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    fields = (
        f"string({'r' if name == TRANSACTION_KEY else 'n'}) AS {name}"
        for name in action()
    )
    df = materialize(
        make_skewed_df(spark).selectExpr("n", "spark_partition_id() home", *fields)
    )
    grouped = with_location_id(df).filter("n != 1").groupBy("location_id")
    by_location = materialize(
        grouped.agg(expr("count(*) transactions"), expr("min(n) found"))
    )

    def get_hot_key_partitions(broadcast_rows: int) -> list[tuple]:
        monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
        joined = with_location_columns(df, by_location, rows_per_salt=50)
        assert collect_sorted(joined, "n", "found") == collect_sorted(
            df.selectExpr("n", "nullif(n, 1)")
        )
        partition_ids = joined.selectExpr("n", "home", "spark_partition_id()")
        return [
            (source, target) for n, source, target in partition_ids.collect() if n == 0
        ]

    assert len({target for _, target in get_hot_key_partitions(0)}) > 20
    assert all(source == target for source, target in get_hot_key_partitions(4000))
    hot_keys, cold_keys = frames.split_hot_keys(
        by_location, "location_id", "transactions"
    )
    assert 3000 < hot_keys.count() == 8000 - cold_keys.count() <= 4000


def test_geocoding_uses_skew_join_for_hot_address(spark, with_settings):
    with_settings(LARGE_SCALE_CONF)
    fields = (
        "n || ' MAIN ST' AS address",
        "'TOWN' AS city",
        "'XA' AS state",
        "'01234' AS zip",
    )
    points = address_points_df(spark, address_point("0 Main St", 1, 1))
    geocoded = geocode(make_skewed_df(spark).selectExpr("r", *fields), points)
    assert "skew=true" in executed_plan(geocoded)


def test_district_assignment_uses_skew_join_for_dense_area(spark, with_settings):
    with_settings(LARGE_SCALE_CONF)
    points = make_skewed_df(spark).selectExpr("n % 80 + r AS lon", "n / 200 AS lat")
    assigned = assign_district(points, districts(spark, ("01", [box(0, 0, 9, 9)])))
    assert "skew=true" in executed_plan(assigned)


def test_outlier_scoring_uses_skew_join_for_hot_vendor(spark, with_settings):
    with_settings(LARGE_SCALE_CONF)
    columns = [
        *action(),
        "clean_uei",
        "clean_name",
        "naics_code",
        "modification_number",
    ]
    fields = (
        f"string({'r' if 'obligation' in name else 'n'}) AS {name}" for name in columns
    )
    scored = detect_amount_outliers(
        make_skewed_df(spark).selectExpr(*fields), min_score=0
    )
    assert "SortMergeJoin(skew=true) Inner" in executed_plan(scored)


def test_coordinate_fallback_uses_skew_join_for_hot_zip_code(spark, with_settings):
    with_settings(LARGE_SCALE_CONF)
    fields = (
        f"string({'n' if name in ('cd', 'zip') else 'NULL'}) AS {name}"
        for name in LOCATION_FIELDS
    )
    extra_fields = (
        "r AS location_id",
        "1 AS transactions",
        "if(r < 0.1, r, NULL) AS lat",
        "r AS lon",
    )
    matched = fallback.matched_locations(
        make_skewed_df(spark).selectExpr(*fields, *extra_fields)
    )
    assert "skew=true" in executed_plan(
        fallback.resolve_points(matched, centroids(spark))
    )


def test_intersection_broadcasts_only_districts_or_falls_back_to_skew_join(
    spark, with_settings, monkeypatch
):
    corners = ", ".join(
        f"array(x + {dx}, y + {dy})" for dx, dy in ((0, 0), (0, 0.01), (0.01, 0))
    )
    origins = make_skewed_df(spark).selectExpr(
        "r AS site_id", "n % 80 + r AS x", "n / 200 AS y"
    )
    sites = materialize(
        origins.selectExpr("site_id", f"array(array({corners})) AS rings")
    )
    layer = districts(spark, ("01", [box(0, 0, 9, 9)]))
    broadcast = find_intersecting_pairs(sites, layer)
    exchanges = re.findall(r"BroadcastExchange\nInput.*", executed_plan(broadcast))
    assert exchanges and all(
        "geoid" in node and "site_id" not in node for node in exchanges
    )

    with_settings(LARGE_SCALE_CONF)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    shuffled = find_intersecting_pairs(sites, layer)
    assert "skew=true" in executed_plan(shuffled)
    assert collect_sorted(shuffled) == collect_sorted(broadcast)


def test_outlier_vertex_adds_few_cells_and_no_false_matches(spark):
    outline = [[[-120, 45], [-120, 45.1], [-119.9, 45.1], [0, 0], [-119.9, 45]]]
    site = table(spark, "installations", [(1, None, outline)])
    assert build_multiscale_index(site, "site_id", SITE_GRID).count() < 200
    row_segments = DISTRICT_GRID.cut_into_rows(explode_edges(site, ["site_id"]))
    assert (
        row_segments.selectExpr(DISTRICT_GRID.columns_between("west", "east")).count()
        < 1000
    )

    coords = [(-119.95, 45.05), (-59.95, 22.52), (-59.95, 22.6)]
    points = table(spark, "lon double, lat double", coords)
    matched = join_points_to_shapes(points, site, "site_id", SITE_GRID)
    assert collect_sorted(matched, "lon", "lat") == coords[:2]
    outlines = {"on the way": [box(-61, 22, -59, 23)], "beside": [box(-61, 9, -59, 10)]}
    layer = districts(spark, *outlines.items())
    assert collect_sorted(find_intersecting_pairs(site, layer), "geoid") == [
        ("on the way",)
    ]


@pytest.mark.parametrize("count", [300, 3000])
def test_nearest_candidates_scale_linearly_with_point_count(spark, count):
    def make_cluster(seed: int):
        coord_exprs = f"rand({seed}) / 9 AS lat", f"rand({seed + 9}) / 9 AS lon"
        return spark.range(count).selectExpr("id", *coord_exprs)

    assert (
        count
        <= find_nearest_candidates(
            make_cluster(100), make_cluster(200), "id", radius_km=10
        ).count()
        < 12 * count
    )


def test_bucketed_index_avoids_shuffle_and_sort(spark):
    fields = [
        f"string(id) AS {name}" for name in (*ADDRESS_FIELDS, "tiger_line_id", "side")
    ]
    points = spark.range(99).selectExpr(
        *fields, "id AS point_id", "1D AS lat", "2D AS lon"
    )
    index = materialize_in_buckets(build_address_index(points), INDEX_KEY)
    result = look_up_distinct(points.select(*ADDRESS_FIELDS), index)
    assert not re.search(
        r"(Exchange|Sort\b).*\nInput.*point_address", executed_plan(result)
    )
    assert result.filter("match = 'Match'").count() == 99


def test_group_totals_spread_hot_group_across_partitions(spark, with_settings):
    with_settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"})
    df = materialize(make_skewed_df(spark).selectExpr("nullif(n, 0) AS n", "r"))
    result = frames.with_group_totals(df, ["n"], salt_by="r", size=("sum", "1"))
    assert collect_sorted(result.groupBy("size").count()) == [(1, 8000), (4000, 4000)]
    assert (
        max(row[1] for row in result.groupBy(spark_partition_id()).count().collect())
        < 1200
    )
