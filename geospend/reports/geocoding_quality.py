"""Geocoding quality metrics: match rates, accuracy and district confidence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    row_number,
    when,
    xxhash64,
)

from geospend.frames import join_null_safe, union_all
from geospend.functions.geometry import distance_km
from geospend.functions.keys import fingerprint
from geospend.functions.numbers import ratio, total
from geospend.operators.addresses import with_location_id
from geospend.operators.cleaning import with_amount
from geospend.operators.fallback import (
    TIERS,
    Tier,
    build_centroid_lookups,
    explode_tier_keys,
    tier_label,
)
from geospend.operators.geocoding import MATCH
from geospend.operators.refresh import Geocoder
from geospend.schemas import ADDRESS_FIELDS, LOCATION_FIELDS
from geospend.spatial.containment import build_district_cells, look_up_district
from geospend.workspace import materialize


def match_rates(locations: DataFrame, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Aggregate locations, transactions and obligation by tier, with an extra tier for unlocated rows.

    ``locations`` must include each location's ``transactions`` and ``obligation``.
    """
    unlocated_tier = len(tiers) + 1
    all_tiers = locations.sparkSession.range(unlocated_tier + 1).selectExpr(
        "int(id) AS tier"
    )
    combined = union_all([locations.fillna({"tier": unlocated_tier}), all_tiers])
    tier_totals = combined.groupBy("tier").agg(
        expr("count(location_id) AS locations"),
        expr("coalesce(sum(transactions), 0) AS transactions"),
        total("obligation").alias("obligation"),
    )
    match_kind = f"CASE tier WHEN 0 THEN 'exact' WHEN {unlocated_tier} THEN 'none' ELSE 'approximate' END"
    # An unpartitioned window is safe here because there is only one row per tier.
    cumulative_share = ratio(
        "sum(locations) OVER (ORDER BY tier)", "sum(locations) OVER ()"
    )
    return tier_totals.select(
        "tier",
        coalesce(tier_label(tiers), lit("Unlocated")).alias("match"),
        expr(match_kind).alias("kind"),
        "locations",
        "transactions",
        "obligation",
        cumulative_share.alias("cumulative_share"),
    )


def null_key_losses(locations: DataFrame) -> DataFrame:
    """Summarize the geocoded locations that a non-null-safe join would miss, by their null fields."""
    null_field_exprs = ", ".join(
        f"if({field} IS NULL, '{field}', NULL)" for field in LOCATION_FIELDS
    )
    return (
        locations.withColumn("null_fields", expr(f"concat_ws(',', {null_field_exprs})"))
        .filter("lat IS NOT NULL AND null_fields != ''")
        .groupBy("null_fields")
        .agg(
            expr("sum(transactions) AS transactions"),
            expr("count(*) AS locations"),
            expr("sum(if(tier = 0, transactions, 0)) AS exact_transactions"),
            total("obligation").alias("obligation"),
        )
    )


def compare_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize match method and coordinate changes between two geocoded transaction tables."""

    def aggregate_by_location(df: DataFrame, prefix: str) -> DataFrame:
        geocode_columns = (
            expr(f"{name} AS {prefix}_{name}") for name in ("lat", "lon", "match")
        )
        return (
            with_location_id(with_amount(df))
            .groupBy("location_id", *geocode_columns)
            .agg(
                expr(f"count(*) AS {prefix}_rows"),
                expr(f"sum(amount) AS {prefix}_amount"),
            )
        )

    joined = aggregate_by_location(before, "old").join(
        aggregate_by_location(after, "new"), "location_id", "left"
    )
    has_moved = "old_lat != new_lat OR old_lon != new_lon"
    distance = distance_km("old_lat", "old_lon", "new_lat", "new_lon")
    return joined.groupBy("old_match", "new_match").agg(
        expr("sum(old_rows) AS transactions"),
        total("old_amount").alias("obligation"),
        expr(f"sum(if({has_moved}, old_rows, 0)) AS moved"),
        expr(f"max({distance}) FILTER (WHERE {has_moved}) AS max_km"),
    )


def fallback_accuracy(
    matched: DataFrame, centroids: DataFrame, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Measure each fallback tier's error by leave-one-out validation on exactly matched addresses.

    Holding out an address only affects the keys for which it is the best candidate, and those fall
    back to the second best. The top two addresses per key are therefore enough for every test point.
    """
    exact_matches = matched.filter("lat IS NOT NULL").withColumn(
        "place", fingerprint(ADDRESS_FIELDS)
    )
    test_points = explode_tier_keys(exact_matches, tiers).groupBy(
        "key", "tier", "place", "lat", "lon"
    )
    test_points = materialize(test_points.agg(count("*").alias("locations")))

    donor_tiers = [
        tier_number
        for tier_number, tier in enumerate(tiers, start=1)
        if not tier.gazetteer
    ]
    candidate_rank = row_number().over(
        Window.partitionBy("key", "tier").orderBy("lat", "lon")
    )
    donor_candidates = (
        test_points.filter(col("tier").isin(donor_tiers))
        .withColumn("standing", candidate_rank)
        .filter("standing <= 2")
        .groupBy("key", "tier")
        .agg(
            expr("any_value(place) FILTER (WHERE standing = 1) AS offered_by"),
            expr("any_value((lat, lon)) FILTER (WHERE standing = 1) AS best"),
            expr("any_value((lat, lon)) FILTER (WHERE standing = 2) AS runner_up"),
        )
    )
    centroid_candidates = build_centroid_lookups(centroids, tiers).selectExpr(
        "key", "tier", "(lat, lon) AS best"
    )
    errors = (
        test_points.join(
            union_all([donor_candidates, centroid_candidates]), ["key", "tier"]
        )
        .withColumn("offer", expr("if(place = offered_by, runner_up, best)"))
        .withColumn("km", expr(distance_km("lat", "lon", "offer.lat", "offer.lon")))
    )
    all_tiers = matched.sparkSession.range(1, len(tiers) + 1).selectExpr(
        "int(id) AS tier"
    )
    labelled = union_all([errors, all_tiers]).withColumn("match", tier_label(tiers))
    return labelled.groupBy("tier", "match").agg(
        expr("sum(if(km IS NOT NULL, locations, 0)) AS tested"),
        expr("sum(if(km <= 1, locations, 0)) AS within_1km"),
        expr("sum(if(km <= 10, locations, 0)) AS within_10km"),
        expr(
            "sum(km * locations) / sum(locations) FILTER (WHERE km IS NOT NULL) AS mean_km"
        ),
        expr("max(km) AS max_km"),
    )


def compare_geocoders(
    addresses: DataFrame,
    external_geocoder: Geocoder,
    lookup_geocoder: Geocoder,
    districts: DataFrame,
) -> DataFrame:
    """Return each address with both geocoders' results, their districts and the distance between them."""
    district_cells = materialize(build_district_cells(districts))
    df = addresses
    for source, geocoder in (
        ("outside", external_geocoder),
        ("lookup", lookup_geocoder),
    ):
        geocoded = geocoder(df).select(*df.columns, "match", "lat", "lon")
        result_columns = (
            f"{name} AS {source}_{name}" for name in ("match", "lat", "lon", "geoid")
        )
        df = look_up_district(geocoded, district_cells).selectExpr(
            *df.columns, *result_columns
        )
    distance = distance_km("outside_lat", "outside_lon", "lookup_lat", "lookup_lon")
    return df.withColumn("distance_km", expr(distance)).selectExpr(
        *ADDRESS_FIELDS,
        "outside_match",
        "lookup_match",
        "outside_geoid",
        "lookup_geoid",
        "distance_km",
        "nvl2(distance_km, outside_geoid <=> lookup_geoid, NULL) AS same_district",
        "transactions",
        "obligation",
        "outside_lat IS NOT NULL AS outside_located",
    )


def summarize_geocoder_comparison(comparison: DataFrame) -> DataFrame:
    """Aggregate :func:`compare_geocoders` results into ``addresses`` and ``obligation`` by ``outcome``."""
    outcome = f"""
        CASE WHEN same_district THEN 'same_district'
             WHEN NOT same_district THEN 'different_districts'
             WHEN lookup_match = '{MATCH}' THEN 'lookup_only'
             WHEN outside_located THEN 'outside_only'
             ELSE 'neither' END AS outcome
    """
    return comparison.groupBy(expr(outcome)).agg(
        expr("count(*) AS addresses"), total("obligation").alias("obligation")
    )


def find_zip_distance_outliers(
    exact_matches: DataFrame, zctas: DataFrame, limit_km: float
) -> DataFrame:
    """Return the exact matches whose ``distance_km`` from their ZCTA centroid exceeds ``limit_km``."""
    centroids = zctas.selectExpr(
        "lookup_key AS zip", "lat AS zip_lat", "lon AS zip_lon"
    )
    distance = expr(distance_km("lat", "lon", "zip_lat", "zip_lon"))
    with_distance = exact_matches.join(centroids, "zip").withColumn(
        "distance_km", distance
    )
    return with_distance.filter(col("distance_km") > limit_km).drop(
        "zip_lat", "zip_lon"
    )


def sample_for_review(locations: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` locations uniformly per match method, numbered by ``draw``.

    Locations are ordered by a seeded hash, so the sample does not depend on input row order.
    """
    locations = materialize(locations)
    sample_window = Window.partitionBy("match").orderBy(
        xxhash64(lit(seed), "location_id")
    )
    sampled = locations.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= size
    )
    group_sizes = locations.groupBy("match").agg(count("*").alias("group_size"))
    joined = join_null_safe(sampled, group_sizes, ["match"], "inner")
    return joined.selectExpr(
        "match", "draw", "group_size", *LOCATION_FIELDS, "lat", "lon"
    )


def district_confidence(facts: DataFrame, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Break down each district's obligation by geocoding method and compute its ``exact_share``.

    Coordinates are an ``exact`` match, imputed from the ``same_vendor``, or approximated by ``area``.
    The share uses absolute amounts so that refunds cannot push it outside the range 0 to 1.
    """
    vendor_labels = [tier.label for tier in tiers if "uei" in tier.fields]
    basis = (
        when(col("match") == MATCH, "exact")
        .when(col("match").isin(vendor_labels), "same_vendor")
        .otherwise("area")
    )
    basis_totals = [
        total(where=f"basis = '{name}'").alias(f"{name}_obligation")
        for name in ("exact", "same_vendor", "area")
    ]
    exact_share = ratio("sum(if(basis = 'exact', abs(amount), 0))", "sum(abs(amount))")
    assigned_facts = facts.filter("geoid IS NOT NULL").withColumn("basis", basis)
    return assigned_facts.groupBy("geoid").agg(
        expr("count(*) AS transactions"),
        *basis_totals,
        exact_share.alias("exact_share"),
    )


def district_crosswalk(facts: DataFrame) -> DataFrame:
    """Map reported districts (``cd``) to assigned ones (``geoid``), flagging the top match per ``cd``."""
    pairs = facts.groupBy("cd", "geoid").agg(
        expr("count(*) AS transactions"),
        expr(f"count_if(match = '{MATCH}') AS exact_transactions"),
        total().alias("obligation"),
    )
    rank_window = "PARTITION BY cd ORDER BY geoid IS NULL, transactions DESC, geoid"
    return pairs.selectExpr(
        "*",
        "transactions / sum(transactions) OVER (PARTITION BY cd) AS share",
        f"geoid IS NOT NULL AND row_number() OVER ({rank_window}) = 1 AS is_main",
    )
