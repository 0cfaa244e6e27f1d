"""Impute approximate coordinates for locations that the geocoder could not match.

An unmatched location gets its coordinates from a *donor* (an exactly matched location that shares
some of its fields) or from a gazetteer centroid. Imputed locations are never used as donors, so
the tiers are independent. Instead of one join per tier, each location is exploded into its tier
keys, and a single aggregation and join cover all tiers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from geospend.frames import force_sort_merge_join, prepare_for_skew_join
from geospend.functions.addresses import county_key
from geospend.functions.numbers import parse_number
from geospend.operators.geocoding import MATCH
from geospend.schemas import LOCATION_FIELDS
from geospend.workspace import materialize


@dataclass(frozen=True)
class Tier:
    """A fallback rule that looks up coordinates by ``fields``, from donors or a gazetteer."""

    label: str
    fields: tuple[str, ...]
    gazetteer: str | None = None


# Ordered from highest to lowest confidence. Tiers are numbered from 1; an exact match is tier 0.
TIERS = (
    Tier("UEI + Address", ("uei", "address", "city", "state")),
    Tier("UEI + Zip", ("uei", "zip")),
    Tier("UEI + City", ("uei", "city", "state")),
    Tier("UEI + CD", ("uei", "cd")),
    Tier("UEI + State", ("uei", "state")),
    Tier("CD + Zip", ("cd", "zip")),
    Tier("CD + City", ("cd", "city")),
    Tier("Zip Only", ("zip",)),
    Tier("ZCTA Centroid", ("zip",), gazetteer="zcta"),
    Tier("County Centroid", ("county_key",), gazetteer="county"),
    Tier("CD Only", ("cd",)),
)

# Identifies a location in the narrow tables. Its transaction count sets the join's salt factor.
_LOCATION_GROUP_COLUMNS = ["location_id", "transactions"]


def tier_label(tiers: Sequence[Tier] = TIERS) -> Column:
    """Map the ``tier`` column to its ``match`` label."""
    return expr(f"get({_tier_labels_sql(tiers)}, tier)")


def tier_number(tiers: Sequence[Tier] = TIERS) -> Column:
    """Map the ``match`` column to its tier number. Unknown labels rank last."""
    position_sql = f"nullif(array_position({_tier_labels_sql(tiers)}, match), 0)"
    return expr(f"int(coalesce({position_sql} - 1, {len(tiers) + 1}))")


def zcta_centroids(gazetteer: DataFrame) -> DataFrame:
    """Return one centroid per ZIP Code Tabulation Area, keyed by ZIP code."""
    return _deduplicate_centroids(_zcta_entries(gazetteer))


def gazetteer_centroids(counties: DataFrame, zctas: DataFrame) -> DataFrame:
    """Return one centroid per ``kind`` (``county`` or ``zcta``) and ``lookup_key``.

    A county and a city with the same name share a key. The entry whose name sorts first is kept,
    since a duplicate join key would duplicate the transactions joined to it.
    """
    county_entries = counties.withColumn(
        "lookup_key", county_key("usps", "name")
    ).selectExpr(
        "'county' AS kind", "lookup_key", "name", "geoid", "intptlat", "intptlong"
    )
    return _deduplicate_centroids(county_entries.unionByName(_zcta_entries(zctas)))


def matched_locations(geocoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize geocoded locations, as the fallback scans them for donors and unmatched rows.

    Each row needs a unique ``location_id`` and a ``transactions`` count. Any ``extra_columns``
    are passed through.
    """
    return materialize(
        geocoded.selectExpr(
            *_LOCATION_GROUP_COLUMNS, *LOCATION_FIELDS, "lat", "lon", *extra_columns
        )
    )


def explode_tier_keys(
    locations: DataFrame, tiers: Sequence[Tier] = TIERS, donor_tiers_only: bool = False
) -> DataFrame:
    """Explode each location into one row per ``tier``, dropping any ``key`` with a null field."""
    if not donor_tiers_only:
        locations = locations.withColumn("county_key", county_key("state", "county"))
    map_entries = [
        f"{number}, {_composite_key_sql(tier.fields)}"
        for number, tier in enumerate(tiers, start=1)
        if not (donor_tiers_only and tier.gazetteer)
    ]
    exploded = locations.selectExpr(
        "*", f"explode(map({', '.join(map_entries)})) AS (tier, key)"
    )
    return exploded.filter("key IS NOT NULL")


def build_donor_lookups(
    locations: DataFrame, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Build one lookup row per donor tier and key, with its fields, donor count and coordinates.

    Coordinates are never averaged: they come from the donor with the lowest ``lat``, then ``lon``.
    """
    tiers_by_field: dict[str, list[str]] = {}
    for number, tier in enumerate(tiers, start=1):
        for field in () if tier.gazetteer else tier.fields:
            tiers_by_field.setdefault(field, []).append(str(number))
    field_exprs = [
        expr(
            f"if(tier IN ({', '.join(tier_numbers)}), any_value({field}), NULL) AS {field}"
        )
        for field, tier_numbers in tiers_by_field.items()
    ]
    donors = explode_tier_keys(
        locations.filter("lat IS NOT NULL"), tiers, donor_tiers_only=True
    )
    lookups = donors.groupBy("key", "tier").agg(
        expr("min(struct(lat, lon)) AS point"), expr("count(*) AS donors"), *field_exprs
    )
    return lookups.selectExpr(
        "tier", "key", *tiers_by_field, "point.lat", "point.lon", "donors"
    )


def build_centroid_lookups(
    centroids: DataFrame, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Build a lookup table of gazetteer centroids by ``tier`` and ``key``."""
    map_entries = [
        f"'{tier.gazetteer}', {number}"
        for number, tier in enumerate(tiers, 1)
        if tier.gazetteer
    ]
    tier = f"CAST(map({', '.join(map_entries)}) AS map<string, int>)[kind] AS tier"
    return centroids.selectExpr(tier, "lookup_key AS key", "lat", "lon")


def fill_coordinates(
    locations: DataFrame, centroids: DataFrame, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Fill missing coordinates from the first matching tier, preserving exact matches.

    ``tier`` and ``match`` record the source. They and the coordinates are null if nothing matches.
    """
    fallback_points = _select_fallback_points(locations, centroids, tiers)
    exact_matches = locations.filter("lat IS NOT NULL").withColumn("tier", lit(0))
    imputed = locations.filter("lat IS NULL").join(
        fallback_points, _LOCATION_GROUP_COLUMNS, "left"
    )
    imputed = imputed.selectExpr("* EXCEPT (lat, lon, borrowed)", "borrowed.*")
    return imputed.unionByName(exact_matches).withColumn("match", tier_label(tiers))


def resolve_points(
    locations: DataFrame, centroids: DataFrame, tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Return the points of :func:`fill_coordinates`, omitting location fields to avoid a join."""
    exact_matches = locations.filter("lat IS NOT NULL").selectExpr(
        *_LOCATION_GROUP_COLUMNS, "lat", "lon", "0 AS tier"
    )
    fallback_points = _select_fallback_points(locations, centroids, tiers).selectExpr(
        *_LOCATION_GROUP_COLUMNS, "borrowed.*"
    )
    return exact_matches.union(fallback_points).withColumn("match", tier_label(tiers))


def _select_fallback_points(
    locations: DataFrame, centroids: DataFrame, tiers: Sequence[Tier]
) -> DataFrame:
    lookups = build_donor_lookups(locations, tiers).selectExpr(
        "tier", "key", "lat", "lon"
    )
    lookups = lookups.unionByName(build_centroid_lookups(centroids, tiers))
    unmatched_keys = explode_tier_keys(
        locations.filter("lat IS NULL"), tiers
    ).selectExpr(*_LOCATION_GROUP_COLUMNS, "tier", "key")
    candidates = unmatched_keys.join(
        force_sort_merge_join(prepare_for_skew_join(lookups)), ["key", "tier"]
    )
    best_point_sql = (
        "struct(min_by(lat, tier) AS lat, min_by(lon, tier) AS lon, min(tier) AS tier)"
    )
    return candidates.groupBy(*_LOCATION_GROUP_COLUMNS).agg(
        expr(f"{best_point_sql} AS borrowed")
    )


def _zcta_entries(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.selectExpr(
        "'zcta' AS kind",
        "geoid AS lookup_key",
        "geoid AS name",
        "geoid",
        "intptlat",
        "intptlong",
    )


def _deduplicate_centroids(entries: DataFrame) -> DataFrame:
    coordinates = {
        "lat": parse_number(col("intptlat")),
        "lon": parse_number(col("intptlong")),
    }
    valid_entries = entries.withColumns(coordinates).filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )
    deduplicated = valid_entries.groupBy("lookup_key", "kind").agg(
        expr("min(struct(name, geoid, lat, lon)) AS entry"), expr("count(*) AS entries")
    )
    return deduplicated.selectExpr(
        "kind", "lookup_key", "entry.lat", "entry.lon", "entries"
    )


def _composite_key_sql(fields: Sequence[str]) -> str:
    """Return SQL for a collision-free composite string key, which is null if any field is null."""
    length_exprs = [f"':', string(octet_length({field}))" for field in fields[:-1]]
    return f"concat({', '.join([*fields, *length_exprs])})"


def _tier_labels_sql(tiers: Sequence[Tier]) -> str:
    return f"array({', '.join(map(repr, [MATCH, *(tier.label for tier in tiers)]))})"
