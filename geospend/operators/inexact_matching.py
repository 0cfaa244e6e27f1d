"""Inexact geocoding: fuzzy street matching and house number interpolation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    levenshtein,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from geospend.frames import force_sort_merge_join, prepare_for_skew_join
from geospend.schemas import ADDRESS_FIELDS
from geospend.workspace import materialize

_MAX_EDITS = 2
_HOUSE = ("state", "zip", "house")
_STREET_SIDE = ("street", "city", "state", "zip", "parity")


def find_fuzzy_matches(
    unmatched: DataFrame, points: DataFrame, large_block_threshold: int = 64
) -> DataFrame:
    """Match each unmatched address to the cleaned point with the smallest street edit distance.

    Candidates are blocked on state, ZIP code and house number, and must be within two edits.
    In blocks with at least ``large_block_threshold`` streets, only streets that share a
    signature are compared. This keeps the cost linear without losing any matches.
    """
    streets = materialize(
        _with_house_number(points)
        .groupBy(*_HOUSE, col("address").alias("matched_street"))
        .agg(*_first_point_exprs())
    )
    large_blocks = streets.groupBy(*_HOUSE).agg(expr("count(*) AS streets"))
    large_blocks = large_blocks.filter(f"streets >= {large_block_threshold:d}")

    reference_streets = _with_signatures(streets, "matched_street", large_blocks)
    candidates = (
        _with_signatures(
            _with_house_number(unmatched.select(*ADDRESS_FIELDS)),
            "address",
            large_blocks,
        )
        .join(force_sort_merge_join(reference_streets), [*_HOUSE, "signature"])
        .withColumn("edits", levenshtein("address", "matched_street", _MAX_EDITS))
        .filter("edits >= 0")
    )
    best_match_expr = expr(
        "min(struct(edits, point_id, matched_street, lat, lon)) AS best"
    )
    best_matches = (
        candidates.groupBy(*ADDRESS_FIELDS)
        .agg(best_match_expr)
        .select(*ADDRESS_FIELDS, "best.*")
    )
    return best_matches.select(
        *ADDRESS_FIELDS, "point_id", "matched_street", "edits", "lat", "lon"
    )


def interpolate_houses(
    unmatched: DataFrame, points: DataFrame, bucket_width: int = 1 << 15
) -> DataFrame:
    """Interpolate unmatched addresses between the nearest known numbers on the same street side.

    Addresses that lack a lower or a higher neighbour are dropped. Each street is sorted in range
    buckets of ``bucket_width`` house numbers, and boundary houses are propagated across buckets,
    so a window partition holds at most one bucket or one row per bucket.
    """
    reference_houses = (
        _split_street_address(points)
        .groupBy(*_STREET_SIDE, "number")
        .agg(*_first_point_exprs())
        .selectExpr(*_STREET_SIDE, "number", "struct(number, lat, lon) AS house")
    )
    unmatched_houses = _split_street_address(unmatched).select(
        *_STREET_SIDE, "number", "address"
    )
    houses = reference_houses.unionByName(unmatched_houses, allowMissingColumns=True)
    houses = materialize(
        houses.withColumn("stretch", expr(f"number DIV {bucket_width:d}"))
    )

    bucket_keys = [*_STREET_SIDE, "stretch"]
    bucket_bounds = houses.groupBy(*bucket_keys).agg(
        expr("min(house) AS lowest"), expr("max(house) AS highest")
    )
    cross_bucket_neighbours = bucket_bounds.selectExpr(
        *bucket_keys,
        f"max(highest) OVER ({_preceding_window_sql(_STREET_SIDE, 'stretch')}) AS below_stretch",
        f"min(lowest) OVER ({_preceding_window_sql(_STREET_SIDE, 'stretch DESC')}) AS above_stretch",
    )
    in_bucket_neighbours = houses.selectExpr(
        "*",
        f"max(house) OVER ({_preceding_window_sql(bucket_keys, 'number')}) AS below",
        f"min(house) OVER ({_preceding_window_sql(bucket_keys, 'number DESC')}) AS above",
    )
    bounded_houses = (
        in_bucket_neighbours.filter("address IS NOT NULL")
        .join(cross_bucket_neighbours, bucket_keys)
        .withColumn("low", coalesce("below", "below_stretch"))
        .withColumn("high", coalesce("above", "above_stretch"))
        .filter("low IS NOT NULL AND high IS NOT NULL")
    )
    coordinates = (
        f"low.{axis} + (high.{axis} - low.{axis}) * (number - low.number)"
        f" / (high.number - low.number) AS {axis}"
        for axis in ("lat", "lon")
    )
    return bounded_houses.selectExpr(
        *ADDRESS_FIELDS,
        "low.number AS low_number",
        "high.number AS high_number",
        *coordinates,
    )


def _first_point_exprs() -> list[Column]:
    """Return aggregates that select the smallest ``point_id`` and its coordinates."""
    coordinates = (
        expr(f"min_by({axis}, point_id) AS {axis}") for axis in ("lat", "lon")
    )
    return [expr("min(point_id) AS point_id"), *coordinates]


def _with_signatures(df: DataFrame, street: str, large_blocks: DataFrame) -> DataFrame:
    """Explode to one row per street ``signature``. Rows outside ``large_blocks`` get only 0.

    Two strings within two edits have the same multiset of characters after at most two deletions
    from each. A signature is the sum of the character hashes that remain after such deletions.
    """
    char_hashes_sql = (
        f"transform(split({street}, ''), letter -> shiftright(xxhash64(letter), 24))"
    )
    signatures_sql = """
        flatten(transform(removable, (first, i) ->
            transform(slice(removable, 1, i + 1), second -> whole - first - second)))
    """
    return (
        df.join(prepare_for_skew_join(large_blocks), list(_HOUSE), "left")
        .withColumn("letters", expr(f"if(streets IS NULL, array(), {char_hashes_sql})"))
        .withColumn(
            "whole", expr("aggregate(letters, 0L, (sum, letter) -> sum + letter)")
        )
        .withColumn("removable", expr("array_union(letters, array(0L))"))
        .selectExpr(*df.columns, f"explode({signatures_sql}) AS signature")
    )


def _with_house_number(df: DataFrame) -> DataFrame:
    parsed_addresses = df.withColumn(
        "house", regexp_extract("address", r"\A([0-9]+) ", 1)
    )
    return parsed_addresses.filter("house != '' AND state != '' AND zip != ''")


def _split_street_address(df: DataFrame) -> DataFrame:
    """Split ``address`` into house ``number`` and ``street``, dropping incomplete addresses."""
    digits = explode(regexp_extract_all("address", lit(r"\A([0-9]{1,9}) ")))
    return (
        df.filter("city != '' AND state != '' AND zip != ''")
        .withColumn("digits", digits)
        .selectExpr(
            "*",
            "bigint(digits) AS number",
            "bigint(digits) % 2 AS parity",
            "substr(address, length(digits) + 2) AS street",
        )
    )


def _preceding_window_sql(
    partition_by: list[str] | tuple[str, ...], order_by: str
) -> str:
    """Return a SQL window spec over the rows that sort strictly before the current row."""
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame}"
