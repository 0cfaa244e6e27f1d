"""Exact-match geocoding using an address point table or responses from a batch service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    from_csv,
    get,
    split,
    try_divide,
)

from geospend.frames import (
    join_null_safe,
    force_sort_merge_join,
    prepare_for_skew_join,
    with_columns_once,
)
from geospend.functions.geometry import is_valid_lat_lon
from geospend.functions.keys import public_id
from geospend.functions.numbers import parse_number
from geospend.operators.cleaning import clean_address_fields
from geospend.schemas import ADDRESS_FIELDS, REQUEST_FIELDS, RESULT_FIELDS, text_schema

# Match statuses that a geocoder can return.
MATCH, TIE, NO_MATCH = "Match", "Tie", "No_Match"

RESULT_COLUMNS = ("match", "match_type", "lon", "lat", "tiger_line_id", "side")

INDEX_KEY = tuple(f"point_{field}" for field in ADDRESS_FIELDS)

_MATCH_PREDICATES = {
    "exact": f"match = '{MATCH}'",
    "located": "lat IS NOT NULL",
    "approximate": f"lat IS NOT NULL AND match != '{MATCH}'",
}


def clean_address_points(address_points: DataFrame) -> DataFrame:
    """Drop points with invalid coordinates and apply the address cleaning used for transactions."""
    valid_points = address_points.filter(is_valid_lat_lon("lat", "lon"))
    cleaned_points = with_columns_once(
        valid_points, clean_address_fields("street", "city", "state", "zip")
    )
    return cleaned_points.drop("street")


def geocode(
    addresses: DataFrame, address_points: DataFrame, distinct: bool = False
) -> DataFrame:
    """Add ``match``, ``candidates`` and, for a Match, the coordinates, street segment and side.

    An address is a Match if all points with that exact address have the same coordinates, a Tie if
    they differ, and a No_Match if there are none. Addresses with a null or empty field never match.
    Set ``distinct`` for deduplicated addresses to skip a shuffle of the points; results are the same.
    """
    index = build_address_index(clean_address_points(address_points))
    return look_up_distinct(addresses, index) if distinct else look_up(addresses, index)


def build_address_index(cleaned_points: DataFrame) -> DataFrame:
    """Aggregate :func:`clean_address_points` output to one result per address for :func:`look_up`."""
    # Compare min and max so that Spark can prune the distinct count unless it is selected.
    is_unambiguous = "min(lat) = max(lat) AND min(lon) = max(lon)"
    point_exprs = [
        expr(f"if({is_unambiguous}, min_by({name}, point_id), NULL) AS {name}")
        for name in ("lat", "lon", "tiger_line_id", "side")
    ]
    return cleaned_points.groupBy(
        *(expr(f"{field} AS point_{field}") for field in ADDRESS_FIELDS)
    ).agg(
        expr(f"if({is_unambiguous}, '{MATCH}', '{TIE}') AS match"),
        expr("count(DISTINCT lat, lon) AS candidates"),
        *point_exprs,
    )


def look_up(addresses: DataFrame, index: DataFrame) -> DataFrame:
    """Geocode addresses like :func:`geocode`, reusing an index from :func:`build_address_index`."""
    return look_up_distinct(addresses, prepare_for_skew_join(index))


def look_up_distinct(addresses: DataFrame, index: DataFrame) -> DataFrame:
    """Geocode deduplicated addresses like :func:`look_up`, without shuffling a bucketed index."""
    join_condition = " AND ".join(
        f"nullif({field}, '') = {key}" for field, key in zip(ADDRESS_FIELDS, INDEX_KEY)
    )
    results = addresses.join(force_sort_merge_join(index), expr(join_condition), "left")
    return results.drop(*INDEX_KEY).fillna({"match": NO_MATCH, "candidates": 0})


def filter_by_match_kind(df: DataFrame, kind: str) -> DataFrame:
    """Filter rows by match kind: ``exact``, ``approximate`` or ``located`` (either of the two)."""
    return df.filter(_MATCH_PREDICATES[kind])


def match_rate(df: DataFrame, kind: str) -> DataFrame:
    """Return one row with the total ``rows``, the ``matched`` count for ``kind`` and its ``share``."""
    return df.select(*match_metric_exprs(kind))


def match_metric_exprs(kind: str) -> list[Column]:
    """Return the :func:`match_rate` aggregates, also usable as observed metrics on a write."""
    row_count = count("*")
    matched_count = count_if(expr(_MATCH_PREDICATES[kind]))
    match_rate = try_divide(matched_count, row_count)
    return [
        row_count.alias("rows"),
        matched_count.alias("matched"),
        match_rate.alias("share"),
    ]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each CSV ``line`` into columns, split out ``lon`` and ``lat``, and add ``accepted``.

    A line is accepted if it has balanced quotes, an id and a known match status. All parsed fields
    are null for rejected lines. Lines without a match have fewer fields but are still valid.
    """
    fields = from_csv("line", text_schema(RESULT_FIELDS), {"escape": '"'})
    accepted_sql = f"""
        coalesce(
            (length(line) - length(replace(line, '"'))) % 2 = 0
            AND fields.id IS NOT NULL AND fields.match IN ('{MATCH}', '{TIE}', '{NO_MATCH}'),
            false
        ) AS accepted
    """
    parsed_responses = with_columns_once(responses, {"fields": fields}).selectExpr(
        "*", accepted_sql
    )
    field_exprs = (
        f"if(accepted, fields.{name}, NULL) AS {name}" for name in RESULT_FIELDS
    )
    return split_lonlat(parsed_responses.selectExpr("*", *field_exprs).drop("fields"))


def split_lonlat(results: DataFrame) -> DataFrame:
    """Replace ``lonlat`` with numeric ``lon`` and ``lat`` columns, splitting on the first comma."""
    parts = split("lonlat", ",", 2)
    coordinates = {
        "lon": parse_number(get(parts, 0)),
        "lat": parse_number(get(parts, 1)),
    }
    return results.withColumns(coordinates).drop("lonlat")


def get_latest_results(parsed_responses: DataFrame) -> DataFrame:
    """Return the latest accepted result per ``id``, so that retries supersede earlier attempts."""
    latest_result_sql = (
        f"max_by(struct({', '.join(RESULT_COLUMNS)}), struct(received_at, response_id))"
    )
    results = (
        parsed_responses.filter("accepted")
        .groupBy("id")
        .agg(expr(f"{latest_result_sql} AS answer"))
    )
    return results.select("id", "answer.*")


def get_pending_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return the requests whose ``id`` has no result yet. No_Match and Tie count as results."""
    return requests.join(force_sort_merge_join(results.select("id")), "id", "left_anti")


def build_requests(addresses: DataFrame) -> DataFrame:
    """Build requests from cleaned addresses. The id is a hash, so results stay valid across runs."""
    return addresses.select(public_id(ADDRESS_FIELDS), *ADDRESS_FIELDS).toDF(
        *REQUEST_FIELDS
    )


def geocode_from_responses(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each address to the external geocoder's result for its :func:`build_requests` row.

    A missing result raises an error, since the address would count as attempted and never be retried.
    A Match with invalid coordinates gets null coordinates, so the fallback handles it.
    """
    results = get_latest_results(parse_responses(responses))
    keyed_addresses = addresses.withColumn("id", public_id(ADDRESS_FIELDS))
    return keyed_addresses.join(results, "id", "left").selectExpr(
        *addresses.columns,
        "coalesce(match, raise_error('the geocoder has not answered request ' || id)) AS match",
        *(
            f"if({is_valid_lat_lon('lat', 'lon')}, {axis}, NULL) AS {axis}"
            for axis in ("lat", "lon")
        ),
    )


def geocode_from_log(
    addresses: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Join each address to the latest result across all logged ``requests`` for that address.

    An address may have been sent under several ids, which can be arbitrary strings. ``match`` is
    null if there is no result. ``lat`` and ``lon`` are set only for a Match with valid coordinates.
    """
    latest_result_sql = (
        "max(struct(received_at, response_id, match, lat, lon)) AS answer"
    )
    latest_by_id = (
        parse_responses(responses)
        .filter("accepted")
        .groupBy("id")
        .agg(expr(latest_result_sql))
    )
    sent_requests = requests.select(*REQUEST_FIELDS).toDF("id", *ADDRESS_FIELDS)
    grouped_results = sent_requests.join(
        force_sort_merge_join(prepare_for_skew_join(latest_by_id)), "id"
    ).groupBy(*ADDRESS_FIELDS)
    latest_by_address = force_sort_merge_join(
        grouped_results.agg(F.max("answer").alias("answer"))
    )
    is_exact = (
        f"answer.match = '{MATCH}' AND {is_valid_lat_lon('answer.lat', 'answer.lon')}"
    )
    return join_null_safe(
        addresses, latest_by_address, ADDRESS_FIELDS, "left"
    ).selectExpr(
        *addresses.columns,
        "answer.match",
        *(f"if({is_exact}, answer.{axis}, NULL) AS {axis}" for axis in ("lat", "lon")),
    )


def geocode_from_index(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Geocode raw requests against :func:`build_address_index` output, emulating a batch service."""
    addresses = with_columns_once(
        requests, clean_address_fields("street", "city", "state", "zip")
    )
    match_type = expr(f"if(match = '{MATCH}', 'Exact', NULL)")
    results = look_up(addresses, index).withColumn("match_type", match_type)
    return results.drop("street", *ADDRESS_FIELDS, "candidates")
