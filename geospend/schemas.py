"""Column names and schemas shared by the readers, operators and jobs."""

from collections.abc import Iterable

# Contract action columns selected from the published archives, in table order.
PUBLISHED_COLUMNS = (
    "contract_transaction_unique_key",
    "contract_award_unique_key",
    "award_id_piid",
    "modification_number",
    "federal_action_obligation",
    "total_dollars_obligated",
    "total_outlayed_amount_for_overall_award",
    "current_total_value_of_award",
    "potential_total_value_of_award",
    "action_date",
    "action_date_fiscal_year",
    "period_of_performance_start_date",
    "period_of_performance_current_end_date",
    "awarding_agency_code",
    "awarding_agency_name",
    "awarding_sub_agency_code",
    "awarding_sub_agency_name",
    "awarding_office_code",
    "awarding_office_name",
    "funding_agency_code",
    "funding_agency_name",
    "funding_sub_agency_code",
    "funding_sub_agency_name",
    "recipient_uei",
    "recipient_duns",
    "recipient_name",
    "recipient_name_raw",
    "recipient_parent_uei",
    "recipient_parent_duns",
    "recipient_parent_name",
    "recipient_country_code",
    "recipient_country_name",
    "recipient_address_line_1",
    "recipient_city_name",
    "recipient_county_name",
    "recipient_state_code",
    "recipient_state_name",
    "recipient_zip_4_code",
    "prime_award_transaction_recipient_cd_original",
    "prime_award_transaction_recipient_cd_current",
    "award_or_idv_flag",
    "award_type_code",
    "award_type",
    "product_or_service_code",
    "product_or_service_code_description",
    "naics_code",
    "naics_description",
    "transaction_description",
    "prime_award_base_transaction_description",
    "action_type_code",
    "action_type",
)

TRANSACTION_KEY = "contract_transaction_unique_key"
AWARD_KEY = "contract_award_unique_key"
RECIPIENT_ADDRESS = (
    "recipient_address_line_1",
    "recipient_city_name",
    "recipient_state_code",
    "recipient_zip_4_code",
)

CLEAN_COLUMNS = (
    "clean_uei",
    "clean_name",
    "clean_address",
    "clean_city",
    "clean_state",
    "clean_zip",
)
MASTER_COLUMNS = PUBLISHED_COLUMNS + CLEAN_COLUMNS

# A location is one vendor at one address, with its reported district and county.
# Maps each location field to its source column in the master table.
LOCATION_SOURCES = {
    "uei": "clean_uei",
    "name": "clean_name",
    "address": "clean_address",
    "city": "clean_city",
    "state": "clean_state",
    "zip": "clean_zip",
    "cd": "prime_award_transaction_recipient_cd_current",
    "county": "recipient_county_name",
}
LOCATION_FIELDS = tuple(LOCATION_SOURCES)
ADDRESS_FIELDS = ("address", "city", "state", "zip")

# The positional fields of a batch geocoder's request and result files.
REQUEST_FIELDS = ("id", "street", "city", "state", "zip")
RESULT_FIELDS = (
    "id",
    "input_address",
    "match",
    "match_type",
    "matched_address",
    "lonlat",
    "tiger_line_id",
    "side",
)

FEATURE_ATTRIBUTES = (
    "geoid",
    "statefp",
    "office_id",
    "cdsessn",
    "firstname",
    "middlename",
    "lastname",
    "party",
    "bioguide_id",
    "committee_assignments",
)

AMOUNT_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(30,2)"
RINGS_TYPE = "array<array<array<double>>>"
# Each polygon is a counter-clockwise exterior ring followed by its clockwise holes.
POLYGONS_TYPE = f"array<{RINGS_TYPE}>"

# Coordinate reference systems of the published geometries.
NAD83 = "EPSG:4269"
WGS84 = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"


def text_schema(column_names: Iterable[str]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"`{name}` string" for name in column_names)


_RESPONSE_SCHEMA = (
    "response_id bigint, result_file string, received_at timestamp, line string"
)

INPUT_SCHEMAS = {
    "contract_actions": (
        f"{text_schema(PUBLISHED_COLUMNS)}, archive_name string, loaded_at timestamp"
    ),
    "archive_files": "path string, modified_at timestamp, content binary",
    "archive_listings": (
        "listing_id bigint, feed_code string, fiscal_year int, fetched_at timestamp, body string"
    ),
    "address_points": (
        "point_id bigint, street string, city string, state string, zip string, lon double, "
        "lat double, tiger_line_id string, side string, added_at timestamp"
    ),
    "address_list": (
        "location_id string, recipient_address_line_1 string, recipient_city_name string, "
        "recipient_state_code string, zip5 string"
    ),
    "geocoder_responses": _RESPONSE_SCHEMA,
    "master_requests": (
        f"request_id bigint, request_file string, address_id string, {text_schema(ADDRESS_FIELDS)}"
    ),
    "master_responses": _RESPONSE_SCHEMA,
    "installations": f"site_id bigint, site_name string, rings {RINGS_TYPE}",
    "district_features": (
        f"objectid bigint, attributes struct<{text_schema(FEATURE_ATTRIBUTES)}>, "
        f"geometry struct<rings {RINGS_TYPE}>"
    ),
    "prior_districts": f"shape_id bigint, geoid string, cdsessn string, rings {RINGS_TYPE}",
    "county_gazetteer": text_schema(("geoid", "usps", "name", "intptlat", "intptlong")),
    "zcta_gazetteer": text_schema(("geoid", "intptlat", "intptlong")),
    "state_codes": text_schema(("statefp", "state", "state_name")),
}
