"""Input tables in a data directory, and the pipeline stages common to most queries."""

from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from geospend.functions.keys import fingerprint
from geospend.operators import (
    addresses,
    attribution,
    cleaning,
    districts,
    fallback,
    geocoding,
)
from geospend.schemas import ADDRESS_FIELDS, LOCATION_FIELDS, REQUEST_FIELDS
from geospend.sinks.tables import write_table
from geospend.sources.tables import (
    fingerprint_inputs,
    read_input,
    read_table,
    repartition_scan,
    table_properties,
)

# Source tables for the fact table of attributed transactions.
_FACT_INPUTS = (
    "contract_actions",
    "address_points",
    "county_gazetteer",
    "zcta_gazetteer",
    "district_features",
)

# Default parameters for the named queries.
CONGRESS = 118
AS_OF = date(2026, 7, 31)
LAST_ACTION_DAY = date(2026, 6, 30)
DEFENSE_AGENCY = "Department of Defense"
# Timestamps of the first and second runs of the incremental jobs.
RUN_TIMES = (datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 7, 15, tzinfo=UTC))
# Publish timestamps of every master table version except the latest.
LOAD_TIMES = tuple(
    datetime(2026, *month_day, tzinfo=UTC)
    for month_day in ((3, 1), (7, 1), (7, 9), (7, 10))
)


class Inputs:
    """Lazily builds input DataFrames and derived stages. Instances share no state."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_input(self._spark, self._data_dir, name)

    @cached_property
    def actions(self) -> DataFrame:
        """The raw contract actions."""
        return self.table("contract_actions")

    @cached_property
    def domestic(self) -> DataFrame:
        """The raw contract actions, filtered to domestic recipients."""
        return cleaning.filter_domestic(self.actions)

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleaned domestic actions that make up the master table."""
        return cleaning.clean_recipient(self.domestic)

    @cached_property
    def address_points(self) -> DataFrame:
        """The reference address points used for geocoding."""
        return repartition_scan(self.table("address_points"), min_rows=50_000)

    @cached_property
    def geocoded_addresses(self) -> DataFrame:
        """Every address with its ``transactions``, ``obligation`` and geocoding result."""
        return geocoding.geocode(
            addresses.aggregate_activity(self.domestic, ADDRESS_FIELDS),
            self.address_points,
        )

    @cached_property
    def exact_addresses(self) -> DataFrame:
        """The geocoded addresses with an exact match."""
        return geocoding.filter_by_match_kind(self.geocoded_addresses, "exact")

    @cached_property
    def sent_requests(self) -> DataFrame:
        """The master table's addresses as submitted to the external geocoder."""
        return (
            self.table("master_requests")
            .select("address_id", *ADDRESS_FIELDS)
            .toDF(*REQUEST_FIELDS)
        )

    @cached_property
    def centroids(self) -> DataFrame:
        """The county and ZCTA centroids from the gazetteers."""
        counties = self.table("county_gazetteer")
        zctas = self.table("zcta_gazetteer")
        return fallback.gazetteer_centroids(counties, zctas)

    @cached_property
    def features(self) -> DataFrame:
        """All district features, flattened."""
        return districts.flatten_features(self.table("district_features"))

    @cached_property
    def districts(self) -> DataFrame:
        """The features of the mapped districts."""
        return districts.filter_mapped_districts(self.features)

    @cached_property
    def prior_features(self) -> DataFrame:
        """The districts before redistricting, in Web Mercator metres."""
        return self.table("prior_districts").withColumnRenamed("shape_id", "objectid")

    @cached_property
    def sites(self) -> DataFrame:
        """The military installations."""
        return repartition_scan(self.table("installations"), min_rows=1_000)

    def matched_locations(self) -> DataFrame:
        """Return all locations with exact-match coordinates, ``transactions`` and ``obligation``."""
        locations = addresses.aggregate_activity(self.domestic, LOCATION_FIELDS)
        locations = locations.withColumn("location_id", fingerprint(LOCATION_FIELDS))
        geocoded = geocoding.geocode(locations, self.address_points)
        return fallback.matched_locations(geocoded, "obligation")

    def filled_locations(self) -> DataFrame:
        """Return :meth:`matched_locations` with missing coordinates filled from fallback tiers."""
        return fallback.fill_coordinates(self.matched_locations(), self.centroids)

    def placed_locations(self) -> DataFrame:
        """Return the coordinates and district of every location that could be geocoded."""
        return attribution.geocode_and_assign_districts(
            self.domestic, self.address_points, self.centroids, self.districts
        )

    def publish_facts(self, target: str) -> DataFrame:
        """Write all :meth:`facts`, partitioned by Congress and tagged with an input fingerprint."""
        properties = {
            "inputs": fingerprint_inputs(self._spark, self._data_dir, _FACT_INPUTS)
        }
        return write_table(self.facts(), target, properties, partition_by="congress")

    def facts(self, congress: int | None = None, table: str | None = None) -> DataFrame:
        """Return attributed transactions for one Congress or all, using donors from all years.

        To reuse one geocoding run across reports, pass a ``table`` from :meth:`publish_facts`.
        Raises ``ValueError`` if any input file has changed since that table was written.
        """
        if table is None:
            actions = (
                cleaning.filter_by_congress(self.domestic, congress)
                if congress
                else self.domestic
            )
            return attribution.attribute_transactions(actions, self.placed_locations())
        stored_facts = read_table(self._spark, table)
        current_fingerprint = fingerprint_inputs(
            self._spark, self._data_dir, _FACT_INPUTS
        )
        if table_properties(stored_facts).get("inputs") != current_fingerprint:
            raise ValueError(
                f"{table} is stale: it was not made from what {self._data_dir} holds"
            )
        return (
            stored_facts.filter(stored_facts.congress == congress)
            if congress
            else stored_facts
        )
