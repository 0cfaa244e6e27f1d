"""Geocode an address file in batches, resuming from previously saved results."""

import functools
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from geospend.operators import geocoding
from geospend.operators.cleaning import map_columns
from geospend.schemas import REQUEST_FIELDS
from geospend.sinks.exports import REQUEST_BATCH_ROWS, write_csv, write_request_batches
from geospend.sinks.tables import write_version
from geospend.sources.delimited import read_delimited
from geospend.sources.geocoder_files import read_requests
from geospend.sources.large_csv import read_large_csv
from geospend.sources.tables import empty_table, read_append_only_table
from geospend.workspace import run_concurrently, materialize, run_with_metrics

log = logging.getLogger(__name__)

# Maps the columns of the standard address file to geocoder request fields.
DEFAULT_COLUMN_MAPPING = {
    "location_id": "id",
    "recipient_address_line_1": "street",
    "recipient_city_name": "city",
    "recipient_state_code": "state",
    "zip5": "zip",
}

_RESPONSE_SCHEMA = (
    "id string, source string, match string, match_type string, lon double, lat double, "
    "tiger_line_id string, side string"
)


def geocode_address_file(
    spark: SparkSession,
    source: str,
    target: str,
    address_points: DataFrame,
    responses: DataFrame | None = None,
    column_mapping: Mapping[str, str] = DEFAULT_COLUMN_MAPPING,
    batch_rows: int = REQUEST_BATCH_ROWS,
    line_breaks: bool = True,
) -> DataFrame:
    """Geocode the address CSV at ``source`` into ``<target>/geocoded``. IDs must be unique.

    IDs with a result in the external geocoder's ``responses`` reuse it (``saved``). The rest are
    written to request files and looked up in ``address_points`` (``lookup``). Results are saved
    per batch, so a restart processes only pending requests. Set ``line_breaks=False`` if the file
    has no multiline fields to use Spark's native reader, which also supports compressed files.
    Returns the results, with the overall ``match_rate`` in every row.
    """
    addresses = (
        read_large_csv(spark, source)
        if line_breaks
        else read_delimited(spark, source, line_breaks=False)
    )
    mapped_addresses = map_columns(addresses, column_mapping, REQUEST_FIELDS)
    requests, saved_results, address_index = run_concurrently(
        spark,
        lambda: _validate_requests(mapped_addresses),
        lambda: _load_saved_responses(spark, responses),
        lambda: materialize(
            geocoding.build_address_index(
                geocoding.clean_address_points(address_points)
            )
        ),
    )
    lookup_requests = geocoding.get_pending_requests(requests, saved_results)
    lookup_results = read_append_only_table(
        spark, f"{target}/results", _RESPONSE_SCHEMA
    )
    pending_requests = write_pending_requests(
        lookup_requests, lookup_results, f"{target}/requests", batch_rows
    )
    _geocode_batches(pending_requests, address_index, f"{target}/results")

    lookup_results = read_append_only_table(
        spark, f"{target}/results", _RESPONSE_SCHEMA
    )
    combined_results = geocoding.get_pending_requests(
        lookup_results, saved_results
    ).unionByName(saved_results)
    results = materialize(requests.select("id").join(combined_results, "id", "left"))
    export = functools.partial(write_csv, target=f"{target}/geocoded")
    metrics = Row(
        **run_with_metrics(results, export, *geocoding.match_metric_exprs("exact"))[1]
    )
    log.info(
        "%d addresses, %d matched (%.1f%%)",
        metrics.rows,
        metrics.matched,
        100 * (metrics.share or 0),
    )
    return results.withColumn("match_rate", lit(metrics.share).cast("double"))


def write_pending_requests(
    requests: DataFrame,
    results: DataFrame,
    target: str,
    batch_rows: int = REQUEST_BATCH_ROWS,
) -> DataFrame:
    """Write request files for the IDs without a result, and return the written rows."""
    folder = write_request_batches(
        geocoding.get_pending_requests(requests, results), target, batch_rows
    )
    return read_requests(requests.sparkSession, folder)


def ingest_responses(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse geocoder response lines, writing rejected ones unchanged to ``quarantine_path``."""
    parsed = geocoding.parse_responses(responses)
    write_version(
        parsed.filter("NOT accepted").select(*responses.columns), quarantine_path
    )
    return parsed


def _validate_requests(mapped_addresses: DataFrame) -> DataFrame:
    """Materialize the requests and raise on duplicate IDs, since ``id`` is the results' join key."""
    requests = materialize(mapped_addresses.hint("rebalance"))
    if duplicate := requests.groupBy("id").count().filter("count > 1").first():
        raise ValueError(f"the id {duplicate.id!r} occurs {duplicate['count']} times")
    return requests


def _load_saved_responses(
    spark: SparkSession, responses: DataFrame | None
) -> DataFrame:
    if responses is None:
        return empty_table(spark, _RESPONSE_SCHEMA)
    results = geocoding.get_latest_results(geocoding.parse_responses(responses))
    return materialize(results.withColumn("source", lit("saved")))


def _geocode_batches(
    pending_requests: DataFrame, address_index: DataFrame, target: str
) -> None:
    """Geocode all request batches in one join and write the results partitioned by batch file."""
    results = geocoding.geocode_from_index(pending_requests, address_index).withColumn(
        "source", lit("lookup")
    )
    write_version(
        results.hint("rebalance", "batch_file"), target, partition_by="batch_file"
    )
