"""Text exports for spreadsheets, web maps and batch geocoders. Writers return the output folder."""

from pyspark.sql import DataFrame

from geospend.schemas import REQUEST_FIELDS
from geospend.sinks.tables import writer_with_success_marker
from geospend.sources.delimited import CSV_DIALECT
from geospend.sources.files import next_version

# Maximum number of rows that a batch geocoder accepts per request.
REQUEST_BATCH_ROWS = 10_000


def write_csv(df: DataFrame, target: str) -> str:
    """Write UTF-8 CSV with a header, dropping any geometry columns."""
    folder = next_version(df.sparkSession, target)
    writer = writer_with_success_marker(df.drop("rings", "bbox", "geometry")).options(
        **CSV_DIALECT
    )
    writer.csv(folder, header=True, lineSep="\n")
    return folder


def write_geojson(features: DataFrame, target: str) -> str:
    """Write the ``feature`` column as UTF-8 text, one GeoJSON Feature per line."""
    folder = next_version(features.sparkSession, target)
    writer_with_success_marker(features.select("feature")).text(folder)
    return folder


def write_request_batches(
    requests: DataFrame, target: str, batch_rows: int = REQUEST_BATCH_ROWS
) -> str:
    """Write headerless ``id, street, city, state, zip`` files of at most ``batch_rows`` rows."""
    folder = next_version(requests.sparkSession, target)
    writer = writer_with_success_marker(requests.select(*REQUEST_FIELDS)).options(
        **CSV_DIALECT
    )
    writer.option("maxRecordsPerFile", batch_rows).csv(folder, lineSep="\n")
    return folder
