"""Read and parse saved responses from the publisher's file index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    regexp_extract,
    transform,
    when,
    xxhash64,
)

# Parse entries as strings first, so that one malformed entry does not invalidate the listing.
LISTING_SCHEMA = "monthly_files array<string>"
ENTRY_SCHEMA = "file_name string, url string"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LISTING_FILE_PATTERN = r"\AFY([0-9]{4})_([^_.]+)"


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses saved as ``FY<year>_<feed>[_anything].json`` as ``archive_listings`` rows."""
    files = spark.read.text(
        folder, wholetext=True, pathGlobFilter="FY[0-9][0-9][0-9][0-9]_*.json"
    )
    return files.select(
        xxhash64("_metadata.file_name").alias("listing_id"),
        regexp_extract("_metadata.file_name", _LISTING_FILE_PATTERN, 2).alias(
            "feed_code"
        ),
        regexp_extract("_metadata.file_name", _LISTING_FILE_PATTERN, 1)
        .cast("int")
        .alias("fiscal_year"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_listing_entries(body: Column | str) -> Column:
    """Parse each entry's ``file_name`` and ``url`` in order; return null for an invalid listing."""
    # from_json ignores text after the first value. Wrapping the body in an array exposes it.
    is_single_value = json_array_length(concat(lit("["), body, lit(", 0]"))) == 2
    entries = when(
        is_single_value,
        from_json(body, LISTING_SCHEMA, _STRICT_JSON_OPTIONS).monthly_files,
    )
    return transform(entries, lambda entry: from_json(entry, ENTRY_SCHEMA))
