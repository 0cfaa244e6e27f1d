"""Read batch geocoder request and response files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, regexp_replace, split

from geospend.schemas import REQUEST_FIELDS, text_schema
from geospend.sources.delimited import CSV_DIALECT


def read_requests(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read headerless request files, adding the source file name as ``batch_file``."""
    reader = spark.read.schema(text_schema(REQUEST_FIELDS)).options(**CSV_DIALECT)
    requests_df = reader.csv(
        paths, multiLine=True, lineSep="\n", recursiveFileLookup=True
    )
    return requests_df.withColumn("batch_file", col("_metadata.file_name"))


def read_response_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all result files in a folder into the ``geocoder_responses`` schema.

    Lines are left unparsed so that malformed ones can be preserved verbatim. Each file holds the
    response to one request batch and is small. ``received_at`` is the file's modification time, and
    ``response_id`` increases with the line number within a file.
    """
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    return files_df.select(
        "_metadata", posexplode(lines).alias("line_no", "line")
    ).selectExpr(
        "shiftrightunsigned(xxhash64(_metadata.file_path), 2) + line_no AS response_id",
        "_metadata.file_name AS result_file",
        "_metadata.file_modification_time AS received_at",
        "line",
    )
