"""Read delimited text files as strings so that codes keep their leading zeros."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geospend.sources.files import resolve_read_path

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    null_values: Sequence[str] = (),
    line_breaks: bool = True,
) -> DataFrame:
    """Read delimited files with the same header. Empty fields and ``null_values`` become null.

    ``line_breaks`` allows multiline fields, so each file is unsplittable and parsed by one task.
    """
    reader = spark.read.options(**CSV_DIALECT, header=True, enforceSchema=False)
    df = reader.csv(
        resolve_read_path(spark, path), sep=separator, multiLine=line_breaks
    )
    return df.replace(list(null_values), None) if null_values else df


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read this library's CSV export, where ``""`` is an empty string and an empty field is null."""
    # Spark reads "" as null unless a different nullValue is set.
    reader = spark.read.options(
        **CSV_DIALECT, header=True, multiLine=True, nullValue="\0"
    )
    return reader.csv(resolve_read_path(spark, path), schema=schema, lineSep="\n")
