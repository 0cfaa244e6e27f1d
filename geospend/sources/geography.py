"""Readers for published geography data: district features, state codes and gazetteers."""

from pyspark.sql import DataFrame, SparkSession

from geospend.schemas import FEATURE_ATTRIBUTES, RINGS_TYPE, text_schema
from geospend.sources.archives import read_zipped_text
from geospend.sources.delimited import CSV_DIALECT
from geospend.sources.zip_members import MemberLayout

# Schema of a feature service response. The service uses uppercase attribute names.
FEATURE_RESPONSE_SCHEMA = f"""
    features array<struct<
        attributes struct<OBJECTID bigint, {text_schema(map(str.upper, FEATURE_ATTRIBUTES))}>,
        geometry struct<rings {RINGS_TYPE}>
    >>
"""

# Header columns of the Census Bureau's state code file and gazetteers.
STATE_FILE_COLUMNS = ("STATE", "STATEFP", "STATENS", "STATE_NAME")
COUNTY_GAZETTEER_COLUMNS = ("GEOID", "USPS", "NAME", "INTPTLAT", "INTPTLONG")
ZCTA_GAZETTEER_COLUMNS = ("GEOID", "INTPTLAT", "INTPTLONG")


def read_district_features(spark: SparkSession, path: str) -> DataFrame:
    """Read saved feature service responses, one JSON file per page, as ``district_features`` rows.

    A malformed page fails the read, because skipping it would silently drop its districts.
    """
    pages = spark.read.json(
        path, FEATURE_RESPONSE_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    features_sql = (
        "coalesce(features, raise_error('a feature service reply has no features'))"
    )
    attributes_sql = ", ".join(
        f"attributes.{name.upper()} AS {name}" for name in FEATURE_ATTRIBUTES
    )
    return pages.selectExpr(f"inline({features_sql})").selectExpr(
        "attributes.OBJECTID AS objectid",
        f"struct({attributes_sql}) AS attributes",
        "geometry",
    )


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """Read the pipe-delimited state code file as ``state_codes`` rows, validating its header."""
    reader = spark.read.schema(text_schema(STATE_FILE_COLUMNS)).options(**CSV_DIALECT)
    states = reader.csv(path, sep="|", header=True, multiLine=True, enforceSchema=False)
    return states.selectExpr(
        "STATEFP AS statefp", "STATE AS state", "STATE_NAME AS state_name"
    )


def read_county_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read the zipped, pipe-delimited county gazetteer as ``county_gazetteer`` rows."""
    return _read_gazetteer(spark, path, COUNTY_GAZETTEER_COLUMNS)


def read_zcta_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read the zipped, pipe-delimited ZIP code area (ZCTA) gazetteer as ``zcta_gazetteer`` rows."""
    return _read_gazetteer(spark, path, ZCTA_GAZETTEER_COLUMNS)


def _read_gazetteer(
    spark: SparkSession, path: str, columns: tuple[str, ...]
) -> DataFrame:
    layout = MemberLayout(columns, suffix=".txt", separator="|", null_values=())
    return read_zipped_text(spark, path, layout).toDF(*map(str.lower, columns))
