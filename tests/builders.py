"""Builders for small test inputs. All names, addresses and amounts are synthetic."""

import csv
import io
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from geospend.operators.districts import flatten_features, filter_mapped_districts
from geospend.operators.fallback import gazetteer_centroids
from geospend.schemas import AWARD_KEY, INPUT_SCHEMAS, LOCATION_SOURCES, TRANSACTION_KEY

_COLUMN_ALIASES = {
    "key": TRANSACTION_KEY,
    "award": AWARD_KEY,
    "amount": "federal_action_obligation",
    "day": "action_date",
    "agency": "awarding_agency_name",
    "country": "recipient_country_code",
    "uei": "recipient_uei",
    "name": "recipient_name",
    "street": "recipient_address_line_1",
    "city": "recipient_city_name",
    "state": "recipient_state_code",
    "zip": "recipient_zip_4_code",
    "cd": LOCATION_SOURCES["cd"],
    "county": LOCATION_SOURCES["county"],
}
_DEFAULT_ACTION = {
    "key": "T1",
    "award": "A1",
    "amount": "10",
    "day": "2024-05-01",
    "agency": "Navy",
    "country": "USA",
    "uei": "U1",
    "name": "Acme",
    "street": "1 Main Street",
    "city": "Town",
    "state": "XA",
    "zip": "01234",
    "cd": "XA-01",
    "county": "Shire",
    "archive_name": "FY2024_All_Contracts_Full_20260106.zip",
    "loaded_at": datetime(2026, 1, 8, tzinfo=UTC),
}


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame given a DDL schema or an input table name. Missing fields are null."""
    spark_schema = DataType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Like :func:`make_df`, but for rows given as tuples."""
    columns = DataType.fromDDL(INPUT_SCHEMAS.get(schema, schema)).names
    return make_df(spark, schema, [dict(zip(columns, row)) for row in rows])


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def action(**fields) -> dict:
    """Build a domestic contract action. Fields may be overridden by column name or alias."""
    return {
        _COLUMN_ALIASES.get(name, name): value
        for name, value in (_DEFAULT_ACTION | fields).items()
    }


def snapshot_action(
    key: str | None, year: int, month: int, load_day: int, **fields
) -> dict:
    """Build an action from the ``month`` snapshot of a fiscal year, loaded on ``load_day``."""
    archive_name = f"FY{year}_All_Contracts_Full_2026{month:02d}06.zip"
    loaded_at = datetime(2026, 8, load_day, tzinfo=UTC)
    return action(
        **{"key": key, "archive_name": archive_name, "loaded_at": loaded_at} | fields
    )


def actions(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "contract_actions", list(rows))


def address_point(street: str, lat: float | None, lon: float | None, **fields) -> dict:
    defaults = {"city": "Town", "state": "XA", "zip": "01234"}
    return defaults | {"street": street, "lat": lat, "lon": lon} | fields


def address_points_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark, "address_points", [{"point_id": n} | row for n, row in enumerate(rows)]
    )


def centroids(spark: SparkSession, counties=(), zctas=()) -> DataFrame:
    return gazetteer_centroids(
        table(spark, "county_gazetteer", counties),
        table(spark, "zcta_gazetteer", zctas),
    )


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Return a rectangle as a closed, clockwise ring."""
    return [[west, south], [west, north], [east, north], [east, south], [west, south]]


def features(spark: SparkSession, *records: dict) -> DataFrame:
    """Build district features from dicts of attributes and ``rings``, with IDs starting at 1."""
    rows = [
        {
            "objectid": object_id,
            "attributes": record,
            "geometry": {"rings": record.get("rings")},
        }
        for object_id, record in enumerate(records, start=1)
    ]
    return make_df(spark, "district_features", rows)


def districts(
    spark: SparkSession, *boundaries: tuple[str | None, list | None]
) -> DataFrame:
    records = ({"geoid": geoid, "rings": rings} for geoid, rings in boundaries)
    return filter_mapped_districts(flatten_features(features(spark, *records)))


def csv_text(*rows: dict) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(action()))
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_zip(
    path: Path, members: dict[str, str | bytes], compression=zipfile.ZIP_DEFLATED
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return path


def simulate_uncommitted_write(target: Path) -> None:
    """Delete the latest version's ``_SUCCESS`` marker to simulate a failure just before commit."""
    (max(target.glob("v*")) / "_SUCCESS").unlink()
