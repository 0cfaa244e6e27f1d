"""Tests comparing Spark queries with their reference SQL run in DuckDB."""

import duckdb
import pytest

from geospend.llm import queries
from geospend.plans.sql import SqlCatalog
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "name", sorted(file.stem for file in queries.SQL_FOLDER.glob("*.sql"))
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(
            SqlCatalog(queries.SQL_FOLDER).statement(name)
        ).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir).toArrow(), expected)
