"""Check named queries against their reference SQL, where available, including on dirty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from geospend.cli import QUERIES
from geospend.operators.districts import district_layer, summarize_layer
from geospend.plans import spending
from geospend.plans.geocoding import pending_geocode_requests
from geospend.plans.inputs import Inputs
from geospend.plans.sql import SqlCatalog
from tests.comparison import assert_same_rows, connect_duckdb, executed_plan
from tests.odd_rows import write_dirty_copy

CATALOG = SqlCatalog()
QUERIES_WITH_SQL = {
    query.__name__: query for query in QUERIES if query.__name__ in CATALOG
}


def run_reference_sql(name: str, data_dir: str):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(CATALOG.statement(name)).to_arrow_table()


@pytest.fixture(scope="module")
def odd_dir(data_dir, tmp_path_factory) -> str:
    return write_dirty_copy(data_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir, request):
    """Run the selected queries and their SQL concurrently, since each leaves most cores idle."""

    def run(name: str) -> tuple:
        return QUERIES_WITH_SQL[name](spark, odd_dir).toArrow(), run_reference_sql(
            name, odd_dir
        )

    tests = (item for item in request.session.items if "outcomes" in item.fixturenames)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    actual, expected = outcomes[name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def test_pending_requests_match_unanswered_addresses(spark, odd_dir):
    pending = pending_geocode_requests(spark, odd_dir).toArrow()
    assert pending["batch_file"].null_count == 0
    expected = run_reference_sql("unanswered_requests", odd_dir)
    assert_same_rows(pending.drop_columns("batch_file"), expected)


def test_centroids_and_district_layer_match_reference_sql(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    assert_same_rows(
        inputs.centroids.toArrow(), run_reference_sql("centroid_lookup", odd_dir)
    )
    layer = district_layer(
        inputs.table("district_features"), inputs.table("state_codes")
    )
    assert_same_rows(
        summarize_layer(layer).toArrow(),
        run_reference_sql("district_overview", odd_dir),
    )


def test_reports_prune_partitions_of_published_fact_table(spark, data_dir, tmp_path):
    spending.transaction_districts(spark, data_dir, target=str(tmp_path))
    report = spending.top_vendors_by_district(spark, data_dir, fact_table=str(tmp_path))
    assert re.search(r"PartitionFilters: .*congress#\d+ = 118", executed_plan(report))
    assert_same_rows(
        report.toArrow(), run_reference_sql("top_vendors_by_district", data_dir)
    )
