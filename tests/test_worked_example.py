"""Check queries against hand-computed results for 13 synthetic actions and three districts.

District 0101 spans longitudes 0 to 2 and 0102 spans 2 to 4; under the prior boundaries, 0101
extended to 3.2. The April snapshot of FY2024 supersedes January's: it removes Core's action,
duplicates Acme's, and adds a matched address for Bolt, which supplies fallback coordinates for
Bolt's unmatched address.
"""

import shutil
from datetime import UTC, datetime

import pytest
from pytest import approx

from geospend.cli import QUERIES
from geospend.plans import geocoding, spending
from geospend.sources.delimited import read_delimited
from geospend.sources.geocoder_files import read_requests
from tests.builders import (
    action,
    actions,
    box,
    features,
    address_point,
    address_points_df,
    table,
    collect_sorted,
)

JANUARY, APRIL = (datetime(2026, month, 8, tzinfo=UTC) for month in (1, 4))


def snapshot_actions(year: int, loaded_at: datetime, *rows: dict) -> list[dict]:
    archive_name = f"FY{year}_All_Contracts_Full_20260{loaded_at.month}06.zip"
    return [
        action(**row, archive_name=archive_name, loaded_at=loaded_at) for row in rows
    ]


def totals(obligated: str | None, potential: str | None, end_date: str) -> dict:
    return {
        "total_dollars_obligated": obligated,
        "potential_total_value_of_award": potential,
        "period_of_performance_current_end_date": end_date,
    }


def contract_actions() -> list[dict]:
    def make_row(name: str, amount: str, street: str, **fields) -> dict:
        identifiers = dict.fromkeys(("key", "award", "uei", "name"), name)
        return identifiers | {"amount": amount, "street": street} | fields

    acme = make_row("Acme", "100", "1 Main St", **totals("120", "150", "2027-06-29"))
    bolt = make_row("Bolt", "40", "9 Far Rd", cd="XA-02", agency="Army")
    bolt |= totals("40", "99", "2030-01-01")
    refund = bolt | {
        "key": "refund",
        "amount": "-10",
        "street": "3 Main St",
        "day": "2024-06-01",
    }
    acme_2020 = make_row(
        "Acme", "1000", "5 Main St", key="old", award="old", day="2020-05-01"
    )
    return [
        *snapshot_actions(
            2020, JANUARY, acme_2020 | totals(None, "5000", "2026-06-29")
        ),
        *snapshot_actions(
            2024, JANUARY, acme, bolt, make_row("Core", "7", "2 Main St", cd="XA-02")
        ),
        *snapshot_actions(
            2024,
            APRIL,
            *(acme, acme, bolt, refund | totals("30", "20", "2027-06-30")),
            make_row("Dune", "20", "8 Far Rd", zip="55555", cd="XA-09")
            | totals(None, "9", "2026-06-30"),
            make_row("Echo", "0", "9 Far Rd"),
            make_row("Sail", "3", "4 Sea St", county=None),
            make_row("Lost", "TBD", "7 Lost Rd", zip="99999", cd=None),
            make_row("Away", "5", "1 Main St", country="CAN"),
        ),
    ]


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    def make_district(
        geoid: str, party: str, committees: str | None, ring: list
    ) -> dict:
        return dict(
            geoid=geoid, party=party, committee_assignments=committees, rings=[ring]
        )

    def make_response(request_id: str, coordinates: str) -> str:
        return f'"{request_id}","","Match","Exact","","{coordinates}"'

    known_points = [
        ("1 Main St", 1, 1),
        ("2 Main St", 1, 3),
        ("4 Sea St", 5, 5),
        ("5 Main St", 1, 1),
    ]
    requests = {"x1": "1 MAIN ST", "x2": "1 MAIN ST", "y": "2 MAIN ST", "z": "9 FAR RD"}
    responses = [
        (APRIL, make_response("x2", "2.5,1")),
        (JANUARY, make_response("x1", "1,1")),
    ]
    responses += [(APRIL, make_response("y", "3,1")), (APRIL, '"y","","No_Match"')]
    responses += [(APRIL, make_response("z", ".5,.5"))]
    rows_by_table = {
        "county_gazetteer": [],
        "zcta_gazetteer": [("01234", "1", "1"), ("55555", "1.5", "3")],
        "state_codes": [("01", "XA", "Xanadu")],
        "prior_districts": [
            (1, "0101", "118", [box(0, 0, 356_000, 222_000)]),
            (2, "0103"),
        ],
        "installations": [
            (1, "Fort", [box(1.5, 0.5, 2.5, 0.6)]),
            (2, "Camp", [box(3, 1, 4, 2)]),
        ],
        "master_requests": [
            (0, "", *request, "TOWN", "XA", "01234") for request in requests.items()
        ],
        "master_responses": [
            (i, "", *response) for i, response in enumerate(responses)
        ],
    }
    tables = {
        name: table(spark, name, rows) for name, rows in rows_by_table.items()
    } | {
        "contract_actions": actions(spark, *contract_actions()),
        "address_points": address_points_df(
            spark,
            *(address_point(*point, added_at=JANUARY) for point in known_points),
            address_point("3 Main St", 1, 3.5, added_at=APRIL),
        ),
        "district_features": features(
            spark,
            make_district("0101", "R", "Armed Services", box(0, 0, 2, 2)),
            make_district("0102", "D", "Armed Services;Rules", box(2, 0, 4, 2)),
            make_district("0201", "D", None, box(10, 10, 12, 12)),
        ),
    }
    folder = tmp_path_factory.mktemp("example")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_uses_latest_external_response_and_requests_remaining_addresses(
    spark, example_dir, tmp_path
):
    target = str(tmp_path)
    geocoded_df = geocoding.geocode_transactions_from_responses(
        spark, example_dir, target=target
    )
    assert collect_sorted(
        geocoded_df, "contract_transaction_unique_key", "lon", "match"
    ) == [
        *[("Acme", 2.5, "Match")] * 3,
        *[("Bolt", 0.5, "Match")] * 2,
        ("Core", 0.5, "CD + Zip"),
        ("Dune", 3, "ZCTA Centroid"),
        ("Echo", 0.5, "Match"),
        ("Lost", None, None),
        ("Sail", None, None),
        ("old", 2.5, "UEI + Zip"),
        ("refund", 0.5, "UEI + Zip"),
    ]
    requested_streets = sorted(
        row.street for row in read_requests(spark, f"{target}/requests").collect()
    )
    assert requested_streets == [
        "3 MAIN ST",
        "4 SEA ST",
        "5 MAIN ST",
        "7 LOST RD",
        "8 FAR RD",
    ]


def test_geocoder_agreement_reports_one_district_mismatch(spark, example_dir, tmp_path):
    comparison_df = geocoding.geocoder_agreement(spark, example_dir, str(tmp_path))
    assert collect_sorted(
        comparison_df.filter("outside_match IS NOT NULL").drop("city", "state", "zip")
    ) == [
        (
            "1 MAIN ST",
            "Match",
            "Match",
            "0102",
            "0101",
            approx(166.767, abs=1e-3),
            False,
            3,
            300,
        ),
        ("2 MAIN ST", "No_Match", "Match", None, "0102", None, None, 1, 7),
        ("9 FAR RD", "Match", "No_Match", "0101", None, None, None, 3, 80),
    ]
    assert collect_sorted(read_delimited(spark, str(tmp_path))) == [
        ("different_districts", "1", "300.00"),
        ("lookup_only", "4", "1000.00"),
        ("neither", "2", "20.00"),
        ("outside_only", "1", "80.00"),
    ]


def test_reconciliation_rejects_a_stale_fact_table(spark, example_dir, tmp_path):
    data_dir = str(shutil.copytree(example_dir, tmp_path / "data"))
    fact_table_path = f"{data_dir}/transaction_districts"
    spending.transaction_districts(spark, data_dir, target=fact_table_path)

    def count_reconciled_actions(fact_table: str | None) -> int:
        outcomes = spending.reconcile_totals(spark, data_dir, fact_table).collect()
        return sum(outcome.actions for outcome in outcomes)

    assert count_reconciled_actions(fact_table_path) == 13
    actions(spark, action()).write.parquet(
        f"{data_dir}/contract_actions.parquet", "append"
    )
    assert count_reconciled_actions(None) == 14
    with pytest.raises(ValueError, match="is stale"):
        count_reconciled_actions(fact_table_path)
