"""End-to-end tests that run the jobs through the CLI with file inputs and outputs."""

import json

import pytest
from pyspark.errors import PySparkException

from geospend import cli
from geospend.jobs.map_store import MapStore
from geospend.jobs.summary_feed import SummaryFeed
from geospend.operators.districts import flatten_features
from geospend.schemas import ADDRESS_FIELDS, MASTER_COLUMNS
from geospend.sinks.tables import write_table
from geospend.sources.delimited import read_delimited
from geospend.sources.geocoder_files import read_requests
from geospend.sources.tables import ExpiredVersion, read_table, table_last_modified
from tests.builders import (
    action,
    actions,
    box,
    csv_text,
    features,
    address_point,
    address_points_df,
    simulate_uncommitted_write,
    table,
    collect_sorted,
    write_zip,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def downloads(spark, tmp_path):
    content = csv_text(
        action(), action(key="T2", uei="U2", zip="55555", cd="XB-01", amount="5")
    )
    write_zip(
        tmp_path / "archives" / "FY2024_097_Contracts_Full_20260106.zip",
        {"a.csv": content},
    )
    address_points_df(spark, address_point("1 Main St", 1, 1)).write.parquet(
        f"{tmp_path}/address_points.parquet"
    )


def test_every_command_has_help(capsys):
    commands = [[], ["query"]] + [[job.__name__] for job in cli.JOBS]
    for command in commands + [["query", query.__name__] for query in cli.QUERIES]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*(arg.replace("_", "-") for arg in command), "--help"])
        assert "usage: geospend" in capsys.readouterr().out


def test_missing_source_directory_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="does not exist"):
        run("build-master --source @nowhere --target @master")


def test_query_accepts_parameters_as_cli_options(spark, run, tmp_path):
    actions(spark, action()).write.parquet(f"{tmp_path}/contract_actions.parquet")
    for previous_run, count in (("2026-01-08", 1), ("2026-01-08T00:00:01", 0)):
        run(
            f"query new-addresses --data-dir @ --previous-run {previous_run} --save @new"
        )
        assert read_table(spark, f"{tmp_path}/new").count() == count


@pytest.fixture
def geocode_master(run, downloads, tmp_path) -> str:
    """Build the master table and return the base command for geocoding it."""
    write_zip(
        tmp_path / "counties.zip", {"c.txt": "USPS|GEOID|NAME|INTPTLAT|INTPTLONG\n"}
    )
    write_zip(
        tmp_path / "zctas.zip", {"z.txt": "GEOID|INTPTLAT|INTPTLONG\n55555|5|5\n"}
    )
    run("build-master --source @archives --target @master")
    return """geocode-master --master @master --target @geocoded
              --county-gazetteer @counties.zip --zcta-gazetteer @zctas.zip"""


def test_external_geocoder_must_respond_to_every_request(
    spark, run, geocode_master, tmp_path
):
    def request_geocodes() -> list[str]:
        run("request-geocodes --master @master --geocoded @geocoded --target @requests")
        requests = read_requests(spark, str(max(tmp_path.glob("requests/v*"))))
        return [request_id for _, request_id in collect_sorted(requests, "zip", "id")]

    first_id, second_id = request_geocodes()
    (tmp_path / "responses").mkdir()
    (tmp_path / "responses" / "1.csv").write_text(
        f'"{first_id}","x","Match","Exact","y","3,2"\n'
    )
    with pytest.raises(PySparkException, match=f"has not answered request {second_id}"):
        run(f"{geocode_master} --responses @responses")

    (tmp_path / "responses" / "2.csv").write_text(f'"{second_id}","x","No_Match"\n')
    run(f"{geocode_master} --responses @responses")
    geocoded = read_table(spark, f"{tmp_path}/geocoded")
    assert collect_sorted(geocoded, "lat", "match") == [
        (2, "Match"),
        (5, "ZCTA Centroid"),
    ]
    assert request_geocodes() == []


def test_archives_are_cleaned_and_geocoded(spark, run, geocode_master, tmp_path):
    run(f"{geocode_master} --address-points @address_points.parquet")
    geocoded = read_table(spark, f"{tmp_path}/geocoded")
    assert collect_sorted(geocoded, "lat", "match") == [
        (1, "Match"),
        (5, "ZCTA Centroid"),
    ]
    assert geocoded.columns == [*MASTER_COLUMNS, "fiscal_year", "lat", "lon", "match"]
    assert str(table_last_modified(geocoded)) == "2026-01-06"


def test_exchange_geocodes_uses_late_responses_and_unversioned_previous_table(
    spark, run, geocode_master, tmp_path
):
    def run_exchange(options: str = "") -> tuple[list[tuple], list[str]]:
        command = geocode_master.replace("geocode-master", "exchange-geocodes")
        run(f"{command} --responses @responses {options}")
        requests = read_requests(spark, str(max(tmp_path.glob("geocoded/requests/v*"))))
        points = collect_sorted(
            read_table(spark, f"{tmp_path}/geocoded"), "lat", "match"
        )
        return points, [
            request_id for _, request_id in collect_sorted(requests, "zip", "id")
        ]

    for folder in ("responses", "none"):
        (tmp_path / folder).mkdir()
    points, (first_id, second_id) = run_exchange()
    assert points == [(None, None), (5, "ZCTA Centroid")]
    responses = f'"{first_id}","x","Match","Exact","y","3,2"\n"{second_id}","x","Tie"\n'
    (tmp_path / "responses" / "1.csv").write_text(responses)
    expected = [(2, "Match"), (5, "ZCTA Centroid")]
    assert run_exchange() == (expected, [])

    read_table(spark, f"{tmp_path}/geocoded").write.parquet(f"{tmp_path}/plain")
    assert run_exchange("--responses @none --earlier @plain") == (expected, [])
    run(f"{geocode_master} --responses @none --seed @plain --target @seeded")
    assert (
        collect_sorted(read_table(spark, f"{tmp_path}/seeded"), "lat", "match")
        == expected
    )


def test_writes_download_plan_and_archive_report(spark, run, downloads, tmp_path):
    listing = {
        "monthly_files": [{"file_name": "FY2008_097_Contracts_Full_20260106.zip"}]
    }
    (tmp_path / "listings").mkdir()
    (tmp_path / "listings" / "FY2008_097.json").write_text(json.dumps(listing))
    run(
        "plan-downloads --listings @listings --archives @archives --target @ --as-of 2008-01-01"
    )
    assert collect_sorted(
        read_delimited(spark, f"{tmp_path}/pending"), "fiscal_year"
    ) == [("2008",)]
    run("report-archives --source @archives --target @report")
    assert collect_sorted(read_delimited(spark, f"{tmp_path}/report"), "records") == [
        ("2",)
    ]


def test_geocode_file_applies_column_mapping(spark, run, downloads, tmp_path):
    (tmp_path / "list.csv").write_text(
        "no,line,city,state,zip\n7,1 Main Street,Town,XA,01234\n"
    )
    run(
        """geocode-file --source @list.csv --address-points @address_points.parquet --target @
           --columns no=id line=street"""
    )
    assert collect_sorted(
        read_delimited(spark, f"{tmp_path}/geocoded"), "id", "lat"
    ) == [("7", "1.0")]


@pytest.mark.parametrize(
    "job",
    ["archives", "geocoder", "addresses --address-points @address_points.parquet"],
)
def test_watcher_exits_cleanly_without_new_files(run, downloads, tmp_path, job):
    (tmp_path / "arrivals").mkdir()
    run(f"watch-{job} --source @arrivals --target @table --checkpoint @checkpoint")
    assert (tmp_path / "checkpoint").is_dir() and not (tmp_path / "table").exists()


def test_builds_district_layer_from_saved_files(spark, run, tmp_path):
    attributes = {"OBJECTID": 1, "GEOID": "0100", "STATEFP": "01", "OFFICE_ID": "XA00"}
    (tmp_path / "page.json").write_text(
        json.dumps({"features": [{"attributes": attributes}]})
    )
    (tmp_path / "states.txt").write_text(
        "STATE|STATEFP|STATENS|STATE_NAME\nXA|01|9|Xanadu\n"
    )
    run(
        "build-district-layer --features @page.json --states @states.txt --target @districts"
    )
    layer = read_table(spark, f"{tmp_path}/districts/layer")
    assert collect_sorted(layer, "geoid", "district_pretty") == [("0100", "Xanadu")]


@pytest.fixture
def one_district(spark, tmp_path):
    district = {"geoid": "0101", "lastname": "Lee", "rings": [box(0, 0, 2, 2)]}
    features(spark, district).write.parquet(f"{tmp_path}/district_features.parquet")
    for name in ("state_codes", "county_gazetteer", "zcta_gazetteer"):
        table(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")


def test_pipeline_reruns_only_incomplete_stages(
    spark, run, downloads, one_district, tmp_path
):
    def summarize() -> list[tuple]:
        run(
            "summarize-archives --archives @archives --data-dir @ --target @out --congress 118"
        )
        summary = read_delimited(spark, f"{tmp_path}/out/summary")
        return collect_sorted(summary, "geoid", "rep_name", "total_obligation")

    baseline = summarize()
    simulate_uncommitted_write(tmp_path / "out" / "transactions")
    assert summarize() == baseline == [(None, None, "5.00"), ("0101", "Lee", "10.00")]
    stages = ("master", "districts/layer", "transactions")
    assert [len(list(tmp_path.glob(f"out/{stage}/v*"))) for stage in stages] == [
        1,
        1,
        2,
    ]


def test_update_summaries_publishes_load_to_change_feed(
    spark, run, downloads, one_district, tmp_path
):
    actions(spark, action()).write.parquet(f"{tmp_path}/load")
    run("update-summaries --actions @load --data-dir @ --target @feed")
    changes = SummaryFeed(spark, f"{tmp_path}/feed").changes()
    assert collect_sorted(changes, "geoid", "agency", "change", "total_obligation") == [
        ("0101", None, "added", 10),
        ("0101", "Navy", "added", 10),
    ]


def test_expire_retains_latest_and_held_versions(spark, run, tmp_path):
    for row_count in (1, 2, 3):
        write_table(spark.range(row_count), f"{tmp_path}/table")
    run("expire --table @table --report @report --held 1")
    assert [
        read_table(spark, f"{tmp_path}/table/v0000000{n}").count() for n in (1, 3)
    ] == [1, 3]
    with pytest.raises(ExpiredVersion):
        read_table(spark, f"{tmp_path}/table/v00000002")
    [(folder,)] = collect_sorted(read_delimited(spark, f"{tmp_path}/report"), "folder")
    assert folder.endswith("/table/v00000002")


def test_fetch_map_filters_by_bounding_box(spark, run, one_district, tmp_path):
    fields = [f"'x' AS {name}" for name in (*ADDRESS_FIELDS, "match")]
    pins = spark.range(2).selectExpr(*fields, "1D + 5 * id AS lon", "1D AS lat")
    installations = table(spark, "installations", [(7, "Camp", [box(5, 0, 7, 2)])])
    districts = flatten_features(
        spark.read.parquet(f"{tmp_path}/district_features.parquet")
    )
    MapStore(spark, f"{tmp_path}/layers").publish(pins, installations, districts)

    run("fetch-map --layers @layers --target @shown --window 4 0 8 3")
    actual = read_table(spark, f"{tmp_path}/shown")
    assert collect_sorted(actual, "layer", "label") == [
        ("installation", "Camp"),
        ("pin", None),
    ]
