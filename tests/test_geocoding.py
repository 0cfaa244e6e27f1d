"""Test exact matching, fallback tiers, incremental runs and batch geocoding."""

import csv
import functools
import io
import os

import pytest

from geospend.functions.keys import fingerprint
from geospend.jobs import address_batches
from geospend.jobs.geocoded import update_geocoded
from geospend.operators import fallback, geocoding
from geospend.operators.addresses import aggregate_raw_locations
from geospend.operators.cleaning import clean_transactions
from geospend.plans.geocoding import fill_coordinates, geocode_review_sample
from geospend.reports.geocoding_quality import sample_for_review
from geospend.schemas import LOCATION_FIELDS, TRANSACTION_KEY
from geospend.sources.delimited import read_delimited
from geospend.sources.geocoder_files import read_requests, read_response_lines
from geospend.sources.tables import read_table
from geospend.workspace import materialize
from tests.builders import (
    action,
    actions,
    centroids,
    address_point,
    address_points_df,
    simulate_uncommitted_write,
    table,
    collect_sorted,
)


def test_address_match_requires_unambiguous_coordinates(spark):
    points_df = address_points_df(
        spark,
        address_point("1 Main St.", 1, 1, side=None),
        address_point("1 MAIN STREET", 1, 1, side="R"),
        address_point("1 Main St", 999, 1),
        address_point("2 Main St", 2, 2),
        address_point("2 Main St", 2, 3),
        address_point("3 Main St", float("nan"), 3),
        address_point("", 4, 4),
        address_point(None, 5, 5),
    )
    streets = ["1 Main St", "2 Main St", "3 Main St", "", None]
    locations_df = aggregate_raw_locations(
        actions(spark, *(action(street=street) for street in streets))
    )
    geocoded_df = geocoding.geocode(locations_df, points_df)
    assert collect_sorted(
        geocoded_df, "address", "match", "candidates", "lat", "side"
    ) == [
        (None, "No_Match", 0, None, None),
        ("", "No_Match", 0, None, None),
        ("1 MAIN ST", "Match", 1, 1.0, None),
        ("2 MAIN ST", "Tie", 2, None, None),
        ("3 MAIN ST", "No_Match", 0, None, None),
    ]


def test_each_fallback_tier_matches_on_its_join_keys(spark):
    def make_action(name: str, *shared_fields: str, **overrides) -> dict:
        unique_values = {
            field: f"?{name}"
            for field in ("uei", "street", "city", "state", "zip", "cd")
        }
        unshared_values = {
            field: value
            for field, value in unique_values.items()
            if field not in shared_fields
        }
        return action(**unshared_values | {"name": name, "county": None} | overrides)

    unmatched_rows = [
        make_action("UEI + Address", "uei", "street", "city", "state"),
        make_action("UEI + Zip", "uei", "zip"),
        make_action("UEI + City", "uei", "city", "state"),
        make_action("UEI + CD", "uei", "cd"),
        make_action("UEI + State", "uei", "state"),
        make_action("CD + Zip", "cd", "zip"),
        make_action("CD + City", "cd", "city"),
        make_action("Zip Only", "zip"),
        make_action("ZCTA Centroid", "cd", "state", zip="55555", county="PENA"),
        make_action("County Centroid", "cd", "state", county="PENA"),
        make_action("CD Only", "cd"),
        make_action("nulls never match", "state", uei=None),
        make_action("takers never donate", uei="?Zip Only", state="?Zip Only"),
    ]
    matched_rows = [
        action(name="Match"),
        action(name="Match", uei=None, street="2 Main St"),
    ]
    points_df = address_points_df(
        spark, address_point("1 Main St", 5, 5), address_point("2 Main St", 4, 9)
    )
    gazetteers = centroids(
        spark,
        counties=[
            ("1", "xa", "Peña city", "0", "0"),
            ("2", "XA", "Peña County", "7", "7"),
        ],
        zctas=[("55555", "+6", "6 "), ("01234", "0", "0")],
    )
    locations_df = aggregate_raw_locations(
        actions(spark, *unmatched_rows, *matched_rows)
    )
    geocoded_df = fallback.matched_locations(geocoding.geocode(locations_df, points_df))
    filled_rows = fallback.fill_coordinates(geocoded_df, gazetteers).collect()

    labels = ["Match", *(tier.label for tier in fallback.TIERS)]
    assert len(filled_rows) == len(unmatched_rows + matched_rows)
    assert all(
        row.match == (row.name if row.name in labels else None) for row in filled_rows
    )
    coordinates_by_tier = {
        row.tier: (row.lat, row.lon) for row in filled_rows if row.tier
    }
    expected = [(5, 5)] * 5 + [(4, 9)] * 3 + [(6, 6), (7, 7), (4, 9)]
    assert coordinates_by_tier == dict(enumerate(expected, start=1))

    state_fallback_df = fallback.fill_coordinates(
        geocoded_df, gazetteers, [fallback.Tier("State", ("state",))]
    )
    assert geocoding.filter_by_match_kind(state_fallback_df, "approximate").count() == 6


def test_incremental_runs_geocode_only_new_addresses(spark, tmp_path):
    geocoder_calls = []

    def run(rows: list[dict], *points: dict) -> list[tuple]:
        def spy_geocoder(addresses_df):
            geocoder_calls.append(
                [address for (address,) in collect_sorted(addresses_df, "address")]
            )
            return geocoding.geocode(addresses_df, address_points_df(spark, *points))

        master_df = clean_transactions(actions(spark, *rows))
        geocoded_df = update_geocoded(
            master_df, spy_geocoder, centroids(spark), str(tmp_path)
        )
        assert geocoded_df.columns == [*master_df.columns, "lat", "lon", "match"]
        return collect_sorted(geocoded_df, TRANSACTION_KEY, "lat", "match")

    first_rows = [
        action(key="exact"),
        action(key="null county", county=None),
        action(key="lifted", uei="U2", street="9 Far Rd", cd="XA-09"),
        action(key="orphaned", uei="U3", street="8 Far Rd", zip="77777", cd="XB-01"),
    ]
    deleted_row = action(key="withdrawn", uei="U3", street="3 Main St")
    first_points = [address_point("1 Main St", 1, 1), address_point("3 Main St", 3, 3)]
    before = run([*first_rows, deleted_row], *first_points)
    assert before[:4] == [
        ("exact", 1, "Match"),
        ("lifted", 1, "Zip Only"),
        ("null county", None, None),
        ("orphaned", 3, "UEI + City"),
    ]

    second_rows = [*first_rows, action(key="recent", uei="U2", street="2 Main St")]
    second_points = [
        address_point("1 Main St", 50, 50),
        address_point("2 Main St", 2, 2),
        address_point("9 Far Rd", 9, 9),
    ]
    after = run(second_rows, *second_points)
    assert after == [
        ("exact", 1, "Match"),
        ("lifted", 2, "UEI + Zip"),
        ("null county", None, None),
        ("orphaned", 3, "UEI + City"),
        ("recent", 2, "Match"),
    ]
    assert run(second_rows, *second_points) == after
    assert geocoder_calls == [
        ["1 MAIN ST", "3 MAIN ST", "8 FAR RD", "9 FAR RD"],
        ["2 MAIN ST"],
        [],
    ]


def test_null_safe_join_keeps_coordinates_of_incomplete_locations(spark, tmp_path):
    master_df = clean_transactions(
        actions(spark, action(county=None), action(street=None))
    )
    points_df = address_points_df(spark, address_point("1 Main St", 1, 1))
    geocoder = functools.partial(geocoding.geocode, address_points=points_df)
    geocoded_df = update_geocoded(
        master_df, geocoder, centroids(spark), str(tmp_path), null_safe=True
    )
    assert collect_sorted(geocoded_df, "match") == [("Match",), ("UEI + Zip",)]


def test_response_lines_are_parsed_or_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    expected_by_line = {
        '"007","a, b","Match","Exact","c"," -76.5 ,39.25","1","L","extra"': (
            "007",
            -76.5,
            39.25,
        ),
        '"1","a","Match","Exact","c","-76.5,39.25,0"': ("1", -76.5, None),
        '"2","a","Match","Exact","c","x,3"': ("2", None, 3.0),
        '"3","","Tie"': ("3", None, None),
        **dict.fromkeys(['"4","a","Match","Ex', '"","a","Tie"', '"5","a","match"']),
        **dict.fromkeys(["<p>", "", None]),
    }
    responses_df = table(spark, "line string", [(line,) for line in expected_by_line])
    parsed_rows = address_batches.ingest_responses(
        responses_df, str(tmp_path)
    ).collect()
    assert {
        r.line: (r.id, r.lon, r.lat) if r.accepted else r.id for r in parsed_rows
    } == expected_by_line
    rejected_lines = {line for (line,) in read_table(spark, str(tmp_path)).collect()}
    assert rejected_lines == {
        line for line, fields in expected_by_line.items() if fields is None
    }


def test_response_parsing_preserves_field_values(spark):
    def make_response_line(address: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="").writerow(
            ["1", address, "Tie"]
        )
        return buffer.getvalue()

    values = [" a ", '"', '""', 'a "b", c', '","', "a\\", "a\nb", "N/A", "é"]
    responses_df = table(
        spark,
        "sent string, line string",
        [(value, make_response_line(value)) for value in values],
    )
    parsed_df = geocoding.parse_responses(responses_df)
    assert collect_sorted(parsed_df, "sent", "input_address") == [
        (value, value) for value in sorted(values)
    ]


def test_geocode_address_file_resumes_from_saved_results(spark, tmp_path):
    source = tmp_path / "list.csv"
    target = tmp_path / "the run"
    responses_dir = tmp_path / "responses"
    csv_rows = "".join(
        f"0{number},{number} Main Street,Town,XA,01234\n" for number in range(1, 5)
    )
    source.write_text("no,street,city,state,zip\n" + csv_rows)
    responses_dir.mkdir()
    (responses_dir / "b.csv").write_text(
        '"01","x","Tie"\n"02","x","Tie"\r\n"02","x","No_Match"\n'
    )
    (responses_dir / "a.csv").write_text(
        '"01","x","Match","Exact","y","8,7"\n"99","x","Tie"\n"03","cu'
    )
    os.utime(responses_dir / "b.csv", (0, 0))

    def run(*points: dict) -> list[tuple]:
        saved_df = read_response_lines(spark, str(responses_dir))
        results_df = address_batches.geocode_address_file(
            spark,
            str(source),
            str(target),
            address_points_df(spark, *points),
            saved_df,
            {"no": "id"},
            1,
        )
        return collect_sorted(results_df, "id", "source", "match", "lat", "match_rate")

    def read_latest_request_ids() -> list[tuple]:
        return collect_sorted(
            read_requests(spark, str(max(target.glob("requests/v*")))), "id"
        )

    points = [address_point("2 Main St", 2, 2), address_point("3 Main St", 3, 3)]
    expected = [
        ("01", "saved", "Match", 7, 0.5),
        ("02", "saved", "No_Match", None, 0.5),
        ("03", "lookup", "Match", 3, 0.5),
        ("04", "lookup", "No_Match", None, 0.5),
    ]
    run()
    simulate_uncommitted_write(target / "results")
    assert (run(*points), read_latest_request_ids()) == (expected, [("03",), ("04",)])
    assert (run(), read_latest_request_ids()) == (expected, [])
    assert collect_sorted(read_delimited(spark, f"{target}/geocoded"), "id", "lon")[
        0
    ] == ("01", "8.0")

    with pytest.raises(ValueError, match="mapped to id"):
        address_batches.geocode_address_file(
            spark, str(source), str(target), address_points_df(spark)
        )


def test_geocode_address_file_allows_zero_matches_but_rejects_duplicate_ids(
    spark, tmp_path
):
    def run(*ids: str):
        lines = [
            "id,street,city,state,zip",
            *(f"{request_id},,,," for request_id in ids),
        ]
        (tmp_path / "list.csv").write_text("\n".join(lines))
        return address_batches.geocode_address_file(
            spark,
            f"{tmp_path}/list.csv",
            f"{tmp_path}/run",
            address_points_df(spark),
            line_breaks=False,
        )

    assert collect_sorted(run("1"), "id", "match", "match_rate") == [
        ("1", "No_Match", 0)
    ]
    with pytest.raises(ValueError, match="'2' occurs 2 times"):
        run("1", "2", "2")


def test_review_sample_is_deterministic_and_stratified_by_method(spark, tiny_dir):
    columns = ("match", *LOCATION_FIELDS, "lat", "lon")
    filled_df = materialize(fill_coordinates(spark, tiny_dir))
    population = collect_sorted(filled_df, *columns)
    sample = geocode_review_sample(spark, tiny_dir).collect()
    sampled_locations = {tuple(row[name] for name in columns) for row in sample}
    assert len(sampled_locations) == len(sample) and sampled_locations <= set(
        population
    )
    for method in {row[0] for row in population}:
        group_size = sum(row[0] == method for row in population)
        draws = sorted(
            (row.draw, row.group_size) for row in sample if row.match == method
        )
        assert draws == [
            (draw, group_size) for draw in range(1, min(group_size, 10) + 1)
        ]

    repartitioned_df = filled_df.withColumn(
        "location_id", fingerprint(LOCATION_FIELDS)
    ).repartition(3)
    assert set(sample_for_review(repartitioned_df, size=10, seed=0).collect()) == set(
        sample
    )
    assert set(sample_for_review(repartitioned_df, size=10, seed=1).collect()) != set(
        sample
    )
