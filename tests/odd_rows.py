"""Copy the sample tables and inject many more dirty values. All injected values are synthetic."""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from geospend.schemas import INPUT_SCHEMAS

# String columns that are required or hold structured text.
_PROTECTED_COLUMNS = {
    "contract_actions": {"archive_name"},
    "archive_files": {"path"},
    "archive_listings": {"feed_code", "body"},
    "address_list": {"location_id"},
    "geocoder_responses": {"result_file", "line"},
    "master_requests": {"request_file", "address_id"},
    "master_responses": {"result_file", "line"},
    "county_gazetteer": {"geoid", "usps", "name"},
    "zcta_gazetteer": {"geoid"},
    "state_codes": {"statefp", "state", "state_name"},
}
_DIRTY_TEXT_TEMPLATES = ["", " ", "\t", "NA", "\xa0{} ", "{}\n", "{}\r\nz"]
_DIRTY_TEXT_TEMPLATES += ['{}"', "{}'s", "{}\\", "{},x", "{}:1"]
# The second template sorts first by code point but last by UTF-16 code unit.
_DIRTY_TEXT_TEMPLATES += ["\U0001f3d7{}", "�{}"]
# Low cardinality produces ties; the values also cover zero, half a cent and billions.
_AMOUNTS = ["100", "100", "-100", "0", "0.005", "2500000000", "-1250000000"]
_ARRIVAL_TIMES = [
    datetime(2026, *day, tzinfo=UTC) for day in ((1, 1), (3, 1), (7, 15), (8, 1))
]


def write_dirty_copy(data_dir: str, target: Path) -> str:
    rng = random.Random(1)
    for name in INPUT_SCHEMAS:
        sample = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = sample.to_pylist()
        for row in rows:
            _corrupt_text(
                row.get("attributes") or row, _PROTECTED_COLUMNS.get(name, set()), rng
            )
            _corrupt_outline((row.get("geometry") or row).get("rings"), rng)
            if corrupt_row := _CORRUPTORS_BY_TABLE.get(name):
                corrupt_row(row, rng)
        if name == "contract_actions":
            rows += rng.sample(rows, len(rows) // 20)
            rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, sample.schema), target / f"{name}.parquet"
        )
    return str(target)


def _corrupt_text(
    row: dict, protected_columns: set[str], chance: random.Random
) -> None:
    for column, text in row.items():
        rate = 0.002 if "agency" in column else 0.02
        if (
            isinstance(text, str)
            and column not in protected_columns
            and chance.random() < rate
        ):
            row[column] = chance.choice(
                [None, text.lower(), *(f.format(text) for f in _DIRTY_TEXT_TEMPLATES)]
            )


def _corrupt_outline(rings: list | None, chance: random.Random) -> None:
    if rings and chance.random() < 0.15:
        rings[-1].insert(2, chance.choice([None, [], [5.0], [None, 1.0]]))
        rings.insert(0, chance.choice([None, [], [[1.0, 2.0]]]))


def _corrupt_action(row: dict, chance: random.Random) -> None:
    if chance.random() < 0.6:
        row["federal_action_obligation"] = chance.choice(_AMOUNTS)
    if chance.random() < 0.2:
        row["loaded_at"] = chance.choice(_ARRIVAL_TIMES)
    if chance.random() < 0.05:
        name = row["archive_name"]
        variants = [
            name.replace("All", "B"),
            name.replace("06.", "99."),
            "by hand.zip",
            "",
        ]
        row["archive_name"] = chance.choice([f"A/{name}", f"copy/{name}", *variants])


def _corrupt_point(row: dict, chance: random.Random) -> None:
    if chance.random() < 0.03:
        row[chance.choice(["lat", "lon"])] = chance.choice(
            [None, math.nan, math.inf, 90.0]
        )
    if chance.random() < 0.02:
        row["lat"], row["lon"] = chance.choices([0.0, -0.0], k=2)


def _corrupt_feature(row: dict, chance: random.Random) -> None:
    if chance.random() < 0.05:
        row["attributes"]["geoid"] = chance.choice(["0001", "9999"])
    if chance.random() < 0.01:
        row["attributes"] = None


_CORRUPTORS_BY_TABLE = {
    "contract_actions": _corrupt_action,
    "address_points": _corrupt_point,
    "district_features": _corrupt_feature,
}
