"""Test column expressions on edge cases and against Python reference implementations."""

import re
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from geospend.frames import union_all
from geospend.functions import addresses, dates, keys, numbers, text
from geospend.operators import cleaning
from geospend.schemas import PUBLISHED_COLUMNS
from tests.builders import action, actions, table, collect_sorted


def evaluate(spark, column_func, values, data_type="string") -> dict:
    """Map each input value, or tuple of values, to the result of ``column_func``."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    columns = [f"c{i}" for i in range(len(rows[0]))]
    input_df = table(spark, ", ".join(f"{name} {data_type}" for name in columns), rows)
    results = input_df.select(column_func(*map(col, columns))).collect()
    return {value: result for value, (result,) in zip(values, results)}


def lines_strategy(tokens: list[str]):
    line = st.lists(st.sampled_from(tokens), max_size=12).map("".join)
    return st.lists(line, min_size=40, max_size=40)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    lines_strategy(
        [*" \t\n,.#_1é", " ", " ", "north", "West", "ROAD", "street", "Ste", "unit"]
    )
)
def test_clean_street_matches_reference_implementation(spark, lines):
    def clean_street_reference(line: str) -> str:
        cleaned = ""
        unused_abbreviations = dict(addresses.STREET_ABBREVIATIONS)
        for token in re.findall(
            r"(?as)\w+|.", re.sub("[,.]", "", line.strip(" ").upper())
        ):
            if token == "#" or (
                token in addresses.UNIT_WORDS and cleaned[-1:].isspace()
            ):
                return cleaned.rstrip()
            cleaned += unused_abbreviations.pop(token, token)
        return cleaned

    assert evaluate(spark, addresses.clean_street, lines) == {
        line: clean_street_reference(line) for line in lines
    }


def test_county_token_matches_nfkd_normalization(spark):
    latin = [range(0xA0, 0x250), range(0x1E00, 0x1F00)]
    symbols = [range(0x1F00, 0x2200)]
    blocks = [*latin, *symbols, range(0xFB00, 0xFB07), range(0xFF00, 0xFF60)]
    names = [f"A{chr(code_point)}B" for block in blocks for code_point in block]
    expected = {
        name: re.sub("[^A-Z0-9]", "", unicodedata.normalize("NFKD", name.upper()))
        for name in names
    }
    assert evaluate(spark, addresses.county_token, names) == expected


def test_fiscal_year_and_congress_boundary_dates(spark):
    years = {date(2024, 9, 30): 2024, date(2024, 10, 1): 2025, None: None}
    assert evaluate(spark, dates.fiscal_year, years, "date") == years
    congresses = {
        date(2023, 1, 2): 117,
        date(2023, 1, 3): 118,
        date(2025, 1, 2): 118,
        None: None,
    }
    assert evaluate(spark, dates.congress_of, congresses, "date") == congresses
    assert dates.fiscal_years_until(date(2009, 10, 1)) == range(2008, 2011)


def test_congress_filter_keeps_only_valid_dates_within_term(spark):
    included = ["2023-01-03", "2025-01-02 23:59:59"]
    excluded = ["2023-01-02", "2025-01-03 00:00:00", "2024-02-30", "2024", None]
    df = actions(spark, *(action(day=day) for day in included + excluded))
    assert collect_sorted(cleaning.filter_by_congress(df, 118), "action_date") == [
        (day,) for day in included
    ]


def test_amount_labels_and_buckets(spark):
    labels = {
        "260499999.99": "260",
        "-2500000": "-3",
        "-400000": "0",
        "999999999.99": "1000",
        "1249999999.99": "1.2B",
        "1250000000": "1.3B",
        "-2000000000": "-2.0B",
    }
    labels = {Decimal(dollars): label for dollars, label in labels.items()}
    assert evaluate(spark, numbers.amount_label, labels, "decimal(30,2)") == labels
    millions = {Decimal("-5000"): Decimal("-0.01"), Decimal("4999.99"): Decimal("0")}
    assert evaluate(spark, numbers.millions, millions, "decimal(30,2)") == millions
    buckets = {-1: 0, 0: 0, 10: 1, 11: 2, 101: 3, None: None}
    assert (
        evaluate(spark, lambda c: numbers.amount_bucket(c, [10, 100]), buckets, "int")
        == buckets
    )


@pytest.mark.parametrize("key", [keys.fingerprint, keys.public_id])
def test_distinct_inputs_produce_distinct_keys(spark, key):
    values = [None, "", "a", "aa", "a:", ":a", "1:a", "-1"]
    pairs = [(first, second) for first in values for second in values]
    keys_by_pair = evaluate(spark, lambda *_: key(["c0", "c1"]), pairs)
    assert len(set(keys_by_pair.values())) == len(pairs)


def test_dataframes_are_conformed_mapped_and_unioned_by_name(spark):
    first_df = table(spark, "extra string, naics_code int", [("x", 54)])
    conformed_df = cleaning.conform_to_schema(first_df)
    assert conformed_df.columns == list(PUBLISHED_COLUMNS)
    assert collect_sorted(conformed_df, "naics_code", "action_type") == [("54", None)]

    second_df = table(spark, "`zip.5` string, extra string", [("01234", "y")])
    renamed_df = cleaning.map_columns(second_df, {"zip.5": "zip"}, ["extra", "zip"])
    assert collect_sorted(renamed_df) == [("y", "01234")]
    with pytest.raises(ValueError, match="id, city"):
        cleaning.map_columns(second_df, {"zip.5": "zip"}, ["id", "zip", "city"])
    unioned_df = union_all([first_df, first_df, second_df.select("extra")])
    assert collect_sorted(unioned_df) == [("x", 54), ("x", 54), ("y", None)]
