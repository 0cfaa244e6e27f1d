"""Tests for reports on handwritten fact rows: ties, negative sums, nulls and empty districts."""

import itertools
import random
from decimal import Decimal

import pytest

from geospend.frames import get_pivot_values
from geospend.operators.districts import district_layer
from geospend.reports import agency_pivot, awards, district_spending, map_layers
from geospend.reports.installations import spending_near_sites
from tests.builders import action, actions, box, features, table, collect_sorted

FACT_SCHEMA = (
    "geoid string, agency string, vendor string, award string, amount decimal(20,2)"
)


def test_district_summary(spark):
    facts = [
        ("01", "Navy", "large", "a", 50),
        *[("01", "Army", "many small", "b", 20)] * 3,
        ("02", "Navy", "b", "c", -5),
        ("02", "Army", "B", None, -5),
        ("03", None, None, None, None),
        (None, "Navy", "nowhere", "d", 1),
    ]
    districts = table(
        spark, "geoid string", [("01",), ("02",), ("03",), ("04",), ("04",)]
    )
    assert collect_sorted(
        district_spending.district_summary(table(spark, FACT_SCHEMA, facts), districts)
    ) == [
        (None, 1, 1, 1, 1, "Navy", 1, "nowhere", 1),
        ("01", 110, 4, 2, 2, "Army", 60, "many small", 60),
        ("02", -10, 2, 1, 2, "Army", -5, "B", -5),
        ("03", 0, 1, 0, 0, None, None, None, None),
        ("04", 0, 0, 0, 0, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "agencies", [[], ["", "A & B", "A.B", "a b", "a b 2", "geoid", "x`y"]]
)
def test_pivot_creates_unique_columns_per_agency(spark, agencies):
    facts = [("01", agency, "v", "a", amount) for amount, agency in enumerate(agencies)]
    totals = agency_pivot.aggregate_by_district_agency(table(spark, FACT_SCHEMA, facts))
    assert get_pivot_values(totals, "agency") == agencies
    pivoted = agency_pivot.pivot(
        totals, table(spark, "geoid string", [("01",), ("02",)]), agencies
    )
    assert len(set(pivoted.columns)) == 1 + 4 * len(agencies)
    assert collect_sorted(agency_pivot.unpivot(pivoted, agencies)) == [
        *(("01", agency, amount, 1, 1, "v") for amount, agency in enumerate(agencies)),
        *(("02", agency, 0, 0, 0, None) for agency in agencies),
    ]


def test_rejects_too_many_pivot_values(spark, with_settings):
    with_settings({"spark.sql.pivotMaxValues": "3"})
    with pytest.raises(ValueError, match="over 3 values"):
        get_pivot_values(spark.range(4), "id")


def test_vendors_for_80pct_matches_cumulative_sum(spark):
    rng = random.Random(11)
    totals = {
        "exactly": [Decimal(20)] * 5,
        "a cent short": [Decimal("79.99"), Decimal("20.01")],
        "alone": [Decimal("0.01")],
        "one band": [Decimal(rng.randint(10**7, 10**7 + 40)) / 100 for _ in range(200)],
        "heavy tail": [Decimal(int(rng.paretovariate(1))) for _ in range(200)],
    }
    facts = [
        (geoid, None, f"v{n}", None, a)
        for geoid in totals
        for n, a in enumerate(totals[geoid])
    ]
    facts += [("alone", None, "refunded", None, -9), ("none", None, "zero", None, 0)]

    def count_to_80pct(amounts: list[Decimal]) -> int:
        running_totals = itertools.accumulate(sorted(amounts, reverse=True))
        return 1 + sum(5 * subtotal < 4 * sum(amounts) for subtotal in running_totals)

    result = district_spending.vendor_concentration(table(spark, FACT_SCHEMA, facts))
    assert dict(collect_sorted(result, "geoid", "vendors_for_80pct")) == {
        g: count_to_80pct(totals[g]) for g in totals
    }


def test_equal_obligations_share_a_legend_class(spark):
    rows = [("a", amount * 10**9) for amount in (-1, 0, 1, 1, 1, 2, 3)] + [("b", 0)]
    totals = table(spark, "agency string, obligation decimal(30,2)", rows)
    classes = map_layers.assign_legend_classes(totals, 5)
    expected = [(0, None)] * 3 + [(1, "1.0B")] * 3 + [(4, "2.0B"), (5, "3.0B")]
    assert collect_sorted(classes, "legend_class", "class_label") == expected


def test_map_view_handles_unknown_committee_and_duplicate_geoid(spark):
    district_features = features(
        spark, {"geoid": "01"}, {"geoid": "01"}, {"geoid": None}
    )
    layer = district_layer(district_features, table(spark, "state_codes", []))
    rows = [("01", "Navy", None, None, 2_600_000), ("01", "navy", None, None, 10**9)]
    facts = table(spark, FACT_SCHEMA, [*rows, (None, "Navy", None, None, 10**9)])
    view = map_layers.district_view(layer, facts, "Navy", "rules")
    assert collect_sorted(view, "geoid", "on_committee", "label") == [
        (None, 0, "0"),
        *[("01", 0, "3")] * 2,
    ]


def test_each_address_is_attributed_to_at_most_one_site(spark):
    outlines = [[box(0, 0, 1, 1)], [box(0, 0, 1, 1)], [box(1.1, 0, 2, 1)], None]
    sites = table(
        spark, "installations", [(n, None, rings) for n, rings in enumerate(outlines)]
    )
    locations = [
        (0.5, 0.5, 1, 1),
        (0, 1.04, 1, 10),
        (0, 1.06, 1, 100),
        (0.5, 1.05, 1, 1000),
    ]
    schema = "lat double, lon double, transactions long, obligation decimal(30,2)"
    assert collect_sorted(
        spending_near_sites(table(spark, schema, locations), sites, radius_km=10)
    ) == [
        (0, 2, 2, 11, 1),
        (1, 0, 0, 0, 0),
        (2, 1, 1, 100, 0),
        (3, 0, 0, 0, 0),
    ]


def test_awards_are_active_in_every_month_overlapping_their_period(spark):
    def make_award(name: str, start: str | None, end: str) -> dict:
        period = {"period_of_performance_start_date": start}
        return action(award=name, period_of_performance_current_end_date=end, **period)

    transactions = actions(
        spark,
        make_award("early", "1999-01-01", "2007-11-01"),
        make_award("one day", "2008-02-29", "2008-02-29"),
        make_award("open-ended", "2008-08-31", "9999-12-31"),
        make_award("backwards", "2008-05-02", "2008-05-01"),
        make_award("no start", None, "2008-05-01"),
    )
    monthly_counts = awards.active_awards(transactions, range(2008, 2009))
    assert collect_sorted(
        monthly_counts.selectExpr("string(month)", "active", "started", "ended")
    ) == [
        ("2007-10-01", 1, 0, 0),
        ("2007-11-01", 1, 0, 1),
        ("2008-02-01", 1, 1, 1),
        ("2008-08-01", 1, 1, 0),
        ("2008-09-01", 1, 0, 0),
    ]
